"""Filtering by popularity threshold, and statistics for choosing the threshold."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.defaults import MIN_RATINGS
from ratinglens.functions.catalogue import is_non_empty
from ratinglens.functions.ratings import is_positive
from ratinglens.operators.ranking import count_quantile, top_rows
from ratinglens.operators.skew import many_to_many_join, skew_join
from ratinglens.operators.tallies import (
    is_popular,
    positive,
    aggregate_positive_ratings,
    aggregate_by_item_and_reader,
)
from ratinglens.sources.scratch import materialize

THRESHOLDS = (1, 10, 50, 100, 250, 500, 1000)
QUARTILES = (25, 50, 75)
FUNNEL_STAGES = ("all", "positive", "joined", "titled", "popular")

# Smoothing term added to a title's expected rating count when estimating its variance.
TREND_DAMPING = 5


def count_ratings_by_title(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count positive ratings per title, returning ``title, n_ratings`` for titles with at least one."""
    return aggregate_positive_ratings(books, ratings).select("title", "n_ratings")


def join_ratings_with_counts(
    books: DataFrame, ratings: DataFrame, min_ratings: int | None = None
) -> DataFrame:
    """Join positive ratings to their edition and their title's ``n_ratings``.

    If ``min_ratings`` is set, only titles that meet it are kept; otherwise untitled rows are kept too.
    Counts are joined to the catalogue first to avoid shuffling the ratings by title.
    """
    catalogue = books.select("book_seq", "isbn", "title")
    counts = count_ratings_by_title(books, ratings)
    if min_ratings is None:
        editions = skew_join(catalogue, counts, "title", "left", size_like=catalogue)
    else:
        editions = skew_join(
            catalogue,
            counts.filter(F.col("n_ratings") >= min_ratings),
            "title",
            size_like=catalogue,
        )
    positive_ratings = positive(ratings).select("isbn", "user_id", "rating")
    joined = many_to_many_join(positive_ratings, editions, "isbn", right_like=catalogue)
    return joined.select(*catalogue.columns, "user_id", "rating", "n_ratings")


def summarise_counts(counts: DataFrame) -> DataFrame:
    """Return one row with the count, mean, standard deviation, min, max and exact quartiles of ``n_ratings``."""
    return counts.agg(
        F.count("*").alias("n_titles"),
        F.avg("n_ratings").alias("mean_count"),
        F.stddev_samp("n_ratings").alias("std_count"),
        F.min("n_ratings").alias("min_count"),
        *(
            count_quantile("n_ratings", percent).alias(f"q{percent}")
            for percent in QUARTILES
        ),
        F.max("n_ratings").alias("max_count"),
    )


def threshold_sweep(
    books: DataFrame,
    ratings: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Count the model's titles, ratings, readers and matrix cells at each ``min_count`` in a single pass.

    If ``requests`` is given, also count the requests whose title is in the model. A reader is
    included whenever their most-rated title meets the threshold.
    """
    popular = aggregate_positive_ratings(books, ratings).filter(
        is_popular(min(thresholds))
    )
    # "level" is the highest threshold at which a title, reader, cell or request is still included.
    titles = materialize(
        popular.select(
            "title",
            F.col("book_seq").alias("item_id"),
            F.col("n_ratings").alias("level"),
        )
    )
    cells = aggregate_by_item_and_reader(
        books, positive(ratings), titles, carry=["level"]
    )
    metric_dfs = [
        titles.select(
            "level", F.lit(1).alias("n_titles"), F.col("level").alias("n_ratings")
        ),
        cells.groupBy("user_id")
        .agg(F.max("level").alias("level"), F.lit(1).alias("n_readers"))
        .drop("user_id"),
        cells.select("level", F.lit(1).alias("n_cells")),
    ]
    if requests is not None:
        metric_dfs.append(
            count_requests_by_title(requests)
            .join(titles, "title")
            .select("level", "n_requests")
        )
    return _reverse_cumulative_sums(metric_dfs, thresholds, "min_count")


def matrix_shape(
    books: DataFrame, ratings: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return one row with the dimensions and density of the title-by-reader matrix."""
    shape = threshold_sweep(books, ratings, [min_ratings]).drop("min_count")
    return shape.withColumn(
        "density",
        F.try_divide("n_cells", F.col("n_titles").cast("double") * F.col("n_readers")),
    )


def cleaning_funnel(
    books: DataFrame, ratings: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Count the rows, readers and ISBNs remaining after each of :data:`FUNNEL_STAGES`.

    To avoid materialising every stage, each rating, reader and ISBN is tagged with the last step it passes.
    """
    catalogue = books.select("isbn", "title")
    editions = skew_join(
        catalogue,
        count_ratings_by_title(books, ratings),
        "title",
        "left",
        size_like=catalogue,
    )
    # Join fan-out per ISBN: the number of rows one positive rating produces at each post-join stage.
    fanout = materialize(
        editions.groupBy("isbn").agg(
            F.count("*").alias("joined"),
            F.count("title").alias("titled"),
            F.count_if(F.col("n_ratings") >= min_ratings).alias("popular"),
        )
    )
    flagged_ratings = ratings.select(
        "user_id", "isbn", F.when(is_positive(F.col("rating")), 1).alias("positive")
    )
    flagged_ratings = skew_join(flagged_ratings, fanout, "isbn", "left")
    stage_counts = [
        F.lit(1),
        F.col("positive"),
        *(F.col("positive") * F.col(stage) for stage in FUNNEL_STAGES[2:]),
    ]
    last_step = F.max(
        F.greatest(*(F.when(n > 0, step) for step, n in enumerate(stage_counts, 1)))
    ).alias("level")

    def aggregate_by_key(key: str, count_col: str, *sums: Column) -> DataFrame:
        return (
            flagged_ratings.groupBy(key)
            .agg(last_step, F.col(key).isNotNull().cast("int").alias(count_col), *sums)
            .drop(key)
        )

    row_counts = [
        F.sum(n).alias(stage) for stage, n in zip(FUNNEL_STAGES, stage_counts)
    ]
    metric_dfs = [
        aggregate_by_key("user_id", "n_readers"),
        aggregate_by_key("isbn", "n_isbns", *row_counts),
    ]
    return _reverse_cumulative_sums(
        metric_dfs, range(1, len(FUNNEL_STAGES) + 1), "step"
    ).select(
        "step",
        F.element_at(F.lit(list(FUNNEL_STAGES)), F.col("step")).alias("stage"),
        F.element_at(F.array(*FUNNEL_STAGES), F.col("step")).alias("n_rows"),
        "n_readers",
        "n_isbns",
    )


def find_trending_titles(
    books: DataFrame, ratings: DataFrame, newer_ratings: DataFrame, n: int = 20
) -> DataFrame:
    """Return the ``n`` titles whose new positive rating counts most exceed their historical baseline.

    ``expected`` is the title's share of the old ratings multiplied by the total of new ones. ``surprise``
    is the excess in standard deviations, damped so that a few ratings cannot put an obscure title on top.
    """
    old = count_ratings_by_title(books, ratings)
    new = count_ratings_by_title(books, newer_ratings)
    counts = materialize(
        old.toDF("title", "n_before")
        .join(new.toDF("title", "n_new"), "title", "full")
        .fillna(0)
    )
    volume_ratio = (
        counts.agg(F.try_divide(F.sum("n_new"), F.sum("n_before"))).first()[0] or 0.0
    )
    expected = F.col("n_before") * volume_ratio
    z_score = (F.col("n_new") - expected) / F.sqrt(expected + TREND_DAMPING)
    scored = counts.withColumns({"expected": expected, "surprise": z_score})
    return top_rows(scored, [F.round("surprise", 9).desc(), "title"], n)


def count_requests_by_title(requests: DataFrame) -> DataFrame:
    """Count distinct requests per title, returning ``title, n_requests``."""
    return requests.groupBy("title").agg(
        F.count_distinct("request_id").alias("n_requests")
    )


def resolve_requests(
    books: DataFrame,
    ratings: DataFrame,
    requests: DataFrame,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Label each request with its title's ``status``: known, missing, unpopular or unlisted."""
    catalogue = aggregate_positive_ratings(books, ratings, how="left").withColumn(
        "is_listed", F.lit(True)
    )
    distinct_requests = requests.select("request_id", "title").distinct()
    status = (
        F.when(is_popular(min_ratings), "known")
        .when(~is_non_empty(F.col("title")), "missing")
        .when(F.col("is_listed"), "unpopular")
        .otherwise("unlisted")
    )
    return skew_join(
        distinct_requests,
        catalogue,
        "title",
        "left",
        keys_like=requests,
        size_like=books,
    ).select(
        "request_id",
        "title",
        status.alias("status"),
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
    )


def _reverse_cumulative_sums(
    metric_dfs: Sequence[DataFrame], levels: Sequence[int], output_col: str
) -> DataFrame:
    """Return one row per level, summing each metric column over the rows at or above that ``level``."""
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    metrics = combined.drop("level").columns

    def sum_at_or_above(level: int) -> Column:
        filtered = {
            metric: F.when(F.col("level") >= level, F.col(metric)) for metric in metrics
        }
        totals = (
            F.coalesce(F.sum(value), F.lit(0)).alias(metric)
            for metric, value in filtered.items()
        )
        return F.struct(F.lit(level).alias(output_col), *totals)

    return combined.agg(F.array(*map(sum_at_or_above, levels)).alias("levels")).select(
        F.inline("levels")
    )
