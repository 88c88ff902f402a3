"""Rating totals and distinct reader counts by author, publisher and decade."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.functions.catalogue import publication_decade
from ratinglens.operators.skew import lookup_join, repartition_by_key
from ratinglens.operators.tallies import (
    sum_totals,
    mean_rating,
    positive,
    aggregate_edition_ratings,
    totals,
)


def author_stats(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each author's title, positive rating and reader counts, mean rating and most rated title."""
    editions = books.filter(F.col("author").isNotNull()).select(
        "isbn", "author", "title"
    )
    title_totals = sum_totals(
        aggregate_edition_ratings(editions, ratings, "left"), "author", "title"
    )
    is_candidate = F.col("title").isNotNull() & F.col("n_ratings").isNotNull()
    top_title = F.min(F.when(is_candidate, F.struct(-F.col("n_ratings"), "title")))[
        "title"
    ]
    author_totals = title_totals.groupBy("author").agg(
        F.count("title").alias("n_titles"), *totals(), top_title.alias("top_title")
    )
    reader_counts = (
        _join_edition_readers(editions, ratings, "author")
        .groupBy("author")
        .agg(_count_distinct_readers())
    )
    return (
        author_totals.join(reader_counts, "author", "left")
        .fillna(0, ["n_ratings", "n_readers"])
        .select(
            "author", "n_titles", "n_ratings", "n_readers", mean_rating(), "top_title"
        )
    )


def publisher_decade_totals(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Roll up positive ratings, editions and readers at the 'decade', 'publisher' and 'all' levels.

    Rating and edition counts come from per-edition aggregates. Only distinct reader counts, which are
    not additive across levels, need the rating rows. These are repartitioned by reader, so each task
    has bounded size and counts its own readers at all levels.
    """
    group_cols = ["publisher", "decade"]
    editions = books.select(
        "isbn", "publisher", publication_decade(F.col("year_raw")).alias("decade")
    )
    level = (
        F.when(F.grouping("publisher") == 1, "all")
        .when(F.grouping("decade") == 1, "publisher")
        .otherwise("decade")
    ).alias("level")
    counts = (
        aggregate_edition_ratings(editions, ratings)
        .rollup(*group_cols)
        .agg(level, *totals(), F.count_distinct("isbn").alias("n_isbns"))
    )
    levels = ["decade", "publisher", "all"]
    level_col = F.col("level")
    raters = _join_edition_readers(editions, ratings, *group_cols).drop("isbn")
    reader_counts = (
        repartition_by_key(raters, "user_id", len(levels) * ratings.count())
        .withColumn("level", F.explode(F.lit(levels)))
        .withColumn("publisher", F.when(level_col != "all", F.col("publisher")))
        .withColumn("decade", F.when(level_col == "decade", F.col("decade")))
        .distinct()
        .groupBy("level", *group_cols)
        .agg(F.count("*").alias("n_readers"))
    )
    return (
        counts.unionByName(reader_counts, allowMissingColumns=True)
        .groupBy("level", *group_cols)
        .agg(
            *totals(),
            F.sum("n_isbns").alias("n_isbns"),
            F.sum("n_readers").alias("n_readers")
        )
        .fillna(0, ["n_readers"])
        .select(
            "level", *group_cols, "n_ratings", "n_isbns", "n_readers", mean_rating()
        )
    )


def _join_edition_readers(
    editions: DataFrame, ratings: DataFrame, *label_cols: str
) -> DataFrame:
    """Join each edition's ``label_cols`` to the readers who rated it above 0."""
    raters = (
        positive(ratings).filter(F.col("user_id").isNotNull()).select("isbn", "user_id")
    )
    return lookup_join(raters, editions.select("isbn", *label_cols).distinct(), "isbn")


def _count_distinct_readers() -> Column:
    return F.count_distinct("user_id").alias("n_readers")
