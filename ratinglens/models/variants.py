"""Nearest-neighbour search over items, features and reader segments beyond the standard model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.defaults import MIN_RATINGS, NEIGHBOURS
from ratinglens.functions.ages import BROAD_LABELS, broad_band
from ratinglens.functions.catalogue import is_non_empty, publication_year
from ratinglens.functions.ratings import UNSCORED, is_finite
from ratinglens.models.titles import TitleModel, get_popular_items, build_reader_vectors
from ratinglens.operators.approximate import (
    audited_nearest,
    search_among_peers,
    search_sorted_windows,
)
from ratinglens.operators.cosine import VectorSpace, cosine_distance, keep_nearest
from ratinglens.operators.ranking import number_rows, top_per_group
from ratinglens.operators.skew import (
    SkewedTable,
    lookup_join,
    many_to_many_join,
    repartition_by_key,
    skew_join,
)
from ratinglens.operators.tallies import map_ratings_to_items, build_title_keys
from ratinglens.operators.tiles import Matrix, compute_dot_products
from ratinglens.sources.scratch import materialize, materialize_numeric

# Maximum titles per ISBN for pairing with a plain join; above this, the tiled search is used.
_SMALL_TITLE_COUNT = 32


def find_similar_authors(
    books: DataFrame,
    ratings: DataFrame,
    min_ratings: int = MIN_RATINGS,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Return ``query_author, rank, author, distance`` for the authors with the most similar readers."""
    space = build_reader_vectors(
        books,
        ratings,
        get_popular_items(books, ratings, min_ratings, "author"),
        "author",
    )
    return space.labelled(space.nearest(k), "author")


def similar_works(
    works: DataFrame,
    ratings: DataFrame,
    min_ratings: int = MIN_RATINGS,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Find the nearest neighbours of each popular work, given a catalogue with editions matched to works.

    Unlike titles, works pool ratings across spelling variants and separate different books with the same title.
    Returns ``query_work_seq, query_title, rank, work_seq, title, author, distance``.
    """
    editions = materialize(
        works.select("isbn", "work_seq", F.col("work_seq").alias("book_seq")).distinct()
    )
    space = build_reader_vectors(
        editions,
        ratings,
        get_popular_items(editions, ratings, min_ratings, "work_seq"),
        "work_seq",
    )
    labels = works.filter(F.col("book_seq") == F.col("work_seq")).join(
        space.items.drop("book_seq"), "work_seq"
    )
    labels = materialize(
        labels.select("item_id", "work_seq", "work_title", "work_author")
    )
    return (
        skew_join(
            space.nearest(k),
            labels.toDF("item_id", "work_seq", "title", "author"),
            "item_id",
        )
        .join(
            labels.drop("work_author").toDF(
                "query_id", "query_work_seq", "query_title"
            ),
            "query_id",
        )
        .select(
            "query_work_seq",
            "query_title",
            "rank",
            "work_seq",
            "title",
            "author",
            "distance",
        )
    )


def neighbours_by_age_band(
    model: TitleModel, readers: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return ``age_band, query_title, rank, title, distance``, using only the readers in each band.

    All bands are searched at once in a single vector space, where each (reader, band) pair is
    a separate feature.
    """
    # Broadcasting a row per reader takes far more memory than the file size suggests.
    title_cells = SkewedTable(
        model.space.cells.withColumnRenamed("item_id", "title_id"), "feature"
    )
    cells = title_cells.join(_assign_membership_ids(readers), strategy="merge")
    space = VectorSpace.from_cells(
        cells, ["age_band", "title_id"], F.col("membership"), F.col("value")
    )
    titles = model.titles.select(F.col("item_id").alias("title_id"), "title")
    title_space = VectorSpace(
        materialize(space.items.join(titles, "title_id")), space.cells, space.size
    )
    return title_space.labelled(
        title_space.nearest(k, within="age_band"), "title", "age_band"
    )


def _assign_membership_ids(readers: DataFrame) -> DataFrame:
    """Return ``feature, age_band, membership`` with an ID per (reader, band) pair, valid within one query plan.

    The rows stay partitioned by reader, so a join needs no second shuffle. They are sorted so that
    a retried task generates the same IDs.
    """
    labels = F.lit(BROAD_LABELS)
    band_bit = F.pow(2, F.array_position(labels, broad_band(F.col("age"))) - 1).cast(
        "int"
    )
    bitmasks = (
        readers.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.bit_or(band_bit).alias("bands"))
    )
    bands = F.explode(F.filter(labels, lambda _, index: F.bit_get("bands", index) == 1))
    members = bitmasks.sortWithinPartitions("user_id").select(
        F.col("user_id").alias("feature"), bands.alias("age_band")
    )
    return members.withColumn("membership", F.monotonically_increasing_id())


def neighbours_for_unpopular_titles(
    books: DataFrame,
    ratings: DataFrame,
    min_ratings: int = MIN_RATINGS,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """For each title below ``min_ratings``, find the nearest model titles that share a reader with it."""
    in_model = F.col("n_ratings") >= min_ratings
    space = build_reader_vectors(
        books, ratings, get_popular_items(books, ratings, 1), order=[~in_model]
    )
    # Model titles have the lowest IDs. A title's rating count is an upper bound on its cell count.
    n_popular, n_popular_cells, n_unpopular_cells = space.items.agg(
        F.count_if(in_model),
        *(
            F.sum(F.when(condition, F.col("n_ratings")))
            for condition in (in_model, ~in_model)
        )
    ).first()
    is_popular = F.col("item_id") < n_popular
    matrix = space.matrix()
    # The few model titles hold most of the cells; joining them to only their own lengths avoids a shuffle.
    popular_lengths = materialize(matrix.lengths.filter(is_popular))
    products = compute_dot_products(
        Matrix(
            matrix.cells.filter(is_popular),
            n_popular,
            n_popular_cells or 0,
            popular_lengths,
        ),
        Matrix(
            matrix.cells.filter(~is_popular),
            space.size - n_popular,
            n_unpopular_cells or 0,
            matrix.lengths,
        ),
        k=k,
        count_shared=True,
    )
    pairs = products.select(
        "query_id",
        "item_id",
        cosine_distance(F.col("dot")).alias("distance"),
        "n_shared",
    )
    return space.labelled(materialize_numeric(keep_nearest(pairs, k)), "title")


def approx_title_neighbours(
    model: TitleModel, k: int = NEIGHBOURS, quality: float = 0.9
) -> DataFrame:
    """Approximate :meth:`TitleModel.neighbours` by comparing only titles of similar popularity."""
    return model.space.labelled(
        audited_nearest(model.space, k, search_among_peers, quality), "title"
    )


def find_similar_readers(
    model: TitleModel, min_titles: int = 5, k: int = NEIGHBOURS, quality: float = 0.8
) -> DataFrame:
    """Return ``user_id, rank, other_user_id, distance`` among the readers of at least ``min_titles`` titles."""
    cells = model.space.cells.select(
        F.col("feature").alias("user_id"), F.col("item_id").alias("feature"), "value"
    )
    active_readers = (
        cells.groupBy("user_id")
        .count()
        .filter(F.col("count") >= min_titles)
        .select("user_id")
    )
    readers, size = number_rows(active_readers, ["user_id"], "item_id")
    transposed = skew_join(cells, readers, "user_id").select(
        "item_id", "feature", "value"
    )
    space = VectorSpace(readers, materialize(transposed), size)
    neighbours = space.labelled(
        audited_nearest(space, k, search_sorted_windows, quality), "user_id"
    )
    return neighbours.toDF("user_id", "rank", "other_user_id", "distance")


def compute_association_rules(
    books: DataFrame, ratings: DataFrame, min_readers: int = 50
) -> DataFrame:
    """Return ``title, other_title, n_both, confidence, lift`` for pairs sharing at least ``min_readers`` readers.

    Any rating of 0 or more counts as having read a title.
    """
    titles = materialize(build_title_keys(books))
    valid_ratings = ratings.filter(
        is_finite(F.col("rating")) & (F.col("rating") >= UNSCORED)
    )
    interactions = map_ratings_to_items(books, valid_ratings, titles).select(
        F.col("item_id").alias("key"), "user_id"
    )
    # Co-locate each reader's links so that per-reader counts are mostly aggregated before the shuffle.
    links = materialize(
        repartition_by_key(interactions, "user_id", ratings.count())
        .distinct()
        .sortWithinPartitions("user_id")
    )
    n_links = links.count()
    n_total_readers = links.select("user_id").distinct().count()
    # Prune titles below the minimum support, since they cannot appear in any rule.
    frequent_titles = (
        links.groupBy("key")
        .agg(F.count("*").alias("n_readers"))
        .filter(F.col("n_readers") >= min_readers)
    )
    items, size = number_rows(
        frequent_titles.join(titles.toDF("title", "key"), "key"), ["key"], "item_id"
    )
    cells = lookup_join(links, items.select("key", "item_id"), "key")
    cells = materialize(
        cells.select("item_id", F.col("user_id").alias("feature"))
    ).withColumn("weight", F.lit(1))
    pairs = materialize_numeric(
        compute_dot_products(Matrix(cells, size, n_links), at_least=min_readers)
    )

    labels = items.select("item_id", "title", "n_readers")
    rules = skew_join(
        pairs, labels.toDF("item_id", "other_title", "n_other_readers"), "item_id"
    )
    rules = skew_join(
        rules,
        labels.withColumnRenamed("item_id", "query_id"),
        "query_id",
        keys_like=pairs,
    )
    confidence = F.col("dot") / F.col("n_readers")
    return rules.select(
        "title",
        "other_title",
        F.col("dot").cast("bigint").alias("n_both"),
        confidence.alias("confidence"),
        (confidence * n_total_readers / F.col("n_other_readers")).alias("lift"),
    )


def build_year_cells(books: DataFrame) -> DataFrame:
    """Return ``title, isbn, mean_year`` from the catalogue rows that have a title, ISBN and year."""
    editions = books.select(
        "title", "isbn", publication_year(F.col("year_raw")).alias("year")
    )
    valid = editions.filter(
        is_non_empty(F.col("title"))
        & is_non_empty(F.col("isbn"))
        & F.col("year").isNotNull()
    )
    return valid.groupBy("title", "isbn").agg(F.avg("year").alias("mean_year"))


def recommend_by_year(
    books: DataFrame, requests: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return every catalogue row of the nearest titles by publication year, with ``query_title, rank, distance``.

    A title's vector has its ISBNs as features and their years as values. Titles overlap only on duplicate
    ISBNs, so most neighbour lists are filled with ties at distance 1 and say little about reader preferences.
    """
    cells = materialize(build_year_cells(books))
    requested_titles = requests.select("title")
    if (
        cells.groupBy("isbn")
        .count()
        .filter(F.col("count") > _SMALL_TITLE_COUNT)
        .isEmpty()
    ):
        neighbours = materialize(_nearest_by_join(cells, requested_titles, k))
    else:
        space = VectorSpace.from_cells(
            cells, ["title"], F.col("isbn"), F.col("mean_year")
        )
        queries = materialize(
            space.items.join(requested_titles.distinct(), "title", "left_semi")
        )
        neighbours = materialize(space.labelled(space.nearest(k, queries), "title"))
    return many_to_many_join(neighbours, books, "title").select(
        "query_title", "rank", "distance", *books.columns
    )


def _nearest_by_join(
    cells: DataFrame, requested_titles: DataFrame, k: int
) -> DataFrame:
    """Return ``query_title, title, distance, rank``. The first ``k + 1`` titles are enough to pad any short list."""
    by_title = cells.unionByName(requested_titles, allowMissingColumns=True).groupBy(
        "title"
    )
    norm = F.sqrt(F.sum(F.col("mean_year") ** 2))
    is_requested = F.bool_or(F.col("isbn").isNull())
    titles = materialize(
        by_title.agg(norm.alias("norm"), is_requested.alias("is_wanted")).dropna()
    )
    unit_cells = skew_join(cells.filter("mean_year > 0"), titles, "title").withColumn(
        "weight", F.expr("mean_year / norm")
    )
    queries = (
        unit_cells.filter("is_wanted")
        .select("isbn", "title", "weight")
        .toDF("isbn", "query_title", "query_weight")
    )
    products = queries.join(unit_cells, "isbn").selectExpr(
        "query_title", "title", "query_weight * weight AS product"
    )
    first_titles = [
        title for (title,) in titles.select("title").orderBy("title").take(k + 1)
    ]
    padding = titles.filter("is_wanted").select(
        "title", F.explode(F.lit(first_titles).cast("array<string>")), F.lit(0.0)
    )
    pairs = (
        products.union(padding)
        .filter("query_title != title")
        .groupBy("query_title", "title")
    )
    distances = pairs.agg(cosine_distance(F.sum("product")).alias("distance"))
    return top_per_group(distances, ["query_title"], ["distance", "title"], k)
