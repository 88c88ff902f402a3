"""Personalised recommendations, evaluation metrics and graph analytics derived from the neighbour lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.defaults import MIN_RATINGS, NEIGHBOURS
from ratinglens.functions.catalogue import plain_form
from ratinglens.models.titles import TitleModel, get_popular_items
from ratinglens.operators.fuzzy import find_closest_targets
from ratinglens.operators.graphs import find_connected_components, pagerank
from ratinglens.operators.popularity import count_requests_by_title
from ratinglens.operators.ranking import top_per_group
from ratinglens.operators.skew import fits_broadcast, repartition_by_key, skew_join
from ratinglens.operators.tallies import positive, aggregate_by_item_and_reader
from ratinglens.sources.scratch import materialize


def reader_recommendations(
    model: TitleModel, k: int = NEIGHBOURS, n: int = NEIGHBOURS
) -> DataFrame:
    """Return ``user_id, rank, title, score`` for the top ``n`` unread neighbours of each reader's rated titles.

    A candidate's score is the sum of rating times cosine similarity over the reader's titles that list it.
    """
    nearest = model.space.nearest(k).select("query_id", "item_id", "distance")
    # Each title also lists itself with a null distance, which flags it as read and avoids an anti-join.
    pairs = nearest.union(model.titles.select("item_id", "item_id", F.lit(None))).toDF(
        "item_id", "offered", "distance"
    )
    neighbour_lists = pairs.groupBy("item_id").agg(
        F.collect_list(F.struct("offered", "distance")).alias("list")
    )
    ratings = model.space.cells.withColumnRenamed("feature", "user_id")
    n_candidates = (k + 1) * model.space.n_cells
    # Explode the lists only after partitioning by reader, so that candidate rows are never shuffled.
    if fits_broadcast(nearest):
        joined = repartition_by_key(ratings, "user_id", n_candidates).join(
            F.broadcast(neighbour_lists), "item_id"
        )
    else:
        joined = repartition_by_key(
            skew_join(ratings, neighbour_lists, "item_id").drop("item_id"),
            "user_id",
            n_candidates,
        )
    similarity = 1 - F.col("distance")
    candidates = (
        joined.select("user_id", "value", F.inline("list"))
        .groupBy("user_id", F.col("offered").alias("item_id"))
        .agg(
            F.sum(F.col("value") * similarity).alias("score"),
            F.max(similarity.isNull()).alias("is_read"),
        )
        .filter(~F.col("is_read"))
        .drop("is_read")
    )
    top_candidates = top_per_group(
        candidates, ["user_id"], [F.round("score", 9).desc(), "item_id"], n
    )
    return model.with_titles(materialize(top_candidates)).select(
        "user_id", "rank", "title", "score"
    )


def hit_rate(
    model: TitleModel, books: DataFrame, later_ratings: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return ``k, n_cases, n_hits, hit_rate`` for each cutoff up to ``k``.

    A test case is a reader in the model who later rates a model title that is new to them. It is a hit
    if the new title is in the neighbour list of one of their earlier titles.
    """
    train = model.space.cells.select(
        "item_id", F.col("feature").alias("user_id"), F.lit(False).alias("is_later")
    )
    test = aggregate_by_item_and_reader(
        books, positive(later_ratings), model.titles
    ).select("item_id", "user_id", F.lit(True))
    # Partition by reader, with at most two rows per reader and title, before exploding the lists.
    interactions = repartition_by_key(train.union(test), "user_id", model.space.n_cells)
    reader_window = Window.partitionBy("user_id")
    has_returned = F.max("is_later").over(reader_window) & ~F.min("is_later").over(
        reader_window
    )
    interactions = interactions.withColumn("has_returned", has_returned).filter(
        "has_returned"
    )
    # Rank 0 flags a title that the reader had already rated.
    nearest = model.space.nearest(k).select("query_id", "item_id", "rank")
    pairs = nearest.union(model.titles.select("item_id", "item_id", F.lit(0))).toDF(
        "item_id", "offered", "rank"
    )
    neighbour_lists = materialize(
        pairs.groupBy("item_id").agg(
            F.collect_list(F.struct("offered", "rank")).alias("list")
        )
    )
    unranked = F.array(
        F.struct(
            F.col("item_id").alias("offered"), F.lit(None).cast("int").alias("rank")
        )
    )
    cases = (
        skew_join(interactions, neighbour_lists, "item_id", keys_like=train)
        .select(
            "user_id",
            "is_later",
            F.inline(F.when(F.col("is_later"), unranked).otherwise(F.col("list"))),
        )
        .groupBy("user_id", "offered")
        .agg(F.min("rank").alias("rank"), F.max("is_later").alias("is_later"))
        .filter(F.col("is_later") & ~F.col("rank").eqNullSafe(0))
    )
    hits = F.array(*(F.count_if(F.col("rank") <= cutoff) for cutoff in range(1, k + 1)))
    counts = cases.agg(F.count("*").alias("n_cases"), hits.alias("hits"))
    return counts.select(
        "n_cases", F.posexplode("hits").alias("place", "n_hits")
    ).select(
        (F.col("place") + 1).alias("k"),
        "n_cases",
        "n_hits",
        F.try_divide("n_hits", "n_cases").alias("hit_rate"),
    )


def compute_title_exposure(
    model: TitleModel, requests: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return ``title, n_lists, n_requests``, counting the lists that contain each title and the requests they serve."""
    request_counts = count_requests_by_title(requests).join(model.titles, "title")
    request_counts = request_counts.select(
        F.col("item_id").alias("query_id"), "n_requests"
    )
    exposure = (
        model.space.nearest(k)
        .join(request_counts, "query_id", "left")
        .groupBy("item_id")
        .agg(F.count("*").alias("n_lists"), F.sum("n_requests").alias("n_requests"))
    )
    return (
        model.titles.join(exposure, "item_id", "left")
        .select("title", "n_lists", "n_requests")
        .fillna(0)
    )


def diff_neighbours(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``query_title, title, old_rank, new_rank`` where two neighbour tables differ."""
    join_keys = ["query_title", "title"]
    ranks = old.select(*join_keys, F.col("rank").alias("old_rank")).join(
        new.select(*join_keys, F.col("rank").alias("new_rank")), join_keys, "full"
    )
    return ranks.filter(~F.col("old_rank").eqNullSafe(F.col("new_rank")))


def title_clusters(model: TitleModel, k: int = NEIGHBOURS) -> DataFrame:
    """Return ``title, cluster_title, cluster_size`` for the connected components of the mutual k-NN graph."""
    edge_columns = ["query_id", "item_id"]
    edge_counts = (
        model.space.nearest(k)
        .groupBy(F.least(*edge_columns), F.greatest(*edge_columns))
        .count()
    )
    clusters = find_connected_components(
        model.titles.select("item_id", "title"),
        "item_id",
        edge_counts.filter("count = 2").drop("count"),
    )
    cluster_titles = model.titles.select(
        F.col("item_id").alias("component"), F.col("title").alias("cluster_title")
    )
    return skew_join(clusters, cluster_titles, "component").select(
        "title", "cluster_title", F.col("component_size").alias("cluster_size")
    )


def title_pagerank(
    model: TitleModel, k: int = NEIGHBOURS, passes: int = 20
) -> DataFrame:
    """Return ``title, score`` with each title's PageRank in the neighbour graph."""
    n_titles = model.space.size
    vertices = model.titles.select("item_id")
    if n_titles > 1:
        edges = model.space.nearest(k).select(
            "query_id", "item_id", F.lit(1 / min(k, n_titles - 1))
        )
    else:
        edges = vertices.select("item_id", "item_id", F.lit(1.0))
    scores = pagerank(
        vertices, edges.toDF("source", "target", "share"), n_titles, passes
    )
    return model.titles.join(scores.toDF("item_id", "score"), "item_id").select(
        "title", "score"
    )


def suggest_titles(
    books: DataFrame,
    ratings: DataFrame,
    requests: DataFrame,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return ``query_title, title, n_edits, n_requests`` for unmatched titles within two edits of a model title.

    Edit distance is computed on normalised titles. Ties go to the title with the most ratings.
    """
    normalised_title = plain_form(F.col("title"))
    titles = materialize(
        get_popular_items(books, ratings, min_ratings).select(
            "title", "n_ratings", normalised_title.alias("target")
        )
    )
    unmatched = count_requests_by_title(requests).join(titles, "title", "left_anti")
    unmatched = materialize(
        unmatched.select(
            F.col("title").alias("query_title"),
            "n_requests",
            normalised_title.alias("query"),
        )
    )
    most_rated = titles.groupBy("target").agg(
        F.min(F.struct(-F.col("n_ratings"), "title")).alias("leader")
    )
    matches = find_closest_targets(unmatched.select("query"), most_rated)
    return skew_join(unmatched, matches, "query").select(
        "query_title", "precedence.title", "n_edits", "n_requests"
    )
