"""Graph queries over titles, readers and editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.defaults import FOCUS_TITLE
from ratinglens.models import insights, variants
from ratinglens.models.titles import TitleModel
from ratinglens.operators import graphs, works
from ratinglens.operators.skew import skew_join
from ratinglens.operators.tallies import (
    map_ratings_to_items,
    positive,
    build_title_keys,
)
from ratinglens.sources.scratch import materialize
from ratinglens.sources.tables import Tables


def _build_title_reader_graph(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return all titles with their IDs, and a title-reader edge for each rating above 0."""
    titles = materialize(build_title_keys(tables.books))
    return titles, map_ratings_to_items(
        tables.books, positive(tables.ratings), titles
    ).select("item_id", "user_id")


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the model's titles into connected components of mutual nearest neighbours."""
    tables = Tables(spark, data_dir)
    return insights.title_clusters(TitleModel.fit(tables.books, tables.ratings))


def title_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's PageRank in the recommendation graph."""
    tables = Tables(spark, data_dir)
    return insights.title_pagerank(TitleModel.fit(tables.books, tables.ratings))


def random_walk_recommendations(
    spark: SparkSession, data_dir: str, title: str = FOCUS_TITLE
) -> DataFrame:
    """Score titles, even rarely rated ones, by a random walk with restart from ``title`` on the title-reader graph."""
    titles, edges = _build_title_reader_graph(Tables(spark, data_dir))
    start_node = titles.filter(F.col("title") == title).first()
    scores = graphs.random_walk_with_restart(
        materialize(edges), titles, start_node["item_id"] if start_node else None
    )
    return scores.select("title", "score")


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest subgraph in which every reader has at least 5 titles and every title at least 10 readers."""
    titles, edges = _build_title_reader_graph(Tables(spark, data_dir))
    return skew_join(
        graphs.find_bipartite_core(materialize(edges.distinct())), titles, "item_id"
    ).select("user_id", "title")


def edition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue rows transitively by shared ISBN or title."""
    return works.group_editions(Tables(spark, data_dir).books)


def match_duplicate_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each catalogue row to a work, merging subtitle and spelling variants but keeping different authors separate."""
    tables = Tables(spark, data_dir)
    return works.match_works(tables.books, tables.ratings)


def similar_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 most similar works for each popular work, after merging title variants."""
    return variants.similar_works(
        match_duplicate_works(spark, data_dir), Tables(spark, data_dir).ratings
    )
