"""Approximate statistics from mergeable sketches that tasks build in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.operators.popularity import QUARTILES
from ratinglens.operators.skew import skew_join
from ratinglens.operators.tallies import titled

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2^13 registers: about 4 KB per sketch, and a standard error of 1.2 percent.
SKETCH_BITS = 13


def approx_quartiles(counts: DataFrame) -> DataFrame:
    """Estimate the three quartiles of ``n_ratings``, returning ``percent, n_titles, estimate``."""
    estimates = F.percentile_approx(
        "n_ratings", [percent / 100 for percent in QUARTILES], QUANTILE_ACCURACY
    )
    summary = counts.agg(F.count("*").alias("n_titles"), estimates.alias("estimates"))
    return summary.select(
        "*", F.posexplode(F.lit(list(QUARTILES))).alias("place", "percent")
    ).select("percent", "n_titles", F.get("estimates", "place").alias("estimate"))


def reader_sketches(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``title, sketch`` with a HyperLogLog sketch of each title's readers, regardless of rating value."""
    user_ratings = ratings.filter(F.col("user_id").isNotNull())
    per_isbn = user_ratings.groupBy("isbn").agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    )
    editions = titled(books).select("isbn", "title").distinct()
    per_edition = skew_join(editions, per_isbn, "isbn", keys_like=books)
    return per_edition.groupBy("title").agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate_readers(sketches: DataFrame) -> DataFrame:
    """Merge each title's sketches and estimate its distinct readers, returning ``title, n_readers``."""
    return sketches.groupBy("title").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_readers")
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_support: float = 0.001
) -> DataFrame:
    """Return ``<column>, n_rows`` for values that occur in at least a ``min_support`` fraction of non-null rows.

    The first pass finds candidates using ``2 / min_support`` counters per task, with no false negatives.
    The second counts only those candidates, so the long tail is never shuffled.
    """
    values = df.select(column).filter(F.col(column).isNotNull())
    candidates = values.stat.freqItems([column], min_support / 2).toDF("values")
    candidates = candidates.select(F.explode("values").alias("candidate"))
    joined = values.join(
        F.broadcast(candidates), F.col(column) == F.col("candidate"), "left"
    )
    counts = joined.groupBy(F.col("candidate").alias(column)).agg(
        F.count("*").alias("n_rows")
    )
    summary = counts.agg(
        F.collect_list(F.struct(column, "n_rows")).alias("counts"),
        F.sum("n_rows").alias("total"),
    )
    frequent = summary.select("total", F.inline("counts")).filter(
        F.col("n_rows") >= F.floor(min_support * F.col("total"))
    )
    return frequent.filter(F.col(column).isNotNull()).drop("total")
