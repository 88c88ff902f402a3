"""Exact string similarity join under a Levenshtein distance threshold.

Each string is split into five segments. Two edits affect at most two of them, so the other three
appear unchanged in any match, shifted by no more than the edits allow. Together these three form
a blocking key (based on Li et al., Pass-Join, VLDB 2011). Strings with a long common prefix or
suffix can still produce a hot key. Instead of generating all pairs for such a key, the remaining
two segments are split again in the same way, until one side of the bucket is small.
"""

from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.operators.skew import many_to_many_join, skew_join, repartition_if_small
from ratinglens.sources.scratch import materialize

MAX_EDITS = 2
PARTS = 5

# A key is hot if its bucket exceeds this size on both sides. Smaller buckets are cheaper to join than to split.
MAX_BUCKET_SIZE = 512

# All choices of the two segments that may contain edits.
_EDITED_PART_COMBINATIONS = list(combinations(range(PARTS), MAX_EDITS))

# Possible length changes of the two edited segments.
_LENGTH_DELTAS = [
    deltas
    for deltas in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, deltas)) <= MAX_EDITS
]


def find_fuzzy_matches(
    queries: DataFrame, targets: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``query, target, n_edits`` for all pairs within two edits, from two single-column tables.

    An edit inserts, deletes or replaces one code point.
    """
    return _join_on_blocking_keys(
        queries.toDF("query"), targets.toDF("target"), max_bucket_size
    ).distinct()


def find_closest_targets(
    queries: DataFrame, targets: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``query, n_edits, precedence, target`` for each query's closest match (see :func:`find_fuzzy_matches`).

    ``targets`` has a string column and a precedence column; ties go to the lowest precedence. Each task
    partially aggregates matches as it verifies them, so the pairs are never materialized or shuffled.
    """
    matches = _join_on_blocking_keys(
        queries.toDF("query"), targets.toDF("target", "precedence"), max_bucket_size
    )
    best_match = F.min(F.struct("n_edits", "precedence", "target")).alias("best")
    return matches.groupBy("query").agg(best_match).select("query", "best.*")


def _join_on_blocking_keys(
    queries: DataFrame, targets: DataFrame, max_bucket_size: int
) -> DataFrame:
    """Return both sides' columns and ``n_edits`` for each matching pair, once per shared blocking key."""
    probes, index = _init_blocking_keys(queries, "query"), _init_blocking_keys(
        targets, "target"
    )
    matches = []
    while True:
        index = materialize(_extend_blocking_keys(index, targets.columns, [(0, 0)]))
        key_stats = index.groupBy("key").agg(
            F.count("*").alias("n_targets"), F.max(F.length("rest")).alias("length")
        )
        probes = materialize(
            skew_join(
                _extend_blocking_keys(probes, queries.columns, _LENGTH_DELTAS),
                key_stats,
                "key",
            ).distinct()
        )
        # A remainder of at most MAX_EDITS characters may be edited entirely, so it cannot refine the key.
        splittable = probes.filter(
            (F.col("n_targets") > max_bucket_size) & (F.col("length") > MAX_EDITS)
        )
        hot_keys = (
            splittable.groupBy("key")
            .count()
            .filter(F.col("count") > max_bucket_size)
            .select("key")
        )
        if hot_keys.isEmpty():
            matches.append(_verify_candidates(probes, index))
            return reduce(DataFrame.union, matches)
        matches.append(
            _verify_candidates(
                *(
                    skew_join(side, hot_keys, "key", "left_anti")
                    for side in (probes, index)
                )
            )
        )
        probes, index = (
            skew_join(side, hot_keys, "key", "left_semi") for side in (probes, index)
        )


def _init_blocking_keys(df: DataFrame, text_column: str) -> DataFrame:
    deduplicated = repartition_if_small(df.dropna(subset=text_column)).distinct()
    return deduplicated.select(
        "*", F.lit(0).alias("key"), F.col(text_column).alias("rest")
    )


def _extend_blocking_keys(
    df: DataFrame, passthrough_columns: list[str], length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash the three unedited segments of ``rest`` into ``key``, and keep the other two as the new ``rest``.

    Each string yields one row per combination of two edited segments and their length deltas.
    Segment boundaries are based on the length of the string before those edits.
    """
    patterns = F.expr(
        f"array({', '.join(f'struct{edited + deltas}' for edited in _EDITED_PART_COMBINATIONS for deltas in length_deltas)})"
    )
    pattern_columns = ("first_gap", "second_gap", "first_growth", "second_growth")
    first_segment, second_segment, first_delta, second_delta = map(
        F.col, pattern_columns
    )
    original_length = F.length("rest") - first_delta - second_delta

    def get_segment_start(segment: Column) -> Column:
        return F.floor(segment * original_length / PARTS).cast("int")

    offsets = [
        F.lit(0),
        get_segment_start(first_segment),
        get_segment_start(first_segment + 1) + first_delta,
        get_segment_start(second_segment) + first_delta,
        get_segment_start(second_segment + 1) + first_delta + second_delta,
        F.length("rest"),
    ]
    prefix, first_edited, middle, second_edited, suffix = (
        F.col("rest").substr(start + 1, end - start) for start, end in pairwise(offsets)
    )
    key = F.xxhash64(
        "key", original_length, first_segment, second_segment, prefix, middle, suffix
    )
    return (
        df.select(
            *passthrough_columns,
            "key",
            "rest",
            F.inline(patterns).alias(*pattern_columns),
        )
        .filter(
            (original_length >= 0)
            & (offsets[2] >= offsets[1])
            & (offsets[4] >= offsets[3])
        )
        .select(
            *passthrough_columns,
            key.alias("key"),
            F.concat(first_edited, second_edited).alias("rest"),
        )
    )


def _verify_candidates(probes: DataFrame, index: DataFrame) -> DataFrame:
    candidates = many_to_many_join(
        probes.select("key", "query"), index.drop("rest"), "key"
    ).drop("key")
    scored_pairs = candidates.withColumn(
        "n_edits", F.levenshtein("query", "target", MAX_EDITS)
    )
    return scored_pairs.filter(F.col("n_edits") >= 0)
