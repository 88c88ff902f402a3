"""Detect benchmark contamination in documents using only built-in DataFrame functions.

Each text is covered by sliding windows roughly the size of the benchmark items, each with a SimHash.
Hamming blocking finds all item windows within a given radius. Edits can push every window of a copy
beyond any useful radius, so items are also looked up by anchor shingles, at least one of which must
occur in any match. Candidates are then verified against the full item by exact weighted-shingle
similarity. Verification shuffles only the document shingles that also occur in the benchmark.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.llm.documents import document_key, pack_keyed_rows
from ratinglens.llm.hamming_windows import with_simhashes, join_within_radius
from ratinglens.operators.skew import many_to_many_join, skew_join
from ratinglens.sources.scratch import materialize

# Window sizes in words. Odd sizes prevent ties in SimHash bit votes. Longer items span multiple windows.
WINDOW_SIZES = (1, 3, 5, 7, 9, 13, 17, 23, 31, 41)

# Maximum stride of document windows, in words. Striding is safe because items are indexed at every offset.
_MAX_STRIDE = 4

# A word is a run of letters and digits. Kana and Han have no spaces, so each character counts as a word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"


@dataclass(frozen=True)
class ContaminationConfig:
    """Match criteria and search settings for contamination detection.

    Similarity is the weighted fraction of an item's shingles found in a document. A shingle has
    ``shingle_words`` words. Its weight is its character count divided by the number of items containing it,
    which down-weights shared prompts. ``radius`` is the maximum Hamming distance between window hashes; it
    affects cost but not results. Windows and shingles are broadcast in slices of about ``slice_rows`` narrow
    numeric rows, and the documents are scanned once per slice.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 7
    slice_rows: int = 2_000_000


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, similarity`` for each ``doc_id, text`` row.

    ``benchmark`` has columns ``item_id, text``. ``n_items`` is the number of items found in a document, and
    ``item_id`` and ``similarity`` describe the best match, with ties broken by lowest id. Clean
    documents have a null ``item_id`` and a similarity of 0.

    Matching ignores case, punctuation and whitespace. Every document that reaches the threshold is found,
    regardless of edits or gaps between the copied fragments. Null or empty texts never match, and
    neither do items shorter than one shingle.
    Items with identical words are deduplicated to their lowest id. Duplicate document rows are preserved.
    """
    best_match = F.min(
        F.struct((-F.col("similarity")).alias("negated"), "item_id")
    ).alias("closest")
    matches = (
        _find_contamination(docs, benchmark, config)
        .groupBy("doc")
        .agg(F.size(F.collect_set("item")).alias("n_items"), best_match)
    )
    return skew_join(
        docs.select(document_key()), materialize(matches), "doc", "left"
    ).select(
        F.col("doc.id").alias("doc_id"),
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        "closest.item_id",
        F.coalesce(-F.col("closest.negated"), F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` flags as contaminated, preserving all columns."""
    contaminated = materialize(
        _find_contamination(docs, benchmark, config).select("doc").distinct()
    )
    return skew_join(pack_keyed_rows(docs), contaminated, "doc", "left_anti").select(
        "row.*"
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return ``doc, item, item_id, similarity`` for each benchmark item found in a document."""
    tokenized_items = benchmark.select("item_id", _tokenize()).filter(
        F.size("words") >= config.shingle_words
    )
    distinct_items = tokenized_items.groupBy("words").agg(
        F.min("item_id").alias("item_id")
    )
    items = materialize(distinct_items.withColumn("item", F.xxhash64("words")))
    shingle_weights = materialize(_compute_shingle_weights(items, config))
    matched_shingles = materialize(
        _find_matching_shingles(docs, shingle_weights, config)
    )
    anchor_matches = many_to_many_join(
        matched_shingles, shingle_weights.filter("is_anchor"), "shingle"
    ).select("doc", "item")
    window_matches = materialize(_find_similar_windows(docs, items, config).distinct())
    candidates = materialize(
        window_matches.join(
            matched_shingles.select("doc").distinct(), "doc", "left_semi"
        )
        .union(anchor_matches)
        .distinct()
    )
    weighted_matches = many_to_many_join(candidates, shingle_weights, "item").join(
        matched_shingles, ["doc", "shingle"]
    )
    scores = weighted_matches.groupBy("doc", "item", "item_id").agg(
        F.round(F.sum("share"), 9).alias("similarity")
    )
    return scores.filter(F.col("similarity") >= config.threshold)


def _find_similar_windows(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return ``doc, item`` for each document window within the Hamming radius of an item window."""
    n_words = F.size("words")
    # Shortest span of an item, in words, that counts as contamination. A window must fit in it at any offset.
    min_span = (
        F.ceil((n_words - config.shingle_words + 1) * config.threshold - 1e-9)
        + config.shingle_words
        - 1
    )
    min_span = F.least(min_span, F.lit(WINDOW_SIZES[-1] + _MAX_STRIDE))
    span_lengths = items.agg(F.collect_set(min_span)).first()[0] or [1]
    stride = min(max(min(span_lengths) // 3, 1), _MAX_STRIDE)
    sizes = sorted(
        {
            max(size for size in WINDOW_SIZES if size + stride <= length + 1)
            for length in span_lengths
        }
    )

    item_window_size = F.array_max(
        F.filter(F.lit(sizes), lambda size: size + stride <= min_span + 1)
    )
    hashed = items.select(
        "item",
        n_words.alias("item_words"),
        item_window_size.alias("size"),
        _hash_words(),
    )
    starts = hashed.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("item_words") - F.col("size")))
    )
    item_windows = (
        with_simhashes(starts, sizes)
        .filter(F.col("size") == F.get(F.lit(sizes), "size_no"))
        .drop("size")
    )
    item_index = materialize(
        item_windows.select("item", "size_no", F.col("simhash").alias("item_simhash"))
    )

    hashed = docs.select(document_key(), _tokenize()).withColumn(
        "hashes", _hash_words()
    )
    starts = hashed.withColumn(
        "start", F.explode(F.sequence(F.lit(0), n_words, F.lit(stride)))
    )
    slices = join_within_radius(
        with_simhashes(starts, sizes), item_index, config.radius, config.slice_rows
    )
    return reduce(
        DataFrame.union, (matches.select("doc", "item") for matches in slices)
    )


def _find_matching_shingles(
    docs: DataFrame, shingle_weights: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return distinct ``doc, shingle`` rows that match the materialized ``shingle_weights`` by shingle hash."""
    starts = docs.select(document_key(), _tokenize()).withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("words")))
    )
    words = (
        F.get("words", F.col("start") + offset)
        for offset in range(config.shingle_words)
    )
    shingles = starts.select("doc", F.concat_ws(" ", *words).alias("shingle"))
    hashes = shingle_weights.select(F.xxhash64("shingle").alias("hash"))
    n_slices = max(math.ceil(shingle_weights.count() / config.slice_rows), 1)

    def match_slice(slice_no: int) -> DataFrame:
        slice_hashes = hashes.filter(
            F.pmod("hash", F.lit(n_slices)) == slice_no
        ).distinct()
        return shingles.join(
            F.broadcast(slice_hashes),
            F.xxhash64("shingle") == F.col("hash"),
            "left_semi",
        )

    return reduce(DataFrame.union, map(match_slice, range(n_slices))).distinct()


def _compute_shingle_weights(
    items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return ``item, item_id, shingle, share, is_anchor``, where ``share`` is the weight normalised per item.

    All shingles are anchors except the lowest-weighted ones whose cumulative share is below the threshold.
    """
    shingles = items.select("item", "item_id", _explode_shingles(config.shingle_words))
    weights = shingles.groupBy("shingle").agg(
        (F.length("shingle") / F.count("*")).alias("weight")
    )
    by_item = Window.partitionBy("item")
    share = (F.col("weight") / F.sum("weight").over(by_item)).alias("share")
    shingle_weights = skew_join(shingles, weights, "shingle").select(
        "item", "item_id", "shingle", share
    )
    cumulative_share = F.sum("share").over(by_item.orderBy("share", "shingle"))
    return shingle_weights.withColumn(
        "is_anchor", cumulative_share >= config.threshold - 1e-9
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD), 0
    ).alias("words")


def _hash_words() -> Column:
    return F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")


def _explode_shingles(shingle_words: int) -> Column:
    """Explode ``words`` into one row per distinct shingle."""
    starts = F.slice(
        "words", 1, F.greatest(F.size("words") - shingle_words + 1, F.lit(0))
    )
    shingles = F.transform(
        starts, lambda _, i: F.concat_ws(" ", F.slice("words", i + 1, shingle_words))
    )
    return F.explode(F.array_distinct(shingles)).alias("shingle")
