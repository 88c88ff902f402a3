"""Group near-duplicate documents by SimHash (Charikar, STOC 2002).

Candidate pairs are generated with deletion-variant signatures. A fingerprint is split into about half
as many segments as the maximum Hamming distance, so a near-duplicate pair has a segment that differs
in at most one bit. Each segment is indexed once per bit, with that bit as a wildcard, so an equi-join
finds the pairs. At distance 4 the join keys are 22 bits long, compared with 13 for plain blocking.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.classes import (
    merge_components,
    min_by_component,
    replicate_to_tiles,
)
from ratinglens.llm.documents import (
    salted_shuffle_join,
    document_key,
    pack_keyed_rows,
    apply_text_udf,
)
from ratinglens.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_HASH_SEED = 42

# Number of shingle hashes per bit-counting batch.
_HASH_BATCH_SIZE = 32_768

# Number of tile rows compared against all of the tile's columns per batch.
_STRIPE = 32


def fingerprint(
    text: str | Column = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit SimHash: a bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` words
    forms a single shingle. The fingerprint is zero if the text is null or has no words.
    """

    def compute_simhash(text: str) -> int:
        words = text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    return apply_text_udf(compute_simhash, "bigint", text)


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each ``doc_id, text`` row, including duplicates.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the lowest id in the connected component. It is null only if every id in the
    component is null. Texts without words are grouped like any other.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = salted_shuffle_join(
        fingerprints,
        _find_canonical_documents(fingerprints, max_distance),
        "fingerprint",
    )
    return grouped.select(
        F.col("doc.id").alias("doc_id"),
        "fingerprint",
        F.col("lowest.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`group_by_simhash` component: the one with the lowest id, with all columns."""
    canonical_keys = _find_canonical_documents(
        _compute_fingerprints(docs, shingle_words), max_distance
    ).select(F.col("lowest").alias("doc"))
    # A key with a null row marks a document to retain, so the texts are shuffled only once.
    with_markers = pack_keyed_rows(docs).unionByName(
        canonical_keys, allowMissingColumns=True
    )
    # Break ties between rows with the same id and text using their other columns.
    canonical_row = F.min_by("row", F.to_json(F.col("row").dropFields("text")))
    flagged = with_markers.groupBy("doc").agg(
        canonical_row.alias("row"), F.bool_or(F.col("row").isNull()).alias("stays")
    )
    return flagged.filter("stays").select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    skew_threshold: int = 32,
    tile_size: int = 16_384,
) -> DataFrame:
    """Return ``source, target`` edges that connect all distinct fingerprints within ``max_distance`` bits.

    Signature buckets with more than ``skew_threshold`` fingerprints skip the self-join. Their members are
    compared in tiles of about ``tile_size`` per side, and each tile emits at most one edge per member.
    Neither setting affects the resulting connected components.
    """
    variants = F.array(
        *(
            F.struct(_bits_to_bigint(mask, "mask"), _bits_to_bigint(bit, "bit"))
            for mask, bit in _build_signature_masks(max_distance)
        )
    )
    signature = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    exploded = fingerprints.select("fingerprint", F.inline(variants))
    signatures = exploded.select(signature.alias("signature"), "fingerprint", "bit")
    bucket_sizes = (
        signatures.groupBy("signature")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = materialize(salted_shuffle_join(signatures, bucket_sizes, "signature"))

    small_buckets = members.filter(F.col("size") <= skew_threshold)
    sources = small_buckets.select(
        "signature", "bit", F.col("fingerprint").alias("source")
    )
    differing_bits = F.col("source").bitwiseXOR(F.col("target"))
    targets = small_buckets.select("signature", F.col("fingerprint").alias("target"))
    joined = sources.join(targets.hint("merge"), "signature").filter(
        (F.col("source") < F.col("target"))
        & (F.bit_count(differing_bits) <= max_distance)
        & (differing_bits.bitwiseAND(F.col("bit")) == F.col("bit"))
    )

    def find_spanning_edges(key: tuple, tile: pa.Table) -> pa.Table:
        values = tile["fingerprint"].to_numpy()
        parts = tile["part"].to_numpy()
        left, right = (np.flatnonzero(parts == part.as_py()) for part in key[1:])
        roots = np.arange(len(tile))
        for batch in np.array_split(left, len(left) // _STRIPE + 1):
            distances = np.bitwise_count(
                (values[batch, None] ^ values[right]).view(np.uint64)
            )
            rows, columns = np.nonzero(distances <= max_distance)
            roots = merge_components(roots, batch[rows], right[columns])
        non_root = roots != np.arange(len(tile))
        return pa.table({"source": values[non_root], "target": values[roots[non_root]]})

    n_parts = F.ceil(F.col("size") / tile_size)
    skewed_buckets = members.filter(F.col("size") > skew_threshold).withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), n_parts)
    )
    tiles = replicate_to_tiles(skewed_buckets, n_parts).groupBy(
        "signature", "low_part", "high_part"
    )
    return joined.select("source", "target").union(
        tiles.applyInArrow(find_spanning_edges, "source bigint, target bigint")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(
            document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )


def _find_canonical_documents(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to the ``lowest`` document key in its connected component."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("doc"))
    )
    return min_by_component(
        nodes, "fingerprint", "doc", find_near_duplicate_edges(nodes, max_distance)
    )


def _build_signature_masks(max_distance: int) -> list[tuple[int, int]]:
    """Return each signature's bitmask and the bit in which a pair must differ for that signature to emit it.

    A pair that matches on a whole segment shares all its variants, and only the first variant emits it.
    An even distance leaves one segment without wildcards: if all others differ in two bits, it must
    match exactly. That segment can be shorter because it produces one signature instead of many.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"The distance must lie between 0 and {_BITS // 2 - 1}.")
    n_wildcard_segments = (max_distance + 1) // 2
    exact_bits = (
        0 if max_distance % 2 else round(_BITS * 0.8 / (n_wildcard_segments + 0.8))
    )
    variants = [((1 << exact_bits) - 1, 0)] if exact_bits else []
    for segment in range(n_wildcard_segments):
        bits = [
            1 << position
            for position in range(exact_bits + segment, _BITS, n_wildcard_segments)
        ]
        variants += [(sum(bits) - bit, 0 if bit == bits[0] else bit) for bit in bits]
    return variants


def _bits_to_bigint(bits: int, name: str) -> Column:
    return F.lit(np.uint64(bits).view(np.int64).item()).cast("bigint").alias(name)
