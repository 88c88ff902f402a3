"""Sliding-window SimHashes of words and a Hamming distance join, using only DataFrame functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 64


def with_simhashes(df: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Replace ``hashes`` with ``size_no, simhash``, one row per odd-sized window beginning at ``start``.

    A bit is set if it is set in most of the window's hashes; positions past the end count as zeros. All
    64 bits are counted in parallel by a bit-sliced counter, whose k-th column holds bit k of each count.
    This takes a few bitwise operations per word in generated code, and all window sizes share the counter.
    """
    passthrough_cols = [name for name in df.columns if name != "hashes"]

    def build_hash_expr(offset: int) -> str:
        return f"coalesce(get(hashes, start + {offset}), 0)"

    # The counter stores the margin of ones over zeros in inverted two's complement, so its top digit is the majority.
    digits = [build_hash_expr(0)]
    majority_by_size = {1: build_hash_expr(0)}
    for n_pairs in range(1, max(window_sizes) // 2 + 1):
        first_hash = build_hash_expr(2 * n_pairs - 1)
        second_hash = build_hash_expr(2 * n_pairs)
        digits += digits[-1:] * (n_pairs.bit_length() + 1 - len(digits))
        carry = f"~({first_hash} ^ {second_hash})"
        updated_digits = {}
        for position, digit in enumerate(digits):
            updated_digits[f"digit_{n_pairs}_{position}"] = F.expr(
                f"{digit} ^ ({carry})"
            )
            carry = f"({carry}) & ({digit} ^ {first_hash})"
        df, digits = df.withColumns(updated_digits), list(updated_digits)
        majority_by_size[2 * n_pairs + 1] = digits[-1]
    simhashes = F.array(*(F.expr(majority_by_size[size]) for size in window_sizes))
    return df.select(
        *passthrough_cols, F.posexplode(simhashes).alias("size_no", "simhash")
    )


def join_within_radius(
    probes_df: DataFrame, items_df: DataFrame, radius: int, slice_rows: int
) -> list[DataFrame]:
    """Join each ``simhash`` to every ``item_simhash`` with the same ``size_no`` within Hamming distance ``radius``.

    Uses multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012). The bits are split into enough
    blocks that every matching pair has a block differing in at most one bit. The materialized ``items_df``
    is indexed by each block and all its single-bit flips. The index is broadcast in slices of about
    ``slice_rows`` rows, and one DataFrame is returned per slice. A pair appears once per matching block.
    """
    n_blocks = max(radius // 2 + 1, 2)
    blocks = [
        range(_BITS * block // n_blocks, _BITS * (block + 1) // n_blocks)
        for block in range(n_blocks)
    ]
    keys = _block_keys("item_simhash", blocks)
    flip_masks = [[0, *(1 << bit for bit in range(len(block)))] for block in blocks]
    entries = F.array(
        *(
            F.struct(key, F.lit(masks).cast("array<bigint>"))
            for key, masks in zip(keys, flip_masks)
        )
    )
    n_slices = max(
        math.ceil(items_df.count() * sum(map(len, flip_masks)) / slice_rows), 1
    )
    probes_df = probes_df.withColumn(
        "block_key", F.explode(F.array(*_block_keys("simhash", blocks)))
    )
    within_radius = (
        F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_simhash"))) <= radius
    )

    def join_slice(slice_no: int) -> DataFrame:
        index_df = (
            items_df.filter(
                F.pmod(F.xxhash64(*items_df.columns), F.lit(n_slices)) == slice_no
            )
            .select("*", F.inline(entries).alias("block", "changes"))
            .withColumn("change", F.explode("changes"))
            .withColumn("block_key", F.col("block").bitwiseXOR(F.col("change")))
            .drop("size_no", "block", "changes", "change")
        )
        return (
            probes_df.join(F.broadcast(index_df), "block_key")
            .filter(within_radius)
            .drop("block_key")
        )

    return [join_slice(slice_no) for slice_no in range(n_slices)]


def _block_keys(simhash_col: str, blocks: Sequence[range]) -> list[Column]:
    """Build one join key per block, packing the window size index and block index above the block's bits."""
    stride = 2 ** max(map(len, blocks))
    return [
        (F.col("size_no").cast("bigint") * len(blocks) + block_no) * stride
        + F.shiftrightunsigned(simhash_col, block.start).bitwiseAND(
            F.lit(2 ** len(block) - 1)
        )
        for block_no, block in enumerate(blocks)
    ]
