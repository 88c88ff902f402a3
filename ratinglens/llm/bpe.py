"""Byte-level BPE encoding and decoding.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. Split patterns have no
lookbehind, so once two chunks agree on one pre-token boundary in their overlap they agree on all
later ones. Splitting at these shared boundaries (the ``seam`` column) gives segments that can be encoded
independently, with the same token ids as encoding the whole text in one task.
"""

import base64
import json
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.llm.documents import bind, document_key, apply_text_udf, sanitize_text
from ratinglens.session import limit_text_batches

# Pre-tokeniser pattern of the public 50k vocabularies: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum distance at which a character can affect a pre-token boundary.
_BOUNDARY_MARGIN_CHARS = 4

# tiktoken's regex engine overflows its stack on longer runs of whitespace.
_MAX_WHITESPACE_RUN = 500_000
_WHITE_SPACE = regex.compile(r"\s\s+")


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-id mapping and its pre-tokeniser pattern. A token's id is also its merge rank."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            },
            pattern,
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Encode each ``doc_id, text`` row as ``doc_id, ids``, preserving duplicate rows and null document ids.

    Null or empty text yields no tokens, and special tokens are not recognised. Chunk and overlap sizes
    do not affect the result. Segments between shared boundaries are encoded in their chunk's partition,
    and the remainder is encoded after grouping by document. Single-chunk texts are not shuffled.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    limit_text_batches(docs.sparkSession)
    is_single_chunk = (
        F.coalesce(F.octet_length("text"), F.lit(0)) <= chunk_chars + overlap
    )
    chunks = _split_into_chunks(docs.filter(~is_single_chunk), chunk_chars, overlap)
    boundaries = chunks.select(
        "doc",
        "chunk_no",
        _find_overlap_boundaries(vocabulary.pattern, chunk_chars, overlap).alias(
            "edges"
        ),
    )
    aligned_chunks = chunks.join(
        _resolve_chunk_boundaries(boundaries, chunk_chars, overlap).hint(
            "shuffle_hash"
        ),
        ["doc", "chunk_no"],
    )

    segment = F.substring("chunk", F.col("start") + 1, F.col("length"))
    is_closed = F.col("closed")
    empty = F.lit("")
    encode_udf = _build_encoder(vocabulary)
    parts = aligned_chunks.withColumns(
        {
            "ids": encode_udf(F.when(is_closed, segment).otherwise(empty)),
            "rest": F.when(is_closed, empty).otherwise(segment),
        }
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("chunk_no", "ids", "rest"))
    ).alias("parts")
    chunked_docs = (
        parts.groupBy("doc", "copies")
        .agg(sorted_parts)
        .select(
            F.explode(F.array_repeat("doc.id", F.col("copies").cast("int"))).alias(
                "doc_id"
            ),
            F.flatten("parts.ids").alias("ids"),
            F.array_join("parts.rest", "").alias("rest"),
        )
    )
    single_chunk_docs = docs.filter(is_single_chunk).select(
        "doc_id", F.array().cast("array<int>"), sanitize_text()
    )
    return chunked_docs.union(single_chunk_docs).select(
        "doc_id", F.concat("ids", encode_udf("rest")).alias("ids")
    )


def decode(token_ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to their concatenated raw bytes. Returns null for a null array or an unknown id.

    A token may end mid-character, so only a complete text is guaranteed to decode to valid UTF-8.
    """
    tokens_by_id = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    tokens_json = json.dumps(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)]
    )
    # array_join only accepts strings. The cast is safe because Spark strings preserve arbitrary bytes.
    tokens = F.from_json(F.lit(tokens_json), "array<binary>").cast("array<string>")

    def concat_tokens(parts: Column) -> Column:
        # Tokens are never empty, so array_contains returns null if and only if a part is null.
        return F.when(
            F.array_contains(parts, "").isNotNull(),
            F.array_join(parts, "").cast("binary"),
        )

    return bind(F.transform(token_ids, lambda rank: F.get(tokens, rank)), concat_tokens)


def _split_into_chunks(docs: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Return ``doc, chunk_no, chunk, copies``, repartitioned by chunk. Duplicate rows are encoded only once."""

    def split_text(text: str) -> list[str]:
        starts = range(0, max(len(text) - overlap, 1), chunk_chars)
        return [text[start : start + chunk_chars + overlap] for start in starts]

    chunks = docs.select(
        document_key(),
        F.posexplode(apply_text_udf(split_text, "array<string>")).alias(
            "chunk_no", "chunk"
        ),
    )
    return (
        chunks.repartition("doc", "chunk_no")
        .groupBy("doc", "chunk_no", "chunk")
        .agg(F.count("*").alias("copies"))
    )


def _find_overlap_boundaries(pattern: str, chunk_chars: int, overlap: int) -> Column:
    """Return the pre-token boundaries in a chunk's ``head`` and ``tail`` overlaps, as offsets into each."""
    pre_token_regex = regex.compile(pattern)

    def find_boundaries(chunk: str) -> tuple[list[int], ...]:
        starts = [match.start() for match in pre_token_regex.finditer(chunk)]
        return tuple(
            [
                pos - origin
                for pos in starts
                if _BOUNDARY_MARGIN_CHARS
                <= pos - origin
                < overlap - _BOUNDARY_MARGIN_CHARS
                and _is_safe_boundary(chunk, pos)
            ]
            for origin in (0, chunk_chars)
        )

    return apply_text_udf(
        find_boundaries, "struct<head: array<int>, tail: array<int>>", "chunk"
    )


def _is_safe_boundary(chunk: str, pos: int) -> bool:
    """Return whether a segment ending at ``pos`` is guaranteed to pre-tokenise as it does in the full text.

    Whitespace splitting depends on lookahead, and regex engines disagree on recently added Unicode letters.
    """
    context = chunk[pos - _BOUNDARY_MARGIN_CHARS : pos + 1]
    return not chunk[pos - 1].isspace() and all(
        unicodedata.category(char) != "Cn" for char in context
    )


def _resolve_chunk_boundaries(
    boundaries: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return each segment's ``start`` and ``length``, and whether it ends at a shared boundary (``closed``).

    If one pre-token spans an entire overlap, later chunks cannot be confirmed to align with the first,
    so all subsequent boundaries in that text are discarded.
    """
    chunk_window = Window.partitionBy("doc").orderBy("chunk_no")
    shared_boundary = F.array_min(
        F.array_intersect(F.lag("edges.tail").over(chunk_window), "edges.head")
    )
    candidates = boundaries.withColumn(
        "seam", F.when(F.col("chunk_no") == 0, 0).otherwise(shared_boundary)
    )
    confirmed = candidates.withColumn(
        "seam",
        F.when(F.bool_and(F.col("seam").isNotNull()).over(chunk_window), F.col("seam")),
    )
    start = F.coalesce("seam", F.lit(0))
    end = chunk_chars + F.lead(start, 1, overlap).over(chunk_window)
    is_closed = F.lead("seam").over(chunk_window).isNotNull()
    return confirmed.select(
        "doc",
        "chunk_no",
        start.alias("start"),
        (end - start).alias("length"),
        is_closed.alias("closed"),
    )


def _has_overlong_run(text: str) -> bool:
    return len(text) > _MAX_WHITESPACE_RUN and any(
        len(run[0]) > _MAX_WHITESPACE_RUN for run in _WHITE_SPACE.finditer(text)
    )


def _build_encoder(vocabulary: Vocabulary) -> Callable[[str | Column], Column]:
    """Build an Arrow UDF that encodes a text segment as token ids."""
    ranks = vocabulary.ranks
    pattern = vocabulary.pattern

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @cache
        def get_encoding(split_pattern: str) -> tiktoken.Encoding:
            return tiktoken.Encoding(
                "ranks", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
            )

        def encode_text(text: str) -> np.ndarray:
            if text and not _has_overlong_run(text):
                return get_encoding(pattern).encode_to_numpy(text).view(np.int32)
            id_buffers = (
                get_encoding("(?s).+").encode_to_numpy(match[0]).tobytes()
                for match in regex.finditer(pattern, text)
            )
            return np.frombuffer(b"".join(id_buffers), np.int32)

        for batch in batches:
            yield pa.array(
                [encode_text(text.as_py()) for text in batch], pa.list_(pa.int32())
            )

    return F.arrow_udf(encode_batches, "array<int>")
