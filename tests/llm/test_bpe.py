"""Test chunked BPE encoding against an unchunked reference, and the encode/decode round trip."""

import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from ratinglens.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    "re",
    " ",
    "  ",
    "\n",
    "\t ",
    "word",
    " é",
    "123",
    "!?",
    "\U0001f4da",
    "語",
    "\u00a0",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def whole(vocabulary):
    ranks = vocabulary.ranks
    encoding = tiktoken.Encoding(
        "whole", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("chunk_chars, overlap", [(37, 24), (16, 10)])
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, vocabulary, whole, chunk_chars, overlap
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(150))) for _ in range(200)
    ]
    texts += [
        f"{generate_text(1, 30)}{fragment * 200}{generate_text(2, 30)}"
        for fragment in ("a", " ", "'", "7", "\n ")
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS, *[(None, texts[-1])] * 2]
    encoded = bpe.encode(documents(spark, rows), vocabulary, chunk_chars, overlap)
    assert_rows(encoded, [(doc_id, whole(text)) for doc_id, text in rows])


def test_digests_match_token_ids_and_original_bytes(spark, whole):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [(1, generate_text(3, 100_000)), *EDGE_CASE_DOCUMENTS]
    expected = [
        (
            doc_id,
            len(whole(text)),
            sha256(",".join(map(str, whole(text)))),
            sha256(text or ""),
        )
        for doc_id, text in rows
    ]
    assert_rows(queries.token_digests(documents(spark, rows)), expected)


def test_text_without_split_points_round_trips(spark, vocabulary):
    text = " " * 1_200_000 + "end"
    encoded = bpe.encode(documents(spark, [(1, text)]), vocabulary)
    assert encoded.select(bpe.decode("ids", vocabulary) == text.encode()).first()[0]


def test_long_text_with_unsplittable_prefix_matches_reference(spark, vocabulary, whole):
    text = f"{'-' * 20_000} {generate_text(4, 100_000)}"
    assert_rows(
        bpe.encode(documents(spark, [(1, text)]), vocabulary), [(1, whole(text))]
    )


def test_decode_returns_raw_bytes_or_null(spark, vocabulary):
    token_id_lists = [[vocabulary.ranks[b"\xf0"]], [], None, [10**6], [-1], [None]]
    decoded = (
        bpe.decode(F.lit(ids).cast("array<int>"), vocabulary) for ids in token_id_lists
    )
    assert tuple(spark.range(1).select(*decoded).first()) == (
        b"\xf0",
        b"",
        None,
        None,
        None,
        None,
    )


def test_encode_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
