"""Test SimHash grouping against bit-by-bit reference fingerprints and a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ratinglens.llm import queries, simhash
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    find_connected_components,
    documents,
    generate_text,
)
from tests.support import assert_rows, make_df, collect_rows, write_table


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_query_matches_brute_force_pairwise_comparison(no_broadcast, tmp_path):
    texts = [
        generate_text(seed, 400 + 3 * step) for seed in range(6) for step in range(12)
    ]
    texts += [
        "one",
        "One\x0btwo",
        "one two three four five",
        "a b " * 40,
        generate_text("long", 40_000),
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        *((100 + i, "the same text") for i in range(700)),
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    roots = find_connected_components(
        len(rows), find_near_duplicate_pairs(fingerprints, 4)
    )
    assert len(set(roots[:72])) < 30 < len(set(fingerprints[:72]))
    expected = [
        (doc_id, f"{fingerprint:016x}", rows[root][0])
        for (doc_id, _), fingerprint, root in zip(rows, fingerprints, roots)
    ]
    assert_rows(queries.simhash_duplicates(no_broadcast, str(tmp_path)), expected)


@pytest.mark.parametrize("distance, crowd", [(4, 32), (4, 1), (3, 32), (1, 2)])
def test_near_duplicate_edges_yield_exact_connected_components(spark, distance, crowd):
    rng = np.random.default_rng(distance)
    centres = rng.integers(-(2**63), 2**63, 120).tolist()

    def flip_random_bits(value, n_bits):
        return value ^ np.packbits(rng.permutation(64) < n_bits).view(np.int64).item()

    neighbours = [
        flip_random_bits(centre, distance + i % 2) for i, centre in enumerate(centres)
    ]
    fingerprints = sorted(
        {
            *centres,
            *neighbours,
            *(flip_random_bits(centres[0], i % 6) for i in range(40)),
        }
    )
    edges_df = simhash.find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", zip(fingerprints)),
        distance,
        crowd,
        tile_size=8,
    )
    actual = find_connected_components(
        len(fingerprints),
        [tuple(map(fingerprints.index, edge)) for edge in collect_rows(edges_df)],
    )
    assert actual == find_connected_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text("original", 3000)
    rows = [
        (5, f"{text} more"),
        (7, text.upper()),
        (None, text),
        (6, generate_text("other", 50)),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = [rows[0], rows[3], *(EDGE_CASE_DOCUMENTS[i] for i in (0, 4, 5, 7, 8))]
    assert_rows(
        simhash.drop_near_duplicates(documents(spark, rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_by_simhash(documents(spark, [])).isEmpty()
