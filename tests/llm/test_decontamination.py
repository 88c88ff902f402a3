"""Test benchmark decontamination using injected leaks and brute-force reference results."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratinglens.llm import decontamination
from ratinglens.llm.decontamination import (
    ContaminationConfig,
    contamination_report,
    drop_contaminated,
)
from ratinglens.llm.hamming_windows import with_simhashes, join_within_radius
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    documents,
    generate_text,
)
from tests.support import assert_rows, make_df, collect_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    (n_words, generate_text(("item", n_words), n_words))
    for n_words in (14, 19, 25, 33, 45, 59, 300)
]


def around(seed, passage):
    return f"{generate_text((seed, 'before'), seed % 23)} {passage} {generate_text((seed, 'after'), seed % 7)}"


def similarity(item, text):
    words = item.split()
    shingles = {" ".join(words[start : start + 5]) for start in range(len(words) - 4)}
    return sum(
        len(shingle) for shingle in shingles if f" {shingle} " in f" {text} "
    ) / sum(map(len, shingles))


def test_window_simhash_is_bitwise_majority(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 50)
    sizes = [1, 3, 9, 17, 41]
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    windows_df = spark.createDataFrame(
        pa.table({"start": pa.array([0, 5, 30], pa.int32()), "hashes": [hashes] * 3})
    )
    expected = [
        (
            start,
            size_no,
            np.packbits(2 * bits[start : start + size].sum(axis=0) > size)
            .view(np.int64)
            .item(),
        )
        for start in (0, 5, 30)
        for size_no, size in enumerate(sizes)
    ]
    assert_rows(with_simhashes(windows_df, sizes), expected)


@pytest.mark.parametrize("radius", [0, 4, 7])
def test_block_join_finds_all_fingerprints_within_hamming_radius(spark, radius):
    rng = np.random.default_rng(radius)
    item_hashes = rng.integers(-(2**63), 2**63, 40).tolist()
    probe_hashes = [
        value ^ np.packbits(rng.permutation(64) < n_flipped).view(np.int64).item()
        for value in item_hashes * 5
        for n_flipped in range(10)
    ]
    slices = join_within_radius(
        make_df(spark, "simhash bigint", zip(probe_hashes)).withColumn(
            "size_no", F.lit(2)
        ),
        make_df(spark, "item_simhash bigint", zip(item_hashes)).withColumn(
            "size_no", F.lit(2)
        ),
        radius,
        slice_rows=1500,
    )
    actual = {
        pair
        for matches_df in slices
        for pair in collect_rows(matches_df.select("simhash", "item_simhash"))
    }
    assert len(slices) == 2
    assert actual == {
        (a, b)
        for a in probe_hashes
        for b in item_hashes
        if ((a ^ b) % 2**64).bit_count() <= radius
    }


def test_detects_leaks_at_any_offset_without_python_udfs(no_broadcast, scratch_tables):
    leaks = [
        (100 * item_id + shift, item_id, text)
        for item_id, text in BENCHMARK_ITEMS
        for shift in range(6)
    ]
    rows = [(doc_id, around(doc_id, text)) for doc_id, _, text in leaks]
    expected = [(doc_id, True, 1, item_id, 1.0) for doc_id, item_id, _ in leaks]
    rows += [
        (1, BENCHMARK_ITEMS[0][1]),
        (2, BENCHMARK_ITEMS[1][1].upper().replace(" ", "!!\n")),
        (3, f"{BENCHMARK_ITEMS[3][1]} {BENCHMARK_ITEMS[2][1]}"),
    ]
    expected += [(1, True, 1, 14, 1.0), (2, True, 1, 19, 1.0), (3, True, 2, 25, 1.0)]
    rows += [
        (None, f"{generate_text('long', 200_000)} {BENCHMARK_ITEMS[4][1]}"),
        (1, BENCHMARK_ITEMS[0][1]),
    ]
    expected += [(None, True, 1, 45, 1.0), (1, True, 1, 14, 1.0)]
    clean_rows = [
        (4, " ".join(BENCHMARK_ITEMS[5][1].split()[:40])),
        (5, " ".join(BENCHMARK_ITEMS[5][1].split()[::-1])),
        *EDGE_CASE_DOCUMENTS,
    ]
    benchmark_df = make_df(
        no_broadcast,
        BENCHMARK_SCHEMA,
        [
            *BENCHMARK_ITEMS,
            (900, BENCHMARK_ITEMS[0][1]),
            (901, None),
            (None, ""),
            (902, "a text"),
        ],
    )
    report_df = contamination_report(
        documents(no_broadcast, rows + clean_rows), benchmark_df
    )
    assert_rows(
        report_df,
        expected + [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean_rows],
    )
    assert_native_plan(report_df, scratch_tables)


def test_detects_edited_copies_with_exact_similarity_and_high_recall(spark):
    items = [
        (item_id, generate_text(("edited", item_id), 30 + item_id % 30))
        for item_id in range(150)
    ]
    rows = []
    for item_id, item in items:
        words = item.split()
        edit_pos = item_id * 7 % len(words)
        words[edit_pos : edit_pos + (item_id % 3 > 0)] = ["changed"] * (item_id % 3 < 2)
        rows.append((item_id, around(item_id, " ".join(words))))
    report_df = contamination_report(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    actual = {
        doc_id: score
        for doc_id, contaminated, _, _, score in collect_rows(report_df)
        if contaminated
    }
    expected = {doc_id: similarity(items[doc_id][1], text) for doc_id, text in rows}
    assert (
        actual == pytest.approx({doc_id: expected[doc_id] for doc_id in actual})
        and min(actual.values()) >= 0.8
    )
    assert len(actual) >= 0.9 * sum(score >= 0.8 for score in expected.values())


def test_detects_short_item_with_insertion_in_lowest_weight_shingles(spark):
    # Synthetic items whose one-letter words have such low weight that a copy with a word inserted there is still a leak.
    items, rows = [], []
    for n_words in range(15, 24):
        words = [
            word * 4 for word in generate_text(("short", n_words), n_words).split()
        ]
        midpoint = n_words // 2
        words[midpoint - 4 : midpoint + 4] = [
            chr(0x4E00 + 8 * n_words + i // 4) for i in range(8)
        ]
        items.append((n_words, " ".join(words)))
        edited_text = " ".join([*words[:midpoint], "the", *words[midpoint:]])
        rows += [
            (10 * n_words + shift, f"{generate_text(shift, shift)} {edited_text}")
            for shift in range(4)
        ]
    expected = [
        (doc_id, True, 1, doc_id // 10, similarity(dict(items)[doc_id // 10], text))
        for doc_id, text in rows
    ]
    assert_rows(
        contamination_report(
            documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
        ),
        expected,
    )


def test_detects_all_copies_regardless_of_insertion_length(spark):
    # Synthetic items, each copied with a generated clause inserted at its midpoint.
    items = {
        n_words: generate_text(("parted", n_words), n_words)
        for n_words in range(28, 60, 4)
    }
    rows = []
    for n_words, n_inserted, shift in product(items, (5, 8, 200), range(4)):
        words = items[n_words].split()
        words.insert(n_words // 2, generate_text(("clause", n_words), n_inserted))
        rows.append((n_words, f"{generate_text(shift, shift)} {' '.join(words)}"))
    report_df = contamination_report(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items.items())
    )
    assert_rows(
        report_df,
        [
            (item_id, True, 1, item_id, similarity(items[item_id], text))
            for item_id, text in rows
        ],
    )


def test_detects_question_without_shared_prompt(spark):
    questions = [
        (item_id, generate_text(("question", item_id), 22 + item_id % 14))
        for item_id in range(56)
    ]
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (item_id, f"{generate_text(0, 16)} a b c d {text}")
            for item_id, text in questions
        ],
    )
    docs_df = documents(
        spark, [(item_id, around(item_id, text)) for item_id, text in questions]
    )
    report_df = contamination_report(docs_df, benchmark_df)
    assert_rows(
        report_df.select("doc_id", "item_id"),
        [(item_id, item_id) for item_id, _ in questions],
    )


def test_searches_every_index_slice(spark):
    item_id, text = BENCHMARK_ITEMS[-1]
    config = ContaminationConfig(shingle_words=2, slice_rows=100)
    items_df = spark.createDataFrame(
        pa.table({"item": [0], "item_id": [item_id], "words": [text.split()]})
    )
    shingle_weights = decontamination._compute_shingle_weights(items_df, config)
    assert (
        decontamination._find_matching_shingles(
            documents(spark, [(1, around(1, text))]), shingle_weights, config
        ).count()
        == 299
    )


def test_drop_contaminated_ignores_shared_prompt_and_preserves_columns(spark):
    prompt = generate_text("prompt", 50)
    items = [
        (item_id, f"{prompt} {generate_text(item_id, 6)}") for item_id in range(20)
    ]
    items += [(20, "only five words in all"), (21, "これは日本語の問題文です")]
    contaminated_rows = [
        (1, around(1, items[3][1])),
        (2, around(2, items[20][1])),
        (3, f"前置き{items[21][1]}。"),
    ]
    clean_rows = [
        (4, around(4, prompt)),
        (1, "another text under the id of a leak"),
        *EDGE_CASE_DOCUMENTS,
    ]
    decontaminated_df = drop_contaminated(
        documents(spark, contaminated_rows + clean_rows),
        make_df(spark, BENCHMARK_SCHEMA, items),
    )
    assert_rows(decontaminated_df, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows])


def test_handles_empty_documents_or_benchmark(spark):
    assert contamination_report(
        documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS[:1])
    ).isEmpty()
    assert drop_contaminated(
        documents(spark, EDGE_CASE_DOCUMENTS), make_df(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(EDGE_CASE_DOCUMENTS)
