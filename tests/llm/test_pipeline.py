"""Test the five-stage pipeline end to end on a synthetic corpus with one injected case per stage."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_rows, write_table

FOOTER = "first line\nsecond line\nthird line"
ITEM = generate_text("item", 30)
ESSAY = generate_text("essay", 3000)

LABELLED_DOCUMENTS = [
    (100 + i, f"{generate_text(i, 20)}{' you fool' * (i < 20)}") for i in range(80)
]
INJECTED_DOCUMENTS = [
    (1, f"{generate_text('one', 20)}\n{FOOTER}"),
    (2, f"{generate_text('two', 20)}\n{FOOTER}"),
    (3, ESSAY),
    (4, f"{ESSAY} again"),
    (5, f"{generate_text('five', 20)} {ITEM}"),
    (6, f"{generate_text('six', 20)} fool"),
]
# Documents with no words form a single duplicate group, so only the first is retained.
EXPECTED_DOCUMENTS = [
    INJECTED_DOCUMENTS[0],
    (2, generate_text("two", 20)),
    INJECTED_DOCUMENTS[2],
    *LABELLED_DOCUMENTS[20:],
    *(EDGE_CASE_DOCUMENTS[i] for i in (0, 4, 5, 7, 8)),
]


@pytest.mark.parametrize(
    "rows, kept",
    [
        (
            INJECTED_DOCUMENTS + LABELLED_DOCUMENTS + EDGE_CASE_DOCUMENTS,
            EXPECTED_DOCUMENTS,
        ),
        ([], []),
    ],
    ids=["planted", "empty"],
)
def test_each_stage_processes_previous_stage_output(spark, tmp_path, rows, kept):
    write_table(
        tmp_path / "documents.parquet",
        f"{DOCUMENTS_SCHEMA}, n_chars bigint, doc string, row int",
        rows,
    )
    labels = [(doc_id, int("fool" in text)) for doc_id, text in LABELLED_DOCUMENTS]
    write_table(tmp_path / "labels.parquet", "doc_id bigint, toxic int", labels)
    write_table(
        tmp_path / "benchmark.parquet", "item_id bigint, text string", [(1, ITEM)]
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows(
        result_df,
        [
            (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
            for doc_id, text in kept
        ],
    )
