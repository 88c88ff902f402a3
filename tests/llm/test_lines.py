"""Test line deduplication against a brute-force reference that tracks every run of lines."""

import random

import pytest
from pyspark.sql import functions as F

from ratinglens.llm.lines import (
    MinRunLength,
    delete_repeated_lines,
    repeated_line_report,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    documents,
    generate_text,
)
from tests.support import assert_rows


def compute_reference_report(texts, min_run_length):
    seen_runs = set()
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        non_blank_lines = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        deleted, line_numbers = set(), [
            *(line_no for line_no, _ in non_blank_lines),
            len(lines),
        ]
        for start in range(len(non_blank_lines)):
            for end in range(start, len(non_blank_lines)):
                run = tuple(line for _, line in non_blank_lines[start : end + 1])
                if run in seen_runs and (
                    len(run) >= min_run_length.lines
                    or len(" ".join(run).split()) >= min_run_length.words
                ):
                    deleted.update(range(line_numbers[start], line_numbers[end + 1]))
                seen_runs.add(run)
        yield doc_id, "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        ), len(lines), len(deleted)


@pytest.mark.parametrize(
    "session, least",
    [
        ("no_broadcast", MinRunLength()),
        ("spark", MinRunLength(5, 70)),
        ("spark", MinRunLength(1)),
    ],
)
def test_removes_only_later_duplicates_of_long_runs_without_python_udfs(
    request, scratch_tables, session, least
):
    rng = random.Random(2)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "c d",
        "e",
        generate_text(1, 26),
        generate_text(2, 24),
        generate_text(3, 49),
        generate_text(4, 50),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 14))) for _ in range(300)]
    texts += [f"{i}\nhot\nrun\nof lines\n{i}" for i in range(1500)]
    report_df = repeated_line_report(
        documents(request.getfixturevalue(session), enumerate(texts)), least
    )
    assert_rows(report_df, compute_reference_report(texts, least))
    assert_native_plan(report_df, scratch_tables)


def test_preserves_columns_and_updates_n_chars_for_edge_case_rows(spark):
    run = "one\ntwo\nthree"
    long_run = "\n".join(map(str, range(30_000)))
    cases = [
        (1, run, run),
        (1, run, run),
        (None, f"{run}\nown", "own"),
        (2, f"{long_run}\n{long_run}", long_run),
        (3, run, ""),
    ]
    cases += [(doc_id, text, text) for doc_id, text in EDGE_CASE_DOCUMENTS]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, text, _ in cases]
    ).withColumn("n_chars", F.lit(-1))
    expected = [
        (
            doc_id,
            expected_text,
            *CONFLICTING_COLUMNS,
            -1 if expected_text == text else len(expected_text),
        )
        for doc_id, text, expected_text in cases
    ]
    assert_rows(delete_repeated_lines(docs_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_lines(documents(spark, [])).isEmpty()
