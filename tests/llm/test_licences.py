"""Test licence detection on synthetic notices."""

import re

import pytest

from ratinglens.llm import queries
from ratinglens.llm.licence_rules import RULES
from ratinglens.llm.licences import scan_licences
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
)
from tests.support import assert_rows, collect_rows, write_table

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

NOTICES = {
    "Under the GNU Lesser General Public License, version 3.": ["lgpl-3.0"],
    "GNU General Public Licence v2 or the MIT License": ["gpl-2.0", "mit"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": [
        "ofl-1.1"
    ],
    "This file is not licensed under the GPL 3.0": [],
    "© 2021 Verlag. Alle Rechte vorbehalten.": ["copyright", "reserved"],
    "Er kam mit dem Zug in die public library": [],
}


def compute_reference_phrase_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.fixture(scope="module")
def detections(spark):
    rows = collect_rows(scan_licences(documents(spark, enumerate(NOTICES))))
    return {list(NOTICES)[doc_id]: doc_detections for doc_id, _, doc_detections in rows}


@pytest.mark.parametrize("notice", NOTICES)
def test_most_specific_rule_takes_precedence(detections, notice):
    assert [
        detection["label"] for detection in detections[notice] if not detection["base"]
    ] == NOTICES[notice]


def test_every_rule_pattern_compiles_and_contains_its_keyword():
    assert len(set(RULES)) == len(RULES) > 250
    for rule in RULES:
        assert rule.keyword in re.compile(rule.pattern).pattern


def test_query_reports_every_base_phrase(spark, tmp_path):
    texts = [
        *NOTICES,
        "cc by CC_BY; ALL\nRIGHTS\treserved",
        "cc byé, all rights\u00a0reserved, acc by",
    ]
    rows = [
        *enumerate(texts),
        (99, f"{generate_text(1, 100_000)} all rights reserved"),
        *EDGE_CASE_DOCUMENTS,
    ]
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    result = queries.licence_labels(spark, str(tmp_path)).toArrow()
    assert_rows(
        result.drop_columns(["labels", "score"]),
        [(doc_id, *compute_reference_phrase_matches(text)) for doc_id, text in rows],
    )
    for *_, base_labels, labels, score in collect_rows(result):
        assert set(filter(None, base_labels.split(","))) <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0


def test_empty_input_returns_no_detections(spark):
    assert scan_licences(documents(spark, [])).collect() == []
