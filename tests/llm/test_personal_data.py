"""Test PII span detection. All addresses and numbers here are synthetic test data."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ratinglens.llm import queries
from ratinglens.llm.mentions import PII_KINDS, mentions_in
from ratinglens.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
)
from tests.support import assert_rows, make_df, collect_rows, write_table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    " ",
    "-",
    "+",
    "(",
    ")",
    "1",
    "0255",
    "256",
    "1.2.",
    "b.io",
    "4111 1111",
    "+49 30",
]


def holds(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(map(int, str(digit * (1 + i % 2))))
        for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def compute_reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [(kind, *match.span()) for kind, match in matches if holds(kind, match[0])]


def discovered(pii_df, rows):
    text_by_id = dict(rows)
    return {
        (span["kind"], text_by_id[doc_id][span["start"] : span["end"]])
        for doc_id, spans in collect_rows(pii_df)
        for span in spans
        if span["discovered"]
    }


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert [
        mention[:3] for mention in mentions_in(text) if mention[0]
    ] == compute_reference_spans(text)


def test_scans_long_repetitive_input_in_linear_time():
    for fragment in ("a", "1", "1.", "a@", "+1 ", "a-"):
        assert (
            mentions_in(f"{fragment * 100_000} ann@example.org")[0][3]
            == "ann@example.org"
        )


def test_query_counts_and_hashes_rule_based_spans(spark, tmp_path):
    rows = [
        (
            1,
            "\U0001f4da +1 (555) 010-0199, 4111-1111-1111-1111, 4111111111111112, 192.0.2.1, 192.0.2.256",
        ),
        *[(2, "ann@example.org and bo@192.0.2.7")] * 2,
        (None, f"{generate_text(1, 50_000)} cy@example.net"),
        *EDGE_CASE_DOCUMENTS,
    ]
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    expected = []
    for doc_id, text in rows:
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in compute_reference_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, PII_KINDS),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows(queries.personal_data_spans(spark, str(tmp_path)), expected)


def test_bootstraps_identifiers_and_context_patterns_iteratively(no_broadcast):
    local_numbers = [f"555-01{number:02d}" for number in range(20)]
    texts = [
        f"{generate_text(number, 3)} call me on +1 202 555 0{number} today"
        for number in range(100, 400)
    ]
    texts += [f"call me on {number} today" for number in local_numbers] + [
        f"our fax: {number} only" for number in local_numbers
    ]
    texts += [
        "our fax: 020 7946 0958 only",
        "ring 020 7946 0958",
        "order 123456789 has shipped",
        "on 2024-03-01 we",
    ]
    texts += [f"customer number K-{number} pays" for number in range(1000, 1012)]
    known_values_df = make_df(
        no_broadcast,
        "kind string, value string",
        [("customer", f"K-{number}") for number in range(1000, 1011)],
    )
    rows = list(enumerate(texts))
    pii_df = find_personal_data(documents(no_broadcast, rows), known_values_df)
    expected_phones = {
        ("phone", number) for number in (*local_numbers, "020 7946 0958")
    }
    assert discovered(pii_df, rows) == expected_phones | {
        ("customer", f"K-{number}") for number in range(1000, 1012)
    }


def test_matches_known_values_of_any_format_except_inside_words_or_rule_based_spans(
    spark,
):
    known_values = [
        ("name", "Ann Example"),
        ("handle", "ann"),
        ("pin", "4711"),
        ("pin", ""),
        ("pin", None),
        (None, "to"),
    ]
    rows = [
        (1, "\U0001f4da Ann Example, or ann"),
        (2, "4711 or 47110 to ann@example.org"),
        (3, "Ann Examples, joann"),
    ]
    known_values_df = make_df(spark, "kind string, value string", known_values)
    pii_df = find_personal_data(
        documents(spark, rows + EDGE_CASE_DOCUMENTS), known_values_df
    )
    spans_df = pii_df.selectExpr("doc_id", "inline(spans)").select(
        "doc_id", "kind", "start", "end"
    )
    assert_rows(
        spans_df,
        [
            (1, "name", 2, 13),
            (1, "handle", 18, 21),
            (2, "pin", 0, 4),
            (2, "email", 17, 32),
        ],
    )


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
