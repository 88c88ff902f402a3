"""Scan texts for licences and rights notices with ordered signature rules.

Spark tokenizes each text and intersects its words with the rules' keywords as a prefilter. Only texts
containing a keyword are passed to the matcher, which evaluates only the rules for those keywords. When
one detection is nested in another, the earlier rule takes precedence, so "GNU Lesser General Public
License, version 3" is not also detected as GPL version 3. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ratinglens.llm.documents import bind, sanitize_text
from ratinglens.llm.licence_rules import EXCLUSION_LABEL, RULES, Rule

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

_DETECTIONS = pa.list_(
    pa.struct(
        {
            "label": "string",
            "first_word": "int64",
            "n_words": "int64",
            "confidence": "float64",
            "base": "bool",
        }
    )
)


def scan_licences(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id, n_words, detections`` for each ``doc_id, text`` row, including duplicates and null ids.

    Detections are ``label, first_word, n_words, confidence, base`` structs in text order, with zero-based
    word offsets. A detection is suppressed if a match of an earlier rule contains it. Base rules are
    exempt: they neither suppress nor are suppressed. A null or empty text has no words and no detections.
    """
    keywords = F.lit(sorted({rule.keyword for rule in rules})).cast("array<string>")

    def summarize_words(words: Column) -> Column:
        return F.array(
            F.struct(
                F.size(words).alias("n_words"),
                F.array_intersect(words, keywords).alias("keywords"),
            )
        )

    # Unlike the matcher, Spark also lowercases non-ASCII letters. This neither misses keywords nor shifts word boundaries.
    words = F.array_remove(F.split(F.lower("text"), _SEPARATORS), "")
    with_keywords = docs.select("doc_id", sanitize_text().alias("text")).select(
        "*", F.inline(bind(words, summarize_words))
    )
    detections = _build_matcher_udf(rules)(
        F.when(F.size("keywords") > 0, F.col("text").cast("binary")), "keywords"
    )
    return with_keywords.select(
        "doc_id", F.col("n_words").cast("bigint"), detections.alias("detections")
    )


def _build_matcher_udf(rules: Sequence[Rule]) -> Callable[..., Column]:
    rules_by_keyword = defaultdict(list)
    for priority, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append((priority, rule))

    def detect(text: pa.Scalar, keywords: list[str]) -> list[tuple]:
        candidate_rules = [
            rule for keyword in keywords for rule in rules_by_keyword[keyword]
        ]
        return (
            list(_resolve_overlaps(_find_matches(text.as_py(), candidate_rules)))
            if candidate_rules
            else []
        )

    def match(texts: pa.Array, keywords: pa.Array) -> pa.Array:
        return pa.array(map(detect, texts, keywords.to_pylist()), _DETECTIONS)

    return F.arrow_udf(match, from_arrow_type(_DETECTIONS))


def _find_matches(
    text: bytes, rules: Sequence[tuple[int, Rule]]
) -> Iterator[tuple[int, int, Rule, int]]:
    """Yield the first word offset, priority, rule and word count of each match."""
    normalized = b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode()
    padded = f" {normalized} "
    for priority, rule in rules:
        first_word = prev_offset = 0
        for match in re.finditer(f" (?:{rule.pattern})(?= )", padded, re.ASCII):
            first_word += padded.count(" ", prev_offset, match.start())
            prev_offset = match.start()
            yield first_word, priority, rule, match[0].count(" ")


def _resolve_overlaps(matches: Iterator[tuple[int, int, Rule, int]]) -> Iterator[tuple]:
    """Yield detections in text order, dropping any contained in a retained match of an earlier rule."""
    active_spans: list[tuple[int, int]] = []
    for start, priority, rule, n_words in sorted(matches):
        if not rule.base:
            active_spans = [
                (end, span_priority)
                for end, span_priority in active_spans
                if end > start
            ]
            if any(
                end >= start + n_words and span_priority < priority
                for end, span_priority in active_spans
            ):
                continue
            active_spans.append((start + n_words, priority))
        if rule.label != EXCLUSION_LABEL:
            yield rule.label, start, n_words, rule.confidence, rule.base
