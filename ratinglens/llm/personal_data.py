"""Detect personal data (PII) by bootstrapping from seeds (Agichtein and Gravano, DL 2000).

Strict rules find the seeds. The context of each seed yields lexical patterns, and the patterns and
the identifiers they match form a bipartite graph. A pattern is scored from the confidence of its
identifiers, and an identifier takes the confidence of its best pattern. Spark repeats both steps over
the whole corpus until convergence. This discovers identifiers that no rule covers, such as a phone
number without a country code after "call me on".
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.documents import document_key, apply_text_udf
from ratinglens.llm.mentions import (
    PII_KINDS,
    MENTIONS_TYPE,
    OCCURRENCES_TYPE,
    mentions_in,
    build_value_finder,
)
from ratinglens.operators.skew import SkewedTable, skew_join
from ratinglens.sources.scratch import LoopState, materialize

# The corpus is scanned once per batch of known values.
_KNOWN_VALUES_BATCH_SIZE = 200_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting patterns and identifiers.

    A pattern's confidence for a kind is the mean confidence of its distinct identifiers, with unknown
    ones counted as 0 and smoothed by a pseudocount of ``doubt`` zeros. A pattern is trusted once it
    reaches ``confidence``. An identifier is accepted if a trusted pattern occurs in at least
    ``context_share`` of its distinct contexts, so an incidental match does not flag a common token.
    """

    confidence: float = 0.7
    doubt: float = 2.0
    context_share: float = 0.25


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id, spans`` for each ``doc_id, text`` row, including duplicates and null ids.

    A span is ``kind, start, end, confidence, discovered``, with code point offsets and an exclusive end.
    Spans are sorted by kind (in ``PII_KINDS`` order, then by name) and then by start. Rule-based spans
    are always retained and have ``discovered`` set to false. Every occurrence of an accepted identifier
    is tagged. A null or empty text has no spans.

    ``known`` is a ``kind, value`` table of additional seeds of any kind, such as customer numbers or names.
    Every exact match of a known value is tagged regardless of its format, unless it is part of a word
    or of a rule-based span.

    Pattern learning and discovery are limited to rule-based spans and to tokens or digit groups of at
    least 6 characters that contain a digit or an at sign. A name, a plain handle or a shorter number is
    therefore tagged only if it is in ``known``, and does not help discover other identifiers.
    """
    extracted = materialize(
        docs.select(
            document_key(), apply_text_udf(mentions_in, MENTIONS_TYPE).alias("mentions")
        )
    )
    mentions = extracted.select("doc", F.inline("mentions"))
    seeds = mentions.select("kind", "value")
    if known is not None:
        seeds = seeds.union(known.select("kind", "value"))
    accepted = _propagate_confidence(mentions, seeds.dropna(), config)

    candidates = mentions.filter(F.col("kind").isNull()).select(
        "doc", "start", "end", "value"
    )
    if known is not None:
        for occurrences in _find_known_occurrences(docs, known):
            candidates = candidates.unionByName(occurrences)
    matched = skew_join(candidates, accepted, "value")
    span = _build_span(
        F.col("kind"),
        F.col("start"),
        F.col("end"),
        F.col("confidence"),
        discovered=True,
    )
    discovered = materialize(
        matched.groupBy("doc").agg(F.collect_set(span).alias("discovered"))
    )

    rule_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: _build_span(
            mention["kind"],
            mention["start"],
            mention["end"],
            F.lit(1.0),
            discovered=False,
        ),
    )
    joined = skew_join(
        extracted.select("doc", rule_spans.alias("ruled")), discovered, "doc", "left"
    )
    sorted_spans = F.sort_array(F.concat("ruled", F.coalesce("discovered", F.array())))
    spans = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
    return joined.select(F.col("doc.id").alias("doc_id"), spans.alias("spans"))


def _find_known_occurrences(docs: DataFrame, known: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized ``doc, start, end, value`` DataFrame for each batch of known values."""
    values = (
        known.dropna(subset=["kind", "value"])
        .select(F.col("value").cast("string"))
        .distinct()
    )
    for batch in batched(values.toLocalIterator(), _KNOWN_VALUES_BATCH_SIZE):
        occurrences = apply_text_udf(
            build_value_finder(row.value for row in batch), OCCURRENCES_TYPE
        ).alias("places")
        yield materialize(docs.select(document_key(), occurrences)).select(
            "doc", F.inline("places")
        )


def _build_span(
    kind: Column, start: Column, end: Column, confidence: Column, discovered: bool
) -> Column:
    rank = F.coalesce(
        F.nullif(F.array_position(F.lit(list(PII_KINDS)), kind), F.lit(0)),
        F.lit(len(PII_KINDS) + 1),
    )
    fields = {
        "rank": rank,
        "kind": kind,
        "start": start,
        "end": end,
        "confidence": confidence,
    }
    return F.struct(
        *(value.alias(name) for name, value in fields.items()),
        F.lit(discovered).alias("discovered"),
    )


def _build_context_patterns() -> Column:
    """Return a mention's hashed patterns: two context tokens, or one adjacent token plus the value's shape."""
    column_pairs = (
        ("far_left", "left"),
        ("left", "right"),
        ("left", "shape"),
        ("shape", "right"),
    )
    return F.array(
        *(
            F.xxhash64(F.lit(index), *columns)
            for index, columns in enumerate(column_pairs)
        )
    )


def _build_pattern_graph(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``pattern, value`` edges with the pattern's ``n_values`` and whether it is ``typical`` of the value.

    Patterns with too few identifiers to reach the confidence threshold after smoothing are pruned.
    """
    contexts = materialize(
        mentions.select("value", _build_context_patterns().alias("patterns")).distinct()
    )
    occurrences = contexts.select("value", F.explode("patterns").alias("pattern"))
    edges = materialize(
        occurrences.groupBy("pattern", "value").agg(F.count("*").alias("n_shown"))
    )
    n_values = F.col("n_values")
    patterns = edges.groupBy("pattern").agg(F.count("*").alias("n_values"))
    eligible_patterns = materialize(
        patterns.filter(
            F.round(n_values / (n_values + config.doubt), 6) >= config.confidence
        )
    )
    context_counts = contexts.groupBy("value").agg(F.count("*").alias("n_contexts"))
    with_counts = skew_join(
        skew_join(edges, eligible_patterns, "pattern"),
        context_counts,
        "value",
        keys_like=edges,
    )
    is_typical = F.col("n_shown") >= config.context_share * F.col("n_contexts")
    return with_counts.select(
        "pattern", "value", "n_values", is_typical.alias("typical")
    )


def _propagate_confidence(
    mentions: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return ``value, kind, confidence`` for the seeds and all identifiers discovered from them.

    Confidence decays with each iteration, which limits semantic drift and ensures termination.
    """
    graph = materialize(_build_pattern_graph(mentions, config))
    by_value = SkewedTable(graph, "value")
    by_pattern = SkewedTable(graph.filter("typical"), "pattern")
    confidence = F.round(
        F.sum("confidence") / (F.col("n_values") + config.doubt), 6
    ).alias("confidence")

    state = LoopState(mentions.sparkSession)
    accepted = state.advance(
        seeds.groupBy("value").agg(
            F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")
        )
    )
    while True:
        pattern_scores = (
            by_value.join(accepted)
            .groupBy("pattern", "n_values", "kind")
            .agg(confidence)
            .drop("n_values")
        )
        candidates = by_pattern.join(
            pattern_scores.filter(F.col("confidence") >= config.confidence)
        )
        best_per_value = candidates.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        new_values = materialize(best_per_value.join(accepted, "value", "left_anti"))
        if new_values.isEmpty():
            return accepted
        accepted = state.advance(
            accepted.unionByName(new_values.select("value", "best.*"))
        )
