"""Queries that run each operator over a full table with production settings, given ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Every query returns one row per input row.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.llm import (
    bpe,
    decontamination,
    embeddings,
    html_text,
    licences,
    lines,
    personal_data,
    simhash,
    urls,
)
from ratinglens.llm.mentions import PII_KINDS
from ratinglens.llm.toxicity import THRESHOLD, ToxicityModel

URL_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host, path, best-matching rule and verdict for each page's URL."""
    rows = [F.struct(*map(F.lit, rule)) for rule in URL_RULES]
    rules = (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(F.array(*rows)))
        .toDF("host", "path", "verdict")
    )
    return urls.classify_urls(read_table(spark, data_dir, "pages"), rules)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return token_digests(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item matches best."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count, near-duplicate component and whether deduplication retains it."""
    groups = embeddings.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings")
    )
    is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return groups.select(
        "vec_id", "n_links", "component_id", is_canonical.alias("kept"), "recall"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate component."""
    groups = simhash.group_by_simhash(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing runs of lines that occur earlier in the corpus."""
    return lines.repeated_line_report(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII spans, followed by all its spans."""
    detected = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    rule_spans = F.filter("spans", lambda span: ~span["discovered"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: str | Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    digest = F.sha2(format_spans(rule_spans), 256)
    return detected.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest.alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = html_text.extract_articles(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's base rule matches, licence labels and maximum detection confidence."""
    scanned = licences.scan_licences(read_table(spark, data_dir, "documents"))

    def format_labels(labels: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection["base"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("detections.label").alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    score = train_toxicity_model(spark, data_dir).score().alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out a quarter of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def token_digests(
    docs: DataFrame, keep_ids: bool = False, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id, n_tokens, ids_sha256, decoded_sha256`` per document, plus ``ids`` if ``keep_ids`` is set."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
        *(["ids"] if keep_ids else []),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
