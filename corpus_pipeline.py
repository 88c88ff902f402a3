"""Five-stage pipeline that turns raw documents into training tokens.

The stages are toxicity filtering, line deduplication, near-duplicate removal, benchmark decontamination
and tokenization. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables
``documents``, ``labels`` and ``benchmark``. All but the last preserve the columns of ``docs``. See each
stage's underlying operator for how it handles nulls, empty text and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from ratinglens.llm import decontamination, lines, queries, simhash
from ratinglens.sources.scratch import LoopState, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line sequences that occur earlier in the corpus.

    Documents left empty are kept, and form a single near-duplicate group in the next stage.
    """
    return lines.delete_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and the decoded text."""
    return queries.token_digests(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each result is written as Parquet to the shared checkpoint directory and read back, so losing an executor
    recomputes only part of one stage. A stage's input and scratch tables are deleted as soon as it finishes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoints = LoopState(spark)
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoints.advance(stage(spark, docs, sf_dir))
    return docs
