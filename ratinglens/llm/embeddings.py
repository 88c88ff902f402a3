"""Group near-duplicate embeddings using a proximity graph, and audit each run's recall against brute force."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.classes import min_by_component
from ratinglens.llm.embedding_index import GraphIndexConfig, search_links
from ratinglens.llm.proximity_graph import normalize_vectors
from ratinglens.operators.skew import skew_join
from ratinglens.session import limit_numpy_threads
from ratinglens.sources.scratch import materialize

THRESHOLD = 0.93

_ATTEMPTS = 4

# Number of vectors compared with the audit sample per batch.
_AUDITED_AT_ONCE = 2_048

# The audit sample grows until at least this many of its vectors have links.
_ENOUGH_LINKED = 100


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    index: GraphIndexConfig = GraphIndexConfig(),
    min_recall: float = 0.95,
    audit_size: int = 2_048,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, recall`` for each ``vec_id, embedding, label`` row.

    Rows with the same label are linked if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts the other directly linked rows, and ``component_id`` is the minimum id in the connected
    component. Duplicate rows are linked to each other. A row has no links if its label is null, or if its
    vector is null, all zeros or contains a null or non-finite value. Vectors of different dimensions are
    never linked. Null ids are ignored when taking the minimum.

    ``recall`` is the fraction of links found for a hash-based sample of vectors that is compared with all
    rows. Below ``min_recall`` the search is retried with a larger overlap and beam, and ``RuntimeError`` is
    raised if all attempts fail. The sample grows by ``audit_size`` until it has 100 linked vectors or all
    vectors, so its cost approaches an all-pairs comparison as links get rarer. A sample without links
    therefore proves that there are none to miss, and ``recall`` is then 1.
    """
    limit_numpy_threads(embeddings.sparkSession)
    vectors = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"))
    nodes = materialize(_deduplicate_vectors(vectors))
    exact_counts = _sample_exact_links(nodes, threshold, audit_size)
    for _ in range(_ATTEMPTS):
        search_results = search_links(nodes, threshold, index)
        totals = search_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        if (recall := _estimate_recall(totals, exact_counts)) >= min_recall:
            break
        index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)
    else:
        raise RuntimeError(
            f"The index finds only {recall:.1%} of the links; use larger regions or a higher degree."
        )

    component_ids = min_by_component(
        nodes, "node", "vec_id", search_results.select("node", "root")
    )
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    components = (
        nodes.join(component_ids, "node")
        .join(totals, "node", "left")
        .select("digest", "lowest", n_links)
    )
    vector_keys = vectors.select(
        "vec_id", F.when(_is_valid_embedding(), _hash_labelled_vector()).alias("digest")
    )
    return skew_join(vector_keys, materialize(components), "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("lowest", "vec_id").alias("component_id"),
        F.lit(recall).alias("recall"),
    )


def _is_valid_embedding() -> Column:
    all_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return (
        F.col("label").isNotNull()
        & all_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _hash_labelled_vector() -> Column:
    """Return a 128-bit digest of the label and vector."""
    return F.struct(
        F.xxhash64("label", "vector").alias("draw"),
        F.xxhash64("vector", "label").alias("check"),
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return one node per distinct valid label and vector. Node ids are arbitrary and only stable once materialized."""
    grouped = vectors.filter(_is_valid_embedding()).groupBy(
        _hash_labelled_vector().alias("digest"), "label", "vector"
    )
    return grouped.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")
    ).select(
        F.monotonically_increasing_id().alias("node"),
        F.xxhash64("label", F.size("vector")).alias("space"),
        *("digest", "digest.draw", "copies", "vec_id", "vector"),
    )


def _sample_exact_links(
    nodes: DataFrame, threshold: float, audit_size: int
) -> DataFrame:
    """Compute exact link counts for batches of sampled nodes until enough have links or all are sampled."""
    nodes = nodes.select(
        "node", "space", "copies", "vector", F.xxhash64("draw").alias("turn")
    )
    remaining, batch_results = nodes, []
    while sum(map(len, batch_results)) < _ENOUGH_LINKED:
        sample = remaining.orderBy("turn", "node").limit(audit_size).toArrow()
        batch_results.append(_count_exact_links(nodes, sample, threshold))
        if len(sample) < max(audit_size, 1):
            break
        last_key = (
            F.lit(sample[name][-1].as_py()).cast("bigint").alias(name)
            for name in ("turn", "node")
        )
        remaining = nodes.filter(F.struct("turn", "node") > F.struct(*last_key))
    return nodes.sparkSession.createDataFrame(
        pa.concat_tables(batch_results).combine_chunks()
    )


def _count_exact_links(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> pa.Table:
    """Count links by brute force and return ``node, n_exact`` for sampled nodes linked to other vectors."""
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        dict(_group_by_space(sample))
    )

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sample_by_space = broadcast_sample.value
        counts = {
            space: np.zeros(len(ids), np.int64)
            for space, (ids, _, _) in sample_by_space.items()
        }
        for batch in batches:
            batch = batch.filter(np.isin(batch["space"], list(sample_by_space)))
            for start in range(0, len(batch), _AUDITED_AT_ONCE):
                for space, (ids, copies, points) in _group_by_space(
                    batch.slice(start, _AUDITED_AT_ONCE)
                ):
                    sample_ids, _, sample_points = sample_by_space[space]
                    queries, hits = np.nonzero(
                        (sample_points @ points.T >= threshold)
                        & (sample_ids[:, None] != ids)
                    )
                    np.add.at(counts[space], queries, copies[hits])
        for space, n_exact in counts.items():
            yield pa.record_batch(
                {
                    "node": sample_by_space[space][0][n_exact > 0],
                    "n_exact": n_exact[n_exact > 0],
                }
            )

    partial_counts = nodes.mapInArrow(
        count_partition_links, "node bigint, n_exact bigint"
    )
    exact_counts = (
        partial_counts.groupBy("node").agg(F.sum("n_exact").alias("n_exact")).toArrow()
    )
    broadcast_sample.destroy()
    return exact_counts


def _group_by_space(
    nodes: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    spaces = nodes["space"].to_numpy()
    for space in np.unique(spaces).tolist():
        members = nodes.filter(spaces == space)
        yield space, (
            members["node"].to_numpy(),
            members["copies"].to_numpy(),
            normalize_vectors(members["vector"]),
        )


def _estimate_recall(totals: DataFrame, exact_counts: DataFrame) -> float:
    """Return the lower of overall and mean per-vector recall, so one large cluster cannot mask missed links."""
    n_found = F.coalesce("n_links", F.lit(0))
    recall = F.least(
        F.sum(n_found) / F.sum("n_exact"), F.avg(n_found / F.col("n_exact")), F.lit(1.0)
    )
    return exact_counts.join(totals, "node", "left").agg(F.round(recall, 6)).first()[0]
