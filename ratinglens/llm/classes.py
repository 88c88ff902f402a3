"""Group near duplicates into connected components, and split oversized buckets into bounded tiles."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.documents import salted_shuffle_join
from ratinglens.operators.graphs import contract_to_stars
from ratinglens.operators.kernels import label_components
from ratinglens.sources.scratch import materialize


def min_by_component(
    nodes: DataFrame, id_col: str, value_col: str, edges: DataFrame
) -> DataFrame:
    """Return each node id with ``lowest``, the minimum of ``value_col`` in its connected component.

    ``nodes`` must be materialized with one row per id, and ``edges`` has two node id columns.
    """
    joined = nodes.join(
        contract_to_stars(edges).toDF(id_col, "root").hint("merge"), id_col, "left"
    )
    node_roots = materialize(
        joined.select(id_col, value_col, F.coalesce("root", id_col).alias("root"))
    )
    components = node_roots.groupBy("root").agg(F.min(value_col).alias("lowest"))
    return salted_shuffle_join(node_roots, components, "root").select(id_col, "lowest")


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge a tile's components along new edges and return each row's root, its lowest connected index."""
    roots_differ = roots[left] != roots[right]
    old_roots, new_roots = label_components(
        roots[left[roots_differ]], roots[right[roots_differ]]
    )
    root_mapping = np.arange(len(roots))
    root_mapping[old_roots] = new_roots
    return root_mapping[roots]


def replicate_to_tiles(df: DataFrame, n_parts: Column) -> DataFrame:
    """Replicate each row to every ``low_part, high_part`` tile that includes its ``part``, self-pairs included."""
    replicated = df.withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), n_parts - 1))
    )
    tile_keys = {
        "low_part": F.least("part", "other_part"),
        "high_part": F.greatest("part", "other_part"),
    }
    return replicated.withColumns(tile_keys).drop("other_part")
