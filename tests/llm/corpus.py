"""Synthetic test documents and pure-Python reference implementations for operator tests."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import ScratchTable, make_df, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Null and blank texts, null ids, a duplicate row, a duplicate id, and non-ASCII text.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n"),
    (None, None),
    (None, "a text without an id"),
    (9004, "this row comes twice"),
    (9004, "this row comes twice"),
    (9004, "and its id comes once more"),
    (
        -9005,
        "İstanbul ÄÖÜ \u212a \U0001f4da 日本語 e\u0301 \x00 \u00a0\u2028 <|endoftext|>",
    ),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "words",
    "lines",
    "deleted",
    "fingerprint",
    "score",
    "host",
    "ids",
    "page",
    "node",
    "a.b",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of the conflicting columns, with its own name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id, text`` and the conflicting columns."""
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))


def generate_text(seed: Hashable, n_words: int) -> str:
    """Generate a string of synthetic words, deterministic for a given seed."""
    rng = random.Random(repr(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def assert_native_plan(result: DataFrame, scratch_tables: list[ScratchTable]) -> None:
    """Assert that no final or intermediate plan runs Python or uses a Cartesian or nested loop join."""
    plans = [get_physical_plan(result), *(table.plan for table in scratch_tables)]
    assert scratch_tables and not re.search(
        "Python|InArrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node id in its connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return [int(find_root(node)) for node in range(n_nodes)]
