"""Helpers for building small test corpora. All text and personal data are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their internal columns.
CLASHING_COLUMNS = (
    "_key",
    "_found",
    "_value",
    "_bounds",
    "document",
    "words",
    "label",
    "draw",
    "size",
    "count",
    "value",
    "owner",
    "node",
    "bucket",
    "group",
    "start",
    "token",
    "spans",
    "odd.name",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (9004, "😀 É\u00a0ß İ"),
]


def prose(seed: int, words: int) -> str:
    """Generate ``words`` random words, so that texts with different seeds have no n-gram overlap in practice."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuw", k=rng.randint(3, 8)))
        for _ in range(words)
    )


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    ids, texts = list(zip(*rows)) or ((), ())
    return spark.createDataFrame(
        pa.table(
            {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def add_clashing_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that collide with internal column names, each holding its own name as a literal."""
    return docs.withColumns(
        {name: F.lit(name) for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def assert_clashing_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using simple union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
