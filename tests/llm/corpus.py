"""Builders for test corpora. All texts, addresses, numbers and credentials in these tests are synthetic."""

import random
import string

import pyarrow as pa


def make_documents(spark, rows, extra_columns=()):
    """Build a DataFrame from texts or (doc_id, text) pairs. Each extra column is filled with its own name."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    extra_arrays = {
        name: pa.array([name] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns | extra_arrays))


def random_words(count: int, seed) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def random_text(num_words: int, seed) -> str:
    return " ".join(random_words(num_words, seed))


def compute_components_and_degrees(nodes, edges) -> dict:
    """Map each node to (lowest node ID in its connected component, degree)."""
    neighbours = {node: [] for node in nodes}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (component_ids[node], len(neighbours[node])) for node in nodes}


def assert_columns_preserved(rows: list[dict], column_names) -> None:
    assert rows and all(row[name] == name for row in rows for name in column_names)
