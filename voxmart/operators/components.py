"""Connected components by randomised contraction.

Every node merges into the neighbour with the lowest hash, unless its own hash is lowest. This
removes at least a quarter of the nodes on average for any graph topology, so even a long
chain takes a logarithmic number of passes, and the edge list never grows. See Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.operators.skew import lookup
from voxmart.runtime.scratch import Checkpoint, ScratchSpace, save


def connected_components(edges: DataFrame) -> Checkpoint:
    """Find the connected components of an undirected edge list with columns `a`, `b`, ignoring self-loops.

    Returns `node` and `component`, an arbitrary representative node of its component.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        remaining = scratch.save(_normalize_edges(edges))
        merges: list[Checkpoint] = []
        while remaining.count:
            merges.append(
                scratch.save(_find_merge_targets(remaining.rows, seed=len(merges)))
            )
            remaining = scratch.save(
                _normalize_edges(_relabel_edges(remaining.rows, merges[-1]))
            )

        # Propagate labels in reverse pass order: each node inherits the final label of its merge target.
        labels, labels_size = (
            remaining.rows.selectExpr("a AS node", "b AS component").limit(0),
            0,
        )
        for merge in reversed(merges):
            target_labels = labels.withColumnRenamed("node", "target")
            joined = lookup(
                merge.rows,
                target_labels,
                "target",
                table_size=labels_size,
                spread_by=["node"],
                how="left",
            )
            labels, labels_size = (
                joined.selectExpr("node", "coalesce(component, target) AS component"),
                merge.size,
            )
        return save(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint_sql = f"least(struct(xxhash64({seed}, a), a AS node), struct(xxhash64({seed}, b), b AS node))"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_endpoint_sql} AS lower_end"
        )
        .groupBy("node")
        .agg(F.expr("min(lower_end).node AS target"))
    )


def _relabel_edges(edges: DataFrame, merge: Checkpoint) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        targets = merge.rows.selectExpr(
            f"node AS {endpoint}", f"target AS new_{endpoint}"
        )
        relabelled = lookup(
            relabelled,
            targets,
            endpoint,
            table_size=merge.size,
            spread_by=["a", "b"],
            skew_of=edges,
        )
    return relabelled.selectExpr("new_a AS a", "new_b AS b")
