"""Build connected components from similarity links without materializing all pairs in a component.

Dense groups are compared in tiles: one size-bounded block of items against another, or against itself.
A tile emits one row per item, with its link count and the minimum id reachable within that tile.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.llm.tasks import group_slices, map_groups
from voxmart.operators.components import connected_components
from voxmart.operators.skew import hot_keys_from_counts, lookup, salted_join
from voxmart.runtime.scratch import ScratchSpace

# Takes a batch and returns a function that computes the boolean adjacency matrix between two of its slices.
Comparer = Callable[[pa.RecordBatch], Callable[[slice, slice], np.ndarray]]


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node index in its component, given edges between `src` and `dst`."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def compare_in_tiles(items: DataFrame, comparer: Comparer) -> DataFrame:
    """Compare items (`id`, `copies`, `family`, `core`, `partners` and payload columns) across blocks.

    `family` and `core` come from `families.with_families`, and `partners` lists additional families.
    Two items are compared, exactly once, if each lists the other's family or if they share a non-core
    family. Returns `id`, `root` and `links` for each item and tile in which it has links. Each link is
    weighted by the other item's `copies`.
    """

    def compare_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, copies, blocks, partners = (
            batch[name].to_numpy() for name in ("id", "copies", "block", "partner")
        )
        compare_slices = comparer(batch)
        roots = ids.copy()
        link_counts = np.zeros(len(ids), np.int64)
        for tile in group_slices(batch["tile"].to_numpy()):
            sides = [
                slice(tile.start + side.start, tile.start + side.stop)
                for side in group_slices(blocks[tile])
            ]
            left, right = sides[0], sides[-1]
            if partners[left.start] != blocks[right.start]:
                # The partner block has no rows in this tile.
                continue
            adjacency = (
                compare_slices(left, right)
                if left != right
                else np.triu(compare_slices(left, left), 1)
            )
            link_counts[left] += adjacency @ copies[right]
            link_counts[right] += copies[left] @ adjacency
            src, dst = np.nonzero(adjacency)
            roots[tile] = ids[tile][
                label_connected_components(
                    len(ids[tile]), src, dst + right.start - tile.start
                )
            ]
        return pa.record_batch({"id": ids, "root": roots, "links": link_counts}).filter(
            pa.array(link_counts > 0)
        )

    target_families = "IF(core IS NULL, array_union(partners, array(family)), array_remove(partners, family))"
    tiles = (
        items.selectExpr(
            "* EXCEPT (family, core, partners)",
            "xxhash64(family.key, pmod(xxhash64(id), family.blocks)) AS block",
            f"explode({target_families}) AS other",
        )
        .selectExpr("*", "explode(sequence(0L, other.blocks - 1)) AS number")
        .selectExpr(
            "* EXCEPT (other, number)", "xxhash64(other.key, number) AS partner"
        )
        .selectExpr(
            "*", "xxhash64(least(block, partner), greatest(block, partner)) AS tile"
        )
    )
    return map_groups(
        tiles,
        "tile",
        ["block", "id"],
        compare_batch,
        "id bigint, root bigint, links bigint",
    )


def merge_partial_components(partials: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Merge partial components (`id`, `root`, `links`) into a `class_id` and total `links` per id.

    Each root is the minimum id of a partial component and has its own row. Only ids with multiple roots
    can connect two partial components, so connected components runs on just those few edges.
    """
    per_id = partials.groupBy("id").agg(
        F.collect_set("root").alias("roots"), F.sum("links").alias("links")
    )
    items = scratch.save(per_id.withColumn("root", F.array_min("roots"))).rows
    components = connected_components(
        items.selectExpr("root AS a", "explode(roots) AS b")
    )
    class_ids = components.rows.groupBy("component").agg(
        F.min("node").alias("class_id")
    )
    labelled_nodes = lookup(
        components.rows,
        class_ids,
        "component",
        table_size=components.size,
        spread_by=["node"],
    )
    class_by_root = labelled_nodes.selectExpr("node AS root", "class_id")
    labelled_items = lookup(
        items,
        class_by_root,
        "root",
        table_size=components.size,
        spread_by=["id"],
        how="left",
    )
    return labelled_items.selectExpr(
        "id", "coalesce(class_id, root) AS class_id", "links"
    )


def propagate_to_duplicates(
    components: DataFrame, deduplicated: DataFrame, df: DataFrame
) -> DataFrame:
    """Assign each row of `df` (`id`, `fingerprint`) the `class_id` and `n_links` of its representative.

    `deduplicated` holds the representatives with their number of `copies`, and `components` is their
    result from `merge_partial_components`. Both output columns are null for a row without links.
    """
    linked = (
        deduplicated.join(components, "id", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(class_id, id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    hot_keys = hot_keys_from_counts(deduplicated, "fingerprint", "copies")
    return salted_join(
        df.select("id", "fingerprint"), linked, "fingerprint", "left", hot_keys, ["id"]
    ).drop("fingerprint")
