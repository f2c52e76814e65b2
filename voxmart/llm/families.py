"""Partition groups of similar items into size-bounded blocks, and prune comparisons within their cores.

By the triangle inequality, two items within half the distance threshold of the same centre are linked.
These items form the core of a group. Links between them are counted without pairwise comparison, so a
group of near-duplicates takes linear time even if no two are identical. The centre is estimated from a
few representatives; a poor estimate only shrinks the core and never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.llm.rows import bloom_semi_join
from voxmart.llm.tasks import group_slices, map_groups
from voxmart.operators.skew import lookup
from voxmart.runtime.scratch import Checkpoint, ScratchSpace

# Takes a batch and the number of leading rows that define the centre.
# Returns a mask of the rows within half the distance threshold of that centre.
CoreTest = Callable[[pa.RecordBatch, int], np.ndarray]

_REPRESENTATIVES_PER_GROUP = 9
_CORE_FLAG_SCHEMA = {
    "id": "bigint",
    "group": "bigint",
    "weight": "double",
    "copies": "bigint",
    "core": "boolean",
}


def with_families(
    items: DataFrame, payloads: DataFrame, is_core: CoreTest, scratch: ScratchSpace
) -> DataFrame:
    """Add the `family`, `group_families` (all families in the item's group) and `core` columns.

    Items have an `id`, `group`, `copies` and `weight` (a fraction of block capacity). A family is a
    struct of a `key` and a number of `blocks`. A group that fits in one block is a single family; a
    larger one has up to two: core and non-core. `core` is null for non-core items. Otherwise it holds
    the core's minimum id (`root`) and the item's link count within the core (`links`).

    Args:
        payloads: The columns that `is_core` reads, keyed by `id`.
    """
    sample_exprs = (
        f"min_by(id, xxhash64(id, {seed}))"
        for seed in range(_REPRESENTATIVES_PER_GROUP)
    )
    block_count = F.expr("bigint(ceil(sum(weight))) AS blocks")
    groups = items.groupBy("group").agg(
        block_count, F.expr(f"array({', '.join(sample_exprs)}) AS models")
    )
    large_groups = scratch.save(groups.filter("blocks > 1"))

    default_family = F.expr("struct(xxhash64(group, false) AS key, 1L AS blocks)")
    null_core = F.lit(None).cast("struct<root: bigint, links: bigint>")
    defaults = {
        "family": default_family,
        "group_families": F.array(default_family),
        "core": null_core,
    }
    if not large_groups.count:
        return items.withColumns(defaults)

    flagged = scratch.save(
        _mark_cores(items, large_groups, payloads, is_core, scratch)
    ).rows
    flagged = flagged.withColumn("key", F.xxhash64("group", "core"))
    families = scratch.save(
        flagged.groupBy("group", "key")
        .agg(
            F.struct("key", block_count).alias("family"),
            F.min("id").alias("root"),
            F.sum("copies").alias("total"),
        )
        .selectExpr(
            "* EXCEPT (group)",
            "collect_list(family) OVER (PARTITION BY group) AS group_families",
        )
    )
    assignments = lookup(
        flagged, families.rows, "key", table_size=families.size, spread_by=["id"]
    ).selectExpr(
        "id",
        "family",
        "group_families",
        "IF(core, struct(root, total - copies AS links), NULL) AS core",
    )
    coalesced_cols = {
        name: F.coalesce(name, default) for name, default in defaults.items()
    }
    return scratch.save(
        items.join(assignments, "id", "left").withColumns(coalesced_cols)
    ).rows


def build_core_components(items: DataFrame) -> DataFrame:
    """Return `id`, `root` and `links` for the links within cores, in the same schema as `compare_in_tiles`."""
    return items.filter("core.links > 0").select("id", "core.root", "core.links")


def _mark_cores(
    items: DataFrame,
    large_groups: Checkpoint,
    payloads: DataFrame,
    is_core: CoreTest,
    scratch: ScratchSpace,
) -> DataFrame:
    """Flag core items, replicating each large group's representatives so all its blocks compute the same centre."""
    items = items.select("id", "group", F.col("weight").cast("double"), "copies")
    members = lookup(
        items,
        large_groups.rows,
        "group",
        table_size=large_groups.size,
        spread_by=["id"],
    )
    members = scratch.save(
        members.selectExpr(
            "* EXCEPT (models)", "NOT array_contains(models, id) AS ordinary"
        )
    )
    block_members = (
        bloom_semi_join(payloads, members, "id")
        .join(members.rows, "id")
        .selectExpr("*", "pmod(xxhash64(id), blocks) AS home")
        .selectExpr(
            "*",
            "explode(IF(ordinary, array(home), sequence(0L, blocks - 1))) AS number",
        )
        .selectExpr(
            "* EXCEPT (blocks, home, number)",
            "xxhash64(group, number) AS block",
            "number = home AS at_home",
        )
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CORE_FLAG_SCHEMA.items()
    )
    return map_groups(
        block_members,
        "block",
        ["ordinary", "id"],
        partial(_mark_cores_in_batch, is_core),
        schema,
    )


def _mark_cores_in_batch(is_core: CoreTest, batch: pa.RecordBatch) -> pa.RecordBatch:
    blocks = (
        batch[block_slice] for block_slice in group_slices(batch["block"].to_numpy())
    )
    core_mask = np.concatenate(
        [is_core(block, block["ordinary"].false_count) for block in blocks]
    )
    return (
        batch.append_column("core", pa.array(core_mask))
        .select(list(_CORE_FLAG_SCHEMA))
        .filter(batch["at_home"])
    )
