"""Verify near-duplicate candidates without materialising a row or a copy of the text for each pair.

Lines that share a high-frequency segment are batched into packs of bounded size. A line is only joined to packs
containing a candidate with a similar character histogram, which prunes lines that merely share a phrase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.llm.edit_distance import within_edit_distance
from voxmart.llm.rows import bloom_semi_join
from voxmart.runtime.scratch import ScratchSpace
from voxmart.runtime.session import get_shuffle_partitions

_PACK_CHARS = 2**19

# Characters are binned by code point modulo this value, which puts the letters of one alphabet in separate bins.
_CHAR_HISTOGRAM_BINS = 32

# The minimum number of probes, or of lines to compare, before a pack is replicated to another task.
_TILE_LOOKUPS, _TILE_LINES = 1024, 8
_TILES_PER_PARTITION = 4


def verify_candidates_in_packs(
    lines: DataFrame,
    pairs: DataFrame,
    probes: DataFrame,
    index: DataFrame,
    match_condition: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the `place` of each line that is within the edit distance threshold of an earlier candidate.

    Args:
        pairs: Explicit candidate pairs, as `place` and `earlier`.
        probes: Index lookups, whose candidates are the entries of `index` with the same `key`.
        match_condition: SQL predicate for whether a probe and an `entry` could come from near-duplicate lines.
    """
    key_families = (
        index.groupBy("key")
        .agg(F.min("entry.place").alias("family"))
        .join(probes, "key", "left_semi")
    )
    indexed_lines = scratch.save(
        index.join(key_families, "key")
        .groupBy(F.col("entry.place").alias("place"))
        .agg(
            F.min("family").alias("family"),
            F.expr("collect_list(struct(key, entry.*)) AS entries"),
        )
    ).rows
    referenced = pairs.selectExpr("explode(array(place, earlier)) AS place").union(
        probes.select("place")
    )
    members = _assign_packs(
        lines,
        indexed_lines.select("place", "family").union(
            referenced.select("place", "place")
        ),
        scratch,
    )

    requests = scratch.save(
        _build_pack_requests(members, pairs, probes, indexed_lines, match_condition)
    ).rows
    requested_members = members.join(requests.select("pack").distinct(), "pack")
    collect_members_sql = (
        "sort_array(collect_list(struct(place, chars, edits, letters, line))) AS others"
    )
    packs = requested_members.groupBy("pack").agg(F.expr(collect_members_sql))
    is_near_duplicate = f"""exists(others, other -> abs(chars - other.chars) <= other.edits AND other.place < place
        AND {_char_histogram_filter("other")} AND {within_edit_distance("other.line", "line", "other.edits")})"""
    joined = _salted_join(
        requests,
        members.select("place", "chars", "letters", "line"),
        packs,
        "pack",
        _TILE_LINES,
    )
    return scratch.save(joined.filter(is_near_duplicate).select("place")).rows


def _assign_packs(
    lines: DataFrame, families: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the lines in `families` with a character histogram (`letters`) and a `pack` in their earliest family."""
    earliest_families = families.groupBy("place").agg(
        F.xxhash64(F.min("family")).alias("family")
    )
    line_keys = scratch.save(
        earliest_families.withColumn("place_hash", F.xxhash64("place"))
    )
    matched_lines = (
        bloom_semi_join(lines, line_keys, "place_hash")
        .join(line_keys.rows, "place")
        .dropDuplicates(["place"])
    )
    texts = scratch.save(
        matched_lines.selectExpr(
            "place",
            "family",
            "line",
            "chars",
            "edits",
            "monotonically_increasing_id() AS id",
        )
    ).rows
    bin_counts_sql = ", ".join(
        f"int(count_if(letter = {bin_index}))"
        for bin_index in range(_CHAR_HISTOGRAM_BINS)
    )
    histograms = (
        texts.selectExpr("id", "explode(split(line, '')) AS letter")
        .selectExpr("id", f"ascii(letter) % {_CHAR_HISTOGRAM_BINS} AS letter")
        .groupBy("id")
        .agg(F.expr(f"array({bin_counts_sql}) AS letters"))
    )
    pack_counts = texts.groupBy("family").agg(
        F.ceil(F.sum("chars") / _PACK_CHARS).alias("packs")
    )
    pack_sql = "xxhash64(family, pmod(hash(place), packs)) AS pack"
    enriched = texts.join(pack_counts, "family").join(histograms, "id")
    return scratch.save(
        enriched.selectExpr("place", "line", "chars", "edits", "letters", pack_sql)
    ).rows


def _char_histogram_filter(other: str) -> str:
    """Build a SQL prefilter for lines within `other.edits`: an edit adds and removes at most one character each."""
    l1_distance = f"aggregate(zip_with(letters, {other}.letters, (a, b) -> abs(a - b)), 0, (a, b) -> a + b)"
    return f"{l1_distance} + abs(chars - {other}.chars) <= 2 * {other}.edits"


def _build_pack_requests(
    members: DataFrame,
    pairs: DataFrame,
    probes: DataFrame,
    indexed_lines: DataFrame,
    match_condition: str,
) -> DataFrame:
    """Return the distinct (`place`, `pack`) pairs where the pack has a candidate that passes the histogram filter."""
    candidates = members.selectExpr(
        "place AS earlier", "pack", "struct(chars, edits, letters) AS other"
    )
    enriched_pairs = pairs.join(
        members.select("place", "chars", "letters"), "place"
    ).join(candidates, "earlier")
    pack_index = (
        indexed_lines.join(members.select("place", "pack", "letters"), "place")
        .selectExpr("pack", "letters", "inline(entries)")
        .selectExpr("key", "pack", "struct(* EXCEPT (key, pack)) AS entry")
        .groupBy("key", "pack")
        .agg(F.collect_list("entry").alias("entries"))
    )
    joined = _salted_join(
        probes, members.select("place", "letters"), pack_index, "key", _TILE_LOOKUPS
    )
    probe_matches = joined.filter(
        f"exists(entries, entry -> {match_condition} AND {_char_histogram_filter('entry')})"
    )
    return (
        probe_matches.select("place", "pack")
        .union(
            enriched_pairs.filter(_char_histogram_filter("other")).select(
                "place", "pack"
            )
        )
        .distinct()
    )


def _salted_join(
    requests: DataFrame,
    line_features: DataFrame,
    table: DataFrame,
    key: str,
    min_rows_per_salt: int,
) -> DataFrame:
    """Enrich `requests` with `line_features` and join them on `key` to the large rows of `table`.

    Hot keys are salted across tasks, at a total cost of a few replicated rows per partition.
    """
    num_partitions = get_shuffle_partitions(requests.sparkSession)
    rows_per_salt = max(
        min_rows_per_salt, requests.count() // (_TILES_PER_PARTITION * num_partitions)
    )
    salt_counts = requests.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("tiles")
    )
    salted = requests.join(salt_counts, key).selectExpr(
        "* EXCEPT (tiles)", "pmod(hash(place), tiles) AS tile"
    )
    replicated = table.join(salt_counts, key).selectExpr(
        "* EXCEPT (tiles)", "explode(sequence(0, tiles - 1)) AS tile"
    )
    # Small inputs can be CPU-heavy here, so set the partition count explicitly rather than by data size.
    return (
        salted.join(line_features, "place")
        .repartition(num_partitions, key, "tile")
        .join(replicated.hint("merge"), [key, "tile"])
    )
