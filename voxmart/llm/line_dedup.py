"""Remove exact and near duplicates of earlier lines, using only built-in functions.

A line that tolerates k edits is split into k + 1 segments, so k edits must leave at least one intact.
Each line's substrings are probed against segments at similar positions in lines of similar length,
and the candidates are verified by edit distance. See Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012.
Here all segments have the same width, so a line needs one probe per character regardless of k.

Segments are searched in shards, each with a Bloom filter in one task. That task receives the text spans
that could match, so no index is broadcast and probes that miss are never shuffled. Each line is first
verified against its best candidate, and is compared with all its candidates only if that fails.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.llm.edit_distance import within_edit_distance
from voxmart.llm.key_filter import (
    num_blocks_for,
    build_bloom_filters,
    might_be_flagged,
    might_contain,
    prefilter_shared_keys,
)
from voxmart.llm.line_lots import (
    SegmentShard,
    distribute_substrings,
    plan_shards,
    repartition_by_task,
)
from voxmart.llm.line_packs import verify_candidates_in_packs
from voxmart.llm.rows import (
    bloom_semi_join,
    text_hash,
    unpack_rows,
    join_findings,
    prefiltered_anti_join,
)
from voxmart.operators.skew import lookup
from voxmart.runtime.scratch import Checkpoint, ScratchSpace, save
from voxmart.runtime.session import get_shuffle_partitions, transient_shuffles

# `btrim` scans the whole line, so apply it only to the few lines that need trimming.
_IS_PADDED = " OR ".join(
    f"{predicate}(line, '{pad}')"
    for predicate in ("startswith", "endswith")
    for pad in " \t\r"
)
_TRIMMED_LINE = f"IF({_IS_PADDED}, btrim(line, ' \t\r'), line)"

# Bounds on a segment's offset from the start (head) and end (tail) of a near-duplicate line.
_POSITION_BOUNDS = ("least_head", "most_head", "least_tail", "most_tail")
_INDEX_ENTRY_FIELDS = ("place", "chars", "edits", *_POSITION_BOUNDS, "near", "far")

# Hot key threshold: when more lines than this share a segment, it is worth reindexing them by other segments.
_HOT_CROWD = 4096

# If a segment occurs at most this many times in a shard, its lines are joined directly to its probes.
_SMALL_BUCKET_SIZE = 8

# A task's Bloom filter uses two bytes per segment in its shard. All its other data can spill to disk.
_LOT_SEGMENTS = 2**23

# Smaller shards do not justify the task overhead.
_MIN_SHARD_SEGMENTS = 2**17

# Shards searched per core in each batch, which bounds the amount of text in shuffle files.
_LOTS_PER_CORE = 2

# Used in place of `_lookahead_masks` when the text after a window is unknown.
_WILDCARD_LOOKAHEAD = ("-1L AS near", "-1L AS far")
_LOOKAHEAD_AGGS = ("bit_or(near) AS near", "bit_or(far) AS far")
_PROBE_AGGS = ("min(at) AS first_at", "max(at) AS last_at", *_LOOKAHEAD_AGGS)
_PROBE_MERGE_AGGS = (
    "min(first_at) AS first_at",
    "max(last_at) AS last_at",
    "max(crowd) AS crowd",
    *_LOOKAHEAD_AGGS,
)

# Whether a probe and its matching index `entry` pass the length, order, position and lookahead filters.
_CANDIDATE_CONDITION = """abs(chars - entry.chars) <= entry.edits AND entry.place < place
    AND last_at >= entry.least_head AND first_at <= entry.most_head
    AND chars - first_at >= entry.least_tail AND chars - last_at <= entry.most_tail
    AND ((near & entry.near) != 0 OR (far & entry.far) != 0)"""

# Pairs are verified in batches of this many characters or half the corpus, whichever is larger.
_VERIFY_BATCH_CHARS = 2**26


@dataclass(frozen=True)
class EditTolerance:
    """The maximum edit distance at which a line counts as a duplicate of an earlier line.

    The earlier line tolerates one edit for every full `segment_chars` characters after its first
    `segment_chars`, with no upper limit unless `max_edits` is set. Short lines must therefore match
    exactly, since a few edits could turn them into entirely different words.
    """

    max_edits: float = math.inf
    segment_chars: int = 16

    def __post_init__(self):
        if self.max_edits < 0 or self.segment_chars < 1:
            raise ValueError(
                "segment_chars must be positive and max_edits must not be negative."
            )

    def edits(self, length: str) -> str:
        """Return SQL for the number of edits allowed for a line of the given length."""
        uncapped_edits = f"int({length} DIV {self.segment_chars}) - 1"
        return (
            uncapped_edits
            if self.max_edits == math.inf
            else f"least({uncapped_edits}, {int(self.max_edits)})"
        )


def deduplicate_lines(
    documents: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Remove from `text` every line that is within `tolerance` of an earlier line in the corpus.

    Lines are split on line feeds, compared after trimming spaces, tabs and carriage returns, and
    ordered by `doc_id` and position. An earlier line counts even if it is itself removed. Blank lines
    are always kept. Adds `n_lines` (the original line count), `n_exact` and `n_near` (the numbers of
    exact and near duplicates removed), and `removed_lines` (their zero-based positions).

    All input rows and columns are preserved, except columns that the results overwrite. Null and empty
    texts are unchanged and have zero lines; long texts and lines are not truncated. Null ids sort
    first, and ties on id are broken by text hash. Rows with the same id and text are treated as one
    document and all receive its result.
    """
    with transient_shuffles(documents.sparkSession), ScratchSpace(
        documents.sparkSession
    ) as scratch:
        lines = _explode_lines(documents.select("doc_id", text_hash(), "text"))
        exact_duplicates = _find_exact_duplicates(lines, scratch)
        near_duplicates = _find_near_duplicates(
            _select_fuzzy_match_lines(lines, exact_duplicates, tolerance, scratch),
            tolerance.segment_chars,
            scratch,
        )
        removed = save(
            exact_duplicates.rows.selectExpr("place.*", "true AS exact")
            .union(near_duplicates.selectExpr("place.*", "false AS exact"))
            .groupBy("doc_id", "text_hash")
            .agg(
                F.expr("sort_array(collect_set(line_no)) AS removed"),
                F.expr("count_if(exact) AS n_exact"),
            )
        )

    kept_indices_sql = "array_except(sequence(0, size(lines) - 1), removed)"
    deduplicated_text_sql = rf"IF(removed IS NULL, row.text, array_join(transform({kept_indices_sql}, at -> lines[at]), '\n'))"
    return unpack_rows(
        join_findings(documents, removed.rows).withColumn(
            "lines", F.split("row.text", "\n")
        ),
        text=F.expr(deduplicated_text_sql),
        n_lines=F.expr("bigint(IF(row.text != '', size(lines), 0))"),
        n_exact=F.expr("coalesce(n_exact, 0)"),
        n_near=F.expr("coalesce(array_size(removed) - n_exact, 0)"),
        removed_lines=F.coalesce("removed", F.array()),
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    return (
        texts.selectExpr(
            "doc_id", "text_hash", r"posexplode(split(text, '\n')) AS (line_no, line)"
        )
        .selectExpr(
            "struct(doc_id, text_hash, line_no) AS place", f"{_TRIMMED_LINE} AS line"
        )
        .filter("line != ''")
    )


def _find_exact_duplicates(lines: DataFrame, scratch: ScratchSpace) -> Checkpoint:
    """Return the `place` of each line with the same 128-bit hash as an earlier line."""
    hashed = scratch.save(
        lines.selectExpr(
            "place", "xxhash64(line) AS line_hash", "xxhash64(1, line) AS line_check"
        )
    )
    first_occurrences = scratch.save(
        hashed.rows.groupBy("line_hash", F.col("line_check").alias("check"))
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    candidates = bloom_semi_join(hashed.rows, first_occurrences, "line_hash")
    joined = lookup(
        candidates,
        first_occurrences.rows,
        "line_hash",
        table_size=first_occurrences.size,
        spread_by=["place"],
    )
    duplicates = joined.filter("line_check = check AND place > first")
    return scratch.save(duplicates.selectExpr("place", "xxhash64(place) AS place_hash"))


def _select_fuzzy_match_lines(
    lines: DataFrame,
    exact_duplicates: Checkpoint,
    tolerance: EditTolerance,
    scratch: ScratchSpace,
) -> Checkpoint:
    """Select the first occurrence of each line long enough for fuzzy matching, with its `chars` and allowed `edits`."""
    first_occurrences = prefiltered_anti_join(
        lines.withColumn("place_hash", F.xxhash64("place")),
        exact_duplicates,
        "place_hash",
        "place",
    )
    return scratch.save_by(
        first_occurrences.selectExpr(
            "place", "place_hash", "line", "length(line) AS chars"
        )
        .selectExpr(
            "*",
            f"{tolerance.edits('chars')} AS edits",
            f"{_length_bucket('chars')} AS scale",
        )
        .filter(f"{tolerance.edits('(chars + 1)')} > 0"),
        "chars",
        chars="coalesce(sum(chars), 0)",
    )


def _find_near_duplicates(
    lines: Checkpoint, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the `place` of each line that is a near duplicate of an earlier line."""
    cores = scratch.spark.sparkContext.defaultParallelism
    shards = plan_shards(
        lines.rows, _choose_shard_size(lines.measures["chars"] // width, cores)
    )
    if not shards:
        return lines.rows.select("place").limit(0)
    num_batches = math.ceil(len(shards) / (_LOTS_PER_CORE * cores))
    batch_size = math.ceil(len(shards) / num_batches)
    candidates = _union(
        _search_shards(lines.rows, shards[i : i + batch_size], width, scratch)
        for i in range(0, len(shards), batch_size)
    )
    best_candidates = (
        candidates.filter("votes > 0")
        .groupBy("place", "chars", "earlier")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("place", "chars")
        .agg(F.expr("min_by(earlier, struct(-votes, earlier)) AS earlier"))
    )
    best_pairs = _save_pairs(best_candidates, scratch)
    confirmed = _verify_candidates(best_pairs, lines, scratch)

    pairs = candidates.filter("key IS NULL").select("place", "chars", "earlier")
    frequent_hits = candidates.filter("key IS NOT NULL")
    grouped_probes = (
        frequent_hits.filter("earlier < place")
        .join(confirmed, "place", "left_anti")
        .groupBy("key", "place", "chars")
    )
    pending_probes = scratch.save(
        grouped_probes.agg(*map(F.expr, _PROBE_MERGE_AGGS)),
        in_hot_crowds=f"count_if(crowd > {_HOT_CROWD})",
    )
    index = _index_frequent_segments(frequent_hits, width)
    probes = pending_probes.rows
    if pending_probes.measures["in_hot_crowds"]:
        index, probes = _reindex_hot_keys(
            index, probes, lines.rows, max(1, width // 4), scratch
        )
    remaining_pairs = (
        pairs.join(confirmed, "place", "left_anti")
        .select("place", "earlier")
        .distinct()
    )
    pending_pairs = scratch.save(
        remaining_pairs.join(best_pairs.rows, ["place", "earlier"], "left_anti")
    )
    if not pending_pairs.count + pending_probes.count:
        return confirmed
    return confirmed.union(
        verify_candidates_in_packs(
            lines.rows, pending_pairs.rows, probes, index, _CANDIDATE_CONDITION, scratch
        )
    )


def _choose_shard_size(num_segments: int, cores: int) -> int:
    """Choose the segments per shard, preferring fewer, larger shards since boundary text is also sent to adjacent ones."""
    return min(
        _LOT_SEGMENTS,
        max(_MIN_SHARD_SEGMENTS, num_segments // (2 * _LOTS_PER_CORE * cores)),
    )


def _union(tables: Iterable[Checkpoint]) -> DataFrame:
    return reduce(DataFrame.union, (table.rows for table in tables))


def _search_shards(
    lines: DataFrame, shards: Sequence[SegmentShard], width: int, scratch: ScratchSpace
) -> Checkpoint:
    """Find each line's candidates in `shards`: the `earlier` lines with a matching segment, scored by `votes`.

    The first line with a frequent segment represents all `crowd` lines that share it, under one `key` for all its
    frequent segments. These votes weigh more, since the text most variants share likely comes from their original.

    The filters are valid because, for two near-duplicate lines, there is a last i such that the first i segments
    contain at least i edits. They then contain exactly i, segment i is intact, and the next, if any, has at most one.
    """
    spans = distribute_substrings(lines, shards, width)
    num_blocks = num_blocks_for(max(shard.segments for shard in shards))
    hits = repartition_by_task(
        _prefilter_probes(spans, width, num_blocks), "* EXCEPT (task)", len(shards)
    )

    # Few segments are probed, so build index entries only for those.
    num_blocks = max(1, num_blocks // 4)
    probe_filters = build_bloom_filters(hits, "task", "hash", num_blocks)
    windows = _extract_shard_segments(
        spans.join(probe_filters.hint("shuffle_hash"), "task"), width
    ).filter(might_contain("hash", num_blocks))
    segments = _select_segments(
        windows.selectExpr("*", *_lookahead_masks(width, [0])), width
    )
    is_frequent = f"crowd > {min(_SMALL_BUCKET_SIZE, _HOT_CROWD)}"
    window_spec = "PARTITION BY hash, task ORDER BY entry.place"
    frequency_sql = f"count(1) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS crowd"
    entries = (
        _build_index_entries(segments, ("task", "hash"))
        .selectExpr("*", frequency_sql, f"row_number() OVER ({window_spec}) AS rank")
        .filter(f"rank = 1 OR NOT {is_frequent}")
        .selectExpr(
            "*",
            f"IF({is_frequent}, xxhash64(entry.place, crowd > {_HOT_CROWD}), NULL) AS key",
        )
    )
    votes_sql = f"sum(IF({_CANDIDATE_CONDITION}, bigint(log2(crowd + {_SMALL_BUCKET_SIZE})), 0)) AS votes"
    return scratch.save(
        hits.join(entries.hint("merge"), ["hash", "task"])
        .filter(f"IF({is_frequent}, entry.place <= place, {_CANDIDATE_CONDITION})")
        .groupBy(
            "task",
            "key",
            "place",
            "chars",
            "edits",
            F.col("entry.place").alias("earlier"),
        )
        .agg(
            *map(
                F.expr,
                [
                    votes_sql,
                    "array(min(first_own), max(last_own)) AS own",
                    *_PROBE_MERGE_AGGS,
                ],
            )
        )
    )


def _extract_shard_segments(spans: DataFrame, width: int) -> DataFrame:
    """Return the hashed windows that are segments owned by their shard."""
    return _hash_windows(
        spans.withColumns({"start": F.col("own_start"), "stop": F.col("own_stop")}),
        width,
        width,
    )


def _prefilter_probes(spans: DataFrame, width: int, num_blocks: int) -> DataFrame:
    """Build one probe per line and `hash` that passes the shard's filter, skipping segments that only match themselves."""
    counts = (
        _extract_shard_segments(spans.filter("own_start <= own_stop"), width)
        .groupBy("task", "hash")
        .count()
    )
    is_own_segment = f"(at % {width} = 0 AND at >= own_start AND at <= own_stop)"

    # Join each span to its shard's filter before exploding it, so only the few windows that pass are materialized.
    filters = build_bloom_filters(counts, "task", "hash", num_blocks, flag="count > 1")
    return (
        _hash_windows(spans.join(filters.hint("shuffle_hash"), "task"), width, 1)
        .filter(
            f"{might_contain('hash', num_blocks)} AND (NOT {is_own_segment} OR {might_be_flagged('hash', num_blocks)})"
        )
        .selectExpr(
            "*",
            f"IF({is_own_segment}, at, NULL) AS own",
            *_lookahead_masks(width, [-1, 0, 1]),
        )
        .groupBy("task", "hash", "place", "chars", "edits")
        .agg(
            *map(
                F.expr, ["min(own) AS first_own", "max(own) AS last_own", *_PROBE_AGGS]
            )
        )
    )


def _hash_windows(spans: DataFrame, width: int, step: int) -> DataFrame:
    """Slide a window over each `text` from `start` to `stop` by `step`, emitting its `hash` and position `at`."""
    # `substr` scans a string from the start, but can index directly into UTF-32 bytes (four per character).
    # The positions must depend on those bytes, or Spark defers the encoding and repeats it for each position.
    first_byte = "4 * (start - origin) + 1"
    last_byte = "4 * (stop - origin) + 1"
    positions = f"sequence({first_byte}, least({last_byte}, length(codes)), {4 * step})"
    return (
        spans.selectExpr("* EXCEPT (text)", "encode(text, 'UTF-32') AS codes")
        .selectExpr("*", f"explode(IF(start <= stop, {positions}, NULL)) AS byte")
        # Make the column nondeterministic so Spark does not recompute it for every reference in a filter.
        .selectExpr(
            "*",
            f"xxhash64(substr(codes, byte, {4 * width})) | (spark_partition_id() & 0) AS hash",
        )
        .selectExpr("*", "origin + shiftright(byte, 2) AS at")
    )


def _char_codes_sql(offset: int, chars: int) -> str:
    """Return SQL for `chars` encoded characters of a span, starting `offset` characters after position `at`."""
    return f"substr(codes, byte + {4 * offset}, {4 * chars})"


def _lookahead_masks(width: int, shifts: Sequence[int]) -> tuple[str, str]:
    """Return SQL for hash bitmasks of the `near` and `far` halves of the segment following a window.

    A single edit either leaves the near half in place or shifts the far half by at most one character.
    """
    half_width = width // 2
    near_mask, *far_masks = (
        f"shiftleft(1L, int(xxhash64({_char_codes_sql(offset, chars)}) & 63))"
        for offset, chars in [
            (width, half_width),
            *((width + half_width + shift, width - half_width) for shift in shifts),
        ]
    )
    return f"{near_mask} AS near", f"{' | '.join(far_masks)} AS far"


def _select_segments(windows: DataFrame, width: int) -> DataFrame:
    """Number each line's segments and add their `_POSITION_BOUNDS`. The last segment gets a wildcard lookahead."""
    numbered = windows.selectExpr("*", f"int(at DIV {width}) AS number")
    return _with_position_bounds(
        numbered.withColumn("near", F.expr("IF(number < edits, near, -1L)")),
        "number",
        "edits - number",
    )


def _index_frequent_segments(frequent_hits: DataFrame, width: int) -> DataFrame:
    """Build index entries for frequent segments from the probes, which include each line's `own` segments."""
    return _build_index_entries(
        _select_segments(
            frequent_hits.selectExpr(
                "*", "explode(array_distinct(array_compact(own))) AS at"
            ),
            width,
        )
    )


def _length_bucket(chars: str) -> str:
    """Return SQL for the log2 bucket of a line length."""
    return f"(length(bin({chars})) - 1)"


def _position_bucket(at: str) -> str:
    """Return SQL for a position's bucket, given the line's `scale`. Each line has two to four buckets."""
    return f"int(shiftright(2L * greatest({at}, 0), scale))"


def _hash_line_windows(lines: DataFrame, width: int, step: int) -> DataFrame:
    """Apply `_hash_windows` to entire lines."""
    span_exprs = [
        "line AS text",
        "0 AS origin",
        "0 AS start",
        f"chars - {width} AS stop",
    ]
    return _hash_windows(
        lines.selectExpr("* EXCEPT (line)", *span_exprs, *_WILDCARD_LOOKAHEAD),
        width,
        step,
    ).drop("codes")


def _with_position_bounds(segments: DataFrame, before: str, after: str) -> DataFrame:
    """Add the `_POSITION_BOUNDS` columns, given the number of edits allowed `before` and `after` each segment."""
    bounds = (
        f"at - ({before})",
        f"at + ({before})",
        f"chars - at - ({after})",
        f"chars - at + ({after})",
    )
    return segments.withColumns(
        {name: F.expr(sql) for name, sql in zip(_POSITION_BOUNDS, bounds)}
    )


def _explode_join_keys(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per join `key` possible within its `_POSITION_BOUNDS`."""
    # These can nearly always be derived from the line's own scale, which is much cheaper.
    min_scale = f"IF(shiftright(chars - edits, scale) = 1, scale, {_length_bucket('chars - edits')})"
    max_scale = "scale + shiftright(chars + edits, scale + 1)"
    return (
        segments.selectExpr(
            "* EXCEPT (scale)", f"explode(sequence({min_scale}, {max_scale})) AS scale"
        )
        .selectExpr(
            "*",
            f"explode(sequence({_position_bucket('least_head')}, {_position_bucket('most_head')})) AS zone",
        )
        .withColumn("key", F.xxhash64("hash", "scale", "zone"))
    )


def _extract_substring_keys(lines: DataFrame, width: int) -> DataFrame:
    """Compute the join `key` of the substring at each position of each line."""
    return _hash_line_windows(lines, width, 1).selectExpr(
        "*", f"xxhash64(hash, scale, {_position_bucket('at')}) AS key"
    )


def _build_index_entries(
    segments: DataFrame, key: Sequence[str] = ("key",)
) -> DataFrame:
    """Build one index `entry` per line and `key`, with bounds covering all of the line's segments with that key."""
    bound_aggs = (
        F.expr(f"{'min' if name.startswith('least') else 'max'}({name}) AS {name}")
        for name in _POSITION_BOUNDS
    )
    merged = segments.groupBy(*key, "place", "chars", "edits").agg(
        *bound_aggs, *map(F.expr, _LOOKAHEAD_AGGS)
    )
    return merged.select(*key, F.struct(*_INDEX_ENTRY_FIELDS).alias("entry"))


def _build_probes(substrings: DataFrame) -> DataFrame:
    """Build one probe per line and `key`, so that repetitive lines do not fan out in the join."""
    return substrings.groupBy("key", "place", "chars").agg(*map(F.expr, _PROBE_AGGS))


def _reindex_hot_keys(
    index: DataFrame,
    probes: DataFrame,
    lines: DataFrame,
    width: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Reindex lines that share a hot segment, such as lines generated from the same template.

    Any k + 1 disjoint segments are sufficient, so these lines are split into much shorter segments
    and indexed by the rarest ones, which occur where the lines differ from the template.
    """
    is_hot = F.col("crowd") > _HOT_CROWD
    hot_keys = scratch.save(probes.filter(is_hot).select("key").distinct())
    hot_line_ids = lookup(
        index, hot_keys.rows, "key", table_size=hot_keys.size, spread_by=["entry"]
    ).select("entry.place")
    segments = _hash_line_windows(
        lines.join(hot_line_ids, "place", "left_semi").dropDuplicates(["place"]),
        width,
        width,
    )
    counts = scratch.save(segments.groupBy("hash").count())
    rarest_segments = (
        lookup(
            segments, counts.rows, "hash", table_size=counts.size, spread_by=["place"]
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY place ORDER BY count, at) AS rank"
        )
        .filter("rank <= edits + 1")
    )
    refined_index = scratch.save(
        _build_index_entries(
            _explode_join_keys(
                _with_position_bounds(rarest_segments, before="edits", after="edits")
            )
        )
    )
    substrings = _extract_substring_keys(
        lines.join(probes.filter(is_hot), "place", "left_semi"), width
    )
    refined_probes = scratch.save(
        _build_probes(
            prefilter_shared_keys(
                substrings, refined_index.rows, refined_index.count, scratch
            )
        )
    )
    return index.unionByName(refined_index.rows), probes.filter(~is_hot).drop(
        "crowd"
    ).unionByName(refined_probes.rows)


def _save_pairs(pairs: DataFrame, scratch: ScratchSpace) -> Checkpoint:
    hashed = pairs.selectExpr(
        "*", "xxhash64(place) AS place_hash", "xxhash64(earlier) AS earlier_hash"
    )
    return scratch.save(hashed, chars="coalesce(sum(chars), 0)")


def _verify_candidates(
    pairs: Checkpoint, lines: Checkpoint, scratch: ScratchSpace
) -> DataFrame:
    """Return the `place` of each line within the edit tolerance of an `earlier` line it is paired with.

    Every pair shuffles a line's text, so large sets of pairs are processed in batches.
    """
    num_batches = math.ceil(
        pairs.measures["chars"] / max(lines.measures["chars"] // 2, _VERIFY_BATCH_CHARS)
    )
    batches = (
        scratch.save(pairs.rows.filter(f"pmod(place_hash, {num_batches}) = {batch_id}"))
        for batch_id in range(num_batches)
    )
    return _union(
        scratch.save(_filter_within_tolerance(batch, lines))
        for batch in (batches if num_batches > 1 else [pairs])
    )


def _filter_within_tolerance(pairs: Checkpoint, lines: Checkpoint) -> DataFrame:
    """Return the `place` of pairs within the edit tolerance. The semi join stops at each line's first match."""
    later = lines.rows.select("place", "place_hash", "line")
    earlier = lines.rows.selectExpr(
        "place AS earlier", "place_hash AS earlier_hash", "line AS original", "edits"
    )
    later = bloom_semi_join(later, pairs, "place_hash")
    earlier = bloom_semi_join(earlier, pairs, "earlier_hash")
    candidates = pairs.rows.selectExpr("place AS seeker", "earlier")
    originals = lookup(
        candidates, earlier, "earlier", table_size=lines.size, spread_by=["seeker"]
    )
    # Even small inputs can be CPU-intensive here, so set the partition count explicitly rather than by data size.
    later = later.repartition(get_shuffle_partitions(later.sparkSession), "place").hint(
        "merge"
    )
    join_condition = F.expr(
        f"place = seeker AND {within_edit_distance('original', 'line', 'edits')}"
    )
    return later.join(originals, join_condition, "left_semi").select("place")
