"""Split the segments of a corpus's lines into shards of bounded size.

Near-duplicate lines have similar lengths and share a segment at a similar offset. Each shard therefore
covers a range of line lengths and segment indices, which only a small part of the corpus can match.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import asdict, astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from voxmart.runtime.session import create_local_df

# Line lengths are bucketed on a log scale, so there are at most 500 buckets.
_LENGTH_BUCKETS_PER_DOUBLING = 16

_SHARD_SCHEMA = "shortest int, longest int, most_edits int, first int, last int, segments long, share int, shares int"
_LINE_IN_SHARD = "chars >= {shortest} AND chars <= {longest} AND pmod(place_hash, {shares}) = {share}"


@dataclass(frozen=True)
class SegmentShard:
    """Segments `first` to `last` of the lines with `shortest` to `longest` characters.

    Attributes:
        edits: The largest edit distance threshold among these lines.
        segments: The approximate number of segments in the shard.
        shares: The number of shards the lines are hashed across, if even one segment per line overflows a shard.
    """

    shortest: int
    longest: int
    edits: int
    first: int
    last: int
    segments: int
    share: int
    shares: int

    @property
    def holds_line(self) -> str:
        """SQL predicate that checks whether a line's segments belong to this shard."""
        return _LINE_IN_SHARD.format_map(asdict(self))


def plan_shards(lines: DataFrame, max_segments: int) -> list[SegmentShard]:
    """Plan shards of up to about `max_segments`, covering all `edits + 1` segments of each line with `edits > 0`."""
    length_buckets = (
        lines.filter("edits > 0")
        .groupBy(F.floor(F.log2("chars") * _LENGTH_BUCKETS_PER_DOUBLING))
        .agg(
            *map(
                F.expr,
                [
                    "min(chars) shortest",
                    "max(chars) longest",
                    "max(edits) edits",
                    "count(1) lines",
                ],
            )
        )
    )
    return [
        shard
        for band in _group_length_bands(sorted(length_buckets.collect()), max_segments)
        for shard in _split_into_shards(band, max_segments)
    ]


def distribute_substrings(
    lines: DataFrame, shards: Sequence[SegmentShard], segment_width: int
) -> DataFrame:
    """Send each shard (`lot`) the substrings (`text`, at line offset `origin`) that can match its segments.

    Edits can shift a segment to any offset from `start` to `stop`, and the substring extends one segment further.
    The line's own segments in the shard run from `own_start` to `own_stop`. Each shard has its own partition,
    identified by `task`, so aggregations and joins whose keys include that column need no further shuffle.
    """
    shard_rows = [(task, *astuple(shard)) for task, shard in enumerate(shards)]
    shards_df = create_local_df(
        lines.sparkSession, shard_rows, f"task int NOT NULL, {_SHARD_SCHEMA}"
    )
    min_length = min(shard.shortest for shard in shards)
    max_length = max(shard.longest + shard.edits for shard in shards)
    in_shard_sql = _LINE_IN_SHARD.format_map({name: name for name in shards_df.columns})
    substring_columns = f"""hash(shortest, first, share) AS lot, place, chars, edits, start AS origin, start, stop,
        first * {segment_width} AS own_start, IF({in_shard_sql}, least(edits, last) * {segment_width}, -1) AS own_stop,
        substr(line, start + 1, stop - start + {2 * segment_width + 1}) AS text"""
    candidate_lines = (
        lines.filter(
            f"chars >= {min_length - min_length // segment_width} AND chars <= {max_length}"
        )
        .join(
            F.broadcast(shards_df),
            F.expr(
                f"chars >= shortest - shortest DIV {segment_width} AND chars <= longest + most_edits"
            ),
        )
        .selectExpr(
            "*",
            f"first * {segment_width - 1} AS start",
            f"least(last * {segment_width + 1}, chars - {segment_width}) AS stop",
        )
        .filter("start <= stop")
    )
    return repartition_by_task(candidate_lines, substring_columns, len(shards))


def repartition_by_task(df: DataFrame, columns_sql: str, num_tasks: int) -> DataFrame:
    """Select `columns_sql` and repartition by `task`, evaluating the columns once however often they are read."""
    return (
        # Packing prevents column pruning, so consumers that read different columns can reuse the same shuffle.
        df.selectExpr(
            "task", f"array(struct({columns_sql})) AS packed"
        ).repartitionById(num_tasks, "task")
        # A plain `inline` would evaluate each row twice, once to check that the array is not empty.
        .selectExpr("task", "inline_outer(packed)")
    )


def _count_segments(band: Sequence[Row], first: int = 0, last: float = math.inf) -> int:
    return sum(
        bucket.lines * max(0, min(bucket.edits, last) - first + 1) for bucket in band
    )


def _fits_in_band(buckets: Sequence[Row], max_segments: int) -> bool:
    is_narrow = buckets[-1].longest < 2 * buckets[0].shortest
    return _count_segments(buckets, last=1 if is_narrow else math.inf) <= max_segments


def _group_length_bands(buckets: Sequence[Row], max_segments: int) -> list[list[Row]]:
    """Group consecutive length buckets into bands that fill a shard.

    A band spans at least a 2x length range, provided two segments per line fit, so that few lines match two bands.
    """
    bands: list[list[Row]] = []
    for bucket in buckets:
        if bands and _fits_in_band([*bands[-1], bucket], max_segments):
            bands[-1].append(bucket)
        else:
            bands.append([bucket])
    return bands


def _split_into_shards(
    band: Sequence[Row], max_segments: int
) -> Iterator[SegmentShard]:
    first, max_edits = 0, band[-1].edits
    while first <= max_edits:
        last = max(
            first,
            bisect_right(
                range(max_edits + 1),
                max_segments,
                key=partial(_count_segments, band, first),
            )
            - 1,
        )
        num_segments = _count_segments(band, first, last)
        num_splits = math.ceil(num_segments / max_segments)
        for split_index in range(num_splits):
            yield SegmentShard(
                band[0].shortest,
                band[-1].longest,
                max_edits,
                first,
                last,
                num_segments // num_splits,
                split_index,
                num_splits,
            )
        first = last + 1
