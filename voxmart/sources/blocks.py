"""Split large CSV files into records across executors, using the same parsing rules as `delimited`.

Whether a block starts inside a quoted field depends on the preceding blocks. Each block is therefore
evaluated for both initial quote states and summarized by its end state for each. Composing the summaries
gives every block's actual initial state. Window partitions span at most one block or one file's list of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmart.functions.encodings import DEFAULT_ENCODING, decode, detect_bom_encoding
from voxmart.operators.skew import lookup
from voxmart.runtime.scratch import save
from voxmart.sources.delimited import HAS_UNESCAPED_QUOTE, ends_inside_quotes

_BLOCK_KEY = ["file_name", "block"]
_BLOCK_WINDOW = "PARTITION BY file_name, block ORDER BY line_no"
_FILE_WINDOW = "PARTITION BY file_name ORDER BY block"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def read_records(paths: Sequence[str], delimiters: DataFrame) -> DataFrame:
    """Read files into one row per `record`, with `file_name`, `encoding` and `record_no` (0 for the header).

    `delimiters` maps each `file_name` to its `field_delimiter`. A file with only empty lines gets an empty header.
    """
    spark = delimiters.sparkSession
    first_blocks = (
        _read_raw_lines(spark, paths, DEFAULT_ENCODING)
        .filter("block = 0")
        .groupBy("file_name")
    )
    bom_df = first_blocks.agg(F.expr("min_by(substr(bytes, 1, 4), line_no) AS mark"))
    files = save(
        bom_df.select("file_name", detect_bom_encoding("mark").alias("encoding")).join(
            delimiters, "file_name"
        )
    )

    def read_lines(encoding: str, file_names: list[str]) -> DataFrame:
        raw_df = _read_raw_lines(spark, paths, encoding, file_names)
        code_unit_size = len("\n".encode(encoding))
        return (
            _repair_false_line_breaks(raw_df, code_unit_size)
            if code_unit_size > 1
            else raw_df.drop("line_feed")
        )

    encoding_groups = (
        files.rows.groupBy("encoding").agg(F.collect_list("file_name")).collect()
    )
    lines_df = reduce(
        DataFrame.unionByName,
        (read_lines(*group) for group in encoding_groups or [(DEFAULT_ENCODING, [])]),
    )
    lines_df = lookup(
        lines_df, files.rows, "file_name", table_size=files.size, spread_by=["block"]
    )
    records_df = _join_lines(
        lines_df.withColumn("line", decode("bytes", "encoding")).drop("bytes")
    )
    empty_headers_df = files.rows.selectExpr("file_name", "encoding", "0L AS record_no")
    return records_df.join(empty_headers_df, empty_headers_df.columns, "full").fillna(
        {"record": ""}
    )


def _read_raw_lines(
    spark: SparkSession,
    paths: Sequence[str],
    encoding: str,
    file_names: list[str] | None = None,
) -> DataFrame:
    """Split files on line feeds, returning each line's raw `bytes` and its byte `width` including the line feed."""
    line_feed = "\n".encode(encoding)
    text_df = spark.read.text(list(paths), lineSep=line_feed.decode())
    return (
        text_df
        if file_names is None
        else text_df.filter(F.col("_metadata.file_path").isin(file_names))
    ).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
        "binary(value) AS bytes",
        f"X'{line_feed.hex()}' AS line_feed",
        f"bigint(octet_length(value) + {len(line_feed)}) AS width",
    )


def _repair_false_line_breaks(raw_lines: DataFrame, code_unit_size: int) -> DataFrame:
    """Merge lines that were split where bytes spanning two adjacent code units matched a line feed."""
    block_sizes_df = raw_lines.groupBy(*_BLOCK_KEY).agg(F.sum("width").alias("width"))
    block_offsets_df = block_sizes_df.selectExpr(
        *_BLOCK_KEY, f"sum(width) OVER ({_FILE_WINDOW}) - width AS block_start"
    )
    line_offsets_df = raw_lines.join(
        save(block_offsets_df).rows, _BLOCK_KEY
    ).selectExpr("*", f"block_start + sum(width) OVER ({_BLOCK_WINDOW}) - width AS at")

    aligned_start_sql = (
        f"max(IF(at % {code_unit_size} = 0, struct(block, at AS line_no), NULL))"
    )
    last_starts_df = line_offsets_df.groupBy(*_BLOCK_KEY).agg(
        F.expr(f"{aligned_start_sql} AS last")
    )
    prev_starts_df = save(
        last_starts_df.selectExpr(
            *_BLOCK_KEY,
            f"max(last) OVER ({_FILE_WINDOW} {_PRECEDING_ROWS_FRAME}) AS carried",
        )
    ).rows
    return (
        line_offsets_df.join(prev_starts_df, _BLOCK_KEY)
        .withColumn(
            "start",
            F.expr(f"coalesce({aligned_start_sql} OVER ({_BLOCK_WINDOW}), carried)"),
        )
        .groupBy("file_name", "file_size", "start.block", "start.line_no")
        .agg(
            F.expr("listagg(bytes || line_feed) WITHIN GROUP (ORDER BY at) AS bytes"),
            F.sum("width").alias("width"),
        )
        .withColumn("mark", F.expr(f"IF(line_no = 0, {code_unit_size}, 0)"))
        .selectExpr(
            "* EXCEPT (bytes, mark)",
            f"substr(bytes, mark + 1, int(width) - mark - {code_unit_size}) AS bytes",
        )
    )


def _compose_quote_transitions(transitions: DataFrame, window: str) -> DataFrame:
    """Compose quote state transitions cumulatively over a window.

    `from_outside` and `from_inside` hold the end state (1 inside quotes, 0 outside) for each initial state.
    In the result, they cover all transitions up to and including the current row. A transition toggles,
    preserves or sets the state, so the state follows from the last value set and the toggles since.
    """
    return (
        transitions.selectExpr(
            "*", f"count_if(from_outside > from_inside) OVER ({window}) AS flips"
        )
        .selectExpr(
            "*",
            f"last(IF(from_outside = from_inside, from_inside + flips, NULL), true) OVER ({window}) fixed",
        )
        .selectExpr(
            "* EXCEPT (from_outside, from_inside, flips, fixed)",
            "(coalesce(fixed, 0) + flips) % 2 AS from_outside",
            "(coalesce(fixed, 1) + flips) % 2 AS from_inside",
        )
    )


def _join_lines(lines: DataFrame) -> DataFrame:
    has_quote_sql = """contains(line, '"')"""
    quote_prefixed_sql = """'"' || line"""
    transitions_df = lines.selectExpr(
        "*",
        f"IF({has_quote_sql}, int({ends_inside_quotes('line')}), 0) AS from_outside",
        f"IF({has_quote_sql}, int({ends_inside_quotes(quote_prefixed_sql)}), 1) AS from_inside",
        f"{has_quote_sql} AND line RLIKE r'{HAS_UNESCAPED_QUOTE}' AS can_close",
    )
    line_states_df = _compose_quote_transitions(
        transitions_df, _BLOCK_WINDOW
    ).selectExpr(
        "*",
        f"array(lag(from_outside, 1, 0) OVER ({_BLOCK_WINDOW}) = 1, lag(from_inside, 1, 1) OVER ({_BLOCK_WINDOW}) = 1) AS open",
        f"bool_or(can_close) OVER ({_BLOCK_WINDOW} DESC) AS closes_in_block",
        f"row_number() OVER ({_BLOCK_WINDOW} DESC) = 1 AS ends_block",
        r"line NOT IN ('', '\r') AS is_filled",
    )

    def count_record_starts(can_close_sql: str) -> str:
        count_exprs = (
            f"count_if(is_filled AND NOT (open[{state}] AND {can_close_sql}))"
            for state in (0, 1)
        )
        return f"array({', '.join(count_exprs)})"

    summaries_df = line_states_df.groupBy(*_BLOCK_KEY, "file_size").agg(
        *(
            F.max_by(column, "line_no").alias(column)
            for column in ("from_outside", "from_inside")
        ),
        F.bool_or("can_close").alias("can_close"),
        F.sum("width").alias("width"),
        F.expr(f"{count_record_starts('true')} AS starts"),
        F.expr(f"{count_record_starts('closes_in_block')} AS starts_at_end"),
    )
    block_states_df = (
        _compose_quote_transitions(summaries_df, _FILE_WINDOW)
        .selectExpr(
            "*",
            f"int(lag(from_outside, 1, 0) OVER ({_FILE_WINDOW})) AS begins",
            f"coalesce(bool_or(can_close) OVER ({_FILE_WINDOW} DESC {_PRECEDING_ROWS_FRAME}), false) AS closes_later",
            # Spark's text reader skips the 3-byte UTF-8 BOM and does not report a missing trailing line feed.
            f"""lead(block) OVER ({_FILE_WINDOW}) IS NULL
                AND file_size - sum(width) OVER ({_FILE_WINDOW}) NOT IN (0, 3) AS lacks_line_feed""",
        )
        .withColumn("starts", F.expr("IF(closes_later, starts, starts_at_end)[begins]"))
        .selectExpr(
            *_BLOCK_KEY,
            "begins",
            "closes_later",
            "lacks_line_feed",
            f"sum(starts) OVER ({_FILE_WINDOW}) - starts AS before",
        )
    )

    # An opening quote with no closing quote later in the file is treated as a literal.
    is_continued_sql = "open[begins] AND (closes_later OR closes_in_block)"
    return (
        line_states_df.join(save(block_states_df).rows, _BLOCK_KEY)
        .selectExpr(
            "*",
            f"{is_continued_sql} AS is_continued",
            "lacks_line_feed AND ends_block AS is_cut",
        )
        .filter("is_continued OR is_filled OR is_cut")
        .withColumn(
            "record_no",
            F.expr(f"before + count_if(NOT is_continued) OVER ({_BLOCK_WINDOW}) - 1"),
        )
        .groupBy("file_name", "encoding", "record_no")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(block, line_no, line))).line, '\n') AS record"
            ),
            F.bool_or("is_cut").alias("is_cut"),
        )
        .selectExpr(
            "* EXCEPT (record, is_cut)",
            r"IF(is_cut, record, regexp_replace(record, r'\r\z', '')) AS record",
        )
    )
