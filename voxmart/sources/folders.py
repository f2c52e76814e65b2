"""Read CSV files from a file system, producing the same rows as for files stored in a table.

A small file is parsed by a single task, while a large one is split across executors by `blocks`.
The parsed records do not depend on file size or encoding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmart.errors import SourceError
from voxmart.functions.encodings import decode, detect_bom_encoding
from voxmart.operators.numbering import add_global_row_number
from voxmart.operators.skew import lookup
from voxmart.runtime.files import Location, escape_glob
from voxmart.runtime.scratch import save
from voxmart.runtime.session import get_shuffle_partitions
from voxmart.sources.blocks import read_records
from voxmart.sources.delimited import bind_header, scan_contents, split_fields

LARGE_FILE_BYTES = 32 * 1024**2

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_COLUMNS = ("_metadata.file_path AS file_name", "path", "length")


def list_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """List each file's `file_name` (URI), `path` and `length`. `options` are Spark file source options."""
    return in_few_tasks(
        spark.read.load(folder, "binaryFile", **options).selectExpr(*_LISTING_COLUMNS)
    )


def in_few_tasks(files: DataFrame) -> DataFrame:
    """Coalesce a file scan to the shuffle partition count. Spark otherwise runs a task per few files, however small."""
    return files.coalesce(get_shuffle_partitions(files.sparkSession))


def scan_folder(
    spark: SparkSession,
    folder: str,
    field_names: Sequence[str],
    delimiter: str = ",",
    pattern: str = "*.csv",
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Scan a file or folder with `scan_listed_files`, assigning `file_id` in file name order.

    Raises:
        SourceError: The path does not exist.
    """
    if not Location(spark, folder).exists():
        raise SourceError(f"{folder} does not exist")
    numbered_df = add_global_row_number(
        list_files(spark, folder, pathGlobFilter=pattern), ["file_name"], "file_id"
    )
    listing_df = numbered_df.withColumn("field_delimiter", F.lit(delimiter))
    return scan_listed_files(
        listing_df, field_names, folder, large_file_bytes, pathGlobFilter=pattern
    )


def scan_listed_files(
    listing: DataFrame,
    field_names: Sequence[str],
    folder: str | None = None,
    large_file_bytes: int = LARGE_FILE_BYTES,
    **options: str,
) -> DataFrame:
    """Parse the files in a `list_files` result with an added `field_delimiter`, like `delimited.scan_contents`.

    Each file's `encoding` is detected from its byte order mark and defaults to UTF-8.

    Args:
        folder: The folder that was listed using `options`. If omitted, each file is loaded by its path.
    """

    def collect_paths(files: DataFrame) -> list[str]:
        # Collecting is acceptable here because Spark already holds a scan's paths in memory.
        return [escape_glob(row.path) for row in files.select("path").collect()]

    spark = listing.sparkSession
    is_small = F.col("length") <= large_file_bytes
    metadata_df = listing.drop("path", "length")
    small_files_df = (
        spark.read.load(
            folder or collect_paths(listing.filter(is_small)), "binaryFile", **options
        )
        .filter(is_small)
        .selectExpr("_metadata.file_path AS file_name", "content")
        .transform(in_few_tasks)
        .withColumn("encoding", detect_bom_encoding("content"))
        .withColumn("content", decode("content", "encoding"))
        .join(metadata_df, "file_name")
    )
    fields_df = scan_contents(small_files_df, field_names)
    if not (large_paths := collect_paths(listing.filter(~is_small))):
        return fields_df

    records_df = save(
        read_records(large_paths, metadata_df.select("file_name", "field_delimiter"))
    ).rows
    header_df = records_df.filter("record_no = 0").join(metadata_df, "file_name")
    data_df = records_df.filter("record_no > 0")
    header_lookup = save(
        bind_header(header_df, "record", field_names).drop(
            "record", "record_no", "encoding"
        )
    )
    with_header_df = lookup(
        data_df,
        header_lookup.rows,
        "file_name",
        table_size=header_lookup.size,
        spread_by=["record_no"],
    )
    header_only_df = header_df.join(
        data_df.filter("record_no = 1"), "file_name", "left_anti"
    )
    placeholder_df = scan_contents(
        header_only_df.withColumnRenamed("record", "content").drop("record_no"),
        field_names,
    )
    return fields_df.unionByName(split_fields(with_header_df, field_names)).unionByName(
        placeholder_df
    )


def stream_file_listing(
    spark: SparkSession,
    folder: str,
    delimiter: str = ",",
    pattern: str = "*.csv",
    **options: str,
) -> DataFrame:
    """Stream a listing for `scan_listed_files` as files of any size are moved into a folder.

    `file_id` is a hash of the file's path, and `run_at` (the extraction time) is its modification time.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(pathGlobFilter=pattern, **options)
    )
    files_df = reader.load(folder).selectExpr(
        "xxhash64(path) AS file_id", "modificationTime AS run_at", *_LISTING_COLUMNS
    )
    return files_df.withColumn("field_delimiter", F.lit(delimiter))
