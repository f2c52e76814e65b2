"""Streaming aggregations over staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voxmart.functions.dates import utc_date
from voxmart.functions.members import with_product
from voxmart.functions.scores import safe_divide, score_sum
from voxmart.operators.latest import get_latest_records
from voxmart.plans.load import NOT_OLDER
from voxmart.schema import RECORD_KEY, SCORE, VERSION_ORDER, Table
from voxmart.storage.snapshots import SnapshotWriter, TableSet
from voxmart.storage.tables import TableReader
from voxmart.streaming.sink import StreamOptions, publish_batches

DAILY_VOLUME = Table(
    "daily_source_volume",
    dict(
        source_name="string",
        event_date="date",
        staged_rows="bigint",
        scored_rows="bigint",
        late_rows="bigint",
        early_rows="bigint",
        last_extracted_at="timestamp",
    ),
    key=("source_name", "event_date"),
    grows=False,
)

# Each record's current and previous contribution to product totals, and the snapshot that last changed it.
CONTRIBUTIONS = Table(
    "contributions",
    dict(
        source_name="string",
        external_id="string",
        extracted_at="timestamp",
        staging_id="bigint",
        product_name="string",
        changed_in="bigint",
    ),
    key=RECORD_KEY,
).with_optional(score=SCORE, former_product="string", former_score=SCORE)

PRODUCT_TOTALS = Table(
    "product_totals",
    dict(
        product_name="string",
        records="bigint",
        scored_records="bigint",
        score_sum="decimal(20,2)",
    ),
    key=("product_name",),
)


def track_daily_volume(
    staged: DataFrame,
    tables: TableSet,
    options: StreamOptions,
    late_after_hours: int = 168,
) -> StreamingQuery:
    """Maintain `DAILY_VOLUME`: staged row counts per source and event date, including late and early counts.

    Feedback can be extracted years after it was written, so there is no watermark and no row is
    dropped. The state holds one entry per source and day, regardless of row volume.
    """
    lag_micros = "unix_micros(extracted_at) - unix_micros(source_created_at)"
    volume_df = staged.groupBy(
        "source_name", utc_date("source_created_at").alias("event_date")
    ).agg(
        F.expr("count(1) AS staged_rows"),
        F.expr("count(score) AS scored_rows"),
        F.expr(
            f"count_if({lag_micros} > {late_after_hours * 3_600_000_000}) AS late_rows"
        ),
        F.expr(f"count_if({lag_micros} < 0) AS early_rows"),
        F.expr("max(extracted_at) AS last_extracted_at"),
    )
    return publish_batches(
        volume_df,
        tables,
        lambda writer, batch_df, _: writer.upsert(DAILY_VOLUME, batch_df),
        options,
        "update",
    )


def track_product_scores(
    staged: DataFrame, tables: TableSet, options: StreamOptions
) -> StreamingQuery:
    """Maintain `PRODUCT_TOTALS`, counting only the latest version of each record.

    A correction retracts the record's previous contribution and adds the new one, so each micro-batch
    updates only the affected products. Read the result with `get_product_scores`.
    """

    def process_batch(writer: SnapshotWriter, batch_df: DataFrame, _token: str) -> None:
        incoming_df = with_product(get_latest_records(batch_df)).selectExpr(
            *RECORD_KEY,
            *VERSION_ORDER,
            "product_name",
            "score",
            f"{writer.number}L AS changed_in",
            "NULL AS former_product",
            "NULL AS former_score",
        )
        previous_value_exprs = {
            "former_product": "old.product_name",
            "former_score": "old.score",
        }
        writer.upsert(
            CONTRIBUTIONS, incoming_df, previous_value_exprs, only_if=NOT_OLDER
        )
        deltas_expr = (
            "stack(2, product_name, 1, score, former_product, -1, -former_score)"
        )
        deltas_df = (
            writer.written(CONTRIBUTIONS)
            .filter(f"changed_in = {writer.number}")
            .selectExpr(f"{deltas_expr} AS (product_name, sign, score)")
            .filter("product_name IS NOT NULL")
            .groupBy("product_name")
            .agg(
                F.expr("sum(sign) AS records"),
                F.expr("sum(IF(score IS NULL, 0, sign)) AS scored_records"),
                F.coalesce(score_sum(), F.lit(0)).alias("score_sum"),
            )
        )
        increment_exprs = {
            name: f"CAST(old.{name} + new.{name} AS {data_type})"
            for name, data_type in PRODUCT_TOTALS.columns.items()
        }
        writer.upsert(PRODUCT_TOTALS, deltas_df, increment_exprs)

    return publish_batches(
        staged.select(*RECORD_KEY, *VERSION_ORDER, "score", "metadata"),
        tables,
        process_batch,
        options,
    )


def get_product_scores(tables: TableReader) -> DataFrame:
    """Return the totals and mean score of each product that currently has at least one record."""
    return (
        tables.read(PRODUCT_TOTALS)
        .filter("records > 0")
        .withColumn("score_sum", F.expr("IF(scored_records > 0, score_sum, NULL)"))
        .withColumn("mean_score", safe_divide("score_sum", "scored_records"))
    )
