"""Test data builders and assertion helpers. All people, addresses and texts in the tests are synthetic."""

import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from voxmart.schema import STAGED_FEEDBACK

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(5,2)": pa.decimal128(5, 2),
}


def at(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def staged_row(staging_id: int, external_id: str = "A", **values) -> dict:
    row = dict(
        staging_id=staging_id,
        batch_id="batch",
        record_id=f"{staging_id:032x}",
        source_type="Csv",
        source_name="Surveys",
        external_id=external_id,
        author_name="Noor",
        content=f"text {staging_id}",
        score=Decimal(3),
        source_created_at=at("2024-03-01"),
        extracted_at=at("2026-04-01"),
        metadata={},
    )
    row.update(values)
    if not isinstance(row["metadata"], str):
        row["metadata"] = json.dumps(row["metadata"])
    return row


def to_arrow(table, rows) -> pa.Table:
    """Build an Arrow table from rows given as dicts or as tuples in column order."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table, rows):
    return spark.createDataFrame(to_arrow(table, rows))


def make_staged_df(spark, *rows):
    return make_df(spark, STAGED_FEEDBACK, rows)


def write_tables(data_dir: Path, tables: dict) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow(table, rows), data_dir / f"{table.name}.parquet")
    return str(data_dir)


def read_table(data_dir, table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ],
    )


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing only the columns in `expected`."""
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    actual_sorted, expected_sorted = (
        sort_rows(tuple(row[column] for column in columns) for row in rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}:\n{actual_row}\n!=\n{expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@contextmanager
def started_together(request, spark, data_dir: str):
    """Run each `query` parameter of the module's selected tests concurrently and yield futures keyed by query.

    Small Spark jobs mostly wait on other threads, so running several at once takes little longer than running one.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "query" in item.fixturenames
    ]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)

    def run_query(query) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {query: pool.submit(run_query, query) for query in queries}


@contextmanager
def settings(spark, values: dict):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def disable_broadcast_joins(spark):
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the final physical plan of each query run in the block."""

    def iter_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )
        while newest_first.hasNext():
            yield newest_first.next()

    plans = []
    last_execution_id = next(
        (execution.executionId() for execution in iter_executions()), -1
    )
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in takewhile(
            lambda e: e.executionId() > last_execution_id, iter_executions()
        )
    ]


def count_rows_read(spark, action) -> int:
    """Call `action` and return the number of rows its Spark tasks read from files."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = spark._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    # Stage info may be missing: in a long session, the status store evicts skipped stages first.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if context.statusTracker().getStageInfo(stage_id)
    }
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def count_scans(plans: list[str], file_name: str) -> int:
    """Count the scans of a file in the given plans, excluding scans replaced by adaptive query execution."""
    scan_count = 0
    for plan in plans:
        tree, *nodes = plan.split("\n\n")
        final_plan = tree.partition("== Initial Plan ==")[0]
        scan_count += sum(
            node.split()[0] in final_plan
            for node in nodes
            if "Scan parquet" in node and f"{file_name}]" in node
        )
    return scan_count
