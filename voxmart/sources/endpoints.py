"""Call comment endpoints from the executors."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.dates import as_utc
from voxmart.operators.numbering import add_global_row_number
from voxmart.runtime.scratch import save
from voxmart.schema import COMMENT_RESPONSES

# Tasks receive these functions themselves, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 30.0
CLIENT_NAME = "voxmart"

# Takes an endpoint's row and the timeout; gives status and body, both None if there is no answer.
Transport = Callable[[dict, float], tuple[int | None, str | None]]


def http_get(
    endpoint: dict, timeout: float, headers: Mapping[str, str] | None = None
) -> tuple[int | None, str | None]:
    """One GET without retry, as the endpoint's `user_agent` if it has one.

    Error statuses are answers; the timeout covers the body as well.
    """
    sent = {
        "Accept": "application/json",
        "User-Agent": endpoint.get("user_agent") or CLIENT_NAME,
        **(headers or {}),
    }
    deadline = time.monotonic() + timeout
    try:
        if urlsplit(endpoint["url"]).scheme not in ("http", "https"):
            return None, None
        try:
            response = urlopen(Request(endpoint["url"], headers=sent), timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            body = bytearray()
            while chunk := response.read1(2**16):
                if time.monotonic() > deadline:
                    return None, None
                body += chunk
            text = body.decode(
                response.headers.get_content_charset("utf-8"), errors="replace"
            )
            return response.status, text.removeprefix("\N{BYTE ORDER MARK}")
    except (OSError, HTTPException, ValueError, LookupError):
        return None, None


def number_endpoints(urls: DataFrame, run_at: datetime) -> DataFrame:
    """Turn rows with a `url` into one run's endpoints: each URL once, numbered in alphabetical order."""
    numbered = add_global_row_number(
        urls.dropDuplicates(["url"]), ["url"], "response_id"
    )
    return numbered.withColumn("run_at", F.lit(as_utc(run_at)))


def fetch_responses(
    endpoints: DataFrame,
    transport: Transport = http_get,
    timeout: float = TIMEOUT_SECONDS,
    tasks: int | None = None,
    connections_per_task: int = 8,
) -> DataFrame:
    """Call each row's `url` once, and return `response_id`, `run_at`, `url`, `http_status`, `body`.

    Answers are saved before they are returned, so using them never calls an endpoint again. Only
    a task that is lost before it finishes repeats its calls.

    Args:
        tasks: At most `tasks * connections_per_task` calls are open at once. By default there is
            a task for each core.
    """

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                # Bodies are far larger than URLs, so only a few are held at a time.
                step = 32 * connections_per_task
                for start in range(0, batch.num_rows, step):
                    asked = batch.slice(start, step)
                    answers = list(
                        pool.map(
                            lambda endpoint: transport(endpoint, timeout),
                            asked.to_pylist(),
                        )
                    )
                    yield (
                        asked.select(["response_id", "run_at", "url"])
                        .append_column(
                            "http_status",
                            pa.array([status for status, _ in answers], pa.int32()),
                        )
                        .append_column(
                            "body", pa.array([body for _, body in answers], pa.string())
                        )
                    )

    tasks = tasks or endpoints.sparkSession.sparkContext.defaultParallelism
    return save(
        endpoints.repartition(tasks, "response_id").mapInArrow(
            call, COMMENT_RESPONSES.ddl
        )
    ).rows
