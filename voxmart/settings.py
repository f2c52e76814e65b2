"""Turn a TOML settings file into the sources of a run; `examples/settings.toml` shows every option."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmart.errors import SourceError
from voxmart.runtime.scratch import save
from voxmart.runtime.session import create_local_df
from voxmart.schema import SURVEY_FIELDS
from voxmart.sources.comments import COMMENT_MAPPING, MAX_RECORDS, kept_comments
from voxmart.sources.endpoints import (
    CLIENT_NAME,
    TIMEOUT_SECONDS,
    fetch_responses,
    http_get,
    number_endpoints,
)
from voxmart.sources.folders import scan_folder
from voxmart.sources.records import Source, SourceMapping
from voxmart.sources.requests import CommentApiConfig, build_post_requests
from voxmart.sources.reviews import (
    ORDERED_REVIEW_MAPPING,
    REVIEW_MAPPING,
    ReviewDatabase,
    read_database,
)
from voxmart.sources.surveys import SURVEY_FILE_MAPPING, parse_survey_fields
from voxmart.storage.staging import Staging


def configured_sources(spark: SparkSession, settings: Mapping) -> list[Source]:
    """Build a source for each configured `surveys`, `reviews`, `comments` and `custom` section."""
    build_api_source = partial(api_source, staging=settings.get("staging"))
    builders = {
        "surveys": survey_source,
        "reviews": database_source,
        "comments": build_api_source,
    }
    if unknown_keys := settings.keys() - {*builders, "custom", "staging", "warehouse"}:
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
    sources = [
        build(spark, **settings[section])
        for section, build in builders.items()
        if section in settings
    ]
    return sources + [
        create_mapped_source(spark, **section) for section in settings.get("custom", [])
    ]


def survey_source(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    pattern: str = "*.csv",
    time_format: str | None = None,
) -> Source:
    """Create a source that reads surveys from a CSV file or a directory of CSV files."""

    def read(_: datetime) -> DataFrame:
        raw_df = scan_folder(spark, path, SURVEY_FIELDS, delimiter, pattern)
        return save(parse_survey_fields(raw_df, time_format)).rows

    return Source(SURVEY_FILE_MAPPING, read)


def database_source(
    spark: SparkSession,
    options: Mapping[str, str] | None = None,
    options_from_env: Mapping[str, str] | None = None,
    **database,
) -> Source:
    """Create a JDBC review source. `options_from_env` maps credential options to environment variable names."""

    def read(_: datetime) -> DataFrame:
        env_vars = options_from_env or {}
        if missing_vars := sorted(set(env_vars.values()) - os.environ.keys()):
            raise SourceError(
                f"environment variables are not set: {', '.join(missing_vars)}"
            )
        secrets = {option: os.environ[env_var] for option, env_var in env_vars.items()}
        return save(
            read_database(
                spark,
                ReviewDatabase(**database, options={**(options or {}), **secrets}),
            )
        ).rows

    return Source(
        ORDERED_REVIEW_MAPPING if database.get("order_by") else REVIEW_MAPPING, read
    )


def api_source(
    spark: SparkSession,
    urls: Sequence[str] = (),
    url_list: str | None = None,
    base_url: str | None = None,
    post_endpoint: str | None = None,
    staging: str | None = None,
    client_name: str = CLIENT_NAME,
    headers: Mapping[str, str] | None = None,
    max_records: int = MAX_RECORDS,
    timeout_seconds: float = TIMEOUT_SECONDS,
    **fetching,
) -> Source:
    """Create a source that fetches comments from `urls` and any URLs listed at `url_list`.

    Args:
        url_list: Path to text files containing one URL per line.
        base_url: Base URL used to resolve `urls` and `post_endpoint`.
        post_endpoint: Additional endpoint to call for each post in the table at `staging`.
    """
    if base_url or post_endpoint:
        api = CommentApiConfig(
            base_url or "", post_endpoint or "", client_name, timeout_seconds
        )
        urls = [api.resolve(url) for url in urls]
    fetching = {
        "transport": partial(http_get, headers=headers),
        "timeout": timeout_seconds,
        **fetching,
    }

    def read(run_at: datetime) -> DataFrame:
        url_df = create_local_df(spark, [(url,) for url in urls], "url string")
        if url_list:
            url_df = url_df.union(
                spark.read.text(url_list).selectExpr("trim(value)")
            ).filter("url != ''")
        url_df = url_df.withColumn("user_agent", F.lit(client_name))
        if post_endpoint:
            url_df = url_df.union(
                build_post_requests(Staging(spark, staging).read(), api).select(
                    "url", "user_agent"
                )
            )
        return fetch_responses(number_endpoints(url_df, run_at), **fetching)

    return Source(
        COMMENT_MAPPING,
        read,
        partial(kept_comments, max_records=max_records),
        str(max_records),
    )


def create_mapped_source(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    **mapping,
) -> Source:
    """Create a source for any Spark-readable format, passing extra keyword arguments to `SourceMapping`."""
    return Source(
        SourceMapping(**mapping),
        lambda _: spark.read.load(path, format, **(options or {})),
    )
