"""Run the feedback warehouse's jobs. The exit status is 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from voxmart import catalog
from voxmart.errors import ConcurrentWrite, ConstraintViolation
from voxmart.history.versions import drop_consecutive_duplicates
from voxmart.models.text import predict_areas, predict_scores
from voxmart.plans.backfill import backfill_surveys
from voxmart.plans.etl import run_etl
from voxmart.plans.incremental import load_new_rows
from voxmart.plans.load import load_warehouse
from voxmart.plans.migration import migrate_from_export
from voxmart.plans.repair import repair_orphans
from voxmart.quality.audit import WarehouseAudit
from voxmart.reports.star import SAMPLE_ROWS
from voxmart.runtime.scratch import new_folder, release_checkpoints, save
from voxmart.runtime.session import RECOMMENDED_SETTINGS
from voxmart.schema import SURVEY_ROWS
from voxmart.settings import configured_sources
from voxmart.storage.snapshots import TableSet
from voxmart.storage.staging import Staging
from voxmart.storage.tables import TableFolder
from voxmart.streaming.sink import StreamOptions
from voxmart.streaming.upserts import load_staged_rows

log = logging.getLogger("voxmart")

_TEXT_MODELS = {"scores": predict_scores, "areas": predict_areas}


class Commands:
    """CLI subcommand handlers. Each method takes the parsed options and returns True on success."""

    def __init__(self, spark: SparkSession, settings: dict):
        self.spark = spark
        self.settings = settings
        self.staging = Staging(spark, settings["staging"])
        self.warehouse = TableSet(spark, settings["warehouse"])

    def run(self, at: datetime, new_only: bool) -> bool:
        """Stage every source, and load the warehouse if all succeeded."""
        sources = configured_sources(self.spark, self.settings)
        return run_etl(
            sources, self.staging, self.warehouse, at, new_only=new_only
        ).ingestion.is_successful

    def load(self, at: datetime, new_only: bool) -> bool:
        """Load staged rows into the warehouse without extracting."""
        if new_only:
            load_new_rows(self.staging.read(), self.warehouse, until=at, loaded_at=at)
        else:
            load_warehouse(self.staging.read(), self.warehouse, at)
        return True

    def extend(self, metadata_key: str, at: datetime) -> bool:
        """Add a dimension for a metadata key to the star schema and run a full load."""
        load_warehouse(
            self.staging.read(), self.warehouse, at, new_dimensions=[metadata_key]
        )
        return True

    def repair(self, at: datetime) -> bool:
        """Repair null and dangling foreign keys in the fact table."""
        result = repair_orphans(self.warehouse, at)
        print(
            f"orphan facts: {result.orphans_before:,} before, {result.orphans_after:,} after"
        )
        return not result.orphans_after

    def follow(self, checkpoint: str, every: str | None) -> bool:
        """Stream staged batches into the warehouse as they arrive."""
        options = StreamOptions(checkpoint, every)
        load_staged_rows(
            self.staging.read_stream(), self.warehouse, options
        ).awaitTermination()
        return True

    def backfill(self, backlog: str, quarantine: str, at: datetime) -> bool:
        """Backfill raw survey rows, quarantining those that cannot be parsed."""
        backlog_df = self.spark.read.schema(SURVEY_ROWS.ddl).parquet(backlog)
        backfill_surveys(
            backlog_df,
            self.staging,
            self.warehouse,
            TableSet(self.spark, quarantine),
            at,
        )
        return True

    def migrate(self, export: str) -> bool:
        """Migrate from the Parquet export of an existing installation."""
        return bool(
            migrate_from_export(
                TableFolder(self.spark, export), self.staging, self.warehouse
            )
        )

    def compact(self, target: str) -> bool:
        """Copy staging without consecutive duplicates; loading the copy produces the same warehouse."""
        Staging(self.spark, target).create_from(
            save(drop_consecutive_duplicates(self.staging.read())).rows
        )
        return True

    def audit(self, out: str | None) -> bool:
        """Show table sizes, orphan facts, repeated records and a sample, and write them in full."""
        output_dir = out or new_folder(self.spark, "audit")
        audit_tables = WarehouseAudit(self.warehouse.current()).write(output_dir)
        metrics = dict(sorted(audit_tables["measures"].collect()))
        for metric, row_count in metrics.items():
            print(f"{metric:<16}{row_count:>16,}")
        audit_tables["sample"].show(SAMPLE_ROWS, truncate=False)
        print(f"The whole audit, with every repeated record, is in {output_dir}")
        return not (metrics["orphan_facts"] or metrics["duplicate_keys"])

    def predict(self, label: str, holdout_from: datetime, out: str | None) -> bool:
        """Predict missing scores or areas from the text, and evaluate on a holdout set of later records."""
        predictions = _TEXT_MODELS[label](self.staging.read(), holdout_from)
        print(predictions.summary)
        return _output_result(predictions.rows, out)

    def report(self, name: str, out: str | None) -> bool:
        """Compute a report on the published warehouse and its staging history."""
        return _output_result(
            catalog.report(name, self.staging.read(), self.warehouse.current()), out
        )

    def sql(self, query: str, out: str | None) -> bool:
        """Run Spark SQL over the published warehouse tables and staged_feedback."""
        catalog.register_views(self.staging.read(), self.warehouse.current())
        return _output_result(self.spark.sql(query), out)

    def unused(self, keep: int) -> bool:
        """List the warehouse folders that can be expired."""
        for folder in self.warehouse.unused_folders(keep):
            print(folder)
        return True


def _output_result(df: DataFrame, output_path: str | None) -> bool:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(SAMPLE_ROWS, truncate=False)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voxmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    commands = {}
    for name in (name for name in vars(Commands) if not name.startswith("_")):
        help_text = getattr(Commands, name).__doc__
        commands[name] = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        commands[name].add_argument(
            "settings", type=Path, help="a TOML file with the locations and sources"
        )

    for name in ("run", "load", "extend", "repair", "backfill"):
        commands[name].add_argument(
            "--at",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="job time",
        )
    for name in ("predict", "report", "sql"):
        commands[name].add_argument(
            "--out",
            help="write all rows to this new Parquet folder instead of showing some",
        )
    for name in ("run", "load"):
        commands[name].add_argument(
            "--new-only",
            action="store_true",
            help="skip rows that earlier such loads took",
        )
    commands["extend"].add_argument("metadata_key", help="such as channel")
    commands["audit"].add_argument(
        "--out", help="a new folder for the audit; by default one in the shared folder"
    )
    commands["predict"].add_argument("label", choices=_TEXT_MODELS)
    commands["predict"].add_argument(
        "holdout_from",
        type=datetime.fromisoformat,
        help="learn from earlier records only",
    )
    commands["follow"].add_argument(
        "checkpoint", help="a shared folder in which the stream records its progress"
    )
    commands["follow"].add_argument(
        "--every", help="such as '1 minute'; without it, stop after catching up"
    )
    commands["backfill"].add_argument(
        "backlog", help="a Parquet table of row_id and the seven survey fields"
    )
    commands["backfill"].add_argument(
        "quarantine", help="where to keep the unreadable rows"
    )
    commands["migrate"].add_argument(
        "export", help="a folder with <table>.parquet for each exported table"
    )
    commands["compact"].add_argument(
        "target", help="where to create the smaller staging table"
    )
    commands["report"].add_argument(
        "name", choices=catalog.REPORT_NAMES, metavar="name", help="one of %(choices)s"
    )
    commands["sql"].add_argument("query", help="the SQL text")
    commands["unused"].add_argument(
        "--keep", type=int, default=2, help="how many loads stay readable (2)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    settings = tomllib.loads(options.pop("settings").read_text(encoding="utf-8"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"voxmart {command}").config(
        map=RECOMMENDED_SETTINGS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        return 0 if getattr(Commands(spark, settings), command)(**options) else 1
    except (ConstraintViolation, ConcurrentWrite, FileExistsError) as exc:
        log.error("nothing was published: %s", exc)
        return 1
    finally:
        release_checkpoints()
