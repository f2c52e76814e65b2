"""Tests for the corpus report CLI."""

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, collect_dicts, run_sql
from voxmart.llm import sql
from voxmart.llm.cli import main


def test_writes_report_and_fails_if_output_exists(spark, data_root, tmp_path):
    input_dir = data_root / "sf0.001"
    output_dir = str(tmp_path / "report")
    main(["benchmark_contamination", str(input_dir), output_dir])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["benchmark_contamination", str(data_root / "sf0.01"), output_dir])
    assert_same_rows(
        collect_dicts(spark.read.parquet(output_dir)),
        run_sql(input_dir, sql.BENCHMARK_OVERLAP).to_pylist(),
    )


def test_unknown_report_exits_and_lists_valid_reports(capsys):
    with pytest.raises(SystemExit):
        main(["spelling", "in", "out"])
    assert "near_duplicate_texts" in capsys.readouterr().err
