"""Tests for the command-line interface."""

import pytest

from larder import __main__ as command_line
from larder.registry import QUERIES
from tests.support import assert_same_result, list_data_files, run_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)


def test_list_prints_every_query_with_description(capsys):
    command_line.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_run_writes_output_for_given_load_date(spark, odd_dir, tmp_path):
    output_dir = f"{tmp_path}/out"
    command_line.main(
        [
            "run",
            "silver_orders",
            "--data",
            odd_dir,
            "--load-date",
            "2025-06-29",
            "--output",
            output_dir,
        ]
    )
    loads_df = spark.createDataFrame(run_sql(odd_dir, "cleaned_orders_by_load"))
    assert_same_result(
        spark.read.parquet(output_dir),
        loads_df.filter("load_date = '2025-06-29'").drop("load_date"),
    )


def test_run_writes_to_given_warehouse_and_prints_result(odd_dir, tmp_path, capsys):
    command_line.main(
        ["run", "metadata_snapshot", "--data", odd_dir, "--warehouse", str(tmp_path)]
    )
    assert list_data_files(tmp_path / "ops" / "metadata_snapshot")
    assert "column_comment" in capsys.readouterr().out


def test_run_rejects_option_unsupported_by_query(odd_dir, capsys):
    with pytest.raises(SystemExit):
        command_line.main(
            ["run", "path_edges", "--data", odd_dir, "--load-date", "2025-06-29"]
        )
    assert "path_edges takes no --load-date" in capsys.readouterr().err
