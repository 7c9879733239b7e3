"""Tests for the warehouse, scratch space, CSV exports and trace files."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from larder.sources import csv_exports, span_lines
from larder.sources.literals import create_literal_df
from larder.sources.schemas import SchemaMismatchError
from larder.sources.scratch import scratch_path
from larder.sources.warehouse import Warehouse
from tests.odd_tables import MALFORMED_LINES
from tests.support import (
    assert_same_result,
    list_data_files,
    collect_rows,
    collect_sorted_rows,
)


def days(spark, *rows):
    return create_literal_df(spark, rows, "value int, day string")


def test_replace_and_append_match_columns_by_name(spark, warehouse):
    warehouse.replace("ops.log", days(spark, (0, "gone")))
    warehouse.replace("ops.log", days(spark, (1, "a")))
    warehouse.append("ops.log", days(spark, (2, "b")).select("day", "value"))
    assert collect_sorted_rows(
        spark.sql(f"SELECT * FROM {warehouse.sql_name('ops.log')}")
    ) == [(1, "a"), (2, "b")]
    with pytest.raises(SchemaMismatchError):
        warehouse.append("ops.log", days(spark, (3, "c")).drop("day"))


def test_only_named_or_written_partitions_are_replaced(spark, warehouse):
    warehouse.replace_partitions(
        "bronze.t", days(spark, (1, "a"), (2, "b"), (3, "c")), "day"
    )
    files_before = list_data_files(Path(warehouse.path("bronze.t"), "day=a"))
    assert (
        warehouse.replace_partitions(
            "bronze.t", days(spark, (4, "b"), (5, "b")), "day", ["b", "c"]
        )
        == 2
    )
    assert collect_sorted_rows(warehouse.read("bronze.t")) == [
        (1, "a"),
        (4, "b"),
        (5, "b"),
    ]
    assert list_data_files(Path(warehouse.path("bronze.t"), "day=a")) == files_before


def test_warehouse_reuses_files_from_earlier_session(spark, warehouse):
    warehouse.replace_partitions("bronze.t", days(spark, (1, "a")), "day")
    reopened_warehouse = Warehouse(
        spark, warehouse.location, name=f"{warehouse.name}_later"
    )
    assert reopened_warehouse.exists("bronze.t") and not reopened_warehouse.exists(
        "bronze.other"
    )
    assert collect_rows(reopened_warehouse.read("bronze.t")) == [(1, "a")]
    reopened_warehouse.replace_partitions("bronze.t", days(spark, (2, "b")), "day")
    assert collect_sorted_rows(reopened_warehouse.read("bronze.t")) == [
        (1, "a"),
        (2, "b"),
    ]


def test_relative_location_resolves_against_working_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.chdir(tmp_path)
    stored_df = Warehouse(spark, "Ann's tables/").replace(
        "gold.t", days(spark, (1, "a"))
    )
    assert collect_rows(stored_df) == [(1, "a")] and list_data_files(
        tmp_path / "Ann's tables" / "gold" / "t"
    )


def test_warehouse_supports_orc_format(spark, tmp_path):
    stored_df = Warehouse(spark, str(tmp_path), file_format="orc").replace(
        "gold.t", days(spark, (1, "a"))
    )
    assert collect_rows(stored_df) == [(1, "a")] and list(tmp_path.rglob("*.orc"))


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster():
    def make_stub_session(**conf):
        context = SimpleNamespace(getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf=conf | {"spark.app.id": "app-7"}, sparkContext=context
        )

    shared_path = scratch_path(
        make_stub_session(**{"spark.checkpoint.dir": "hdfs:///work/"}), "x"
    )
    assert shared_path.startswith("hdfs:///work/larder/app-7/x-")
    assert (
        Path(scratch_path(make_stub_session(**{"spark.master": "local[2]"}), "x"))
        .parents[2]
        .is_dir()
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_stub_session(**{"spark.master": "yarn"}), "x")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        "a,b",
        'say "hi"',
        '"',
        '""',
        "\\",
        '\\"',
        "a\\nb",
        "one\ntwo",
        "one\r\ntwo",
        "\r",
        " padded\t",
        "007",
    ]
    values += [
        "売上𠮷",
        "#hash",
        "first",
        "null",
        "﻿mark",
        "nul\x00",
        '",\n"',
        "x" * 100_000,
        " ",
        None,
    ]
    rows = [(value, other) for value in values for other in (value, None)]
    df = create_literal_df(spark, rows, "first string, second string")
    csv_exports.write_export(df, f"{tmp_path}/t")
    assert_same_result(csv_exports.read_export(spark, f"{tmp_path}/t", df.schema), df)


def test_reads_all_files_of_latest_export_by_name(spark, tmp_path):
    root = tmp_path / "all exports"
    csv_exports.write_export(
        days(spark, (2, "new"), (3, "")).repartition(2),
        f"{root}/2025-06-30/gold/gold/t",
    )
    csv_exports.write_export(days(spark, (1, "old")), f"{root}/2025-06-29/gold/t")
    csv_exports.write_export(days(spark, (9, "other")), f"{root}/2025-07-01/gold/other")
    latest_df = csv_exports.read_latest_export(
        spark, str(root), "gold", "t", "value int, day string"
    )
    assert collect_sorted_rows(latest_df) == [(2, "new"), (3, None)]


def test_only_single_json_objects_are_valid_spans(spark):
    valid_lines = [
        "{}",
        ' {"kind": "auth"} ',
        '{"dur_ms": "slow", "tables": 3, "kind": "sql"}',
    ]
    lines_df = create_literal_df(
        spark, zip(MALFORMED_LINES + valid_lines), "line string"
    )
    classified_rows = collect_rows(
        span_lines.classify_lines(lines_df).select("is_damaged", "kind")
    )
    assert classified_rows == [(True, None)] * len(MALFORMED_LINES) + [
        (False, None),
        (False, "auth"),
        (False, "sql"),
    ]


def test_daily_file_round_trip_preserves_spans(spark, tmp_path):
    end_of_day = datetime(2025, 6, 29, 23, 59, 59, 999000, UTC)
    span = (
        "t",
        "s001",
        "root",
        end_of_day,
        "db",
        "db",
        "sql",
        'a\n"b"',
        ["不明"],
        Decimal("1.25"),
        "ok",
        None,
        None,
    )
    column_types = {
        **span_lines.SPAN_FIELDS,
        "ts": "timestamp",
        "dur_ms": span_lines.DURATION,
    }
    spans_df = create_literal_df(
        spark, [span], ", ".join(map(" ".join, column_types.items()))
    )
    span_lines.write_span_files(spans_df, str(tmp_path))
    stored_df = span_lines.read_span_files(spark, str(tmp_path))
    assert_same_result(stored_df.drop("file_date"), spans_df)
    assert stored_df.first()["file_date"] == date(2025, 6, 29)
    (raw_json,) = [
        path.read_text(encoding="utf-8") for path in tmp_path.rglob("*.json")
    ]
    assert '"ts":"2025-06-29T23:59:59.999"' in raw_json and "不明" in raw_json
