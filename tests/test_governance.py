"""Tests for catalog comments and tags, and for the job success rate check."""

from decimal import Decimal

from larder.clock import NOW, TODAY
from larder.plans.governance import annotations, runs
from larder.plans.governance import queries as governance
from larder.sources.literals import create_literal_df
from larder.sources.schemas import SHOP_TABLES
from larder.sources.tables import SourceTables
from larder.sources.warehouse import Warehouse
from tests.support import list_data_files, collect_rows, collect_sorted_rows


def test_all_source_columns_have_comments_and_pii_is_tagged(spark, odd_dir):
    report_df = governance.catalog_annotate(spark, odd_dir)
    columns = {
        table: SourceTables(spark, odd_dir).current(table).columns
        for table in SHOP_TABLES
    }
    commented_df = report_df.filter(
        "table_comment != '' AND column_comment != ''"
    ).select("table_name", "column_name")
    assert collect_sorted_rows(commented_df) == sorted(
        (table, column) for table in columns for column in columns[table]
    )
    assert collect_sorted_rows(
        report_df.select("table_name", "domain", "data_type", "table_pii").distinct()
    ) == [
        ("categories", "product", "master", "false"),
        ("customers", "customer", "master", "true"),
        ("employees", "employee", "master", "true"),
        ("order_details", "sales", "transaction", "false"),
        ("order_headers", "sales", "transaction", "false"),
        ("products", "product", "master", "false"),
        ("suppliers", "logistics", "master", "false"),
    ]
    assert collect_sorted_rows(
        report_df.select("table_name", "column_name", "pii_type").dropna()
    ) == [
        ("customers", "address", "address"),
        ("customers", "contact_name", "name"),
        ("customers", "fax", "phone"),
        ("customers", "phone", "phone"),
        ("employees", "address", "address"),
        ("employees", "birth_date", "birth_date"),
        ("employees", "home_phone", "phone"),
        ("employees", "photo", "photo"),
    ]


def test_annotations_preserve_special_chars_and_data_files_and_survive_refresh_and_restart(
    spark, warehouse
):
    special_chars = 'it\'s "売上" \\ ${x}\n'
    warehouse.replace_all({"gold.t": spark.range(3), "gold.other": spark.range(1)})
    files_before = list_data_files(warehouse.path("gold"))
    annotation = annotations.Annotation(
        special_chars,
        {"owner": special_chars},
        {"id": special_chars},
        {"id": {"pii": special_chars}},
    )
    for table in ("gold.t", "gold.t", "gold.other"):
        annotations.annotate(warehouse, {table: annotation})
    assert list_data_files(warehouse.path("gold")) == files_before
    warehouse.replace("gold.t", spark.range(5))
    for instance in (
        warehouse,
        Warehouse(spark, warehouse.location, name=f"{warehouse.name}_later"),
    ):
        (actual,) = annotations.read_annotations(instance, ["gold.t"]).collect()
        assert actual == (
            instance.name,
            "gold",
            "t",
            special_chars,
            [("owner", special_chars)],
            [("id", special_chars, [("pii", special_chars)])],
        )


def test_success_rate_passes_at_eighty_percent_after_rounding(spark):
    def get_rate_and_status(successes, failures):
        statuses = ["SUCCESS"] * successes + ["FAILURE"] * failures
        runs_df = create_literal_df(
            spark,
            [(status, NOW) for status in statuses],
            "status string, start_time timestamp",
        )
        return runs.compute_success_rate(runs_df, TODAY).first()[2:]

    assert (
        get_rate_and_status(4, 1)
        == get_rate_and_status(1599, 401)
        == (Decimal("80.0"), "PASS")
    )
    assert get_rate_and_status(1598, 402) == (Decimal("79.9"), "WARN")
    assert get_rate_and_status(0, 0) == (None, "WARN")
