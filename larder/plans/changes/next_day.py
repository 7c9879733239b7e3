"""Feed placed orders into the next daily run and report the resulting warehouse changes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.times import utc_midnight
from larder.plans.refresh.bronze import BronzeLoad
from larder.plans.shop.products import NEEDS_REORDER
from larder.sources.schemas import DAILY_EXTRACTS
from larder.sources.tables import DailyLoad
from larder.sources.warehouse import Warehouse

# Maps each source table modified by order intake to the warehouse table that holds its updated version.
INTAKE_TABLES = {
    "order_headers": "order_intake.orders",
    "order_details": "order_intake.order_details",
    "products": "order_intake.products",
}


@dataclass(frozen=True)
class PostOrderLoad(DailyLoad):
    """The shop's tables after order intake, exposed as the daily load for a later date."""

    warehouse: Warehouse
    day_before: DailyLoad
    load_date: date

    def load(self, table: str) -> DataFrame:
        df = (
            self.warehouse.read(INTAKE_TABLES[table])
            if table in INTAKE_TABLES
            else self.day_before.current(table)
        )
        load_metadata = {
            "load_date": F.lit(self.load_date),
            "extracted_at": F.lit(utc_midnight(self.load_date)),
        }
        return df.withColumns(load_metadata) if table in DAILY_EXTRACTS else df


def get_product_snapshot(
    warehouse: Warehouse, load_date: date, month: date
) -> DataFrame:
    """Return each product's sales and units for ``month``, stock and reorder alert after the ``load_date`` run."""
    sales = warehouse.read("gold.sales_by_product").filter(
        f"order_year = {month.year} AND order_month = {month.month}"
    )
    bronze_products = BronzeLoad(warehouse, load_date).current("products")
    return (
        warehouse.read("silver.products")
        .selectExpr("product_id", "bigint(units_in_stock) AS stock")
        .join(
            bronze_products.selectExpr(
                "product_id", f"({NEEDS_REORDER}) IS TRUE AS alert"
            ),
            "product_id",
        )
        .join(
            sales.selectExpr(
                "product_id", "total_sales AS sales", "total_quantity AS quantity"
            ),
            "product_id",
            "left",
        )
        .fillna({"quantity": 0})
    )


def compare_product_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two ``get_product_snapshot`` results and flag newly raised reorder alerts as ``new_alert``."""
    metrics = [
        f"{side}.{name} AS {name}_{side}"
        for name in ("sales", "quantity", "stock")
        for side in ("before", "after")
    ]
    joined = before.alias("before").join(after.alias("after"), "product_id")
    return joined.selectExpr(
        "product_id", *metrics, "after.alert AND NOT before.alert AS new_alert"
    )
