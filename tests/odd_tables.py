"""Generate small input tables of edge-case rows. All values, including the malformed lines, are synthetic.

Values are sampled from low-cardinality domains so that ties, duplicates, nulls and orphaned foreign keys are common.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.clock import NOW, TODAY
from larder.sources.schemas import SCHEMAS

NAMES = [
    "Oats",
    " Oats ",
    "oats",
    "\tKelp ",
    "　Kelp",
    "",
    "  ",
    "Crème",
    "100%",
    "a_b",
    "x\\y",
    "𠮷",
    "～",
    "'\"",
]
SEARCHES = [
    *NAMES,
    "OA",
    "%",
    "_",
    "o%s",
    "\\",
    "0\\",
    "\\%",
    "\\_",
    "\\\\",
    "\\o",
    "È",
    None,
]
COUNTRIES = ["Tamoré", " tamoré ", "TAMORÉ\t", "Weißland", "", None]
PRICES = [
    0.1,
    0.0,
    -0.004,
    -3.35,
    9.8,
    34.8,
    0.125,
    19.99,
    12.5,
    99_999_990.0,
    1e12,
    math.nan,
    math.inf,
    -math.inf,
]
DURATIONS = [0.0, 1.004, 2.5, 0.125, 17.256, -1.5, None, math.nan, math.inf]
ORDER_DATES = [
    None,
    date(2023, 12, 31),
    *(date(2024, month, 28) for month in range(1, 10)),
    TODAY,
]
CUSTOMER_IDS = ["ALPHA", "BRAVO", "CHARL", "DELTA", "ECHOO", "FOXTR", "alpha", " GOLF"]
PATHS = [
    "/api",
    "/api/goods",
    "/api/goods/7",
    "/api/goodsX",
    "/apix",
    "/API",
    "/static/imgs",
    "/static/x",
    "",
    None,
]
PAGES = ["shop/a.html", "office/a.html", "it's/${x}\\", "nowhere", "", None]
STATEMENTS = [
    "SELECT 1",
    "select * from a join A on 1 JOIN a",
    'INSERT  INTO\n"Order Details" SELECT * FROM "x"."y"',
    "　UPDATE public.products\tSET x = 'from here' -- JOIN notes ",
    'SELECT * FROM trailing. JOIN "a.b" JOIN "." FROM 商品 JOIN t商品 xFROM z',
    "",
    None,
]
UNUSUAL_LINES = [
    "{}",
    ' {"kind": "auth"}\r\n',
    '{"kind": "h\\u0074tp", "node": "\\/api\\/goods"}',
]
MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "17",
    '"text"',
    "[]",
    '[{"kind": "auth"}]',
    '{"kind": "auth"',
    '{"kind": "auth"}}',
    '{"kind": "auth"} trailing',
    '{"kind": "auth"}{"kind": "sql"}',
    '{"kind": "au{"kind": "sql"}',
    "{'kind': 'auth'}",
    '{"trace_id":"a"},"kind":"sql"',
    '{"trace_id":"a"},"complete":true} junk',
    '{"trace_id":"a"},"span":{"trace_id":"b"}',
    '{"trace_id":"a"},{"trace_id":"b"}',
    '{"trace_id":"a"},{"_seal":1}] junk',
]


def write_table(
    base_dir: Path, table: str, rows: list[dict], part: int | None = None
) -> None:
    """Write an input table as a single Parquet file, or as a numbered part file in the table's directory."""
    path = (
        base_dir / f"{table}.parquet"
        if part is None
        else base_dir / f"{table}.parquet" / f"part-{part:03}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_table(base_dir, table, tables.get(table, []))
    return str(base_dir)


def make_extract_row(load_date: date = TODAY, hour: int = 1, **values) -> dict:
    """Build a daily extract row with its load date and extraction timestamp."""
    extracted_at = datetime(
        load_date.year, load_date.month, load_date.day, hour, tzinfo=UTC
    )
    return {**values, "load_date": load_date, "extracted_at": extracted_at}


class EdgeCaseTableGenerator:
    """Generate reproducible random rows for every input table from a single seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        return {table: getattr(self, table)() for table in SCHEMAS}

    def pick(self, *values):
        return self.random.choice(values)

    def some(self, factory, max_size: int = 3) -> list | None:
        return (
            None
            if self.random.random() < 0.1
            else [factory() for _ in range(self.random.randint(0, max_size))]
        )

    def texts(self, *columns: str) -> dict:
        return {column: self.pick(*NAMES, None) for column in columns}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def extract(self, keys: list[dict], make_values) -> list[dict]:
        """Generate three daily loads. Each key is extracted zero to two times per load, and its values may change."""
        rows = []
        for key in keys:
            values = make_values()
            for days_ago, hour, probability in [
                (2, 1, 0.2),
                (1, 1, 0.85),
                (0, 1, 0.85),
                (0, 5, 0.2),
            ]:
                values = make_values() if self.random.random() < 0.25 else values
                if self.random.random() < probability:
                    rows.append(
                        make_extract_row(
                            TODAY - timedelta(days=days_ago), hour, **key, **values
                        )
                    )
        return self.with_copies(rows)

    def categories(self) -> list[dict]:
        return [
            {
                "category_id": category_id,
                "category_name": name,
                "picture": self.pick(b"\x00\xff", None),
            }
            for category_id, name in enumerate(
                ["Grain", "Grain", "Sea", "", "Unused"], 1
            )
        ]

    def suppliers(self) -> list[dict]:
        return [
            {"supplier_id": n, "company_name": self.pick(*NAMES), "is_shipper": n <= 2}
            for n in range(1, 13)
        ]

    def employees(self) -> list[dict]:
        return [
            {
                "employee_id": employee_id,
                "last_name": self.pick(*NAMES),
                "first_name": self.pick(*NAMES),
                "birth_date": self.pick(date(1980, 1, 31), None),
                "hire_date": self.pick(date(2020, 2, 29), None),
                "reports_to": self.pick(1, 99, None),
                **self.texts(
                    "title", "address", "city", "country", "home_phone", "notes"
                ),
            }
            for employee_id in (-5, 1, 2, 3, 4, 2**40)
        ]

    def customers(self) -> list[dict]:
        columns = (
            "company_name",
            "contact_name",
            "address",
            "city",
            "region",
            "postal_code",
            "phone",
        )
        keys = [{"customer_id": key} for key in CUSTOMER_IDS]
        return self.extract(
            keys, lambda: {**self.texts(*columns), "country": self.pick(*COUNTRIES)}
        )

    def products(self) -> list[dict]:
        def make_values() -> dict:
            return {
                "product_name": self.pick(*NAMES),
                "supplier_id": self.pick(1, 3, 4, 99, None),
                "category_id": self.pick(1, 2, 3, 4, 99, None),
                "quantity_per_unit": self.pick("6 jars", None),
                "unit_price": self.pick(*PRICES, None),
                "units_in_stock": self.pick(-3, 0, 0, 5, 20, 2**31 - 1, None),
                "units_on_order": self.pick(0, 10, None),
                "reorder_level": self.pick(-5, 0, 5, None),
                "discontinued": self.pick(0, 0, 0, 0, 1, -1),
            }

        return self.extract(
            [{"product_id": product_id} for product_id in range(1, 25)], make_values
        )

    def order_headers(self) -> list[dict]:
        def make_values() -> dict:
            return {
                "customer_id": self.pick(*CUSTOMER_IDS, "NOONE", None),
                "employee_id": self.pick(1, 2, 99, None),
                "order_date": self.pick(*ORDER_DATES),
                "shipped_date": self.pick(TODAY, None),
                "ship_via": self.pick(1, 2, 3, 99, None),
                "freight": self.pick(0.0, 32.38, math.nan, None),
                "ship_name": self.pick(*NAMES, None),
                "ship_country": self.pick(*COUNTRIES),
            }

        return self.extract(
            [{"order_id": order_id} for order_id in range(1, 60)], make_values
        )

    def order_details(self) -> list[dict]:
        def make_values() -> dict:
            return {
                "unit_price": self.pick(*PRICES),
                "quantity": self.pick(1, 1, 2, 3, 7, 0, -2, 2**31 - 1),
                "discount": self.pick(
                    0.0, -0.0, 0.05, 0.05, 0.15, 1.0, 1.5, 250.0, math.nan
                ),
            }

        keys = {
            (self.random.randint(5, 65), self.random.randint(1, 27)) for _ in range(400)
        }
        return self.extract(
            [
                {"order_id": order, "product_id": product}
                for order, product in sorted(keys)
            ],
            make_values,
        )

    def app_events(self) -> list[dict]:
        kinds = (
            ["request"] * 3
            + ["cart_add", "adjust_stock"] * 3
            + ["place_order", "click"] * 2
        )
        kinds += [
            "submit",
            "store_login",
            "search",
            "cart_set",
            "cart_remove",
            "insert_product",
            "update_product",
        ]
        rare_kinds = ["cart_clear", "view_employee", "update_employee"]
        return self.with_copies(
            [
                self.event(seq, self.pick(*kinds * 3, *rare_kinds))
                for seq in range(-700, 9000, 7)
            ]
        )

    def event(self, seq: int, kind: str) -> dict:
        """Generate an event with every column, including those its event type does not use."""

        def make_order_item() -> dict | None:
            price = self.pick(*[1.1, 2.5, 0.125, -4.0] * 6, math.nan, None)
            product_id = self.pick(*range(1, 9), 99)
            values = {
                "product_id": product_id,
                "unit_price": price,
                "quantity": self.pick(1, 4, 0, -2),
            }
            return self.pick(*[values] * 30, {**values, "quantity": None}, None)

        def make_statement() -> dict | None:
            values = {
                "sql_text": self.pick(*STATEMENTS),
                "dur_ms": self.pick(*DURATIONS),
            }
            return self.pick(
                *[{**values, "failed": self.pick(True, False, None)}] * 9, None
            )

        shipment = {
            name: "x"
            for name in ("ship_name", "ship_address", "ship_city", "ship_country")
        }
        midnight = datetime(2025, 6, 30, tzinfo=UTC)
        return {
            "seq": seq,
            "ts": midnight
            + timedelta(
                seconds=self.random.randint(-40, 40),
                milliseconds=self.pick(0, 0, 1, 999),
            ),
            "event_type": kind,
            "client_id": self.pick(
                "kiosk", "kiosk", "Kiosk", "a", "b", "c", "d", "", None
            ),
            "customer_id": self.pick(
                *CUSTOMER_IDS[:4] * 3, "\tdelta　", " echoo ", "GOLF", None
            ),
            "user_role": self.pick("admin", "Admin", "staff", "", None),
            "trace_id": self.pick(f"t{seq}", f"t{seq}", "shared", "", None),
            "method": self.pick("GET", "POST", "", None),
            "path": self.pick(*PATHS),
            "referer": self.pick(
                "http://h/a/b.html?x=/c?d",
                "http://h/",
                "a//b//",
                "/",
                "plain",
                "?",
                "",
                None,
            ),
            "status_code": self.pick(200, 399, 400, 500, None),
            "dur_ms": self.pick(*DURATIONS),
            "statements": self.some(make_statement),
            "search_category": self.pick("Grain", "grain", "Sea", "", "", None),
            "search_text": self.pick(*SEARCHES),
            "product_id": self.pick(1, 1, *range(1, 8), 99, None),
            "quantity": self.pick(*range(-9, 10), None),
            "unit_price": self.pick(
                *[1.1, 2.5, 0.125, -4.0] * 3, math.nan, math.inf, None
            ),
            "category_id": self.pick(1, 2, 3, 4, 99, None),
            "supplier_id": self.pick(1, 3, 4, 5, 99, None),
            "discontinued": self.pick(0, 1, None),
            "employee_id": self.pick(1, 2, 3, 99, None),
            "employee": self.pick(
                self.texts("first_name", "last_name", "title", "city"), None
            ),
            "ship_via": self.pick(*[1, 2] * 8, 3, None),
            "shipment": self.pick(
                *[shipment] * 15, {**shipment, "ship_city": None}, None
            ),
            "order_items": self.some(make_order_item),
            **self.texts("product_name", "quantity_per_unit"),
        }

    def span_log(self) -> list[dict]:
        def make_log_line() -> str:
            age_seconds = self.pick(0, 600, 3600, 86400 * 40) + self.pick(
                0, 0, 3, 6, 9, 13, 133, 254, -60
            )
            ts = NOW.replace(tzinfo=None) - timedelta(
                seconds=age_seconds, milliseconds=self.pick(0, 0, 0, 1)
            )
            span = {
                "trace_id": self.pick(*["monitor"] * 6, *"abcdefghijkl", "_", "", None),
                "ts": self.pick(
                    *[ts.isoformat(timespec="milliseconds")] * 15,
                    "2025-06-31T25:61:00.000",
                    "",
                    None,
                ),
                "node": self.pick(*PATHS),
                "kind": self.pick(
                    "http", "http", "sql", "sql", "auth", "img", "HTTP", "", None
                ),
                "detail": self.pick(*NAMES),
                "tables": self.some(
                    lambda: self.pick("goods", "lines", "staff", "unmapped", "", None)
                ),
                "dur_ms": self.pick(0, 5, 1.25, 0.125, 17.256, -1.5, None),
                "status": self.pick(*["ok"] * 12, "error", "ERROR", None),
                "page": self.pick(*PAGES),
                "method": self.pick("GET", "POST", "get", "", None),
                "unknown": {"kind": ["auth"]},
            }
            fields = {
                name: value
                for name, value in span.items()
                if self.random.random() < 0.95
            }
            return json.dumps(fields, ensure_ascii=self.pick(True, False))

        lines = self.with_copies(
            [make_log_line() for _ in range(500)] + MALFORMED_LINES + UNUSUAL_LINES
        )
        file_dates = [
            TODAY - timedelta(days=days_ago) for days_ago in (-1, 0, 7, 8, 30)
        ]
        return [
            {"seq": 3 * n - 50, "file_date": self.pick(*file_dates), "line": text}
            for n, text in enumerate(lines)
        ]

    def trace_map(self) -> list[dict]:
        label_mappings = [
            ("node", "goods", None, "old_goods"),
            ("node", "goods", None, "t_goods"),
            ("node", "goods", None, None),
            ("node", "lines", None, "t_details"),
            ("node", None, None, "t_staff"),
            ("node", "other", None, "t_lines"),
            ("node", "images", None, "img_static"),
            ("page", "shop/a.html", None, "old_screen"),
            ("page", "shop/a.html", None, "screen"),
            ("page", "office/a.html", None, "fetch"),
            ("page", PAGES[2], None, "img_file"),
            ("route", "/api/goods", "POST", "add"),
            ("route", "/api/goods", "GET", "list"),
            ("route", "/api/goods", "GET", "shadowed"),
            ("route", "/api/goods/", "GET", "one"),
            ("route", "/api/goods/7", "GET", None),
            ("route", "/apix", None, "any"),
            ("route", "", "POST", "fallback"),
            ("route", None, "GET", "never"),
        ]
        paths = [
            (
                ["screen", "fetch", "cors", "auth", "list", "db", "pg"],
                ["t_goods", None, "t_details"],
            ),
            (["screen", "fetch", "cors", "one", None, "db"], ["t_staff"]),
            (["screen", "img_static", "img_file"], None),
            (["auth"], ["auth"]),
            ([], ["t_goods"]),
            (None, ["t_goods"]),
        ]
        entries = [
            dict(zip(("entry_type", "label", "method", "node"), entry))
            for entry in label_mappings
        ]
        entries += [
            {"entry_type": "path", "spine": spine, "leaves": leaves}
            for spine, leaves in paths
        ]
        return [
            {"entry_id": entry_id, **entry} for entry_id, entry in enumerate(entries)
        ][::-1]

    def job_runs(self) -> list[dict]:
        tables = [
            f"trade.{layer}.{name}"
            for layer in ("bronze", "silver")
            for name in ("orders", "products")
        ]
        tables += [
            f"{catalog}.gold.t{n}"
            for catalog in ("trade", "trade_dev")
            for n in range(14)
        ] + [None]

        def make_load() -> dict:
            status = self.pick("SUCCESS", "FAILURE", "success", None)
            return {
                "table_name": self.pick("a", "b", None),
                "row_count": self.pick(0, 7, None),
                "status": status,
            }

        def make_lineage_edge() -> dict:
            endpoints = {
                "source_table_full_name": self.pick(*tables),
                "target_table_full_name": self.pick(*tables),
            }
            return {**endpoints, "event_time": self.pick(NOW, None)}

        week_start = datetime(2025, 6, 23, tzinfo=UTC)
        runs = [
            {
                "run_id": f"{self.pick('r', 'R', '～', '𠮷')}{run_number}",
                "job_name": self.pick("daily", "Daily"),
                "start_time": week_start
                + timedelta(days=self.pick(0, 0, 3, 9), microseconds=self.pick(0, -1)),
                "end_time": self.pick(NOW, None),
                "status": self.pick(*["SUCCESS"] * 6, "FAILURE", "success"),
                "load_date": self.pick(TODAY, date(2025, 6, 29), None),
                "loads": self.some(make_load),
                "lineage": self.some(make_lineage_edge),
            }
            for run_number in range(40)
        ]
        return self.with_copies(runs)

    def catalog_tables(self) -> list[dict]:
        def make_tag() -> dict | None:
            pairs = [
                ("pii", "true"),
                ("pii", "TRUE"),
                ("pii", None),
                (None, "true"),
                ("data_type", "aggregate"),
            ]
            pair = self.pick(
                *pairs, *[("domain", "sales"), ("layer", "gold")] * 2, None
            )
            return pair and {"tag_name": pair[0], "tag_value": pair[1]}

        def make_column() -> dict | None:
            name = self.pick("id", "phone", "# Partitions", "", None)
            metadata = {
                "column_name": name,
                "column_comment": self.pick("売上", None),
                "tags": self.some(make_tag),
            }
            return self.pick(*[metadata] * 9, None)

        names = [
            (layer, name)
            for layer in ("bronze", "silver", "Silver", "other")
            for name in ("orders", "products ")
        ]
        return [
            {
                "catalog_name": catalog,
                "schema_name": schema,
                "table_name": table,
                "table_comment": self.pick("月次売上", "売 上", "", None),
                "tags": self.some(make_tag, 4),
                "table_columns": self.some(make_column, 4),
            }
            for catalog in ("trade", "trade_dev")
            for schema, table in names + [("gold", f"t{n}") for n in range(12)]
        ]
