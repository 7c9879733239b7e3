"""Command-line interface: ``python -m larder list`` and ``python -m larder run QUERY --data FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, date, datetime

from larder.registry import QUERIES
from larder.session import build_session
from larder.sources.warehouse import Warehouse

_QUERY_OPTIONS = """
    load_date first_date last_date as_of warehouse export_dir allow_empty replay_only category search customer_ids
    order_ids""".split()


def main(argv: Sequence[str] | None = None) -> None:
    """List the queries, or run one and show or write its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(query).splitlines()[0]}"
                for name, query in QUERIES.items()
            )
        )
        return

    query = QUERIES[args.query]
    query_kwargs = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := [
        name for name in query_kwargs if name not in inspect.signature(query).parameters
    ]:
        parser.error(f"{args.query} takes no --{unsupported[0].replace('_', '-')}")

    spark = build_session(args.master)
    if "warehouse" in query_kwargs:
        query_kwargs["warehouse"] = Warehouse(
            spark, args.warehouse, args.warehouse_name
        )
    result = query(spark, args.data, **query_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="Run the trading company's data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")
    run = subparsers.add_parser("run", help="run a query")
    run.add_argument("query", choices=QUERIES, metavar="QUERY")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--load-date",
        type=date.fromisoformat,
        help="the day to process, such as 2025-06-30",
    )
    run.add_argument(
        "--first-date", type=date.fromisoformat, help="the first day of a backfill"
    )
    run.add_argument(
        "--last-date", type=date.fromisoformat, help="the last day of a backfill"
    )
    run.add_argument(
        "--as-of",
        type=_parse_utc_time,
        help="the time to treat as now, in UTC unless it has an offset",
    )
    run.add_argument(
        "--warehouse",
        help="where jobs store their tables; a new scratch folder if left out",
    )
    run.add_argument(
        "--warehouse-name", help="prefix of the warehouse's namespaces in SQL"
    )
    run.add_argument("--export-dir", help="where CSV exports go")
    run.add_argument(
        "--allow-empty",
        action="store_true",
        default=None,
        help="let an empty load replace stored rows",
    )
    run.add_argument(
        "--replay-only",
        action="store_true",
        default=None,
        help="replay stored spans, capturing none",
    )
    run.add_argument("--category", help="list only the products of this category")
    run.add_argument(
        "--search", help="list only the products whose name contains this text"
    )
    run.add_argument(
        "--customer-ids", nargs="+", help="look up only these customers' orders"
    )
    run.add_argument(
        "--order-ids", nargs="+", type=int, help="look up only these orders' lines"
    )
    run.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    run.add_argument("--rows", type=int, default=20, help="number of rows to show")
    run.add_argument("--master", help="Spark master, such as local[8]")
    return parser


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


if __name__ == "__main__":
    main()
