"""Job run context: run ID, load results, lineage and run logging."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import NamedTuple

from larder.sources.literals import create_literal_df
from larder.sources.schemas import SCHEMAS
from larder.sources.warehouse import Warehouse

SUCCESS = "SUCCESS"
FAILURE = "FAILURE"


class MissingSource(RuntimeError):
    """A table that a job builds on could not be loaded, or has no rows for the day."""


class TableLoadResult(NamedTuple):
    """The result of ingesting one source table."""

    table_name: str
    row_count: int
    duration_sec: float
    status: str


@dataclass
class Run:
    """Context shared by all stages of a run. A common load date and run ID allow their logs to be joined."""

    warehouse: Warehouse
    load_date: date
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    loads: list[TableLoadResult] = field(default_factory=list)
    lineage: list[tuple[str, str, datetime]] = field(default_factory=list)

    def record_flow(self, sources: Iterable[str], target: str) -> None:
        """Record lineage from each of ``sources`` to ``target`` with the current timestamp."""
        catalog = self.warehouse.name
        now = datetime.now(UTC)
        self.lineage.extend(
            [(f"{catalog}.{source}", f"{catalog}.{target}", now) for source in sources]
        )

    @contextmanager
    def logged(self, job_name: str, entry_point: str) -> Iterator[None]:
        """Append the enclosed work to ``ops.job_runs`` with its real times and outcome, also when it fails."""
        started_at, status = datetime.now(UTC), FAILURE
        try:
            yield
            status = SUCCESS
        finally:
            spark = self.warehouse.spark
            run_fields = (
                self.run_id,
                job_name,
                started_at,
                datetime.now(UTC),
                status,
                spark.sparkContext.sparkUser(),
            )
            detail_fields = (
                entry_point,
                self.load_date if self.loads else None,
                self.loads or None,
                self.lineage,
            )
            self.warehouse.append(
                "ops.job_runs",
                create_literal_df(
                    spark, [run_fields + detail_fields], SCHEMAS["job_runs"]
                ),
            )
