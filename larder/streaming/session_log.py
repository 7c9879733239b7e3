"""Streaming sessionization that stays exact for arbitrarily late spans.

A watermark bounds Spark's built-in session state only by dropping late rows, and withholds sessions that are still
open. This module persists the state in a changelog instead. Each micro-batch writes:

- ``open`` sessions, which were active within one gap of its latest span. Only these carry over to the next batch.
- ``closed`` sessions, which timed out. They are read again only if a late span falls near one.
- ``retracted`` copies of the previous versions that it merged into these.

The log is compacted by trace bucket and session start hour, so a late span reads only the relevant partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from larder.functions.times import to_microseconds, period_number
from larder.operators.joins import lookup_join
from larder.operators.sessions import (
    END_MICROS,
    START_MICROS,
    Combiner,
    merge_across_blocks,
    merge_within_blocks,
)
from larder.sources.warehouse import Warehouse
from larder.streaming.batches import BatchTable
from larder.streaming.compacted_log import CompactedLog, bucket_for_key

PERIOD = timedelta(hours=1)
# Sentinel period for the few sessions that last longer than PERIOD. No timestamp maps to this value.
_LONG_SESSION_PERIOD = -(2**62)


class SessionLog:
    """Changelog of sessions by ``trace_id``. ``combine`` merges the extra columns declared in ``payload_schema``."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        gap: timedelta,
        payload_schema: str,
        combine: Combiner,
    ):
        self._gap = to_microseconds(gap)
        self._rules = {"key": "trace_id", "gap": gap, "combine": combine}
        session_schema = (
            f"trace_id string, first_ts timestamp, last_ts timestamp, {payload_schema}"
        )
        is_long = F.expr(f"{END_MICROS} - {START_MICROS} > {to_microseconds(PERIOD)}")
        self._period = F.when(is_long, _LONG_SESSION_PERIOD).otherwise(
            period_number("first_ts", PERIOD)
        )
        log_schema = f"{session_schema}, version bigint, state string"
        self._log = CompactedLog(
            warehouse,
            name,
            log_schema,
            _drop_retracted,
            bucket_for_key("trace_id"),
            self._period,
        )
        # Every batch reuses the same partitions of these tables for its intermediate results.
        self._staging = BatchTable(warehouse, f"{name}_staging", session_schema)
        self._superseded = BatchTable(warehouse, f"{name}_superseded", log_schema)

    def absorb(self, fragments: DataFrame, batch_id: int) -> DataFrame:
        """Merge a micro-batch's fragments into the stored sessions and return the appended log entries."""
        metrics = Observation()
        partials = merge_within_blocks(fragments, **self._rules).observe(
            metrics, F.expr(f"max({END_MICROS}) AS newest")
        )
        incoming = self._staging.write(partials, 0)
        max_end_micros = metrics.get["newest"]
        if batch_id == 0:
            return self._log.append(
                self._entries(incoming, max_end_micros, batch_id), batch_id
            )

        existing = self.open_sessions(batch_id - 1).unionByName(
            self.closed_sessions_near(incoming, batch_id)
        )
        superseded = self._superseded.write(existing, 0)
        combined = incoming.unionByName(superseded.drop("version", "state"))
        merged = self._staging.write(merge_within_blocks(combined, **self._rules), 1)
        retractions = superseded.withColumn("state", F.lit("retracted"))
        return self._log.append(
            self._entries(merged, max_end_micros, batch_id).unionByName(retractions),
            batch_id,
        )

    def sessions(self) -> DataFrame:
        """Return the current version of every session, open or closed."""
        return self._log.read().drop("version", "state")

    def open_sessions(self, batch_id: int) -> DataFrame:
        """Return the sessions that were still open at the end of the given batch."""
        return self._log.changes.read([batch_id]).filter("state = 'open'")

    def closed_sessions_near(self, fragments: DataFrame, before: int) -> DataFrame:
        """Return sessions closed before batch ``before`` that may merge with their trace's new ``fragments``."""
        search_ranges = fragments.selectExpr(
            "trace_id",
            f"timestamp_micros({START_MICROS} - {self._gap}) AS reach_start",
            f"timestamp_micros({END_MICROS} + {self._gap}) AS reach_end",
        )
        periods = F.sequence(
            period_number("reach_start", PERIOD) - 1, period_number("reach_end", PERIOD)
        )
        ranges_by_period = (
            search_ranges.withColumn(
                "period", F.explode(F.array_append(periods, _LONG_SESSION_PERIOD))
            )
            .groupBy("trace_id", "period")
            .agg(
                F.min("reach_start").alias("reach_start"),
                F.max("reach_end").alias("reach_end"),
            )
        )

        def filter_overlapping(entries: DataFrame) -> DataFrame:
            joined = lookup_join(
                entries.withColumn("period", self._period),
                ranges_by_period,
                ["trace_id", "period"],
            )
            return joined.filter(
                "last_ts >= reach_start AND first_ts <= reach_end"
            ).select(entries.columns)

        lookup_cols = {
            "bucket": bucket_for_key("trace_id"),
            "first_period": F.col("period"),
            "last_period": F.col("period"),
        }
        return self._log.look_up(
            ranges_by_period.withColumns(lookup_cols), before, filter_overlapping
        ).filter("state = 'closed'")

    def _entries(
        self, partials: DataFrame, max_end_micros: int | None, batch_id: int
    ) -> DataFrame:
        is_open = (
            "true"
            if max_end_micros is None
            else f"abs({END_MICROS} - ({max_end_micros})) <= {self._gap}"
        )
        sessions = merge_across_blocks(partials, **self._rules)
        return sessions.selectExpr(
            "*", f"{batch_id}L AS version", f"IF({is_open}, 'open', 'closed') AS state"
        )


def _drop_retracted(entries: DataFrame) -> DataFrame:
    join_keys = ["trace_id", "first_ts", "version"]
    retracted = entries.filter("state = 'retracted'").select(join_keys)
    return entries.filter("state != 'retracted'").join(
        retracted, join_keys, "left_anti"
    )
