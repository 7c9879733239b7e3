"""Persistent streaming state whose cost per micro-batch does not grow with the stream's age.

Each batch appends to a changelog, which is periodically compacted into a snapshot partitioned by ``bucket`` (of
keys) and ``period`` (a range of times or sequence numbers). Only changed partitions are rewritten, and a catalog
maps each partition to the snapshot that holds it. A batch reads the partitions it needs plus any later changes.
"""

from collections.abc import Callable
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.sources.files import list_subfolders
from larder.sources.warehouse import Warehouse
from larder.streaming.batches import BatchTable

# These values define the storage layout and must not change once a stream has run.
BATCHES_PER_SNAPSHOT = 20
BUCKETS = 64
_PARTITION_KEYS = ["bucket", "period"]


def bucket_for_key(key: str) -> Column:
    """Return the hash bucket for the ``key`` column."""
    return F.pmod(F.xxhash64(key), BUCKETS)


class CompactedLog:
    """A changelog with snapshots partitioned by the ``bucket`` and ``period`` expressions.

    ``merge_fn`` merges snapshot rows and later changes into the current state, and must not combine rows across
    partitions. As with ``BatchTable``, replaying a batch is idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        bucket: Column,
        period: Column,
    ):
        self.changes = BatchTable(warehouse, name, schema)
        self._snapshots = BatchTable(warehouse, f"{name}_snapshots", schema)
        self._catalogs = BatchTable(
            warehouse,
            f"{name}_catalogs",
            "bucket bigint, period bigint, snapshot bigint",
        )
        self._fold = merge_fn
        self._cell = {"bucket": bucket.cast("bigint"), "period": period.cast("bigint")}

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's changes, take a snapshot if one is due, and return the stored changes."""
        stored = self.changes.write(rows, batch_id)
        if _last_snapshot_batch_id(before=batch_id + 1) == batch_id:
            self._take_snapshot(batch_id)
        return stored

    def look_up(
        self,
        partition_ranges: DataFrame,
        before: int,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the state prior to batch ``before``, applying ``filter_fn`` to the rows before merging them.

        The rows must fall within ``partition_ranges``: a ``bucket`` and a range of ``first_period`` to ``last_period``.
        """
        snapshot_id = _last_snapshot_batch_id(before)
        ranges = partition_ranges.selectExpr(
            "bucket AS wanted_bucket", "first_period", "last_period"
        ).distinct()
        join_condition = F.expr(
            "bucket = wanted_bucket AND period BETWEEN first_period AND last_period"
        )
        partitions = self._catalog(snapshot_id).join(
            ranges, join_condition, "left_semi"
        )
        return self._fold(
            filter_fn(
                self._rows_in(partitions).union(
                    self.changes.read(range(snapshot_id + 1, before))
                )
            )
        )

    def read(self) -> DataFrame:
        """Return the full current state."""
        catalog_ids = (
            int(name.partition("=")[2])
            for name in list_subfolders(self.changes.spark, self._catalogs.path)
        )
        snapshot_id = next(
            filter(self._catalogs.has, sorted(catalog_ids, reverse=True)), -1
        )
        changes = self.changes.read(takewhile(self.changes.has, count(snapshot_id + 1)))
        return self._fold(self._rows_in(self._catalog(snapshot_id)).union(changes))

    def _take_snapshot(self, batch_id: int) -> None:
        previous_id = _last_snapshot_batch_id(batch_id)
        catalog = self._catalog(previous_id)
        changes = self.changes.read(range(previous_id + 1, batch_id + 1))
        changed_partitions = (
            changes.withColumns(self._cell).select(_PARTITION_KEYS).distinct()
        )
        merged = self._fold(
            self._rows_in(
                catalog.join(changed_partitions, _PARTITION_KEYS, "left_semi")
            ).union(changes)
        )
        rebalanced = merged.withColumns(self._cell).hint("rebalance", *_PARTITION_KEYS)
        rebalanced.write.partitionBy(_PARTITION_KEYS).parquet(
            self._snapshots.folder(batch_id), mode="overwrite"
        )

        written = (
            self._snapshots.read([batch_id])
            .withColumns(self._cell)
            .select(_PARTITION_KEYS)
            .distinct()
        )
        entries = catalog.join(
            changed_partitions, _PARTITION_KEYS, "left_anti"
        ).unionByName(written.withColumn("snapshot", F.lit(batch_id)))
        self._catalogs.write(entries.repartition(1), batch_id)

    def _catalog(self, snapshot_id: int) -> DataFrame:
        return self._catalogs.read([snapshot_id] if snapshot_id >= 0 else [])

    def _rows_in(self, partitions: DataFrame) -> DataFrame:
        entries = partitions.select("snapshot", *_PARTITION_KEYS).collect()
        paths = [
            f"{self._snapshots.folder(snapshot_id)}/bucket={bucket}/period={period}"
            for snapshot_id, bucket, period in entries
        ]
        return self._snapshots.scan(paths)


def _last_snapshot_batch_id(before: int) -> int:
    """Return the ID of the last batch prior to ``before`` that takes a snapshot, or -1 if there is none."""
    return before // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT - 1
