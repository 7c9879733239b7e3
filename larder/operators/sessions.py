"""Gap-based sessionization with mergeable sessions, so the result does not depend on arrival order.

A fragment spans ``first_ts`` to ``last_ts`` and is either a single event or a previously computed session. Fragments
with the same key that are at most one gap apart belong to the same session.

``session_window`` would sort all of a key's events in one task. This module partitions time into blocks instead:
``merge_within_blocks`` sessionizes each key and block, and ``merge_across_blocks`` merges the sessions near block
boundaries (at most two per key and block).
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.times import to_microseconds, period_number

# Aggregates fragments into one row per group of the given columns, with the minimum first_ts and maximum last_ts.
# Fragments with null payload columns must not affect any other aggregate.
Combiner = Callable[[DataFrame, list[str]], DataFrame]

GAPS_PER_BLOCK = 256
START_MICROS = "unix_micros(first_ts)"
END_MICROS = "unix_micros(last_ts)"


def merge_within_blocks(
    fragments: DataFrame, key: str, gap: timedelta, combine: Combiner
) -> DataFrame:
    """Sessionize each time block, returning one row per session and block it overlaps.

    Fragments that start in the same gap-length period always share a session, so they are pre-aggregated before the
    shuffle. This limits a block to one row per period, even for hot keys.
    """
    periods = combine(
        fragments.withColumn("_period", period_number("first_ts", gap)),
        [key, "_period"],
    )
    block_fragments = _split_at_block_boundaries(
        periods.drop("_period"), key, gap * GAPS_PER_BLOCK
    )
    return _merge_adjacent_fragments(
        block_fragments, [key, "_block"], gap, combine
    ).drop("_block")


def merge_across_blocks(
    sessions: DataFrame, key: str, gap: timedelta, combine: Combiner
) -> DataFrame:
    """Merge ``merge_within_blocks`` output into one row per session. Materialize it first, as it is read twice."""
    gap_us = to_microseconds(gap)
    block_us = to_microseconds(gap * GAPS_PER_BLOCK)
    at_edge = F.expr(
        f"pmod({START_MICROS}, {block_us}) < {gap_us} OR pmod({END_MICROS}, {block_us}) >= {block_us - gap_us}"
    )
    return sessions.filter(~at_edge).unionByName(
        _merge_adjacent_fragments(sessions.filter(at_edge), [key], gap, combine)
    )


def _split_at_block_boundaries(
    fragments: DataFrame, key: str, block_duration: timedelta
) -> DataFrame:
    """Split each fragment into one row per block it overlaps. Only the first row keeps the payload values."""
    block_us = to_microseconds(block_duration)
    block_ids = F.sequence(
        period_number("first_ts", block_duration),
        period_number("last_ts", block_duration),
    )
    payload_columns = [
        name for name in fragments.columns if name not in (key, "first_ts", "last_ts")
    ]
    return fragments.select(
        "*", F.posexplode_outer(block_ids).alias("_piece", "_block")
    ).selectExpr(
        key,
        "_block",
        f"timestamp_micros(greatest({START_MICROS}, _block * {block_us})) AS first_ts",
        f"timestamp_micros(least({END_MICROS}, (_block + 1) * {block_us} - 1)) AS last_ts",
        *[f"IF(_piece = 0, {name}, NULL) AS {name}" for name in payload_columns],
    )


def _merge_adjacent_fragments(
    fragments: DataFrame, keys: list[str], gap: timedelta, combine: Combiner
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_ts")
    previous_max_end = F.max(F.expr(END_MICROS)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = fragments.withColumn(
        "_after_gap", F.expr(START_MICROS) - previous_max_end > to_microseconds(gap)
    )
    sessionized = flagged.withColumn("_session", F.count_if("_after_gap").over(window))
    return combine(sessionized, [*keys, "_session"]).drop("_session")
