"""Running balances in which a movement is rejected if it would take the balance below zero.

A rejection changes the balance for every later movement, so a window's running sum is correct only up to the first
one. The remaining movements are replayed with numpy, one rejection at a time. A skewed account that would overload
its task is split into segments, which are replayed in parallel:

1. Each segment is replayed from an estimated opening balance. This also yields the range of opening balances that
   produce the same rejections, within which the segment's net change is constant.
2. Balances are propagated through these one-row summaries, refining each segment's opening balance.
3. Segments whose opening balance is out of range are replayed until none remain. The opening balances are then exact.

Each iteration resolves at least one more segment per account, and a few are normally enough to converge: far from
zero the rejections do not depend on the opening balance, and near zero its effect on the balance soon disappears.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.operators.numbering import number_rows
from larder.operators.partitioning import get_shuffle_partitions
from larder.sources.scratch import materialize

# One task replays this many movements in less time than a single iteration over segments takes.
MIN_MOVES_PER_SEGMENT = 250_000
_UNLIMITED = 2**62
_LOOK_AHEAD = 1024


def replay_movements(
    movements: DataFrame, account_col: str, moves_per_segment: int | None = None
) -> DataFrame:
    """Apply each account's movements in ``seq`` order, adding the columns ``applied`` and ``balance_after``.

    Besides ``account_col`` and ``seq``, a movement has a signed ``amount``, its account's ``opening`` balance, and
    ``guarded``, which is false for movements that may overdraw the account. None of them may be null.
    """
    movements = movements.select(account_col, "seq", "amount", "guarded", "opening")
    counts = movements.groupBy(account_col).count()
    total_count, max_count = counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    rows_per_partition = total_count // get_shuffle_partitions(movements)
    moves_per_segment = moves_per_segment or max(
        MIN_MOVES_PER_SEGMENT, rows_per_partition // 2
    )
    if max_count <= moves_per_segment:
        return _walk(movements, [account_col]).drop("opening")

    hot_keys = materialize(
        counts.filter(f"count > {moves_per_segment}").select(account_col),
        "busy-accounts",
    )
    numbered = number_rows(
        lookup_join(movements, hot_keys, account_col, "left_semi"),
        "seq",
        "position",
        [account_col],
    )
    segments = materialize(
        numbered.withColumn(
            "segment", F.expr(f"(position - 1) div {moves_per_segment}")
        ).drop("position"),
        "segments",
    )
    keys = [account_col, "segment"]
    resolved = _with_opening_balances(segments, _settle_openings(segments, keys), keys)
    non_skewed = lookup_join(movements, hot_keys, account_col, "left_anti")
    return (
        _walk(non_skewed, [account_col])
        .unionByName(_walk(resolved, keys).drop("segment"))
        .drop("opening")
    )


def _settle_openings(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the exact opening balance of every segment by iterating to convergence."""
    summaries = _summarize_segments(segments, keys)
    while True:
        propagated = materialize(
            _propagate_balances(summaries, keys[0]), "segment-openings"
        )
        out_of_range = propagated.filter("opening NOT BETWEEN lowest AND highest")
        if out_of_range.isEmpty():
            return propagated
        recomputed = _summarize_segments(
            _with_opening_balances(segments, out_of_range, keys), keys
        )
        summaries = propagated.filter("opening BETWEEN lowest AND highest").unionByName(
            recomputed
        )


def _with_opening_balances(
    segments: DataFrame, opening_balances: DataFrame, keys: list[str]
) -> DataFrame:
    return segments.drop("opening").join(
        opening_balances.select(*keys, "opening"), keys
    )


def _walk(movements: DataFrame, keys: list[str]) -> DataFrame:
    def compute_balances(
        opening_balance: int, amounts: np.ndarray, guarded: np.ndarray
    ) -> np.ndarray:
        deltas = np.concatenate([[opening_balance], amounts])
        projected_balances = np.where(guarded, deltas.cumsum()[1:], _UNLIMITED)
        offset = rejected_sum = 0
        while offset < len(amounts):
            overdrawn = projected_balances[offset : offset + _LOOK_AHEAD] < rejected_sum
            if overdrawn[first_overdraft := overdrawn.argmax()]:
                offset += first_overdraft + 1
                rejected_sum += deltas[offset]
                deltas[offset] = 0
            else:
                offset += _LOOK_AHEAD
        return deltas.cumsum()

    window = (
        Window.partitionBy(*keys)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_state = movements.withColumn(
        "_state", F.col("opening") + F.sum("amount").over(window) - F.col("amount")
    )
    flagged = with_state.withColumn(
        "_refusals", F.count_if(F.expr("guarded AND _state + amount < 0")).over(window)
    )
    corrected = _scan(
        flagged.filter("_refusals > 0"),
        keys,
        "seq",
        compute_balances,
        ["amount", "guarded"],
    )
    replayed = flagged.filter("_refusals = 0").union(corrected).drop("_refusals")
    with_applied = replayed.withColumn(
        "applied", F.expr("NOT guarded OR _state + amount >= 0")
    )
    return with_applied.withColumn(
        "balance_after", F.expr("IF(applied, _state + amount, _state)")
    ).drop("_state")


def _summarize_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Return each segment's net change and the ``lowest`` and ``highest`` opening balance with the same rejections."""
    headroom = "min(balance_after) FILTER (WHERE applied AND guarded)"
    shortfall = "min(-(balance_after + amount)) FILTER (WHERE NOT applied)"
    return (
        _walk(segments, keys)
        .groupBy(*keys, "opening")
        .agg(
            F.expr(f"coalesce(opening - {headroom}, {-_UNLIMITED}) AS lowest"),
            F.expr(f"coalesce(opening + {shortfall} - 1, {_UNLIMITED}) AS highest"),
            F.expr("sum(IF(applied, amount, 0)) AS net"),
        )
    )


def _propagate_balances(summaries: DataFrame, account_col: str) -> DataFrame:
    """Set each segment's opening balance to the previous segment's closing balance.

    An out-of-range opening balance is clamped to the segment's range to estimate its closing balance.
    """

    def compute_opening_balances(
        initial_balance: int, *summary_arrays: np.ndarray
    ) -> list[int]:
        balances = [initial_balance]
        for lowest, highest, net in zip(*summary_arrays):
            balances.append(min(max(balances[-1], lowest), highest) + net)
        return balances

    by_account = summaries.withColumnRenamed("opening", "_state").repartition(
        account_col
    )
    scanned = _scan(
        by_account,
        [account_col],
        "segment",
        compute_opening_balances,
        ["lowest", "highest", "net"],
    )
    return scanned.withColumnRenamed("_state", "opening")


def _scan(
    rows: DataFrame,
    keys: list[str],
    order_col: str,
    scan_fn: Callable,
    input_cols: Sequence[str],
) -> DataFrame:
    """Recompute ``_state`` from its first value in each group. A group's rows must share a partition.

    ``scan_fn`` takes a state and the ``input_cols`` of some rows as arrays, and returns the state before each row and
    after the last. Sorted rows are streamed in Arrow batches, so a group never has to fit in memory.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, state = None, None
        for batch in batches:
            key_arrays, input_arrays = (
                [np.asarray(batch[name]) for name in names]
                for names in (keys, input_cols)
            )
            states = batch["_state"].to_numpy().copy()
            boundaries = (
                np.flatnonzero(
                    np.any([key[1:] != key[:-1] for key in key_arrays], axis=0)
                )
                + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                if (group_key := [key[start] for key in key_arrays]) != current_key:
                    current_key, state = group_key, states[start]
                new_states = scan_fn(
                    state, *(column[start:stop] for column in input_arrays)
                )
                states[start:stop], state = new_states[:-1], new_states[-1]
            yield batch.set_column(
                batch.schema.get_field_index("_state"), "_state", pa.array(states)
            )

    return rows.sortWithinPartitions(*keys, order_col).mapInArrow(
        scan_partition, rows.schema.toNullable()
    )
