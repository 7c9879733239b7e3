"""Test the generic operators against brute-force reference implementations on skewed data."""

import random
import re
import string
from collections import defaultdict, deque
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from larder.operators import text_search
from larder.operators.asof import asof_join
from larder.operators.diff import diff_rows
from larder.operators.integrity import count_keys
from larder.operators.joins import lookup_join
from larder.operators.latest import latest_per_key
from larder.operators.ledger import replay_movements
from larder.operators.numbering import number_rows
from larder.operators.profiling import correlation_matrix
from larder.operators.reachability import find_nearest_origins, shortest_paths
from larder.operators.sessions import (
    GAPS_PER_BLOCK,
    merge_across_blocks,
    merge_within_blocks,
)
from larder.operators.text_search import contains_search, search_join
from larder.sources.literals import create_literal_df
from tests.support import assert_same_result, collect_rows, collect_sorted_rows

START = datetime(2025, 6, 30, tzinfo=UTC)
TRANSACTION_SCHEMA = (
    "account bigint, seq bigint, amount bigint, guarded boolean, opening bigint"
)


def timestamp_at(milliseconds: int) -> datetime:
    return START + timedelta(milliseconds=milliseconds)


@pytest.mark.parametrize("value_type", ["int", "string"])
def test_latest_per_key_keeps_latest_version_with_null_value(spark, value_type):
    df = create_literal_df(
        spark,
        [(1, 1, 5), (1, 2, None), (1, 2, None), (2, 1, 7)],
        "key int, version int, value int",
    )
    latest_df = latest_per_key(
        df.withColumn("value", F.col("value").cast(value_type)), ["key"], "version"
    )
    assert collect_sorted_rows(latest_df.selectExpr("key", "int(value)")) == [
        (1, None),
        (2, 7),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    fact_df = create_literal_df(
        spark,
        [(1, "a"), (1, "b"), (0, "c"), (None, "d"), (3, "e")],
        "key int, fact string",
    )
    lookup_df = create_literal_df(
        spark, [(1, "one"), (None, "none"), (4, "four")], "key int, name string"
    )
    assert_same_result(
        lookup_join(fact_df, lookup_df, "key", how), fact_df.join(lookup_df, "key", how)
    )


def test_row_numbers_are_consecutive_across_ranges(spark):
    rng = random.Random(5)
    seq_values = rng.sample(range(3000), 2000) + [2**63 - 1, 2**63 - 2, -(2**63)]
    rows = [
        (rng.choice(["hot", "hot", f"k{rng.randrange(300)}"]), seq)
        for seq in seq_values
    ]
    counters, expected = defaultdict(int), []
    for key, seq in sorted(rows):
        counters[key] += 1
        expected.append((key, seq, counters[key]))
    df = create_literal_df(spark, rows, "key string, seq bigint")
    assert collect_sorted_rows(number_rows(df, "seq", "place", ["key"])) == expected
    globally_numbered_df = number_rows(df, "seq", "place").select("place", "seq")
    assert collect_sorted_rows(globally_numbered_df) == list(
        enumerate(sorted(seq_values), 1)
    )


def test_asof_join_matches_latest_row_within_tolerance(spark):
    rng = random.Random(7)

    def generate_events(first_id: int) -> list[tuple]:
        offsets_ms = [
            500 * rng.randrange(-200, 200) + rng.choice([0, 0, -1]) for _ in range(400)
        ]
        return [
            (rng.choice(["hot", "hot", "a", None]), timestamp_at(ms), first_id + n)
            for n, ms in enumerate(offsets_ms)
        ]

    requests = generate_events(0)
    clicks = generate_events(1000)
    tolerance = timedelta(seconds=2)
    expected = []
    for key, ts, request in requests:
        candidates = [
            (click_ts, click)
            for click_key, click_ts, click in clicks
            if key and click_key == key and ts - tolerance < click_ts <= ts
        ]
        expected.append((request, max(candidates)[1] if candidates else None))
    joined_df = asof_join(
        create_literal_df(spark, requests, "key string, ts timestamp, request int"),
        create_literal_df(spark, clicks, "key string, ts timestamp, click int"),
        on="key",
        time="ts",
        within=tolerance,
        tie_breaker="click",
    )
    assert collect_sorted_rows(joined_df.select("request", "click")) == expected


@pytest.mark.parametrize("broadcast_limit", [text_search.MAX_BROADCAST_CHARACTERS, 0])
def test_search_join_matches_regex_reference(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(text_search, "MAX_BROADCAST_CHARACTERS", broadcast_limit)
    rng = random.Random(11)
    alphabet = "abAÉé %_\\(.\n𠮷"
    names = {"".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(300)}
    patterns = {
        "".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(400)
    } | set(sorted(names)[::9])

    def like_to_regex(pattern: str) -> str:
        tokens = re.findall(r"\\.|.", f"%{pattern.lower()}%", re.DOTALL)
        return "".join(
            {"%": ".*", "_": "."}.get(token) or re.escape(token[-1]) for token in tokens
        )

    expected = {
        (p, name)
        for p in patterns
        for name in names
        if re.fullmatch(like_to_regex(p), name.lower(), re.DOTALL)
    }
    items_df = create_literal_df(spark, zip(names), "name string")
    matches_df = search_join(
        create_literal_df(spark, zip(patterns), "text string"), items_df, "text", "name"
    )
    assert collect_sorted_rows(matches_df) == sorted(expected)
    filtered_df = items_df.filter(contains_search("name", F.lit("É")))
    assert collect_sorted_rows(filtered_df) == sorted(
        (name,) for name in names if "é" in name.lower()
    )


def test_search_join_treats_punctuation_literally_and_avoids_catastrophic_backtracking(
    spark,
):
    punctuation = string.punctuation.replace("\\", "")
    items_df = create_literal_df(
        spark, [("b" + "a" * 80,), (punctuation,)], "name string"
    )
    patterns_df = create_literal_df(
        spark,
        [("a%" * 40 + "b",), (punctuation,), ("a*",), ("[ab]",), ("^b",)],
        "text string",
    )
    assert collect_rows(search_join(patterns_df, items_df, "text", "name")) == [
        (punctuation, punctuation)
    ]


def replay_sequentially(transactions: list[tuple]) -> list[tuple]:
    balances, results = {}, []
    for account, seq, amount, guarded, opening_balance in transactions:
        balance = balances.get(account, opening_balance)
        applied = not guarded or balance + amount >= 0
        balances[account] = balance + amount * applied
        results.append((seq, applied, balances[account]))
    return results


def test_rejected_transaction_is_excluded_from_running_balance(spark):
    transactions_df = create_literal_df(
        spark,
        [(1, 1, -7, True, 5), (1, 2, 3, True, 5), (1, 3, -8, True, 5)],
        TRANSACTION_SCHEMA,
    )
    replayed_df = replay_movements(transactions_df, "account").select(
        "seq", "applied", "balance_after"
    )
    assert collect_sorted_rows(replayed_df) == [
        (1, False, 5),
        (2, True, 8),
        (3, True, 0),
    ]


def test_segmented_replay_of_skewed_accounts_matches_sequential_replay(spark):
    rng = random.Random(13)
    account_profiles = {
        1: (40, lambda: (rng.randint(-12, 9), True)),
        2: (0, lambda: (rng.randint(-9, 12), True)),
        3: (3, lambda: (rng.randint(-9, 9), True)),
        4: (900, lambda: (rng.randint(-6, 1), True)),
        5: (50, lambda: (rng.randint(-9, 7), rng.random() < 0.7)),
        6: (-10, lambda: (rng.choice([-(2**31), 2**31, 6, -6]), True)),
    }
    transactions = []
    for seq in range(6000):
        account = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, rng.randrange(10, 200)])
        opening_balance, generate_transaction = account_profiles.get(
            account, account_profiles[1]
        )
        transactions.append(
            (account, seq * seq, *generate_transaction(), opening_balance)
        )
    replayed_df = replay_movements(
        create_literal_df(spark, transactions, TRANSACTION_SCHEMA),
        "account",
        moves_per_segment=150,
    )
    assert collect_sorted_rows(
        replayed_df.select("seq", "applied", "balance_after")
    ) == replay_sequentially(transactions)


def compute_bfs_distances(edges: list[tuple]) -> dict[tuple[str, str], int]:
    successors = defaultdict(set)
    for source, target in edges:
        if source and target:
            successors[source].add(target)
    distances = {}
    for origin in list(successors):
        hops, queue = {origin: 0}, deque([origin])
        while queue:
            node = queue.popleft()
            for target in successors[node] - hops.keys():
                hops[target] = distances[origin, target] = hops[node] + 1
                queue.append(target)
    return distances


GRAPHS = {
    "deep chain": [(f"n{n}", f"n{n + 1}") for n in range(130)],
    "hub on cycles": [
        edge
        for n in range(40)
        for edge in [("hub", f"n{n}"), (f"n{n}", "hub"), (f"n{n}", f"m{n}")]
    ],
    "tangle": [(f"n{n * 7 % 31}", f"n{n * n % 29}") for n in range(45)]
    + [("n1", "n1"), (None, "n2"), ("n3", None)],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_shortest_paths_match_bfs(spark, graph):
    paths_df = shortest_paths(
        create_literal_df(spark, GRAPHS[graph], "source string, target string")
    )
    assert collect_sorted_rows(paths_df) == sorted(
        (*pair, hops) for pair, hops in compute_bfs_distances(GRAPHS[graph]).items()
    )


@pytest.mark.parametrize("graph", GRAPHS)
def test_nearest_origins_match_bfs(spark, graph):
    origins = {"n3", "n10", "n20", "n100", "alone"}
    candidates_by_node = defaultdict(list)
    for (origin, node), hops in compute_bfs_distances(GRAPHS[graph]).items():
        if origin in origins and node not in origins:
            candidates_by_node[node].append((hops, origin))
    edges_df = create_literal_df(spark, GRAPHS[graph], "source string, target string")
    nearest_df = find_nearest_origins(
        edges_df, create_literal_df(spark, zip(origins), "node string")
    )
    assert collect_sorted_rows(nearest_df) == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def collect_sessions(spark, *intervals: tuple[int, int]) -> list[tuple[int, int, int]]:
    """Sessionize intervals with a three-second gap and return each session's start, end and fragment count."""

    def merge_fragments(fragments, keys):
        bounds = (
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        return fragments.groupBy(keys).agg(*bounds, F.sum("size").alias("size"))

    rows = [
        ("k", timestamp_at(start), timestamp_at(end), 1) for start, end in intervals
    ]
    fragments_df = create_literal_df(
        spark, rows, "key string, first_ts timestamp, last_ts timestamp, size bigint"
    )
    merge_args = ("key", timedelta(seconds=3), merge_fragments)
    sessions_df = merge_across_blocks(
        merge_within_blocks(fragments_df, *merge_args), *merge_args
    )
    offsets_ms = [
        F.unix_millis(column) - int(START.timestamp() * 1000)
        for column in ("first_ts", "last_ts")
    ]
    return collect_sorted_rows(sessions_df.select(*offsets_ms, "size"))


def test_sessions_split_only_when_gap_is_exceeded_and_merge_incrementally(spark):
    assert collect_sessions(spark, (0, 0), (3000, 3000), (6001, 6001)) == [
        (0, 3000, 2),
        (6001, 6001, 1),
    ]
    assert collect_sessions(spark, (0, 3000), (6001, 6001), (4000, 4000)) == [
        (0, 6001, 3)
    ]
    long_session = (0, 60_000)
    next_session = (63_001, 63_001)
    assert collect_sessions(
        spark, long_session, (10_000, 10_000), (50_000, 50_000), next_session
    ) == [(*long_session, 3), (*next_session, 1)]


def test_sessions_merge_across_block_boundaries(spark):
    rng = random.Random(19)
    block_ms = 3000 * GAPS_PER_BLOCK
    first_boundary = -int(START.timestamp() * 1000) % block_ms
    offsets = [
        -6000,
        -3001,
        -3000,
        -1500,
        -1,
        0,
        1500,
        2999,
        3000,
        3001,
        6000,
        block_ms // 2,
    ]
    starts = [
        first_boundary + block_ms * rng.randrange(300) + rng.choice(offsets)
        for _ in range(900)
    ]
    intervals = [
        (start, start + rng.choice([0] * 30 + [3000, block_ms, 5 * block_ms // 2]))
        for start in starts
    ]
    expected = []
    for start, end in sorted(intervals):
        if expected and start - expected[-1][1] <= 3000:
            expected[-1] = (
                expected[-1][0],
                max(expected[-1][1], end),
                expected[-1][2] + 1,
            )
        else:
            expected.append((start, end, 1))
    assert collect_sessions(spark, *intervals) == expected


def test_diff_uses_null_safe_equality_for_keys_and_values(spark):
    old_df = create_literal_df(
        spark,
        [(None, None), (1, None), (2, 0.0), (3, float("nan"))],
        "key int, value double",
    )
    new_df = create_literal_df(
        spark,
        [(None, None), (1, 1.0), (3, float("nan")), (4, None)],
        "key int, value double",
    )
    changes = dict(
        collect_rows(diff_rows(old_df, new_df, ["key"]).select("key", "change_type"))
    )
    assert changes == {
        None: "unchanged",
        1: "updated",
        2: "deleted",
        3: "unchanged",
        4: "inserted",
    }


def test_null_keys_count_as_one_distinct_key(spark):
    df = create_literal_df(spark, [(None,), (None,), (1,)], "key int")
    assert collect_rows(count_keys(df, ["key"])) == [(3, 2, 1)]


def test_correlation_is_null_for_a_constant_column(spark):
    df = create_literal_df(
        spark, [(1, 0.1, 4), (2, 0.1, 2), (None, 0.1, 9)], "a int, flat double, b int"
    )
    matrix = {
        row[:2]: row[2] for row in collect_rows(correlation_matrix(df, df.columns))
    }
    assert matrix["a", "b"] == matrix["b", "a"] == pytest.approx(-1)
    assert (matrix["a", "a"], matrix["a", "flat"], matrix["flat", "flat"]) == (
        1,
        None,
        None,
    )
