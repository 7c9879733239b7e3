"""Test that shards are evenly sized and stratified by source."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from larder.llm.ordering import draw
from larder.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import CLASHING_NAMES, documents
from tests.support import settings

SCHEMA = "doc_id long, text string, source string"
SIZES = {"hot": 700, "middle": 230, None: 61, "": 9, "single": 1}
SOURCES = [source for source, size in SIZES.items() for _ in range(size)]
ROWS = [(doc_id, None, source) for doc_id, source in enumerate(SOURCES)]


@pytest.fixture(scope="module")
def assigned(spark):
    return assign_shards(documents(spark, ROWS, SCHEMA), 8)


def get_ordered_doc_ids(assigned_df) -> list[int]:
    return [
        doc_id
        for *_, doc_id in sorted(
            assigned_df.select("shard", "slot", "doc_id").collect()
        )
    ]


def test_order_matches_reference_sort_by_fractional_rank(spark, assigned):
    sort_keys_df = documents(spark, ROWS, SCHEMA).select(
        draw(0, "doc_id"), "doc_id", "source", draw(0, "source")
    )
    ranks, fractional_ranks = Counter(), {}
    for _, doc_id, source, offset in sorted(sort_keys_df.collect()):
        fractional_ranks[doc_id] = (ranks[source] + offset) / SIZES[source]
        ranks[source] += 1
    assert get_ordered_doc_ids(assigned) == sorted(
        fractional_ranks, key=fractional_ranks.get
    )


def test_shards_are_stratified_and_have_contiguous_slots(assigned):
    shards = defaultdict(list)
    for row in assigned.collect():
        shards[row.shard].append(row)
        assert all(row[name] == "extra" for name in CLASHING_NAMES)
    assert sorted(map(len, shards.values())) == [125] * 7 + [126] and set(
        shards
    ) == set(range(8))
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        source_counts = Counter(row.source for row in rows)
        assert all(
            abs(source_counts[source] - size / 8) < 3 for source, size in SIZES.items()
        )


def test_order_depends_on_seed_but_not_partitioning(spark, assigned):
    docs_df = documents(spark, ROWS[::-1], SCHEMA).repartition(5)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        same_seed_ids, reseeded_ids = (
            get_ordered_doc_ids(assign_shards(docs_df, 8, seed)) for seed in (0, 1)
        )
    assert same_seed_ids == get_ordered_doc_ids(assigned) != reseeded_ids


def test_duplicate_rows_and_null_ids_get_distinct_slots(spark):
    rows = [(1, "same", "a")] * 4 + [(None, "", None)] * 3
    assignments = (
        assign_shards(documents(spark, rows, SCHEMA), 3)
        .select("shard", "slot")
        .collect()
    )
    assert sorted(assignments) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]


def test_written_shards_read_back_in_slot_order(assigned, tmp_path):
    write_shards(assigned, f"{tmp_path}/shards")
    files = sorted(Path(tmp_path, "shards").glob("shard=*/*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == get_ordered_doc_ids(assigned)
