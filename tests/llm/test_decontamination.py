"""Tests for detecting synthetic benchmark items, verbatim or with substituted numbers, names and units."""

import pytest

from larder.llm import decontamination
from larder.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    match_benchmark,
)
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} walks {3} {4} to the river. "
    "If {5} then walks another {6} {4}, how much farther has {7} gone than {1}?"
)
ORIGINAL = QUESTION_TEMPLATE.format(
    "Anna", "Ben", "12", "7", "miles", "Anna", "12", "she"
)
PASSAGE = generate_text(1, 60)
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, PASSAGE),
    (4, "why do cats knead soft blankets"),
]
BENCHMARK_ITEMS += [
    (5, "too short"),
    (6, ""),
    (7, None),
    (8, "Ab Cd 1 2 3 Ef 4 5 6 Gh 7 8 9 Ij 10 11"),
]
STORY_TEMPLATE = f"{{}} {generate_text(7, 30)} {{}} {generate_text(8, 3)}"
SHORT_QUESTION_TEMPLATE = "how many crates must {} load to ship {} melons by noon"
BENCHMARK_ITEMS += [
    (9, STORY_TEMPLATE.format("Anna", "Anna")),
    (10, SHORT_QUESTION_TEMPLATE.format("Mary Jane Smith", "two hundred")),
]
# Each case holds a text and its expected (item_id, changed_slots), or None if it should not be flagged.
CASES = {
    "verbatim": (f"{generate_text(2, 30)}. {ORIGINAL} {generate_text(3, 30)}", (1, 0)),
    "reformatted": (ORIGINAL.upper().replace(" ", " \n ").replace(",", ""), (1, 0)),
    "other parameters": (
        QUESTION_TEMPLATE.format(
            "Émile", "Zoe", "1,500.5", "3", "km", "Émile", "1,500.5", "he"
        ),
        (1, 10),
    ),
    "longer names": (
        QUESTION_TEMPLATE.format(
            "Mary Jane", "Jean-Luc", "12", "7", "miles", "Mary Jane", "12", "she"
        ),
        (1, 4),
    ),
    "spelled numbers": (
        QUESTION_TEMPLATE.format(
            "Anna", "Ben", "forty-two", "six", "km", "Anna", "forty-two", "she"
        ),
        (1, 6),
    ),
    "shorter names and numbers": (
        SHORT_QUESTION_TEMPLATE.format("Omar", "75"),
        (10, 2),
    ),
    "one surname for two": (
        QUESTION_TEMPLATE.format(
            "Al Roy", "Jo Roy", "12", "7", "miles", "Al Roy", "12", "he"
        ),
        (1, 4),
    ),
    "names like units": (
        QUESTION_TEMPLATE.format(
            "Penny", "Miles", "12", "7", "miles", "Penny", "12", "she"
        ),
        (1, 4),
    ),
    "after a capital": (
        "Exercise "
        + QUESTION_TEMPLATE.format("Omar", "Zoe", "5", "3", "km", "Omar", "5", "he"),
        (1, 10),
    ),
    "a long copy with one name changed": (
        STORY_TEMPLATE.format("Anna", "Lena"),
        (9, 0),
    ),
    "part of an item": (
        f"{generate_text(4, 9)} {' '.join(PASSAGE.split()[20:33])}",
        (2, 0),
    ),
    "at the end of a very long text": (
        f"{generate_text(5, 200_000)} {PASSAGE}",
        (2, 0),
    ),
    "a short item": ("Tell me: why do cats knead soft blankets?", (4, 0)),
    "a name changes halfway": (
        QUESTION_TEMPLATE.format("Omar", "Zoe", "5", "3", "km", "Lena", "5", "he"),
        None,
    ),
    "a surname changes halfway": (
        QUESTION_TEMPLATE.format("Al Roy", "Zoe", "5", "3", "km", "Al Day", "5", "he"),
        None,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Omar", "Omar", "5", "3", "km", "Omar", "5", "he"),
        None,
    ),
    "a number changes halfway": (
        QUESTION_TEMPLATE.format("Omar", "Zoe", "5", "3", "km", "Omar", "9", "he"),
        None,
    ),
    "too small a part": (" ".join(PASSAGE.split()[20:32]), None),
    "only placeholders agree": (
        "Kl Mn 21 22 23 Op 24 25 26 Qr 27 28 29 St 30 31",
        None,
    ),
    "too short an item": ("too short", None),
    "clean": (generate_text(6, 500), None),
    "empty": ("", None),
    "null": (None, None),
}
ROWS = list(enumerate(text for text, _ in CASES.values()))


@pytest.fixture(scope="module")
def items(spark):
    return (
        documents(spark, BENCHMARK_ITEMS, "number long, text string")
        .drop("item_id")
        .withColumnRenamed("number", "item_id")
    )


@pytest.fixture(scope="module")
def flags(spark, items) -> dict:
    return dict(
        zip(
            CASES,
            sorted(flag_contaminated(documents(spark, ROWS), items).collect()),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_flags_only_contaminated_documents(flags, case):
    result = flags[case]
    assert (
        (result.item_id, result.changed_slots) if result.contaminated else None
    ) == CASES[case][1]


def test_counts_matches_by_distinct_item_id(flags):
    assert (
        flags["part of an item"].n_items,
        flags["part of an item"].consistent_words,
    ) == (2, 13)


def test_saturated_filter_does_not_change_matches(spark, items, monkeypatch):
    docs = documents(spark, ROWS[:4])
    expected = collect_sorted_rows(match_benchmark(docs, items))
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    assert collect_sorted_rows(match_benchmark(docs, items)) == expected


def test_preserves_clean_rows_and_drops_nothing_for_empty_benchmark(spark, items):
    clean_rows = [(1, "fine"), (1, "fine"), (2, None)]
    docs = documents(
        spark, [*clean_rows, (3, ORIGINAL), (3, ORIGINAL), (None, PASSAGE)]
    )
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        documents(spark, clean_rows)
    )
    assert drop_contaminated(docs, items.limit(0)).count() == 6
