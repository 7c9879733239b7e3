"""Tests for formatting-independent license detection and rule precedence."""

import re
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.llm.license_scan import (
    LicenseRule,
    license_confidence,
    drop_suppressed,
    scan_licenses,
    load_default_rules,
)
from tests.llm.corpus import apply_to_texts, generate_text

RULES = load_default_rules()


def labels(spark, texts, rules=None) -> list[list[str]]:
    return apply_to_texts(
        spark,
        texts,
        drop_suppressed(scan_licenses("text", rules)["detections"])["label"],
    )


def test_common_license_statements_match_only_expected_labels(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "# SPDX-License-Identifier: MIT": ["mit"],
        "/* GNU Lesser General\n * Public License */": ["lgpl"],
        "GNU General Public License v3.0": ["gpl-3.0"],
        "GPL-3.0-or-later": ["gpl-3.0-or-later"],
        "Photo: CC BY-NC-SA 4.0. Text: ALL RIGHTS RESERVED": [
            "cc-by-nc-sa-4.0",
            "reserved",
        ],
        "Ich fahre mit dem Rad; the general public likes acc by-laws": [],
        "": [],
        None: [],
    }
    assert labels(spark, cases) == list(cases.values())


def test_resolves_overlaps_by_priority_then_containment_then_order(spark):
    rules = [
        LicenseRule("inner", 50, "b", "b c"),
        LicenseRule("outer", 50, "a", "a b c"),
        LicenseRule("twin", 50, "a", "a b c"),
        LicenseRule("neighbour", 50, "d", "c d"),
        LicenseRule("strong", 90, "e", "c e"),
    ]
    expected = [
        ["inner"],
        ["outer"],
        ["inner", "neighbour"],
        ["strong"],
        ["outer", "inner"],
    ]
    assert (
        labels(spark, ["b c", "a b c", "b c d", "a b c e", "a b c b c"], rules)
        == expected
    )


def test_detection_offsets_are_correct_at_end_of_long_text(spark):
    text = f"𠮷é {generate_text(1, 200_000)} (All\n rights, RESERVED)"
    ((n_words, (detection,)),) = apply_to_texts(spark, [text], scan_licenses("text"))
    assert (n_words, detection.first_word, text[detection.start : detection.end]) == (
        200_004,
        200_001,
        "All\n rights, RESERVED",
    )


def test_confidence_increases_with_statement_specificity(spark):
    texts = [None, "Copyright 2020", "all rights reserved", "CC BY 4.0"]
    assert apply_to_texts(
        spark, texts, license_confidence(scan_licenses("text")["detections"])
    ) == [0, 0.2, 0.4, 0.8]


@settings(
    max_examples=600,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    rule = data.draw(
        st.sampled_from(
            [rule for rule in RULES if "|" in rule.pattern or "?" in rule.pattern]
        )
    )
    alphabet = (
        string.ascii_lowercase + string.digits + " " + re.sub("[ -~]", "", rule.pattern)
    )
    assert (
        rule.keyword
        in data.draw(
            st.from_regex(rule.pattern, fullmatch=True, alphabet=alphabet)
        ).split()
    )


def test_every_rule_is_well_formed():
    assert len(set(RULES)) == len(RULES) > 200
    assert all(
        rule.keyword in rule.pattern and 0 < rule.priority <= 100 for rule in RULES
    )
