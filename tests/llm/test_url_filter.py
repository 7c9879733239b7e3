"""Test allow/block classification of URLs. All URLs in this module are synthetic."""

from larder.llm.recipe import URL_RULES
from larder.llm.url_filter import UrlRule, UrlVocabulary, classify_url
from tests.llm.corpus import apply_to_texts


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Shop.EXAMPLE.com/en/A?x=/y#z": (
            "shop.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/casino-poker": (
            "example.com",
            "/EN/casino-poker",
            "com/",
            "allow",
        ),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://net/fr/a\nb://c": ("net", "/fr/a\nb://c", "net/fr/", "block"),
        "http://Éa.net/es": ("Éa.net", "/es", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [
        result[:4]
        for result in apply_to_texts(spark, cases, classify_url("text", URL_RULES))
    ] == list(cases.values())


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("block", "b.org", "/"), UrlRule("allow", "org", "/a/")]
    assert apply_to_texts(
        spark, ["http://b.org/a/"], classify_url("text", rules)["verdict"]
    ) == ["block"]


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://a.org/KeyGen2": ("block", ["keygen"], []),
        "http://a.org/%6beygen": ("block", ["keygen"], []),
        f"http://a.org/{'a/' * 200_000}warez": ("block", ["warez"], []),
        "http://casino.org/?game=poker": ("block", [], ["casino", "poker"]),
        "http://cheappills.org/": ("block", [], ["cheap", "pills"]),
        "http://casino.org/casino/casino": ("allow", [], ["casino"]),
        "http://a.org/free-download": ("allow", [], ["download", "free"]),
        "http://essex.org/specialist/alphabet/sextant/pokeré": ("allow", [], []),
    }
    results = apply_to_texts(spark, cases, classify_url("text"))
    assert [
        (row.verdict, row.hits.strict_terms, row.hits.soft_terms) for row in results
    ] == list(cases.values())


def test_supports_small_or_empty_custom_vocabulary(spark):
    custom_vocabulary = UrlVocabulary(
        frozenset(), {"red": 0.5, "dog": 0.25}, min_soft_weight=0.75
    )
    assert apply_to_texts(spark, ["red/reddog"], custom_vocabulary.hits("text")) == [
        ([], ["dog", "red"], 3, 0.75, True)
    ]
    assert apply_to_texts(
        spark, ["warez"], UrlVocabulary(frozenset(), {}).hits("text")["rejected"]
    ) == [False]
