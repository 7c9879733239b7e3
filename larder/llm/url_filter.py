"""Keyword-based URL filtering, with explicit host and path rules taking precedence."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# A single match is enough to flag an adult, gambling, pharma spam or piracy site.
STRICT_TERMS = frozenset("""
    porn porno pornography xxx hentai camgirl camgirls sexcam sexcams livesex milf bdsm gangbang nsfw
    onlinecasino freespins sportsbook viagra cialis levitra warez keygen serialz carding fullz
    """.split())
# Ambiguous terms that also appear in benign URLs. A higher weight is a stronger signal to block.
SOFT_TERMS = {
    term: weight
    for weight, terms in {
        0.7: "sex sexy nude nudes naked erotic escort escorts fetish casino casinos jackpot roulette payday nulled",
        0.5: """adult hookup dating singles webcam cams poker slots bet bets betting lottery blackjack pills pharmacy
                steroids torrent torrents crack cracked pirate replica ads adserver popunder track tracker affiliate
                spam clickbait giveaway forex airdrop""",
        0.3: "free hot cheap bonus win winner prize cash loan loans click promo discount buy download girls crypto",
    }.items()
    for term in terms.split()
}

_HITS_TYPE = pa.struct(
    {
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "n_hits": pa.int32(),
        "soft_weight": pa.float64(),
        "rejected": pa.bool_(),
    }
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlVocabulary:
    """Lowercase blocklist terms and their rejection thresholds.

    A URL is rejected if it matches any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: frozenset[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 0.8

    def hits(self, url: Column | str) -> Column:
        """Return a struct describing the terms matched in ``url``.

        Its fields are ``strict_terms``, ``soft_terms`` (both distinct), ``n_hits``, ``soft_weight`` and ``rejected``.

        One Aho-Corasick pass over the percent-decoded, lowercased URL finds all terms. A term matches only if the
        enclosing run of letters consists entirely of terms: "sex" matches in "sex-1" and "freesex", not in "essex".
        """

        @F.arrow_udf(from_arrow_type(_HITS_TYPE))
        def url_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = ahocorasick.Automaton()
            for term in {*self.strict, *self.soft}:
                automaton.add_word(term, term)
            automaton.make_automaton()
            for urls in batches:
                matches = (
                    _match_whole_terms(automaton, unquote(url or "").lower())
                    for url in urls.to_pylist()
                )
                yield pa.array(map(self._weigh, matches), _HITS_TYPE, size=len(urls))

        return url_terms(url)

    def _weigh(self, terms: list[str]) -> tuple:
        strict = sorted(self.strict.intersection(terms))
        soft = sorted(set(terms) - self.strict)
        weight = round(sum(self.soft[term] for term in soft), 9)
        meets_soft_threshold = (
            len(soft) >= self.min_soft_terms and weight >= self.min_soft_weight
        )
        return strict, soft, len(terms), weight, bool(strict) or meets_soft_threshold


def classify_url(
    url: Column | str,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary | None = None,
) -> Column:
    """Return a struct of ``host``, ``path``, the matching ``rule``, the ``verdict`` and the vocabulary's ``hits``.

    The host follows the first ``://`` and is lowercased (ASCII only); the path excludes the query and fragment.
    ``rules`` should be a short list of overrides. The longest matching rule applies, with ties broken by list
    order. If none matches, the verdict is "block" if the vocabulary rejects the URL and "allow" otherwise. A URL
    that is null, empty or missing ``://`` has an empty host and path, and is classified by its terms alone. The
    result depends only on the URL, so duplicate rows get identical results.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be allow or block.")
    url_col, regex = F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url_col, regex, 1), _UPPER, _LOWER)
    path = F.regexp_extract(url_col, regex, 2)

    def match_rule(rule: UrlRule) -> Column:
        match = F.concat(F.lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return F.when(
            match,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule = F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )
    hits = (vocabulary or UrlVocabulary()).hits(url)
    verdict = F.coalesce(
        rule["verdict"], F.when(hits["rejected"], "block").otherwise("allow")
    )
    fields = {
        "host": host,
        "path": path,
        "rule": rule["name"],
        "verdict": verdict,
        "hits": hits,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _match_whole_terms(automaton: ahocorasick.Automaton, text: str) -> list[str]:
    """Return the terms bounded by non-letters on both sides, either directly or through adjacent terms."""
    hits = (
        [(last + 1 - len(term), last + 1, term) for last, term in automaton.iter(text)]
        if len(automaton)
        else []
    )
    valid_ends = set()
    valid_starts = set()
    left_bounded_hits = []
    matched_terms = []
    for start, end, term in hits:
        if start in valid_ends or not text[start - 1 : start].isalpha():
            valid_ends.add(end)
            left_bounded_hits.append((start, end, term))
    for start, end, term in reversed(left_bounded_hits):
        if end in valid_starts or not text[end : end + 1].isalpha():
            valid_starts.add(start)
            matched_terms.append(term)
    return matched_terms
