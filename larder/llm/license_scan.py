"""License detection using ordered signature rules.

Text is normalized to lowercase words separated by single spaces, so line breaks, comment markers and punctuation
are ignored. A rule is evaluated only if its keyword appears in the text. Overlapping detections are resolved by
priority and length: "GNU Lesser General Public License" is not also reported as the GPL.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    value if value > 127 or bytes([value]).isalnum() else ord(" ")
    for value in range(256)
).lower()


class LicenseRule(NamedTuple):
    """A detection rule: ``pattern`` matches whole words of normalized text, and every match contains ``keyword``.

    ``priority``, from 0 to 100, is the confidence that a match indicates the license ``label``.
    """

    label: str
    priority: int
    keyword: str
    pattern: str


class _Match(NamedTuple):
    rule: int
    label: str
    priority: int
    first_word: int
    end_word: int


_DETECTION_TYPE = pa.struct(
    {
        "rule": pa.int32(),
        "label": pa.string(),
        "priority": pa.int32(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


def load_default_rules() -> list[LicenseRule]:
    """Load the rules from ``license_rules.txt`` in file order."""
    lines = (
        resources.files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    entries = (
        line.split(maxsplit=3) for line in lines if line and not line.startswith("#")
    )
    return [
        LicenseRule(label, int(priority), keyword, pattern)
        for label, priority, keyword, pattern in entries
    ]


def scan_licenses(
    text: Column | str, rules: Sequence[LicenseRule] | None = None
) -> Column:
    """Scan the full text for licenses, returning a struct of ``n_words`` and ``detections`` ordered by position.

    A word is a run of ASCII alphanumeric or non-ASCII characters. Each detection has its ``rule`` index, the rule's
    ``label`` and ``priority``, half-open spans in words (``first_word``, ``end_word``) and code points (``start``,
    ``end``), and a ``suppressed`` flag. A detection is suppressed if it is contained in one of equal or higher
    priority, or overlaps an unsuppressed one of higher priority. Ties go to the earlier rule.

    Null or empty text has no words and no detections. The result depends only on the text, so duplicate rows get
    identical results and other columns are ignored.
    """
    rules = load_default_rules() if rules is None else list(rules)

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules)
        for texts in batches:
            yield pa.array(
                [
                    scanner.scan(text.as_py() or b"")
                    for text in texts.cast(pa.large_binary())
                ],
                _SCAN_RESULT_TYPE,
            )

    return licenses(text)


def drop_suppressed(detections: Column) -> Column:
    """Filter out suppressed detections."""
    return F.filter(detections, lambda detection: ~detection["suppressed"])


def license_confidence(detections: Column) -> Column:
    """Return the confidence (0 to 1) that the text states a license: the highest priority divided by 100."""
    return F.coalesce(F.array_max(detections["priority"]), F.lit(0)) / 100


class _Scanner:
    def __init__(self, rules: Sequence[LicenseRule]):
        self._gated = defaultdict(list)
        for index, rule in enumerate(rules):
            self._gated[rule.keyword.encode()].append(
                (index, rule, re.compile(f" (?:{rule.pattern})(?= )".encode()))
            )
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        keywords = self._keywords.intersection(words)
        matches = (
            list(self._matches(b" ".join([b"", *words, b""]), keywords))
            if keywords
            else []
        )
        if not matches:
            return len(words), []
        spans = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
        accepted = _resolve(matches)
        return len(words), [
            (
                *match,
                spans[match.first_word][0],
                spans[match.end_word - 1][1],
                match not in accepted,
            )
            for match in sorted(
                matches, key=lambda match: (match.first_word, match.rule)
            )
        ]

    def _matches(
        self, normalized_text: bytes, keywords: Iterable[bytes]
    ) -> Iterator[_Match]:
        for index, rule, pattern in (
            entry for keyword in keywords for entry in self._gated[keyword]
        ):
            byte_offset = word_offset = 0
            for match in pattern.finditer(normalized_text):
                word_offset += normalized_text.count(b" ", byte_offset, match.start())
                byte_offset = match.start()
                yield _Match(
                    index,
                    rule.label,
                    rule.priority,
                    word_offset,
                    word_offset + match[0].count(b" "),
                )


def _resolve(matches: Iterable[_Match]) -> set[_Match]:
    """Return the unsuppressed matches, resolving overlaps by priority, then length, then rule order."""
    accepted = set()
    matches_by_word = defaultdict(list)
    for match in sorted(
        matches,
        key=lambda match: (
            -match.priority,
            match.first_word - match.end_word,
            match.rule,
        ),
    ):
        span = range(match.first_word, match.end_word)
        if not any(
            other.priority > match.priority
            or (other.first_word <= span.start and span.stop <= other.end_word)
            for word_offset in span
            for other in matches_by_word[word_offset]
        ):
            accepted.add(match)
            for word_offset in span:
                matches_by_word[word_offset].append(match)
    return accepted
