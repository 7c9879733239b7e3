"""Detect credentials in text, including inside arbitrarily nested URL, Unicode, base64 and compressed encodings."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from larder.llm.decoding import BASE64_RUN, UNICODE_ESCAPE, URL_ESCAPE, decode_layers


class Detector(NamedTuple):
    """A regex rule that detects one kind of secret.

    The secret is the last capture group, or the whole match if the pattern has no groups. Secrets shorter than
    ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    min_length: int = 0


# Patterns must only use syntax supported by both Python's re and Arrow's RE2.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"),
    Detector(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,1000}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"
    ),
    Detector(
        "service_token",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Detector("bearer", r"\bBearer ([A-Za-z0-9+/_.=-]{20,})"),
    Detector("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", 6),
)

_POSITION_FIELDS = dict.fromkeys(("start", "end", "match_start"), pa.int64())
_FINDING_TYPE = pa.struct(
    {"kind": pa.string(), **_POSITION_FIELDS, "decodings": pa.list_(pa.string())}
)
_SCAN_RESULT_TYPE = pa.struct(
    {"findings": pa.list_(_FINDING_TYPE), "complete": pa.bool_()}
)
_PREFILTER_PATTERN = "|".join(
    [
        *(detector.pattern for detector in DETECTORS),
        URL_ESCAPE,
        UNICODE_ESCAPE,
        BASE64_RUN,
    ]
)


def scan_secrets(text: Column | str, max_decoded_chars: int = 32 << 20) -> Column:
    """Scan the full text for secrets and return a struct of ``findings`` and a ``complete`` flag.

    Each finding has a ``kind`` from ``DETECTORS``, ``start`` and exclusive ``end`` code point offsets into the
    original text, and the ``decodings`` applied to reveal it (empty for plaintext). For compressed, wrapped or
    UTF-16 base64, the span covers the whole base64 run. ``match_start`` also includes the secret's prefix, such as
    the key of an assignment. Findings are deduplicated and sorted by start, kind and end.
    A scan is incomplete only if the decoded layers exceed ``max_decoded_chars``, e.g. for a decompression bomb.

    Null or empty text has no findings. The result depends only on the text column, so duplicate rows get
    identical results.
    """

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def secrets(texts: pa.Array) -> pa.Array:
        hits = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        results = [
            _scan(text.as_py(), max_decoded_chars) if hit else ([], True)
            for text, hit in zip(texts, hits)
        ]
        return pa.array(results, _SCAN_RESULT_TYPE)

    return secrets(text)


def redact(
    text: Column | str, findings: Column, placeholder: str = "[secret]"
) -> Column:
    """Replace the spans in ``findings`` with ``placeholder``, merging overlapping spans. Null text stays null."""

    def redact_finding(acc: Column, finding: Column) -> Column:
        prefix = F.substr(text, acc["done"] + 1, finding["start"] - acc["done"])
        segment = F.when(
            finding["start"] >= acc["done"], F.concat(prefix, F.lit(placeholder))
        ).otherwise("")
        return make_accumulator(
            F.concat(acc["text"], segment), F.greatest(acc["done"], finding["end"])
        )

    def make_accumulator(redacted_text: Column, offset: Column) -> Column:
        return F.struct(redacted_text.alias("text"), offset.cast("long").alias("done"))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["done"] + 1))

    return F.aggregate(
        findings,
        make_accumulator(F.lit(""), F.lit(0)),
        redact_finding,
        append_remainder,
    )


def _scan(text: str, max_decoded_chars: int) -> tuple[list[tuple], bool]:
    layers, complete = decode_layers(text, max_decoded_chars)
    findings = {}
    for layer in layers:
        for index, match in _matches(layer.text):
            (start, end), decodings = layer.trace(*match.span(match.re.groups))
            (match_start, _), _ = layer.trace(*match.span())
            findings.setdefault(
                (start, index, end),
                (DETECTORS[index].kind, start, end, match_start, decodings),
            )
    return [findings[key] for key in sorted(findings)], complete


def _matches(text: str) -> Iterator[tuple[int, re.Match]]:
    for index, detector in enumerate(DETECTORS):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            if len(match[match.re.groups]) >= detector.min_length:
                yield index, match
