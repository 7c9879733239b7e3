"""Test secret detection across nested encodings. All credentials in this module are synthetic."""

import base64
import bz2
import gzip
import lzma
import zlib
from itertools import product
from urllib.parse import quote

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm import decoding
from larder.llm.secret_scan import redact, scan_secrets
from tests.llm.corpus import apply_to_texts, generate_text

SECRET = "password=hunter2hunter2"
ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "base64+gzip": lambda text: base64.b64encode(
        gzip.compress(text.encode(), mtime=0)
    ).decode(),
    "base64+zlib": lambda text: base64.urlsafe_b64encode(
        zlib.compress(text.encode())
    ).decode(),
    "base64+bzip2": lambda text: base64.b64encode(bz2.compress(text.encode())).decode(),
    "base64+xz": lambda text: base64.encodebytes(lzma.compress(text.encode(), preset=0))
    .decode()
    .strip(),
    "base64+zstd": lambda text: base64.b64encode(
        pa.compress(text.encode(), "zstd")
    ).decode(),
    "base64+lz4": lambda text: base64.b64encode(
        pa.compress(text.encode(), "lz4")
    ).decode(),
}


def scan_texts(spark, texts: list) -> list[list[tuple]]:
    """Return a list of (kind, matched substring, decodings) findings for each text."""
    scans = zip(texts, apply_to_texts(spark, texts, scan_secrets("text")))
    return [
        [(f.kind, text[f.start : f.end], f.decodings) for f in scan.findings]
        for text, scan in scans
    ]


def test_detects_every_secret_kind_and_ignores_benign_text(spark):
    examples = {
        "assign": ("API_KEY : '{}'", "abc/12"),
        "access": ("{}", "AKIA" + "Q" * 16),
        "hex": ("{}", "0f" * 12),
        "private_key": ("{}", "-----BEGIN RSA PRIVATE KEY-----"),
        "jwt": ("{}", ".".join(["eyJ" + "x" * 9, "eyJ" + "y" * 9, "z" * 16])),
        "service_token": ("{}", "ghp_" + "x" * 20),
        "bearer": ("Bearer {}", "x" * 20),
        "url_password": ("db://ann:{}@host", "sesame!"),
    }
    texts = [
        f"𠮷é {template.format(value)} end" for template, value in examples.values()
    ]
    benign = [
        None,
        "",
        "token=short",
        "AKIA" + "Q" * 15,
        "0f" * 11,
        "100% of %zz \\u12",
        "A" * 999,
        generate_text(1, 99),
    ]
    expected = [[(kind, value, [])] for kind, (_, value) in examples.items()]
    assert scan_texts(spark, texts + benign) == expected + [[]] * len(benign)


def test_decodes_up_to_three_nested_encodings_and_maps_spans_to_source(spark):
    chains = [names for depth in (1, 2, 3) for names in product(ENCODERS, repeat=depth)]
    payloads = []
    for names in chains:
        payload = SECRET
        for name in reversed(names):
            payload = ENCODERS[name](payload)
        payloads.append(payload)
    for names, payload, findings in zip(
        chains, payloads, scan_texts(spark, [f"𠮷 before {p} after" for p in payloads])
    ):
        ((matched, decodings),) = [
            finding[1:] for finding in findings if finding[0] == "assign"
        ]
        assert (
            decodings == list(names)
            and matched in payload
            and len(matched) > len(payload) / 2
        )


def test_spans_cover_exactly_the_encoded_value(spark):
    base64_text = ENCODERS["base64"]("my token=abcdefghi and more")
    texts = [
        f"é?q={quote('token=ab/cd+ef')}&x=1",
        "sec\u200bret&#61;abc\\x64ef.",
        base64_text,
    ]
    assert scan_texts(spark, texts) == [
        [("assign", "ab/cd%2Bef", ["url"])],
        [("assign", "abc\\x64ef.", ["unicode"])],
        [("assign", ENCODERS["base64"]("abcdefghi"), ["base64"])],
    ]


def test_decodes_base64_after_prefix_of_any_length(spark):
    prefixes = [
        f"https://example.com/{'r' * length}{separator}"
        for length in range(1, 5)
        for separator in "/_-"
    ]
    payloads = {
        name: ENCODERS[name](SECRET)
        for name in ("base64+gzip", "base64+zlib", "base64+bzip2", "base64+zstd")
    }
    cases = [
        (ENCODERS["base64"](SECRET), ENCODERS["base64"]("hunter2hunter2"), "base64")
    ]
    cases += [(payload, payload, name) for name, payload in payloads.items()]
    actual = scan_texts(
        spark,
        [prefix + payload for prefix, (payload, _, _) in product(prefixes, cases)],
    )
    assert [
        [(matched.rstrip("="), names) for _, matched, names in findings]
        for findings in actual
    ] == [
        [(matched.rstrip("="), [name])]
        for _, (_, matched, name) in product(prefixes, cases)
    ]


def test_decodes_utf16_in_either_byte_order_with_or_without_bom(spark):
    variants = product(["", "\ufeff"], ["utf-16-le", "utf-16-be"])
    payloads = [
        base64.b64encode(f"{bom}{SECRET}".encode(encoding)).decode()
        for bom, encoding in variants
    ]
    assert scan_texts(spark, payloads) == [
        [("assign", payload, ["base64+utf16"])] for payload in payloads
    ]


def test_decompresses_concatenated_members_until_first_corrupt_member(spark):
    def build_payload(compress) -> str:
        # The last member is corrupted on purpose.
        members = [
            compress(b"start\n"),
            compress(b""),
            compress(SECRET.encode()),
            compress(b"")[:6] + b"\xff" * 40,
        ]
        return base64.b64encode(b"".join(members)).decode()

    payloads = {
        name: build_payload(codec.compress)
        for name, codec in {"gzip": gzip, "bzip2": bz2, "xz": lzma}.items()
    }
    assert scan_texts(spark, [*payloads.values()]) == [
        [("assign", p, [f"base64+{name}"])] for name, p in payloads.items()
    ]


def test_reports_both_occurrences_of_repeated_payload_in_long_text(spark):
    payload = ENCODERS["base64+gzip"](SECRET)
    assert scan_texts(spark, [f"{payload} {generate_text(2, 200_000)} {payload}"]) == [
        [("assign", payload, ["base64+gzip"])] * 2
    ]


def test_decode_layers_stops_on_cycle(monkeypatch):
    def reverse_layer(layer, _):
        yield decoding.Layer(
            layer.text[::-1], "mirror", layer, lambda start, end: (start, end)
        )

    monkeypatch.setattr(decoding, "_url_layers", reverse_layer)
    layers, complete = decoding.decode_layers("abc", budget=1000)
    assert [layer.text for layer in layers] == ["abc", "cba"] and complete


@pytest.mark.parametrize("name", ["base64+gzip", "base64+zstd", "base64+lz4"])
def test_decompression_bomb_marks_scan_incomplete_without_hiding_other_secrets(
    spark, name
):
    text = f"{ENCODERS[name](' ' * 1_000_000)} {ENCODERS['base64'](SECRET)}"
    (scan,) = apply_to_texts(
        spark, [text], scan_secrets("text", max_decoded_chars=10_000)
    )
    assert not scan.complete and [finding.kind for finding in scan.findings] == [
        "assign"
    ]


def test_redact_merges_overlapping_findings(spark):
    texts = [f"𠮷 token={'ab' * 12}xy and {SECRET}!", "nothing", "", None]
    redacted = apply_to_texts(
        spark, texts, redact(F.col("text"), scan_secrets("text")["findings"])
    )
    assert redacted == ["𠮷 token=[secret] and password=[secret]!", "nothing", "", None]
