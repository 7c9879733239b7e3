"""Decode nested encodings in text while tracking the source offsets of each decoded character."""

import base64
import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa

Span = tuple[int, int]

# One percent-encoded character, of up to four bytes.
URL_ESCAPE = r"%[0-7][0-9A-Fa-f]|%[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){1,3}"
# Backslash escapes, character references, full-width forms and invisible characters.
UNICODE_ESCAPE = (
    r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|[\"'/\\])"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|quot|apos|amp|equals|colon);"
    "|[\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff]"
)
# Standard or URL-safe base64, on one line or line-wrapped as in MIME and PEM.
BASE64_RUN = (
    r"(?:[A-Za-z0-9+/]{60,}\r?\n)+[A-Za-z0-9+/]+={0,2}|[A-Za-z0-9+/_-]{16,}={0,2}"
)
_DECOMPRESSORS = {
    "gzip": ((b"\x1f\x8b",), lambda: zlib.decompressobj(zlib.MAX_WBITS | 16)),
    "zlib": ((b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), zlib.decompressobj),
    "bzip2": ((b"BZh",), bz2.BZ2Decompressor),
    "xz": ((b"\xfd7zXZ\x00",), lambda: lzma.LZMADecompressor(memlimit=128 << 20)),
}
_FRAME_MAGIC_NUMBERS = {"zstd": b"\x28\xb5\x2f\xfd", "lz4": b"\x04\x22\x4d\x18"}
# Base64 characters that are also separators in paths and names.
_SEPARATOR = re.compile("[/_-]")
# Base64 prefixes of the gzip, zlib, bzip2, xz, zstd and lz4 magic numbers.
_COMPRESSED_PART = re.compile(r"(?<![^/_-])(?:H4sI|e[AFJN]|Qlpo|[/_]Td6|KLUv|BCJN)")
_READ_CHUNK_BYTES = 4096
# A byte order mark, or ASCII characters encoded as two bytes each, as in an encoded PowerShell command.
_UTF16_START = re.compile(
    rb"(?P<le>\xff\xfe|(?:[\t-~]\x00){6})|(?P<be>\xfe\xff|(?:\x00[\t-~]){6})"
)
_NON_PRINTABLE = re.compile("[\x00-\x08\x0e-\x1f\udc80-\udcff]")


class Layer(NamedTuple):
    """A text, the decoding that produced it from its ``parent``, and a mapping from its spans to the parent's."""

    text: str
    decoding: str = ""
    parent: "Layer | None" = None
    span_in_parent: Callable[[int, int], Span] | None = None

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Return the corresponding span in the original text and the decodings applied, outermost first."""
        layer, decodings = self, []
        while layer.parent:
            start, end = layer.span_in_parent(start, end)
            decodings.append(layer.decoding)
            layer = layer.parent
        return (start, end), decodings[::-1]


def decode_layers(text: str, budget: int) -> tuple[list[Layer], bool]:
    """Return the original and all decoded layers, outermost first, and whether decoding reached a fixpoint.

    Layers are deduplicated by text and source span, which breaks cycles and merges decodings that can be applied in
    either order. ``budget`` limits the total number of characters across decoded layers; anything that would exceed
    it is left undecoded. Only a decompression bomb approaches this limit.
    """
    layers = []
    queue = deque([Layer(text)])
    seen = {(text, (0, len(text)))}
    is_complete = True
    while queue:
        layers.append(layer := queue.popleft())
        for decode in (_url_layers, _unicode_layers, _base64_layers):
            for child in decode(layer, budget):
                if len(child.text) > budget:
                    is_complete = False
                elif (
                    child.text
                    and (key := (child.text, child.trace(0, len(child.text))[0]))
                    not in seen
                ):
                    seen.add(key)
                    queue.append(child)
                    budget -= len(child.text)
    return layers, is_complete


def _url_layers(layer: Layer, _: int) -> Iterator[Layer]:
    return _unescaped_lines(layer, "url", URL_ESCAPE, unquote)


def _unicode_layers(layer: Layer, _: int) -> Iterator[Layer]:
    return _unescaped_lines(layer, "unicode", UNICODE_ESCAPE, _decode_unicode_escape)


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "\\":
        return chr(int(escape[2:], 16)) if escape[2:] else escape[1]
    if escape[0] == "&":
        return html.unescape(escape)
    return (
        ""
        if unicodedata.category(escape) == "Cf"
        else unicodedata.normalize("NFKC", escape)
    )


def _unescaped_lines(
    layer: Layer, name: str, pattern: str, decode: Callable[[str], str]
) -> Iterator[Layer]:
    """Yield a layer for each line containing escapes, decoded in place to keep keys and values together."""
    regex, end = re.compile(pattern), 0
    while first_match := regex.search(layer.text, end):
        start = layer.text.rfind("\n", 0, first_match.start()) + 1
        end = layer.text.find("\n", first_match.end()) % (len(layer.text) + 1)
        segments = []
        for escape in regex.finditer(layer.text, first_match.start(), end):
            segments.append(
                (layer.text[start : escape.start()], start, escape.start(), True)
            )
            segments.append((decode(escape[0]), *escape.span(), False))
            start = escape.end()
        yield _build_layer(
            layer, name, [*segments, (layer.text[start:end], start, end, True)]
        )


def _build_layer(
    parent: Layer, name: str, segments: list[tuple[str, int, int, bool]]
) -> Layer:
    """Build a layer from ``(text, start, end, is_verbatim)`` segments whose offsets refer to the parent."""
    offsets = [0]
    for segment in segments:
        offsets.append(offsets[-1] + len(segment[0]))

    def get_parent_span(position: int) -> Span:
        index = bisect_right(offsets, position) - 1
        _, start, end, is_verbatim = segments[index]
        relative_offset = position - offsets[index]
        return (
            (start + relative_offset, start + relative_offset + 1)
            if is_verbatim
            else (start, end)
        )

    text = "".join(segment[0] for segment in segments)
    return Layer(
        text,
        name,
        parent,
        lambda start, end: (get_parent_span(start)[0], get_parent_span(end - 1)[1]),
    )


def _base64_layers(layer: Layer, budget: int) -> Iterator[Layer]:
    for match in re.finditer(BASE64_RUN, layer.text):
        yield from (children := list(_decode_base64_run(layer, match, budget)))
        # Lines that look wrapped may be separate values. If the first is compressed, it was already decoded above.
        line_spans = [
            line.span()
            for line in re.compile(r"\S+").finditer(layer.text, *match.span())
        ]
        skip_first_line = len(line_spans) == 1 or any(
            child.decoding != "base64" for child in children
        )
        yield from filter(
            None,
            (
                _decode_base64_span(layer, span, budget)
                for span in line_spans[skip_first_line:]
            ),
        )


def _decode_base64_run(layer: Layer, match: re.Match, budget: int) -> Iterator[Layer]:
    """Decode a base64 match that may include a path or name prefix, as in ``example.com/reset/<value>``.

    A compressed value must be decoded from its exact start, so try the first candidate for each format. In the text
    before it, one start offset per alignment (modulo 4) covers all uncompressed values.
    """
    (start, end), by_format, by_alignment = match.span(), {}, {0: match.start()}
    for header in _COMPRESSED_PART.finditer(match[0]):
        by_format.setdefault(header[0], start + header.start())
    for offset in by_format.values():
        if (
            child := _decode_base64_span(layer, (offset, end), budget)
        ) and child.decoding != "base64":
            yield child
            end = offset
            break
    for separator in _SEPARATOR.finditer(layer.text[start:end].partition("\n")[0]):
        by_alignment.setdefault(separator.end() % 4, start + separator.end())
    yield from filter(
        None,
        (
            _decode_base64_span(layer, (offset, end), budget)
            for offset in by_alignment.values()
        ),
    )


def _decode_base64_span(parent: Layer, span: Span, budget: int) -> Layer | None:
    raw_text = parent.text[slice(*span)]
    encoded = "".join(raw_text.split()).rstrip("=")
    try:
        payload = base64.urlsafe_b64decode(
            encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
        )
    except binascii.Error:
        return None
    decodings, payload = _decompress(payload, budget)
    if len(payload) <= budget and (utf16_match := _UTF16_START.match(payload)):
        payload = (
            payload.decode(f"utf-16-{utf16_match.lastgroup}", "replace")
            .removeprefix("\ufeff")
            .encode()
        )
        decodings.append("utf16")
    if decodings:
        text = payload.decode(
            "utf-8" if len(payload) <= budget else "ascii", "surrogateescape"
        )
        return Layer(text, "+".join(["base64", *decodings]), parent, lambda *_: span)
    text = payload.decode("utf-8", "surrogateescape")
    if max(map(len, _NON_PRINTABLE.split(text))) < 12:
        return None
    is_wrapped = encoded != raw_text.rstrip("=")
    get_byte_offsets = cache(lambda: _utf8_offsets(text))

    def get_parent_span(start: int, end: int) -> Span:
        if is_wrapped:
            return span
        if len(text) != len(payload):
            start, end = get_byte_offsets()[[start, end]].tolist()
        return span[0] + start * 4 // 3, min(span[1], span[0] - (-end * 4 // 3))

    return Layer(text, "base64", parent, get_parent_span)


def _utf8_offsets(text: str) -> np.ndarray:
    """Return each character's offset in the source bytes, followed by the end offset of the last character."""
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    is_surrogate_escape = (0xDC80 <= code_points) & (code_points <= 0xDCFF)
    widths = np.where(
        is_surrogate_escape,
        1,
        np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right"),
    )
    return np.append(0, np.cumsum(widths))


def _decompress(payload: bytes, budget: int) -> tuple[list[str], bytes]:
    """Decompress repeatedly until the payload is uncompressed, a cycle is detected, or its size exceeds ``budget``."""
    codecs, seen = [], set()
    while hash(payload) not in seen and len(payload) <= budget:
        seen.add(hash(payload))
        codec, content = _decompress_once(payload, budget + 1)
        if content:
            codecs.append(codec)
            payload = content
    return codecs, payload


def _decompress_once(payload: bytes, limit: int) -> tuple[str, bytes]:
    """Return the codec detected by magic number and up to ``limit`` decompressed bytes; both empty if none matches."""
    for codec, (magic_numbers, decompressor) in _DECOMPRESSORS.items():
        if payload.startswith(magic_numbers):
            return codec, _decompress_members(
                payload, magic_numbers, decompressor, limit
            )
    for codec, magic_number in _FRAME_MAGIC_NUMBERS.items():
        if payload.startswith(magic_number):
            return codec, _decompress_frames(payload, codec, limit)
    return "", b""


def _decompress_frames(payload: bytes, codec: str, limit: int) -> bytes:
    content = bytearray()
    with suppress(OSError), pa.CompressedInputStream(
        pa.BufferReader(payload), codec
    ) as stream:
        while len(content) < limit and (
            chunk := stream.read(min(_READ_CHUNK_BYTES, limit - len(content)))
        ):
            content += chunk
    return bytes(content)


def _decompress_members(
    payload: bytes, magic_numbers: tuple[bytes, ...], decompressor: Callable, limit: int
) -> bytes:
    """Decompress concatenated streams (e.g. an appended log), stopping at ``limit`` bytes or a corrupt stream."""
    content, offset = bytearray(), 0
    with suppress(zlib.error, lzma.LZMAError, OSError):
        while payload.startswith(magic_numbers, offset) and len(content) < limit:
            member = decompressor()
            while (
                not member.eof
                and len(content) < limit
                and (chunk := payload[offset : offset + _READ_CHUNK_BYTES])
            ):
                content += member.decompress(chunk, limit - len(content))
                offset += len(chunk) - len(member.unused_data)
    return bytes(content)
