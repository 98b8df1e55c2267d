"""Detect secrets in text.

Matches of three regex patterns are reported directly. Anything else that looks like encoded data is a
candidate: it is decoded, and reported only if it has the structure of a private key or a signed token.
A key may be wrapped across lines and, inside a PEM block, may also be quoted or commented out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quayflow.llm.arrays import to_list_array, sizes_to_offsets
from quayflow.llm.frames import map_texts
from quayflow.llm.key_formats import (
    decode_base64,
    decode_hex,
    is_signed_jwt,
    detect_private_key_format,
)

# Patterns by kind: a value assigned to a credential-like name, a cloud access key id, and a long hex string.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6

_JWT_CANDIDATE = r"[\w-]{15,}(?:\.[\w-]+){2,}"
_PEM_BLOCK = r"-----BEGIN [A-Z0-9 ]+-----((?:-?[^-])+)-----END [A-Z0-9 ]+-----"
_BASE64_RUN = r"[\w+/-]{48,}={0,2}"
_HEX_RUN = r"[0-9A-Fa-f]{60,}"
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"

# Text to strip from a PEM body: header fields, comment markers, escaped line breaks, string literal
# concatenation, and any other non-base64 character.
_PEM_NON_PAYLOAD = (
    r"""(?am)^[\w-]+:.*$|^[ \t]*//[ \t]|\\[rn]|["']\s*\+\s*["']|[^\w+/=-]"""
)

# Maximum extra layers of encoding to decode, since configuration stores often re-encode whole key files.
_MAX_ENCODING_DEPTH = 2

Span = tuple[str, int, int]


def find_secret_spans(text: Column | str, *, with_names: bool = False) -> Column:
    """Return an array with the `kind`, `start` and exclusive `end` (in code points) of each secret in a text.

    Spans are ordered by start, then by kind, with `PATTERNS` kinds first. An assignment's span covers
    its value or, if `with_names` is set, the full match including the name. Spans of different kinds may
    overlap. Null text yields no spans.
    """
    scan = partial(_scan_chunk, with_names=with_names)
    return map_texts(text, scan, "array<struct<kind: string, start: int, end: int>>")


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each span from `find_secret_spans` with `mask`, merging overlapping spans."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        masked = F.when(
            span["start"] >= acc["end"], F.concat(acc["text"], gap, F.lit(mask))
        )
        return F.struct(
            masked.otherwise(acc["text"]).alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        spans,
        initial,
        mask_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def _scan_chunk(texts: pa.Array, with_names: bool) -> pa.ListArray:
    # Prefilter with one combined regex so that texts with no match skip the slower scans.
    prefilter_pattern = "|".join(
        (*PATTERNS.values(), _JWT_CANDIDATE, "-----BEGIN ", _BASE64_RUN)
    )
    is_candidate = pc.match_substring_regex(texts, prefilter_pattern).fill_null(False)
    counts, spans = np.zeros(len(texts), int), []
    for index in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)):
        text = texts[index].as_py()
        text_spans = sorted(
            [*_find_pattern_matches(text, with_names), *_find_validated_secrets(text)],
            key=lambda span: span[1],
        )
        counts[index] = len(text_spans)
        spans += text_spans
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    return to_list_array(pa.array(spans, span_type), sizes_to_offsets(counts))


def _find_pattern_matches(text: str, with_names: bool) -> Iterator[Span]:
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if kind != "assign":
                yield kind, *match.span()
            elif len(match[1]) >= MIN_ASSIGNED_LENGTH:
                yield kind, *match.span(0 if with_names else 1)


def _find_validated_secrets(text: str, depth: int = 0) -> Iterator[Span]:
    yield from _find_signed_jwts(text)
    start = 0
    for block in re.finditer(_PEM_BLOCK, text):
        if kind := detect_private_key_format(
            decode_base64(re.sub(_PEM_NON_PAYLOAD, "", block[1]))
        ):
            yield from _find_encoded_keys(text, start, block.start(), depth)
            yield kind, *block.span()
            start = block.end()
    yield from _find_encoded_keys(text, start, len(text), depth)


def _find_signed_jwts(text: str) -> Iterator[Span]:
    for candidate in re.finditer(rf"(?<![\w-]){_JWT_CANDIDATE}", text, re.ASCII):
        parts = list(re.compile(r"[^.]+").finditer(text, *candidate.span()))
        for header, payload, signature in zip(
            parts, parts[1:], parts[2:], strict=False
        ):
            if is_signed_jwt(header[0], payload[0], signature[0]):
                yield "signed_token", header.start(), signature.end()


def _find_encoded_keys(text: str, start: int, end: int, depth: int) -> Iterator[Span]:
    """Find base64 or hex keys, trying long runs on consecutive lines as one wrapped key, then line by line.

    A short trailing line is included in the span only if the key extends into it.
    """
    for run_pattern, decode in ((_BASE64_RUN, decode_base64), (_HEX_RUN, decode_hex)):
        block_regex = re.compile(
            rf"{run_pattern}((?:{_LINE_BREAK}{run_pattern})*+)(?=({_LINE_BREAK}[\w+/=-]+|))",
            re.ASCII,
        )
        for block in block_regex.finditer(text, start, end):
            secrets_by_tail = {
                tail: _find_last_secret(block[0] + tail, decode, depth)
                for tail in sorted({"", block[2]})
            }
            tail = max(secrets_by_tail, key=secrets_by_tail.get)
            if kind := secrets_by_tail[tail][1]:
                yield kind, block.start(), block.end() + len(tail)
            elif block[1]:
                for line in re.compile(run_pattern, re.ASCII).finditer(
                    text, *block.span()
                ):
                    if kind := _find_last_secret(line[0], decode, depth)[1]:
                        yield kind, *line.span()


def _find_last_secret(
    encoded: str, decode: Callable[[str], bytes], depth: int
) -> tuple[int, str]:
    """Return the end offset and kind of the last secret in the decoded bytes, or `(0, "")` if there is none."""
    data = decode(re.sub(_LINE_BREAK, "", encoded))
    if kind := detect_private_key_format(data):
        return len(data), kind
    nested_spans = (
        _find_validated_secrets(data.decode(), depth + 1)
        if data and data.isascii() and depth < _MAX_ENCODING_DEPTH
        else ()
    )
    return max(((end, kind) for kind, _, end in nested_spans), default=(0, ""))
