"""Tests for secret scanning. All keys, tokens and passwords here are synthetic and grant no access."""

from __future__ import annotations

import base64
import json
import random
import re
import textwrap
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quayflow.llm.key_formats import detect_private_key_format
from quayflow.llm.queries import document_secrets
from quayflow.llm.secret_scan import redact, find_secret_spans
from tests.compare import database, collect_rows
from tests.llm.corpus import make_documents

RANDOM_BYTES = random.Random(7).randbytes(600)


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_ssh(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def encode_pem(data, label="PRIVATE KEY"):
    return f"-----BEGIN {label}-----\n{textwrap.fill(base64.b64encode(data).decode(), 64)}\n-----END {label}-----"


def make_jwt(header, signature):
    parts = json.dumps(header).encode(), b'{"sub":"nobody"}', signature
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
KEYS = {
    "rsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, RANDOM_BYTES[:64])] * 8
    ),
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, RANDOM_BYTES[:40])] * 5
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, b"\x2a\x86")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, b"\x2a\x86"), ALGORITHM),
        encode_der(4, RANDOM_BYTES[:200]),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh(encode_ssh(b"ssh-rsa"), b"1234" * 9),
}
PUBLIC_KEY = encode_der(0x30, ALGORITHM, encode_der(3, RANDOM_BYTES[:33]))


def pattern_spans(text, group=2):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts):
    rows = (
        make_documents(spark, enumerate(texts))
        .select("doc_id", find_secret_spans("text"))
        .collect()
    )
    return [list(map(tuple, spans)) for _, spans in sorted(rows)]


def test_matches_reference_on_shared_tables(spark, data_root):
    expected = []
    for doc_id, text in (
        database(data_root / "sf0.01")
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    ):
        spans = pattern_spans(text, group=0)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_rows(document_secrets(spark, str(data_root / "sf0.01"))) == expected
    assert any(row[-1] for row in expected)


def test_reported_assignment_span_starts_at_variable_name(spark, tmp_path):
    # These passwords and keys are synthetic test data.
    key = base64.b64encode(KEYS["pkcs8_key"]).decode()
    cases = [
        ("password=abcdef", (1, 0, 0), "assign:0:15", ""),
        ('é😀 "API_Key" : "abc.def"', (1, 0, 0), "assign:4:23", ""),
        (
            f"token={'ab' * 12} secret: AKIA{'X' * 16}",
            (2, 1, 1),
            "assign:0:30,hex:6:30,assign:31:59,access:39:59",
            "",
        ),
        (f"secret: {key}", (1, 0, 0), "assign:0:72", ",pkcs8_key:8:72"),
        ("password=abcde", (0, 0, 0), "", ""),
        ("token=token = abcdef", (0, 0, 0), "", ""),
        ("", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    make_documents(spark, enumerate(text for text, *_ in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_rows(document_secrets(spark, str(tmp_path))) == [
        (
            doc_id,
            *counts,
            sha256(regex_spans.encode()).hexdigest(),
            regex_spans + validated_spans,
        )
        for doc_id, (_, counts, regex_spans, validated_spans) in enumerate(cases)
    ]


def test_patterns_match_reference_on_fuzzed_and_edge_case_texts(spark):
    fragments = [
        "Token",
        "API_key",
        "paſſwd",
        "'",
        " ",
        "=",
        "=",
        ":",
        "abc",
        "0123456789ab",
        "AKIA",
        "X" * 8,
        "😀",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    texts += [
        "",
        None,
        "token=token = abcdef",
        "é " * 500_000 + "secret: at-the-end",
        "-" * 200_000,
        "z" * 200_000,
    ]
    assert scan(spark, texts) == [pattern_spans(text or "") for text in texts]
    assert scan(spark, []) == []


@pytest.mark.parametrize("kind", KEYS)
def test_key_detection_rejects_truncation_and_trailing_bytes(kind):
    assert detect_private_key_format(KEYS[kind]) == kind
    assert not any(
        detect_private_key_format(KEYS[kind][:end]) for end in range(len(KEYS[kind]))
    )
    assert not detect_private_key_format(KEYS[kind] + b"\0\0")


def test_detects_encoded_keys_and_jwts(spark):
    cases = [
        (kind, text)
        for kind, key in KEYS.items()
        for text in (
            encode_pem(key),
            encode_pem(key).replace("\n", "\\n"),
            base64.b64encode(key).decode(),
            base64.urlsafe_b64encode(key).decode().rstrip("="),
            key.hex().upper(),
            base64.b64encode(encode_pem(key).encode()).decode(),
        )
    ]
    cases += [
        ("signed_token", make_jwt({"alg": algorithm}, RANDOM_BYTES[:size]))
        for algorithm, size in (("HS256", 32), ("RS256", 256))
    ]
    actual = scan(spark, [f"é😀 {text}. End" for _, text in cases])
    validated_spans = [[span for span in spans if span[0] != "hex"] for spans in actual]
    assert validated_spans == [[(kind, 3, 3 + len(text))] for kind, text in cases]


def multiline_encodings(key):
    def wrap_lines(text, width, line_break):
        return line_break.join(
            text[start : start + width] for start in range(0, len(text), width)
        )

    encoded = base64.b64encode(key).decode()
    return [
        wrap_lines(encoded, 76, "\n"),
        wrap_lines(encoded, 48, "\r\n    "),
        wrap_lines(encoded, 64, "\\n"),
        wrap_lines(key.hex().upper(), 60, "\n"),
        wrap_lines(base64.b64encode(encode_pem(key).encode()).decode(), 76, "\n"),
        encode_pem(key).replace("\n", '\\n" +\n    "'),
        encode_pem(key).replace("\n", "\n  // "),
        encode_pem(key).replace("\n", "\n> # "),
        encode_pem(key).replace("\n", "\\n").replace("/", "\\/"),
    ]


def test_detects_line_wrapped_quoted_and_commented_keys(spark):
    cases = [
        (kind, text) for kind, key in KEYS.items() for text in multiline_encodings(key)
    ]
    texts = [f"é😀 {text}\nEnd" for _, text in cases]
    for (kind, key), text, spans in zip(cases, texts, scan(spark, texts), strict=True):
        assert sorted(spans) == sorted([(kind, 3, 3 + len(key)), *pattern_spans(text)])


def test_keys_on_consecutive_lines_are_reported_separately(spark):
    line = base64.b64encode(KEYS["pkcs8_key"]).decode()
    actual = scan(spark, [f"{line}\n{line}\nNEXT={line}"])
    assert actual == [[("pkcs8_key", start, start + 64) for start in (0, 65, 135)]]


def test_no_false_positives_on_secret_like_text(spark):
    key_with_bad_length = KEYS["ec_key"].replace(b"\x04\x20", b"\x04\x21", 1)
    texts = [
        encode_pem(RANDOM_BYTES),
        encode_pem(key_with_bad_length),
        encode_pem(PUBLIC_KEY, "PUBLIC KEY"),
        base64.b64encode(RANDOM_BYTES).decode(),
        *multiline_encodings(RANDOM_BYTES),
        *multiline_encodings(PUBLIC_KEY),
        make_jwt({"alg": "HS256"}, RANDOM_BYTES[:31]),
        make_jwt({"typ": "nothing signed"}, RANDOM_BYTES[:32]),
        make_jwt(["alg", "HS256"], RANDOM_BYTES[:32]),
        "some_long_package_name.module.function",
    ]
    assert scan(spark, texts) == [[]] * len(texts)


def test_redaction_masks_overlapping_spans_once(spark):
    corpus = make_documents(
        spark,
        [(1, f"é token = {'ab' * 12} and AKIA{'X' * 16}!"), (2, "clean"), (3, None)],
    )
    redacted_df = corpus.select(
        "doc_id", redact(F.col("text"), find_secret_spans("text"), "*")
    )
    assert collect_rows(redacted_df) == [
        (1, "é token = * and *!"),
        (2, "clean"),
        (3, None),
    ]
