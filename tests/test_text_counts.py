"""Tests for splitting lines into sentences and reading back written counts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quayflow.functions.text import WORD_SEPARATORS, sentences, strip
from quayflow.plans.text.counts import count_segments
from quayflow.sources.tables import inline_table
from tests.compare import collect_rows


def count_sentences(port, text):
    port.source.mkdir()
    (port.source / "lines.txt").write_bytes(text.encode())
    return port.run("sentence_counts")


def test_plans_scan_input_and_output_once_without_calling_split(port, capsys):
    count_sentences(port, "Go. Go.").explain()
    count_segments(
        port.spark.read.text(str(port.source)), sentences, "sentence"
    ).explain()
    plans = capsys.readouterr().out
    assert plans.count("FileScan text") == 2 and "split(" not in plans


def test_sentences_splits_stripped_line_after_terminal_punctuation(spark):
    # Synthetic input: the last three symbols are deliberately invalid UTF-8.
    symbols = [
        *(symbol.encode() for symbol in "ab..!?  é😀\0\u200b" * 3 + WORD_SEPARATORS),
        b"\x80",
        b"\xa0",
        b"\xff",
    ]
    rng = random.Random(4)
    lines = [b"".join(rng.choices(symbols, k=rng.randrange(9))) for _ in range(5000)]
    lines += [None, b"a.b" * 100_000, b"." * 100_000, b"a" + b" " * 100_000 + b"b"]
    line = F.col("line").cast("string")
    expected = F.split(strip(line, WORD_SEPARATORS), f"(?<=[.!?])[{WORD_SEPARATORS}]+")
    assert (
        inline_table(spark, zip(lines), "line binary")
        .where(~sentences(line).eqNullSafe(expected))
        .isEmpty()
    )


def test_counts_round_trip_preserves_tabs_and_digits(port):
    counts_df = count_sentences(port, "\n \n" + "7\té\t8. 😀\n" * 12 + "7")
    assert dict(collect_rows(counts_df)) == {"7\té\t8.": 12, "😀": 12, "7": 1}


def test_blank_lines_produce_no_counts(port):
    assert count_sentences(port, "\n \t\n\u3000").isEmpty()
