"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from quayflow.session import materialize
from tests.compare import collect_rows
from tests.llm.corpus import make_documents, random_prose

pytestmark = pytest.mark.side_by_side


def test_each_stage_drops_only_expected_documents(spark, port):
    rng = random.Random(1)
    benchmark_text = random_prose(rng, 4)
    clean_texts = [
        random_prose(rng, 900, language) for language in ("en", "fr", "ru", "en")
    ]
    rows = [
        (0, clean_texts[0], "en", "a"),
        (1, clean_texts[1], "fr", None),
        (2, clean_texts[2], "ru", "b"),
        (None, clean_texts[3], None, "a"),
    ]
    rows += [
        rows[0],
        (10, None, "en"),
        (11, ""),
        (12, "123 !!!"),
        (20, clean_texts[1].replace(". ", ".")),
    ]
    rows += [
        (30, clean_texts[0] + " One more."),
        (40, f"{random_prose(rng, 50)} {benchmark_text}"),
    ]
    port.add("benchmark", pa.table({"item_id": [1], "text": [benchmark_text]}))

    docs = corpus = make_documents(spark, rows)
    expected_by_stage = [
        [0, 0, 1, 2, 20, 30, 40],
        [0, 1, 2, 30, 40],
        [0, 1, 2, 40],
        [0, 1, 2],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        docs = materialize(stage(spark, docs, str(port.source)), name)
        assert docs.dtypes == corpus.dtypes and collect_rows(docs, "doc_id") == [
            (None,),
            *zip(expected_ids),
        ]
    mixed_df = corpus_pipeline.mix(spark, docs, str(port.source))
    assert set(collect_rows(mixed_df, "text")) <= set(zip(clean_texts))


def test_empty_input(spark, port):
    port.add("documents", make_documents(spark, []).toArrow())
    port.add("benchmark", pa.table({"item_id": [1], "text": ["a b c d e"]}))
    assert corpus_pipeline.run(spark, str(port.source)).isEmpty()


def test_first_copies_are_unique_on_shared_tables(spark, data_root):
    first_copies = collect_rows(
        corpus_pipeline.run(spark, str(data_root / "sf0.001")).where("copy = 0"), "text"
    )
    assert len(set(first_copies)) == len(first_copies) > 80
