"""Jobs that run the corpus operators with default parameters on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text). Models are trained without the labels of a held-out fold of the documents,
so that fold can be used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.llm.contamination import find_contamination
from quayflow.llm.exact import find_exact_duplicates
from quayflow.llm.language import fit_language_model
from quayflow.llm.mixing import mix_sources, compute_sampling_rates
from quayflow.llm.passages import remove_duplicate_substrings
from quayflow.llm.quality import fit_quality_model
from quayflow.llm.secret_scan import PATTERNS, find_secret_spans
from quayflow.llm.simhash import find_near_duplicates
from quayflow.llm.toxicity import fit_toxicity_model

DECISION_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row belongs to `fold`, based on the CRC-32 of its `doc_id`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text."""
    documents = read_corpus_table(spark, folder)
    held_out = in_fold(2, 4)
    prediction = fit_language_model(documents.where(~held_out)).identify("text")
    predictions_df = documents.select(
        "doc_id", held_out, prediction["lang"], prediction["score"]
    )
    return predictions_df.toDF("doc_id", "held_out", "lang_pred", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that differ only in whitespace, and identify the one to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, folder)).drop("identity")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List the secret spans in each document, with counts and a digest of the full pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    scanned = read_corpus_table(spark, folder).select(
        "doc_id", find_secret_spans("text", with_names=True).alias("found")
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(
            _format_spans(filter_by_kind(*PATTERNS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans("found", "kind", "start", "end").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark contamination, returning one row per document and benchmark item it contains."""
    return find_contamination(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    ).drop("identity")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality."""
    documents = read_corpus_table(spark, folder)
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        documents, _read_labels(spark, folder, "quality").where(~held_out)
    )
    return documents.select(*_prediction_columns(held_out, model.score("text")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, and list its toxic sentences as `start:end`."""
    documents = read_corpus_table(spark, folder)
    held_out = in_fold(2, 4)
    model = fit_toxicity_model(
        documents, _read_labels(spark, folder, "toxic").where(~held_out)
    )
    scored = documents.select(
        "doc_id", model.assess("text", DECISION_THRESHOLD).alias("found")
    )
    sentences = _format_spans("found.sentences", "start", "end").alias("sentences")
    return scored.select(
        *_prediction_columns(held_out, F.col("found.score")), sentences
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups = find_near_duplicates(read_corpus_table(spark, folder))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's duplicate byte and span counts, with a digest of the remaining bytes."""
    return remove_duplicate_substrings(read_corpus_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the documents so that each source's share is proportional to the square root of its size."""
    documents = read_corpus_table(spark, folder)
    return mix_sources(documents, compute_sampling_rates(documents))


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return read_corpus_table(spark, folder, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _format_spans(spans: Column | str, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )


def _prediction_columns(held_out: Column, score: Column) -> list[Column]:
    prediction = (score >= DECISION_THRESHOLD).cast("int")
    return [
        F.col("doc_id"),
        held_out.alias("held_out"),
        score.alias("score"),
        prediction.alias("predicted"),
    ]
