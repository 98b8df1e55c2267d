"""Build a shuffled training mix from raw documents: `spark-submit corpus_pipeline.py INPUT OUTPUT`.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, including any extra ones. Empty input produces
empty output, and ids, languages and sources may be null.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quayflow.llm.contamination import drop_contaminated
from quayflow.llm.exact import drop_exact_duplicates
from quayflow.llm.language import fit_language_model, filter_by_language_score
from quayflow.llm.mixing import mix_sources, compute_sampling_rates
from quayflow.llm.queries import in_fold, read_corpus_table
from quayflow.llm.simhash import drop_near_duplicates
from quayflow.session import build_session, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no known language with probability above 0.5."""
    return filter_by_language_score(
        docs, fit_language_model(docs.where(~in_fold(2, 4)))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to balance sources, then shuffle. Sets `copy` and `shuffle_key`."""
    return mix_sources(docs, compute_sampling_rates(docs))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a shuffled training mix."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.input).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
