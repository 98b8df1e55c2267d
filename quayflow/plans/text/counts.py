"""Word and sentence frequency counts for text files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.text import sentences, words
from quayflow.sinks import console
from quayflow.sinks.folders import BatchFolder
from quayflow.sinks.outputs import writer_with_max_records
from quayflow.sources.tables import inline_table
from quayflow.streaming.options import BACKLOG_OPTIONS, Options

# Sample input for trying out the jobs, used when no source is given.
SAMPLE_LINES = (
    "The tide is in. The cranes are moving. Is the pilot aboard?",
    "All clear! The cranes are moving.",
    "The last truck has left the yard. All clear!",
)


def count_segments(
    lines_df: DataFrame, tokenize: Callable[[Column], Column], column: str
) -> DataFrame:
    """Split each line's `value` with `tokenize` and count the `occurrences` of each non-empty segment."""
    segments_df = lines_df.select(
        F.explode(tokenize(F.col("value"))).alias(column)
    ).where(F.col(column) != "")
    return segments_df.groupBy(column).agg(F.count("*").alias("occurrences"))


def _count_files(
    spark: SparkSession,
    source: str | None,
    options: Options,
    tokenize: Callable[[Column], Column],
    column: str,
) -> DataFrame:
    """Count segments and write `<occurrences><tab><segment>` lines, or print them if no output is set."""
    if source:
        lines_df = spark.read.text(source)
    else:
        lines_df = inline_table(spark, zip(SAMPLE_LINES), "value string")
    counts_df = count_segments(lines_df, tokenize, column)
    line_expr = F.concat_ws("\t", "occurrences", column)
    if options.output:
        folder = BatchFolder(spark, f"{options.output}/{column}_counts")
        batch_id = folder.next_number()
        folder.commit(
            batch_id,
            writer_with_max_records(
                counts_df.select(line_expr), options.file_rows
            ).text,
        )
        count = F.substring_index("value", "\t", 1)
        segment = F.substr("value", F.instr("value", "\t") + 1)
        written_df = spark.read.text(folder.path_of(batch_id))
        counts_df = written_df.select(
            segment.alias(column), count.cast("bigint").alias("occurrences")
        )
    if options.console or not options.output:
        console.print_rows(
            counts_df, f"{column}_counts", options.console_limit, line_expr
        )
    return counts_df


def sentence_counts(
    spark: SparkSession, source: str | None = None, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """Count occurrences of each sentence in a directory of text files. Sentences never span lines."""
    return _count_files(spark, source, options, sentences, "sentence")


def word_counts(
    spark: SparkSession, source: str | None = None, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """Count occurrences of each word in a directory of text files. Punctuation is not stripped."""
    return _count_files(spark, source, options, words, "word")
