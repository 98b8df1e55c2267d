"""Console sink for previewing each batch on standard output."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame

from quayflow.sinks.messages import json_object


def print_rows(
    df: DataFrame, tag: str, limit: int | None, line_expr: Column | None = None
) -> None:
    """Print up to `limit` rows (all if None) prefixed with `tag`, formatted by `line_expr` or as JSON by default."""
    lines_df = df.select(json_object(*df.columns) if line_expr is None else line_expr)
    for index, (text,) in enumerate(
        lines_df.toLocalIterator() if limit is None else lines_df.take(limit + 1)
    ):
        # Use one write per line so that concurrent outputs do not interleave mid-line.
        sys.stdout.write(f"[{tag}] {'... and more' if index == limit else text}\n")
    sys.stdout.flush()
