"""Resample sources to target weights with Poisson sampling, using only built-in Spark functions.

Each source gets the sampling rate that yields its target share of the mix. A document's copy count is
Poisson with that mean, drawn by inverse transform sampling from a hash of the document. Documents are
therefore sampled independently, a skewed source needs no extra shuffle, and reruns are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.llm.frames import uniform
from quayflow.session import materialize, shuffle_partitions
from quayflow.sources.tables import inline_table

BROADCAST_BYTES = 32 << 20

# Beyond this many standard deviations from the mean, probabilities are below the resolution of a 53-bit draw.
_POISSON_TAIL_STDDEVS = 10


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the `amount` of data, target `share` of the mix and sampling `rate` for each `source`.

    Shares are proportional to `weights`: unlisted sources get 0, and sources with no data are ignored.
    Without weights, shares follow `amount ** (1 / temperature)`, which upsamples small sources. The amount
    is the document count, or the sum of `size` (such as tokens) with nulls treated as 0. The expected size
    of the mix is `epochs` times the input. A null source is treated as a regular source.
    """
    if (
        not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
        or not temperature > 0
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and temperature above 0"
        )
    amount = (
        F.count("*")
        if size is None
        else F.sum(F.greatest(size.cast("double"), F.lit(0.0)))
    )
    sources = documents.groupBy("source").agg(amount.cast("double").alias("amount"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("amount", 1 / temperature))
    else:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = inline_table(
            documents.sparkSession, rows, "listed string, weight double"
        )
        sources = sources.join(
            F.broadcast(weights_df), F.col("source").eqNullSafe(F.col("listed")), "left"
        )
    weight = F.coalesce(F.when(F.col("amount") > 0, F.col("weight")), F.lit(0.0))
    sources = materialize(
        sources.select("source", "amount", weight.alias("weight")), "sources"
    )

    total_amount, total_weight = (
        total or 1.0 for total in sources.agg(F.sum("amount"), F.sum("weight")).first()
    )
    share = F.col("weight") / total_weight
    rate = F.coalesce(
        F.try_divide(share * (epochs * total_amount), "amount"), F.lit(0.0)
    )
    return sources.select("source", "amount", share.alias("share"), rate.alias("rate"))


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each document at the `rate` of its `source` and return the rows in a global random order.

    All columns are preserved. `copy` is a document's zero-based copy index, and rows are sorted by
    `shuffle_key` within and across partitions; existing columns with these names are replaced. Sampling
    depends on the seed, id and text, so rows with the same id and text get the same number of copies.
    Sources without a rate are dropped.
    """
    cdf_tables = materialize(
        rates.select("source", *_poisson_cdf_table(F.col("rate"))), "poisson-tables"
    )
    row_bytes = (
        F.coalesce(F.octet_length("source"), F.lit(0)) + 8 * F.size("cumulative") + 64
    )
    if (cdf_tables.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        cdf_tables = F.broadcast(cdf_tables)

    input_df = documents.drop("copy", "shuffle_key")
    hashed = input_df.select(
        F.struct("*").alias("document"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
    )
    draw = uniform("lot")
    copy_count = F.col("least") + F.size(
        F.filter("cumulative", lambda probability: probability <= draw)
    )
    with_counts = hashed.join(
        cdf_tables, F.col("document.source").eqNullSafe(F.col("source"))
    ).withColumn("count", copy_count)
    copy_indices = F.when(F.col("count") > 0, F.sequence(F.lit(0), F.col("count") - 1))
    copies = with_counts.select(
        "document", "lot", F.explode(copy_indices).alias("copy")
    )
    keyed = copies.select(
        "document.*", "copy", uniform("lot", "copy").alias("shuffle_key")
    )

    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    num_partitions = shuffle_partitions(documents.sparkSession)
    partitioned = keyed.repartitionById(
        num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")


def _poisson_cdf_table(mean: Column) -> tuple[Column, Column]:
    """Build a truncated Poisson CDF: the minimum count (`least`) and the `cumulative` probabilities from there on.

    Terms are computed relative to the first and normalised afterwards, so a large mean cannot underflow.
    """
    tail_width = _POISSON_TAIL_STDDEVS * F.sqrt(mean)
    min_count = F.greatest(F.floor(mean - tail_width), F.lit(0)).cast("int")
    counts = F.sequence(
        min_count + 1, F.ceil(mean + tail_width + _POISSON_TAIL_STDDEVS).cast("int")
    )

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] * mean / count
        totals = F.array_append(acc["totals"], F.element_at(acc["totals"], -1) + term)
        return F.struct(term.alias("term"), totals.alias("totals"))

    def normalise(acc: Column) -> Column:
        return F.transform(
            acc["totals"], lambda total: total / F.element_at(acc["totals"], -1)
        )

    initial = F.struct(F.lit(1.0).alias("term"), F.array(F.lit(1.0)).alias("totals"))
    return min_count.alias("least"), F.aggregate(
        counts, initial, add_term, normalise
    ).alias("cumulative")
