"""Runtime options for a job, separate from its business logic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Literal

from quayflow.sinks.jdbc import Database


@dataclass(frozen=True)
class Options:
    """Runtime options. The defaults process the backlog: all available input, with no rows dropped as late.

    Attributes:
        output: The root directory, with one subdirectory per output. Defaults to a new directory in
            `spark.checkpoint.dir`.
        checkpoint: The directory for progress and state, by default inside `output`. A run with the
            same checkpoint resumes where the last one stopped.
        live: Keep running, using the job's `delay` as the allowed lateness.
        once: With `live`, stop once the available input is processed. Open windows stay open for the next run.
        trigger: How often a live job processes a micro-batch and checkpoints its progress.
        start: Whether a new checkpoint starts from the earliest row or reads only new rows.
        batch_limit: The maximum number of files or Kafka offsets per micro-batch.
        lookups: The directory of the lookup tables. Defaults to the input directory.
        topics: Kafka topics by feed name, overriding the feeds' default topics.
        console: True to print every row of each batch and output, or the maximum number of rows to print.
        file_rows: The maximum number of rows per output file.
        broker: Kafka bootstrap servers that message outputs are also published to.
        kafka: Additional Kafka connector options, for both reads and writes.
        database: A database that table outputs are also written to.
    """

    output: str | None = None
    checkpoint: str | None = None
    live: bool = False
    once: bool = False
    trigger: timedelta = timedelta(seconds=10)
    start: Literal["earliest", "latest"] = "earliest"
    batch_limit: int | None = None
    lookups: str | None = None
    topics: Mapping[str, Sequence[str]] = field(default_factory=dict)
    console: bool | int = False
    file_rows: int | None = None
    broker: str | None = None
    kafka: Mapping[str, str] = field(default_factory=dict, repr=False)
    database: Database | None = None

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}"
            )
        if self.checkpoint and not self.output:
            raise ValueError("a run that can be resumed needs an output folder as well")

    @property
    def console_limit(self) -> int | None:
        """The maximum number of rows to print per batch, or None if no limit was given."""
        return None if isinstance(self.console, bool) else self.console or None


BACKLOG_OPTIONS = Options()
