"""Column expressions for evaluating named validation rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_violated(constraint: Column) -> Column:
    """Return true where the constraint evaluates to false or null."""
    return ~F.coalesce(constraint, F.lit(False))


def violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of the rules whose violation condition is true, in input order."""
    empty = F.array().cast("array<string>")
    return F.concat(
        *(
            F.when(violated, F.lit([name])).otherwise(empty)
            for name, violated in rules.items()
        )
    )
