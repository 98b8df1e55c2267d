"""Strict JSON decoding of raw messages, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.functions import variants
from quayflow.sources.fallback import json_field_types, simplified_json

_OBJECT_START_PATTERN = r"\A\s*\{"

_READERS = {
    "string": variants.as_string,
    "boolean": variants.as_boolean,
    "int": variants.as_int,
    "bigint": variants.as_bigint,
    "double": variants.as_double,
    "timestamp": variants.as_instant,
    "timestamp_ntz": variants.as_clock_time,
}


@dataclass(frozen=True)
class Field:
    """A mapping from a JSON field to a typed column.

    `member` is the JSON field name and defaults to the column name. `aliases` are alternative names
    used by other producers, and `reader` overrides the default converter for the type.
    """

    column: str
    type: str
    member: str | None = None
    aliases: Sequence[str] = ()
    reader: Callable[[Column], Column] | None = None

    def find(self, document: Column) -> Column:
        names = (self.member or self.column, *self.aliases)
        return F.coalesce(*(variants.member(document, name) for name in names))

    def read(self, value: Column) -> Column:
        return (self.reader or _READERS[self.type])(value)


def with_document(messages: DataFrame) -> DataFrame:
    """Parse `payload` into a variant column `document`, which is null unless it is exactly one JSON value.

    Duplicate keys keep their last value. Only payloads that Spark's parser rejects fall back to Python.
    """
    fallback = F.try_parse_json(
        simplified_json(F.when(F.col("_parsed").isNull(), F.col("payload")))
    )
    # The generator blocks predicate pushdown, so downstream filters cannot cause the payload to be reparsed.
    document = F.explode(F.array(F.coalesce("_parsed", fallback)))
    return (
        _parse_json_natively(messages).withColumn("document", document).drop("_parsed")
    )


def objects_with_field_types(messages: DataFrame) -> DataFrame:
    """Keep messages that are exactly one JSON object and add `member_types`, each top-level field's JSON type.

    A number of any size is an 'integer' if it has no fraction or exponent. Variants lose that distinction
    beyond 64 bits, so objects with such long numbers fall back to Python, as do those that Spark rejects.
    """
    payload = F.col("payload")
    use_native = F.col("_parsed").isNotNull() & ~payload.rlike(r":\s*-?\d{19}")
    field_map = F.when(use_native, F.col("_parsed").try_cast("map<string, variant>"))
    types = F.transform_values(field_map, lambda _, value: variants.json_type(value))
    df = _parse_json_natively(
        messages.where(payload.rlike(_OBJECT_START_PATTERN))
    ).withColumn("_typed", types)
    fallback = json_field_types(F.when(F.col("_typed").isNull(), payload))
    df = df.withColumn(
        "member_types", F.explode(F.array(F.coalesce("_typed", fallback)))
    )
    return df.where(F.col("member_types").isNotNull()).drop("_parsed", "_typed")


def _parse_json_natively(messages: DataFrame) -> DataFrame:
    # Spark's parser ignores trailing content after the first value. To detect it, parse `[payload,hash]`:
    # the payload is a single value only if the second element is its own hash.
    sentinel = F.xxhash64("payload")
    pair = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get("_pair", "$[1]", "bigint") == sentinel
    parsed = F.when(is_single_value, F.try_variant_get("_pair", "$[0]", "variant"))
    return (
        messages.withColumn("_pair", pair).withColumn("_parsed", parsed).drop("_pair")
    )


def is_object() -> Column:
    """Return a predicate for the rows of `with_document` that contain exactly one JSON object."""
    return F.col("document").isNotNull() & F.col("payload").rlike(_OBJECT_START_PATTERN)


def with_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a typed column per field, and `well_typed`, which is false if any present value fails to convert."""
    raw_cols = {field: f"_raw_{field.column}" for field in fields}
    type_checks = (
        variants.is_missing(F.col(raw_cols[f])) | F.col(f.column).isNotNull()
        for f in fields
    )
    return (
        df.withColumns(
            {raw_cols[field]: field.find(F.col("document")) for field in fields}
        )
        .withColumns(
            {field.column: field.read(F.col(raw_cols[field])) for field in fields}
        )
        .withColumn("well_typed", reduce(and_, type_checks))
        .drop(*raw_cols.values())
    )


def decode_lenient(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Decode messages, dropping those that are not one JSON object. Fields that fail to convert are null."""
    objects_df = with_document(messages).where(is_object())
    return with_fields(objects_df, fields).drop("document", "well_typed")


def decode_strict(
    messages: DataFrame, fields: Sequence[Field], *, fail: bool = False
) -> DataFrame:
    """Decode every message and add an `accepted` flag. Any invalid field rejects it and nulls all its fields.

    With `fail`, a rejected message fails the job instead.
    """
    accepted = is_object() & F.col("well_typed")
    if fail:
        error_message = F.format_string(
            "message %s does not fit the declared schema", "seq"
        )
        accepted = F.when(accepted, True).otherwise(F.raise_error(error_message))
    return (
        with_fields(with_document(messages), fields)
        .withColumn("accepted", accepted)
        .withColumns(
            {f.column: F.when(F.col("accepted"), F.col(f.column)) for f in fields}
        )
        .drop("document", "well_typed")
    )


def drop_unparsable(messages: DataFrame) -> DataFrame:
    """Keep messages that parse to a non-null JSON value and add it as `document`. No schema is enforced."""
    return with_document(messages).where(~variants.is_missing(F.col("document")))
