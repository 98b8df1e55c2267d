"""Strictly typed accessors for JSON values stored in variant columns.

Type mismatches return null. Unlike with a cast, `"5"` is not a number, `5.0` is not an
integer and `17` is not a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayflow.functions.times import parse_iso_timestamp

# Maps Spark type name prefixes to JSON type names.
_TYPE_NAMES = {
    "STR": "string",
    "BIG": "integer",
    "DEC": "decimal",
    "DOU": "decimal",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
}


def member(document: Column, name: str) -> Column:
    """Return a top-level field by its case-sensitive name, or null if it is absent."""
    return F.try_variant_get(document, f"$['{name}']", "variant")


def is_missing(value: Column) -> Column:
    """Return whether the value is absent (SQL null) or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return 'string', 'integer' (up to 64 bits), 'decimal', 'boolean', 'null', 'array' or 'object'."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    type_names = F.create_map(
        *(F.lit(item) for pair in _TYPE_NAMES.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(type_names, type_prefix), F.lit("null"))


def as_string(value: Column) -> Column:
    """Extract an unescaped JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_bigint(value: Column) -> Column:
    """Extract a 64-bit integer from a JSON number with no fraction or exponent."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_int(value: Column) -> Column:
    """Extract a 32-bit integer from a JSON number with no fraction or exponent."""
    return as_bigint(value).try_cast("int")


def as_double(value: Column) -> Column:
    """Extract any JSON number as a double."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("DECIMAL", "BIGINT", "DOUBLE"), value.try_cast("double")
    )


def as_instant(value: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp."""
    return parse_iso_timestamp(value.try_cast("string"))


def as_clock_time(value: Column) -> Column:
    """Parse a datetime string as `timestamp_ntz`, without time zone conversion."""
    return as_string(value).try_cast("timestamp_ntz")


def as_epoch_millis(value: Column) -> Column:
    """Extract epoch milliseconds from an integer or an ISO-8601 timestamp."""
    return F.coalesce(as_bigint(value), F.unix_millis(as_instant(value)))


def as_identifier(value: Column) -> Column:
    """Extract an id as a string. Producers may encode it as a string or an integer."""
    return F.when(
        F.schema_of_variant(value).isin("STRING", "BIGINT"), value.try_cast("string")
    )
