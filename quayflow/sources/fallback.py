"""A second opinion, from Python's standard parser, on payloads that Spark's JSON parser refuses.

Spark's parser limits nesting, the digits of a number and the length of a name, and refuses repeated
members. All of these are valid JSON.

What runs in tasks is defined inside functions, so that it travels with them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Well within the limits of both parsers.
_MAX_DEPTH = 200
_MAX_DIGITS = 900
_MAX_NAME = 10_000

_JSON_TOKEN_PATTERN = r'"(?:[^"\\]|\\.)*+"|[^"\[\]{}]+|.'

_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def simplified_json(payload: Column) -> Column:
    """A valid payload in a form that Spark reads, with the same top-level values; otherwise null.

    Nested arrays and objects are emptied, of repeated members the last stays, endless numbers become
    doubles, and names too long for any schema are left out.
    """

    def flat(value: object) -> str:
        if isinstance(value, bytes):
            return (
                value.decode()
                if len(value) <= _MAX_DIGITS
                else f"{float(value):.17e}".replace("inf", "1e999")
            )
        return json.dumps(type(value)() if isinstance(value, list | dict) else value)

    def simplify(value: object) -> str:
        if not isinstance(value, dict):
            return flat(value)
        members = (
            f"{json.dumps(name)}:{flat(member)}"
            for name, member in value.items()
            if len(name) <= _MAX_NAME
        )
        return "{" + ",".join(members) + "}"

    return _transform_payload(payload, simplify, pa.string())


def json_field_types(payload: Column) -> Column:
    """A map from the top-level members of a payload to their JSON types; null unless it is one object.

    As in Spark, half a surrogate pair in a name reads as a question mark.
    """

    def type_of(value: object) -> str:
        if isinstance(value, bytes):
            return "integer" if value.lstrip(b"-").isdigit() else "decimal"
        return _TYPE_NAMES[type(value)]

    def list_types(value: object) -> dict[bytes, str] | None:
        if not isinstance(value, dict):
            return None
        return {
            name.encode(errors="replace"): type_of(member)
            for name, member in value.items()
        }

    return _transform_payload(payload, list_types, pa.map_(pa.string(), pa.string()))


def _transform_payload(
    payload: Column, describe: Callable[[object], object], kind: pa.DataType
) -> Column:
    """What `describe` makes of a valid payload's value, whose numbers are the bytes that spell them."""

    def refuse(constant: str) -> None:
        raise ValueError(constant)

    def parse(text: str) -> object:
        return json.loads(
            text, parse_int=str.encode, parse_float=str.encode, parse_constant=refuse
        )

    def parse_in_layers(text: str) -> object:
        """The parser recurses, so deep values are checked on their own and replaced by empty ones."""
        layers, depth = [[]], 0
        for piece in re.findall(_JSON_TOKEN_PATTERN, text, re.DOTALL):
            opens = piece in ("[", "{")
            closes = piece in ("]", "}")
            depth += opens
            is_border = depth > 0 and depth % _MAX_DEPTH == 0
            if opens and is_border:
                layers.append([])
            layers[-1].append(piece)
            if closes and is_border:
                parse("".join(layers.pop()))
                layers[-1].append("[]")
            depth -= closes
        return parse("".join(layers[0]))

    def describe_text(text: str | None) -> object:
        if text is None:
            return None
        try:
            value = (
                parse_in_layers(text)
                if text.count("[") + text.count("{") > _MAX_DEPTH
                else parse(text)
            )
        except ValueError:
            return None
        return describe(value)

    def describe_all(texts: pa.Array) -> pa.Array:
        return pa.array(map(describe_text, texts.to_numpy(zero_copy_only=False)), kind)

    # Query plans show this name, so it says which work is done.
    describe_all.__name__ = f"{describe.__name__}_all"
    return F.arrow_udf(describe_all, from_arrow_type(kind))(F.make_valid_utf8(payload))
