"""JSON encoding of control events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def decode_json_object(value: Column, schema: T.StructType) -> Column:
    """Struct of the named fields of a UTF-8 JSON object; null when the bytes are
    not valid UTF-8 or not a JSON object. Absent fields are null; others ignored."""
    text = value.cast("string")
    # Read as the only item of a list, so that text after the object is an error.
    strict = {"allowSingleQuotes": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    one_object = (F.size(items) == 1) & F.get(items, F.lit(0)).startswith("{") & F.json_object_keys(text).isNotNull()
    return F.when(F.is_valid_utf8(text) & one_object, F.from_json(text, schema, strict))


def encode_json(*fields: Column) -> Column:
    """Compact JSON object of ``fields`` in the given order; null fields left out."""
    return F.to_json(F.struct(*fields))
