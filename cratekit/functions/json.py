"""Strict JSON parsing with declared types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spark's parser accepts some text that is not JSON unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value; false for null.

    Spark's parser stops after the first value. The text is therefore parsed
    as the first item of a list whose second item is a hash of the text, which
    only comes second when nothing but one value stands before it.
    """
    end = F.concat(F.lit("end "), F.xxhash64(text).cast("string"))
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')), "array<string>", STRICT)
    return F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1)) == end), F.lit(False))


def read_json(text: Column, schema: str) -> Column:
    """``text`` read with a declared type. A repeated key counts with its last
    value; values of another type, and text that is not JSON, are null."""
    return F.from_json(text, schema, STRICT)


def is_object(text: Column) -> Column:
    """Whether an item read as text from a list was an object; false for null."""
    return F.coalesce(text.startswith("{"), F.lit(False))
