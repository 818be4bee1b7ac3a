"""Strict JSON validation and field extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get_json_object,
    lit,
    md5,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text: Column) -> Column:
    """Check whether `text` is exactly one complete JSON value. Allows duplicate keys and never returns null.

    Spark's parsers ignore content after the first value, so the text is wrapped in an array and followed
    by a sentinel. The sentinel is the text's own digest, which the input cannot forge. The parsed array
    must contain exactly these two elements.
    """
    sentinel = md5(text)
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    return F.slice(
        from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    ).eqNullSafe(array(sentinel))


def get_json_field_strict(text: Column, path: str) -> Column:
    """Extract the string at a path such as `.rows[0].status`, or null if `text` is not complete, valid JSON."""
    return when(is_valid_json(text), get_json_object(text, f"${path}"))
