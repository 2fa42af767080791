"""Numeric parsing and validation. Malformed input parses to null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, when

# Stricter than a cast, which also accepts "1d", "0x1p3" and "inf".
_NUMBER = r"\A\s*(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|-?Infinity)\s*\z"


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a decimal, NaN or infinity, ignoring surrounding whitespace."""
    return text.rlike(_NUMBER)


def has_java_notation(text: Column) -> Column:
    """Check for Java numeric literals such as "1d" or "0x1p3", which only a cast accepts."""
    return text.rlike(r"[\d.][dDfFxX]")


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is not numeric."""
    return when(is_number(text), text.try_cast("double"))


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a CSV field as the SQL type ``data_type``, returning null if it is empty or invalid."""
    if data_type == "string":
        return when(text != "", text)
    return parse_double(text) if data_type == "double" else text.try_cast(data_type)


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Spark orders NaN above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return nanvl(value, lit(None))
