"""Helpers for reading loosely typed JSON as variants and serialising JSON objects."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    try_variant_get,
    when,
)

# Serialised forms of the falsy variant values that clients can send to mean "no value".
_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def get_member(document: Column, name: str) -> Column:
    """Extract a top-level field by exact name. A missing field is SQL null; JSON null is kept."""
    return try_variant_get(document, f"$['{name}']", "variant")


def members(document: Column, names: Sequence[str], kind: str) -> Column:
    """Extract the named top-level fields into a struct in one pass, each as SQL type ``kind``.

    Fields that are missing or cannot be cast are null.
    """
    return document.try_cast(
        f"struct<{', '.join(f'{name}: {kind}' for name in names)}>"
    )


def as_string(value: Column) -> Column:
    """Return the contents of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def is_empty(value: Column) -> Column:
    """Check whether ``value`` is missing, null, false, zero, or an empty string, list or object."""
    return value.isNull() | to_json(value).isin(*_EMPTY_VALUES)


def to_json_object(**values: Column) -> Column:
    """Serialise the given columns as a JSON object, preserving null fields."""
    fields = [value.alias(name) for name, value in values.items()]
    return to_json(struct(*fields), _KEEP_NULLS_OPTIONS)


def to_json_elements(values: Column) -> Column:
    """Serialise an array as JSON without the outer brackets, so more elements can be appended."""
    return regexp_replace(to_json(values, _KEEP_NULLS_OPTIONS), r"\A\[|\]\z", "")
