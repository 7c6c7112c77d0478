"""Typed accessors for JSON stored in variant columns.

Variants keep field names case-sensitive (feeds use both ``T`` and ``t``), support mixed-type arrays,
and allow one element to fail conversion without affecting the others.
"""

from pyspark.sql import Column
from pyspark.sql.functions import try_variant_get, when


def has_object_at(document: Column, path: str) -> Column:
    """Return whether the value at ``path`` is a JSON object."""
    return try_variant_get(document, path, "struct<>").isNotNull()


def string_at(document: Column, path: str = "$") -> Column:
    """Return the string at ``path``, or null if it is missing or has another type."""
    # Any value can be cast to string, but only strings can be cast to binary.
    return try_variant_get(document, path, "binary").cast("string")


def integer_at(document: Column, path: str) -> Column:
    """Return the integer at ``path``, or null if it is missing or has another type."""
    return when(
        string_at(document, path).isNull(),
        try_variant_get(document, path, "string").try_cast("bigint"),
    )


def array_at(document: Column, path: str = "$") -> Column:
    """Return the array of variants at ``path``, or null if it is missing or has another type."""
    return try_variant_get(document, path, "array<variant>")
