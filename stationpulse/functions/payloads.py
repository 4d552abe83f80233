"""Reading observation fields out of GeoJSON poll bodies held as VARIANT.

A value is looked up with ``try_variant_get(.., 'variant')`` and its JSON kind is
read from its JSON text: a number starts with a digit or '-', a string with a
quote.  That separates a missing key (SQL NULL) from a JSON null, and numbers
from numeric text, without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text, surrounding spaces allowed.
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
NON_FINITE_TEXT_PATTERN = r"^\s*[+-]?(?i)(nan|inf|infinity)\s*$"


def node(v: Column, path: str) -> Column:
    """Sub-document at ``path``; SQL NULL when any step is missing or not an object."""
    return F.try_variant_get(v, path, "variant")


def is_missing(n: Column) -> Column:
    """Missing key or JSON null."""
    return n.isNull() | F.is_variant_null(n)


def json_text(n: Column) -> Column:
    return F.to_json(n)


def is_number(n: Column) -> Column:
    return json_text(n).rlike(r"^-?[0-9]")


def is_string(n: Column) -> Column:
    return json_text(n).startswith('"')


def string_value(n: Column) -> Column:
    return F.when(is_string(n), F.variant_get(n, "$", "string"))


def measurement(n: Column) -> Column:
    """A JSON number, or text holding a decimal number or NaN/Infinity, as a double."""
    text = string_value(n)
    from_text = F.when(
        text.rlike(DECIMAL_TEXT_PATTERN) | text.rlike(NON_FINITE_TEXT_PATTERN),
        F.trim(text).try_cast("double"),
    )
    return F.when(is_number(n), F.try_variant_get(n, "$", "double")).otherwise(from_text)


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def coordinate(n: Column) -> Column:
    """A numeric coordinate element as a double; NULL otherwise."""
    return F.when(is_number(n), F.try_variant_get(n, "$", "double"))


def is_bad_coordinate(n: Column) -> Column:
    """Present, not JSON null, and not a number (text, nested array, object, ...)."""
    return ~is_missing(n) & ~is_number(n)
