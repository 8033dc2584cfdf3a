"""Exact JSON type checks on ``VARIANT`` values.

Feed entries are kept as ``VARIANT`` so that validation can tell a missing field, a JSON
``null`` and a value of the wrong type apart.  ``try_variant_get`` alone is too lax for
that (it turns ``1.5`` into the integer 1 and ``2`` into ``"2"``), so every check looks at
``schema_of_variant`` of the scalar first.  A missing field has a NULL type and a JSON
``null`` has the type ``VOID``; both fail every check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")
# A decimal number written as text: optional sign, digits with an optional fraction, an
# optional exponent, surrounding blanks allowed ("12.5", " -3e4 ").
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
DIGITS_TEXT = r"^[0-9]+$"


def field(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant; NULL when the path is missing."""
    return F.variant_get(v, path, "variant")


def json_type(v: Column, path: str) -> Column:
    """Type name of the scalar at ``path``: 'STRING', 'BIGINT', 'DECIMAL(3,1)', 'VOID'..."""
    return F.schema_of_variant(field(v, path))


def _is_integer_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\([0-9]+,0\)$")


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == F.lit("STRING"), F.lit(False))


def is_boolean(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == F.lit("BOOLEAN"), F.lit(False))


def is_integer(v: Column, path: str) -> Column:
    """A JSON number without a fractional part (``12``, ``12.0``, ``1.2e1``)."""
    t = json_type(v, path)
    d = F.try_variant_get(v, path, "double")
    return F.coalesce(
        _is_integer_type(t) | (t.isin(*_FLOAT_TYPES) & (d == F.floor(d))),
        F.lit(False),
    )


def is_digit_string_or_integer(v: Column, path: str) -> Column:
    """A string of ASCII digits or a JSON integer that fits a BIGINT."""
    t = json_type(v, path)
    s = F.try_variant_get(v, path, "string")
    fits = F.try_variant_get(v, path, "bigint").isNotNull()
    return F.coalesce(
        ((t == F.lit("STRING")) & s.rlike(DIGITS_TEXT) & fits) | (is_integer(v, path) & fits),
        F.lit(False),
    )


def is_decimal(v: Column, path: str) -> Column:
    """A JSON number, or a string holding a decimal number."""
    t = json_type(v, path)
    s = F.try_variant_get(v, path, "string")
    return F.coalesce(
        _is_integer_type(t)
        | t.startswith("DECIMAL")
        | t.isin(*_FLOAT_TYPES)
        | ((t == F.lit("STRING")) & s.rlike(DECIMAL_TEXT)),
        F.lit(False),
    )


def is_array(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>").isNotNull()


def failing_fields(checks: list[tuple[str, Column]]) -> Column:
    """Sorted names of the checks that are false; each name stands for one check."""
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in sorted(checks, key=lambda c: c[0])]))
