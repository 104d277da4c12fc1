"""Lenient casts for raw strings: surrounding whitespace is ignored, and invalid values become null instead of raising.

Spark's casts accept values that are invalid in the feeds (``NaN``, ``12d``, the date ``2019``), so a regex validates
the input first. This also avoids the cost of the cast throwing and catching an exception for every malformed value.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import strip

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_SHORT_DECIMAL_PATTERN = r"\A[0-9]{1,18}+(?:\.[0-9]*+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ]|\z)"
_COMMON_BOOLEAN_LITERALS = ("True", "False", "true", "false")


def _match_or_strip(text: Column, pattern: str) -> Column:
    """Return the raw text if it matches, else the stripped text if that does. Raw matches skip the stripping cost."""
    stripped = strip(text)
    return F.when(text.rlike(pattern), text).when(stripped.rlike(pattern), stripped)


def to_double(text: Column) -> Column:
    """Parse a finite double with optional sign, fraction and exponent."""
    stripped = strip(text)
    number = stripped.try_cast("double")
    is_finite = stripped.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf)
    return F.when(text.rlike(_SHORT_DECIMAL_PATTERN), text.try_cast("double")).when(
        is_finite, number
    )


def to_int(text: Column) -> Column:
    """Parse a decimal and truncate toward zero (``5.0`` becomes 5). Return null on 32-bit overflow."""
    return _match_or_strip(text, _DECIMAL_PATTERN).try_cast("double").try_cast("int")


def to_bigint(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer. Fractions are rejected because these values are identifiers."""
    return _match_or_strip(text, _INTEGER_PATTERN).try_cast("bigint")


def to_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring any trailing time or time zone to preserve the local date."""
    return _match_or_strip(text, _DATE_PATTERN).try_cast("date")


def to_boolean(text: Column) -> Column:
    """Parse ``true``, ``t``, ``yes``, ``y``, ``1`` and their false counterparts, case-insensitively."""
    return (
        F.when(text.isin(*_COMMON_BOOLEAN_LITERALS), text)
        .otherwise(strip(text))
        .try_cast("boolean")
    )


_CONVERTERS = {
    "double": to_double,
    "int": to_int,
    "bigint": to_bigint,
    "date": to_date,
    "boolean": to_boolean,
}


def convert(text: Column, type_name: str) -> Column:
    """Convert text to the named type; ``string`` returns it unchanged."""
    return text if type_name == "string" else _CONVERTERS[type_name](text)
