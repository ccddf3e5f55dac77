"""Parsing of catalog text fields as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.  NaN,
# infinities, exponents and empty text are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
CLOUD_KEY = "eo:cloud_cover"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(text) -> Column:
    """Text without leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_decimal(text) -> Column:
    """A finite decimal number from text, surrounding white space ignored; else null."""
    t = strip_ws(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def prop(properties, key: str) -> Column:
    """``properties[key]``, null when the key is absent."""
    return F.try_element_at(_col(properties), F.lit(key))


def cloud_cover(properties="properties") -> Column:
    """The ``eo:cloud_cover`` property as a number, null when absent or not a number."""
    return parse_decimal(prop(properties, CLOUD_KEY))


def date_from_path(path) -> Column:
    """Midnight of the first run of eight ASCII digits in a path read as yyyyMMdd.

    Null when there is no such run or it is no calendar date.
    """
    digits = F.regexp_extract(_col(path), r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd"))).cast("timestamp_ntz")
