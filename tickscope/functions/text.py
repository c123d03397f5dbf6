"""Patterns and parsers for price text found in pages and staging files.

Saved pages are not valid JSON, so values are found by pattern, line by line:
no character class below matches a line break, so no match spans two lines.
Java regular expressions are used (``regexp_extract`` / ``rlike``); ``\\z``
anchors at the very end of the text, where ``$`` would also accept a final
line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from tickscope.schemas import CHANGE, PRICE

# First quoted price value: "price":"<text>" with no quote or line break inside.
QUOTED_PRICE = r'"price":"([^"\n]*)"'
# First dollar amount with a decimal point: $ digits-or-commas . digits.
DOLLAR_AMOUNT = r'\$([0-9,]*\.[0-9]*)'
# A valid price text: ASCII digits, at most one point, more digits, nothing else.
VALID_PRICE = r'\A[0-9]+\.?[0-9]*\z'
# A plain number: optional sign, digits, optional point and digits, optional exponent.
PLAIN_NUMBER = r'\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z'
# Optional page metrics, in the order they are reported.
METRIC_KEYS = ("percent_change_24h", "market_cap", "volume_24h")


def metric_pattern(key: str) -> str:
    """Raw text after the quoted key and colon, up to the next comma, colon or line end."""
    return '"' + key + r'":([^,:\n]*)'


def remove_first_comma(text: Column) -> Column:
    return F.regexp_replace(text, r'\A([^,]*),', "$1")


def is_valid_price(text: Column) -> Column:
    """True only for texts of the strict price form that also fit ``decimal(20,8)``."""
    return F.coalesce(text.rlike(VALID_PRICE) & parse_price(text).isNotNull(), F.lit(False))


def parse_price(text: Column) -> Column:
    """Value of a price text rounded half up to 8 places; NULL when it does not fit."""
    return text.try_cast(PRICE)


def parse_number(text: Column, dtype: DecimalType) -> Column:
    """A plain number (after trimming spaces) rounded half away from zero into ``dtype``; else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(DecimalType(38, dtype.scale)).try_cast(dtype))


def parse_change(text: Column) -> Column:
    """24-hour change to 4 places; NULL when unparsable or 1,000,000 or more in magnitude."""
    return parse_number(text, CHANGE)


def parse_whole(text: Column) -> Column:
    """A count (market cap, volume) rounded to a whole number; NULL outside the bigint range."""
    return parse_number(text, DecimalType(38, 0)).try_cast(LongType())
