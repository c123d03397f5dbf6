"""Price extraction from saved quote pages.

One narrow stage of regular-expression functions over the page text; nothing
is collected and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.functions.text import (
    DOLLAR_AMOUNT, METRIC_KEYS, QUOTED_PRICE, is_valid_price, metric_pattern, parse_change, parse_price,
    parse_whole, remove_first_comma,
)


def price_text(html):
    """Raw price text of a page, NULL when there is none.

    The first quoted ``"price":"..."`` value; only when that is absent or
    empty, the first dollar amount with a decimal point, without its ``$``
    and without its first comma. A non-empty but invalid quoted value is kept
    (it does not fall back), so the page is later rejected.
    """
    primary = F.nullif(F.regexp_extract(html, QUOTED_PRICE, 1), F.lit(""))
    # a dollar match always holds its point, so an empty extract means no match
    dollar = F.nullif(F.regexp_extract(html, DOLLAR_AMOUNT, 1), F.lit(""))
    return F.coalesce(primary, remove_first_comma(dollar))


def extract_price(pages: DataFrame, key: str = "capture_id") -> DataFrame:
    """``(key, price_raw)`` for every page."""
    return pages.select(key, price_text(F.col("html")).alias("price_raw"))


def metric_texts(html):
    """Raw texts of the optional metrics: from after ``"key":`` to the next comma, colon or line end.

    A missing key gives an empty text, which parses to NULL like any other
    non-number, so one regular-expression pass per key suffices.
    """
    return {k: F.regexp_extract(html, metric_pattern(k), 1) for k in METRIC_KEYS}


def metric_columns(html):
    """Parsed ``change_24h``, ``market_cap`` and ``volume_24h``; NULL when absent or unparsable."""
    raw = metric_texts(html)
    return [
        parse_change(raw["percent_change_24h"]).alias("change_24h"),
        parse_whole(raw["market_cap"]).alias("market_cap"),
        parse_whole(raw["volume_24h"]).alias("volume_24h"),
    ]


def extract_metrics(pages: DataFrame, key: str = "capture_id") -> DataFrame:
    return pages.select(key, *metric_columns(F.col("html")))


def validate_price(df: DataFrame, text_col: str = "price_raw") -> DataFrame:
    """Adds ``accepted`` and ``price_usd`` (the value to 8 places when accepted, else NULL)."""
    t = F.col(text_col)
    ok = is_valid_price(t)
    return df.withColumn("accepted", ok).withColumn("price_usd", F.when(ok, parse_price(t)))
