"""Parsing staged CSV lines into ticks, with a reason for every rejected line.

One narrow pass of built-in string functions: a line loses one trailing
carriage return and splits on commas (no quoting); missing trailing fields
are empty. A line is rejected when it is empty, has more than five fields,
has a time not written exactly as ``yyyy-MM-dd HH:mm:ss``, or has an invalid
price. Unparsable optional metrics become NULL and the tick is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.text import is_valid_price, parse_change, parse_price, parse_whole

TIME_TEXT = r'\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z'


def strict_time(text: Column) -> Column:
    """The wall-clock time of ``yyyy-MM-dd HH:mm:ss`` text; NULL for any other form or an invalid date."""
    def part(start: int, n: int) -> Column:
        return F.substring(text, start, n).cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                    F.substring(text, 18, 2).cast("decimal(8,6)"))
    return F.when(text.rlike(TIME_TEXT), made)


def _optional(field: Column, parse) -> Column:
    return F.when(F.coalesce(field, F.lit("")) != "", parse(field))


def parse_staged_lines(lines: DataFrame) -> DataFrame:
    """Adds the parsed tick fields, ``accepted`` and ``reason`` (NULL when accepted)."""
    body = F.regexp_replace(F.col("line"), r'\r\z', "")
    fields = F.split(body, ",", -1)
    def f(i: int) -> Column:
        return F.try_element_at(fields, F.lit(i))

    n = F.size(fields)
    ts = strict_time(F.coalesce(f(1), F.lit("")))
    price_text = F.coalesce(f(2), F.lit(""))
    price_ok = is_valid_price(price_text)
    reason = (F.when(body == "", F.lit("empty line"))
              .when(n > 5, F.lit("more than five fields"))
              .when(ts.isNull(), F.lit("invalid timestamp"))
              .when(~price_ok, F.lit("invalid price")))
    return lines.select(
        "*",
        ts.alias("timestamp"),
        F.when(price_ok, parse_price(price_text)).alias("price_usd"),
        _optional(f(3), parse_change).alias("change_24h"),
        _optional(f(4), parse_whole).alias("market_cap"),
        _optional(f(5), parse_whole).alias("volume_24h"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )
