"""Declared schemas of the price tables.

One ``StructType`` per table, so every read binds columns by name and type
instead of inferring them. Event times are zoneless wall-clock times
(``timestamp_ntz``); audit instants (``created_at``, ``updated_at``,
``triggered_at``) are ``timestamp``. Prices are ``decimal(20,8)``.

A column that may not be NULL is declared so; its metadata holds the other rules:
``unique``, ``domain`` (the values allowed), ``max_length`` in characters and
``references`` (the table whose ``id`` it names). ``operators.quality`` checks them.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(20, 8)
CHANGE = T.DecimalType(10, 4)
MEAN = T.DecimalType(24, 12)
RETURN = T.DecimalType(30, 12)
MEAN_RETURN = T.DecimalType(34, 16)
MARKET_CAP_MEAN = T.DecimalType(33, 12)


def _f(name: str, dtype: T.DataType, nullable: bool = True, **rules: object) -> T.StructField:
    return T.StructField(name, dtype, nullable, rules or None)


PRICE_TICKS = T.StructType([
    _f("id", T.LongType(), False, unique=True),
    _f("timestamp", T.TimestampNTZType(), False),
    _f("price_usd", PRICE, False),
    _f("change_24h", CHANGE),
    _f("market_cap", T.LongType()),
    _f("volume_24h", T.LongType()),
    _f("created_at", T.TimestampType()),
])

VENUE_TICKS = T.StructType([
    _f("id", T.LongType(), False, unique=True),
    _f("exchange_id", T.LongType(), False, references="exchanges"),
    _f("timestamp", T.TimestampNTZType(), False),
    _f("price_usd", PRICE, False),
    _f("volume_24h", T.LongType()),
    _f("created_at", T.TimestampType()),
])

EXCHANGES = T.StructType([
    _f("id", T.LongType(), False, unique=True),
    _f("name", T.StringType(), False, unique=True, max_length=100),
    _f("website_url", T.StringType(), max_length=255),
    _f("api_endpoint", T.StringType(), max_length=255),
    _f("is_active", T.BooleanType()),
    _f("created_at", T.TimestampType()),
    _f("updated_at", T.TimestampType()),
])

CAPTURES = T.StructType([
    _f("capture_id", T.LongType(), False),
    _f("url", T.StringType(), False),
    _f("fetched_at", T.TimestampNTZType(), False),
    _f("html", T.StringType(), False),
])

STAGED_LINES = T.StructType([
    _f("batch_id", T.LongType(), False),
    _f("line_no", T.IntegerType(), False),
    _f("line", T.StringType(), False),
])

PRICE_ALERTS = T.StructType([
    _f("id", T.LongType(), False, unique=True),
    _f("alert_type", T.StringType(), False, domain=["ABOVE", "BELOW"]),
    _f("target_price", PRICE, False),
    _f("is_active", T.BooleanType()),
    _f("created_at", T.TimestampType()),
    _f("triggered_at", T.TimestampType()),
])

DAILY_SUMMARIES = T.StructType([
    _f("id", T.LongType(), False, unique=True),
    _f("date", T.DateType(), False, unique=True),
    _f("opening_price", PRICE, False),
    _f("closing_price", PRICE, False),
    _f("highest_price", PRICE, False),
    _f("lowest_price", PRICE, False),
    _f("average_price", PRICE, False),
    _f("total_volume", T.LongType()),
    _f("price_change", CHANGE),
    _f("price_change_percent", CHANGE),
    _f("created_at", T.TimestampType()),
])

COLLECTION_LOGS = T.StructType([
    _f("id", T.LongType(), False),
    _f("batch_id", T.LongType()),
    _f("collection_time", T.TimestampNTZType(), False),
    _f("status", T.StringType(), False),
    _f("error_message", T.StringType()),
    _f("records_processed", T.IntegerType()),
    _f("execution_time_seconds", T.DecimalType(10, 3)),
])

CAPTURE_REJECTS = T.StructType([
    _f("capture_id", T.LongType()),
    _f("url", T.StringType()),
    _f("fetched_at", T.TimestampNTZType()),
    _f("price_raw", T.StringType()),
    _f("reason", T.StringType()),
])

STAGED_REJECTS = T.StructType([
    _f("batch_id", T.LongType()),
    _f("line_no", T.IntegerType()),
    _f("line", T.StringType()),
    _f("reason", T.StringType()),
])

REMOVED_TICKS = T.StructType([
    *[T.StructField(f.name, f.dataType) for f in PRICE_TICKS.fields],
    _f("batch_id", T.LongType()),
    _f("capture_id", T.LongType()),
    _f("line_no", T.IntegerType()),
    _f("reason", T.StringType()),
])

# The five positional fields of one staging CSV line.
TICK_CSV = T.StructType([
    _f("timestamp", T.TimestampNTZType()),
    _f("price_usd", PRICE),
    _f("change_24h", CHANGE),
    _f("market_cap", T.LongType()),
    _f("volume_24h", T.LongType()),
])

TABLES: dict[str, T.StructType] = {
    "price_ticks": PRICE_TICKS,
    "venue_ticks": VENUE_TICKS,
    "exchanges": EXCHANGES,
    "captures": CAPTURES,
    "staged_lines": STAGED_LINES,
    "price_alerts": PRICE_ALERTS,
    "daily_summaries": DAILY_SUMMARIES,
    "collection_logs": COLLECTION_LOGS,
    "capture_rejects": CAPTURE_REJECTS,
    "staged_rejects": STAGED_REJECTS,
    "removed_ticks": REMOVED_TICKS,
}

# The daily measures a summary row carries, in table order.
SUMMARY_MEASURES = [
    "opening_price", "closing_price", "highest_price", "lowest_price",
    "average_price", "total_volume", "price_change", "price_change_percent",
]
