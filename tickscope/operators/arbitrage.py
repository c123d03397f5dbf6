"""Stretches of time in which one venue sells for less than another one buys.

A quote holds until its venue's next one, for a limited time at most. Time is cut into slices;
a quote goes to every slice that it can reach, and one pass over a slice keeps the
lowest and the highest quote at hand. Windows that touch the border of a slice are joined afterwards:
there are two at most per slice, so their number follows the calendar, not the ticks.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.timecols import EPOCH_NTZ
from tickscope.operators._common import PRICE, TS

SLICE_VALIDITIES = 4  # a slice is this many times as long as a quote may hold
PIECE = ("low bigint, high bigint, moment bigint, spread double, buy_price decimal(20,8), buy_exchange_id bigint, "
         "sell_price decimal(20,8), sell_exchange_id bigint")


def _pieces(quotes: list[tuple], begin: int, end: int, validity: int, least_percent: int) -> list[list]:
    """Windows within one slice: first moment, end, and moment, spread, price and venue of the best deal.

    ``quotes`` are moment, venue and price in order of moment and id, so of a venue's quotes at the same
    moment the one with the greatest id counts. Spreads are quotients of
    whole numbers, so equal ones compare as equal and the first moment wins.
    """
    moments = sorted({begin, end} | {m for at, _, _ in quotes for m in (at, at + validity) if begin < m < end})
    current: dict[int, tuple] = {}
    lowest: list[tuple] = []
    highest: list[tuple] = []
    found: list[list] = []
    taken = 0

    def best(heap: list[tuple], now: int) -> tuple | None:
        while heap and (current[heap[0][1]] != heap[0][2] or heap[0][2][0] + validity <= now):
            heappop(heap)
        return heap[0] if heap else None

    for now, until in zip(moments, moments[1:]):
        while taken < len(quotes) and quotes[taken][0] <= now:
            at, venue, price = quotes[taken]
            current[venue] = (at, taken, price)
            heappush(lowest, (price, venue, current[venue]))
            heappush(highest, (-price, venue, current[venue]))
            taken += 1
        low, high = best(lowest, now), best(highest, now)
        if low is None:
            continue
        buy, sell = int(low[0].scaleb(8)), int(-high[0].scaleb(8))
        if 100 * (sell - buy) < least_percent * buy:
            continue
        deal = [now, 100 * (sell - buy) / buy, low[0], low[1], -high[0], high[1]]
        if found and found[-1][1] == now:
            found[-1][1] = until
            if deal[1] > found[-1][3]:
                found[-1][2:] = deal
        else:
            found.append([now, until, *deal])
    return found


def arbitrage_windows(ticks: DataFrame, venues: DataFrame, validity_seconds: int = 300, least_percent: int = 1) -> DataFrame:
    """Longest unbroken windows whose spread between the lowest and highest holding quote is ``least_percent`` or more.

    Quotes of 0 or less and of unknown venues don't count. Prices, venues and spread are those of the
    first moment of the window's greatest spread; ties go to the smallest venue id.
    """
    validity = validity_seconds * 1_000_000
    length = SLICE_VALIDITIES * validity
    known = venues.select(F.col("id").alias("exchange_id")).distinct()
    quotes = (ticks.where(F.col(PRICE) > 0).join(known, "exchange_id", "left_semi")
              .select("id", "exchange_id", PRICE, F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col(TS)).alias("at")))
    first, last = (F.floor(c / F.lit(length)).cast("bigint") for c in (F.col("at"), F.col("at") + F.lit(validity - 1)))
    quotes = quotes.withColumn("slice", F.explode(F.sequence(first, last)))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for number, held in groupby(rows, key=lambda row: row[0]):
            begin = number * length
            found = _pieces([row[1:] for row in held], begin, begin + length, validity, least_percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names)

    money = pa.decimal128(20, 8)
    kinds = (*[pa.int64()] * 3, pa.float64(), money, pa.int64(), money, pa.int64())
    names = [column.split()[0] for column in PIECE.split(", ")]
    pieces = (quotes.repartition("slice").sortWithinPartitions("slice", "at", "id")
              .select("slice", "at", "exchange_id", PRICE).mapInArrow(sweep, PIECE))
    touches = (F.col("low") % length == 0) | (F.col("high") % length == 0)
    in_time = Window.orderBy("low")
    border = (pieces.where(touches).withColumn("new", F.coalesce(F.col("low") != F.lag("high").over(in_time), F.lit(True)))
              .withColumn("window", F.sum(F.col("new").cast("int")).over(in_time)))
    deal = F.struct("spread", (-F.col("moment")).alias("earlier"), "buy_exchange_id", "buy_price", "sell_exchange_id", "sell_price")
    joined = border.groupBy("window").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max(deal).alias("deal")).drop("window")
    found = pieces.where(~touches).select("low", "high", deal.alias("deal")).unionAll(joined)
    time = lambda c: F.timestamp_add("MICROSECOND", F.col(c), F.expr(EPOCH_NTZ))
    return found.select(time("low").alias("window_start"), time("high").alias("window_end"), "deal.buy_exchange_id", "deal.buy_price",
                        "deal.sell_exchange_id", "deal.sell_price", F.col("deal.spread").alias("spread_percent"))
