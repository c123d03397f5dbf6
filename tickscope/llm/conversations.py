"""Repair of conversations whose turns are damaged or out of turn.

A sound conversation has the role initials ``(s?(ua)+)?``: perhaps a system turn,
then user and assistant in turn, ending with the assistant; or no turn at all.
``find_repairs`` finds the cheapest edits that bring a conversation there:

=======  ====  ==========================================================
edit     cost  meaning
=======  ====  ==========================================================
Keep     0     the turn stays
Rerole   2     the turn stays with the role user or assistant
Delete   3     the turn goes; blank and duplicate turns always do
Insert   2     an empty user or assistant turn is added
=======  ====  ==========================================================

A truncated turn that stays costs 1 more. The turns are aligned with the role
string of every length that could be cheapest (Wagner-Fischer). As all these
strings end alike, one table over their endings serves them all. A quick repair
gives a first cost, and only the band of the table that can be as cheap is filled
(Ukkonen). The edits are traced back for every length of the least cost, and the
audit, their initials in order, that comes first in ASCII wins.

Faults are judged in the order of turns, the first of each turn counts: *blank* (no
character but space and U+0009 to U+000D), *duplicate* (role and text seen
earlier), *truncated* (the last other character is not ``.``, ``!`` or ``?``).

NULL roles and texts read as one space, NULL turn numbers come first, equal
numbers are ordered by role and a digest of the text, and rows with a NULL
``conv_id`` form one conversation. Other columns are ignored. An empty table
gives an empty result.

Only digests of the turns are sorted per conversation, some 60 bytes a turn; texts
meet their repaired turns in a join that also spreads a very long conversation.
Alignment takes time in proportion to turns times cost: a tenth of a second for 400 turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 60
ROLES = {"u": "user", "a": "assistant"}

REPAIRS = pa.schema([
    ("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
    ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
    ("turns", pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string()), ("key", pa.binary())])))])
REPAIRS_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
               "audit string, turns array<struct<edit string, role string, key binary>>")


def quick_cost(rows: list[tuple[str, bool, bool]]) -> int:
    """Cost of a sound repair that inserts a turn wherever the expected role is missing."""
    cost, due, started, pairs = 0, "u", False, False
    for initial, bad, cut in rows:
        if bad:
            cost += DELETE
            continue
        cost += TRUNCATED * cut
        if initial == "s" and not started:
            started = True
            continue
        if initial not in ROLES:
            cost += REROLE
            initial = due
        elif initial != due:
            cost += INSERT
        started = pairs = True
        due = "a" if initial == "u" else "u"
    if started and not pairs:
        return cost + 2 * INSERT
    return cost + INSERT * (due == "a")


def cheapest_edits(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Least cost and audit for turns given as (role initial, must be deleted, truncated)."""
    n = len(rows)
    most = quick_cost(rows)
    down, up = most // DELETE, most // INSERT

    # ends[i][k - low[i]]: cost of aligning turns i, i+1, … with the last k roles of "…uaua"
    low = [max(0, n - i - down) for i in range(n + 1)]
    ends: list[list[int]] = [[] for _ in range(n + 1)]

    def cost_of(i: int, k: int) -> int:
        at = k - low[i]
        return ends[i][at] if 0 <= at < len(ends[i]) else NEVER

    def match(i: int, k: int) -> int:
        initial, bad, cut = rows[i]
        return NEVER if bad else TRUNCATED * cut + (0 if initial == "ua"[k % 2] else REROLE)

    ends[n] = [INSERT * k for k in range(up + 1)]
    for i in range(n - 1, -1, -1):
        here, before = ends[i], NEVER
        for k in range(low[i], n - i + up + 1):
            before = min(before + INSERT, cost_of(i + 1, k) + DELETE,
                         cost_of(i + 1, k - 1) + match(i, k) if k else NEVER)
            here.append(before)

    def trace(i: int, k: int) -> str:
        audit = []
        while i < n or k:
            cost = cost_of(i, k)
            if i < n and cost == cost_of(i + 1, k) + DELETE:
                audit.append("D")
                i += 1
            elif k and cost == cost_of(i, k - 1) + INSERT:
                audit.append("I")
                k -= 1
            else:
                audit.append("K" if rows[i][0] == "ua"[k % 2] else "R")
                i, k = i + 1, k - 1
        return "".join(audit)

    # (cost, turns deleted before a kept system turn or None, length of the rest)
    found = [(cost_of(0, k), None, k) for k in range(low[0] + low[0] % 2, n + up + 1, 2)]
    for m, (initial, bad, cut) in enumerate(rows):
        if m > down:
            break
        if initial == "s" and not bad:
            first = DELETE * m + TRUNCATED * cut
            found += [(first + cost_of(m + 1, k), m, k)
                      for k in range(max(2, low[m + 1] + low[m + 1] % 2), n - m - 1 + up + 1, 2)]
    least = min(cost for cost, _, _ in found)
    return least, min(trace(0, k) if m is None else "D" * m + "K" + trace(m + 1, k)
                      for cost, m, k in found if cost == least)


def _repair(conv_id: int | None, turns: list[tuple]) -> tuple:
    """One conversation's row of ``REPAIRS``; ``turns`` hold (conv_id, turn, role, key, blank, cut)."""
    seen: set[bytes] = set()
    rows, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, key, blank, cut in turns:
        fault = "blank" if blank else "duplicate" if key in seen else "truncated" if cut else None
        seen.add(key)
        if fault:
            faults[fault] += 1
        rows.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {t[1] for t in turns if t[1] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = cheapest_edits(rows)
    repaired, at = [], 0
    left = len(audit) - audit.count("D")
    for edit in audit:
        if edit != "D":
            role = turns[at][2] if edit == "K" else ROLES["ua"[left % 2]]
            repaired.append({"edit": edit, "role": role, "key": None if edit == "I" else turns[at][3]})
            left -= 1
        at += edit != "I"
    return conv_id, gaps, *faults.values(), illegal, cost, audit, repaired


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    done: list[tuple] = []
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        done.append(_repair(conv_id, list(turns)))
        if len(done) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), REPAIRS)], schema=REPAIRS)
            done = []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), REPAIRS)], schema=REPAIRS)


def _read_turns(turns: DataFrame) -> DataFrame:
    """The four columns, NULLs as one space, and a ``key`` that equal roles and texts share."""
    space = F.lit(" ")
    filled = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                          F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    parts = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return filled.withColumn("key", F.unhex(F.md5(parts)))


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``gaps`` counts turn numbers missing between the least and the greatest,
    ``blank``, ``duplicate`` and ``truncated`` the faulty turns, ``illegal`` the neighbours
    that may not follow each other; ``cost`` and ``audit`` tell the cheapest edits, and
    ``turns`` holds the repaired turns in order, each with its edit, role and text key.
    """
    shown = F.rtrim("text", F.lit(WHITE))
    codes = _read_turns(turns).select(
        "conv_id", "turn", "role", "key", (shown == "").alias("blank"),
        (~F.right(shown, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    ordered = codes.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "key")
    return ordered.mapInArrow(_repair_sorted, REPAIRS_DDL)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), role, text and edit (K, R or I)."""
    texts = _read_turns(turns).groupBy("conv_id", "key").agg(F.first("text").alias("text")).withColumnRenamed("conv_id", "_conv")
    kept = repairs.select("conv_id", F.posexplode("turns").alias("position", "t")).select(
        "conv_id", "position", "t.role", "t.edit", F.col("t.key").alias("_key"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_key") == F.col("key"))
    return kept.join(texts, same, "left").select(
        "conv_id", "position", "role", F.coalesce("text", F.lit("")).alias("text"), "edit")
