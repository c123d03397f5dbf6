"""Plain-Python statements of the ingest rules, applied row by row to small tables."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

QUOTED = re.compile(r'"price":"([^"\n]*)"')
DOLLAR = re.compile(r'\$([0-9,]*\.[0-9]*)')
VALID = re.compile(r'[0-9]+\.?[0-9]*')
NUMBER = re.compile(r'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
TIME = re.compile(r'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def price_raw(html: str):
    m = QUOTED.search(html)
    if m and m.group(1):
        return m.group(1)
    m = DOLLAR.search(html)
    if m:
        return m.group(1).replace(",", "", 1) or None
    return None


def price_value(text):
    if text is None or not VALID.fullmatch(text):
        return None
    v = Decimal(text).quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP)
    return v if v < Decimal(10) ** 12 else None


def number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def change(text):
    v = number(text)
    if v is None:
        return None
    if abs(v) >= Decimal(10) ** 7:
        return None
    q = v.quantize(Decimal("1e-4"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 6 else None


def whole(text):
    v = number(text)
    if v is None or abs(v) >= Decimal(10) ** 20:
        return None
    q = int(v.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return q if INT64[0] <= q <= INT64[1] else None


def metric_text(html: str, key: str):
    m = re.search('"' + key + r'":([^,:\n]*)', html)
    return m.group(1) if m else None


def staged(line: str):
    """(accepted, fields) for one staged line."""
    body = line[:-1] if line.endswith("\r") else line
    if body == "":
        return False, None
    parts = body.split(",")
    if len(parts) > 5:
        return False, None
    parts += [""] * (5 - len(parts))
    ts = None
    if TIME.fullmatch(parts[0]):
        try:
            ts = dt.datetime.strptime(parts[0], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ts = None
    if ts is None:
        return False, None
    p = price_value(parts[1])
    if p is None:
        return False, None
    return True, (ts, p, _opt(parts[2], change), _opt(parts[3], whole), _opt(parts[4], whole))


def _opt(text: str, parse):
    return None if text == "" else parse(text)
