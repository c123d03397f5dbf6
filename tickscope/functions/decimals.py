"""Exact decimal arithmetic as Spark projections.

Spark's decimal division rounds its quotient to the scale its type rules allow
(often 16 or 17 places) before any later ``round``, so rounding a quotient to a
fixed number of places can round twice and miss by one unit in the last place.
The helpers here instead work on the unscaled integers: the quotient of two
integers is taken exactly with ``%`` and an exact integral division, and the
last unit is decided by comparing twice the remainder with the divisor, which
is rounding half away from zero.

Each helper adds its steps as named intermediate columns of a DataFrame, so
every intermediate is computed once per row (Catalyst does not inline a
non-trivial expression that is used twice) and the plan stays small. All
steps are built-in expressions inside whole-stage codegen; overflow gives
NULL, never an error.
"""

from __future__ import annotations

import itertools
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_ids = itertools.count()


def _tmp(tag: str) -> str:
    return f"__{tag}_{next(_ids)}"


def _dec_lit(value: int) -> Column:
    """An integer literal typed as a decimal with just enough digits."""
    return F.lit(Decimal(value)).cast(DecimalType(len(str(abs(value))), 0))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unscaled(col: Column, scale: int, precision: int) -> Column:
    """``col * 10**scale`` as ``decimal(precision, 0)``; exact when ``col`` has at most ``scale`` places."""
    if scale == 0:
        return col.try_cast(DecimalType(precision, 0))
    return F.try_multiply(col, _dec_lit(10 ** scale)).try_cast(DecimalType(precision, 0))


def with_round_div(df: DataFrame, num: str, den: str, out: str, precision: int = 38) -> DataFrame:
    """Adds ``out``: the integer ``num / den`` rounded half away from zero.

    ``num`` and ``den`` name integral decimal columns. ``out`` is NULL when
    ``den`` is NULL or not positive, or on overflow.
    """
    a, r, q = _tmp("abs"), _tmp("rem"), _tmp("quot")
    dt = DecimalType(precision, 0)
    df = df.withColumn(a, F.abs(F.col(num)))
    df = df.withColumn(r, F.when(F.col(den) > 0, F.col(a) % F.col(den)))
    df = df.withColumn(q, F.try_divide(F.col(a) - F.col(r), F.col(den)).try_cast(dt))
    bump = F.when(F.col(r) * 2 >= F.col(den), 1).otherwise(0)
    mag = F.try_add(F.col(q), bump).try_cast(dt)
    signed = F.when(F.col(num) < 0, -mag).otherwise(mag)
    return df.withColumn(out, F.when(F.col(den) > 0, signed)).drop(a, r, q)


def with_from_unscaled(df: DataFrame, int_col: str, scale: int, out_type: DecimalType, out: str) -> DataFrame:
    """Adds ``out``: the decimal whose unscaled value at ``scale`` places is ``int_col``, as ``out_type``.

    The whole part and the last ``scale`` digits are handled apart so that no
    step exceeds Spark's 38-digit limit. NULL when ``out_type`` cannot hold it.
    """
    if scale == 0:
        return df.withColumn(out, F.col(int_col).try_cast(out_type))
    low, whole = _tmp("low"), _tmp("whole")
    p = 10 ** scale
    df = df.withColumn(low, F.col(int_col) % _dec_lit(p))
    df = df.withColumn(whole, F.try_divide(F.col(int_col) - F.col(low), _dec_lit(p)).try_cast(
        DecimalType(out_type.precision - out_type.scale, 0)))
    frac = F.col(low).cast(DecimalType(scale, 0)) * F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale, scale))
    return df.withColumn(out, (F.col(whole) + frac).try_cast(out_type)).drop(low, whole)


def with_exact_mean(df: DataFrame, total: str, count: str, in_scale: int, out_scale: int,
                    out_type: DecimalType, out: str, total_int_digits: int = 22) -> DataFrame:
    """Adds ``out``: ``total / count`` rounded half away from zero to ``out_scale`` places.

    ``total`` is a decimal sum with ``in_scale`` places (``out_scale >= in_scale``)
    and ``count`` a positive integer. For non-negative values half away from
    zero and half up agree.
    """
    n, d, q = _tmp("num"), _tmp("den"), _tmp("q")
    num = unscaled(F.col(total), in_scale, total_int_digits + in_scale)
    if out_scale > in_scale:
        num = unscaled(num, out_scale - in_scale, total_int_digits + out_scale)
    df = df.withColumn(n, num).withColumn(d, F.col(count).cast(DecimalType(20, 0)))
    df = with_round_div(df, n, d, q)
    return with_from_unscaled(df, q, out_scale, out_type, out).drop(n, d, q)


def with_ratio(df: DataFrame, num: Column | str, den: Column | str, in_scale: int, out_scale: int,
               result_scale: int, out_type: DecimalType, out: str, num_int_digits: int = 13) -> DataFrame:
    """Adds ``out``: ``num / den`` rounded half away from zero to ``out_scale`` places.

    The rounded ratio's unscaled integer is read at ``result_scale`` places,
    so ``result_scale = out_scale - 2`` gives 100 times the ratio (a percent).
    ``num`` and ``den`` have ``in_scale`` places; ``out`` is NULL unless
    ``den > 0``.
    """
    n, d, q = _tmp("rnum"), _tmp("rden"), _tmp("rq")
    nn = unscaled(unscaled(_col(num), in_scale, num_int_digits + in_scale), out_scale,
                  num_int_digits + in_scale + out_scale)
    df = df.withColumn(n, nn).withColumn(d, unscaled(_col(den), in_scale, num_int_digits + in_scale))
    df = with_round_div(df, n, d, q)
    return with_from_unscaled(df, q, result_scale, out_type, out).drop(n, d, q)
