"""Plain-text rendering of typed values, shared by the CSV and TSV sinks.

Decimals print in plain notation with all their scale digits (zero prints
``0.00000000``, never ``0E-8``); dates print as ``yyyy-MM-dd`` and event times
as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_decimal(col: Column, dtype: T.DecimalType) -> Column:
    """Plain-notation text of a decimal with exactly ``dtype.scale`` places."""
    if dtype.scale == 0:
        return col.cast("string")
    unscaled = F.abs(col) * F.lit(10 ** dtype.scale).cast(T.DecimalType(dtype.scale + 1, 0))
    digits = unscaled.cast(T.DecimalType(dtype.precision + 1, 0)).cast("string")
    # lpad also truncates, so pad only the short ones (values below 1)
    digits = F.when(F.length(digits) <= dtype.scale, F.lpad(digits, dtype.scale + 1, "0")).otherwise(digits)
    n = F.length(digits)
    whole = F.substring(digits, F.lit(1), n - dtype.scale)
    frac = F.substring(digits, n - dtype.scale + 1, F.lit(dtype.scale))
    sign = F.when(col < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, whole, F.lit("."), frac)


def render(col: str, dtype: T.DataType, null_text: str) -> Column:
    c = F.col(col)
    if isinstance(dtype, T.DecimalType):
        s = plain_decimal(c, dtype)
    elif isinstance(dtype, T.DateType):
        s = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.TimestampNTZType):
        s = F.substring(c.cast("string"), 1, 19)
    elif isinstance(dtype, T.TimestampType):
        s = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, T.BooleanType):
        s = F.when(c, F.lit("1")).when(~c, F.lit("0"))
    else:
        s = c.cast("string")
    return F.coalesce(s, F.lit(null_text))


def join_fields(schema: T.StructType, sep: str, null_text: str) -> Column:
    """One text line per row: every field rendered and joined by ``sep``, no quoting."""
    return F.concat_ws(sep, *[render(f.name, f.dataType, null_text) for f in schema.fields])
