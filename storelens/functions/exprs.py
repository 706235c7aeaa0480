"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT = T.DecimalType(38, 2)
WHOLE = T.DecimalType(38, 0)


def amount(col: Column | str) -> Column:
    """A money value widened to DECIMAL(38,2), the type of every reported sum."""
    return F.col(col).cast(AMOUNT) if isinstance(col, str) else col.cast(AMOUNT)


def line_amount() -> Column:
    """unit_price * quantity of an invoice line, exact."""
    return F.col("unit_price") * F.col("quantity")


def _whole(col: Column, col_scale: int) -> Column:
    """A decimal or integer value with `col_scale` decimals as a whole number of units."""
    return (col.cast(T.DecimalType(38, col_scale)) * F.lit(10**col_scale)).cast(WHOLE)


def round_ratio(
    num: Column, den: Column, scale: int = 2, num_scale: int = 2, den_scale: int = 0
) -> Column:
    """num / den rounded to `scale` decimals, half away from zero, from the exact quotient.

    Decimal division in Spark keeps a limited number of digits, so rounding its
    result can round twice (x.xx4999995 -> x.xx5 -> up). Here both sides become
    whole numbers and the rounding is one exact integral division,
    q = (2|n| + d) div 2d, with the sign of n put back. `num_scale` and
    `den_scale` are the decimals each side carries (2 for money, 0 for counts).
    A zero, negative or NULL denominator gives NULL.
    """
    n = _whole(num, num_scale)
    d = _whole(den, den_scale)
    shift = scale - num_scale + den_scale
    if shift >= 0:
        n = (n * F.lit(10**shift)).cast(WHOLE)
    else:
        d = (d * F.lit(10**-shift)).cast(WHOLE)
    two = F.lit(2).cast(WHOLE)
    q = F.call_function("div", two * F.abs(n) + d, two * d).cast(WHOLE)
    signed = F.when(n < 0, -q).otherwise(q)
    out = (signed / F.lit(10**scale).cast(WHOLE)).cast(T.DecimalType(38, scale))
    return F.when(d > 0, out)


def percent_of(part: Column, whole: Column, part_scale: int = 0, whole_scale: int = 0) -> Column:
    """round(part * 100 / whole, 2), half away from zero; NULL when whole is 0."""
    return round_ratio(part * F.lit(100), whole, 2, part_scale, whole_scale)


def mean_2dp(total: Column, count: Column, total_scale: int = 2) -> Column:
    """Exact mean total / count rounded to 2 decimals; NULL when nothing was counted."""
    return round_ratio(total, count, 2, total_scale, 0)


def full_name(sep: str = "") -> Column:
    """first_name, separator, last_name; NULL when either part is NULL."""
    parts = [F.col("first_name"), F.col("last_name")]
    if sep:
        parts.insert(1, F.lit(sep))
    return F.concat(*parts)


def month_key(col: str = "invoice_date") -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(F.col(col), "yyyy-MM")


def month_index(col: str = "invoice_date") -> Column:
    """Months since year 0 (year * 12 + month - 1), for month arithmetic."""
    return F.year(F.col(col)) * 12 + F.month(F.col(col)) - 1


def months_before(as_of: dt.date | None, months: int) -> Column:
    """Midnight of `as_of` minus `months` calendar months, clamped to month end.

    `as_of=None` means the run date. The result is a TIMESTAMP_NTZ so it compares
    directly with invoice dates.
    """
    day = F.current_date() if as_of is None else F.lit(as_of)
    return F.add_months(day, -months).cast(T.TimestampNTZType())
