"""Shared column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Money stays decimal end to end.  Ratios that are reported
rounded are computed exactly on integers and rounded once, half away from
zero: Spark's decimal division would first round the quotient to a limited
number of places, which can move a value that lies just below a half over it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.sources.schemas import MONEY_SUM

_WHOLE = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """Line revenue: price times quantity, exact; NULL when either is NULL."""
    return _col(price) * _col(quantity)


def money(c: str | Column) -> Column:
    """A money value in the reports' output type, decimal(20,2)."""
    return _col(c).cast(MONEY_SUM)


def month_label(ts: str | Column = "invoice_date") -> Column:
    """Calendar month as text, e.g. 2024-09."""
    return F.date_format(_col(ts), "yyyy-MM")


def year_label(ts: str | Column = "invoice_date") -> Column:
    """Four-digit year as text."""
    return F.date_format(_col(ts), "yyyy")


def month_name(ts: str | Column = "invoice_date") -> Column:
    """Full English month name, e.g. September."""
    return F.date_format(_col(ts), "MMMM")


def place_name(c: str | Column) -> Column:
    """A country or city in lower case without outer spaces, so that spellings differing only in these are one."""
    return F.lower(F.trim(_col(c)))


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def _hundredths(c: Column) -> Column:
    # Inputs are money (two places) or counts; scaled by 100 they are whole numbers.
    return (c * F.lit(100)).cast(_WHOLE)


def rounded_ratio(num: str | Column, den: str | Column, scale: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` are decimals with at most two places or integers.  The
    result is NULL when either is NULL or ``den`` is zero.
    """
    n = _hundredths(_col(num))
    d = _hundredths(_col(den))
    d = F.when(d != 0, d)
    x = n * F.lit(factor * 10 ** scale).cast(_WHOLE)
    q = F.call_function("div", x, d)
    r = x % d
    away = F.when(F.abs(r) * 2 >= F.abs(d), F.signum(x) * F.signum(d)).otherwise(F.lit(0.0))
    whole = (q + away.cast("long")).cast(_WHOLE)
    return (whole * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(20,{scale})")


def pct(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """Percentage ``100 * part / whole``, rounded half away from zero to ``scale`` places."""
    return rounded_ratio(part, whole, scale=scale, factor=100)


def mean_rounded(c: str | Column, scale: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half away from zero."""
    return rounded_ratio(F.sum(_col(c)), F.count(_col(c)), scale=scale)
