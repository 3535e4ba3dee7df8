from pyspark.sql import Column
from pyspark.sql import functions as F

from pricegap.functions._util import as_col

MONEY_TYPE = "decimal(10,2)"


def to_money(c, money_type: str = MONEY_TYPE) -> Column:
    """Read a raw price text as a two-place decimal.

    Outer white space is ignored, a sign, a leading dot and an exponent are accepted, extra
    decimals round half up. Text that does not parse (empty, ``1,50``, ``$3``, ``NaN``, words)
    or whose rounded magnitude does not fit ``decimal(10,2)`` gives NULL, never an error.
    """
    return as_col(c).try_cast(money_type)


def abs_diff(a, b) -> Column:
    """``|b - a|`` in exact decimal arithmetic; the sign of the gap is dropped."""
    return F.abs(as_col(b) - as_col(a))


def percent_of(part, base) -> Column:
    """``part / base * 100`` in exact decimal arithmetic; a zero base gives NULL."""
    return F.try_divide(as_col(part), as_col(base)) * F.lit(100)


def round_half_up(c, scale: int) -> Column:
    """Round to ``scale`` places, ties away from zero (not banker's rounding)."""
    return F.round(as_col(c), scale)


def in_open_range(c, lo=None, hi=None) -> Column:
    """``lo < c < hi`` with either bound optional; a NULL anywhere drops the row."""
    c = as_col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c > F.lit(lo))
    if hi is not None:
        cond = cond & (c < F.lit(hi))
    return cond & c.isNotNull()
