"""Measure expressions shared by the reports.

Ratios go through ``try_divide`` so that a zero denominator gives NULL instead
of failing an ANSI-mode query, and percentages are rounded half away from
zero, the usual commercial rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type in which money is added up: currency amounts have two decimals, unit prices up to four.
MONEY = "decimal(28,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def money(amount: Column | str) -> Column:
    """An amount rounded to four decimals; one of 10^24 or more, or one that is no number, fails the job."""
    exact = _col(amount).try_cast(MONEY)
    return F.when(exact.isNotNull() | _col(amount).isNull(), exact).otherwise(
        F.raise_error(F.concat(F.lit("no amount of money: "), _col(amount).cast("string"))).cast(MONEY))


def exact_sum(amount: Column | str) -> Column:
    """Sum of money as a double, the same in any order of the rows.

    Adding doubles makes 0.1 + 0.2 differ from 0.3, which splits ties in a ranking and
    lifts groups over a threshold they only reach. See :func:`money` for the limits.
    """
    return F.sum(money(amount)).cast("double")


def growth(current: Column | str, previous: Column | str) -> Column:
    """current / previous - 1; NULL when previous is NULL or zero."""
    return safe_ratio(current, previous) - F.lit(1.0)


def percent(numerator: Column | str, denominator: Column | str, digits: int | None = None) -> Column:
    """numerator / denominator x 100, optionally rounded half away from zero."""
    p = safe_ratio(numerator, denominator) * F.lit(100.0)
    return F.round(p, digits) if digits is not None else p


def line_profit(amount: Column | str, unit_cost: Column | str, quantity: Column | str) -> Column:
    """Sale amount minus unit cost times quantity; NULL when any part is NULL."""
    return _col(amount) - _col(unit_cost) * _col(quantity)


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")
