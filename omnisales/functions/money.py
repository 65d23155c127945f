"""Exact money arithmetic.

Money is stored as doubles holding whole cents. Summing doubles depends on the
order of addition, which differs with the partitioning, so every aggregate goes
through 64-bit integer cents: the sums are exact, reproducible and as cheap as
any long sum inside whole-stage codegen. Results come back as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(amount: Column | str) -> Column:
    """A whole-cent double as a long number of cents (null stays null)."""
    return F.round(_col(amount) * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    """Long cents back to a euro double; exact for every whole-cent value."""
    return _col(cents) / F.lit(100.0)


def sum_money(amount: Column | str) -> Column:
    """Exact sum of whole-cent amounts as a long of cents; null over no values."""
    return F.sum(to_cents(amount))


def rounded_quotient(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded to a whole number, halves away from zero.

    Both sides are integers. The division runs in decimal with 18 fractional
    digits, so the result is exact for any denominator below 10**18.
    """
    n = _col(numerator).cast("decimal(20,0)")
    d = _col(denominator).cast("decimal(20,0)")
    return F.when(_col(denominator) != 0, F.round(n / d, 0).cast("long"))


def mean_money(sum_cents: Column | str, count: Column | str) -> Column:
    """Mean of whole-cent amounts from their cents sum and count, to 2 places.

    Halves round away from zero; null when the count is 0 or the sum is null.
    """
    return from_cents(rounded_quotient(sum_cents, count))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Plain double ratio, null when the denominator is 0 or null."""
    d = _col(denominator)
    return F.when(d != 0, _col(numerator).cast("double") / d.cast("double"))
