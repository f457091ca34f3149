"""Arithmetic on monetary amounts stored as doubles."""

from __future__ import annotations


def is_finite(number: str) -> str:
    """Return false for either infinity and for NaN (which Spark orders above infinity), and null for null input."""
    return f"(abs({number}) < double('Infinity'))"


def round_cents(amount: str) -> str:
    """Round to cents. Fall back to Spark's string-based `round(amount, 2)` only near a half cent or for huge values."""
    cents = f"(({amount}) * 100)"
    use_fast_path = f"abs({cents} - rint({cents})) < 0.49d AND abs({cents}) < 1e12d"
    # Adding zero normalizes -0.0 to 0.0.
    return f"if({use_fast_path}, rint({cents}) / 100 + 0, round({amount}, 2))"


def sum_money(amount: str, where: str = "true") -> str:
    """Sum amounts that are already rounded to cents. Return null if there are none, and NaN if any is NaN.

    Summing whole cents keeps every partial sum exact up to 2^53 cents, so the total does not depend on task
    completion order, and totals from different aggregation paths reconcile to the cent.
    """
    return f"(sum(if({where}, rint({amount} * 100), NULL)) / 100)"


def sum_money_or_zero(amount: str, where: str = "true") -> str:
    """Like `sum_money`, but return 0 instead of null when there are no amounts."""
    return f"coalesce({sum_money(amount, where)}, 0)"
