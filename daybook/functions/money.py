"""Exact decimal arithmetic for money.

Floating-point sums depend on the order of addition, and therefore on partitioning. Decimals give
deterministic results. Ties round away from zero (HALF_UP).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from daybook.schema import MONEY


def round_to_cents(amount: str) -> Column:
    """Round a decimal amount to two places."""
    return expr(f"cast({amount} AS {MONEY})")


def rounded_mean(total: str, count: str, places: int = 2) -> Column:
    """Divide a decimal total by a count without double rounding.

    Decimal division rounds its last digit, which can push the quotient up to a tie. Subtracting
    the remainder first truncates the quotient to `places` + 1 decimals, so the division is exact.
    """
    amount = f"cast({total} AS decimal(36,8))"
    modulus = f"({count}) * 0.{'0' * places}1"
    return expr(
        f"round(try_divide({amount} - try_mod({amount}, {modulus}), {count}), {places})"
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded ratio of two amounts, or null if `denominator` is null or zero."""
    return expr(
        f"try_divide(cast({numerator} AS double), cast({denominator} AS double))"
    )


def percent_change(current: str, previous: str) -> Column:
    """Return the percentage change from `previous` to `current`."""
    return ratio(f"100 * ({current} - {previous})", previous)
