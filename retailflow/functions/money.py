"""Exact decimal arithmetic for monetary amounts, with no floating-point conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from retailflow.schema import MONEY_SUM


def to_money(amount: Column) -> Column:
    """Cast to `MONEY_SUM`, the type of derived amounts, rounding half away from zero to cents."""
    return amount.cast(MONEY_SUM)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero, e.g. after an outer join or an empty aggregate."""
    return coalesce(value, lit(0))


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_SUM`, replacing null with 0.00."""
    return to_money(coalesce_zero(amount))


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts as `MONEY_SUM`, returning 0.00 if there are none."""
    return money_or_zero(F.sum(amount))


def subtotal(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Return quantity times unit price for a line item. The result may be zero or negative."""
    return to_money(col(quantity) * col(unit_price))


def prorate(amount: Column, part: Column, total: Column) -> Column:
    """Return `amount * part / total` rounded half away from zero; null unless `total` is positive.

    Decimal division already rounds its result, so rounding again to cents can be off by one cent.
    To avoid double rounding, the division is done in integer cents with the remainder removed first.
    """
    numerator = (amount * 200).cast("decimal(38,0)") * part
    divisor = total.cast("decimal(38,0)") * 2
    adjusted = numerator + when(numerator < 0, -total).otherwise(total)
    return when(total > 0, to_money((adjusted - adjusted % divisor) / divisor / 100))
