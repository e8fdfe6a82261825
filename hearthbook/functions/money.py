"""Exact money expressions. Amounts stay decimal until the final output column."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.functions.statuses import SEGMENT_GOLD_MIN, SEGMENT_SILVER_MIN

LINE_TYPE = "decimal(38,8)"
AMOUNT_SUM_TYPE = "decimal(38,2)"


def line_value(quantity: str = "quantity", unit_price: str = "unit_price", discount_pct: str = "discount_pct") -> Column:
    """``quantity * unit_price * (1 - discount_pct / 100)``, exact and unrounded.

    Multiplying by ``(100 - discount)`` and then by ``0.01`` keeps every digit: the
    product has at most 8 decimal places, which ``decimal(38,8)`` holds.
    """
    gross = F.col(quantity) * F.col(unit_price) * (F.lit(100) - F.col(discount_pct))
    return (gross * F.lit(Decimal("0.01"))).cast(LINE_TYPE)


def exact_sum(col: str | Column, out_type: str = LINE_TYPE) -> Column:
    """Sum of a decimal column, 0 (not NULL) over no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(out_type)


def value_segment(spend: str | Column) -> Column:
    """Lifetime value segment from unrounded spend: Gold, Silver, Bronze or New."""
    s = F.col(spend) if isinstance(spend, str) else spend
    return (F.when(s >= SEGMENT_GOLD_MIN, "Gold")
            .when(s >= SEGMENT_SILVER_MIN, "Silver")
            .when(s > 0, "Bronze")
            .otherwise("New"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round half up at ``scale`` decimals in decimal arithmetic, returned as double."""
    return F.round(col.cast("decimal(38,10)"), scale).cast("double")
