"""Order-line money measures, computed in decimal from parse to aggregate.

Doubles would change the rounded-up discount of a few lines (7% of 100.00
must be 7, not 8), so amounts never leave decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# Carriers that ship inside the home market; every other value is International.
DOMESTIC_CARRIERS = ("ECOMEXPRESS", "DELHIVERY", "XPRESSBEES", "BLUEDART")
RETURN_POLICY_DAYS = 15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_amount(qty, price) -> Column:
    return (_col(qty).cast("decimal(10,0)") * _col(price)).try_cast(MONEY)


def discount_amount(gross, pct) -> Column:
    """Smallest whole unit not below ``gross * pct / 100``, exact in decimal."""
    return F.ceil(_col(gross) * _col(pct) * F.lit(0.01).cast("decimal(3,2)")).try_cast(MONEY)


def net_amount(gross, discount, tax) -> Column:
    """Gross minus discount plus tax; null when any input is null."""
    return (_col(gross) - _col(discount) + _col(tax)).try_cast(MONEY)


def coupon_flag(c) -> Column:
    """1 when a coupon code is present, even an empty one; else 0."""
    return F.when(_col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0))


def return_flags(days, limit: int = RETURN_POLICY_DAYS) -> tuple[Column, Column]:
    """``(within_policy, is_late_return)``: both 0 when the day count is unknown."""
    d = _col(days)
    within = F.when(d <= limit, F.lit(1)).otherwise(F.lit(0))
    late = F.when(d > limit, F.lit(1)).otherwise(F.lit(0))
    return within, late


def carrier_group(c, domestic: tuple[str, ...] = DOMESTIC_CARRIERS) -> Column:
    return F.when(_col(c).isin(*domestic), F.lit("Domestic")).otherwise(F.lit("International"))


def money_sum(c) -> Column:
    """Sum of a money column widened so totals of very large tables cannot overflow."""
    return F.sum(_col(c)).cast(TOTAL)


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double; null when either is null or the whole is 0."""
    return F.try_divide(part.cast("double"), F.when(whole != 0, whole.cast("double")))
