"""Money arithmetic: exact decimal totals, profit and truncated averages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import MONEY_TOTAL

# The dashboard's profit is a flat share of sales; the one published card pair
# (159.60K profit on 456.00K sales) is exactly 35 %.
DEFAULT_MARGIN = Decimal("0.35")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_total(c: Column | str) -> Column:
    """A money value widened to DECIMAL(38,2)."""
    return _col(c).cast(MONEY_TOTAL)


def profit(sales: Column | str, margin: Decimal = DEFAULT_MARGIN) -> Column:
    """Sales times the margin, rounded half up to cents, as DECIMAL(38,2)."""
    return F.round(_col(sales) * F.lit(margin), 2).cast(MONEY_TOTAL)


def truncated_average(total: Column | str, count: Column | str, scale: int = 6) -> Column:
    """``total / count`` cut toward zero to ``scale`` decimals, as DECIMAL(38, scale).

    Plain decimal division rounds, so the total is scaled up and divided
    integrally (``div`` truncates toward zero), then scaled back exactly.  A
    zero count or a NULL total gives NULL.
    """
    scaled = _col(total) * F.lit(10**scale)
    units = F.call_function("div", scaled, F.nullif(_col(count), F.lit(0)))
    step = F.lit(Decimal(1).scaleb(-scale))
    return (units.cast("decimal(38,0)") * step).cast(f"decimal(38,{scale})")


def share(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as a double; NULL when either is NULL or the whole is 0."""
    return F.try_divide(_col(part).cast("double"), F.nullif(_col(whole).cast("double"), F.lit(0.0)))
