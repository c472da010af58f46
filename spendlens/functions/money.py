"""Money and ratio expressions.

Spend is summed exactly, never as doubles: summing 0.05 + 8.05 + 1.90 in binary floating point gives
10.000000000000002, which would cross a 10 EUR threshold. Every cost is first rounded half away
from zero to cents and aggregated as a whole number of cents in a 64-bit integer, which keeps the
sum exact whatever the row order or partitioning and lets Spark aggregate in fixed-width buffers
(a DECIMAL(28, 2) buffer is stored as a variable-length big integer and is about twice as slow).
Totals are turned back into DECIMAL(28, 2) euros once per group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Costs are held as DECIMAL(18, 2); Spark widens their sum to DECIMAL(28, 2).
COST_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def to_cents(cost: Column | str) -> Column:
    """A cost rounded half away from zero to cents; NULL, NaN, infinite or out-of-range values give NULL."""
    return F.col(cost).try_cast(COST_TYPE) if isinstance(cost, str) else cost.try_cast(COST_TYPE)


def whole_cents(cost: Column | str) -> Column:
    """A cost as a BIGINT number of cents, rounded half away from zero; NULL when unusable.

    The rounding is that of a cast to DECIMAL(18, 2), which rounds the shortest decimal form of a
    double. Most amounts take a fast path: below 10 million euros, ``cost * 100`` is within 2e-7
    of the exact decimal value times 100, so when it lies more than 1e-6 from a half cent, rounding
    it to the nearest integer gives the same cents. The rest (amounts on or near a half cent, huge
    amounts, NaN and infinities) take the exact decimal cast; unusable values give NULL. Costs may
    come in any numeric type.
    """
    col = F.col(cost) if isinstance(cost, str) else cost
    value = col.cast("double")
    scaled = value * F.lit(100)
    clear_of_half = F.abs(scaled - F.floor(scaled) - F.lit(0.5)) > F.lit(1e-6)
    fast = (F.abs(value) < F.lit(1e7)) & clear_of_half
    exact = (col.try_cast(COST_TYPE) * F.lit(100)).try_cast("bigint")
    return F.when(fast, F.rint(scaled).cast("bigint")).otherwise(exact)


def euros(total_cents: Column | str) -> Column:
    """A whole number of cents as DECIMAL(28, 2) euros."""
    col = F.col(total_cents) if isinstance(total_cents, str) else total_cents
    return (col.cast("decimal(28,0)") * F.lit(Decimal("0.01"))).cast(TOTAL_TYPE)


def as_total(total: Column) -> Column:
    """Narrow a decimal sum (of cents) back to the totals type."""
    return total.cast(TOTAL_TYPE)


def cost_per_conversion(total_cost: Column | str, total_conversions: Column | str) -> Column:
    """Total spend divided by total conversions, as an unrounded double.

    NULL unless conversions are strictly positive: zero, negative or NULL totals give no ratio, and
    so does a NULL cost. The decimal cost is cast to double before dividing, because dividing
    decimals would round the quotient.
    """
    cost = F.col(total_cost) if isinstance(total_cost, str) else total_cost
    conversions = F.col(total_conversions) if isinstance(total_conversions, str) else total_conversions
    return F.when(conversions > 0, cost.cast("double") / conversions.cast("double"))


def share_pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double (dividing first), 0.0 when ``whole`` is zero."""
    return F.when(whole > 0, part.cast("double") / whole.cast("double") * F.lit(100.0)).otherwise(
        F.lit(0.0)
    )
