"""Spreading a budget over campaigns so that it brings the most conversions."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.schema import require_columns

# Prices tried in one pass over the campaigns; each pass narrows the range by this factor.
PRICES = 32


def budget_reallocation(
    metrics: DataFrame,
    campaigns: DataFrame,
    elasticity: float = 0.7,
    min_factor: float = 0.5,
    max_factor: float = 2.0,
) -> DataFrame:
    """The spend per active campaign that brings the most conversions for the same money overall.

    A campaign that spends x times as much is expected to bring x to the power of ``elasticity`` as many conversions,
    so every further euro brings less. The best plan spends on each campaign until one more euro brings
    equally little everywhere, within ``min_factor`` and ``max_factor`` of its present spend. That common return is
    searched for by adding up, in each pass, the plans for several candidates; only those sums reach the driver.

    ``metrics`` has one row per campaign (``total_cost_eur``, ``total_conversions``). Campaigns take part if the
    catalogue says ``active`` and both totals are positive.
    """
    if not (0 < elasticity < 1 and 0 < min_factor <= 1 <= max_factor):
        raise ValueError("expected an elasticity between 0 and 1, and factors with 1 between them")
    require_columns(campaigns, ["campaign_id", "status"])
    active = campaigns.where(F.col("status") == "active").select("campaign_id")
    running = metrics.where("total_cost_eur > 0 and total_conversions > 0").join(active, "campaign_id", "left_semi")
    cost, conversions = F.col("total_cost_eur").cast("double"), F.col("total_conversions").cast("double")
    running = running.select("campaign_id", "total_cost_eur", "total_conversions").persist(StorageLevel.MEMORY_AND_DISK)

    def factor(log_price: Column) -> Column:
        """How many times its present spend a campaign gets if a euro has to bring that many conversions."""
        free = F.exp((F.log(conversions / cost) - log_price) / F.lit(1 - elasticity))
        return F.greatest(F.lit(float(min_factor)), F.least(F.lit(float(max_factor)), free))

    try:
        returns = F.log(conversions / cost)
        low, high, budget = running.agg(F.min(returns), F.max(returns), F.sum(cost)).first()
        if budget is None:
            log_price = 0.0
        else:
            # At the lowest price everybody gets at least the present spend, at the highest at most that.
            while high - low > 1e-15 * max(1.0, abs(low), abs(high)):
                step = (high - low) / PRICES
                prices = [low + i * step for i in range(1, PRICES)]
                spent = running.agg(*[F.sum(cost * factor(F.lit(price))) for price in prices]).first()
                above = [price for price, total in zip(prices, spent, strict=True) if total >= budget]
                new_low = max(above, default=low)
                new_high = min((price for price in prices if price > new_low), default=high)
                if (new_low, new_high) == (low, high) or math.isclose(new_low, new_high, rel_tol=1e-15, abs_tol=1e-15):
                    break
                low, high = new_low, new_high
            log_price = (low + high) / 2
    finally:
        running.unpersist()
    return running.select(
        "campaign_id",
        "total_cost_eur",
        "total_conversions",
        (cost * factor(F.lit(log_price))).alias("new_cost_eur"),
        (conversions * F.pow(factor(F.lit(log_price)), F.lit(float(elasticity)))).alias("expected_conversions"),
    )
