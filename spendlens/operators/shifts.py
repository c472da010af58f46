"""Why and when the price of a conversion changed: drivers between two months, and lasting shifts per campaign."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.functions.money import cost_per_conversion, euros, whole_cents
from spendlens.schema import REQUIRED_COLUMNS, require_columns

# Above this strength, a shift is due to chance in fewer than one of twenty campaigns without any.
MIN_STRENGTH = 1.36


def cost_per_conversion_drivers(facts: DataFrame, previous_month: date, month: date) -> DataFrame:
    """How much each campaign contributed to the change of the overall cost per conversion between two months.

    Months are given by their first day. Every campaign with rows in either month gets a row; NULL ids are one campaign.
    A campaign makes conversions dearer by what it spends above the mean overall price of its conversions, so one
    that buys more at a good price lowers the ratio even though it costs more. Contributions add up to the change.
    Unless both months have conversions overall, there is no ratio to explain and no rows.
    """
    require_columns(facts, [*REQUIRED_COLUMNS, "date"])
    inside = {
        "previous_": F.col("date").between(F.lit(previous_month), F.last_day(F.lit(previous_month))),
        "": F.col("date").between(F.lit(month), F.last_day(F.lit(month))),
    }
    sums = []
    for prefix, own in inside.items():
        sums.append(F.coalesce(F.sum(F.when(own, whole_cents("cost_eur"))), F.lit(0)).alias(f"{prefix}cents"))
        sums.append(F.coalesce(F.sum(F.when(own, F.col("conversions"))), F.lit(0)).alias(f"{prefix}conversions"))
    per_campaign = facts.where(inside["previous_"] | inside[""]).groupBy("campaign_id").agg(*sums)
    names = ["previous_cents", "previous_conversions", "cents", "conversions"]
    overall = per_campaign.agg(*[F.sum(n).alias(f"all_{n}") for n in names])
    overall = overall.where("all_previous_conversions > 0 and all_conversions > 0")
    mean = F.lit(0.5) * (
        F.col("all_previous_cents") / F.col("all_previous_conversions") + F.col("all_cents") / F.col("all_conversions")
    )

    def share(prefix: str) -> Column:
        dearer = F.col(f"{prefix}cents") - mean * F.col(f"{prefix}conversions")
        return dearer / F.col(f"all_{prefix}conversions") / F.lit(100.0)

    return per_campaign.crossJoin(F.broadcast(overall)).select(
        "campaign_id",
        euros("previous_cents").alias("previous_cost_eur"),
        "previous_conversions",
        euros("cents").alias("cost_eur"),
        "conversions",
        (share("") - share("previous_")).alias("contribution_eur"),
    )


def efficiency_change_points(facts: DataFrame, min_strength: float = MIN_STRENGTH) -> DataFrame:
    """When each campaign's cost per conversion shifted for good, and how clearly.

    A day's excess is what it cost above the campaign's overall price for its conversions. Added up day after day,
    excesses return to zero at the end, and lie farthest from it on the last day before the clearest shift.
    ``strength`` is that distance over the root of the summed squared excesses; ``shifted`` tells whether
    it exceeds ``min_strength``. Campaigns without conversions, or with the same price every day, have no row.

    Excesses are compared exactly, as whole cents times the campaign's conversions. A campaign has one row per day
    when its days are lined up, so even one with a third of all facts is a small window.
    """
    require_columns(facts, [*REQUIRED_COLUMNS, "date"])
    known = facts.where(F.col("campaign_id").isNotNull() & F.col("date").isNotNull())
    cents, conversions = F.sum(whole_cents("cost_eur")), F.sum("conversions")
    days = known.groupBy("campaign_id", "date").agg(
        F.coalesce(cents, F.lit(0)).cast("decimal(19,0)").alias("cents"),
        F.coalesce(conversions, F.lit(0)).cast("decimal(19,0)").alias("conversions"),
    )
    campaign = W.partitionBy("campaign_id")
    so_far = campaign.orderBy("date").rowsBetween(W.unboundedPreceding, W.currentRow)
    days = days.select(
        "*",
        F.sum("cents").over(campaign).cast("decimal(19,0)").alias("all_cents"),
        F.sum("conversions").over(campaign).cast("decimal(19,0)").alias("all_conversions"),
        F.sum("cents").over(so_far).cast("decimal(19,0)").alias("old_cents"),
        F.sum("conversions").over(so_far).cast("decimal(19,0)").alias("old_conversions"),
        F.lead("date").over(campaign.orderBy("date")).alias("next_date"),
    ).where("all_conversions > 0")
    excess = F.col("cents") * F.col("all_conversions") - F.col("all_cents") * F.col("conversions")
    running = F.abs(F.col("old_cents") * F.col("all_conversions") - F.col("all_cents") * F.col("old_conversions"))
    farthest = F.struct(running.alias("distance"), (-F.unix_date("date")).alias("earliest"))
    last_old = F.max_by(F.struct("next_date", "old_cents", "old_conversions", "all_cents", "all_conversions"), farthest)
    found = days.groupBy("campaign_id").agg(
        last_old.alias("last"), F.max(running).alias("distance"), F.sum(F.pow(excess.cast("double"), 2)).alias("squares")
    )
    strength = F.col("distance").cast("double") / F.sqrt("squares")
    last = F.col("last")
    new = [last[f"all_{name}"] - last[f"old_{name}"] for name in ("cents", "conversions")]
    return found.where("distance > 0").select(
        "campaign_id",
        last["next_date"].alias("changed_on"),
        strength.alias("strength"),
        (strength > F.lit(float(min_strength))).alias("shifted"),
        cost_per_conversion(euros(last["old_cents"]), last["old_conversions"]).alias("before_eur"),
        cost_per_conversion(euros(new[0]), new[1]).alias("after_eur"),
    )
