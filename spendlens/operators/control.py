"""Reports for controlling spend: what never converts, sudden spikes, changes and stored totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import cost_per_conversion, euros, whole_cents


def unconverted_spend(facts: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Campaigns that spent more than ``threshold`` without any conversion, with their last active day.

    They have no cost per conversion, so no inefficiency report shows them, although even a first
    conversion would leave them above the threshold.
    """
    totals = facts.groupBy("campaign_id").agg(
        euros(F.sum(whole_cents("cost_eur"))).alias("total_cost_eur"),
        F.sum("conversions").alias("total_conversions"),
        F.max("date").alias("last_date"),
    )
    never = F.coalesce("total_conversions", F.lit(0)) <= 0
    return totals.where(never & (F.col("total_cost_eur") > F.lit(float(threshold))))


def spend_spikes(facts: DataFrame, window: int = 28, min_days: int = 7, factor: float = 3.0) -> DataFrame:
    """Days on which a campaign spent more than ``factor`` times its usual daily spend.

    Usual is the mean over the days with spend among the ``window`` calendar days before; there must be
    at least ``min_days`` of them. Days are totalled first, so the window sees one row per day.
    """
    days = facts.where("campaign_id is not null and date is not null").groupBy("campaign_id", "date")
    days = days.agg(F.sum(whole_cents("cost_eur")).alias("cents")).where("cents is not null")
    before = Window.partitionBy("campaign_id").orderBy(F.unix_date("date")).rangeBetween(-window, -1)
    days = days.select("*", F.sum("cents").over(before).alias("sum"), F.count("cents").over(before).alias("usual_days"))
    spike = F.col("cents") * F.col("usual_days") > F.col("sum") * F.lit(float(factor))
    return days.where((F.col("usual_days") >= min_days) & (F.col("sum") > 0) & spike).select(
        "campaign_id",
        "date",
        euros("cents").alias("cost_eur"),
        (F.col("sum") / (F.col("usual_days") * 100)).alias("usual_cost_eur"),
        "usual_days",
    )


def metrics_store_audit(store: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored campaigns whose totals differ from the facts up to their last merged batch.

    Facts are totalled per campaign and batch before they meet the store.
    """
    batches = facts.groupBy(F.col("campaign_id").alias("id"), "batch_id").agg(
        F.sum(whole_cents("cost_eur")).alias("cents"), F.sum("conversions").alias("conversions")
    )
    merged = (F.col("campaign_id") == F.col("id")) & (F.col("batch_id") <= F.col("last_batch_id"))
    stored = ["campaign_id", "last_batch_id", "total_cost_eur", "total_conversions"]
    totals = store.select(*stored).join(batches, merged, "left").groupBy(*stored).agg(
        euros(F.coalesce(F.sum("cents"), F.lit(0))).alias("fact_cost_eur"),
        F.coalesce(F.sum("conversions"), F.lit(0)).alias("fact_conversions"),
    )
    cost = (F.col("total_cost_eur") - F.col("fact_cost_eur")).cast("decimal(28,2)")
    conversions = F.col("total_conversions") - F.col("fact_conversions")
    return totals.where((cost != 0) | (conversions != 0)).select(
        "campaign_id",
        "last_batch_id",
        F.col("total_cost_eur").alias("stored_cost_eur"),
        "fact_cost_eur",
        cost.alias("cost_difference_eur"),
        F.col("total_conversions").alias("stored_conversions"),
        "fact_conversions",
        conversions.alias("conversions_difference"),
    )


def report_changes(
    facts: DataFrame, campaigns: DataFrame, previous_as_of: int, as_of: int, threshold: float = 10.0
) -> DataFrame:
    """Campaigns flagged after load batch ``previous_as_of`` or ``as_of``: new, ongoing or resolved.

    Both states come from one pass over the facts. ``added_cost_eur`` is what was spent in between.
    """

    def until(batch: int, value: Column) -> Column:
        return F.sum(F.when(F.col("batch_id") <= batch, value))

    cents, conversions = whole_cents("cost_eur"), F.col("conversions")
    totals = facts.where(F.col("batch_id") <= max(previous_as_of, as_of)).groupBy("campaign_id").agg(
        until(previous_as_of, cents).alias("old_cents"),
        until(previous_as_of, conversions).alias("old_conversions"),
        until(as_of, cents).alias("cents"),
        until(as_of, conversions).alias("conversions"),
    )
    old, new = "previous_cost_per_conversion_eur", "cost_per_conversion_eur"
    was, now = (F.coalesce(F.col(c) > F.lit(float(threshold)), F.lit(False)) for c in (old, new))
    flagged = totals.select(
        "campaign_id",
        cost_per_conversion(euros("old_cents"), "old_conversions").alias(old),
        cost_per_conversion(euros("cents"), "conversions").alias(new),
        euros(F.coalesce("cents", F.lit(0)) - F.coalesce("old_cents", F.lit(0))).alias("added_cost_eur"),
    ).where(was | now)
    accounts = campaigns.select(F.col("campaign_id").alias("id"), "account_code")
    change = F.when(was & now, "ongoing").when(now, "new").otherwise("resolved")
    return flagged.join(accounts, F.col("campaign_id") == F.col("id"), "left").select(
        "campaign_id", "account_code", change.alias("change"), old, new, "added_cost_eur"
    )
