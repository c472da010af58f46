"""Per-campaign spend metrics: totals, cost per conversion, and their daily and per-channel cuts.

All of them aggregate first and divide afterwards (a ratio of sums, never a mean of row ratios).
Spark plans each as a partial aggregate before the shuffle and a final one after it, so a campaign
that holds a large share of all rows is combined inside every map task and never lands whole on
one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import cost_per_conversion, euros, whole_cents
from spendlens.functions.text import normalize_channel
from spendlens.schema import RATIO, REQUIRED_COLUMNS, require_columns


def campaign_totals(facts: DataFrame, keys: Sequence[str] = ("campaign_id",)) -> DataFrame:
    """Sum spend and conversions per group of ``keys``.

    Every row counts, repeated rows included; nothing is cleaned. Each cost is rounded to whole
    cents before summing, NULL and NaN costs are skipped and negative ones (refunds) kept;
    ``total_cost_eur`` is NULL when a group has no usable cost. ``total_conversions`` skips NULLs and
    keeps negative corrections. NULL keys form one group. Other columns are ignored, so the scan
    reads only the key, cost and conversion columns.
    """
    require_columns(facts, list(keys) + ["cost_eur", "conversions"])
    totals = facts.groupBy(*keys).agg(
        F.sum(whole_cents("cost_eur")).alias("cents"),
        F.sum("conversions").alias("total_conversions"),
    )
    return totals.select(
        *keys, euros("cents").alias("total_cost_eur"), F.col("total_conversions").cast("bigint")
    )


def with_cost_per_conversion(totals: DataFrame) -> DataFrame:
    """Add ``cost_per_conversion_eur``: total cost over total conversions, NULL unless conversions > 0."""
    require_columns(totals, ["total_cost_eur", "total_conversions"])
    return totals.withColumn(RATIO, cost_per_conversion("total_cost_eur", "total_conversions"))


def campaign_metrics(facts: DataFrame, keys: Sequence[str] = ("campaign_id",)) -> DataFrame:
    """Totals plus cost per conversion per group of ``keys`` (per campaign by default)."""
    return with_cost_per_conversion(campaign_totals(facts, keys))


def daily_campaign_metrics(facts: DataFrame) -> DataFrame:
    """Campaign metrics per campaign and activity day; NULL ids and NULL dates are group values."""
    return campaign_metrics(facts, ("campaign_id", "date"))


def metrics_as_of_batch(facts: DataFrame, as_of: int) -> DataFrame:
    """Campaign metrics as they stood after load batch ``as_of``.

    Rows of later batches are excluded, including late rows about earlier days. The batch filter
    is on a plain column, so it reaches the Parquet scan and skips row groups.
    """
    require_columns(facts, ["batch_id"])
    return campaign_metrics(facts.where(F.col("batch_id") <= F.lit(as_of)))


def channel_efficiency(facts: DataFrame) -> DataFrame:
    """Spend, conversions, distinct campaigns and cost per conversion per advertising channel.

    Channels are grouped case- and space-insensitively; a NULL or empty channel is one NULL group.
    The distinct campaign count is exact and needs no distinct aggregate: rows are first totalled
    per (channel, campaign) with a map-side combine, then those totals are rolled up per channel,
    where each campaign is one row.
    """
    require_columns(facts, list(REQUIRED_COLUMNS) + ["channel"])
    per_campaign = facts.withColumn("channel", normalize_channel("channel")).groupBy(
        "channel", "campaign_id"
    ).agg(
        F.sum(whole_cents("cost_eur")).alias("cents"),
        F.sum("conversions").alias("conversions"),
    )
    totals = per_campaign.groupBy("channel").agg(
        F.count("campaign_id").alias("campaigns"),
        euros(F.sum("cents")).alias("total_cost_eur"),
        F.sum("conversions").cast("bigint").alias("total_conversions"),
    )
    return with_cost_per_conversion(totals)


def _rate(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, NULL unless ``whole`` is positive."""
    return F.when(whole > 0, part.cast("double") / whole.cast("double"))


def _percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double, NULL when ``whole`` is zero or NULL."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double") * F.lit(100.0))


def campaign_funnel_rates(facts: DataFrame) -> DataFrame:
    """Per campaign: summed impressions, clicks and conversions with click-through and conversion rates.

    ``ctr`` is clicks over impressions and ``cvr`` conversions over clicks, both ratios of sums as
    doubles, NULL unless the denominator is positive. NULL values are skipped per column; NULL ids
    form one group.
    """
    require_columns(facts, ["campaign_id", "impressions", "clicks", "conversions"])
    sums = facts.groupBy("campaign_id").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("conversions").cast("bigint").alias("conversions"),
    )
    return sums.select(
        "campaign_id",
        "impressions",
        "clicks",
        "conversions",
        _rate(F.col("clicks"), F.col("impressions")).alias("ctr"),
        _rate(F.col("conversions"), F.col("clicks")).alias("cvr"),
    )


def channel_spend_share(facts: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Per month and normalised channel: spend, spend of flagged campaigns, and their shares.

    A campaign is flagged on its whole history (its overall cost per conversion is strictly above
    ``threshold``); its spend then counts as flagged in every month and channel it ran in. NULL ids
    form one campaign, NULL dates one month. ``spend_share_pct`` is the channel's part of the
    month's spend, ``flagged_share_pct`` the flagged part of the channel's spend (NULL without
    spend). The facts are read and totalled once per (campaign, month, channel), so a campaign with a
    huge share of rows is combined map-side; its flag is a window over those few rows.
    """
    require_columns(facts, list(REQUIRED_COLUMNS) + ["channel", "date"])
    parts = facts.groupBy(
        "campaign_id",
        F.trunc("date", "month").alias("month"),
        normalize_channel("channel").alias("channel"),
    ).agg(
        F.sum(whole_cents("cost_eur")).alias("cents"),
        F.sum("conversions").alias("conversions"),
    )
    campaign = Window.partitionBy("campaign_id")
    ratio = cost_per_conversion(euros(F.sum("cents").over(campaign)), F.sum("conversions").over(campaign))
    tagged = parts.withColumn("flagged", F.coalesce(ratio > F.lit(float(threshold)), F.lit(False)))
    rolled = tagged.groupBy("month", "channel").agg(
        F.sum("cents").alias("cents"),
        F.sum(F.when(F.col("flagged"), F.col("cents"))).alias("flagged_cents"),
    )
    month_total = F.sum("cents").over(Window.partitionBy("month"))
    return rolled.select(
        "month",
        "channel",
        euros("cents").alias("total_cost_eur"),
        euros(F.coalesce(F.col("flagged_cents"), F.lit(0))).alias("flagged_cost_eur"),
        _percent(F.col("cents"), month_total).alias("spend_share_pct"),
        _percent(F.coalesce(F.col("flagged_cents"), F.lit(0)), F.col("cents")).alias("flagged_share_pct"),
    )


def campaign_efficiency_trend(facts: DataFrame) -> DataFrame:
    """Per campaign and calendar month: metrics, and the change in cost per conversion since the
    campaign's previous month with activity.

    ``previous_cost_per_conversion_eur`` is the ratio of the latest earlier month of the same
    campaign (NULL for its first month or when that month had no ratio); ``change_pct`` is the
    relative change in percent, NULL unless both ratios exist and the earlier one is not zero.
    Rows without a date form one NULL month, which has no previous month. The window per campaign
    runs over one row per month after aggregation, so it stays small whatever the campaign's size.
    """
    require_columns(facts, list(REQUIRED_COLUMNS) + ["date"])
    monthly = campaign_metrics(facts.withColumn("month", F.trunc("date", "month")), ("campaign_id", "month"))
    dated = F.col("month").isNotNull()
    earlier = Window.partitionBy("campaign_id", dated).orderBy("month")
    previous = F.when(dated, F.lag(RATIO).over(earlier))
    with_previous = monthly.withColumn("previous_cost_per_conversion_eur", previous)
    change = F.when(
        F.col("previous_cost_per_conversion_eur") != 0,
        (F.col(RATIO) - F.col("previous_cost_per_conversion_eur"))
        / F.abs(F.col("previous_cost_per_conversion_eur"))
        * F.lit(100.0),
    )
    return with_previous.select(
        "campaign_id",
        "month",
        "total_cost_eur",
        "total_conversions",
        RATIO,
        "previous_cost_per_conversion_eur",
        change.alias("change_pct"),
    )
