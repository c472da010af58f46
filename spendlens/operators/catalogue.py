"""Joining campaign metrics to the campaign catalogue for readable reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.text import normalize_name
from spendlens.operators.efficiency import (
    DEFAULT_K,
    DEFAULT_THRESHOLD,
    inefficient,
    worst_per_group,
)
from spendlens.operators.metrics import with_cost_per_conversion
from spendlens.schema import METRIC_COLUMNS, require_columns


def with_catalogue(metrics: DataFrame, campaigns: DataFrame, columns: list[str]) -> DataFrame:
    """Attach catalogue ``columns`` to each metrics row by ``campaign_id``.

    A left join: campaigns missing from the catalogue, and the NULL-id group, keep their row with
    NULL catalogue columns. Both sides hold one row per campaign, so the join cannot be skewed;
    Spark broadcasts the smaller side at run time when its measured size allows.
    """
    require_columns(campaigns, ["campaign_id"] + columns)
    catalogue = campaigns.select("campaign_id", *columns)
    return metrics.join(catalogue, "campaign_id", "left")


def named_inefficient_report(
    metrics: DataFrame, campaigns: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Flagged campaigns with their normalised catalogue name, channel and account."""
    flagged = inefficient(metrics, threshold)
    named = with_catalogue(flagged, campaigns, ["campaign_name", "channel", "account_code"])
    return named.select(
        "campaign_id",
        normalize_name("campaign_name").alias("campaign_name"),
        "channel",
        "account_code",
        *METRIC_COLUMNS[1:],
    )


def worst_campaigns_per_channel(
    metrics: DataFrame,
    campaigns: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    k: int = DEFAULT_K,
) -> DataFrame:
    """The ``k`` worst flagged campaigns within each catalogue channel.

    Campaigns absent from the catalogue, and the NULL-id group, form the NULL channel. The filter
    runs before the join, so only flagged campaigns are joined.
    """
    flagged = inefficient(metrics, threshold).select(*METRIC_COLUMNS)
    with_channel = with_catalogue(flagged, campaigns, ["channel"])
    return worst_per_group(with_channel, "channel", threshold, k).select(
        "channel", F.col("rank"), *METRIC_COLUMNS
    )


def account_efficiency(
    metrics: DataFrame, campaigns: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Per advertiser account: campaigns, flagged campaigns, spend, flagged spend and its share.

    Campaign metrics are joined to the catalogue's ``account_code`` (one row per campaign on both
    sides); campaigns missing from the catalogue, and the NULL-id group, form the NULL account.
    ``cost_per_conversion_eur`` is the account's spend over its conversions, a ratio of sums.
    """
    with_account = with_catalogue(metrics.select(*METRIC_COLUMNS), campaigns, ["account_code"])
    flagged = F.coalesce(F.col("cost_per_conversion_eur") > F.lit(float(threshold)), F.lit(False))
    per_account = with_account.groupBy("account_code").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.count_if(flagged).alias("flagged_campaigns"),
        F.sum("total_cost_eur").cast("decimal(28,2)").alias("total_cost_eur"),
        F.sum("total_conversions").cast("bigint").alias("total_conversions"),
        F.coalesce(F.sum(F.when(flagged, F.col("total_cost_eur"))), F.lit(0))
        .cast("decimal(28,2)")
        .alias("flagged_cost_eur"),
    )
    return with_cost_per_conversion(per_account).withColumn(
        "flagged_spend_pct",
        F.when(
            F.col("total_cost_eur") != 0,
            F.col("flagged_cost_eur").cast("double")
            / F.col("total_cost_eur").cast("double")
            * F.lit(100.0),
        ),
    )
