"""Upserting newly loaded performance rows into persisted campaign totals.

The store keeps, per campaign, the totals merged so far and the last load batch merged. A fact row
is new for a campaign when the campaign is absent from the store or the row's batch is later than
the stored one, so merging the same facts again adds nothing: the merge is idempotent and safe to
repeat after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import as_total, cost_per_conversion, euros, whole_cents
from spendlens.schema import RATIO, require_columns

STORE_COLUMNS = ("campaign_id", "total_cost_eur", "total_conversions", "last_batch_id", "updated_at")


def merge_metrics(store: DataFrame, facts: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """The store after merging ``facts``, with ``cost_per_conversion_eur`` for every campaign.

    Facts are totalled per (campaign, batch) before they meet the store, so the join sees at most
    one row per batch for each campaign however many rows it has. Rows with a NULL campaign are
    left out. Campaigns with new rows get ``updated_at`` (the current local time by default);
    the others are returned unchanged.
    """
    require_columns(store, STORE_COLUMNS)
    require_columns(facts, ["campaign_id", "batch_id", "cost_eur", "conversions"])
    stamp = updated_at if updated_at is not None else F.localtimestamp()
    per_batch = (
        facts.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "batch_id")
        .agg(
            F.sum(whole_cents("cost_eur")).alias("cents"),
            F.sum("conversions").alias("conversions"),
        )
    )
    merged_upto = store.select("campaign_id", F.col("last_batch_id").alias("stored_batch"))
    new = (
        per_batch.join(merged_upto, "campaign_id", "left")
        .where(F.col("stored_batch").isNull() | (F.col("batch_id") > F.col("stored_batch")))
        .groupBy("campaign_id")
        .agg(
            euros(F.coalesce(F.sum("cents"), F.lit(0))).alias("new_cost"),
            F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("new_conversions"),
            F.max("batch_id").alias("new_batch"),
        )
    )
    s = store.select(*STORE_COLUMNS).alias("s")
    n = new.alias("n")
    has_new = F.col("n.campaign_id").isNotNull()
    merged = s.join(n, F.col("s.campaign_id") == F.col("n.campaign_id"), "full_outer").select(
        F.coalesce(F.col("s.campaign_id"), F.col("n.campaign_id")).alias("campaign_id"),
        F.when(
            has_new, F.coalesce(F.col("s.total_cost_eur"), F.lit(0)) + F.col("n.new_cost")
        ).otherwise(F.col("s.total_cost_eur")).alias("total_cost_eur"),
        F.when(
            has_new,
            F.coalesce(F.col("s.total_conversions"), F.lit(0)) + F.col("n.new_conversions"),
        ).otherwise(F.col("s.total_conversions")).alias("total_conversions"),
        F.greatest(F.col("s.last_batch_id"), F.col("n.new_batch")).alias("last_batch_id"),
        F.when(has_new, stamp).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )
    typed = merged.select(
        "campaign_id",
        as_total(F.col("total_cost_eur")).alias("total_cost_eur"),
        F.col("total_conversions").cast("bigint").alias("total_conversions"),
        "last_batch_id",
        "updated_at",
    )
    return typed.withColumn(RATIO, cost_per_conversion("total_cost_eur", "total_conversions")).select(
        "campaign_id",
        "total_cost_eur",
        "total_conversions",
        "last_batch_id",
        RATIO,
        "updated_at",
    )
