"""The portfolio summary as it stood after each load batch.

Recomputing the summary for every batch would scan the facts once per batch. Instead the facts are
totalled once per (campaign, batch); a running sum per campaign gives each campaign's cumulative
metrics at every batch where it received rows, and only there can its flag change. Counting, per
batch, the campaigns seen for the first time and the flags switched on or off, then summing those
changes over batches in order, yields every batch's totals. The per-campaign window sees at most
one row per batch, so a campaign with a huge share of rows does not skew it, and the final running
sum runs over one row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import cost_per_conversion, euros, share_pct, whole_cents
from spendlens.operators.efficiency import DEFAULT_ALERT_PCT, DEFAULT_THRESHOLD
from spendlens.schema import REQUIRED_COLUMNS, require_columns


def alert_history(
    facts: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    alert_pct: float = DEFAULT_ALERT_PCT,
    batch: str = "batch_id",
) -> DataFrame:
    """One row per load batch ``b``: the portfolio summary over all rows with batch at most ``b``."""
    require_columns(facts, list(REQUIRED_COLUMNS) + [batch])
    per_batch = facts.groupBy("campaign_id", batch).agg(
        F.sum(whole_cents("cost_eur")).alias("cents"),
        F.sum("conversions").alias("conversions"),
    )
    running = Window.partitionBy("campaign_id").orderBy(batch)
    so_far = running.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ratio = cost_per_conversion(euros(F.sum("cents").over(so_far)), F.sum("conversions").over(so_far))
    flagged = F.coalesce(ratio > F.lit(float(threshold)), F.lit(False)).cast("int")
    steps = per_batch.select(
        "campaign_id",
        batch,
        (F.row_number().over(running) == 1).cast("int").alias("first_seen"),
        flagged.alias("flagged"),
    ).withColumn("flag_change", F.col("flagged") - F.lag("flagged", 1, 0).over(running))
    changes = steps.groupBy(batch).agg(
        F.sum("first_seen").alias("new_campaigns"), F.sum("flag_change").alias("flag_change")
    )
    in_order = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(
        batch,
        F.sum("new_campaigns").over(in_order).cast("bigint").alias("total"),
        F.sum("flag_change").over(in_order).cast("bigint").alias("inefficient"),
    )
    pct = share_pct(F.col("inefficient"), F.col("total"))
    return totals.select(
        F.col(batch).alias("batch_id"),
        "total",
        "inefficient",
        pct.alias("inefficient_pct"),
        (pct >= F.lit(float(alert_pct))).alias("alert"),
    )
