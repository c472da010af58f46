"""Approximate statistics for very large fact tables, where exact answers cost a full shuffle of values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.text import normalize_channel
from spendlens.schema import RATIO, require_columns

DEFAULT_QUANTILES = (0.5, 0.9, 0.95, 0.99)
# Log2 of the HyperLogLog sketch's register count: 2^16 registers give a relative standard error
# of about 0.4%, so a 2% error bound holds at five standard errors; a sketch is at most 32 KiB.
DEFAULT_LG_K = 16


def cost_per_conversion_quantiles(
    metrics: DataFrame, quantiles: Sequence[float] = DEFAULT_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """One row per quantile ``q`` of cost per conversion across campaigns with a ratio.

    ``percentile_approx`` keeps a mergeable sketch per task, so no task sees all values; its rank
    error is at most ``1 / accuracy`` of the campaigns. The value is NULL when no campaign has a
    ratio.
    """
    require_columns(metrics, [RATIO])
    qs = [float(q) for q in quantiles]
    values = metrics.agg(F.percentile_approx(F.col(RATIO), qs, accuracy).alias("v"))
    nulls = F.array(*[F.lit(None).cast("double") for _ in qs])
    pairs = F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"),
        F.coalesce(F.col("v"), nulls).alias(RATIO),
    )
    return values.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col(RATIO).cast("double").alias(RATIO)
    )


def campaign_count_estimate(facts: DataFrame, lg_config_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct campaigns per normalised channel, plus a row ``'all'`` over every channel.

    Each channel's campaign ids are folded into one HyperLogLog sketch (map-side partial sketches
    are merged after the shuffle, so no task sees a whole channel). The ``'all'`` row unions the
    per-channel sketches, so the facts are scanned and shuffled once: both outputs read the same
    exchange, which Spark reuses.
    """
    require_columns(facts, ["campaign_id", "channel"])
    rows = facts.where(F.col("campaign_id").isNotNull()).withColumn(
        "channel", normalize_channel("channel")
    )
    sketches = rows.groupBy("channel").agg(
        F.hll_sketch_agg("campaign_id", lg_config_k).alias("sketch")
    )
    per_channel = sketches.select(
        "channel", F.hll_sketch_estimate("sketch").cast("double").alias("campaigns_estimate")
    )
    overall = sketches.agg(
        F.lit("all").alias("channel"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("campaigns_estimate"),
    )
    return per_channel.unionByName(overall)
