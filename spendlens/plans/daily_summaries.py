"""Summaries of each day that answer questions about any range of days without the performance rows.

Each load adds one small row per day that it touches: exact sums, a sketch of the day's distinct campaigns and one of
its costs. All of them can be merged, so a range of days costs the same to answer however many rows it had.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.money import cost_per_conversion, euros, whole_cents
from spendlens.plans.parts import read_parts, record_part, recorded_parts, write_part
from spendlens.schema import REQUIRED_COLUMNS, require_columns

SUMMARIES = "date date, cents bigint, conversions bigint, campaigns binary, costs binary"
# Sketch sizes: distinct campaigns are within 2% and ranks of costs within 0.01, both by a wide margin.
CAMPAIGN_BITS, COST_ITEMS = 16, 1000


def add_daily_summaries(facts: DataFrame, path: str, load: str) -> bool:
    """Summarise the rows of one load by day and add that to the table at ``path``; rows without a date are left out.

    Returns False, and reads nothing, if a load of this name is there already.
    """
    require_columns(facts, [*REQUIRED_COLUMNS, "date"])
    spark = facts.sparkSession
    if load in {row["label"] for row in recorded_parts(spark, path)}:
        return False
    cost = F.col("cost_eur").cast("double")
    days = facts.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.sum(whole_cents("cost_eur")).alias("cents"),
        F.sum("conversions").cast("bigint").alias("conversions"),
        F.hll_sketch_agg(F.col("campaign_id").cast("string"), CAMPAIGN_BITS).alias("campaigns"),
        F.kll_sketch_agg_double(F.when(~F.isnan(cost), cost), COST_ITEMS).alias("costs"),
    )
    record_part(spark, path, write_part(days, path), load)
    return True


def date_range_summaries(spark: SparkSession, path: str, ranges: Iterable[tuple[date, date]]) -> DataFrame:
    """One row per range of days, both ends included, from the stored summaries alone.

    Spend, conversions and their ratio are exact. ``campaigns_estimate`` and the quantiles of the rows' costs come from
    sketches. A range without rows has 0 campaigns and otherwise NULL.
    """
    ranges = sorted(set(ranges))
    if any(start > end for start, end in ranges):
        raise ValueError("a range of dates must not end before it starts")
    asked = spark.createDataFrame(ranges, "from_date date, to_date date")
    days = asked.withColumn("date", F.explode(F.sequence("from_date", "to_date")))
    merged = days.join(read_parts(spark, path, SUMMARIES), "date", "left").groupBy("from_date", "to_date").agg(
        euros(F.sum("cents")).alias("total_cost_eur"),
        F.sum("conversions").alias("total_conversions"),
        F.hll_union_agg("campaigns").alias("campaigns"),
        F.kll_merge_agg_double("costs", COST_ITEMS).alias("costs"),
    )
    some = F.coalesce(F.kll_sketch_get_n_double("costs"), F.lit(0)) > 0

    def quantile(rank: float):
        return F.when(some, F.kll_sketch_get_quantile_double("costs", F.lit(rank)))

    return merged.select(
        "from_date",
        "to_date",
        "total_cost_eur",
        "total_conversions",
        cost_per_conversion("total_cost_eur", "total_conversions").alias("cost_per_conversion_eur"),
        F.coalesce(F.hll_sketch_estimate("campaigns"), F.lit(0)).cast("double").alias("campaigns_estimate"),
        quantile(0.5).alias("median_cost_eur"),
        quantile(0.95).alias("p95_cost_eur"),
    )
