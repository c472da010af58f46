"""Data-quality checks on delivered performance rows: copies, unusable values, unknown campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import euros, whole_cents
from spendlens.functions.text import normalize_name, uniform_channel
from spendlens.schema import require_columns

# Quarantine reasons, in the order they are tested: the first match wins.
MISSING_KEY = "missing_key"
MISSING_MEASURE = "missing_measure"
NEGATIVE_CONVERSIONS = "negative_conversions"
FUNNEL = "funnel"


def duplicate_rows(facts: DataFrame) -> DataFrame:
    """Every set of identical rows that has at least two members, with ``copies``, its size.

    Rows are copies when all columns are equal, NULL matching NULL and NaN matching NaN, which is
    how Spark groups keys. Re-deliveries that differ in any column (such as the load batch) are not
    copies. The count is combined map-side, so even a set holding a large share of all rows costs
    one partial count per task.
    """
    cols = facts.columns
    return (
        facts.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*cols, "copies")
    )


def quarantine_reason() -> Column:
    """Why a performance row cannot be attributed or measured, or NULL when it is usable.

    A negative cost alone is a refund and stays usable. Funnel checks need both sides present.
    """
    cost = F.col("cost_eur")
    return (
        F.when(F.col("campaign_id").isNull(), F.lit(MISSING_KEY))
        .when(cost.isNull() | F.isnan(cost) | F.col("conversions").isNull(), F.lit(MISSING_MEASURE))
        .when(F.col("conversions") < 0, F.lit(NEGATIVE_CONVERSIONS))
        .when(
            (F.col("clicks") > F.col("impressions")) | (F.col("conversions") > F.col("clicks")),
            F.lit(FUNNEL),
        )
    )


def with_quarantine_reason(facts: DataFrame) -> DataFrame:
    """All columns plus ``reason`` (NULL for usable rows); each occurrence is judged on its own."""
    require_columns(facts, ["campaign_id", "cost_eur", "conversions", "clicks", "impressions"])
    return facts.withColumn("reason", quarantine_reason())


def quarantined_rows(facts: DataFrame) -> DataFrame:
    """The rows that fail a check, with all their columns and the first failing ``reason``."""
    return with_quarantine_reason(facts).where(F.col("reason").isNotNull())


def usable_rows(facts: DataFrame) -> DataFrame:
    """The rows that pass every check, unchanged."""
    tagged = with_quarantine_reason(facts)
    return tagged.where(F.col("reason").isNull()).select(*facts.columns)


def curated_rows(facts: DataFrame) -> DataFrame:
    """Usable rows with uniform names, channels and cents, each delivery once.

    Rows that then differ in nothing but ``loaded_at`` and ``batch_id`` are repeats of one delivery
    and keep the earliest pair of both. Repeats are combined map-side, so one that makes up much of the
    table costs one row per task. Curating the result again changes nothing.
    """
    require_columns(facts, ["campaign_name", "channel", "loaded_at", "batch_id"])
    uniform = usable_rows(facts).withColumns(
        {
            "campaign_name": normalize_name("campaign_name"),
            "channel": uniform_channel("channel"),
            "cost_eur": euros(whole_cents("cost_eur")).cast("decimal(18,2)"),
        }
    )
    arrival = ["loaded_at", "batch_id"]
    delivery = [c for c in facts.columns if c not in arrival]
    first = uniform.groupBy(*delivery).agg(F.min(F.struct(*arrival)).alias("first"))
    return first.select(*[F.col("first")[c].alias(c) if c in arrival else c for c in facts.columns])


def unknown_campaign_rows(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaigns with performance rows but no catalogue entry: row count and exact spend.

    The facts are aggregated per campaign before they meet the catalogue, so the join sees one
    row per campaign and a campaign with a huge share of rows cannot skew it. It is written as a
    left join keeping unmatched rows rather than an anti-join, which the optimizer would move
    below the aggregate and run on every fact row.
    """
    require_columns(facts, ["campaign_id", "cost_eur"])
    per_campaign = (
        facts.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            euros(F.sum(whole_cents("cost_eur"))).alias("total_cost_eur"),
        )
    )
    known = campaigns.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id", F.lit(True).alias("known")
    )
    matched = per_campaign.join(known, "campaign_id", "left")
    return matched.where(F.col("known").isNull()).select("campaign_id", "rows", "total_cost_eur")


# Columns that describe a delivered row's content, as opposed to its arrival.
CONTENT_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "channel",
    "impressions",
    "clicks",
    "conversions",
    "cost_eur",
    "date",
)


def redelivered_rows(facts: DataFrame) -> DataFrame:
    """Row contents delivered in more than one load batch, which totals would count repeatedly.

    Rows are grouped on their content columns (NULL equal to NULL, NaN to NaN), ignoring
    ``loaded_at`` and ``batch_id``. ``deliveries`` counts the rows, ``batches`` the distinct load
    batches; ``first_batch_id`` and ``last_batch_id`` bound them. Exact repeats within one batch
    are not re-deliveries. Counting distinct batches is planned as two partial aggregations, so a
    row repeated a huge number of times is combined map-side.
    """
    require_columns(facts, list(CONTENT_COLUMNS) + ["batch_id"])
    grouped = facts.groupBy(*CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    return grouped.where(F.col("batches") >= 2)


def late_arrival_profile(facts: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per load batch: rows, rows arriving more than ``late_after_days`` after their activity day,
    their share, and the longest delay in days.

    The delay is the day of ``loaded_at`` minus ``date``; rows without a date count as rows but
    not as late. The profile tells how far back an incremental merge must look.
    """
    require_columns(facts, ["batch_id", "loaded_at", "date"])
    delay = F.datediff(F.to_date("loaded_at"), F.col("date"))
    per_batch = facts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(int(late_after_days))).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )
    return per_batch.select(
        "batch_id",
        "rows",
        "late_rows",
        (F.col("late_rows").cast("double") / F.col("rows").cast("double") * F.lit(100.0)).alias("late_pct"),
        "max_delay_days",
    )
