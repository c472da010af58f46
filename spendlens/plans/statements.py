"""Monthly statements for advertiser accounts, which never change once they are closed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.money import euros, whole_cents
from spendlens.plans.parts import read_parts, record_part, recorded_parts, write_part
from spendlens.schema import require_columns

STATEMENTS = (
    "account_code string, month date, current_eur decimal(28,2), adjustment_eur decimal(28,2), "
    "total_eur decimal(28,2), last_arrival timestamp_ntz"
)


def _bills(facts: DataFrame, campaigns: DataFrame, close_day: int, closed: date | None) -> DataFrame:
    """Statements of all months after ``closed``. Rows are summed per campaign before they meet the catalogue."""
    arrival = F.col("loaded_at").cast("timestamp_ntz")
    active = F.trunc(F.coalesce(F.col("date"), F.to_date(arrival)), "month")
    # The month whose statement is the earliest still open when a row arrives.
    still_open = F.trunc(F.date_sub(F.to_date(arrival), close_day), "month")
    rows = facts.select("campaign_id", active.alias("active"), F.greatest(active, still_open).alias("month"), arrival.alias("arrival"), whole_cents("cost_eur").alias("cents"))
    if closed:
        rows = rows.where(F.col("month") > F.lit(closed))
    current = F.col("active") == F.col("month")
    sums = [F.sum(F.when(own, F.col("cents"))).alias(name) for name, own in (("current", current), ("adjusted", ~current))]
    rows = rows.groupBy("campaign_id", "month").agg(*sums, F.max("arrival").alias("arrival"))
    rows = rows.join(campaigns.select("campaign_id", "account_code"), "campaign_id", "left").groupBy("account_code", "month")
    current, adjusted = (F.coalesce(F.sum(c), F.lit(0)) for c in ("current", "adjusted"))
    return rows.agg(
        euros(current).alias("current_eur"),
        euros(adjusted).alias("adjustment_eur"),
        euros(current + adjusted).alias("total_eur"),
        F.max("arrival").alias("last_arrival"),
    )


def bill_accounts(facts: DataFrame, campaigns: DataFrame, path: str, close_day: int = 5) -> DataFrame:
    """Bring the statements at ``path`` up to date with ``facts`` and return all of them.

    A month's statement closes when day ``close_day`` of the next month ends. A row is billed in the month of its
    ``date`` (or of its arrival, if it has none), or if that is closed when it arrives, as an adjustment in the earliest
    month still open. ``facts`` must hold each delivery once, and all that arrived up to its latest row. Statements that
    were closed by the latest row of an earlier run stay as they are, even if the catalogue now says otherwise; the
    others are made anew. Rows whose campaign is not in the catalogue are billed to the account NULL.
    """
    require_columns(facts, ["campaign_id", "cost_eur", "date", "loaded_at"])
    require_columns(campaigns, ["campaign_id", "account_code"])
    if not 1 <= close_day <= 28:
        raise ValueError("expected a closing day from 1 to 28")
    spark = facts.sparkSession
    earlier = recorded_parts(spark, path)
    closed = date.fromisoformat(earlier[-1]["label"]) if earlier and earlier[-1]["label"] else None
    part = write_part(_bills(facts, campaigns, close_day, closed), path)
    written = spark.read.parquet(f"{path}/parts/part={part}")
    last_closed = F.add_months(F.trunc(F.date_sub(F.to_date(F.max("last_arrival")), close_day), "month"), -1)
    now_closed = max(filter(None, [closed, written.agg(last_closed).first()[0]]), default=None)
    record_part(spark, path, part, now_closed and now_closed.isoformat())
    return account_statements(spark, path)


def account_statements(spark: SparkSession, path: str) -> DataFrame:
    """One row per account and month: ``current_eur``, ``adjustment_eur`` for earlier months, and ``total_eur``."""
    parts = recorded_parts(spark, path)
    rows = read_parts(spark, path, STATEMENTS)
    if parts:
        # Each run wrote all months open before it; only those it closed, or the last run's, are final.
        closed = F.create_map(*[F.lit(v) for row in parts[:-1] for v in (row["part"], row["label"] or "")]) if parts[1:] else None
        last = F.col("part") == parts[-1]["part"]
        rows = rows.where(last if closed is None else last | (F.col("month") <= F.try_to_date(closed[F.col("part")])))
    return rows.select("account_code", "month", "current_eur", "adjustment_eur", "total_eur")
