"""What to expect: cost per conversion in the months ahead, and recent days once all their rows have arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.functions.money import cost_per_conversion, euros, whole_cents
from spendlens.operators.metrics import metrics_as_of_batch
from spendlens.schema import REQUIRED_COLUMNS, require_columns

# A campaign's own history counts as much as the portfolio's ratio once it has this many conversions.
PRIOR_CONVERSIONS = 30
LEAST_RATIO = 0.01


def cost_per_conversion_forecast(facts: DataFrame, as_of: int, prior: int = PRIOR_CONVERSIONS) -> DataFrame:
    """Forecast per campaign from the rows loaded up to batch ``as_of``.

    Few conversions say little about a campaign, so its history is drawn towards the ratio of the whole
    portfolio, as if it had had ``prior`` more conversions at that price. Campaigns that only spend
    are thus forecast above the portfolio. Forecasts are at least one cent, also where refunds exceed
    spend or nothing has converted yet. Rows without a campaign count for the portfolio only.
    """
    metrics = metrics_as_of_batch(facts, as_of)
    sums = metrics.agg(F.sum("total_cost_eur").alias("cost"), F.sum("total_conversions").alias("conversions"))
    overall = sums.select(cost_per_conversion("cost", "conversions")).first()[0] or LEAST_RATIO
    cost = F.greatest(F.coalesce(F.col("total_cost_eur").cast("double"), F.lit(0.0)), F.lit(0.0))
    conversions = F.greatest(F.coalesce("total_conversions", F.lit(0)), F.lit(0))
    expected = (cost + F.lit(prior * overall)) / (conversions + F.lit(prior))
    return metrics.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id",
        F.col("cost_per_conversion_eur").alias("history_cost_per_conversion_eur"),
        F.greatest(expected, F.lit(LEAST_RATIO)).alias("forecast_cost_per_conversion_eur"),
    )


def late_spend_forecast(facts: DataFrame, as_of: int) -> DataFrame:
    """What each day will have cost and converted once its late rows are there, seen from load batch ``as_of``.

    Rows arrive with a delay of some days. For every delay, the days that are old enough tell by which factor it
    makes a sum grow, compared with all that had arrived sooner. A day is then expected to grow by the factors
    of all delays that still lie ahead of it. Costs and conversions have factors of their own.

    ``facts`` has ``batch_id`` as yyyymmdd and each delivery once. Rows without a date, and all of later batches, are
    ignored. Facts are added up per day and delay first; what follows has as many rows as there are days.
    """
    require_columns(facts, [*REQUIRED_COLUMNS, "date", "batch_id"])
    known = facts.where((F.col("batch_id") <= F.lit(as_of)) & F.col("date").isNotNull())
    arrived = F.to_date(F.col("batch_id").cast("string"), "yyyyMMdd")
    today = F.to_date(F.lit(str(as_of)), "yyyyMMdd")
    delay = F.greatest(F.datediff(arrived, "date"), F.lit(0)).alias("delay")
    age = F.greatest(F.datediff(today, "date"), F.lit(0)).alias("age")
    cells = known.groupBy("date", delay, age).agg(
        F.coalesce(F.sum(whole_cents("cost_eur")), F.lit(0)).alias("cents"),
        F.coalesce(F.sum("conversions"), F.lit(0)).alias("conversions"),
    )
    amounts = ("cents", "conversions")
    # A sum counts as known sooner for all delays above its own that its day is old enough to have seen.
    def change(at: str, sooner: str, own: str) -> Column:
        sums = [F.expr(f"bigint({sign} * {a})").alias(f"{name}{a}") for a in amounts for name, sign in (("sooner_", sooner), ("", own))]
        return F.struct(F.expr(at).alias("delay"), *sums)

    changes = F.array(change("delay", "0", "1"), change("delay + 1", "1", "0"), change("age + 1", "-1", "0"))
    steps = cells.select(F.inline(changes)).groupBy("delay")
    steps = steps.agg(*[F.sum(c).alias(c) for a in amounts for c in (f"sooner_{a}", a)])
    in_order = W.orderBy("delay")

    def growth(amount: str) -> Column:
        sooner = F.sum(f"sooner_{amount}").over(in_order)
        factor = F.when((sooner > 0) & (F.col("delay") > 0), 1 + F.col(amount) / sooner)
        return F.when(factor > 0, F.log(factor)).otherwise(0.0).alias(amount)

    ahead = in_order.rowsBetween(W.currentRow, W.unboundedFollowing)
    factors = steps.select("delay", *[growth(a) for a in amounts]).select(
        F.coalesce(F.lag("delay").over(in_order), F.lit(-1)).alias("from_age"),
        F.col("delay").alias("below_age"),
        *[F.exp(F.sum(a).over(ahead)).alias(f"{a}_factor") for a in amounts],
    )
    days = cells.groupBy("date", "age").agg(*[F.sum(a).alias(a) for a in amounts])
    near = (F.col("age") >= F.col("from_age")) & (F.col("age") < F.col("below_age"))
    # One row per delay that ever occurred, at most the number of days in the table.
    return days.join(F.broadcast(factors), near, "left").select(
        "date",
        euros("cents").alias("cost_so_far_eur"),
        F.col("conversions").alias("conversions_so_far"),
        (F.col("cents") / 100 * F.coalesce("cents_factor", F.lit(1.0))).alias("expected_cost_eur"),
        (F.col("conversions") * F.coalesce("conversions_factor", F.lit(1.0))).alias("expected_conversions"),
    )
