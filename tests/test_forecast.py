import os

from pyspark.sql import functions as F

from spendlens.operators import campaign_metrics
from spendlens.operators.forecast import cost_per_conversion_forecast

AS_OF = 20250630


def test_forecast_beats_history_and_portfolio_on_later_rows(spark, data_root):
    facts = spark.read.parquet(os.path.join(data_root, "sf0.01", "ad_facts.parquet"))
    later = facts.where((F.col("batch_id") > AS_OF) & (F.col("date") >= "2025-07-01"))
    actual = campaign_metrics(later).select("campaign_id", F.col("cost_per_conversion_eur").alias("actual"))
    known = facts.where(F.col("batch_id") <= AS_OF)
    sums = known.where(~F.isnan("cost_eur")).agg(F.sum("cost_eur")).first()[0], known.agg(F.sum("conversions")).first()[0]
    overall = F.lit(sums[0] / sums[1])
    both = cost_per_conversion_forecast(facts, AS_OF).join(actual.dropna(), "campaign_id")
    guesses = F.col("forecast_cost_per_conversion_eur"), F.coalesce("history_cost_per_conversion_eur", overall), overall
    count, forecast, history, portfolio = both.agg(F.count("*"), *[F.avg(F.abs(g - F.col("actual"))) for g in guesses]).first()
    assert count >= 100
    assert forecast < min(history, portfolio)


def test_forecast_is_positive_and_ignores_later_rows(spark):
    schema = "campaign_id long, cost_eur double, conversions long, batch_id long"
    rows = [(1, 40.0, 10, 1), (2, -90.0, 0, 1), (3, None, None, 1), (4, 50.0, 0, 1), (None, 20.0, 10, 1)]
    early = {r[0]: r[2] for r in cost_per_conversion_forecast(spark.createDataFrame(rows, schema), 1, prior=10).collect()}
    assert early == {1: 2.5, 2: 1.0, 3: 1.0, 4: 6.0}
    more = spark.createDataFrame([*rows, (1, 900.0, 1, 2), (5, 1.0, 1, 2)], schema)
    assert {r[0]: r[2] for r in cost_per_conversion_forecast(more, 1, prior=10).collect()} == early
    unconverted = cost_per_conversion_forecast(spark.createDataFrame(rows[1:3], schema), 1)
    assert all(r[2] == 0.01 for r in unconverted.collect())
    assert cost_per_conversion_forecast(more.limit(0), 1).collect() == []
