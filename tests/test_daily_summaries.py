import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from spendlens.plans import over_tables
from spendlens.plans.daily_summaries import add_daily_summaries, date_range_summaries
from spendlens.plans.parts import write_part

RANGES = [*over_tables.DATE_RANGES, (date(1999, 1, 1), date(1999, 1, 2))]


def test_ranges_match_the_rows_whatever_the_loads(spark, small_dir, tmp_path):
    facts = over_tables.table(spark, small_dir, "ad_facts")
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    assert date_range_summaries(spark, one, RANGES).where("campaigns_estimate = 0 and median_cost_eur is null").count() == 4
    assert add_daily_summaries(facts, one, "all")
    for rest in range(3):
        assert add_daily_summaries(facts.where(F.pmod("batch_id", F.lit(3)) == rest), many, f"load {rest}")
    # Neither a repeated load nor one that failed before it was recorded counts.
    assert not add_daily_summaries(facts, many, "load 1")
    write_part(spark.read.parquet(f"{one}/parts").drop("part"), many)

    exact = ["from_date", "to_date", "total_cost_eur", "total_conversions", "cost_per_conversion_eur"]
    got, divided = (date_range_summaries(spark, path, RANGES).orderBy("from_date") for path in (one, many))
    assert got.select(exact).collect() == divided.select(exact).collect()
    for row in got.collect() + divided.collect():
        within = facts.where(F.col("date").between(row["from_date"], row["to_date"]))
        want = over_tables.ops.campaign_metrics(within, ()).first()
        assert tuple(row[c] for c in exact[2:]) == tuple(want)
        campaigns = within.select("campaign_id").distinct().where("campaign_id is not null").count()
        assert abs(row["campaigns_estimate"] - campaigns) <= 0.02 * campaigns
        costs = sorted(r[0] for r in within.select("cost_eur").collect() if r[0] is not None and not math.isnan(r[0]))
        for share, value in ((0.5, row["median_cost_eur"]), (0.95, row["p95_cost_eur"])):
            if costs:
                low, high = (costs[math.ceil((share + by) * len(costs)) - 1] for by in (-0.01, 0.01))
                assert low <= value <= high
            else:
                assert value is None


def test_days_without_a_usable_cost(spark, tmp_path):
    rows = [(1, None, 2, date(2025, 1, 1)), (2, float("nan"), None, date(2025, 1, 1)), (None, 5.0, 1, None)]
    facts = spark.createDataFrame(rows, "campaign_id bigint, cost_eur double, conversions bigint, date date")
    add_daily_summaries(facts, str(tmp_path), "a")
    day = date(2025, 1, 1)
    assert tuple(date_range_summaries(spark, str(tmp_path), [(day, day)]).first()) == (day, day, None, 2, None, 2.0, None, None)
    with pytest.raises(ValueError, match="before it starts"):
        date_range_summaries(spark, str(tmp_path), [(day, date(2024, 1, 1))])
