import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.functions.text import normalize_name
from spendlens.plans import synthetic_facts_export, synthetic_report
from spendlens.sources import name_pool, synthetic_campaigns
from spendlens.sources.synthetic import CHANNELS

from tests.conftest import rows

# Made-up catalogue names, some raw, some repeated, one NULL and one that normalises to nothing.
NAMES = ["Ash, Birch and Cole", "Dale-Elm Inc.", "A - B", None, ",.", "Ash, Birch and Cole", "Čelina Électrique", "Q|R & S"]


def catalogue(spark, names=NAMES):
    return spark.createDataFrame(list(enumerate(names)), "campaign_id bigint, campaign_name string")


def test_normalize_name_examples(spark):
    df = spark.createDataFrame([(n,) for n in ["Ash, Birch and Cole", "Dale-Elm Inc.", "A - B", None, " x "]], "n string")
    got = [r[0] for r in df.select(normalize_name("n")).collect()]
    assert got == ["Ash_Birch_and_Cole", "Dale_Elm_Inc", "A___B", None, "_x_"]
    twice = df.select(normalize_name(normalize_name("n"))).collect()
    assert [r[0] for r in twice] == got


def test_name_pool_properties(spark):
    pool = name_pool(catalogue(spark), size=10, seed=1).collect()
    assert [r["pool_index"] for r in sorted(pool)] == list(range(10))
    names = {r["campaign_name"] for r in pool}
    assert names == {"Ash_Birch_and_Cole", "Dale_Elm_Inc", "A___B", "Čelina_Électrique", "Q|R_&_S"}
    for n in names:
        assert n and not any(c in n for c in ",.- ")
    assert rows(name_pool(catalogue(spark), size=10, seed=1)) == rows(name_pool(catalogue(spark), size=10, seed=1))
    assert name_pool(catalogue(spark), size=10, rows=3, seed=1).count() == 3


def test_name_pool_without_candidates_fails(spark):
    with pytest.raises(ValueError):
        name_pool(catalogue(spark, [None, ".,"]), size=5).count()


def test_same_rows_for_any_partitioning(spark):
    pool = ["a", "b", "c"]
    one = synthetic_campaigns(spark, pool, 5000, seed=42, end_date="2025-01-01", partitions=1)
    seven = synthetic_campaigns(spark, pool, 5000, seed=42, end_date="2025-01-01", partitions=7)
    assert rows(one) == rows(seven)
    other = synthetic_campaigns(spark, pool, 5000, seed=43, end_date="2025-01-01")
    assert rows(other) != rows(one)


def test_bounds_and_funnel(spark):
    df = synthetic_campaigns(spark, ["a", "b"], 20000, seed=7, end_date="2024-03-01")
    stats = df.agg(
        F.count("*").alias("n"),
        F.countDistinct("campaign_id").alias("ids"),
        F.min("campaign_id"), F.max("campaign_id"),
        F.min("impressions"), F.max("impressions"),
        F.count_if(F.col("clicks") > F.col("impressions")).alias("bad_clicks"),
        F.min("clicks"),
        F.count_if(F.col("conversions") > F.col("clicks")).alias("bad_conv"),
        F.min("conversions"),
        F.min("cost_eur"), F.max("cost_eur"),
        F.min("date"), F.max("date"),
        F.count_if(F.col("channel").isin(*CHANNELS)).alias("channels"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in df.columns],
    ).first()
    assert stats["n"] == stats["ids"] == 20000
    assert (stats[2], stats[3]) == (0, 19999)
    assert 1000 <= stats[4] and stats[5] <= 499_999
    assert stats["bad_clicks"] == 0 and stats[7] >= 10
    assert stats["bad_conv"] == 0 and stats[9] >= 1
    assert Decimal("100.00") <= stats[10] and stats[11] <= Decimal("10000.00")
    assert stats[12] >= dt.date(2000, 1, 1) and stats[13] < dt.date(2024, 3, 1)
    assert stats["channels"] == 20000
    assert all(stats[f"null_{c}"] == 0 for c in df.columns)


def test_channels_are_roughly_uniform(spark):
    df = synthetic_campaigns(spark, ["a"], 40000, seed=3, end_date="2025-01-01")
    counts = {r[0]: r[1] for r in df.groupBy("channel").count().collect()}
    assert set(counts) == set(CHANNELS)
    assert all(abs(c - 10000) < 4 * 87 for c in counts.values())  # four standard deviations


def test_flagged_share_near_expected(spark):
    n = 200_000
    df = synthetic_campaigns(spark, ["a"], n, seed=42, end_date="2025-01-01")
    flagged = df.where(F.col("cost_eur").cast("double") / F.col("conversions") > 10.0).count()
    expected, sd = 0.02885 * n, (n * 0.02885 * (1 - 0.02885)) ** 0.5
    assert abs(flagged - expected) < 4 * sd


def test_export_and_report_round_trip(spark, tmp_path):
    campaigns = catalogue(spark)
    export = synthetic_facts_export(campaigns, str(tmp_path / "facts"), rows=3000, seed=5, end_date="2025-01-01", pool_size=4)
    assert export.rows == 3000 and export.bytes > 0
    generated = synthetic_campaigns(spark, name_pool(campaigns, 4, 3000, 5), 3000, 5, "2025-01-01")
    assert rows(export.facts) == rows(generated)
    report = synthetic_report(
        spark, campaigns, str(tmp_path / "facts2"), str(tmp_path) + "/rep_", "x",
        rows=3000, seed=5, end_date="2025-01-01", pool_size=4,
    )
    want = generated.where(F.col("cost_eur").cast("double") / F.col("conversions") > 10.0)
    got = report.report
    assert got.count() == want.count()
    assert {int(r[0]) for r in got.collect()} == {r[0] for r in want.collect()}
