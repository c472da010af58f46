import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlens.functions.money import euros, whole_cents
from spendlens.operators import (
    campaign_metrics,
    campaign_totals,
    channel_efficiency,
    daily_campaign_metrics,
    metrics_as_of_batch,
)
from spendlens.schema import require_columns

FACTS = "campaign_id string, cost_eur double, conversions bigint"


def one_campaign(spark, pairs):
    """Metrics of one campaign built from (cost, conversions) rows."""
    df = spark.createDataFrame([("c", c, n) for c, n in pairs], FACTS)
    (row,) = campaign_metrics(df).collect()
    return row


def test_column_check_passes_tables_on_and_names_what_is_missing(spark):
    df = spark.createDataFrame([], "clicks bigint, conversions bigint, `cost eur` double")
    assert require_columns(df, ["clicks", "cost eur"]) is df
    with pytest.raises(ValueError, match="Missing required columns") as err:
        require_columns(df, ["conversions", "cost_eur", "date"])
    assert "cost_eur" in str(err.value) and "date" in str(err.value) and "conversions" not in str(err.value)


def test_column_check_is_case_sensitive(spark):
    df = spark.createDataFrame([("1", 1.0, 1)], "campaign_id string, Cost_EUR double, conversions bigint")
    with pytest.raises(ValueError, match="cost_eur"):
        require_columns(df)


def test_metric_values(spark):
    facts = [("winter", 0.005, 1), ("winter", 7.99, None), ("winter", -2.0, 3), (None, 1.1, -1), (None, 2.2, 1), ("idle", None, 0)]
    df = spark.createDataFrame(facts, FACTS)
    got = {r["campaign_id"]: tuple(r)[1:] for r in campaign_metrics(df).collect()}
    assert got == {
        "winter": (Decimal("6.00"), 4, 1.5),
        None: (Decimal("3.30"), 0, None),
        "idle": (None, 0, None),
    }
    assert campaign_metrics(df).schema["total_cost_eur"].dataType.simpleString() == "decimal(28,2)"


@pytest.mark.parametrize(
    "pairs, ratio",
    [
        ([(100.0, 1), (100.0, 99)], 2.0),  # a ratio of sums, not a mean of row ratios
        ([(50.0, 0)], None),  # spends but never converts
        ([(-50.0, -1)], None),  # negative conversions give no ratio
        ([(100.0, 10)], 10.0),
        ([(100.01, 10)], 10.001),
        ([(60.0, None), (None, 2)], 30.0),  # NULLs in different rows are skipped per column
        ([(None, 5)], None),
        ([(30.0, 1), (30.0, 1), (0.0, 2)], 15.0),  # duplicate rows add up
        ([(100.0, 5), (-60.0, 0)], 8.0),  # refunds are kept
        ([(0.05, 0), (8.05, 0), (1.90, 1)], 10.0),  # exact cents: no floating-point drift
        ([(float("nan"), 1)], None),  # NaN cost is unusable, not "greater than everything"
    ],
)
def test_ratio_edges(spark, pairs, ratio):
    row = one_campaign(spark, pairs)
    if ratio is None:
        assert row["cost_per_conversion_eur"] is None
    else:
        assert row["cost_per_conversion_eur"] == pytest.approx(ratio, rel=1e-12)


def test_cost_rounded_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", 0.125, 1), ("b", -0.125, 1), ("c", 2.675, 1)], FACTS)
    got = {r[0]: r[1] for r in campaign_totals(df).collect()}
    assert got == {"a": Decimal("0.13"), "b": Decimal("-0.13"), "c": Decimal("2.68")}


def test_null_ids_form_one_group_and_order_does_not_matter(spark):
    data = [(None, 1.0, 1), (None, 2.0, 1), ("x", 3.0, None), ("x", None, None)]
    a = campaign_totals(spark.createDataFrame(data, FACTS)).collect()
    b = campaign_totals(spark.createDataFrame(list(reversed(data)), FACTS).repartition(3)).collect()
    key = lambda r: (r[0] is None, r[0] or "")
    assert sorted(map(tuple, a), key=key) == sorted(map(tuple, b), key=key)
    got = {r[0]: (r[1], r[2]) for r in a}
    assert got == {None: (Decimal("3.00"), 2), "x": (Decimal("3.00"), None)}


def test_ids_with_leading_zeros_stay_apart(spark):
    df = spark.createDataFrame([("007", 1.0, 1), ("7", 1.0, 1)], FACTS)
    assert campaign_totals(df).count() == 2


def test_conversions_conserved(spark):
    data = [(str(i % 7), float(i), i % 5 - 1) for i in range(200)]
    df = spark.createDataFrame(data, FACTS)
    total = sum(r[2] for r in campaign_totals(df).collect())
    assert total == sum(n for _, _, n in data)


def test_daily_metrics_sum_to_campaign_totals(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1, "2024-01-01"), ("a", 2.0, 2, "2024-01-02"), ("a", 3.0, 3, None)],
        FACTS + ", date string",
    ).selectExpr("campaign_id", "cost_eur", "conversions", "cast(date as date) as date")
    daily = daily_campaign_metrics(df).collect()
    assert len(daily) == 3
    assert sum(r["total_conversions"] for r in daily) == 6


def test_as_of_batch_excludes_later_batches(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1, 20250101), ("a", 5.0, 1, 20250701), ("b", 2.0, 1, 20250630)],
        FACTS + ", batch_id bigint",
    )
    got = {r[0]: r[1] for r in metrics_as_of_batch(df, 20250630).collect()}
    assert got == {"a": Decimal("1.00"), "b": Decimal("2.00")}


def test_channel_groups_are_normalised(spark):
    df = spark.createDataFrame(
        [
            ("a", "Search", 10.0, 1),
            ("a", "search ", 10.0, 1),
            ("b", " SEARCH", 30.0, 1),
            ("c", None, 5.0, 0),
            ("d", "", 5.0, 1),
            (None, "Video", 1.0, 1),
        ],
        "campaign_id string, channel string, cost_eur double, conversions bigint",
    )
    got = {r["channel"]: (r["campaigns"], r["total_cost_eur"], r["total_conversions"]) for r in channel_efficiency(df).collect()}
    assert got == {
        "search": (2, Decimal("50.00"), 3),
        None: (2, Decimal("10.00"), 1),
        "video": (0, Decimal("1.00"), 1),
    }


def test_whole_cents_round_like_a_decimal_cast(spark):
    rng = random.Random(1)
    values = [0.125, -0.125, 2.675, 1.005, -1.005, 0.0, -0.0, 1e15 + 0.5, 123456789.995, float("inf"), float("nan"), None]
    values += [rng.uniform(-1e6, 1e6) for _ in range(3000)]
    values += [round(rng.uniform(-1e4, 1e4), 3) for _ in range(3000)]
    values += [rng.randint(-10**9, 10**9) / 1000 + 0.0005 for _ in range(3000)]  # near half cents
    values += [rng.randint(-10**12, 10**12) / 100 for _ in range(1000)]  # whole cents, large amounts
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(
        euros(whole_cents("x")).alias("fast"), F.col("x").try_cast("decimal(18,2)").alias("exact")
    ).collect()
    assert all(r["fast"] == r["exact"] for r in got)


def brute_metrics(rows):
    """Per-campaign totals and ratio computed in plain Python with exact cents."""
    out = {}
    for cid, cost, conv in rows:
        cents, n = out.get(cid, (None, None))
        if cost is not None and cost == cost:  # NaN is unusable
            c = Decimal(repr(cost)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
            cents = (cents or 0) + int(c * 100)
        if conv is not None:
            n = (n or 0) + conv
        out[cid] = (cents, n)
    result = {}
    for cid, (cents, n) in out.items():
        total = None if cents is None else Decimal(cents) / 100
        ratio = float(total) / n if (n is not None and n > 0 and total is not None) else None
        result[cid] = (total, n, ratio)
    return result


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "c", None]),
            st.one_of(st.none(), st.just(float("nan")), st.integers(-10**6, 10**7).map(lambda c: c / 1000)),
            st.one_of(st.none(), st.integers(-3, 50)),
        ),
        max_size=60,
    )
)
def test_metrics_match_brute_force(spark, rows):
    got = {r[0]: (r[1], r[2], r[3]) for r in campaign_metrics(spark.createDataFrame(rows, FACTS)).collect()}
    want = brute_metrics(rows)
    assert got.keys() == want.keys()
    for cid, (total, n, ratio) in want.items():
        g_total, g_n, g_ratio = got[cid]
        assert (g_total, g_n) == (total, n)
        assert (g_ratio is None and ratio is None) or g_ratio == pytest.approx(ratio, rel=1e-12)


def test_whole_number_costs_and_white_space_in_channels(spark):
    from spendlens.operators import campaign_metrics, channel_efficiency

    for kind in ("int", "bigint", "decimal(12,0)"):
        facts = spark.sql(f"select 1 as campaign_id, cast(x as {kind}) as cost_eur, 1 as conversions from values (30000000), (-2147483647), (5) as t(x)")
        assert campaign_metrics(facts).first()["total_cost_eur"] == 30000000 - 2147483647 + 5
    facts = spark.sql("select 1 as campaign_id, 1.0D as cost_eur, 1 as conversions, x as channel from values ('\tSearch'), ('search \n'), (' ') as t(x)")
    assert sorted(str(r["channel"]) for r in channel_efficiency(facts).collect()) == ["None", "search"]


def test_channel_share_reads_the_facts_once(spark, small_dir):
    from spendlens.plans.over_tables import channel_share_of_spend

    plan = channel_share_of_spend(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
