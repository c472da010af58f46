import datetime as dt
from decimal import Decimal

from spendlens.operators import (
    account_efficiency,
    campaign_efficiency_trend,
    campaign_funnel_rates,
    channel_spend_share,
    duplicate_rows,
    late_arrival_profile,
    redelivered_rows,
    unknown_campaign_rows,
)
from spendlens.operators.quality import curated_rows

FACTS = (
    "campaign_id bigint, campaign_name string, channel string, impressions bigint, clicks bigint, "
    "conversions bigint, cost_eur double, date date, loaded_at timestamp_ntz, batch_id bigint"
)
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
T1, T2, T9 = dt.datetime(2024, 1, 2, 5), dt.datetime(2024, 1, 3, 5), dt.datetime(2024, 1, 20, 5)


def facts(spark, data):
    return spark.createDataFrame(data, FACTS)


def test_duplicates_need_every_column_equal(spark):
    nan = float("nan")
    row = (1, "a", "Search", 10, 2, 1, nan, D1, T1, 20240102)
    moved = (1, "a", "Search", 10, 2, 1, nan, D1, T2, 20240103)
    nulls = (None, None, None, None, None, None, None, None, T1, 20240102)
    got = duplicate_rows(facts(spark, [row, row, row, moved, nulls, nulls])).collect()
    copies = sorted(r["copies"] for r in got)
    assert copies == [2, 3]
    assert sum(c - 1 for c in copies) == 6 - 3  # input rows minus distinct rows


def test_redeliveries_span_batches(spark):
    row = (1, "a", "Search", 10, 2, 1, 5.0, D1, T1, 20240102)
    again = (1, "a", "Search", 10, 2, 1, 5.0, D1, T9, 20240120)
    same_batch = (2, "b", "Video", 1, 1, 1, 1.0, D1, T1, 20240102)
    got = redelivered_rows(facts(spark, [row, row, again, same_batch, same_batch])).collect()
    assert [(r["campaign_id"], r["deliveries"], r["batches"], r["first_batch_id"], r["last_batch_id"]) for r in got] == [
        (1, 3, 2, 20240102, 20240120)
    ]


def test_late_arrivals_per_batch(spark):
    data = [
        (1, "a", "Search", 1, 1, 1, 1.0, D1, T1, 20240102),  # next morning: on time
        (1, "a", "Search", 1, 1, 1, 1.0, D1, T9, 20240120),  # 19 days late
        (1, "a", "Search", 1, 1, 1, 1.0, None, T9, 20240120),  # no activity day
        (1, "a", "Search", 1, 1, 1, 1.0, D2, T9, 20240120),  # 18 days late
    ]
    got = {r["batch_id"]: tuple(r)[1:] for r in late_arrival_profile(facts(spark, data)).collect()}
    assert got == {20240102: (1, 0, 0.0, 1), 20240120: (3, 2, 2 / 3 * 100, 19)}


def test_funnel_rates_are_ratios_of_sums(spark):
    data = [
        (1, "a", "Search", 100, 10, 1, 1.0, D1, T1, 1),
        (1, "a", "Search", 300, 10, None, 1.0, D1, T1, 1),
        (2, "b", "Search", 0, 0, 0, 1.0, D1, T1, 1),
        (None, "c", "Search", None, 5, 5, 1.0, D1, T1, 1),
    ]
    got = {r["campaign_id"]: tuple(r)[1:] for r in campaign_funnel_rates(facts(spark, data)).collect()}
    assert got == {1: (400, 20, 1, 0.05, 0.05), 2: (0, 0, 0, None, None), None: (None, 5, 5, None, 1.0)}


def test_unknown_campaigns(spark):
    data = [
        (1, "a", "Search", 1, 1, 1, 1.0, D1, T1, 1),
        (7, "x", "Search", 1, 1, 1, 2.5, D1, T1, 1),
        (7, "x", "Search", 1, 1, 1, float("nan"), D1, T1, 1),
        (None, "x", "Search", 1, 1, 1, 2.5, D1, T1, 1),
    ]
    catalogue = spark.createDataFrame([(1, "a")], "campaign_id bigint, campaign_name string")
    got = [tuple(r) for r in unknown_campaign_rows(facts(spark, data), catalogue).collect()]
    assert got == [(7, 2, Decimal("2.50"))]


def test_channel_spend_share(spark):
    jan, feb = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    data = [
        (1, "a", "Search", 1, 1, 1, 30.0, jan, T1, 1),  # campaign 1 overall: 40 EUR for 2 -> flagged
        (1, "a", "video ", 1, 1, 1, 10.0, feb, T1, 1),
        (2, "b", "Search", 1, 1, 10, 10.0, jan, T1, 1),  # 1 EUR per conversion
        (None, "c", None, 1, 1, 0, 5.0, None, T1, 1),  # the NULL-id group never converts
    ]
    got = {(r["month"], r["channel"]): tuple(r)[2:] for r in channel_spend_share(facts(spark, data)).collect()}
    assert got == {
        (dt.date(2024, 1, 1), "search"): (Decimal("40.00"), Decimal("30.00"), 100.0, 75.0),
        (dt.date(2024, 2, 1), "video"): (Decimal("10.00"), Decimal("10.00"), 100.0, 100.0),
        (None, None): (Decimal("5.00"), Decimal("0.00"), 100.0, 0.0),
    }


def test_campaign_efficiency_trend(spark):
    jan, feb, apr = dt.date(2024, 1, 9), dt.date(2024, 2, 9), dt.date(2024, 4, 9)
    data = [
        (1, "a", "Search", 1, 1, 2, 20.0, jan, T1, 1),  # 10 per conversion
        (1, "a", "Search", 1, 1, 2, 30.0, feb, T1, 1),  # 15: up 50%
        (1, "a", "Search", 1, 1, 0, 5.0, apr, T1, 1),  # no ratio
        (1, "a", "Search", 1, 1, 1, 9.0, None, T1, 1),  # undated rows: their own month, no previous
        (2, "b", "Search", 1, 1, 1, 0.0, jan, T1, 1),  # zero ratio
        (2, "b", "Search", 1, 1, 1, 4.0, feb, T1, 1),
    ]
    trend = campaign_efficiency_trend(facts(spark, data)).collect()
    got = {(r["campaign_id"], r["month"]): (r[4], r[5], r[6]) for r in trend}
    assert got == {
        (1, dt.date(2024, 1, 1)): (10.0, None, None),
        (1, dt.date(2024, 2, 1)): (15.0, 10.0, 50.0),
        (1, dt.date(2024, 4, 1)): (None, 15.0, None),
        (1, None): (9.0, None, None),
        (2, dt.date(2024, 1, 1)): (0.0, None, None),
        (2, dt.date(2024, 2, 1)): (4.0, 0.0, None),
    }


def test_account_efficiency(spark):
    metrics = spark.createDataFrame(
        [
            (1, Decimal("30.00"), 1, 30.0),
            (2, Decimal("10.00"), 10, 1.0),
            (3, Decimal("5.00"), 0, None),
            (None, Decimal("50.00"), 2, 25.0),
        ],
        "campaign_id bigint, total_cost_eur decimal(28,2), total_conversions bigint, cost_per_conversion_eur double",
    )
    catalogue = spark.createDataFrame(
        [(1, "acc-1"), (2, "acc-1"), (3, "acc-2")], "campaign_id bigint, account_code string"
    )
    got = {r["account_code"]: tuple(r)[1:] for r in account_efficiency(metrics, catalogue).collect()}
    assert got == {
        "acc-1": (2, 1, Decimal("40.00"), 11, Decimal("30.00"), 40 / 11, 75.0),
        "acc-2": (1, 0, Decimal("5.00"), 0, Decimal("0.00"), None, 0.0),
        None: (1, 1, Decimal("50.00"), 2, Decimal("50.00"), 25.0, 100.0),
    }


def test_curating_keeps_the_first_delivery_and_is_stable(spark):
    schema = (
        "campaign_id long, campaign_name string, channel string, impressions long, clicks long, "
        "conversions long, cost_eur double, date string, loaded_at long, batch_id long"
    )
    rows = [
        (1, "A, B", "search ", 9, 5, 1, 1.004, None, 7, 2),
        (1, "A-B", "\tSEARCH", 9, 5, 1, 1.0, None, 7, 1),
        (1, "A_B", "Search", 9, 5, 1, 1.0, None, 8, 0),
        (1, "A_B", " Radio", 9, 5, 1, -1.0, None, 8, 0),
        (1, None, " ", None, None, 0, 2.0, "d", 8, 0),
        (None, "A_B", "Search", 9, 5, 1, 1.0, None, 1, 1),
        (2, "A_B", "Search", 9, 5, 1, float("nan"), None, 1, 1),
    ]
    once = curated_rows(spark.createDataFrame(rows, schema))
    got = [(r["campaign_name"], r["channel"], float(r["cost_eur"]), r["loaded_at"], r["batch_id"]) for r in once.collect()]
    assert sorted(got, key=str) == sorted(
        [("A_B", "Search", 1.0, 7, 1), ("A_B", "Radio", -1.0, 8, 0), (None, None, 2.0, 8, 0)], key=str
    )
    assert sorted(curated_rows(once).collect(), key=str) == sorted(once.collect(), key=str)
