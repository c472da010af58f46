import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.operators import (
    alert_history,
    alert_threshold_search,
    daily_portfolio_summary,
    inefficiency_counts,
    inefficient,
    kth_largest,
    portfolio_summary,
    report_rows,
    threshold_sweep,
    worst,
    worst_per_group,
)
from spendlens.operators import thresholds

METRICS = "campaign_id string, total_cost_eur double, total_conversions bigint, cost_per_conversion_eur double"


def ratios(spark, values):
    """A metrics table with one campaign per ratio value (None for no ratio)."""
    return spark.createDataFrame(
        [(f"c{i:03d}", None, None, v) for i, v in enumerate(values)], METRICS
    )


def test_counts_agree_with_the_flagged_rows_at_any_threshold(spark):
    values = [None, 0.0, 2.5, 2.5, 7.0, 41.5, 1e9]
    df = ratios(spark, values)
    for threshold in (0.0, 2.5, 2.6, 1e9):
        flagged = sorted(v for v in values if v is not None and v > threshold)
        assert sorted(r[3] for r in inefficient(df, threshold).collect()) == flagged
        assert tuple(inefficiency_counts(df, threshold).first()) == (len(values), len(flagged))
        share = portfolio_summary(df, threshold, 40.0).first()["inefficient_pct"]
        assert share == pytest.approx(100 * len(flagged) / len(values))


def test_threshold_is_strict(spark):
    df = ratios(spark, [10.0, 10.001, None])
    assert [r[3] for r in inefficient(df, 10.0).collect()] == [10.001]


def test_alert_is_inclusive_at_exactly_the_share(spark):
    forty = ratios(spark, [20.0] + [1.0] * 39)
    s = portfolio_summary(forty).first()
    assert s["inefficient_pct"] == 2.5 and s["alert"] is True
    # One more campaign that never converts is counted, so the share drops below the alert.
    s = portfolio_summary(ratios(spark, [20.0] + [1.0] * 39 + [None])).first()
    assert (s["total"], s["inefficient"], s["alert"]) == (41, 1, False)


def test_empty_metrics(spark):
    s = portfolio_summary(ratios(spark, [])).first()
    assert tuple(s) == (0, 0, 0.0, False)


def test_share_divides_before_multiplying(spark):
    s = portfolio_summary(ratios(spark, [20.0] * 29 + [1.0] * 71)).first()
    assert s["inefficient_pct"] == 29 / 100 * 100


def test_report_scope(spark):
    df = ratios(spark, [20.0, 1.0, None])
    assert report_rows(df, only_inefficient=True).count() == 1
    assert report_rows(df, only_inefficient=False).count() == 3


def test_worst_follows_filter_and_breaks_ties_by_id(spark):
    df = ratios(spark, [50.0] * 12 + [1.0] * 5)
    top = worst(df, 10.0, 10).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert [r["campaign_id"] for r in top] == [f"c{i:03d}" for i in range(10)]
    assert inefficient(df).count() == 12
    assert worst(ratios(spark, [20.0, 30.0, 5.0]), 10.0, 10).count() == 2


def test_worst_puts_null_id_last(spark):
    df = spark.createDataFrame([(None, None, None, 20.0), ("b", None, None, 20.0)], METRICS)
    assert [r["campaign_id"] for r in worst(df).collect()] == ["b", None]


def test_worst_per_group_matches_brute_force(spark):
    rng = random.Random(7)
    data = [(f"c{i}", None, None, float(rng.randint(5, 40)), rng.choice(["a", "b", None])) for i in range(300)]
    df = spark.createDataFrame(data, METRICS + ", channel string")
    got = {(r["channel"], r["rank"]): r["campaign_id"] for r in worst_per_group(df, "channel", 10.0, 3).collect()}
    want = {}
    for ch in ["a", "b", None]:
        flagged = sorted((d for d in data if d[4] == ch and d[3] > 10.0), key=lambda d: (-d[3], d[0]))
        for rank, d in enumerate(flagged[:3], 1):
            want[(ch, rank)] = d[0]
    assert got == want


def test_threshold_sweep_is_monotone(spark):
    rng = random.Random(3)
    df = ratios(spark, [rng.uniform(0, 30) for _ in range(200)] + [None] * 10)
    sweep = sorted(threshold_sweep(df, [20.0, 5.0, 10.0, 10.0, 15.0]).collect(), key=lambda r: r["threshold"])
    assert [r["threshold"] for r in sweep] == [5.0, 10.0, 15.0, 20.0]
    assert len({r["total"] for r in sweep}) == 1
    flagged = [r["inefficient"] for r in sweep]
    assert flagged == sorted(flagged, reverse=True)
    for r in sweep:
        assert r["inefficient"] == inefficiency_counts(df, r["threshold"]).first()["inefficient"]


def brute_threshold(values, alert_pct=2.5):
    total = len(values)
    if total == 0:
        return (None, 0, 0)
    present = [v for v in values if v is not None]
    for t in sorted({0.0, *present}):
        above = sum(1 for v in present if v > t)
        if above / total * 100 < alert_pct:
            return (t, above, total)
    return (None, None, total)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 60).map(float)), max_size=120))
def test_alert_threshold_search_matches_brute_force(spark, values):
    got = tuple(alert_threshold_search(ratios(spark, values)).first())
    assert got == brute_threshold(values)


def test_kth_largest_narrows_exactly(spark, monkeypatch):
    monkeypatch.setattr(thresholds, "SLICE_LIMIT", 50)
    rng = random.Random(11)
    values = [float(rng.randint(0, 500)) for _ in range(3000)] + [250.0] * 400
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values, reverse=True)
    for k in (1, 17, 600, 1500, 3399, 3400):
        assert kth_largest(df, "v", k) == ordered[k - 1]
    assert kth_largest(df, "v", 3401) is None


def test_daily_summary(spark):
    df = spark.createDataFrame(
        [("a", None, None, 20.0, "2024-01-01"), ("b", None, None, 1.0, "2024-01-01"), ("a", None, None, None, None)],
        METRICS + ", date string",
    )
    got = {r["date"]: (r["total"], r["inefficient"], r["alert"]) for r in daily_portfolio_summary(df).collect()}
    assert got == {"2024-01-01": (2, 1, True), None: (1, 0, False)}


def brute_history(facts, threshold=10.0, alert_pct=2.5):
    out = {}
    for b in sorted({f[3] for f in facts}):
        seen = {}
        for cid, cost, conv, batch in facts:
            if batch <= b:
                c, n = seen.get(cid, (None, None))
                if cost is not None:
                    c = (c or 0) + round(cost * 100)
                if conv is not None:
                    n = (n or 0) + conv
                seen[cid] = (c, n)
        flagged = sum(1 for c, n in seen.values() if n is not None and n > 0 and c is not None and c / 100 / n > threshold)
        pct = flagged / len(seen) * 100
        out[b] = (len(seen), flagged, pct >= alert_pct)
    return out


def test_alert_history_matches_brute_force(spark):
    rng = random.Random(5)
    facts = [
        (rng.choice(["a", "b", "c", None, "d"]), rng.choice([None, float(rng.randint(1, 90))]),
         rng.choice([None, 0, 1, 2, 5, -1]), rng.randint(1, 12))
        for _ in range(400)
    ]
    df = spark.createDataFrame(facts, "campaign_id string, cost_eur double, conversions bigint, batch_id bigint")
    got = {r["batch_id"]: (r["total"], r["inefficient"], r["alert"]) for r in alert_history(df).collect()}
    assert got == brute_history(facts)
    totals = [got[b][0] for b in sorted(got)]
    assert totals == sorted(totals)
