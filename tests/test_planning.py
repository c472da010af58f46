"""Budget plans, forecasts of late rows, name matching and shifts, on rows with known answers."""

import datetime as dt
import os
import random

import pytest

from spendlens.operators.budget import budget_reallocation
from spendlens.operators.forecast import late_spend_forecast
from spendlens.operators.quality import curated_rows
from spendlens.operators.shifts import cost_per_conversion_drivers, efficiency_change_points
from spendlens.plans import over_tables

METRICS = "campaign_id bigint, total_cost_eur decimal(28,2), total_conversions bigint"


def plan(spark, rows, **options):
    from decimal import Decimal

    metrics = spark.createDataFrame([(i, Decimal(str(cost)), n) for i, cost, n in rows], METRICS)
    catalogue = spark.createDataFrame([(i, "active" if i >= 0 else "ended") for i, _, _ in rows], "campaign_id bigint, status string")
    found = budget_reallocation(metrics, catalogue, **options).collect()
    return {r["campaign_id"]: (r["new_cost_eur"], r["expected_conversions"]) for r in found}


def check_best_plan(old, new, low=0.5, high=2.0, elasticity=0.7):
    """Same spend; no campaign with room to grow brings more per further euro than one that could give some up."""
    assert sum(cost for cost, _ in new.values()) == pytest.approx(sum(cost for cost, _ in old.values()), rel=1e-9)
    assert sum(n for _, n in new.values()) >= sum(n for _, n in old.values()) * (1 - 1e-12)
    gains, losses = [], []
    for i, (cost, conversions) in new.items():
        before, n = old[i]
        assert low - 1e-9 <= cost / before <= high + 1e-9
        assert conversions == pytest.approx(n * (cost / before) ** elasticity)
        next_euro = elasticity * conversions / cost
        gains += [next_euro] if cost / before < high - 1e-9 else []
        losses += [next_euro] if cost / before > low + 1e-9 else []
    assert max(gains, default=0) <= min(losses, default=1e99) * (1 + 1e-7)


def test_money_goes_where_the_next_euro_brings_most(spark):
    rng = random.Random(1)
    rows = [(i, round(rng.uniform(0.01, 10 ** rng.randint(0, 6)), 2), rng.randint(1, 10 ** rng.randint(1, 5))) for i in range(300)]
    left_out = [(-1, 50.0, 5), (1000, 0.0, 3), (1001, 10.0, 0), (1002, -5.0, 2)]
    new = plan(spark, rows + left_out)
    assert len(new) == 300
    check_best_plan({i: (cost, n) for i, cost, n in rows}, new)


def test_plans_without_a_choice(spark):
    assert plan(spark, [(1, 100.0, 10), (2, 50.0, 5)]) == {1: (pytest.approx(100), pytest.approx(10)), 2: (pytest.approx(50), pytest.approx(5))}
    assert plan(spark, [(7, 12.5, 3)]) == {7: (pytest.approx(12.5), pytest.approx(3))}
    assert plan(spark, [(-1, 12.5, 3)]) == {}
    # Both at a limit: the whole difference in price lies between them.
    assert plan(spark, [(1, 100.0, 1000), (2, 200.0, 1)]) == {1: (pytest.approx(200), pytest.approx(1000 * 2**0.7)), 2: (pytest.approx(100), pytest.approx(0.5**0.7))}


def test_budget_report_is_the_best_plan(spark, small_dir):
    found = over_tables.budget_reallocation(spark, small_dir).collect()
    old = {r["campaign_id"]: (float(r["total_cost_eur"]), r["total_conversions"]) for r in found}
    check_best_plan(old, {r["campaign_id"]: (r["new_cost_eur"], r["expected_conversions"]) for r in found})
    assert len(old) > 5


def test_late_rows_are_expected_as_earlier_days_had_them(spark):
    def batch(day):
        return int(day.strftime("%Y%m%d"))

    start, rows = dt.date(2025, 1, 1), []
    for day in (start + dt.timedelta(days=i) for i in range(40)):
        # Half of a day's spend comes the next day, the rest after three days; conversions come at once.
        rows += [(1, 50.0, 10, day, batch(day + dt.timedelta(days=1))), (1, 50.0, 0, day, batch(day + dt.timedelta(days=3)))]
    rows += [(1, 5.0, 1, None, 20250102), (1, None, None, dt.date(2024, 1, 1), 20250102)]
    facts = spark.createDataFrame(rows, "campaign_id bigint, cost_eur double, conversions bigint, date date, batch_id bigint")
    found = {r["date"]: tuple(r)[1:] for r in late_spend_forecast(facts, 20250131).collect()}
    assert len(found) == 31 and found[dt.date(2024, 1, 1)] == (0, 0, 0.0, 0.0)
    for day in (start + dt.timedelta(days=i) for i in range(30)):
        so_far, conversions, cost, expected = found[day]
        assert float(so_far) == (100.0 if day <= dt.date(2025, 1, 28) else 50.0)
        assert (conversions, expected) == (10, pytest.approx(10)) and cost == pytest.approx(100.0)
    assert late_spend_forecast(facts.limit(0), 20250131).collect() == []


def test_late_forecast_comes_nearer_than_the_sums_so_far(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    facts = curated_rows(spark.read.parquet(f"{folder}/ad_facts.parquet")).where("date is not null")
    final = {r[0]: r[1:] for r in facts.groupBy("date").agg({"cost_eur": "sum", "conversions": "sum"}).select(
        "date", "sum(cost_eur)", "sum(conversions)").collect()}
    errors = [0.0] * 4
    for day, cost, conversions, expected_cost, expected_conversions in over_tables.late_spend_forecast(spark, folder).collect():
        true_cost, true_conversions = map(float, final[day])
        errors[0] += abs(float(cost) - true_cost)
        errors[1] += abs(expected_cost - true_cost)
        errors[2] += abs(conversions - true_conversions)
        errors[3] += abs(expected_conversions - true_conversions)
    assert errors[1] < errors[0] and errors[3] < errors[2]


FACTS = "campaign_id bigint, cost_eur double, conversions bigint, date date"


def test_a_lasting_shift_is_found_on_its_day(spark):
    start = dt.date(2025, 1, 1)
    rows = [(1, 10.0 if i < 12 else 30.0, 2, start + dt.timedelta(days=2 * i)) for i in range(20)]
    rows += [(2, 5.0, 1, start + dt.timedelta(days=i)) for i in range(9)] + [(3, 5.0, 0, start), (1, 9.0, 1, None), (None, 1.0, 1, start)]
    (row,) = efficiency_change_points(spark.createDataFrame(rows, FACTS)).collect()
    assert (row["campaign_id"], row["changed_on"], row["shifted"]) == (1, start + dt.timedelta(days=24), True)
    assert (row["before_eur"], row["after_eur"]) == (5.0, 15.0)


def test_drivers_add_up_and_reverse(spark):
    may, june = dt.date(2025, 5, 1), dt.date(2025, 6, 1)
    rows = [(1, 10.0, 2, may), (1, 40.0, 2, june), (2, 30.0, 6, dt.date(2025, 5, 31)), (None, 1.0, 1, june), (3, 9.0, 9, dt.date(2025, 7, 1))]
    facts = spark.createDataFrame(rows, FACTS)
    there = {r[0]: r["contribution_eur"] for r in cost_per_conversion_drivers(facts, may, june).collect()}
    back = {r[0]: r["contribution_eur"] for r in cost_per_conversion_drivers(facts, june, may).collect()}
    assert sum(there.values()) == pytest.approx(41 / 3 - 40 / 8)
    assert set(there) == {1, 2, None} and back == {i: pytest.approx(-x) for i, x in there.items()}
    assert cost_per_conversion_drivers(facts, june, dt.date(2025, 8, 1)).collect() == []
