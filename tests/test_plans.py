"""Physical plan shapes that keep the reports efficient on large inputs."""

from pyspark.sql import functions as F

from spendlens import operators as ops
from spendlens.plans import over_tables
from spendlens.sources import name_pool, synthetic_campaigns


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count(text, token):
    return text.count(token)


def test_metrics_scan_is_pruned_and_aggregated_map_side(spark, small_dir):
    text = plan(over_tables.inefficient_campaigns(spark, small_dir))
    assert "ReadSchema: struct<campaign_id:bigint,conversions:bigint,cost_eur:double>" in text
    assert "partial_sum" in text
    assert count(text, "Exchange hashpartitioning") == 1
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_batch_filter_reaches_the_scan(spark, small_dir):
    text = plan(over_tables.metrics_as_of_batch(spark, small_dir))
    assert "PushedFilters: [IsNotNull(batch_id), LessThanOrEqual(batch_id,20250630)]" in text


def test_worst_is_a_top_k_not_a_sort(spark, small_dir):
    text = plan(over_tables.worst_campaigns(spark, small_dir))
    assert "TakeOrderedAndProject(limit=10" in text


def test_top_k_per_channel_limits_before_the_shuffle(spark, small_dir):
    text = plan(over_tables.worst_campaigns_per_channel(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_summary_and_sweep_are_single_aggregates_over_metrics(spark, small_dir):
    for df in (over_tables.portfolio_summary(spark, small_dir), over_tables.threshold_sweep(spark, small_dir)):
        text = plan(df)
        assert count(text, "Exchange hashpartitioning") == 1
        assert count(text, "FileScan parquet") == 1


def test_generator_has_no_shuffle(spark):
    df = synthetic_campaigns(spark, ["a", "b"], 1000, seed=1, end_date="2025-01-01")
    text = plan(df)
    assert "Exchange" not in text and "EvalPython" not in text


def test_unknown_campaigns_aggregate_before_the_join(spark, small_dir):
    df = over_tables.unknown_campaign_rows(spark, small_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join LeftOuter")
    assert "Aggregate" in optimized[join_at:].split("Relation")[0]


def test_csv_parsing_stays_in_the_jvm(spark, small_dir):
    text = plan(over_tables.csv_scan(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "PythonUDF" not in text and "EvalPython" not in text
