"""Every report as a function of ``(spark, base)``, reading the tables stored under ``base``.

``base`` is a folder holding one Parquet dataset per table: ``ad_facts`` (daily performance rows),
``fact_csv_lines`` (CSV export files as lines), ``campaigns`` (the catalogue) and
``metrics_store`` (persisted totals). Each function returns a lazy DataFrame with the report's
columns; functions that must write files put them in a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import operators as ops
from spendlens.functions.text import normalize_name
from spendlens.operators import budget, confidence, control, forecast, matching, quality, shifts
from spendlens.plans import daily_summaries, scratch, statements
from spendlens.plans.ingest import csv_to_fact_table as ingest_csv
from spendlens.plans.ingest import quarantine_csv_lines
from spendlens.plans.quarantine import curate_facts, quarantine_facts
from spendlens.plans.report import table_efficiency_report as table_report
from spendlens.plans.synthetic import synthetic_facts_export as export_synthetic
from spendlens.plans.synthetic import synthetic_report as report_synthetic
from spendlens.schema import METRIC_COLUMNS
from spendlens.sinks.files import read_report, write_facts, write_report
from spendlens.sources import csv_lines
from spendlens.sources.inputs import guard_inputs
from spendlens.sources.synthetic import DEFAULT_ROWS, name_pool, synthetic_campaigns

THRESHOLD = 10.0
ALERT_PCT = 2.5
K = 10
SWEEP = (5.0, 7.5, 10.0, 15.0, 20.0)
AS_OF_BATCH = 20250630
PREVIOUS_BATCH = 20250531
PREVIOUS_MONTH, MONTH = date(2025, 5, 1), date(2025, 6, 1)
FIRST_BILLING = datetime(2025, 7, 1)
DATE_RANGES = (
    (date(2024, 1, 1), date(2024, 12, 31)),
    (date(2025, 3, 1), date(2025, 3, 31)),
    (date(2025, 6, 1), date(2025, 6, 7)),
)
SEED = 42
END_DATE = "2025-01-01"
POOL_SIZE = 100
SYNTHETIC_ROWS = DEFAULT_ROWS


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _facts(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "ad_facts")


def _metrics(spark: SparkSession, base: str) -> DataFrame:
    return ops.campaign_metrics(_facts(spark, base))


def campaign_totals(spark: SparkSession, base: str) -> DataFrame:
    """Spend (exact cents) and conversions per campaign over every fact row."""
    return ops.campaign_totals(_facts(spark, base))


def cost_per_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Campaign totals plus cost per conversion, NULL unless conversions are positive."""
    return _metrics(spark, base)


def inefficient_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Campaigns above 10 EUR per conversion."""
    return ops.inefficient(_metrics(spark, base), THRESHOLD)


def report_scope(spark: SparkSession, base: str) -> DataFrame:
    """The export when it is not limited to flagged campaigns: every campaign's metrics."""
    return ops.report_rows(_metrics(spark, base), THRESHOLD, only_inefficient=False)


def inefficiency_counts(spark: SparkSession, base: str) -> DataFrame:
    """All campaigns and those above the threshold, in one row."""
    return ops.inefficiency_counts(_metrics(spark, base), THRESHOLD)


def inefficiency_share(spark: SparkSession, base: str) -> DataFrame:
    """Flagged campaigns as a percentage of all campaigns."""
    return ops.inefficiency_share(_metrics(spark, base), THRESHOLD)


def inefficiency_alert(spark: SparkSession, base: str) -> DataFrame:
    """Whether the flagged share reaches 2.5 percent."""
    return ops.inefficiency_alert(_metrics(spark, base), THRESHOLD, ALERT_PCT)


def portfolio_summary(spark: SparkSession, base: str) -> DataFrame:
    """Campaigns, flagged campaigns, flagged share and alert in one row."""
    return ops.portfolio_summary(_metrics(spark, base), THRESHOLD, ALERT_PCT)


def worst_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """The ten flagged campaigns with the highest cost per conversion, ranked."""
    return ops.worst(_metrics(spark, base), THRESHOLD, K)


def channel_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Spend, conversions, distinct campaigns and cost per conversion per channel."""
    return ops.channel_efficiency(_facts(spark, base))


def channel_share_of_spend(spark: SparkSession, base: str) -> DataFrame:
    """Per month and channel: spend, spend of campaigns flagged overall, and their shares."""
    return ops.channel_spend_share(_facts(spark, base), THRESHOLD)


def campaign_efficiency_trend(spark: SparkSession, base: str) -> DataFrame:
    """Cost per conversion per campaign and month, with its change from the previous month."""
    return ops.campaign_efficiency_trend(_facts(spark, base))


def daily_campaign_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Campaign metrics per campaign and activity day."""
    return ops.daily_campaign_metrics(_facts(spark, base))


def daily_portfolio_summary(spark: SparkSession, base: str) -> DataFrame:
    """The portfolio summary per activity day."""
    daily = ops.daily_campaign_metrics(_facts(spark, base))
    return ops.daily_portfolio_summary(daily, THRESHOLD, ALERT_PCT)


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """The portfolio summary at 5, 7.5, 10, 15 and 20 EUR per conversion."""
    return ops.threshold_sweep(_metrics(spark, base), SWEEP, ALERT_PCT)


def alert_threshold_search(spark: SparkSession, base: str) -> DataFrame:
    """The lowest threshold at which the flagged share stays below the alert."""
    return ops.alert_threshold_search(_metrics(spark, base), ALERT_PCT)


def metrics_as_of_batch(spark: SparkSession, base: str) -> DataFrame:
    """Campaign metrics over the rows loaded up to batch 20250630."""
    return ops.metrics_as_of_batch(_facts(spark, base), AS_OF_BATCH)


def cost_per_conversion_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Cost per conversion to expect of each campaign after batch 20250630."""
    return forecast.cost_per_conversion_forecast(_facts(spark, base), AS_OF_BATCH)


def alert_history(spark: SparkSession, base: str) -> DataFrame:
    """The portfolio summary after every load batch."""
    return ops.alert_history(_facts(spark, base), THRESHOLD, ALERT_PCT)


def approx_cpc_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of cost per conversion across campaigns."""
    return ops.cost_per_conversion_quantiles(_metrics(spark, base))


def approx_campaign_count(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct campaigns per channel and overall."""
    return ops.campaign_count_estimate(_facts(spark, base))


def duplicate_fact_rows(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows delivered more than once, with their number of copies."""
    return ops.duplicate_rows(_facts(spark, base))


def redelivered_fact_rows(spark: SparkSession, base: str) -> DataFrame:
    """Row contents delivered again in later load batches."""
    return ops.redelivered_rows(_facts(spark, base))


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows per load batch and how late they arrived after their activity day."""
    return ops.late_arrival_profile(_facts(spark, base))


def campaign_funnel_rates(spark: SparkSession, base: str) -> DataFrame:
    """Click-through and conversion rates per campaign."""
    return ops.campaign_funnel_rates(_facts(spark, base))


def fact_value_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows that cannot be attributed or measured, written aside with a reason."""
    result = quarantine_facts(_facts(spark, base), scratch.fresh_folder(spark, "quarantine"))
    return result.quarantined


def curated_fact_table(spark: SparkSession, base: str) -> DataFrame:
    """The fact table for analyses: each delivery once, unusable rows written aside, values uniform."""
    folder = scratch.fresh_folder(spark, "curated")
    return curate_facts(_facts(spark, base), f"{folder}/facts", f"{folder}/set_aside")


def unknown_campaign_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows and spend of campaigns missing from the catalogue."""
    return ops.unknown_campaign_rows(_facts(spark, base), table(spark, base, "campaigns"))


def named_inefficient_report(spark: SparkSession, base: str) -> DataFrame:
    """Flagged campaigns with their normalised catalogue name, channel and account."""
    campaigns = table(spark, base, "campaigns")
    return ops.named_inefficient_report(_metrics(spark, base), campaigns, THRESHOLD)


def account_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Per advertiser account: campaigns, flagged campaigns, spend, flagged spend and ratios."""
    campaigns = table(spark, base, "campaigns")
    return ops.account_efficiency(_metrics(spark, base), campaigns, THRESHOLD)


def worst_campaigns_per_channel(spark: SparkSession, base: str) -> DataFrame:
    """The ten worst flagged campaigns within each catalogue channel."""
    return ops.worst_campaigns_per_channel(
        _metrics(spark, base), table(spark, base, "campaigns"), THRESHOLD, K
    )


def normalize_names(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue names with commas and full stops removed, spaces and hyphens as underscores."""
    campaigns = table(spark, base, "campaigns")
    return campaigns.select(
        "campaign_id", "campaign_name", normalize_name("campaign_name").alias("normalized_name")
    )


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "fact_csv_lines")


def required_columns(spark: SparkSession, base: str) -> DataFrame:
    """Per export file and required column: whether the header names it."""
    return csv_lines.header_check(_lines(spark, base))


def csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed fact rows from every CSV export line, bound by each file's header."""
    return csv_lines.scan_csv_lines(_lines(spark, base))


def csv_malformed_lines(spark: SparkSession, base: str) -> DataFrame:
    """CSV data lines that break a parsing rule, written aside with a reason."""
    written = quarantine_csv_lines(_lines(spark, base), scratch.fresh_folder(spark, "bad-lines"))
    return written.select("file_name", "line_no", "reason")


def input_guard(spark: SparkSession, base: str) -> DataFrame:
    """Data-line counts per export file, plus the absent input ``missing_input``."""
    present = csv_lines.data_line_counts(_lines(spark, base))
    missing = {"missing_input": f"{base.rstrip('/')}/missing_input"}
    absent = guard_inputs(spark, missing, missing_ok=True)
    return present.unionByName(absent)


def csv_to_fact_table(spark: SparkSession, base: str) -> DataFrame:
    """CSV exports ingested into a date-partitioned Parquet table, read back."""
    out = scratch.fresh_folder(spark, "ingest")
    result = ingest_csv(_lines(spark, base), f"{out}/facts", f"{out}/quarantine", f"{out}/rejected")
    return result.facts


def report_sink(spark: SparkSession, base: str) -> DataFrame:
    """The flagged campaigns written as one headered CSV part, read back."""
    flagged = ops.inefficient(_metrics(spark, base), THRESHOLD)
    folder = write_report(flagged, scratch.fresh_folder(spark, "report") + "/run_")
    return read_report(spark, folder, flagged.schema)


def facts_sink(spark: SparkSession, base: str) -> DataFrame:
    """Every fact row written as headered CSV; rows and bytes written."""
    rows, size = write_facts(_facts(spark, base), scratch.fresh_folder(spark, "facts"))
    return spark.createDataFrame([(rows, size)], "rows bigint, bytes bigint")


def table_efficiency_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole report job over the fact table; the exported rows, read back."""
    result = table_report(
        _facts(spark, base), scratch.fresh_folder(spark, "report") + "/run_",
        threshold=THRESHOLD, alert_pct=ALERT_PCT, k=K,
    )
    if result.report is None:
        return _metrics(spark, base).limit(0).select(*METRIC_COLUMNS)
    return result.report


def synth_name_pool(spark: SparkSession, base: str) -> DataFrame:
    """The pool of 100 catalogue names synthetic rows draw from (seed 42)."""
    return name_pool(table(spark, base, "campaigns"), POOL_SIZE, SYNTHETIC_ROWS, SEED)


def synth_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Synthetic facts, 1.5 million rows (seed 42, end date 2025-01-01)."""
    campaigns = table(spark, base, "campaigns")
    pool = name_pool(campaigns, POOL_SIZE, SYNTHETIC_ROWS, SEED)
    return synthetic_campaigns(spark, pool, SYNTHETIC_ROWS, SEED, END_DATE)


def synth_categories(spark: SparkSession, base: str) -> DataFrame:
    """Synthetic names and channels."""
    return synth_campaigns(spark, base).select("campaign_id", "campaign_name", "channel")


def synth_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Synthetic impressions, clicks and conversions."""
    funnel = ["campaign_id", "impressions", "clicks", "conversions"]
    return synth_campaigns(spark, base).select(*funnel)


def synth_cost(spark: SparkSession, base: str) -> DataFrame:
    """Synthetic spend in whole cents."""
    return synth_campaigns(spark, base).select("campaign_id", "cost_eur")


def synth_dates(spark: SparkSession, base: str) -> DataFrame:
    """Synthetic activity days."""
    return synth_campaigns(spark, base).select("campaign_id", "date")


def synthetic_facts_export(spark: SparkSession, base: str) -> DataFrame:
    """Synthetic facts written as headered CSV, read back."""
    result = export_synthetic(
        table(spark, base, "campaigns"),
        scratch.fresh_folder(spark, "synthetic"),
        SYNTHETIC_ROWS,
        SEED,
        END_DATE,
        POOL_SIZE,
    )
    return result.facts


def synthetic_report(spark: SparkSession, base: str) -> DataFrame:
    """The report job over freshly written synthetic facts; the exported rows."""
    out = scratch.fresh_folder(spark, "synthetic")
    result = report_synthetic(
        spark,
        table(spark, base, "campaigns"),
        f"{out}/facts",
        f"{out}/report/run_",
        rows=SYNTHETIC_ROWS,
        seed=SEED,
        end_date=END_DATE,
        pool_size=POOL_SIZE,
        threshold=THRESHOLD,
        alert_pct=ALERT_PCT,
        k=K,
    )
    return result.report.select(*METRIC_COLUMNS).withColumn(
        "total_cost_eur", F.col("total_cost_eur").cast("decimal(28,2)")
    )


def unconverted_spend(spark: SparkSession, base: str) -> DataFrame:
    """Campaigns that spent more than 10 EUR and never converted."""
    return control.unconverted_spend(_facts(spark, base), THRESHOLD)


def spend_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a campaign spent over three times its usual daily spend."""
    return control.spend_spikes(_facts(spark, base))


def metrics_store_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stored campaign totals that the facts do not explain."""
    return control.metrics_store_audit(table(spark, base, "metrics_store"), _facts(spark, base))


def report_changes(spark: SparkSession, base: str) -> DataFrame:
    """Campaigns newly, still or no longer flagged between the ends of May and June 2025."""
    campaigns = table(spark, base, "campaigns")
    return control.report_changes(_facts(spark, base), campaigns, PREVIOUS_BATCH, AS_OF_BATCH, THRESHOLD)


def full_metrics_export(spark: SparkSession, base: str) -> DataFrame:
    """Every campaign's metrics written as several headered CSV files, read back."""
    metrics = _metrics(spark, base).select(*METRIC_COLUMNS)
    if metrics.isEmpty():
        return metrics
    parts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    prefix = scratch.fresh_folder(spark, "metrics") + "/run_"
    folder = write_report(metrics.repartition(parts, "campaign_id"), prefix, single_file=False)
    return read_report(spark, folder, metrics.schema)


def cost_per_conversion_drivers(spark: SparkSession, base: str) -> DataFrame:
    """How much each campaign changed the overall cost per conversion from May to June 2025."""
    return shifts.cost_per_conversion_drivers(_facts(spark, base), PREVIOUS_MONTH, MONTH)


def efficiency_change_points(spark: SparkSession, base: str) -> DataFrame:
    """When each campaign's cost per conversion shifted for good."""
    return shifts.efficiency_change_points(_facts(spark, base))


def budget_reallocation(spark: SparkSession, base: str) -> DataFrame:
    """The same spend over the active campaigns, spread so that it brings the most conversions."""
    return budget.budget_reallocation(_metrics(spark, base), table(spark, base, "campaigns"))


def campaign_matching(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue campaigns with the most similar names, for rows without a known campaign."""
    return matching.campaign_matching(_facts(spark, base), table(spark, base, "campaigns"))


def late_spend_forecast(spark: SparkSession, base: str) -> DataFrame:
    """What each day will have cost once its late rows are there, seen from batch 20250630."""
    return forecast.late_spend_forecast(quality.curated_rows(_facts(spark, base)), AS_OF_BATCH)


def alert_confidence(spark: SparkSession, base: str) -> DataFrame:
    """Whether the share of inefficient campaigns is above 2.5 percent by more than chance."""
    return confidence.alert_confidence(_facts(spark, base), THRESHOLD, ALERT_PCT)


def date_range_summaries(spark: SparkSession, base: str) -> DataFrame:
    """A year, a month and a week answered from daily summaries of two loads: up to batch 20250630, and the rest."""
    path = scratch.fresh_folder(spark, "daily-summaries")
    batch = F.col("batch_id") <= AS_OF_BATCH
    daily_summaries.add_daily_summaries(_facts(spark, base).where(batch), path, "history")
    daily_summaries.add_daily_summaries(_facts(spark, base).where(~batch), path, "since then")
    return daily_summaries.date_range_summaries(spark, path, DATE_RANGES)


def account_statements(spark: SparkSession, base: str) -> DataFrame:
    """Monthly statements per account, billed first at the end of June 2025 and again with all later rows."""
    path = scratch.fresh_folder(spark, "statements")
    facts, campaigns = _facts(spark, base), table(spark, base, "campaigns")
    statements.bill_accounts(quality.curated_rows(facts.where(F.col("loaded_at") < F.lit(FIRST_BILLING))), campaigns, path)
    return statements.bill_accounts(quality.curated_rows(facts), campaigns, path)
