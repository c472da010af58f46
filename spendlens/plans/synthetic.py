"""Generating synthetic campaign facts, exporting them as CSV, and reporting on the export."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendlens.plans.report import ReportResult, efficiency_report
from spendlens.sinks.files import write_facts
from spendlens.sources.synthetic import DEFAULT_POOL_SIZE, DEFAULT_ROWS, name_pool, synthetic_campaigns

log = logging.getLogger(__name__)

SYNTHETIC_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversions", T.LongType()),
        T.StructField("cost_eur", T.DecimalType(18, 2)),
        T.StructField("date", T.DateType()),
    ]
)


@dataclass
class ExportResult:
    """Where the synthetic facts went, how many rows and bytes, and the export read back."""

    path: str
    rows: int
    bytes: int
    facts: DataFrame


def synthetic_facts_export(
    campaigns: DataFrame,
    path: str,
    rows: int = DEFAULT_ROWS,
    seed: int = 0,
    end_date: dt.date | str | None = None,
    pool_size: int = DEFAULT_POOL_SIZE,
) -> ExportResult:
    """Generate ``rows`` synthetic facts with names from ``campaigns`` and write them as CSV."""
    spark = campaigns.sparkSession
    pool = name_pool(campaigns, pool_size, rows, seed)
    facts = synthetic_campaigns(spark, pool, rows, seed, end_date)
    written_rows, size = write_facts(facts, path)
    back = spark.read.schema(SYNTHETIC_SCHEMA).option("header", True).csv(path)
    return ExportResult(path=path, rows=written_rows, bytes=size, facts=back)


def synthetic_report(
    spark: SparkSession,
    campaigns: DataFrame,
    facts_path: str,
    prefix: str,
    run_id: str | None = None,
    rows: int = DEFAULT_ROWS,
    seed: int = 0,
    end_date: dt.date | str | None = None,
    pool_size: int = DEFAULT_POOL_SIZE,
    **options,
) -> ReportResult:
    """Write synthetic facts, then run the efficiency report on exactly what was written.

    If generation or writing fails the error propagates and the report does not run.
    """
    export = synthetic_facts_export(campaigns, facts_path, rows, seed, end_date, pool_size)
    log.info("generated %d rows; running the report", export.rows)
    return efficiency_report(spark, export.path, prefix, run_id, **options)
