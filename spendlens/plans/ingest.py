"""Ingesting CSV exports into a typed, date-partitioned Parquet fact table.

Analyses should read CSV text once and a columnar table afterwards: the Parquet table prunes
columns, pushes filters into the scan and skips dates by partition. Files whose header lacks a
required column are rejected whole; lines that break a parsing rule go to a quarantine table with
their raw text, so nothing is dropped silently. Re-running replaces the outputs instead of adding
to them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.schema import FACT_COLUMNS, REQUIRED_COLUMNS
from spendlens.sources.csv_lines import checked_lines, malformed_csv_lines

log = logging.getLogger(__name__)


@dataclass
class IngestResult:
    """The written fact table (read back), quarantined lines and rejected files."""

    facts: DataFrame
    quarantine: DataFrame
    rejected: DataFrame


def csv_to_fact_table(
    lines: DataFrame, table_path: str, quarantine_path: str, rejected_path: str
) -> IngestResult:
    """Write the facts of ``lines`` (``file_name, line_no, line``) to ``table_path`` by date.

    * ``rejected_path``: files lacking a required column, with ``missing_columns``.
    * ``quarantine_path``: data lines of accepted files that break a rule, with ``reason`` and the
      raw ``line``.
    * ``table_path``: every other data line of accepted files, typed as ``scan_csv_lines`` gives
      it, partitioned by ``date`` (NULL dates in the default partition).

    Each output is overwritten as a whole, but without any data line in an accepted file, none is. Headers and
    parsed lines are kept between the writes, so each is read from the text once. Rows are rebalanced on
    ``date`` before the write, so every task writes a share of the dates instead of a file for every date it
    happens to hold.
    """
    spark = lines.sparkSession
    with checked_lines(lines, REQUIRED_COLUMNS) as (tagged, rejected):
        quarantine = tagged.where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "reason", "line"
        )
        if tagged.isEmpty():
            log.warning("no data rows to ingest: %s stays as it is", table_path)
            facts = tagged.select("file_name", "line_no", *FACT_COLUMNS)
            none = [spark.createDataFrame([], df.schema) for df in (facts, quarantine)]
            return IngestResult(*none, rejected=rejected)
        rejected.write.mode("overwrite").parquet(rejected_path)
        quarantine.write.mode("overwrite").parquet(quarantine_path)
        facts = tagged.where(F.col("reason").isNull()).select("file_name", "line_no", *FACT_COLUMNS)
        # Rebalancing on the partition column lets adaptive execution spread dates over tasks,
        # split a date holding many rows into several files and merge small ones.
        facts.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(table_path)
    log.info("ingested CSV exports into %s", table_path)
    written = spark.read.schema(facts.schema).parquet(table_path).select(*facts.columns)
    return IngestResult(
        facts=written,
        quarantine=spark.read.parquet(quarantine_path),
        rejected=spark.read.parquet(rejected_path),
    )


def quarantine_csv_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write every data line that breaks a parsing rule, with file, line number, reason and raw
    text, to ``quarantine_path`` (replacing it); return the written table.

    Good lines are not kept anywhere, so this is one pass that parses each line once.
    """
    malformed_csv_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(quarantine_path)
