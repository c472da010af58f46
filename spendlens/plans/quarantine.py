"""Setting aside fact rows that cannot be attributed or measured before they reach the metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from spendlens.operators.quality import curated_rows, quarantined_rows, usable_rows


@dataclass
class QuarantineResult:
    """Rows that pass every check (lazy, unchanged) and the quarantined rows as written."""

    usable: DataFrame
    quarantined: DataFrame


def quarantine_facts(facts: DataFrame, quarantine_path: str) -> QuarantineResult:
    """Write failing rows with their ``reason`` to ``quarantine_path`` (replacing it); pass the rest on.

    The check is a per-row expression, so the write is a single map-only pass over the facts.
    """
    quarantined_rows(facts).write.mode("overwrite").parquet(quarantine_path)
    spark = facts.sparkSession
    return QuarantineResult(usable=usable_rows(facts), quarantined=spark.read.parquet(quarantine_path))


def curate_facts(facts: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the fact table that analyses should read, and the rows set aside with their ``reason``.

    Both paths are replaced; neither may be one that ``facts`` is read from.
    """
    quarantine_facts(facts, quarantine_path)
    curated_rows(facts).write.mode("overwrite").parquet(table_path)
    return facts.sparkSession.read.parquet(table_path)
