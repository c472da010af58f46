"""Column names shared by every job, and the column check that guards each stage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# The eight columns of a campaign performance row, in export order.
FACT_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "channel",
    "impressions",
    "clicks",
    "conversions",
    "cost_eur",
    "date",
)

# Columns the analysis cannot run without.
REQUIRED_COLUMNS = ("campaign_id", "cost_eur", "conversions")

# Columns of the per-campaign metrics table.
METRIC_COLUMNS = (
    "campaign_id",
    "total_cost_eur",
    "total_conversions",
    "cost_per_conversion_eur",
)

RATIO = "cost_per_conversion_eur"


def missing_columns(columns: Iterable[str], required: Iterable[str]) -> list[str]:
    """Required names absent from ``columns``, compared exactly (case matters), in the order given."""
    present = set(columns)
    return [name for name in required if name not in present]


def require_columns(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Raise ``ValueError`` naming every required column ``df`` lacks; otherwise return ``df``.

    The comparison is case-sensitive on purpose: an export whose header says ``Cost_EUR`` does not
    carry ``cost_eur``. Only the schema is inspected, so no Spark job starts.
    """
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(f"Missing required columns: {sorted(missing)}")
    return df
