"""Flagging, counting and ranking inefficient campaigns over a metrics table.

Every function takes a table that has a ``cost_per_conversion_eur`` column (the output of
``campaign_metrics`` or any table shaped like it) and stays lazy; the caller decides when to act.
A campaign is inefficient when its ratio is strictly above the threshold. A NULL ratio (a campaign
that spends but never converts) is never flagged, yet it is still counted among all campaigns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import share_pct
from spendlens.schema import RATIO, require_columns

DEFAULT_THRESHOLD = 10.0
DEFAULT_ALERT_PCT = 2.5
DEFAULT_K = 10


def is_inefficient(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """True when the unrounded ratio is strictly above ``threshold``; NULL ratios never match."""
    return F.col(RATIO) > F.lit(float(threshold))


def inefficient(metrics: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows whose cost per conversion is strictly above ``threshold``; all columns pass through."""
    require_columns(metrics, [RATIO])
    return metrics.where(is_inefficient(threshold))


def report_rows(
    metrics: DataFrame, threshold: float = DEFAULT_THRESHOLD, only_inefficient: bool = True
) -> DataFrame:
    """The rows to export: the flagged campaigns, or every campaign when ``only_inefficient`` is false."""
    return inefficient(metrics, threshold) if only_inefficient else metrics


def _counts(metrics: DataFrame, threshold: float) -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(is_inefficient(threshold)).cast("bigint").alias("inefficient"),
    ]


def _verdict(alert_pct: float) -> list[Column]:
    pct = share_pct(F.col("inefficient"), F.col("total"))
    return [pct.alias("inefficient_pct"), (pct >= F.lit(float(alert_pct))).alias("alert")]


def inefficiency_counts(metrics: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: ``total`` campaign groups and how many are ``inefficient``, in one aggregate.

    ``total`` counts every group, NULL ratios and the NULL-id group included. On an empty table
    both counts are 0.
    """
    require_columns(metrics, [RATIO])
    return metrics.agg(*_counts(metrics, threshold))


def portfolio_summary(
    metrics: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    alert_pct: float = DEFAULT_ALERT_PCT,
) -> DataFrame:
    """One row: ``total``, ``inefficient``, ``inefficient_pct`` and ``alert``.

    The share is ``inefficient / total * 100`` (dividing first), 0.0 for no campaigns, and is not
    rounded. The alert is inclusive: exactly ``alert_pct`` percent raises it.
    """
    counts = inefficiency_counts(metrics, threshold)
    return counts.select("total", "inefficient", *_verdict(alert_pct))


def inefficiency_share(metrics: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row with ``inefficient_pct``: flagged campaigns as a percentage of all campaigns."""
    return portfolio_summary(metrics, threshold).select("inefficient_pct")


def inefficiency_alert(
    metrics: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    alert_pct: float = DEFAULT_ALERT_PCT,
) -> DataFrame:
    """One row with ``alert``: true when the flagged share reaches ``alert_pct``."""
    return portfolio_summary(metrics, threshold, alert_pct).select("alert")


def _worst_order(keys: Sequence[str]) -> list[Column]:
    return [F.col(RATIO).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def worst(
    metrics: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    k: int = DEFAULT_K,
    keys: Sequence[str] = ("campaign_id",),
) -> DataFrame:
    """The ``k`` flagged rows with the highest ratio, ranked 1..n; ties go to the lowest key, NULL last.

    Sort-then-limit is planned as a top-k (``TakeOrderedAndProject``): each task keeps only its
    best ``k`` rows, so no full sort happens. Fewer than ``k`` rows come back when fewer are flagged.
    """
    order = _worst_order(keys)
    top = inefficient(metrics, threshold).orderBy(*order).limit(int(k))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in metrics.columns])


def worst_per_group(
    metrics: DataFrame,
    group: str,
    threshold: float = DEFAULT_THRESHOLD,
    k: int = DEFAULT_K,
    keys: Sequence[str] = ("campaign_id",),
) -> DataFrame:
    """The ``k`` worst flagged rows within each value of ``group`` (NULL is its own group).

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so every map
    task sends at most ``k`` rows per group however large a group is.
    """
    order = _worst_order(keys)
    window = Window.partitionBy(group).orderBy(*order)
    ranked = inefficient(metrics, threshold).withColumn(
        "rank", F.row_number().over(window).cast("int")
    )
    others = [c for c in metrics.columns if c != group]
    return ranked.where(F.col("rank") <= int(k)).select(group, "rank", *others)


def threshold_sweep(
    metrics: DataFrame,
    thresholds: Iterable[float],
    alert_pct: float = DEFAULT_ALERT_PCT,
) -> DataFrame:
    """Summary rows for several thresholds from one pass over the metrics.

    One aggregate computes a flagged count per distinct threshold; the single result row is then
    turned into one row per threshold.
    """
    require_columns(metrics, [RATIO])
    distinct = sorted({float(t) for t in thresholds})
    if not distinct:
        raise ValueError("threshold_sweep needs at least one threshold")
    counts = metrics.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        *[
            F.count_if(is_inefficient(t)).cast("bigint").alias(f"n{i}")
            for i, t in enumerate(distinct)
        ],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(t).alias("threshold"), F.col(f"n{i}").alias("inefficient"))
            for i, t in enumerate(distinct)
        ]
    )
    rows = counts.select("total", F.inline(pairs))
    return rows.select("threshold", "total", "inefficient", *_verdict(alert_pct))


def daily_portfolio_summary(
    daily_metrics: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    alert_pct: float = DEFAULT_ALERT_PCT,
) -> DataFrame:
    """Per activity day: campaign groups that ran, how many were inefficient that day, share and alert."""
    require_columns(daily_metrics, ["date", RATIO])
    per_day = daily_metrics.groupBy("date").agg(*_counts(daily_metrics, threshold))
    return per_day.select("date", "total", "inefficient", *_verdict(alert_pct))
