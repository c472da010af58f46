"""Choosing a threshold from the data: the lowest one that keeps the flagged share below the alert.

The flagged count falls as the threshold rises, so the answer is an order statistic: with ``A`` the
largest count whose share is still below the alert level, the lowest passing candidate is the
``(A + 1)``-th largest ratio. ``A`` grows with the number of campaigns, so the order statistic is
found by narrowing a value range with approximate percentiles and exact counts, and only a
bounded slice is ever sorted in one task.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.operators.efficiency import DEFAULT_ALERT_PCT
from spendlens.schema import RATIO, require_columns

# Largest slice of values sorted in a single task when finishing a selection.
SLICE_LIMIT = 100_000
_ACCURACY = 10_000
_MARGIN = 0.002
_MAX_ROUNDS = 30


def kth_largest(values: DataFrame, column: str, k: int, count: int | None = None) -> float | None:
    """The ``k``-th largest non-NULL value of ``column`` (1-based, duplicates counted), exactly.

    Each round estimates two percentiles bracketing the wanted rank inside the current value range,
    then counts exactly how many values lie above and at each of them. The range shrinks by a
    large factor per round; once it holds at most ``SLICE_LIMIT`` values they are ranked directly.
    Returns ``None`` when fewer than ``k`` values exist.
    """
    v = F.col(column)
    data = values.where(v.isNotNull()).select(v.cast("double").alias("v"))
    if count is None:
        count = data.count()
    if k < 1 or k > count:
        return None
    lo: float | None = None  # exclusive lower bound of the range, None for -inf
    hi: float | None = None  # exclusive upper bound of the range, None for +inf
    need, size = k, count  # wanted rank from the top inside the range, and values inside it
    for _ in range(_MAX_ROUNDS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("v") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("v") < F.lit(hi))
        inside = data.where(cond)
        if size <= SLICE_LIMIT:
            top = inside.orderBy(F.col("v").desc()).limit(need)
            return top.agg(F.min("v")).first()[0]
        target = 1.0 - (need - 0.5) / size
        qs = [max(0.0, target - _MARGIN), min(1.0, target + _MARGIN)]
        p_low, p_high = inside.agg(F.percentile_approx("v", qs, _ACCURACY)).first()[0]
        stats = inside.agg(
            F.count_if(F.col("v") > p_high).alias("g_hi"),
            F.count_if(F.col("v") >= p_high).alias("ge_hi"),
            F.count_if(F.col("v") > p_low).alias("g_lo"),
            F.count_if(F.col("v") >= p_low).alias("ge_lo"),
        ).first()
        if need <= stats["g_hi"]:
            lo, size = p_high, stats["g_hi"]
            continue
        if need <= stats["ge_hi"]:
            return p_high
        # The answer lies below p_high: drop everything at or above it.
        need, size, hi = need - stats["ge_hi"], size - stats["ge_hi"], p_high
        g_lo, ge_lo = stats["g_lo"] - stats["ge_hi"], stats["ge_lo"] - stats["ge_hi"]
        if need <= g_lo:
            lo, size = p_low, g_lo
        elif need <= ge_lo:
            return p_low
        else:
            need, size, hi = need - ge_lo, size - ge_lo, p_low
    raise RuntimeError("selection did not converge")


def _largest_tolerable_count(total: int, alert_pct: float) -> int | None:
    """Largest ``a`` in ``0..total`` with ``a / total * 100 < alert_pct``, or None if even 0 fails."""
    def ok(a: int) -> bool:
        return a / total * 100 < alert_pct

    if not ok(0):
        return None
    lo, hi = 0, total
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if ok(mid):
            lo = mid
        else:
            hi = mid - 1
    return lo


_RESULT = T.StructType(
    [
        T.StructField("threshold", T.DoubleType()),
        T.StructField("inefficient", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)


def alert_threshold_search(metrics: DataFrame, alert_pct: float = DEFAULT_ALERT_PCT) -> DataFrame:
    """One row: the lowest threshold whose flagged share stays below ``alert_pct``.

    Candidates are 0.0 and every distinct non-NULL ratio. ``inefficient`` is the flagged count at
    that threshold and ``total`` the number of campaign groups. Empty input gives a NULL threshold
    and zero counts. Only a few scalars reach the driver.
    """
    require_columns(metrics, [RATIO])
    spark = metrics.sparkSession
    ratios = metrics.select(F.col(RATIO).cast("double").alias("r")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        return _search(spark, ratios, float(alert_pct))
    finally:
        ratios.unpersist()


def _search(spark, ratios: DataFrame, alert_pct: float) -> DataFrame:
    stats = ratios.agg(
        F.count(F.lit(1)).alias("total"), F.count("r").alias("n"), F.min("r").alias("min_r")
    ).first()
    total, n = int(stats["total"]), int(stats["n"])
    if total == 0:
        return spark.createDataFrame([(None, 0, 0)], _RESULT)
    a = _largest_tolerable_count(total, alert_pct)
    if a is None:
        return spark.createDataFrame([(None, None, total)], _RESULT)
    if a >= n:
        threshold = 0.0 if n == 0 else min(0.0, float(stats["min_r"]))
    else:
        threshold = kth_largest(ratios, "r", a + 1, count=n)
    if threshold is None or math.isnan(threshold):
        return spark.createDataFrame([(threshold, None, total)], _RESULT)
    flagged = ratios.agg(F.count_if(F.col("r") > F.lit(threshold))).first()[0]
    return spark.createDataFrame([(float(threshold), int(flagged), total)], _RESULT)
