"""Whether an alert could be chance, judged by resampling the rows behind it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import cost_per_conversion, euros, share_pct, whole_cents
from spendlens.schema import REQUIRED_COLUMNS, require_columns

# Rows resampled at once, which bounds a task's memory.
BLOCK = 512
# How many of 65,536 equally likely numbers stand for each count of the Poisson distribution with mean 1.
SHARES = (24109, 24109, 12055, 4018, 1005, 201, 33, 5, 1)
COUNTS = np.repeat(np.arange(len(SHARES), dtype=np.float64), SHARES)
DRAWN = "campaign string, resample int, cents long, conversions long, flagged boolean, times long"


def drawn_counts(seeds: np.ndarray, copies: np.ndarray, resamples: int) -> np.ndarray:
    """How often each row counts in each resample: Poisson with its number of ``copies`` as mean, drawn from its seed alone."""
    # Scrambled steps from the seed (splitmix64), each of which gives four numbers of 16 bits.
    steps = np.arange(1, resamples // 4 + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = seeds.astype(np.int64).view(np.uint64)[:, None] + steps
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    bits ^= bits >> np.uint64(31)
    counts = COUNTS[bits.view(np.uint16)[:, :resamples]]
    for i in np.flatnonzero(copies > 1):
        counts[i] = np.random.Generator(np.random.Philox(key=int(seeds[i]) % 2**64)).poisson(copies[i], resamples)
    return counts


def sums_by_campaign(values: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Exact sums of ``values`` (two columns) times ``counts`` for the rows from each start to the next."""
    ends = [*starts[1:].tolist(), len(values)]
    if np.abs(values).astype(np.float64).sum(axis=0).max() * counts.max() < 2**53:
        floats = values.T.astype(np.float64)
        parts = [floats[:, a:b] @ counts[a:b] for a, b in zip(starts.tolist(), ends, strict=True)]
        return np.array(parts).astype(np.int64)
    whole = counts.astype(np.int64)
    return np.stack([np.add.reduceat(whole * column[:, None], starts) for column in values.T], axis=1)


def alert_confidence(
    facts: DataFrame, threshold: float = 10.0, alert_pct: float = 2.5, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """One row: ``total``, ``inefficient_pct``, its ``standard_error_pct`` and a ``verdict``.

    In each resample every row counts a random number of times (Poisson with mean 1). Rows are drawn
    independently, so campaigns are flagged independently too, and the variance of their number is the sum of
    p(1 - p), where p is how often a campaign is flagged. That is far more exact than the spread of as many totals.

    The verdict is ``alert`` if the share stays at or above ``alert_pct`` two standard errors lower, ``tolerable`` if it
    stays below it two standard errors higher, and else ``unclear``. Draws depend on ``seed`` and the rows' values
    alone, so neither order nor partitioning matters. Equal rows are drawn together, and the rest is spread by range,
    so that a campaign of any size is shared by several tasks.
    """
    require_columns(facts, REQUIRED_COLUMNS)
    if resamples < 2:
        raise ValueError("expected at least two resamples")
    rows = facts.groupBy(
        F.coalesce(F.concat(F.lit("="), F.col("campaign_id").cast("string")), F.lit("")).alias("campaign"),
        F.coalesce(whole_cents("cost_eur"), F.lit(0)).alias("cents"),
        F.coalesce(F.col("conversions").cast("long"), F.lit(0)).alias("conversions"),
    ).agg(F.count("*").alias("copies"))
    values = ["campaign", "cents", "conversions"]
    rows = rows.withColumn("seed", F.xxhash64(*values, F.lit(seed)))
    rows = rows.repartitionByRange(*values).sortWithinPartitions("campaign")

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per campaign, but one per resample for those that other partitions may hold as well."""

        def spread(campaign: str, sums: np.ndarray) -> pd.DataFrame:
            numbers = {"resample": range(resamples + 1), "cents": sums[0], "conversions": sums[1]}
            return pd.DataFrame({"campaign": campaign, **numbers, "flagged": None, "times": None})

        first, current, sums = True, None, None
        for block in (batch[i : i + BLOCK] for batch in batches for i in range(0, len(batch), BLOCK)):
            copies = block["copies"].to_numpy()
            # Column 0 holds the rows as they are.
            counts = np.column_stack([copies, drawn_counts(block["seed"].to_numpy(), copies, resamples)])
            names = block["campaign"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
            parts = sums_by_campaign(block[["cents", "conversions"]].to_numpy(), counts, starts)
            settled = []
            for campaign, part in zip(names[starts], parts, strict=True):
                if campaign == current:
                    sums = sums + part
                    continue
                if current is not None and first:
                    yield spread(current, sums)
                    first = False
                elif current is not None:
                    flagged = (sums[1] > 0) & (sums[0] / 100 / np.maximum(sums[1], 1) > threshold)
                    settled.append((current, -1, 0, 0, bool(flagged[0]), int(flagged[1:].sum())))
                current, sums = campaign, part
            yield pd.DataFrame(settled, columns=["campaign", "resample", "cents", "conversions", "flagged", "times"])
        if current is not None:
            yield spread(current, sums)

    drawn = rows.mapInPandas(draw, DRAWN).groupBy("campaign", "resample")
    drawn = drawn.agg(*[F.sum(c).alias(c) for c in ("cents", "conversions", "times")], F.max("flagged").alias("flagged"))
    above = F.coalesce(cost_per_conversion(euros("cents"), "conversions") > threshold, F.lit(False))
    campaigns = drawn.groupBy("campaign").agg(
        F.max(F.when(F.col("resample") == 0, above).otherwise(F.col("flagged"))).alias("flagged"),
        F.sum(F.when(F.col("resample") > 0, above.cast("long")).otherwise(F.col("times"))).alias("times"),
    )
    varied = F.coalesce(F.sum(F.col("times") * (resamples - F.col("times"))), F.lit(0)) / (resamples * (resamples - 1))
    found = campaigns.agg(F.count("*").alias("total"), F.count_if("flagged").alias("flagged"), varied.alias("variance"))
    share, error = F.col("inefficient_pct"), 2 * F.col("standard_error_pct")
    verdict = F.when((F.col("total") > 0) & (share - error >= alert_pct), "alert").when(share + error < alert_pct, "tolerable")
    return found.select(
        "total",
        share_pct(F.col("flagged"), F.col("total")).alias("inefficient_pct"),
        share_pct(F.sqrt("variance"), F.col("total")).alias("standard_error_pct"),
    ).withColumn("verdict", verdict.otherwise("unclear"))
