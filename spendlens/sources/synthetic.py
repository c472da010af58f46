"""Reproducible synthetic campaign facts, generated in parallel from ``spark.range``.

Every column is an expression of the row id and a seed (see ``spendlens.functions.draws``), so
rows stream out of each task without a shuffle, the table can exceed any one machine's memory, and
the same parameters give identical rows on any number of partitions or workers.

Distributions:

* ``campaign_id``: 0 .. rows-1, once each.
* ``campaign_name``: uniform, with replacement, from a name pool built from catalogue names.
* ``channel``: uniform over Search, Display, Social, Video.
* ``impressions``: uniform over 1,000 .. 499,999; ``clicks`` uniform over 10 .. impressions;
  ``conversions`` uniform over 1 .. clicks.
* ``cost_eur``: uniform over 100.00 .. 10,000.00 EUR in whole cents, independent of the funnel.
* ``date``: uniform over 2000-01-01 up to but excluding ``end_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.draws import draw, uniform_int
from spendlens.functions.text import normalize_name
from spendlens.schema import FACT_COLUMNS

# The four advertising channels, spelt as exported.
CHANNELS = ("Search", "Display", "Social", "Video")
DEFAULT_ROWS = 1_500_000
DEFAULT_POOL_SIZE = 100
START_DATE = dt.date(2000, 1, 1)
# Pools up to this size are inlined into the plan as a literal array; larger ones are joined.
INLINE_POOL_LIMIT = 10_000


def name_candidates(campaigns: DataFrame) -> DataFrame:
    """Distinct normalised catalogue names, without NULLs and names that normalise to nothing."""
    names = campaigns.select(normalize_name("campaign_name").alias("campaign_name"))
    return names.where(F.col("campaign_name").isNotNull() & (F.col("campaign_name") != "")).distinct()


def name_pool(
    campaigns: DataFrame,
    size: int = DEFAULT_POOL_SIZE,
    rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """The pool synthetic rows draw names from: ``min(size, rows)`` entries numbered from 0.

    The candidates with the smallest seeded hash are taken (a top-k, so no task holds more than the
    pool); when there are fewer candidates than entries they repeat in order. The same catalogue
    and seed give the same pool. Raises ``ValueError`` when no candidate exists. A pool of up to
    ``INLINE_POOL_LIMIT`` entries is chosen in one job and returned as a small local table; a
    larger one stays distributed.
    """
    entries = min(int(size), int(rows)) if rows is not None else int(size)
    if entries < 1:
        raise ValueError("the name pool needs at least one entry")
    keyed = name_candidates(campaigns).withColumn("key", draw(seed, "name_pool", "campaign_name"))
    order = [F.col("key"), F.col("campaign_name")]
    chosen = keyed.orderBy(*order).limit(entries)
    spark = campaigns.sparkSession
    if entries <= INLINE_POOL_LIMIT:
        names = [r["campaign_name"] for r in chosen.select("campaign_name").collect()]
        if not names:
            raise ValueError("no campaign names to build the name pool from")
        pool = [(i, names[i % len(names)]) for i in range(entries)]
        return spark.createDataFrame(pool, "pool_index int, campaign_name string")
    ranked = chosen.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).alias("rank"), "campaign_name"
    )
    found = ranked.count()
    if found == 0:
        raise ValueError("no campaign names to build the name pool from")
    slots = spark.range(entries).select(
        F.col("id").cast("int").alias("pool_index"), (F.col("id") % found).alias("rank")
    )
    return slots.join(ranked, "rank").select("pool_index", "campaign_name")


def synthetic_campaigns(
    spark: SparkSession,
    pool: DataFrame | list[str],
    rows: int = DEFAULT_ROWS,
    seed: int = 0,
    end_date: dt.date | str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The eight-column synthetic fact table with ``rows`` rows.

    ``pool`` is a list of names or the output of ``name_pool``; a pool of up to
    ``INLINE_POOL_LIMIT`` names is inlined as a literal array, a larger one is joined on the drawn
    pool index. ``end_date`` defaults to today and is excluded from the dates.
    """
    end = end_date or dt.date.today()
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    if end <= START_DATE:
        raise ValueError(f"end_date must be after {START_DATE}")
    if isinstance(pool, DataFrame):
        size = pool.count()
        if size <= INLINE_POOL_LIMIT:
            pool = [r[0] for r in pool.orderBy("pool_index").select("campaign_name").collect()]
    else:
        size = len(pool)
    if size < 1:
        raise ValueError("the name pool is empty")
    base = spark.range(0, int(rows), 1, partitions) if partitions else spark.range(int(rows))
    base = base.withColumnRenamed("id", "campaign_id")
    cid = F.col("campaign_id")
    pick = F.pmod(draw(seed, "campaign_name", cid), F.lit(size)).cast("int")
    impressions = uniform_int(seed, "impressions", cid, 1000, 499_999)
    days = (end - START_DATE).days
    channel = F.pmod(draw(seed, "channel", cid), F.lit(len(CHANNELS))).cast("int") + 1
    facts = base.select(
        cid,
        pick.alias("pool_index"),
        F.element_at(F.array(*[F.lit(c) for c in CHANNELS]), channel).alias("channel"),
        impressions.alias("impressions"),
    )
    facts = facts.withColumn("clicks", uniform_int(seed, "clicks", cid, F.lit(10), F.col("impressions")))
    facts = facts.withColumn(
        "conversions", uniform_int(seed, "conversions", cid, F.lit(1), F.col("clicks"))
    )
    cents = uniform_int(seed, "cost_eur", cid, 10_000, 1_000_000)
    facts = facts.withColumn(
        "cost_eur", (cents.cast("decimal(18,0)") / F.lit(100)).cast("decimal(18,2)")
    )
    facts = facts.withColumn(
        "date",
        F.date_add(F.lit(START_DATE), F.pmod(draw(seed, "date", cid), F.lit(days)).cast("int")),
    )
    if isinstance(pool, list):
        names = F.array(*[F.lit(n) for n in pool])
        facts = facts.withColumn("campaign_name", F.element_at(names, F.col("pool_index") + 1))
    else:
        facts = facts.join(pool, "pool_index", "left")
    return facts.select(*FACT_COLUMNS)
