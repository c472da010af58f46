"""Keeping campaign metrics and the portfolio summary current as performance rows arrive.

Both jobs read a folder of fact files as a stream and keep per-campaign running totals in Spark's
state store; no event-time watermark is set, so a late row is never dropped and simply updates its
campaign. Results do not depend on how rows are split into micro-batches, because totals are sums.
A checkpoint folder makes a stopped job resume exactly where it left off.

* ``start_campaign_metrics`` emits, per micro-batch, the campaigns whose totals changed (update
  mode) into a changelog folder with one sub-folder per batch; rewriting a batch's folder on a
  retry replaces it, so the changelog never double-counts. ``current_metrics`` reads the latest
  row per campaign from it; ``snapshot_metrics`` writes that state down from time to time so
  readers only scan the micro-batches after the newest snapshot.
* ``start_efficiency_summary`` recomputes the summary from the full set of campaign totals after
  every micro-batch (complete mode: one row per campaign, not per fact), appends it to a summary
  folder, and logs when the alert turns on or off.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlens.operators.efficiency import DEFAULT_ALERT_PCT, DEFAULT_THRESHOLD, portfolio_summary
from spendlens.operators.metrics import campaign_totals, with_cost_per_conversion
from spendlens.sources.inputs import path_exists

log = logging.getLogger(__name__)


def read_fact_stream(
    spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stream over the Parquet fact files in ``source``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source)


def _start(
    frame: DataFrame,
    mode: str,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    available_now: bool,
    name: str,
) -> StreamingQuery:
    writer = (
        frame.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_campaign_metrics(
    facts: DataFrame, changelog: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Start the running campaign totals; each micro-batch's updated campaigns go to ``changelog``."""
    totals = campaign_totals(facts)

    def write_changes(changed: DataFrame, epoch: int) -> None:
        with_cost_per_conversion(changed).write.mode("overwrite").parquet(f"{changelog}/epoch={epoch}")

    return _start(totals, "update", checkpoint, write_changes, available_now, "campaign_metrics")


def _latest_snapshot(spark: SparkSession, snapshots: str | None) -> tuple[DataFrame | None, int]:
    """The newest snapshot under ``snapshots`` and the micro-batch it covers, or (None, -1)."""
    if not snapshots or not path_exists(spark, snapshots):
        return None, -1
    taken = spark.read.parquet(snapshots)
    through = taken.agg(F.max("through_epoch")).first()[0]
    if through is None:
        return None, -1
    return taken.where(F.col("through_epoch") == F.lit(through)), int(through)


def current_metrics(spark: SparkSession, changelog: str, snapshots: str | None = None) -> DataFrame:
    """The latest totals and cost per conversion of every campaign recorded in ``changelog``.

    A campaign has at most one row per micro-batch, so picking its latest costs one aggregate over
    rows per (campaign, batch), however many facts the campaign has. With ``snapshots`` (written
    by ``snapshot_metrics``), only the newest snapshot and the micro-batches after it are read;
    the epoch filter prunes older changelog folders.
    """
    snapshot, through = _latest_snapshot(spark, snapshots)
    changes = spark.read.parquet(changelog).select(
        "campaign_id", "total_cost_eur", "total_conversions", "epoch"
    )
    if snapshot is not None:
        changes = changes.where(F.col("epoch") > F.lit(through)).unionByName(
            snapshot.select(
                "campaign_id",
                "total_cost_eur",
                "total_conversions",
                F.col("through_epoch").cast(changes.schema["epoch"].dataType).alias("epoch"),
            )
        )
    latest = changes.groupBy("campaign_id").agg(
        F.max_by(F.struct("total_cost_eur", "total_conversions"), F.col("epoch")).alias("last")
    )
    return with_cost_per_conversion(
        latest.select("campaign_id", "last.total_cost_eur", "last.total_conversions")
    )


def snapshot_metrics(spark: SparkSession, changelog: str, snapshots: str) -> int:
    """Write the current metrics of every campaign as a new snapshot; return the batch it covers.

    Each snapshot goes to its own folder ``through_epoch=<n>`` under ``snapshots``, so readers
    keep working while it is written and a failed snapshot is simply ignored.
    """
    through = spark.read.parquet(changelog).agg(F.max("epoch")).first()[0]
    if through is None:
        return -1
    current = current_metrics(spark, changelog, snapshots)
    current.write.mode("overwrite").parquet(f"{snapshots}/through_epoch={int(through)}")
    return int(through)


def start_efficiency_summary(
    facts: DataFrame,
    summaries: str,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
    alert_pct: float = DEFAULT_ALERT_PCT,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the running portfolio summary; one summary row per micro-batch goes to ``summaries``."""
    totals = campaign_totals(facts)

    def summarise(all_totals: DataFrame, epoch: int) -> None:
        row = portfolio_summary(with_cost_per_conversion(all_totals), threshold, alert_pct).first()
        spark = all_totals.sparkSession
        before = _alert_before(spark, summaries, epoch)
        out = spark.createDataFrame([row]).withColumn("epoch", F.lit(epoch).cast("bigint"))
        out.coalesce(1).write.mode("overwrite").parquet(f"{summaries}/batch={epoch}")
        if before != row["alert"]:
            log.warning(
                "inefficiency alert turned %s: %d/%d campaigns (%.2f%%)",
                "on" if row["alert"] else "off",
                row["inefficient"],
                row["total"],
                row["inefficient_pct"],
            )

    return _start(totals, "complete", checkpoint, summarise, available_now, "efficiency_summary")


def _alert_before(spark: SparkSession, summaries: str, epoch: int) -> bool:
    """The alert after the micro-batch before ``epoch``; off before the first one.

    Reading it from the summaries keeps the signal right after a restart, and when a batch is repeated
    whose summary was written but not signalled.
    """
    if not path_exists(spark, summaries):
        return False
    earlier = spark.read.parquet(summaries).where(F.col("epoch") < epoch)
    row = earlier.orderBy(F.col("epoch").desc()).select("alert").first()
    return bool(row and row["alert"])


def latest_summary(spark: SparkSession, summaries: str) -> DataFrame:
    """The most recent summary row written by ``start_efficiency_summary``."""
    rows = spark.read.parquet(summaries)
    return rows.orderBy(F.col("epoch").desc()).limit(1).select(
        "total", "inefficient", "inefficient_pct", "alert"
    )
