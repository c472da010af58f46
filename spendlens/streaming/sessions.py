"""Grouping users' events into sessions as they arrive.

Each micro-batch joins its events to the sessions still open, writes those that can no longer grow, and
keeps the rest for the next one. What it keeps is small: one row per open session, and the latest events as they came,
to recognise copies. Both go to a folder of the micro-batch's own, so that repeating one after a failure replaces what
it wrote, and a restarted job goes on where it stopped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.money import euros, whole_cents
from spendlens.streaming.metrics import _start

GAP_MINUTES = 30
CONVERSIONS = ("purchase", "signup")
PART = "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint, conversions bigint, cents bigint"


def _minutes_after(start: Column, minutes: int) -> Column:
    return start + F.expr(f"interval {int(minutes)} minutes")


def _parts(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Events that surely share a session, added up: those of one user in one stretch as long as the gap.

    Users with very many events thus reach the next step as few rows.
    """
    minute = F.unix_date(F.to_date("ts")) * 1440 + F.hour("ts") * 60 + F.minute("ts")
    stretch = F.floor(minute / int(gap_minutes))
    purchase = F.when(F.col("event_type") == "purchase", whole_cents("value"))
    return events.groupBy("user_id", stretch).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("events"),
        F.count_if(F.col("event_type").isin(*CONVERSIONS)).alias("conversions"),
        F.coalesce(F.sum(purchase), F.lit(0)).alias("cents"),
    ).select("user_id", "started_at", "ended_at", "events", "conversions", "cents")


def _joined(parts: DataFrame, gap_minutes: int) -> DataFrame:
    """``parts`` put together to sessions: a part that starts less than the gap after all earlier ones belongs to them."""
    in_order = W.partitionBy("user_id").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(in_order.rowsBetween(W.unboundedPreceding, -1))
    new = F.coalesce(F.col("started_at") >= _minutes_after(before, gap_minutes), F.lit(True))
    numbered = parts.withColumn("new", new.cast("int"))
    numbered = numbered.withColumn("session", F.sum("new").over(in_order.rowsBetween(W.unboundedPreceding, 0)))
    sums = [F.sum(c).alias(c) for c in ("events", "conversions", "cents")]
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *sums
    )
    return sessions.drop("session")


def start_event_sessions(
    events: DataFrame,
    folder: str,
    checkpoint: str,
    gap_minutes: int = GAP_MINUTES,
    late_minutes: int = 0,
    available_now: bool = False,
) -> StreamingQuery:
    """Start grouping ``events`` (user_id, ts, event_type, value, ...) into sessions under ``folder``.

    An event less than ``gap_minutes`` after a user's previous one belongs to the same session. Rows without user or
    time are left out, and rows equal in every column count once. Events may come up to ``late_minutes`` behind the
    newest one; sessions are kept open for that long, and later events begin sessions of their own.
    """

    def add(batch: DataFrame, epoch: int) -> None:
        if epoch == 0:
            open_parts, recent = batch.sparkSession.createDataFrame([], PART), batch.limit(0)
        else:
            open_parts, recent = _kept(batch.sparkSession, folder, epoch - 1)
        known = batch.where("user_id is not null and ts is not null").unionByName(recent).distinct()
        known = known.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            newest = known.agg((F.max("ts") - F.expr(f"interval {int(late_minutes)} minutes")).alias("settled")).first()[0]
            settled = F.lit(newest).cast("timestamp_ntz")
            # Copies of events before this moment can no longer come.
            old = known.where(F.col("ts") < settled)
            sessions = _joined(open_parts.unionByName(_parts(old, gap_minutes)), gap_minutes)
            over = F.coalesce(_minutes_after(F.col("ended_at"), gap_minutes) <= settled, F.lit(False))
            sessions = sessions.withColumn("over", over).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                sessions.where("over").drop("over").write.mode("overwrite").parquet(f"{folder}/closed/epoch={epoch}")
                sessions.where("not over").drop("over").write.mode("overwrite").parquet(f"{folder}/open/epoch={epoch}")
            finally:
                sessions.unpersist()
            latest = known.where(F.col("ts") >= settled)
            latest.write.mode("overwrite").parquet(f"{folder}/recent/epoch={epoch}")
        finally:
            known.unpersist()

    return _start(events, "append", checkpoint, add, available_now, "event_sessions")


def _kept(spark: SparkSession, folder: str, epoch: int) -> tuple[DataFrame, DataFrame]:
    """Open sessions and latest events as micro-batch ``epoch`` left them."""
    return spark.read.schema(PART).parquet(f"{folder}/open/epoch={epoch}"), spark.read.parquet(f"{folder}/recent/epoch={epoch}")


def current_sessions(spark: SparkSession, folder: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """All sessions so far, those still open included."""
    sessions, epoch = spark.createDataFrame([], PART), _last_epoch(spark, folder)
    if epoch is not None:
        closed = spark.read.schema(f"{PART}, epoch bigint").parquet(f"{folder}/closed")
        open_parts, recent = _kept(spark, folder, epoch)
        still_open = _joined(open_parts.unionByName(_parts(recent, gap_minutes)), gap_minutes)
        sessions = closed.where(F.col("epoch") <= epoch).drop("epoch").unionByName(still_open)
    return sessions.select("user_id", "started_at", "ended_at", "events", "conversions", euros("cents").alias("purchase_value"))


def _last_epoch(spark: SparkSession, folder: str) -> int | None:
    """The newest micro-batch that wrote everything: its latest events are written last."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/recent/epoch=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return max((int(status.getPath().getParent().getName().split("=")[1]) for status in found), default=None)
