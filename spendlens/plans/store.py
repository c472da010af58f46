"""Merging newly loaded facts into a persisted campaign-totals store kept as Parquet.

Spark cannot overwrite a Parquet folder that the same plan reads, so a merge first writes the
complete new store to a staging folder of its own beside the store, then replaces the store with
that copy and removes the staging folder. The merge itself is idempotent (rows are new only if
their batch is later than the stored one), so a run that failed before the replacement can simply
be repeated. Before replacing the store, a run leaves a note beside it that names its staging folder,
and removes both afterwards. If it fails in between, the next run finds the note, restores the store
from the folder it names, and marks the note as done. Nothing else is taken for a failed replacement.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.merge import STORE_COLUMNS, merge_metrics
from spendlens.operators.metrics import with_cost_per_conversion

log = logging.getLogger(__name__)

STAGING_SUFFIX, NOTE_SUFFIX = ".merge-", ".replacing-"
DONE = "restored"


def _unfinished_replacement(spark: SparkSession, store_path: str) -> tuple[str, str] | None:
    """The note of a replacement that never ended, and the staging folder it names."""
    try:
        notes = spark.read.text(f"{store_path.rstrip('/')}{NOTE_SUFFIX}*")
        folder = F.regexp_extract(F.col("_metadata.file_path"), "^(.*)/[^/]+$", 1)
        time = F.col("_metadata.file_modification_time")
        lines = notes.select(folder.alias("note"), time.alias("time"), "value")
        open_notes = lines.groupBy("note").agg(F.max("time").alias("time"), F.collect_list("value").alias("lines"))
        row = open_notes.where(~F.array_contains("lines", DONE)).orderBy(F.desc("time")).first()
    except AnalysisException:
        return None
    return None if row is None else (row["note"], row["lines"][0])


def _write_line(spark: SparkSession, folder: str, line: str) -> None:
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(folder)


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this run created, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def merge_into_store(
    spark: SparkSession, store_path: str, facts: DataFrame, updated_at: Column | None = None
) -> DataFrame:
    """Merge ``facts`` into the store at ``store_path``; return the store with cost per conversion.

    Only campaigns with new rows change (and get a new ``updated_at``); rows with a NULL campaign
    are left out. Returns the merged store as written, read back.
    """
    unfinished = _unfinished_replacement(spark, store_path)
    if unfinished is not None:
        earlier_note, previous = unfinished
        log.warning("replacing store %s was not finished; restoring it from %s", store_path, previous)
        spark.read.parquet(previous).select(*STORE_COLUMNS).write.mode("overwrite").parquet(store_path)
        _write_line(spark, earlier_note, DONE)
    run = uuid.uuid4().hex
    staging, note = (f"{store_path.rstrip('/')}{suffix}{run}" for suffix in (STAGING_SUFFIX, NOTE_SUFFIX))
    store = spark.read.parquet(store_path)
    merged = merge_metrics(store, facts, updated_at)
    merged.select(*STORE_COLUMNS).write.parquet(staging)
    _write_line(spark, note, staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(store_path)
    _remove_own_folder(spark, note)
    _remove_own_folder(spark, staging)
    log.info("merged new facts into %s", store_path)
    out = spark.read.parquet(store_path)
    return with_cost_per_conversion(out).select(
        "campaign_id",
        "total_cost_eur",
        "total_conversions",
        "last_batch_id",
        "cost_per_conversion_eur",
        "updated_at",
    )
