"""Cutting long lineages with tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spendlens.plans.scratch import fresh_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders written since the innermost ``stored_alone`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def _shuffles_removed_after_use(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Later steps then read the same rows even if executors are lost, and nothing upstream runs twice. So the
    shuffles that led to the table are removed as soon as it is complete.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, name)
    with _shuffles_removed_after_use(spark):
        df.write.parquet(folder)
    if _written.get() is not None:
        _written.get().append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The result of ``make``, stored. Tables that ``make`` stored on the way to it are then removed."""
    outside, inside = _written.get(), []
    token = _written.set(inside)
    try:
        made = make()
        _written.set(outside)
        result = stored(made, name)
    finally:
        _written.reset(token)
    spark = result.sparkSession
    for folder in inside:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return result
