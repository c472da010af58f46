"""Tables that grow by whole parts, each of which counts only once it is complete.

A part is written to a folder of its own, and then one row in the table's log makes it count. A write that fails
leaves the table as it was and can simply be run again. Writes to one table must run one after another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources.inputs import path_exists

LOG = "number bigint, part string, label string"


def recorded_parts(spark: SparkSession, path: str) -> list:
    """Log rows (number, part, label) of all complete parts, in order."""
    if not path_exists(spark, f"{path}/log"):
        return []
    return sorted(spark.read.schema(LOG).parquet(f"{path}/log").collect())


def write_part(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as a part that does not count yet, and return its name."""
    part = uuid.uuid4().hex
    rows.write.parquet(f"{path}/parts/part={part}")
    return part


def record_part(spark: SparkSession, path: str, part: str, label: str | None) -> None:
    """Make a written part count, under a label of the caller's choice."""
    number = len(recorded_parts(spark, path)) + 1
    spark.createDataFrame([(number, part, label)], LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all complete parts, with the ``part`` that each belongs to."""
    parts = [row["part"] for row in recorded_parts(spark, path)]
    schema = f"{schema}, part string"
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/parts").where(F.col("part").isin(parts))
