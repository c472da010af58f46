"""Loading delivery after delivery of CSV exports into one fact table.

A file may be delivered again, corrected. Its rows then replace those it gave before, and all other files keep
theirs. Nothing stored is ever changed for that: a load writes its own partition of every part of the table, and
only the last write, one row in the table's log, makes it count. Readers take each file's rows from the last load
in the log that accepted it. So a load that fails leaves the table as it was and can simply be run again,
and the table can be read as it stood after any earlier load.

Parts of a table: ``log`` (number, load), ``files`` (each load's files, with the columns they lack), ``facts``
(by load and date) and ``quarantine`` (lines that break a rule, by load).
"""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.schema import FACT_COLUMNS, REQUIRED_COLUMNS
from spendlens.sources.csv_lines import checked_lines
from spendlens.sources.inputs import path_exists

log = logging.getLogger(__name__)

LOG = "number bigint, load string"
FILES = "file_name string, missing_columns array<string>, load string"
FACTS = (
    "file_name string, line_no bigint, campaign_id string, campaign_name string, channel string, impressions bigint, "
    "clicks bigint, conversions bigint, cost_eur decimal(18,2), load string, date date"
)
QUARANTINE = "file_name string, line_no bigint, reason string, line string, load string"


def load_delivery(lines: DataFrame, table_path: str) -> int | None:
    """Load the export files in ``lines`` (file_name, line_no, line) and return the number of the load.

    Files without a required column are listed as rejected; files without data lines are passed over. Neither
    changes rows loaded from them before. If nothing is left to record, there is no load and None is returned.
    Loads into one table must run one after another.
    """
    spark, table_path = lines.sparkSession, table_path.rstrip("/")
    number = max((row["number"] for row in _loads(spark, table_path)), default=0) + 1
    load = f"{number:06d}-{uuid.uuid4().hex}"
    with checked_lines(lines, REQUIRED_COLUMNS) as (tagged, missing):
        accepted = tagged.select("file_name").distinct().withColumn("missing_columns", F.lit(None).cast("array<string>"))
        files = accepted.unionByName(missing).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if files.isEmpty():
                log.warning("nothing to load into %s", table_path)
                return None
            files.hint("rebalance").write.parquet(f"{table_path}/files/load={load}")
        finally:
            files.unpersist()
        bad = tagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
        bad.write.parquet(f"{table_path}/quarantine/load={load}")
        good = tagged.where(F.col("reason").isNull()).select("file_name", "line_no", *FACT_COLUMNS)
        good.hint("rebalance", "date").write.partitionBy("date").parquet(f"{table_path}/facts/load={load}")
    spark.createDataFrame([(number, load)], LOG).coalesce(1).write.mode("append").parquet(f"{table_path}/log")
    log.info("load %d of %s is complete", number, table_path)
    return number


def _loads(spark: SparkSession, table_path: str, as_of: int | None = None) -> list:
    """Log rows of all complete loads up to number ``as_of``: one for each time that the table was loaded."""
    if not path_exists(spark, f"{table_path}/log"):
        return []
    rows = spark.read.schema(LOG).parquet(f"{table_path}/log").collect()
    return [row for row in rows if as_of is None or row["number"] <= as_of]


def _deliveries(spark: SparkSession, table_path: str, as_of: int | None) -> DataFrame:
    """Every file of every load: ``accepted``, and whether this is its ``latest`` delivery and the one ``in_use``."""
    loads = _loads(spark, table_path, as_of)
    if not loads:
        return spark.createDataFrame([], f"{FILES}, latest boolean, in_use boolean")
    files = spark.read.schema(FILES).parquet(f"{table_path}/files")
    files = files.join(F.broadcast(spark.createDataFrame(loads, LOG)), "load")
    of_file = W.partitionBy("file_name")
    last_accepted = F.max(F.when(F.col("missing_columns").isNull(), F.col("number"))).over(of_file)
    return files.select(
        "file_name",
        "missing_columns",
        "load",
        (F.col("number") == F.max("number").over(of_file)).alias("latest"),
        F.coalesce(F.col("number") == last_accepted, F.lit(False)).alias("in_use"),
    )


def _current(spark: SparkSession, table_path: str, part: str, schema: str, as_of: int | None) -> DataFrame:
    """Rows of ``part`` from each file's last accepted delivery.

    Only loads that still count for some file are read. Of those, deliveries since replaced are taken out; they are
    few, one row each, so that Spark can usually broadcast them instead of moving the facts.
    """
    files = _deliveries(spark, table_path.rstrip("/"), as_of)
    loads = [row["load"] for row in files.where("in_use").select("load").distinct().collect()]
    if not loads:
        return spark.createDataFrame([], schema).drop("load")
    rows = spark.read.schema(schema).parquet(f"{table_path.rstrip('/')}/{part}").where(F.col("load").isin(loads))
    replaced = files.where(~F.col("in_use") & F.col("load").isin(loads)).select("file_name", "load")
    return rows.join(replaced, ["file_name", "load"], "left_anti").drop("load")


def loaded_facts(spark: SparkSession, table_path: str, as_of: int | None = None) -> DataFrame:
    """The fact table now, or as it stood after load number ``as_of``."""
    return _current(spark, table_path, "facts", FACTS, as_of).select("file_name", "line_no", *FACT_COLUMNS)


def loaded_quarantine(spark: SparkSession, table_path: str, as_of: int | None = None) -> DataFrame:
    """Lines that break a rule, with ``reason``, from the same deliveries as the facts."""
    return _current(spark, table_path, "quarantine", QUARANTINE, as_of)


def rejected_files(spark: SparkSession, table_path: str, as_of: int | None = None) -> DataFrame:
    """Files whose latest delivery lacked a required column, with their ``missing_columns``."""
    files = _deliveries(spark, table_path.rstrip("/"), as_of)
    return files.where("latest and missing_columns is not null").select("file_name", "missing_columns")
