"""Writers for report folders and fact exports, and the matching readers."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# By default Spark trims what it writes, so that " a" and "a" would become the same name.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

RUN_ID_FORMAT = "%Y%m%d_%H%M%S"


def new_run_id() -> str:
    """The current local time as ``yyyyMMdd_HHmmss``, the default name of a report run."""
    return datetime.now().strftime(RUN_ID_FORMAT)


def write_report(
    df: DataFrame, prefix: str, run_id: str | None = None, single_file: bool = True
) -> str:
    """Write ``df`` as headered CSV into the folder ``prefix + run_id`` and return that folder.

    The folder name is plain concatenation, so both ``out/`` and ``out/run_`` are valid prefixes.
    An existing folder of that name is replaced. With ``single_file`` the rows are gathered into one
    part by a final ``repartition(1)``, which keeps the upstream work parallel (``coalesce(1)``
    would pull the whole plan into one task); pass ``single_file=False`` for large exports. An
    empty table still writes a header-only part.
    """
    if not isinstance(df, DataFrame):
        raise TypeError(f"expected a DataFrame, got {type(df).__name__}")
    folder = prefix + (run_id if run_id is not None else new_run_id())
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(header=True, **KEEP_SPACES).csv(folder)
    log.info("report written to %s", folder)
    return folder


def read_report(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a report folder back with its header and the given column types."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(folder)


def write_facts(df: DataFrame, path: str) -> tuple[int, int]:
    """Write every row of ``df`` as headered CSV under ``path``; return ``(rows, bytes)`` written.

    Dates are written as ``yyyy-MM-dd`` and NULL as an empty field. The row count is observed while
    the rows are written, so the data is not scanned twice; the bytes are the summed sizes of the
    written data files, read from file metadata without opening them. An input without rows raises
    ``ValueError`` before anything is written.
    """
    if df.isEmpty():
        raise ValueError("no rows to write: nothing was generated")
    seen = Observation("written")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode("overwrite")
        .options(header=True, **KEEP_SPACES)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .csv(path)
    )
    rows = int(seen.get["rows"])
    spark = df.sparkSession
    size = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(path)
        .agg(F.coalesce(F.sum("length"), F.lit(0)))
        .first()[0]
    )
    log.info("wrote %d rows, %.2f MB, to %s", rows, size / (1024 * 1024), path)
    return rows, int(size)
