"""Deciding which inputs hold data, so empty or absent inputs skip the analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.sources.csv_lines import data_line_counts, read_csv_lines

GUARD_SCHEMA = T.StructType(
    [
        T.StructField("input", T.StringType()),
        T.StructField("loaded", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (a file, folder or glob with matches) exists on the cluster's file system.

    One metadata call through Hadoop's ``FileSystem.globStatus``; a folder's files are not listed.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(hadoop_path)
    return matches is not None and len(matches) > 0


def list_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Every data file under ``paths`` (files, folders or globs), zero-byte files included.

    Paths are written as Spark writes ``_metadata.file_path`` (compare them through
    ``canonical_path``). Names starting with ``_`` or ``.`` are skipped. This is the listing that Spark's
    own scan makes, in parallel for many folders; no file is opened.
    """
    return spark.read.option("recursiveFileLookup", True).text(list(paths)).inputFiles()


def canonical_path(path: Column) -> Column:
    """A file URI with an empty authority written one way (``file:/x`` and ``file:///x`` agree)."""
    return F.regexp_replace(path, "^([A-Za-z][A-Za-z0-9+.-]*):/(?=[^/])", "$1:///")


def absent_inputs(spark: SparkSession, names: Sequence[str], missing_ok: bool = True) -> DataFrame:
    """Rows for inputs known to be absent: not loaded, ``row_count`` NULL.

    With ``missing_ok=False`` an absent input is an error instead, as a job would treat it.
    """
    if names and not missing_ok:
        raise FileNotFoundError(f"input does not exist: {', '.join(names)}")
    return spark.createDataFrame([(n, False, None) for n in names], GUARD_SCHEMA)


def guard_inputs(
    spark: SparkSession, inputs: Mapping[str, str] | Sequence[str], missing_ok: bool = True
) -> DataFrame:
    """One row per input: ``loaded`` and ``row_count`` of data lines after each file's header.

    ``inputs`` maps a label to a path (or is a list of paths, labelled by themselves). A folder or
    glob yields one row per file in it, labelled by the file's path. Blank lines, including a lone
    carriage return, are not data; a header-only or zero-byte file gives 0. An absent path gives
    ``row_count`` NULL when ``missing_ok``, otherwise ``FileNotFoundError``.
    """
    labelled = dict(inputs) if isinstance(inputs, Mapping) else {p: p for p in inputs}
    present = {label: p for label, p in labelled.items() if path_exists(spark, p)}
    absent = absent_inputs(spark, [label for label in labelled if label not in present], missing_ok)
    if not present:
        return absent
    paths = list(present.values())
    # Every file, zero-byte ones included: they have no lines to count.
    files = spark.createDataFrame([(f,) for f in list_files(spark, paths)], "input string")
    counted = data_line_counts(read_csv_lines(spark, paths)).select(
        canonical_path(F.col("input")).alias("key"), "row_count"
    )
    per_file = files.join(counted, canonical_path(files["input"]) == counted["key"], "left").select(
        "input",
        (F.coalesce(F.col("row_count"), F.lit(0)) > 0).alias("loaded"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )
    return per_file.unionByName(absent)
