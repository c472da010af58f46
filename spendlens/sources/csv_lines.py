"""Headered CSV exports, handled as a table of lines ``(file_name, line_no, line)``.

Exports differ in column order, extra columns, header spelling, byte-order marks and line endings,
so a single CSV schema cannot bind them. Working on lines keeps the whole job distributed: each
file's header (its line 1) is joined to that file's data lines, and fields are bound by header
name with column expressions. No per-file or per-layout loop runs on the driver, and a file with a
huge share of all lines is spread over many tasks.

Rules, applied to every file:

* Trailing carriage returns are dropped, and a byte-order mark before the header.
* Blank lines are not data. Every other line after line 1 is a data line, a repeated header too.
* Fields split at commas; a double-quoted field may hold commas, and ``""`` inside it is one quote.
* Fields bind to the file's own header names, compared exactly. Columns a file lacks, and fields
  missing from short lines, are NULL; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions import csv_fields as cf
from spendlens.schema import FACT_COLUMNS, REQUIRED_COLUMNS

# Header tables up to this size are broadcast to every task; larger ones are joined with salt.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Number of salt values a file's data lines are spread over when headers are not broadcast.
SALT_BUCKETS = 64

_TEXT_COLUMNS = ("campaign_id", "campaign_name", "channel")
_WHOLE_COLUMNS = ("impressions", "clicks", "conversions")

# Quarantine reasons for data lines, in the order they are tested.
REASON_FIELDS = "fields"
REASON_NUMBER = "number"
REASON_DATE = "date"


def read_text_blocks(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Text lines with their file, the start of the file block they were read from, and ``seq``.

    Folders are read with every file below them, however deeply nested (exports are often filed
    by day and account).

    Files are split into blocks and read in parallel; within a task, the lines of one block are
    consecutive in ``seq`` (``monotonically_increasing_id``). ``number_lines`` turns this into line
    numbers.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    return reader.text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )


def line_offsets(raw: DataFrame) -> DataFrame:
    """Per block of ``read_text_blocks`` output: its first ``seq`` and the file's lines before it."""
    blocks = raw.groupBy("file_name", "block_start").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("lines")
    )
    earlier = (
        Window.partitionBy("file_name")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocks.select(
        "file_name",
        "block_start",
        "first_seq",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("offset"),
    )


def number_lines(raw: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """``(file_name, line_no, line)`` from ``read_text_blocks`` output, line numbers 1-based per file.

    ``offsets`` (by default computed here, which reads the text once more) has one row per block, a
    running sum over each file's handful of blocks, so numbering needs no sort of the lines and no
    single task per file. It is broadcast when its measured size allows, and otherwise joined on
    (file, block), whose groups are bounded by the block size.
    """
    offsets = line_offsets(raw) if offsets is None else offsets
    size = offsets.agg(F.coalesce(F.sum(F.length("file_name") + 40), F.lit(0))).first()[0]
    if size <= BROADCAST_LIMIT_BYTES:
        offsets = F.broadcast(offsets)
    return raw.join(offsets, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "line",
    )


@contextmanager
def numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> Iterator[DataFrame]:
    """The lines of ``read_csv_lines`` for use within a ``with`` block, read from storage once.

    One copy of the text and one row per block are kept while the block runs, and released after it,
    whether it ends well or not.
    """
    raw = read_text_blocks(spark, paths).persist(StorageLevel.MEMORY_AND_DISK)
    offsets = line_offsets(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield number_lines(raw, offsets)
    finally:
        offsets.unpersist()
        raw.unpersist()


def read_csv_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)`` with 1-based line numbers per file.

    The text is read again for every use; jobs with several uses take ``numbered_lines`` instead.
    """
    return number_lines(read_text_blocks(spark, paths))


def _cleaned(lines: DataFrame) -> DataFrame:
    first = F.col("line_no") == 1
    return lines.select("file_name", "line_no", "line", cf.clean_line(F.col("line"), first).alias("text"))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``header``, the list of its column names from line 1."""
    return _cleaned(lines.where(F.col("line_no") == 1)).select(
        "file_name", cf.split_fields(F.col("text")).alias("header")
    )


def header_check(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per file and required column: ``present`` tells whether the header names it exactly."""
    names = F.array(*[F.lit(c) for c in required])
    return file_headers(lines).select(
        "file_name",
        F.explode(names).alias("column_name"),
        "header",
    ).select("file_name", "column_name", F.array_contains("header", F.col("column_name")).alias("present"))


def missing_by_file(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Files whose header lacks a required column, with the sorted list of ``missing_columns``."""
    return (
        header_check(lines, required)
        .where(~F.col("present"))
        .groupBy("file_name")
        .agg(F.array_sort(F.collect_list("column_name")).alias("missing_columns"))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines: after line 1 and not blank, with ``text`` cleaned and split into ``fields``."""
    cleaned = _cleaned(lines.where(F.col("line_no") > 1))
    return cleaned.where(F.col("text") != "").select(
        "file_name", "line_no", "line", cf.split_fields(F.col("text")).alias("fields")
    )


def data_line_counts(lines: DataFrame) -> DataFrame:
    """Per file: ``row_count`` data lines and ``loaded`` (true when there is at least one).

    A header-only file counts 0. Files come from their lines, so every file with a line appears.
    """
    counted = _cleaned(lines).groupBy("file_name").agg(
        F.count_if((F.col("line_no") > 1) & (F.col("text") != "")).alias("row_count")
    )
    return counted.select(
        F.col("file_name").alias("input"),
        (F.col("row_count") > 0).alias("loaded"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def _join_headers(data: DataFrame, headers: DataFrame) -> DataFrame:
    """Attach each file's header to its data lines.

    The header table has one row per file (its name and a few integers). When its measured size
    is within ``BROADCAST_LIMIT_BYTES`` it is broadcast, so the data lines are not shuffled at all.
    Beyond that, data lines get a salt from their line number and the headers are copied once per
    salt value, so one very large file is spread over ``SALT_BUCKETS`` reducers.
    """
    size = headers.agg(
        F.coalesce(F.sum(F.length("file_name") + 64), F.lit(0))
    ).first()[0]
    if size <= BROADCAST_LIMIT_BYTES:
        return data.join(F.broadcast(headers), "file_name")
    salted = data.withColumn("salt", F.pmod(F.xxhash64("line_no"), F.lit(SALT_BUCKETS)))
    copies = headers.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    return salted.join(copies, ["file_name", "salt"]).drop("salt")


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file: ``n_header`` and the 1-based position of every fact column (0 when absent)."""
    headers = file_headers(lines)
    return headers.select(
        "file_name",
        F.size("header").alias("n_header"),
        *[F.array_position("header", name).cast("int").alias(f"pos_{name}") for name in FACT_COLUMNS],
    )


def bound_lines(
    lines: DataFrame, required: Sequence[str] = (), first_lines: DataFrame | None = None
) -> DataFrame:
    """Data lines with each fact column's raw field text bound by the file's header name.

    Columns: ``file_name``, ``line_no``, ``line``, ``n_fields``, ``n_header`` and one
    ``raw_<column>`` per fact column (NULL when the file lacks the column or the line is short).
    Header positions are resolved once per file, so each data line only indexes its fields. Files
    whose header lacks a ``required`` column are left out by the same join. Headers are looked for in
    ``first_lines`` if given, which must hold line 1 of every file.
    """
    headers = header_positions(lines if first_lines is None else first_lines)
    for name in required:
        headers = headers.where(F.col(f"pos_{name}") > 0)
    joined = _join_headers(data_lines(lines), headers)
    raw = [cf.field(F.col("fields"), F.col(f"pos_{name}")).alias(f"raw_{name}") for name in FACT_COLUMNS]
    return joined.select(
        "file_name",
        "line_no",
        "line",
        F.size("fields").alias("n_fields"),
        "n_header",
        *raw,
    )


def _typed(name: str) -> Column:
    raw = F.col(f"raw_{name}")
    if name in _TEXT_COLUMNS:
        return cf.text_or_null(raw)
    if name in _WHOLE_COLUMNS:
        return cf.whole_number(raw)
    if name == "cost_eur":
        return cf.cents(raw)
    return cf.iso_date(raw)


def typed_columns() -> list[Column]:
    """The eight fact columns read from bound raw text: ids and names as text, counts, cents, dates."""
    return [_typed(name).alias(name) for name in FACT_COLUMNS]


def problem_reason() -> Column:
    """The first rule a parsed data line breaks, or NULL.

    ``fields``: a field count different from the header's. ``number``: a non-empty count or cost
    that does not read as a number (counts must be whole). ``date``: a non-empty date that is not
    a valid ``yyyy-mm-dd``. Empty fields are not problems. Reads the raw and typed columns of
    ``parsed_lines``.
    """
    bad_number = F.lit(False)
    for name in _WHOLE_COLUMNS + ("cost_eur",):
        bad_number = bad_number | (~cf.is_blank_text(F.col(f"raw_{name}")) & F.col(name).isNull())
    raw_date = F.col("raw_date")
    bad_date = raw_date.isNotNull() & (raw_date != "") & F.col("date").isNull()
    return (
        F.when(F.col("n_fields") != F.col("n_header"), F.lit(REASON_FIELDS))
        .when(bad_number, F.lit(REASON_NUMBER))
        .when(bad_date, F.lit(REASON_DATE))
    )


def parsed_lines(
    lines: DataFrame, required: Sequence[str] = (), first_lines: DataFrame | None = None
) -> DataFrame:
    """Bound data lines with the typed fact columns added, each value parsed once."""
    return bound_lines(lines, required, first_lines).select("*", *typed_columns())


def scan_csv_lines(lines: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Typed campaign fact rows, one per data line, keyed by ``(file_name, line_no)``.

    ``campaign_id``, ``campaign_name`` and ``channel`` keep their text (so ``007`` and ``7``
    differ); counts are whole numbers (``5.0`` is 5); ``cost_eur`` is rounded half away from zero
    to cents; ``date`` must be ``yyyy-mm-dd``. Anything unreadable is NULL; see
    ``malformed_csv_lines`` for which lines those are.
    """
    return bound_lines(lines, required).select("file_name", "line_no", *typed_columns())


def tagged_lines(
    lines: DataFrame, required: Sequence[str] = (), first_lines: DataFrame | None = None
) -> DataFrame:
    """Parsed data lines with ``reason``, the first rule each breaks (NULL for good lines)."""
    return parsed_lines(lines, required, first_lines).withColumn("reason", problem_reason())


@contextmanager
def checked_lines(
    lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """``tagged_lines`` and ``missing_by_file`` of the same files, for use within a ``with`` block.

    All lines are read twice, however often the two tables are used: once for line 1 of every file, which
    is kept for everything that needs a header, and once to parse the data lines. Of those, the fact
    columns are kept and, for lines that break a rule, ``reason`` and the raw ``line``.
    """
    with ExitStack() as kept:
        first_lines = lines.where(F.col("line_no") == 1).persist(StorageLevel.MEMORY_AND_DISK)
        kept.callback(first_lines.unpersist)
        tagged = tagged_lines(lines, required, first_lines).select(
            "file_name",
            "line_no",
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
            *FACT_COLUMNS,
        )
        tagged.persist(StorageLevel.MEMORY_AND_DISK)
        kept.callback(tagged.unpersist)
        yield tagged, missing_by_file(first_lines, required)


def malformed_csv_lines(lines: DataFrame) -> DataFrame:
    """Data lines breaking a rule, with ``reason`` (the first rule broken) and the raw ``line``.

    Each line generates its first problem, if it has one, instead of being filtered on a computed
    reason: a filter would be pushed below the projection and parse every line twice.
    """
    first_problem = F.array_compact(F.array(problem_reason()))
    return parsed_lines(lines).select(
        "file_name", "line_no", F.explode(first_problem).alias("reason"), "line"
    )


def read_csv_facts(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Typed campaign fact rows from headered CSV export files, as ``scan_csv_lines`` reads them."""
    return scan_csv_lines(read_csv_lines(spark, paths))
