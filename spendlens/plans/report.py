"""The efficiency report job: metrics, summary, worst-campaign preview, alert and CSV export.

The metrics are computed once and persisted (one row per campaign, far smaller than the facts);
the summary, the preview and the export are all read from that copy, so the facts are scanned and
shuffled once instead of once per output. The summary and the ``k``-row preview are fetched before
the copy is released.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.efficiency import (
    DEFAULT_ALERT_PCT,
    DEFAULT_K,
    DEFAULT_THRESHOLD,
    portfolio_summary,
    report_rows,
    worst,
)
from spendlens.operators.metrics import campaign_metrics
from spendlens.schema import REQUIRED_COLUMNS, require_columns
from spendlens.sinks.files import new_run_id, read_report, write_report
from spendlens.sources.csv_lines import (
    malformed_csv_lines,
    missing_by_file,
    numbered_lines,
    scan_csv_lines,
)
from spendlens.sources.inputs import path_exists

log = logging.getLogger(__name__)


@dataclass
class ReportResult:
    """What a report run produced. ``path`` and ``report`` are None when the input had no rows.

    ``rejected_files`` counts inputs left out because their header lacks a required column.
    """

    path: str | None
    summary: Row | None
    preview: list[Row] = field(default_factory=list)
    report: DataFrame | None = None
    rejected_files: int = 0


def report_from_metrics(
    metrics: DataFrame,
    prefix: str,
    run_id: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    alert_pct: float = DEFAULT_ALERT_PCT,
    k: int = DEFAULT_K,
    only_inefficient: bool = True,
    single_file: bool = True,
) -> ReportResult:
    """Summarise, preview, alert and export a metrics table; write nothing when it is empty."""
    cached = metrics.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if cached.isEmpty():
            log.warning("no campaign rows: nothing to report")
            return ReportResult(path=None, summary=None)
        summary = portfolio_summary(cached, threshold, alert_pct).first()
        preview = worst(cached, threshold, k).collect()
        log.info(
            "%d/%d campaigns are inefficient (%.2f%%)",
            summary["inefficient"],
            summary["total"],
            summary["inefficient_pct"],
        )
        for row in preview:
            log.info("worst #%d: %s", row["rank"], row.asDict())
        if summary["alert"]:
            log.warning(
                "inefficient share %.2f%% reached the alert level of %s%%",
                summary["inefficient_pct"],
                alert_pct,
            )
        else:
            log.info("inefficient share is tolerable (below %s%%)", alert_pct)
        exported = report_rows(cached, threshold, only_inefficient)
        path = write_report(exported, prefix, run_id or new_run_id(), single_file)
    finally:
        cached.unpersist()
    report = read_report(metrics.sparkSession, path, exported.schema)
    return ReportResult(path=path, summary=summary, preview=preview, report=report)


def table_efficiency_report(facts: DataFrame, prefix: str, run_id: str | None = None, **options) -> ReportResult:
    """The report job over a typed fact table (any DataFrame with the required columns)."""
    require_columns(facts, REQUIRED_COLUMNS)
    return report_from_metrics(campaign_metrics(facts), prefix, run_id, **options)


def efficiency_report(
    spark: SparkSession,
    paths: str | Sequence[str],
    prefix: str,
    run_id: str | None = None,
    missing_ok: bool = False,
    strict: bool = False,
    on_missing_columns: str = "fail",
    rejected_path: str | None = None,
    **options,
) -> ReportResult:
    """The report job over headered CSV exports.

    A file whose header lacks ``campaign_id``, ``cost_eur`` or ``conversions`` makes the job fail
    with a ``ValueError`` that names all missing columns, and nothing is written. With
    ``on_missing_columns="reject"`` such files are left out whole, listed with their missing columns
    under ``rejected_path`` if that is given, and counted in the result. An absent input raises
    ``FileNotFoundError`` unless ``missing_ok``; absent or empty inputs write nothing. Unreadable
    values are read as NULL, or with ``strict`` the job fails on the first lines that break a
    parsing rule. Campaign ids stay text, as exported. The input text is read from storage once.
    """
    if on_missing_columns not in ("fail", "reject"):
        raise ValueError(f"on_missing_columns must be fail or reject, not {on_missing_columns!r}")
    path_list = [paths] if isinstance(paths, str) else list(paths)
    absent = [p for p in path_list if not path_exists(spark, p)]
    if absent:
        if missing_ok:
            log.warning("input missing, skipping: %s", absent)
            path_list = [p for p in path_list if p not in absent]
            if not path_list:
                return ReportResult(path=None, summary=None)
        else:
            raise FileNotFoundError(f"input does not exist: {', '.join(absent)}")
    with numbered_lines(spark, path_list) as lines:
        bad = missing_by_file(lines).persist()
        try:
            rejected = bad.count()
            if rejected and on_missing_columns == "fail":
                # At most one row for each required column.
                names = sorted(r[0] for r in bad.select(F.explode("missing_columns")).distinct().collect())
                files = [r["file_name"] for r in bad.orderBy("file_name").limit(5).collect()]
                raise ValueError(f"Missing required columns: {names} in {rejected} files, such as {files}")
            if rejected:
                log.warning("left out %d files that lack required columns", rejected)
                if rejected_path:
                    bad.write.mode("overwrite").parquet(rejected_path)
        finally:
            bad.unpersist()
        if strict:
            broken = malformed_csv_lines(lines).limit(5).collect()
            if broken:
                where = [f"{r['file_name']}:{r['line_no']} ({r['reason']})" for r in broken]
                raise ValueError(f"Unreadable CSV lines: {', '.join(where)}")
        facts = scan_csv_lines(lines, REQUIRED_COLUMNS)
        result = report_from_metrics(campaign_metrics(facts), prefix, run_id, **options)
        result.rejected_files = rejected
        return result
