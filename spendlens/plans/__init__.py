"""Jobs that read, compute and write: reports, ingestion, synthetic data, store merges."""

from spendlens.plans.ingest import IngestResult, csv_to_fact_table, quarantine_csv_lines
from spendlens.plans.quarantine import QuarantineResult, quarantine_facts
from spendlens.plans.report import (
    ReportResult,
    efficiency_report,
    report_from_metrics,
    table_efficiency_report,
)
from spendlens.plans.store import merge_into_store
from spendlens.plans.synthetic import ExportResult, synthetic_facts_export, synthetic_report

__all__ = [
    "ExportResult",
    "IngestResult",
    "QuarantineResult",
    "ReportResult",
    "csv_to_fact_table",
    "efficiency_report",
    "merge_into_store",
    "quarantine_csv_lines",
    "quarantine_facts",
    "report_from_metrics",
    "synthetic_facts_export",
    "synthetic_report",
    "table_efficiency_report",
]
