"""Sinks: report folders and fact exports."""

from spendlens.sinks.files import new_run_id, read_report, write_facts, write_report

__all__ = ["new_run_id", "read_report", "write_facts", "write_report"]
