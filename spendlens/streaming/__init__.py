"""Structured Streaming jobs that keep campaign metrics, the summary and users' sessions current."""

from spendlens.streaming.metrics import (
    current_metrics,
    latest_summary,
    read_fact_stream,
    snapshot_metrics,
    start_campaign_metrics,
    start_efficiency_summary,
)
from spendlens.streaming.sessions import current_sessions, start_event_sessions

__all__ = [
    "current_metrics",
    "current_sessions",
    "latest_summary",
    "read_fact_stream",
    "snapshot_metrics",
    "start_campaign_metrics",
    "start_efficiency_summary",
    "start_event_sessions",
]
