"""DataFrame-to-DataFrame operators: metrics, flags, rankings, quality checks and merges."""

from spendlens.operators.approx import campaign_count_estimate, cost_per_conversion_quantiles
from spendlens.operators.catalogue import (
    account_efficiency,
    named_inefficient_report,
    with_catalogue,
    worst_campaigns_per_channel,
)
from spendlens.operators.efficiency import (
    daily_portfolio_summary,
    inefficiency_alert,
    inefficiency_counts,
    inefficiency_share,
    inefficient,
    portfolio_summary,
    report_rows,
    threshold_sweep,
    worst,
    worst_per_group,
)
from spendlens.operators.history import alert_history
from spendlens.operators.merge import merge_metrics
from spendlens.operators.metrics import (
    campaign_efficiency_trend,
    campaign_funnel_rates,
    campaign_metrics,
    campaign_totals,
    channel_efficiency,
    channel_spend_share,
    daily_campaign_metrics,
    metrics_as_of_batch,
    with_cost_per_conversion,
)
from spendlens.operators.quality import (
    duplicate_rows,
    late_arrival_profile,
    quarantined_rows,
    redelivered_rows,
    unknown_campaign_rows,
    usable_rows,
    with_quarantine_reason,
)
from spendlens.operators.thresholds import alert_threshold_search, kth_largest

__all__ = [
    "account_efficiency",
    "alert_history",
    "alert_threshold_search",
    "campaign_count_estimate",
    "campaign_efficiency_trend",
    "campaign_funnel_rates",
    "campaign_metrics",
    "campaign_totals",
    "channel_efficiency",
    "channel_spend_share",
    "cost_per_conversion_quantiles",
    "daily_campaign_metrics",
    "daily_portfolio_summary",
    "duplicate_rows",
    "inefficiency_alert",
    "inefficiency_counts",
    "inefficiency_share",
    "inefficient",
    "kth_largest",
    "late_arrival_profile",
    "merge_metrics",
    "metrics_as_of_batch",
    "named_inefficient_report",
    "portfolio_summary",
    "quarantined_rows",
    "redelivered_rows",
    "report_rows",
    "threshold_sweep",
    "unknown_campaign_rows",
    "usable_rows",
    "with_catalogue",
    "with_cost_per_conversion",
    "with_quarantine_reason",
    "worst",
    "worst_campaigns_per_channel",
    "worst_per_group",
]
