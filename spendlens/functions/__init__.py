"""Column expressions: money, names, CSV field parsing and reproducible draws."""

from spendlens.functions.money import as_total, cost_per_conversion, share_pct, to_cents
from spendlens.functions.text import normalize_channel, normalize_name

__all__ = [
    "as_total",
    "cost_per_conversion",
    "normalize_channel",
    "normalize_name",
    "share_pct",
    "to_cents",
]
