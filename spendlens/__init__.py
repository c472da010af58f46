"""spendlens: how efficiently advertising money is spent, computed with Spark DataFrames.

Load campaign performance rows from CSV exports or any table, total spend and conversions per
campaign with exact cent sums, flag campaigns whose cost per conversion is above a threshold, rank
the worst, raise an alert when too large a share is inefficient, and export the report. Also:
ingestion into a partitioned table, data-quality checks, incremental merges into stored totals,
streaming metrics, and reproducible synthetic data at any scale.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame to DataFrame),
``sources`` and ``sinks`` (reading and writing), ``plans`` (whole jobs) and ``streaming``.
"""

__version__ = "0.1.0"
