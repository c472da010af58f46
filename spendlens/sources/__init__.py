"""Sources: CSV exports as lines, input checks, and reproducible synthetic facts."""

from spendlens.sources.csv_lines import (
    bound_lines,
    data_line_counts,
    file_headers,
    header_check,
    malformed_csv_lines,
    missing_by_file,
    number_lines,
    numbered_lines,
    read_csv_facts,
    read_csv_lines,
    read_text_blocks,
    scan_csv_lines,
)
from spendlens.sources.inputs import absent_inputs, guard_inputs, path_exists
from spendlens.sources.synthetic import name_pool, synthetic_campaigns

__all__ = [
    "absent_inputs",
    "bound_lines",
    "data_line_counts",
    "file_headers",
    "guard_inputs",
    "header_check",
    "malformed_csv_lines",
    "missing_by_file",
    "name_pool",
    "number_lines",
    "numbered_lines",
    "path_exists",
    "read_csv_facts",
    "read_csv_lines",
    "read_text_blocks",
    "scan_csv_lines",
    "synthetic_campaigns",
]
