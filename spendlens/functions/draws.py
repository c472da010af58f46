"""Reproducible pseudo-random draws as pure column expressions.

``F.rand(seed)`` depends on how rows are split into partitions. These draws instead hash
``'<seed>:<tag>:<row id>'`` with MD5 and read the first 15 hex digits (60 bits) as a non-negative
BIGINT, so the same seed gives the same value for the same row on any cluster. Each column uses
its own tag, which keeps draws independent across columns. The same definition is easy to state in
SQL engines that have ``md5``, which lets tests check generated rows exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, tag: str, row_id: Column | str) -> Column:
    """A non-negative 60-bit integer determined by ``seed``, ``tag`` and the row id."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    key = F.concat(F.lit(f"{int(seed)}:{tag}:"), rid.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def uniform_int(seed: int, tag: str, row_id: Column | str, low: Column | int, high: Column | int) -> Column:
    """An integer uniform over ``low .. high`` inclusive (modulo bias is negligible at 60 bits)."""
    lo = F.lit(low) if isinstance(low, int) else low
    hi = F.lit(high) if isinstance(high, int) else high
    return lo + F.pmod(draw(seed, tag, row_id), hi - lo + F.lit(1))
