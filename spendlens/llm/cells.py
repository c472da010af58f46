"""A set of query vectors against all vectors, in cells of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_VECTORS, CELL_QUERIES = 4096, 1024


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding (as doubles) of the rows without NULL, empty or non-finite vectors."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", values.alias("embedding"))


def spread(rows: Column, most: int) -> Column:
    """One of as many even parts as keep each near ``most`` rows, chosen by the row's id."""
    return F.pmod(F.xxhash64("vec_id"), F.ceil(rows / F.lit(most)).cast("long"))


def compare_in_cells(
    vectors: DataFrame,
    queries: DataFrame,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """``compare(vectors, queries)`` for every part of the vectors with every part of the queries.

    Both tables have ``vec_id`` and ``embedding``, and may have more. Parts are drawn by a hash of the
    id, so copies and clusters spread evenly, and hold about ``CELL_VECTORS`` and ``CELL_QUERIES``
    rows however many there are. Vectors only meet queries of their own length.
    """
    n_vectors, n_queries = max(1, vectors.count()), max(1, queries.count())
    lanes = -(-n_vectors // CELL_VECTORS), -(-n_queries // CELL_QUERIES)
    cell = ["length", "vector_part", "query_part"]
    length = F.size("embedding").alias("length")

    def part(most: int, n: int) -> Column:
        return spread(F.lit(n), most)

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))

    left = vectors.select("*", length, part(CELL_VECTORS, n_vectors).alias("vector_part"), every(lanes[1]).alias("query_part"))
    right = queries.select("*", length, part(CELL_QUERIES, n_queries).alias("query_part"), every(lanes[0]).alias("vector_part"))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) and len(right):
            return compare(left, right)
        return pd.DataFrame({name.split()[0]: [] for name in schema.split(", ")})

    return left.groupBy(cell).cogroup(right.groupBy(cell)).applyInPandas(meet, schema)


def matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["embedding"].to_numpy()).astype(np.float64)
