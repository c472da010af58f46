"""Exact top-k by integer inner product, found through global histograms of all scores.

Every round scores each query against everything and counts scores per bin, at first over all possible
scores. The bin that holds the k-th highest score becomes the next round's range, until a bin is a
single number: the k-th score itself. A last pass keeps what reaches it and breaks ties by id. Nothing
but counts moves between machines before the last pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.llm.cells import compare_in_cells, matrix, whole_vectors
from spendlens.llm.storage import stored

BINS = 1024
SCALE = 1024


def inner_products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers, through floating point where every sum stays exact there."""
    most = np.abs(vectors).max() * np.abs(queries).max() * vectors.shape[1]
    if most < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _scores(own: pd.DataFrame, asked: pd.DataFrame):
    """(query row, ids, scores) of all vectors but the query's own, query by query."""
    ids = own["vec_id"].to_numpy()
    for query, scores in zip(asked.itertuples(), inner_products(matrix(own), matrix(asked)), strict=True):
        others = ids != query.vec_id
        yield query, ids[others], scores[others]


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` highest inner products of each query with other vectors.

    Components count as floor(1024 x); their products' sums must fit 64 bits. ``queries`` are rows of
    ``vectors`` (vec_id, embedding; other columns are ignored). Rows that share the query's id are its
    own and no candidates. Equal scores rank by smaller id. NULL or empty vectors and those with a
    NULL or non-finite component take no part.
    """

    def whole(df: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: F.floor(x * SCALE).cast("double"))
        return whole_vectors(df).select("vec_id", numbers.alias("embedding"))

    vectors, asked = whole(vectors), whole(queries).dropDuplicates(["vec_id"])
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.abs(x))
    widest = vectors.agg(F.max(F.array_max(F.transform("embedding", F.abs)))).first()[0] or 0.0
    reach = (size * F.lit(widest)).cast("long") + 1
    most = asked.agg(F.max(reach)).first()[0] or 1
    width = 1
    while width * BINS < 2 * most + 1:
        width *= BINS
    asked = stored(asked.withColumn("low", F.lit(-most)).withColumn("above", F.lit(0).cast("long")), "top-queries")
    while width:
        asked = stored(_narrowed(vectors, asked, width, k), "top-queries")
        width //= BINS

    def keep(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for query, ids, scores in _scores(own, asked):
            reached = scores >= query.low
            ids, scores = ids[reached], scores[reached]
            order = np.lexsort((ids, -scores))[:k]
            found.append(pd.DataFrame({"query_id": query.vec_id, "vec_id": ids[order], "score": scores[order]}))
        return pd.concat(found)

    found = compare_in_cells(vectors, asked, keep, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _narrowed(vectors: DataFrame, asked: DataFrame, width: int, k: int) -> DataFrame:
    """``asked`` with ``low`` moved to the bin of ``width`` that holds the k-th score, and ``above`` to the
    number of scores beyond that bin. Where there are fewer than ``k`` scores, ``low`` stays below all."""

    def count(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for query, _, scores in _scores(own, asked):
            bins = (scores[(scores >= query.low) & (scores < query.low + width * BINS)] - query.low) // width
            bins, n = np.unique(bins, return_counts=True)
            # The k-th score of all is no lower than that of this cell, so bins below the latter can't hold it.
            higher = n[::-1].cumsum()[::-1] - n
            bins, n = bins[higher < k], n[higher < k]
            found.append(pd.DataFrame({"query_id": query.vec_id, "bin": bins, "n": n}))
        return pd.concat(found)

    counts = compare_in_cells(vectors, asked, count, "query_id long, bin long, n long")
    counts = counts.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
    higher = F.sum("n").over(W.partitionBy("query_id").orderBy(F.desc("bin")))
    counts = counts.withColumn("up_to", higher).join(asked.select(F.col("vec_id").alias("query_id"), "above"), "query_id")
    reached = counts.where(F.col("above") + F.col("up_to") >= k)
    best = reached.groupBy("query_id").agg(F.max_by(F.struct("bin", (F.col("up_to") - F.col("n")).alias("beyond")), "bin").alias("best"))
    moved = asked.join(best, asked["vec_id"] == best["query_id"], "left")
    low = F.col("low") + F.coalesce(F.col("best.bin"), F.lit(0)) * width
    above = F.col("above") + F.coalesce(F.col("best.beyond"), F.lit(0))
    return moved.select("vec_id", "embedding", low.alias("low"), above.alias("above"))
