"""Nearest neighbours with randomly rotated one-bit codes.

Vectors are taken relative to a common centre, scaled to length one and rotated at random; their code
is the sign of each component, packed into bits. The inner product of a query with a vector is estimated
from the code and divided by a correction stored with it, the share of the vector that the code
keeps. The estimate's error shrinks with the dimension and has a known bound, so each distance lies
between two limits: only vectors whose lower limit is not above the k-th smallest upper limit are
measured exactly.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.llm.cells import compare_in_cells, matrix, whole_vectors

SEED = 11
# Standard errors allowed on either side of an estimate.
BOUND = 3.0
# The common centre is the mean of about this many vectors.
CENTRE_VECTORS = 10_000


@cache
def rotation(length: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((length, length)))[0]


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance from the centre and correction of each row."""
    moved = vectors - centre
    norms = np.linalg.norm(moved, axis=1)
    turned = moved @ rotation(vectors.shape[1]) / np.maximum(norms, 1e-300)[:, None]
    kept = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), norms, np.where(norms > 0, kept, 1.0)


def distance_limits(codes: np.ndarray, norms: np.ndarray, kept: np.ndarray, queries: np.ndarray, centre: np.ndarray):
    """Lower and upper limits of the squared distances, one row per query and one column per code."""
    length = queries.shape[1]
    moved = queries - centre
    far = np.linalg.norm(moved, axis=1)[:, None]
    turned = moved @ rotation(length) / np.maximum(far, 1e-300)
    signs = np.unpackbits(codes, axis=1, count=length).astype(np.float32) * 2 - 1
    estimate = (turned.astype(np.float32) @ signs.T) / (np.sqrt(length) * kept)
    error = BOUND * np.sqrt(np.maximum(0, 1 - kept**2)) / kept / np.sqrt(max(1, length - 1)) + 1e-5
    middle, scale = norms**2 + far**2, 2 * norms * far
    return middle - scale * np.minimum(1, estimate + error), middle - scale * np.maximum(-1, estimate - error)


def build_index(vectors: DataFrame) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """vec_id, embedding, code, norm, kept for every usable vector, and the centre for each length.

    NULL, empty and zero vectors and those with a NULL or non-finite component are left out.
    """
    usable = whole_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))
    share = min(1.0, CENTRE_VECTORS / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30)).limit(2 * CENTRE_VECTORS)
    rows = drawn.select("embedding").toPandas()["embedding"]
    centres = {n: np.stack(own.to_numpy()).mean(axis=0) for n, own in rows.groupby(rows.map(len))}

    def add_codes(batches):
        for batch in batches:
            for length, own in batch.groupby(batch["embedding"].map(len)):
                codes, norms, kept = encode(matrix(own), centres.get(length, np.zeros(length)))
                yield own.assign(code=[c.tobytes() for c in codes], norm=norms, kept=kept)

    kinds = f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, embedding array<double>"
    return usable.mapInPandas(add_codes, f"{kinds}, code binary, norm double, kept double"), centres


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest other vectors of each query by Euclidean distance.

    ``queries`` are rows of ``vectors`` (vec_id, embedding; other columns are ignored). Rows that share
    the query's id are its own and no candidates. Equally near vectors rank by smaller id. Queries
    without a usable vector give no rows.
    """
    index, centres = build_index(vectors)
    asked = whole_vectors(queries).where(F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        points, targets, ids = matrix(own), matrix(asked), own["vec_id"].to_numpy()
        codes = np.stack([np.frombuffer(c, np.uint8) for c in own["code"]])
        centre = centres.get(points.shape[1], np.zeros(points.shape[1]))
        low, high = distance_limits(codes, own["norm"].to_numpy(), own["kept"].to_numpy(), targets, centre)
        found = []
        for query, target, least, most in zip(asked["vec_id"], targets, low, high, strict=True):
            others = ids != query
            if others.sum() > k:
                others &= least <= np.partition(most[others], k - 1)[k - 1]
            away = np.sqrt(((points[others] - target) ** 2).sum(axis=1))
            order = np.lexsort((ids[others], away))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[others][order], "score": away[order]}))
        return pd.concat(found)

    found = compare_in_cells(index, asked, search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
