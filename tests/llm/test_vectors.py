import math

import numpy as np
import pytest

from spendlens.llm.neighbours import distance_limits, encode, nearest
from spendlens.llm.top_scores import top_scores


@pytest.fixture(scope="module")
def table():
    """Clustered vectors with copies, near copies and unusable rows."""
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 24))
    rows = [(i, (centres[i % 20] + 0.3 * rng.standard_normal(24)).tolist()) for i in range(600)]
    rows += [(i, rows[7][1]) for i in range(600, 640)]
    odd = [None, [], [0.0] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [3.0, 4.0]]
    return rows + [(10 * i, v) for i, v in enumerate(odd, 70)]


def usable(v):
    return v and all(x is not None and math.isfinite(x) for x in v)


def best(rows, score, k=10):
    """Top k per query by brute force, lowest (score, id) first."""
    out = []
    for i, q in rows:
        if i % 10 == 0:
            found = sorted((score(q, v), j) for j, v in rows if j != i and len(v) == len(q))[:k]
            out += [(i, rank, j, s) for rank, (s, j) in enumerate(found, 1)]
    return sorted(out)


def frames(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as score", "2 as rank")
    return df, df.where("vec_id % 10 = 0")


def rounded(rows):
    return [(i, np.float32(v).astype(float).tolist()) for i, v in rows]


def test_neighbours_match_brute_force(spark, table, monkeypatch):
    monkeypatch.setattr("spendlens.llm.cells.CELL_VECTORS", 200)
    monkeypatch.setattr("spendlens.llm.cells.CELL_QUERIES", 30)
    want = best(rounded([(i, v) for i, v in table if usable(v) and any(v)]), math.dist)
    got = sorted(map(tuple, nearest(*frames(spark, table)).collect()))
    assert len(got) == len(want) and len({*((q, j) for q, _, j, _ in got)} & {(q, j) for q, _, j, _ in want}) >= 0.99 * len(want)
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], rel=0.05)


def test_highest_products_match_brute_force(spark, table, monkeypatch):
    monkeypatch.setattr("spendlens.llm.cells.CELL_VECTORS", 200)
    monkeypatch.setattr("spendlens.llm.cells.CELL_QUERIES", 30)
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rounded([(i, v) for i, v in table if usable(v)])]
    want = best(whole, lambda q, v: -sum(a * b for a, b in zip(q, v, strict=True)))
    got = sorted(map(tuple, top_scores(*frames(spark, table)).collect()))
    assert got == [(i, rank, j, -s) for i, rank, j, s in want]


def test_empty_and_single_rows(spark):
    for search in (nearest, top_scores):
        assert search(*frames(spark, [])).collect() == []
        assert search(*frames(spark, [(0, [1.0, 2.0])])).collect() == []
        assert [tuple(r)[:3] for r in search(*frames(spark, [(0, [1.0]), (5, [2.0])])).collect()] == [(0, 1, 5)]


def test_distances_lie_within_their_limits():
    rng = np.random.default_rng(2)
    points, queries, centre = rng.standard_normal((3000, 64)), rng.standard_normal((20, 64)), np.full(64, 0.1)
    low, high = distance_limits(*encode(points, centre), queries, centre)
    true = ((queries[:, None] - points) ** 2).sum(axis=2)
    assert ((low <= true) & (true <= high)).mean() > 0.995
