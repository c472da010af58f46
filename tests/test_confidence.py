import numpy as np
import pytest

from spendlens.operators import confidence
from spendlens.operators.confidence import alert_confidence

FACTS = "campaign_id bigint, cost_eur double, conversions bigint"


def made_up_rows():
    """Sixty campaigns near the threshold, one with many rows, one without an id, and unusable values."""
    rng = np.random.default_rng(3)
    rows = [(int(c), float(rng.integers(1, 4000)) / 100, int(rng.integers(0, 4))) for c in rng.integers(0, 60, 900)]
    rows += [(100, float(c), 1) for c in rng.integers(8, 13, 700)]
    return rows + [(None, 30.0, 1), (None, 5.0, 2), (101, None, 5), (102, float("nan"), None), (103, -5.0, 1), (104, 20.0, 1), (104, 20.0, 1)]


def resampled_spread(rows, times=4000):
    """Flagged percentage, and its standard deviation over whole resamples of all rows."""
    ids = sorted({r[0] for r in rows}, key=str)
    which = np.array([ids.index(r[0]) for r in rows])
    cents = np.array([0 if r[1] is None or r[1] != r[1] else round(r[1] * 100) for r in rows])
    conversions = np.array([r[2] or 0 for r in rows])

    def share(weights):
        cost = np.bincount(which, weights * cents, len(ids))
        converted = np.bincount(which, weights * conversions, len(ids))
        return 100 * np.mean((converted > 0) & (cost > 1000 * converted))

    rng = np.random.default_rng(4)
    return share(np.ones(len(rows))), np.std([share(rng.poisson(1, len(rows))) for _ in range(times)])


def test_standard_error_is_that_of_whole_resamples(spark, monkeypatch):
    rows = made_up_rows()
    share, error = resampled_spread(rows)
    first = alert_confidence(spark.createDataFrame(rows, FACTS)).first()
    assert first["total"] == len({r[0] for r in rows})
    assert first["inefficient_pct"] == pytest.approx(share)
    assert first["standard_error_pct"] == pytest.approx(error, rel=0.07)

    monkeypatch.setattr(confidence, "BLOCK", 7)
    moved = spark.createDataFrame(rows[::-1], FACTS).repartition(5)
    assert alert_confidence(moved).first() == first


@pytest.mark.parametrize(
    "flagged, campaigns, verdict", [(0, 50, "tolerable"), (30, 50, "alert"), (1, 30, "unclear"), (0, 0, "tolerable")]
)
def test_verdict(spark, flagged, campaigns, verdict):
    rows = [(c, 30.0 if c < flagged else 1.0, 1) for c in range(campaigns) for _ in range(3)]
    if verdict == "unclear":
        rows += [(0, 0.5, 3)] * 2
    got = alert_confidence(spark.createDataFrame(rows, FACTS), threshold=8.0).first()
    assert (got["total"], got["verdict"]) == (campaigns, verdict)
    if not campaigns:
        assert (got["inefficient_pct"], got["standard_error_pct"]) == (0.0, 0.0)
