import datetime as dt
import random
from decimal import Decimal

import pytest

from spendlens.streaming import current_sessions, read_fact_stream, start_event_sessions

SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double"
START = dt.datetime(1999, 12, 31, 22)


def by_hand(events):
    """Sessions of distinct events, one user's after the other's."""
    sessions = []
    known = {e for e in events if e[1] is not None and e[2] is not None}
    for _, ts, user, kind, value in sorted(known, key=lambda e: (e[2], e[1])):
        last = sessions[-1] if sessions else None
        if not last or last[0] != user or ts - last[2] >= dt.timedelta(minutes=30):
            last = [user, ts, ts, 0, 0, Decimal(0)]
            sessions.append(last)
        last[2], last[3] = ts, last[3] + 1
        last[4] += kind in ("purchase", "signup")
        last[5] += Decimal(str(value)) if kind == "purchase" and value is not None else 0
    return sorted(map(tuple, sessions))


def run(spark, folder, batches):
    for batch in batches:
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/events")
        stream = read_fact_stream(spark, f"{folder}/events", spark.createDataFrame([], SCHEMA).schema)
        start_event_sessions(stream, f"{folder}/sessions", f"{folder}/checkpoint", available_now=True).awaitTermination()
    return sorted(map(tuple, current_sessions(spark, f"{folder}/sessions").collect()))


def made_up_events():
    rng = random.Random(4)
    # Whole minutes, so that events exactly half an hour apart occur.
    times = sorted(rng.choices(range(0, 3000), k=400))
    kinds, values = ["view", "purchase", "signup", None], [None, 1.25, 3.0, -0.5]
    events = [(i, START + dt.timedelta(minutes=m), rng.choice([1, 1, 1, 2, 3, None]), rng.choice(kinds), rng.choice(values))
              for i, m in enumerate(times)]
    events += [(1000, START + dt.timedelta(minutes=3000), 5, "purchase", 1.0)] * 3 + [(1001, None, 1, "view", 1.0)]
    return events


@pytest.mark.parametrize("cuts", [[], [150, 151, 390, 401]])
def test_sessions_do_not_depend_on_micro_batches(spark, tmp_path, cuts):
    events = made_up_events()
    bounds = [0, *cuts, len(events)]
    batches = [events[a:b] for a, b in zip(bounds, bounds[1:])]
    assert run(spark, tmp_path, batches) == by_hand(events)


def test_sessions_that_can_no_longer_grow_are_forgotten(spark, tmp_path):
    day = dt.timedelta(days=1)
    run(spark, tmp_path, [[(i, START + i * day, i, "view", 0.0) for i in range(9)], [(9, START + 9 * day, 9, "view", 0.0)]])
    kept = [spark.read.parquet(f"{tmp_path}/sessions/{part}/epoch=1").count() for part in ("closed", "open", "recent")]
    assert kept == [1, 0, 1]


def test_no_events(spark, tmp_path):
    assert current_sessions(spark, str(tmp_path)).collect() == []
