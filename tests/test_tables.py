"""Every table report against the SQL statement of its result, run by DuckDB over the same tables."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from spendlens.plans import over_tables
from spendlens.plans.report_sql import report_sql

TABLES = ("ad_facts", "fact_csv_lines", "campaigns", "metrics_store")
SQL = report_sql()
NAMES = sorted(n for n in SQL if hasattr(over_tables, n))


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def normal(row):
    return tuple(float(v) if isinstance(v, Decimal) else v for v in row)


def assert_same(got, want):
    assert len(got) == len(want)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    for g, w in zip(sorted(map(normal, got), key=key), sorted(map(normal, want), key=key)):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_its_sql(spark, small_dir, name, monkeypatch):
    monkeypatch.setattr(over_tables, "SYNTHETIC_ROWS", 9000)
    got = [tuple(r) for r in getattr(over_tables, name)(spark, small_dir).collect()]
    assert_same(got, duck_rows(small_dir, SQL[name].replace("1500000", "9000")))


ODD_NAMES = [n for n in NAMES if not n.startswith("synth")]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_report_matches_its_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    got = [tuple(r) for r in getattr(over_tables, name)(spark, folder).collect()]
    assert_same(got, duck_rows(folder, SQL[name]))


def test_entry_counts_at_smallest_scale(spark, small_dir):
    counts = over_tables.inefficiency_counts(spark, small_dir).first()
    assert counts["inefficient"] == over_tables.inefficient_campaigns(spark, small_dir).count()
    assert counts["inefficient"] <= counts["total"]
