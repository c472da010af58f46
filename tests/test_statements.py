from datetime import date, datetime
from decimal import Decimal

from spendlens.plans.statements import account_statements, bill_accounts

FACTS = "campaign_id bigint, cost_eur decimal(18,2), date date, loaded_at timestamp_ntz"


def statements(df):
    rows = [(r["account_code"], r["month"].month, *map(float, (r["current_eur"], r["adjustment_eur"], r["total_eur"]))) for r in df.collect()]
    return sorted(rows, key=str)


def test_late_rows_become_adjustments_and_closed_statements_stay(spark, tmp_path):
    path = str(tmp_path)
    campaigns = spark.createDataFrame([(1, "a"), (2, "b")], "campaign_id bigint, account_code string")
    january = [
        (1, Decimal(10), date(2025, 1, 5), datetime(2025, 1, 6)),
        (1, Decimal(-2), date(2025, 1, 31), datetime(2025, 2, 5, 23, 59)),
        (1, Decimal(4), date(2025, 1, 31), datetime(2025, 2, 6)),
        (3, Decimal(7), None, datetime(2025, 1, 31)),
    ]
    assert statements(account_statements(spark, path)) == []
    first = bill_accounts(spark.createDataFrame(january, FACTS), campaigns, path)
    closed = [("a", 1, 8.0, 0.0, 8.0), (None, 1, 7.0, 0.0, 7.0)]
    assert statements(first) == sorted([*closed, ("a", 2, 0.0, 4.0, 4.0)], key=str)

    # January is closed, so that neither late rows nor a campaign's new account change it; February is still open.
    later = [(1, Decimal(1), date(2025, 1, 2), datetime(2025, 3, 1)), (2, Decimal(3), date(2025, 3, 1), datetime(2025, 3, 2))]
    moved = spark.createDataFrame([(1, "c"), (2, "b")], "campaign_id bigint, account_code string")
    second = bill_accounts(spark.createDataFrame(january + later, FACTS), moved, path)
    want = sorted([*closed, ("c", 2, 0.0, 5.0, 5.0), ("b", 3, 3.0, 0.0, 3.0)], key=str)
    assert statements(second) == want
    assert statements(bill_accounts(spark.createDataFrame(january + later, FACTS), moved, path)) == want
