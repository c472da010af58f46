import datetime as dt
import os
from decimal import Decimal

import pytest

from spendlens.operators import campaign_metrics, inefficient
from spendlens.plans import (
    csv_to_fact_table,
    efficiency_report,
    merge_into_store,
    quarantine_facts,
    table_efficiency_report,
)
from spendlens.operators.merge import merge_metrics
from spendlens.sinks import read_report, write_facts, write_report
from spendlens.sources import numbered_lines, read_csv_facts, read_csv_lines, scan_csv_lines

from tests.conftest import rows
from tests.test_csv import FILES, lines_df

HEADER = "campaign_id,campaign_name,channel,impressions,clicks,conversions,cost_eur,date"


def parts(folder):
    return [f for f in os.listdir(folder) if f.startswith("part-")]


def test_report_is_one_headered_file_that_reads_back_unchanged(spark, tmp_path):
    # Text that a careless CSV writer would break.
    names = ["plain", None, 'say "hi"', "a,b", " padded ", "back\\slash"]
    df = spark.createDataFrame(list(enumerate(names)), "rank bigint, name string").repartition(4)
    folder = write_report(df, f"{tmp_path}/weekly-", "w07")
    assert folder == f"{tmp_path}/weekly-w07"
    (part,) = parts(folder)
    with open(os.path.join(folder, part), encoding="utf-8") as file:
        assert file.readline() == "rank,name\n"
    assert rows(read_report(spark, folder, df.schema)) == rows(df)


def test_write_report_prefix_is_concatenated_and_overwritten(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "id bigint")
    a = write_report(df, str(tmp_path) + "/out/", "r1")
    b = write_report(df, str(tmp_path) + "/out/run_", "r1")
    assert os.path.isdir(a) and os.path.isdir(b) and a != b
    write_report(df.limit(0), str(tmp_path) + "/out/", "r1")
    (part,) = parts(a)
    assert open(os.path.join(a, part)).read().splitlines() == ["id"]


def test_write_report_rejects_non_dataframes(tmp_path):
    with pytest.raises(TypeError):
        write_report([1, 2], str(tmp_path) + "/x")


def test_write_facts_counts_rows_and_bytes(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (2, None, "2024-01-02")], "id bigint, name string, d string"
    ).selectExpr("id", "name", "cast(d as date) as date")
    out = str(tmp_path / "facts")
    n, size = write_facts(df, out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert n == 3
    assert size == sum(os.path.getsize(os.path.join(out, f)) for f in files)
    text = "".join(open(os.path.join(out, f)).read() for f in files)
    assert "2024-01-02" in text and "2,,2024-01-02" in text
    with pytest.raises(ValueError):
        write_facts(df.limit(0), str(tmp_path / "none"))
    assert not os.path.exists(tmp_path / "none")


def write_files(folder, files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


def test_efficiency_report_over_csv(spark, tmp_path):
    good = {k: v for k, v in FILES.items() if k != "misspelt.csv"}
    src = write_files(tmp_path / "in", good)
    result = efficiency_report(spark, src, str(tmp_path) + "/rep/", "r1", threshold=1.0, k=3)
    assert result.path == str(tmp_path) + "/rep/r1"
    assert len(parts(result.path)) == 1
    facts = read_csv_lines(spark, src)
    expected = inefficient(campaign_metrics(scan_csv_lines(facts)), 1.0)
    assert rows(result.report) == rows(expected)
    assert result.summary["total"] == campaign_metrics(scan_csv_lines(facts)).count()
    assert [r["rank"] for r in result.preview] == list(range(1, len(result.preview) + 1))
    assert len(result.preview) <= 3


def test_efficiency_report_fails_on_missing_columns_and_writes_nothing(spark, tmp_path):
    src = write_files(tmp_path / "in", FILES)
    with pytest.raises(ValueError, match="cost_eur"):
        efficiency_report(spark, src, str(tmp_path) + "/rep/", "r1")
    assert not os.path.exists(tmp_path / "rep")


def test_efficiency_report_skips_empty_and_absent_inputs(spark, tmp_path):
    src = write_files(tmp_path / "in", {"only.csv": [HEADER, ""]})
    result = efficiency_report(spark, src, str(tmp_path) + "/rep/", "r1")
    assert result.path is None and result.report is None
    assert not os.path.exists(tmp_path / "rep")
    with pytest.raises(FileNotFoundError):
        efficiency_report(spark, str(tmp_path / "absent"), str(tmp_path) + "/rep/", "r2")
    skipped = efficiency_report(spark, str(tmp_path / "absent"), str(tmp_path) + "/rep/", "r2", missing_ok=True)
    assert skipped.path is None


def test_table_report_writes_header_only_when_nothing_flagged(spark, tmp_path):
    facts = spark.createDataFrame([("a", 1.0, 1)], "campaign_id string, cost_eur double, conversions bigint")
    result = table_efficiency_report(facts, str(tmp_path) + "/rep_", "x")
    assert result.report.count() == 0
    (part,) = parts(result.path)
    assert open(os.path.join(result.path, part)).read().strip() == "campaign_id,total_cost_eur,total_conversions,cost_per_conversion_eur"
    assert tuple(result.summary) == (1, 0, 0.0, False)


def test_csv_to_fact_table(spark, tmp_path):
    out = str(tmp_path)
    first = csv_to_fact_table(lines_df(spark), f"{out}/t", f"{out}/q", f"{out}/r")
    assert [tuple(r) for r in first.rejected.collect()] == [("misspelt.csv", ["cost_eur"])]
    bad = {(r["file_name"], r["line_no"]) for r in first.quarantine.collect()}
    good = {(r["file_name"], r["line_no"]) for r in first.facts.collect()}
    assert not bad & good
    assert ("plain.csv", 2) in good and ("plain.csv", 9) in bad
    assert all(not name.startswith("misspelt") for name, _ in good | bad)
    assert any(d.startswith("date=") for d in os.listdir(f"{out}/t"))
    again = csv_to_fact_table(lines_df(spark), f"{out}/t", f"{out}/q", f"{out}/r")
    assert again.facts.count() == len(good)  # rerun replaces the table instead of appending


def test_ingestion_reads_its_lines_once_for_headers_and_once_for_data(spark, tmp_path):
    lines, read = lines_df(spark), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    counted_lines = spark.createDataFrame(lines.rdd.map(counted), lines.schema)
    csv_to_fact_table(counted_lines, *(str(tmp_path / part) for part in ("facts", "bad", "rejected")))
    assert read.value == 2 * lines.count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_ingesting_repeated_lines_and_null_values(spark, tmp_path):
    # Made-up exports: one given twice, and lines without a file name, number or text.
    own = [("a", 1, "campaign_id,cost_eur,conversions"), ("a", 2, "1,5,1"), ("a", 2, "2,x,1")]
    odd = [(None, 1, own[0][2]), (None, 2, "3,5,1"), ("a", None, "4,5,1"), ("a", 3, None), ("b", 1, None), ("b", 2, "5,5,1")]
    lines = spark.createDataFrame([*own, *own, *odd], "file_name string, line_no bigint, line string")
    result = csv_to_fact_table(lines, *(str(tmp_path / part) for part in ("facts", "bad", "rejected")))
    assert [(r["file_name"], r["campaign_id"]) for r in result.facts.collect()] == [("a", "1")] * 4
    assert [(r["reason"], r["line"]) for r in result.quarantine.collect()] == [("number", "2,x,1")] * 4
    assert result.rejected.collect() == []


def test_quarantine_reasons_and_split(spark, tmp_path):
    facts = spark.createDataFrame(
        [
            (None, 1.0, 1, 1, 1),
            (1, float("nan"), 1, 1, 1),
            (2, 1.0, None, 1, 1),
            (3, 1.0, -1, 1, 1),
            (4, 1.0, 2, 1, 5),
            (5, 1.0, 1, 9, 5),
            (6, -5.0, 1, 1, 1),
            (6, -5.0, 1, 1, 1),
        ],
        "campaign_id bigint, cost_eur double, conversions bigint, clicks bigint, impressions bigint",
    )
    result = quarantine_facts(facts, str(tmp_path / "q"))
    reasons = sorted((r["campaign_id"] or -1, r["reason"]) for r in result.quarantined.collect())
    assert reasons == [
        (-1, "missing_key"),
        (1, "missing_measure"),
        (2, "missing_measure"),
        (3, "negative_conversions"),
        (4, "funnel"),
        (5, "funnel"),
    ]
    assert result.usable.count() == 2


STORE = "campaign_id bigint, total_cost_eur decimal(28,2), total_conversions bigint, last_batch_id bigint, updated_at timestamp_ntz"
FACTS = "campaign_id bigint, cost_eur double, conversions bigint, batch_id bigint"


def test_merge_metrics_counts_each_batch_once(spark):
    then = dt.datetime(2025, 1, 1)
    store = spark.createDataFrame(
        [(1, Decimal("10.00"), 2, 5, then), (2, Decimal("1.00"), 1, 9, then)], STORE
    )
    facts = spark.createDataFrame(
        [(1, 3.0, 1, 5), (1, 4.0, 1, 6), (1, None, None, 7), (2, 9.0, 9, 9), (3, 2.0, 0, 4), (None, 50.0, 1, 9)],
        FACTS,
    )
    merged = {r["campaign_id"]: r for r in merge_metrics(store, facts).collect()}
    assert sorted(merged) == [1, 2, 3]
    assert (merged[1]["total_cost_eur"], merged[1]["total_conversions"], merged[1]["last_batch_id"]) == (Decimal("14.00"), 3, 7)
    assert merged[2]["updated_at"] == then and merged[2]["total_cost_eur"] == Decimal("1.00")
    assert (merged[3]["total_cost_eur"], merged[3]["total_conversions"], merged[3]["cost_per_conversion_eur"]) == (Decimal("2.00"), 0, None)
    assert merged[1]["updated_at"] != then


def test_merge_into_store_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "store")
    spark.createDataFrame([(1, Decimal("10.00"), 2, 5, dt.datetime(2025, 1, 1))], STORE).write.parquet(path)
    facts = spark.createDataFrame([(1, 3.0, 1, 6), (2, 2.0, 1, 6)], FACTS)
    first = rows(merge_into_store(spark, path, facts).drop("updated_at"))
    second = rows(merge_into_store(spark, path, facts).drop("updated_at"))
    assert first == second
    assert first == [(1, Decimal("13.00"), 3, 6, 13.0 / 3), (2, Decimal("2.00"), 1, 6, 2.0)]


def test_merge_recovers_a_store_left_incomplete(spark, tmp_path):
    path = str(tmp_path / "store")
    spark.createDataFrame([(1, Decimal("10.00"), 2, 5, dt.datetime(2025, 1, 1))], STORE).write.parquet(path)
    facts = spark.createDataFrame([(1, 3.0, 1, 6)], FACTS)
    # A run that wrote its staging copy but failed while replacing the store.
    staged = merge_metrics(spark.read.parquet(path), facts).drop("cost_per_conversion_eur")
    staged.write.parquet(path + ".merge-earlier")
    spark.createDataFrame([(9, Decimal("1.00"), 1, 1, dt.datetime(2025, 1, 1))], STORE).write.mode("overwrite").parquet(path)
    spark.createDataFrame([(path + ".merge-earlier",)], "value string").write.text(path + ".replacing-earlier")
    merged = rows(merge_into_store(spark, path, facts).drop("updated_at"))
    assert merged == [(1, Decimal("13.00"), 3, 6, 13.0 / 3)]
    leftovers = sorted(p.name for p in tmp_path.iterdir())
    assert leftovers == ["store", "store.merge-earlier", "store.replacing-earlier"]
    again = rows(merge_into_store(spark, path, spark.createDataFrame([(1, 1.0, 1, 7)], FACTS)).drop("updated_at"))
    assert again == [(1, Decimal("14.00"), 4, 7, 3.5)]


def test_merge_keeps_a_good_store_without_success_marker(spark, tmp_path):
    path = str(tmp_path / "store")
    old = [(1, Decimal("10.00"), 2, 5, dt.datetime(2025, 1, 1))]
    spark.createDataFrame(old, STORE).write.parquet(path + ".merge-earlier")
    spark.createDataFrame([(1, Decimal("99.00"), 2, 9, dt.datetime(2025, 1, 1))], STORE).write.parquet(path)
    os.remove(os.path.join(path, "_SUCCESS"))
    merged = rows(merge_into_store(spark, path, spark.createDataFrame([(1, 1.0, 0, 8)], FACTS)).drop("updated_at"))
    assert merged == [(1, Decimal("99.00"), 2, 9, 49.5)]


def test_ingesting_only_headers_leaves_the_table_alone(spark, tmp_path):
    out = [str(tmp_path / name) for name in ("facts", "bad", "rejected")]
    good = write_files(tmp_path / "a", {"a.csv": [HEADER, "1,a,Search,1,1,1,2.00,2024-01-01"]})
    with numbered_lines(spark, good) as lines:
        assert csv_to_fact_table(lines, *out).facts.count() == 1
    empty = write_files(tmp_path / "b", {"b.csv": [HEADER]})
    with numbered_lines(spark, empty) as lines:
        assert csv_to_fact_table(lines, *out).facts.count() == 0
    assert spark.read.parquet(out[0]).count() == 1
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_all_missing_columns_are_named_or_files_rejected(spark, tmp_path):
    files = {f"{i:04}.csv": ["campaign_id,conversions", "1,1"] for i in range(30)}
    files |= {"zzz.csv": ["campaign_id,cost_eur", "1,1"], "ok.csv": ["campaign_id,cost_eur,conversions", "7,50,1"]}
    src = write_files(tmp_path / "in", files)
    with pytest.raises(ValueError, match=r"\['conversions', 'cost_eur'\] in 31 files"):
        efficiency_report(spark, src, str(tmp_path) + "/rep/", "r1")
    result = efficiency_report(
        spark, src, str(tmp_path) + "/rep/", "r1", on_missing_columns="reject", rejected_path=str(tmp_path / "out")
    )
    assert (result.rejected_files, result.summary["total"]) == (31, 1)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 31
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_strict_report_fails_on_unreadable_lines(spark, tmp_path):
    lines = [HEADER, "1,a,Search,1,1,1,oops,2024-01-01", "2,b,Search,1,1,1,2.00,2024-01-01"]
    src = write_files(tmp_path / "in", {"a.csv": lines})
    with pytest.raises(ValueError, match=r"a.csv:2 \(number\)"):
        efficiency_report(spark, src, str(tmp_path) + "/rep/", "r1", strict=True)
    assert not os.path.exists(tmp_path / "rep")
    lenient = efficiency_report(spark, src, str(tmp_path) + "/rep/", "r1", threshold=0.5)
    assert lenient.summary["total"] == 2


def test_read_csv_facts(spark, tmp_path):
    src = write_files(tmp_path / "in", {"a.csv": [HEADER, "007,a,Search,1,1,5.0,2.005,2024-01-01"]})
    (row,) = read_csv_facts(spark, src).collect()
    assert (row["campaign_id"], row["conversions"], row["cost_eur"]) == ("007", 5, Decimal("2.01"))
