import pytest

from spendlens.plans import csv_to_fact_table
from spendlens.plans.deliveries import load_delivery, loaded_facts, loaded_quarantine, rejected_files

from tests.conftest import rows
from tests.test_csv import FILES, lines_df

HEADER = "campaign_id,cost_eur,conversions,date"


def delivery(spark, files):
    lines = [(name, i, line) for name, own in files.items() for i, line in enumerate(own, start=1)]
    return spark.createDataFrame(lines, "file_name string, line_no bigint, line string")


def costs(df):
    return sorted((r["file_name"], r["campaign_id"], str(r["cost_eur"])) for r in df.collect())


def test_redelivered_files_replace_their_rows_and_others_stay(spark, tmp_path):
    path = str(tmp_path / "facts")
    assert loaded_facts(spark, path).collect() == [] and rejected_files(spark, path).collect() == []
    first = {"a": [HEADER, "1,5,1,2025-01-01", "2,x,1,2025-01-01"], "b": [HEADER, "3,7,1,"], "c": ["campaign_id,date", "1,"]}
    assert load_delivery(delivery(spark, first), path) == 1
    assert costs(loaded_facts(spark, path)) == [("a", "1", "5.00"), ("b", "3", "7.00")]
    assert [(r["file_name"], r["line_no"], r["reason"]) for r in loaded_quarantine(spark, path).collect()] == [("a", 3, "number")]
    assert [tuple(r) for r in rejected_files(spark, path).collect()] == [("c", ["conversions", "cost_eur"])]

    # A corrected file, one that is now unusable, one that is now empty, and one that has been mended.
    second = {"a": [HEADER, "1,6,1,2025-01-01"], "b": ["nothing", "of use"], "c": [HEADER, "4,1,1,2025-01-02"], "d": [HEADER]}
    assert load_delivery(delivery(spark, second), path) == 2
    assert costs(loaded_facts(spark, path)) == [("a", "1", "6.00"), ("b", "3", "7.00"), ("c", "4", "1.00")]
    assert loaded_quarantine(spark, path).collect() == []
    assert [r["file_name"] for r in rejected_files(spark, path).collect()] == ["b"]
    assert costs(loaded_facts(spark, path, as_of=1)) == [("a", "1", "5.00"), ("b", "3", "7.00")]

    assert load_delivery(delivery(spark, {"a": [HEADER], "e": [HEADER, ""]}), path) is None
    assert costs(loaded_facts(spark, path)) == [("a", "1", "6.00"), ("b", "3", "7.00"), ("c", "4", "1.00")]


def test_deliveries_add_up_to_one_load_of_everything(spark, tmp_path):
    lines, path = lines_df(spark), str(tmp_path / "facts")
    names = sorted(FILES)
    for own in (names[::2], names[1::2], names[1::2]):
        load_delivery(lines.where(lines["file_name"].isin(own)), path)
    whole = csv_to_fact_table(lines, *(str(tmp_path / part) for part in ("all", "bad", "rejected")))
    assert rows(loaded_facts(spark, path)) == rows(whole.facts) != []
    assert rows(loaded_quarantine(spark, path)) == rows(whole.quarantine) != []
    assert rows(rejected_files(spark, path)) == rows(whole.rejected) != []


def test_a_load_reads_its_lines_once_for_headers_and_once_for_data(spark, tmp_path):
    lines, read = lines_df(spark), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    load_delivery(spark.createDataFrame(lines.rdd.map(counted), lines.schema), str(tmp_path / "facts"))
    assert read.value == 2 * lines.count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_repeated_lines_and_null_values_are_loaded_as_they_come(spark, tmp_path):
    # Made-up exports: one delivered twice within a load, and lines without a file name, number or text.
    own = [("a", 1, HEADER), ("a", 2, "1,5,1,"), ("a", 2, "2,x,1,")]
    odd = [(None, 1, HEADER), (None, 2, "3,5,1,"), ("a", None, "4,5,1,"), ("a", 3, None), ("b", 1, None), ("b", 2, "5,5,1,")]
    lines = spark.createDataFrame([*own, *own, *odd], "file_name string, line_no bigint, line string")
    path = str(tmp_path / "facts")
    load_delivery(lines, path)
    assert costs(loaded_facts(spark, path)) == [("a", "1", "5.00")] * 4
    assert [r["line"] for r in loaded_quarantine(spark, path).collect()] == ["2,x,1,"] * 4
    assert rejected_files(spark, path).collect() == []


def test_a_load_that_fails_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "facts")
    load_delivery(delivery(spark, {"a": [HEADER, "1,5,1,"]}), path)
    again = delivery(spark, {"a": [HEADER, "1,9,1,"], "b": [HEADER, "2,2,1,"]})
    with monkeypatch.context() as broken:
        # The log is written last, so this fails after all rows of the load are stored.
        broken.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(OSError("no space left")))
        with pytest.raises(OSError):
            load_delivery(again, path)
    assert costs(loaded_facts(spark, path)) == [("a", "1", "5.00")]
    assert load_delivery(again, path) == 2
    assert costs(loaded_facts(spark, path)) == [("a", "1", "9.00"), ("b", "2", "2.00")]
