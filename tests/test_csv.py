import csv
import datetime as dt
import random
import re
import time
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from spendlens.sources import (
    data_line_counts,
    guard_inputs,
    header_check,
    malformed_csv_lines,
    read_csv_lines,
    scan_csv_lines,
)
from spendlens.schema import FACT_COLUMNS
from spendlens.sources import csv_lines
from spendlens.sources.inputs import list_files

HEADER = "campaign_id,campaign_name,channel,impressions,clicks,conversions,cost_eur,date"

# Made-up export files exercising every parsing rule.
FILES = {
    "plain.csv": [
        HEADER,
        '007,"Ash, Birch and Cole",Search,100,10,2,12.50,2024-01-05',
        "7,Dale-Elm Inc.,Display,100,10,5.0, 12.345 ,2024-01-06",
        '8,"Say ""hi""",Social,1,1,1,-0.005,2024-02-30',
        "9,,Video,,,,,",
        "10,Short,Search,5",
        "11,Long,Search,5,5,5,5,2024-01-01,extra",
        "",
        "12,Bad,Search,n/a,5,5,oops,2024-01-01",
        "13,Frac,Search,5,5,5.5,1.00,2024-13-01",
        HEADER,
        "14,Neg,Search,5,5,-3,-10.00,2024-03-03",
    ],
    "bom.csv": ["\ufeff" + HEADER, "20,Bom,Search,10,5,1,3.00,2024-04-04"],
    "crlf.csv": [HEADER + "\r", "30,Crlf,Video,10,5,1,4.00,2024-05-05\r", "\r", "31,Two,Video,1,1,1,1.00,2024-05-06\r"],
    "reordered.csv": [
        "date,currency,cost_eur,conversions,campaign_id",
        "2024-06-06,EUR,5.00,2,40",
        "2024-06-07,EUR, 6 ,1,41",
    ],
    "misspelt.csv": [
        "campaign_id,campaign_name,channel,impressions,clicks,conversions,Cost_EUR,date",
        "50,Miss,Search,1,1,1,9.99,2024-07-07",
    ],
    "header_only.csv": [HEADER],
}


def lines_df(spark, files=FILES):
    data = [(name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, line string")


def _whole(text):
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+(\.0*)?", t):
        v = int(t.split(".")[0])
        return v if -(2**63) <= v < 2**63 else None
    return None


def _cents(text):
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    try:
        return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def _date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def brute_force(files):
    """Expected parse of every data line, straight from Python's csv module."""
    rows, problems = [], []
    for name, ls in files.items():
        cleaned = [re.sub("\r+$", "", line) for line in ls]
        cleaned[0] = cleaned[0].removeprefix("\ufeff")
        header = next(csv.reader([cleaned[0]]))
        for no, text in enumerate(cleaned[1:], start=2):
            if text == "":
                continue
            fields = next(csv.reader([text]))
            raw = {c: (fields[header.index(c)] if c in header and header.index(c) < len(fields) else None) for c in FACT_COLUMNS}
            typed = {}
            for c, v in raw.items():
                if v is None:
                    typed[c] = None
                elif c in ("campaign_id", "campaign_name", "channel"):
                    typed[c] = v or None
                elif c in ("impressions", "clicks", "conversions"):
                    typed[c] = _whole(v)
                elif c == "cost_eur":
                    typed[c] = _cents(v)
                else:
                    typed[c] = _date(v)
            rows.append((name, no, *[typed[c] for c in FACT_COLUMNS]))
            if len(fields) != len(header):
                problems.append((name, no, "fields"))
            elif any(raw[c] is not None and raw[c].strip(" ") != "" and typed[c] is None
                     for c in ("impressions", "clicks", "conversions", "cost_eur")):
                problems.append((name, no, "number"))
            elif raw["date"] not in (None, "") and typed["date"] is None:
                problems.append((name, no, "date"))
    return sorted(rows, key=lambda r: (r[0], r[1])), sorted(problems)


def test_scan_matches_python_csv(spark):
    got = sorted((tuple(r) for r in scan_csv_lines(lines_df(spark)).collect()), key=lambda r: (r[0], r[1]))
    want, _ = brute_force(FILES)
    assert got == want


def test_scan_examples(spark):
    got = {(r["file_name"], r["line_no"]): r for r in scan_csv_lines(lines_df(spark)).collect()}
    first = got[("plain.csv", 2)]
    assert (first["campaign_id"], first["campaign_name"]) == ("007", "Ash, Birch and Cole")
    second = got[("plain.csv", 3)]
    assert (second["conversions"], second["cost_eur"]) == (5, Decimal("12.35"))
    assert got[("plain.csv", 4)]["campaign_name"] == 'Say "hi"'
    assert got[("plain.csv", 4)]["cost_eur"] == Decimal("-0.01")
    assert got[("reordered.csv", 2)]["campaign_id"] == "40"
    assert got[("misspelt.csv", 2)]["cost_eur"] is None
    assert ("plain.csv", 8) not in got  # blank line
    assert ("crlf.csv", 3) not in got  # a lone carriage return is blank


def test_malformed_lines_match_brute_force(spark):
    got = sorted(tuple(r[:3]) for r in malformed_csv_lines(lines_df(spark)).collect())
    _, want = brute_force(FILES)
    assert got == want
    assert ("plain.csv", 11, "number") in got  # a repeated header line is data


def test_header_check(spark):
    got = {(r[0], r[1]): r[2] for r in header_check(lines_df(spark)).collect()}
    assert got[("misspelt.csv", "cost_eur")] is False
    assert got[("bom.csv", "campaign_id")] is True
    assert got[("crlf.csv", "conversions")] is True
    assert sum(1 for v in got.values() if not v) == 1


def test_data_line_counts(spark):
    got = {r[0]: (r[1], r[2]) for r in data_line_counts(lines_df(spark)).collect()}
    assert got["header_only.csv"] == (False, 0)
    assert got["crlf.csv"] == (True, 2)
    assert got["plain.csv"] == (True, 10)


def test_read_csv_lines_numbers_split_files(spark, tmp_path):
    body = [HEADER] + [f"{i},name {i},Search,{i},{i},{i},{i}.00,2024-01-01" for i in range(3000)]
    (tmp_path / "big.csv").write_text("\n".join(body) + "\n", encoding="utf-8")
    (tmp_path / "small.csv").write_text("a,b\r\n1,2\r\n\r\n3,4", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_csv_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r["line_no"], r["line"]) for r in got if r["file_name"].endswith("big.csv"))
    assert big == list(enumerate(body, start=1))
    small = sorted((r["line_no"], r["line"]) for r in got if r["file_name"].endswith("small.csv"))
    assert small == [(1, "a,b"), (2, "1,2"), (3, ""), (4, "3,4")]


def test_guard_inputs(spark, tmp_path):
    (tmp_path / "data.csv").write_text(HEADER + "\n1,a,Search,1,1,1,1.00,2024-01-01\n", encoding="utf-8")
    (tmp_path / "empty.csv").write_text(HEADER + "\n", encoding="utf-8")
    (tmp_path / "more data").mkdir()
    (tmp_path / "more data" / "day 1").mkdir()
    (tmp_path / "more data" / "day 1" / "two+rows.csv").write_text(HEADER + "\n1\n2\n", encoding="utf-8")
    (tmp_path / "zero.csv").write_bytes(b"")
    inputs = {
        "data": str(tmp_path / "data.csv"),
        "empty": str(tmp_path / "empty.csv"),
        "zero": str(tmp_path / "zero.csv"),
        "folder": str(tmp_path / "more data"),
        "missing_input": str(tmp_path / "nope.csv"),
    }
    got = {r[0].rsplit("/", 1)[-1]: (r[1], r[2]) for r in guard_inputs(spark, inputs).collect()}
    assert got == {
        "data.csv": (True, 1),
        "empty.csv": (False, 0),
        "zero.csv": (False, 0),
        "two+rows.csv": (True, 2),
        "missing_input": (False, None),
    }
    with pytest.raises(FileNotFoundError):
        guard_inputs(spark, inputs, missing_ok=False)


def test_salted_header_join_gives_the_same_rows(spark, monkeypatch):
    broadcast = sorted(tuple(r) for r in scan_csv_lines(lines_df(spark)).collect())
    monkeypatch.setattr(csv_lines, "BROADCAST_LIMIT_BYTES", -1)
    salted = scan_csv_lines(lines_df(spark))
    assert "BroadcastHashJoin" not in salted._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in salted.collect()) == broadcast


def test_line_numbers_without_broadcasting_block_offsets(spark, tmp_path, monkeypatch):
    body = [HEADER] + [f"{i},n,Search,1,1,1,1.00,2024-01-01" for i in range(2000)]
    (tmp_path / "a.csv").write_text("\n".join(body) + "\n", encoding="utf-8")
    monkeypatch.setattr(csv_lines, "BROADCAST_LIMIT_BYTES", 0)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = sorted((r["line_no"], r["line"]) for r in read_csv_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(body, start=1))


def test_short_header_and_no_final_newline(spark, tmp_path):
    text = "conversions,campaign_id,cost_eur\n7,spring sale,12.345\n,007,\n3,last"
    (tmp_path / "export.csv").write_text(text, encoding="utf-8")
    facts = scan_csv_lines(read_csv_lines(spark, str(tmp_path))).orderBy("line_no")
    got = [tuple(r) for r in facts.select("line_no", "campaign_id", "cost_eur", "conversions", "channel").collect()]
    assert got == [(2, "spring sale", Decimal("12.35"), 7, None), (3, "007", None, None, None), (4, "last", None, 3, None)]


def test_listing_skips_hidden_files_like_spark(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "part-0.csv").write_text("a\n", encoding="utf-8")
    (tmp_path / "out" / "_SUCCESS").write_bytes(b"")
    (tmp_path / "out" / ".part-0.csv.crc").write_bytes(b"")
    (tmp_path / "out" / "_temporary").mkdir()
    (tmp_path / "out" / "_temporary" / "part-1.csv").write_text("b\n", encoding="utf-8")
    listed = [p.rsplit("/", 1)[-1] for p in list_files(spark, [str(tmp_path / "out")])]
    assert listed == ["part-0.csv"]
    read = [r["file_name"].rsplit("/", 1)[-1] for r in read_csv_lines(spark, str(tmp_path / "out")).collect()]
    assert read == ["part-0.csv"]


def test_fields_split_like_the_csv_module(spark):
    import csv

    from spendlens.functions.csv_fields import split_fields

    # Made-up lines with stray, doubled and unclosed quotes.
    lines = ['1,15" Laptop sale,Search', '"a,b",c', '"say ""hi"", you",', 'a,"open, to the end', '"",x', ',', '"a"', "é,\"ü,ß\""]
    lines.append('x,"' + '""' * 20_000 + '",y')
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r[0] for r in df.select(split_fields(df["line"])).collect()]
    assert got == [next(csv.reader([line])) for line in lines]


def test_quoted_fields_equal_a_character_by_character_reader(spark):
    from spendlens.functions.csv_fields import split_fields

    def by_hand(line):
        fields, start = [], 0
        while start <= len(line):
            end, quotes = start, 0
            while end < len(line) and not (line[end] == "," and (quotes % 2 == 0 or line[start] != '"')):
                quotes += line[end] == '"'
                end += 1
            field = line[start:end]
            if field.startswith('"'):
                field = field[1 : -1 if len(field) > 1 and field.endswith('"') else None].replace('""', '"')
            fields.append(field)
            start = end + 1
        return fields

    rng = random.Random(8)
    # Made-up lines, most of them badly quoted.
    lines = ["".join(rng.choices('",a é', k=rng.randint(0, 25))) for _ in range(3000)]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r[0] for r in df.select(split_fields(df["line"])).collect()]
    assert got == [by_hand(line) for line in lines]


def test_a_quote_among_very_many_fields_costs_no_time(spark):
    from spendlens.functions.csv_fields import split_fields

    # Made-up damaged lines: one quoted field among plain ones, and an open quote before many commas.
    lines = ['"a,b"' + ",x" * 80_000, "x," * 80_000 + '"open' + ",x" * 80_000, '"",' * 80_000]
    df = spark.createDataFrame([(line,) for line in lines], "line string").select(split_fields(F.col("line")).alias("f"))
    sizes = df.select(F.size("f"), F.element_at("f", -1))
    sizes.collect()
    started = time.monotonic()
    got = [tuple(r) for r in sizes.collect()]
    assert time.monotonic() - started < 5
    assert got == [(80_001, "x"), (80_001, "open" + ",x" * 80_000), (80_001, "")]
