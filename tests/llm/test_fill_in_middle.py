import hashlib
import random

import pytest
from pyspark.sql import functions as F

from spendlens.llm import jobs
from spendlens.llm.fill_in_middle import CHARACTER, fill_in_middle, restored_text


def by_hand(doc_id, text):
    """(n, form, prefix, middle, output) of one document, with slices of Python strings."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def odd_texts():
    rng = random.Random(1)
    signs = "ab \n\r\t$1\\<P>SM🙂é 日"
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(300)]
    return [*texts, None, "", "a", "x<S>y", "🙂a" * 40_000, "word\n" * 200_000, "b" * 1000, "c" * 2000]


def test_texts_are_cut_where_the_draws_say(documents):
    rows = [*enumerate(odd_texts()), (None, "no id"), (7, "twice"), (7, "twice")]
    found = fill_in_middle(documents(rows))
    back = found.select("*", restored_text(F.col("output"), F.col("form")).alias("back")).collect()
    want = [(doc_id, *by_hand(doc_id, text), text or "") for doc_id, text in rows]
    assert sorted(map(tuple, back), key=str) == sorted(want, key=str)
    assert {r["form"] for r in back} == {"plain", "psm", "spm"}


def test_units_of_several_characters_stay_whole(documents):
    texts = ["one two  three ", " four", "five six seven eight"] * 20
    found = fill_in_middle(documents(list(enumerate(texts))), unit=r"\s*\S+", marks=("[$1", "(\\2", "{"), plain_percent=0)
    back = restored_text(F.col("output"), F.col("form"), ("[$1", "(\\2", "{")).alias("back")
    for r in found.select("*", back).collect():
        text = texts[r["doc_id"]]
        assert r["n"] == len(text.split()) and r["back"] == text
        middle = r["output"].split("{")[1]
        assert middle.split() == text.split()[r["prefix_units"] : r["prefix_units"] + r["middle_units"]]


def test_patterns_do_not_join_classes_to_take_any_character(documents):
    found = fill_in_middle(documents([(1, "text")]))
    back = found.select("*", restored_text(F.col("output"), F.col("form")))
    plan = back._jdf.queryExecution().optimizedPlan().toString()
    assert CHARACTER in plan and r"[\s\S]" not in plan
    # Marks are plain text, so no pattern is needed to find them.
    assert "Contains(" in plan and "RLIKE" not in plan


def test_marks_that_cannot_be_told_apart_are_refused(documents):
    for marks in [("a", "a", "b"), ("", "a", "b"), ("aba", "x", "y"), ("xy", "yz", "q")]:
        with pytest.raises(ValueError):
            fill_in_middle(documents([]), marks=marks)


def test_empty_table(documents):
    assert fill_in_middle(documents([])).collect() == []


def test_job_over_a_stored_table(spark, small_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for doc_id, text in docs:
        n, form, prefix, middle, output = by_hand(doc_id, text)
        want.append((doc_id, n, form, prefix, middle, digest(output), digest(text or "")))
    got = jobs.documents_with_middle_last(spark, small_dir)
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(want)
