import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlens.llm import jobs
from spendlens.llm.mixing import count_words, mix_sources, source_targets


def filled(sizes, weights, share, most):
    """Targets by handing out what is left, again and again, to sources that can still take some."""
    want = dict.fromkeys(sizes, 0.0)
    left, free = share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and free:
        total = sum(weights[s] for s in free)
        given = {s: min(most * sizes[s] - want[s], left * weights[s] / total) for s in free}
        for s, x in given.items():
            want[s] += x
        left -= sum(given.values())
        free = {s for s in free if want[s] < most * sizes[s] - 1e-9}
    return want


def test_targets_match_repeated_sharing(spark):
    sizes = {"a": 10, "b": 500, "c": 40, "d": 0, "e": 90, None: 300}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1], strict=True))
    assert got == pytest.approx(filled(sizes, weights, 1.5, 2))


def mixed(docs):
    out = mix_sources(docs, count_words(F.col("text")))
    return out.select("document.doc_id", "source_size", "target", "size", "copies").collect()


def test_copies_follow_targets_whatever_the_order(spark, documents):
    words = [(i, "w " * (i % 37), None, f"s{i % 3}" if i % 7 else None) for i in range(600)]
    docs = documents(words).withColumn("size", F.lit("clash")).withColumn("copies", F.lit(1))
    got = mixed(docs)
    assert len(got) == 600 and all(0 <= r["copies"] <= 2 for r in got)
    by_target = {}
    for r in got:
        taken = by_target.setdefault(r["target"], [0])
        taken[0] += r["copies"] * r["size"]
    assert all(abs(taken - target) <= 2 * 37 for target, (taken,) in by_target.items())
    again = mixed(docs.repartition(7, "text"))
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_odd_rows(documents):
    assert mixed(documents([])) == []
    got = mixed(documents([(1, None), (1, None), (2, ""), (None, " \t\n")]))
    assert [(r["size"], r["copies"]) for r in got] == [(0, 0)] * 4
    repeated = mixed(documents([(5, "a b c", None, "s")] * 4))
    assert [r["size"] for r in repeated] == [2] * 4 and sum(r["copies"] for r in repeated) == 6


def test_one_offset_per_source_explains_all_copies(documents):
    """Lined up by size, documents are taken as often as a running sum of expected copies crosses whole numbers."""
    got = mixed(documents([(i, "w " * (i * 7 % 23), None, "ab"[i % 5 == 0]) for i in range(2000)]))
    for target in {r["target"] for r in got}:
        own = [r for r in got if r["target"] == target]
        rate = target / own[0]["source_size"]
        sizes = sorted({r["size"] for r in own})
        copies = [sum(r["copies"] for r in own if r["size"] == size) for size in sizes]
        ends = [sum(r["size"] <= size for r in own) for size in sizes]

        def crossed(offset, rate=rate, ends=ends):
            sums = [int(offset), *(int(end * rate + offset) for end in ends)]
            return [b - a for a, b in zip(sums, sums[1:])]

        assert any(crossed(i / 5000) == copies for i in range(5000))


def test_job_comes_near_every_target(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    out = jobs.source_mix(spark, folder)
    assert out.columns == ["doc_id", "size", "source_size", "target", "taken"]
    words, taken, targets, rows = re.compile(r"[^\x20\x09-\x0D]+"), Counter(), {}, out.collect()
    assert len(rows) == len(docs)
    for r in rows:
        doc = docs[r["doc_id"]]
        assert r["size"] == len(words.findall(doc["text"] or "")) and 0 <= r["taken"] <= 2 * r["size"]
        taken[doc["source"]] += r["taken"]
        targets[doc["source"]] = r["target"]
    assert {source: taken[source] for source in targets} == pytest.approx(targets, rel=0.05)
    assert sorted(map(tuple, jobs.source_mix(spark, folder).collect())) == sorted(map(tuple, rows))
