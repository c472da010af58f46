import random
from collections import Counter

import numpy as np
import pytest

from spendlens.llm import suffix_order
from spendlens.llm.repeats import remove_repeats, rolling_hashes
from spendlens.llm.suffix_order import string_ranks, suffix_ranks


def by_hand(texts, length):
    """n_bytes, n_removed, n_spans, kept per text, from all strings of ``length`` bytes."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


def made_up_texts():
    rng = random.Random(1)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefé", k=rng.randint(1, 9))) for _ in range(n))

    shared = [prose(60), prose(33), prose(200)]
    texts = [prose(rng.randint(1, 200)) for _ in range(25)]
    for _ in range(45):
        part = rng.choice(shared)
        a = rng.randrange(len(part))
        texts.append(prose(rng.randint(0, 40)) + part[a : a + rng.randint(150, 500)] + prose(rng.randint(0, 40)))
    copy = list(prose(300))
    for _ in range(6):
        copy[rng.randrange(len(copy))] = "#"
        texts.append("".join(copy))
    odd = [None, "", "x", "y" * 199, "z" * 200, "q" * 201, "ab" * 700, texts[0], texts[0], "w" * 5000]
    return texts + odd


@pytest.mark.parametrize("one_task", [10**6, 50])
def test_matches_brute_force(documents, monkeypatch, one_task):
    monkeypatch.setattr("spendlens.llm.suffix_order.ONE_TASK", one_task)
    monkeypatch.setattr("spendlens.llm.suffix_order.BLOCK", 64)
    texts = made_up_texts()
    docs = documents(list(enumerate(texts))).selectExpr("*", "1 as row", "2 as stretch")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(docs).collect()}
    want = by_hand(texts, 200)
    assert {i: w[:3] for i, w in enumerate(want)} == {i: g[:3] for i, g in got.items()}
    assert [got[i] for i in range(len(texts))] == want


def test_suffixes_in_order(spark, monkeypatch):
    monkeypatch.setattr("spendlens.llm.suffix_order.ONE_TASK", 9)
    monkeypatch.setattr("spendlens.llm.suffix_order.BLOCK", 8)
    rng = random.Random(2)
    for string in ([rng.randint(0, 2) for _ in range(100)], [5] * 40, [1, 2, 3] * 9 + [1]):
        df = spark.createDataFrame(list(enumerate(string)), "pos long, symbol long")
        ranks = dict(map(tuple, suffix_ranks(df).collect()))
        assert sorted(ranks, key=ranks.get) == sorted(range(len(string)), key=lambda i: string[i:])


@pytest.mark.parametrize("one_task", [10**6, 20])
def test_suffixes_of_many_strings_in_order(spark, monkeypatch, one_task):
    lengths = []

    def watched(strings):
        lengths.append(sum(len(row["symbols"]) for row in strings.collect()))
        return string_ranks(strings)

    monkeypatch.setattr(suffix_order, "ONE_TASK", one_task)
    monkeypatch.setattr(suffix_order, "TOGETHER", 50)
    monkeypatch.setattr(suffix_order, "string_ranks", watched)
    rng = random.Random(5)
    strings = [[rng.randrange(2**62) for _ in range(rng.randint(1, 40))] for _ in range(12)]
    strings += [strings[0], strings[1][3:], strings[2] + strings[3], [7], [7] * 30, [7] * 29 + [8], [7] * 28 + [6], [1, 2] * 20]
    rows = [(3 * i, string) for i, string in enumerate(strings)]
    found = watched(spark.createDataFrame(rows, "owner long, symbols array<long>")).collect()
    suffixes = {rank: strings[row["owner"] // 3][i:] for row in found for i, rank in enumerate(row["ranks"])}
    assert sorted(suffixes) == list(range(sum(map(len, strings))))
    in_order = [suffixes[rank] for rank in sorted(suffixes)]
    assert in_order == sorted(in_order)
    # Each level sorts at most half of what the one before did, so all together cost little more than the first.
    assert all(2 * later <= earlier for earlier, later in zip(lengths[:-1], lengths[1:], strict=True))
    assert (len(lengths) > 2) == (one_task == 20)


def test_rolling_hashes_depend_on_the_window_alone():
    data = bytes(np.random.default_rng(3).integers(0, 4, 5000, dtype=np.uint8))
    for length in (64, 200, 137):
        hashes = rolling_hashes(data, length)
        assert len(hashes) == len(data) - length + 1
        assert all(rolling_hashes(data[i : i + length], length)[0] == hashes[i] for i in (0, 7, 4000))


def test_repeated_rows_are_copies(documents):
    text = "".join(random.Random(4).choices("abcdefgh ", k=700))
    docs = documents([(1, text), (1, text), (None, text[:150]), (2, text[:199])])
    got = sorted((r["n_bytes"], r["n_removed"]) for r in remove_repeats(docs).collect())
    assert got == [(150, 0), (199, 0), (700, 700), (700, 700)]


def test_empty_table(documents):
    assert remove_repeats(documents([])).collect() == []
