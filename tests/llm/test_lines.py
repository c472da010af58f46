import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm.line_filter import CuckooFilter
from spendlens.llm.lines import add_documents, drop_common_lines, new_state, remove_documents

SPACE = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def by_hand(rows, corpus, least):
    counts = Counter(k for _, text in corpus for k in {key(x) for x in (text or "").split("\n")} if k)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or counts[key(x)] < least]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def dropped(docs, state):
    out = drop_common_lines(docs, state).select("document.doc_id", "kept", "n_lines", "n_dropped")
    return sorted(map(tuple, out.collect()), key=str)


def made_up(n, seed):
    rng = random.Random(seed)
    lines = ["Share", " share\t", "Été", "été", "", "  ", "a\rb", "x" * 5000, "Menu ", *map(str, range(30))]
    return [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 9)))) for i in range(n)]


def test_matches_brute_force_with_odd_rows(documents):
    rows = [*made_up(80, 1), (3, "Share\nown"), (None, "share"), (99, None), (99, None)]
    docs = documents(rows).withColumn("hits", F.lit(1)).withColumn("kept", F.lit("clash"))
    assert dropped(docs, new_state(docs, 10)) == by_hand(rows, rows, 10)
    empty = documents([])
    assert dropped(empty, new_state(empty)) == []


def test_adding_and_removing_documents_is_reversible(documents):
    first, second = made_up(60, 2), made_up(70, 3)
    a, b = documents(first), documents(second)
    state = new_state(a, 8)
    grown = add_documents(state, b)
    assert dropped(a, grown) == by_hand(first, first + second, 8)
    back = remove_documents(grown, b)
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, state.counts.collect()))
    assert dropped(a, back) == by_hand(first, first, 8)


def test_joins_all_lines_when_filters_are_too_large_to_send(documents, monkeypatch):
    rows = made_up(60, 4)
    docs = documents(rows)
    monkeypatch.setattr("spendlens.llm.lines.MAX_FILTER_BYTES", -1)
    assert dropped(docs, new_state(docs, 8)) == by_hand(rows, rows, 8)


def test_filter_keeps_members_and_forgets_deleted_ones():
    hashes = np.random.default_rng(5).integers(-(2**63), 2**63, 20_000)
    members, others = hashes[:10_000], hashes[10_000:]
    made = CuckooFilter.sized_for(len(members))
    assert made.insert(members)
    made = CuckooFilter.from_bytes(made.to_bytes())
    assert made.contains(members).all() and made.contains(others).mean() < 0.001
    made.delete(members[:5000])
    assert made.contains(members[5000:]).all() and made.contains(members[:5000]).mean() < 0.001
    assert not CuckooFilter(np.zeros((4, 4), np.uint16)).insert(members)
