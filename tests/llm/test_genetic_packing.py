import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlens.llm import jobs
from spendlens.llm.genetic_packing import Plan, crossed, evolved, fewest_possible, pack_tightly, random_plan, search_plan
from spendlens.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_str(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def placed_pieces(groups):
    found = Counter()
    for contents, times in groups:
        for length, n in contents:
            found[length] += n * times
    return found


def test_plans_keep_every_piece_and_never_overflow():
    rng = random.Random(1)
    for _ in range(200):
        counts = Counter(rng.randint(1, 30) for _ in range(rng.randint(1, 60)))
        if rng.random() < 0.3:
            counts = Counter({length: n * 10**9 for length, n in counts.items()})
        one, other = (random_plan(counts, 30, rng) for _ in range(2))
        for plan in (one, other, crossed(one, other, counts, rng)):
            assert placed_pieces(plan.groups()) == counts
            assert all(sum(length * n for length, n in contents) <= 30 for contents, _ in plan.groups())
            assert plan.cost()[0] == sum(times for _, times in plan.groups()) >= fewest_possible(counts, 30)


def test_search_beats_placing_the_longest_first(spark):
    rng = random.Random(5)
    # Triplets that fill a sequence exactly: hard for every greedy order.
    counts = Counter()
    for _ in range(40):
        a, b = rng.randint(380, 490), rng.randint(250, 255)
        counts.update([a, b, 1000 - a - b])
    greedy = Plan(1000)
    greedy.best_fit(sorted(counts.items(), reverse=True))
    plan = search_plan(spark, counts, 1000)
    assert placed_pieces((own.items(), times) for times, own in plan) == counts
    assert sum(times for times, _ in plan) < greedy.cost()[0]
    assert plan == search_plan(spark, counts, 1000)


def test_generations_never_lose_the_best_plan():
    rng = random.Random(6)
    counts = Counter(rng.randint(20, 100) for _ in range(120))
    plans = [random_plan(counts, 150, rng) for _ in range(6)]
    later = evolved(plans, counts, 10, rng)
    assert len(later) == 6 and later[0].cost() < min(map(Plan.cost, plans))


def check_packed(rows, texts, ids):
    """Every id of every text in exactly one place; returns the number of sequences."""
    pieces, sequences = {}, {}
    for doc_id, piece, start, length, crc, sequence, offset in rows:
        pieces.setdefault(doc_id, []).append((piece, start, length, crc))
        sequences.setdefault(sequence, []).append((offset, length))
    for doc_id, text in texts.items():
        own, end = ids(text), 0
        for nth, (piece, start, length, crc) in enumerate(sorted(pieces.pop(doc_id))):
            assert (piece, start) == (nth, end) and (length == 2048 or nth == 0)
            assert crc == zlib.crc32(np.array(own[start : start + length], "<u4").tobytes())
            end += length
        assert end == len(own)
    assert not pieces
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    return len(sequences)


def test_odd_documents(documents, ids):
    texts = [None, "", "a<|endoftext|>b", "long " * 9000, "x" * 50, *("word " * n for n in (2046, 2047, 2048, 4095, 4096))]
    rows = list(map(tuple, pack_tightly(documents(list(enumerate(texts)))).collect()))
    check_packed(rows, dict(enumerate(texts)), ids)
    twice = pack_tightly(documents([(1, "some words")] * 2 + [(None, "no id")])).collect()
    assert sorted((r["doc_id"] or 0, r["sequence_id"]) for r in twice) == [(0, 0), (1, 0), (1, 0)]
    assert pack_tightly(documents([])).collect() == []


def test_job_over_a_stored_table(spark, small_dir, ids):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = jobs.tightly_packed_sequences(spark, small_dir)
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    sequences = check_packed(map(tuple, found.collect()), texts, ids)
    assert sequences <= -(-sum(len(ids(text)) for text in texts.values()) // 2048) + 1
