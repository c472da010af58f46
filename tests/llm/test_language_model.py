import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlens.llm.language_model import score_documents


def words(text):
    return [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ") if w] + [None]


def test_counts_and_base_score_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr("spendlens.llm.language_model.CHUNK_BYTES", 2000)
    monkeypatch.setattr("spendlens.llm.language_model.SHARD_KEYS", 500)
    rng = random.Random(1)
    vocabulary = ["Über", "the", "THE", *(f"w{i}" for i in range(40))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 80))) for _ in range(200)] + [None, "", " \n", "new " * 3000]
    rows = [*enumerate(texts), (3, texts[3])]
    docs = documents(rows).withColumn("score", F.lit("clash")).withColumn("chunk", F.lit(1))
    got = sorted(map(tuple, score_documents(docs, F.col("doc_id") % 7 != 2).collect()))
    counts = Counter(w for i, t in rows if i % 7 != 2 for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for i, text in rows:
        own = words(text)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        want.append((i, len(own), sum(counts[w] > 0 for w in own), base))
    assert [g[:3] for g in got] == [w[:3] for w in sorted(want)]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in sorted(want)])
    assert {g[5] for g in got} == {total} and all(-math.inf < g[4] <= 0 for g in got)


def test_word_order_helps_on_held_out_texts(documents):
    rng = random.Random(2)
    follows = {i: rng.sample(range(300), 4) for i in range(300)}
    texts = []
    for _ in range(400):
        chain = [rng.randrange(300)]
        for _ in range(60):
            chain.append(rng.choice(follows[chain[-1]]))
        texts.append(" ".join(f"w{i}" for i in chain))
    scored = score_documents(documents(list(enumerate(texts))), F.col("doc_id") % 7 != 2).where("doc_id % 7 = 2")
    base, model = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert model > 0.5 * base


def test_probabilities_add_up_to_one(documents):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(12)]
    texts = [" ".join(rng.choices(vocabulary, k=10)) for _ in range(60)]
    asked = [(1000, "w1"), *((1001 + i, f"w1 {w}") for i, w in enumerate([*vocabulary, "unseen"]))]
    scored = score_documents(documents([*enumerate(texts), *asked]), F.col("doc_id") < 1000)
    got = {r["doc_id"]: r["score"] for r in scored.where("doc_id >= 1000").collect()}
    assert all(score < 0 for score in got.values())
    assert sum(10**score for score in got.values()) < 1


def test_empty_table_and_no_training(documents):
    assert score_documents(documents([]), F.lit(True)).collect() == []
    row = score_documents(documents([(1, "a b")]), F.lit(False)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0.0)
