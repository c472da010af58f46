import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

WORDS = {"en": "the and of house water street".split(), "de": "der und von haus wasser straße".split()}


def labelled():
    rng = random.Random(1)
    return [(i, " ".join(rng.choices(WORDS[lang], k=20)), lang) for i, lang in enumerate(["en", "de"] * 40)]


def ids(docs):
    return sorted(r["doc_id"] for r in docs.collect())


def test_texts_in_unknown_languages_are_dropped_and_short_clean_ones_stay(spark, documents):
    rng = random.Random(2)
    # Made up for this test: sentences and random letters that stand for documents in other languages.
    foreign = ["wczoraj wieczorem poszliśmy z przyjaciółmi do kina", "eilen illalla menimme ystävien kanssa elokuviin"]
    foreign += [" ".join("".join(rng.choices("adehnorstuw", k=6)) for _ in range(100)) for _ in range(5)]
    clean = ["Water.", "Streets", "von Haus", "the old house of Smith", "der " * 500]
    rows = [*labelled(), *((100 + i, text) for i, text in enumerate(clean)), *((200 + i, text) for i, text in enumerate(foreign))]
    docs = documents([*rows, (300, None), (301, "12 !")])
    assert ids(corpus_pipeline.known_language(spark, docs, "")) == [*range(80), *range(100, 105)]


def test_without_labels_only_texts_without_letters_are_dropped(spark, documents):
    docs = documents([(1, "some words"), (2, "Wörter"), (3, "12 !"), (4, ""), (5, None)])
    assert ids(corpus_pipeline.known_language(spark, docs, "")) == [1, 2]


def test_one_document_of_each_group_stays_whatever_the_ids(spark, documents):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(50)) for name in "abcde")
    rows = [(5, a), (3, a), (None, a), (7, b), (7, c), (7, c), (None, d), (None, d.upper()), (None, e), (8, None), (9, "")]
    kept = corpus_pipeline.without_near_copies(spark, documents(rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source"]
    got = [(r["doc_id"], r["text"] and r["text"].lower()) for r in kept.collect()]
    assert sorted(got, key=str) == sorted([(3, a), (7, b), (7, c), (None, d), (None, e), (8, None)], key=str)


def texts(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def test_common_lines_go_and_documents_stay(spark, documents):
    rows = [(i, f"Own {i}\n  Read MORE \nend {i}") for i in range(9)] + [(9, "read more"), (10, None), (11, "Own 1"), (11, "Own 1")]
    docs = documents(rows).withColumn("n_chars", F.length("text")).withColumn("n_lines", F.lit("clash"))
    kept = corpus_pipeline.without_common_lines(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(i, f"Own {i}\nend {i}") for i in range(9)] + [(9, ""), (10, None), (11, "Own 1"), (11, "Own 1")]
    assert texts(kept) == sorted(want, key=str)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in kept.collect())
    assert corpus_pipeline.without_common_lines(spark, docs.limit(0), "").collect() == []


def test_sources_are_repeated_and_thinned(spark, documents):
    rows = [(i, "one two three", None, source) for i, source in enumerate(["a"] * 40 + ["b"] * 400 + [None] * 100)] + [(999, None)]
    docs = documents(rows)
    taken = corpus_pipeline.mixed_sources(spark, docs, "")
    assert taken.columns == docs.columns
    copies = Counter(r["source"] for r in taken.where("text is not null").collect())
    # Weights 5, 2 and 1 share 150% of 540 documents; "a" and NULL can at most be doubled.
    assert copies["a"] == 80 and abs(copies["b"] - (810 - 80 - copies[None])) <= 2 and copies[None] <= 200
    assert corpus_pipeline.mixed_sources(spark, docs.limit(0), "").collect() == []


def test_all_stages_over_a_stored_table(spark, documents, small_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    docs = {r["doc_id"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert {r["doc_id"] for r in pieces} <= docs and len({r["doc_id"] for r in pieces}) > 0.5 * len(docs)
    places = {}
    for r in pieces:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in places.values():
        ends = [0, *(offset + length for offset, length in sorted(own))]
        assert ends[:-1] == [offset for offset, _ in sorted(own)] and ends[-1] <= 2048
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
