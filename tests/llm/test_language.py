import random
import zlib

from pyspark.sql import functions as F

from spendlens.llm import jobs
from spendlens.llm.language import fit_languages, identify_languages

WORDS = {"en": "the and of house water street".split(), "de": "der und von haus wasser straße".split()}


def found(docs, model):
    return {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, model).select("document.doc_id", "lang_pred", "score").collect()}


def test_known_and_unknown_words_on_held_out_texts(documents):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=20)), lang) for i, lang in enumerate(["en", "de"] * 40)]
    model = fit_languages(documents([*rows, (98, None, "en"), (99, "no label", None)]))
    asked = [(1, "THE Water"), (2, "Haus, Wasser!"), (3, "streets"), (4, "straßen"), (5, "waters " * 30_000)]
    docs = documents(asked).withColumn("score", F.lit(0)).withColumn("lang", F.lit("xx"))
    assert {i: lang for i, (lang, _) in found(docs, model).items()} == {1: "en", 2: "de", 3: "en", 4: "de", 5: "en"}


def test_texts_without_letters_and_empty_tables(documents):
    model = fit_languages(documents([(1, "some words", "en")]))
    odd = documents([(1, None), (2, ""), (3, "123 _ !?"), (4, "½ ² Ⅷ"), (5, "日本"), (6, "m²")])
    got = found(odd, model)
    assert [got[i] for i in (1, 2, 3, 4)] == [("und", 0.0)] * 4
    assert got[5] == got[6] == ("en", 1.0)
    assert found(documents([]), model) == {}
    assert found(documents([(1, "words")]), fit_languages(documents([]))) == {1: ("und", 0.0)}


def test_a_rare_language_is_learned_beside_one_with_very_many_words(documents):
    rng = random.Random(2)
    # Made-up words stand for a frequent language with a huge vocabulary.
    vocabulary = ["".join(rng.choices("abcdeghlmnoprstuw", k=rng.randint(3, 9))) for _ in range(60_000)]
    finnish = "ja on kissa istuu ikkunalla vanha talo järven rannalla".split()
    rows = [(i, " ".join(rng.choices(vocabulary, k=40)), "en") for i in range(3000)]
    rows += [(i, " ".join(rng.choices(finnish, k=12)), "fi") for i in range(3000, 3020)]
    docs = documents([*rows, (4000, "  ", "xx")])
    model = fit_languages(docs)
    assert model.languages == ["en", "fi"]
    out = identify_languages(docs, model).where("recognised and lang_pred = document.lang").groupBy("lang_pred").count()
    assert dict(map(tuple, out.collect())) == {"en": 3000, "fi": 20}


def test_equally_likely_languages_are_told_apart_by_name(documents):
    rows = [(1, "same words here", "b"), (2, "same words here", "a")]
    assert found(documents([(1, "same words")]), fit_languages(documents(rows)))[1] == ("a", 0.5)


def test_held_out_accuracy_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    out = identify_languages(docs.where(held), fit_languages(docs.where(~held)))
    right, all_ = out.agg(F.sum((F.col("document.lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.9 * all_


def test_job_learns_from_the_documents_it_does_not_hold_out(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    langs = {r["doc_id"]: r["lang"] for r in docs.collect()}
    out = jobs.document_languages(spark, small_dir)
    assert out.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = out.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(langs)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["held_out"]]
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in held) >= 0.9 * len(held) > 0
