import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from spendlens.llm import jobs
from spendlens.llm.manifest import FIELDS, folded, leaf_digest, manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_by_hand(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_by_hand(leaves):
    """(root, [siblings' digests on the way up, per leaf]) by hashing level after level."""
    level = [(digest, [i]) for i, digest in enumerate(leaves)]
    siblings = [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i : i + 8] for i in range(0, len(level), 8)]
        for run in runs:
            for own, (_, below) in enumerate(run):
                for leaf in below:
                    siblings[leaf] += [digest for place, (digest, _) in enumerate(run) if place != own]
        level = [(sha("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]) for run in runs]
    return level[0][0], siblings


def manifest_by_hand(rows):
    """{row: (leaf, subroot, root, proof)} for rows of FIELDS."""
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_by_hand(r)))
        trees.append((own, *tree_by_hand([leaf_by_hand(r) for r in own])))
    root, above = tree_by_hand([subroot for _, subroot, _ in trees])
    found = []
    for (own, subroot, below), rest in zip(trees, above, strict=True):
        found += [(r, leaf_by_hand(r), subroot, root, sha("".join(b + rest))) for r, b in zip(own, below, strict=True)]
    return found


@pytest.fixture
def table(spark):
    def build(rows):
        return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")

    return build


def checked(docs, **options):
    proof = F.sha2(F.array_join(F.transform("witness", lambda step: step["siblings"]), ""), 256)
    found = manifest(docs, **options).withColumn("folded", folded(F.col("leaf"), F.col("witness")))
    rows = found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof"), "folded").collect()
    assert all(r["folded"] == r["root"] for r in rows)
    return sorted((tuple(r)[:5] for r in rows), key=str)


def expected(rows):
    return sorted(((r[0], leaf, subroot, root, proof) for r, leaf, subroot, root, proof in manifest_by_hand(rows)), key=str)


@pytest.mark.parametrize("height", [1, 2, 4])
def test_witnesses_equal_those_of_a_tree_hashed_level_by_level(table, height):
    rng = random.Random(height)
    sizes = {None: 9, "": 1, "de": 64, "en": 65, "fr": 600, "é": 8, "z": 2}
    ids = iter(rng.sample(range(10**6), sum(sizes.values())))
    texts = [None, "", "ä\n", "x" * 5000]
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(next(ids), rng.choice([None, "web"]), lang, rng.choice([None, 3]), rng.choice(texts)) for lang in langs]
    rng.shuffle(rows)
    assert checked(table(rows), height=height) == expected(rows)


def test_repeated_rows_and_missing_ids(table):
    rows = [(1, "a", "en", 1, "t")] * 30 + [(None, "a", "en", 1, "t")] * 3 + [(1, "b", "en", 1, "u"), (None, None, None, None, None)]
    assert checked(table(rows), height=1) == expected(rows)


def test_one_row_and_none(table):
    row = (1, None, None, None, None)
    assert checked(table([row])) == expected([row])
    assert manifest(table([])).collect() == []


def test_many_subtrees(table):
    rows = [(i, "s", f"lang{i // 2}", 1, "t") for i in range(150)]
    assert checked(table(rows), height=1) == expected(rows)


def test_a_changed_document_leads_to_another_root(table):
    docs = table([(i, "s", "en", 4, f"Text {i}") for i in range(20)])
    changed = leaf_digest([F.lower("text") if name == "text" else F.col(name) for name in FIELDS]).alias("changed")
    rows = manifest(docs, keep=[changed]).select("root", folded(F.col("changed"), F.col("witness")).alias("other")).collect()
    assert all(r["root"] != r["other"] for r in rows)


def test_job_over_a_stored_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select(*FIELDS).collect()
    want = {r[0]: (leaf, subroot, root, proof) for r, leaf, subroot, root, proof in manifest_by_hand(list(map(tuple, docs)))}
    texts = {r["doc_id"]: r["text"] for r in docs}
    found = jobs.document_manifest(spark, small_dir)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = found.collect()
    assert len(rows) == len(want)
    for doc_id, *digests, folded_root, verified in rows:
        assert tuple(digests) == want[doc_id]
        text = texts[doc_id] or ""
        intact = zlib.crc32(str(doc_id).encode()) % 3 != 0 or not any("A" <= c <= "Z" for c in text)
        assert verified == intact == (folded_root == digests[2])
