import random

import numpy as np
import xxhash

from spendlens.llm.components import connected_components
from spendlens.llm import jobs
from spendlens.llm.simhash import close_links, fingerprint_links, near_duplicates, simhash, split_shards


def slow_simhash(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest id reachable over steps of at most two bits, by flooding."""
    root = {}
    for i in sorted(prints):
        front = [] if i in root else [i]
        root.setdefault(i, i)
        while front:
            x = front.pop()
            near = [j for j in prints if j not in root and (prints[x] ^ prints[j]).bit_count() <= 2]
            root.update(dict.fromkeys(near, root[i]))
            front += near
    return root


def test_fingerprints_and_groups_match_brute_force(documents):
    rng = random.Random(1)
    vocabulary = [f"Wört{i}" for i in range(50)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(60)]
    for text in texts[:40]:
        words = text.split(" ")
        for _ in range(3):
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n ".join(words))
    texts += [None, "", " \n", "one", "ONE", "one two", "x" * 100_000] + texts[:5]
    docs = documents(list(enumerate(texts)))
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in near_duplicates(docs).collect()}
    prints = {i: slow_simhash(t) for i, t in enumerate(texts)}
    roots = components(prints)
    assert got == {i: (prints[i], roots[i]) for i in prints}
    assert len(set(roots.values())) < len(texts) - 20


def test_empty_table_and_repeated_rows(documents):
    assert near_duplicates(documents([])).collect() == []
    got = near_duplicates(documents([(7, "a b c"), (7, "a b c"), (3, "a b c"), (None, None)])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got) == [(0, None), (3, 3), (7, 3), (7, 3)]


def test_tree_search_loses_no_link():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 800, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, 2400, dtype=np.uint64)
    points = np.unique(np.concatenate([base, np.tile(base, 3) ^ flips, base ^ flips[:800] ^ flips[800:1600]]))
    roots = {int(p): int(p) for p in points}

    def find(x):
        while roots[x] != x:
            x = roots[x]
        return x

    for a, b in close_links(points, 2):
        assert a != b
        roots[find(a)] = find(b)
    for i, p in enumerate(points):
        for q in points[i + 1 :][np.bitwise_count(points[i + 1 :] ^ p) <= 2]:
            assert find(int(p)) == find(int(q))


def test_links_connect_dense_groups_without_copying_them(spark):
    """Fingerprints that are all alike, some at the highest bit, give a bounded number of links and need no shards."""
    rng = np.random.default_rng(4)
    bits = np.uint64(1) << np.array([0, 1, 2, 3, 30, 31, 32, 62, 63], np.uint64)
    dense = [int(np.bitwise_or.reduce(bits[rng.random(9) < 0.5], initial=np.uint64(0))) for _ in range(150)]
    prints = dict(enumerate({*dense, *(int(p) for p in rng.integers(0, 2**64, 100, dtype=np.uint64))}))
    signed = {i: p - 2**64 if p >= 2**63 else p for i, p in prints.items()}
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed.values()], "print long"), 2)
    assert "MapInPandas" not in links._jdf.queryExecution().toString()
    assert "FlatMapGroupsInPandas" not in links._jdf.queryExecution().toString()
    assert links.count() <= 64 * len(prints)
    groups = {r["node"]: r["root"] for r in connected_components(links).collect()}
    found, expected = {}, components(prints)
    for i, p in signed.items():
        found.setdefault(groups.get(p, p), set()).add(i)
    wanted = {}
    for i, root in expected.items():
        wanted.setdefault(root, set()).add(i)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (102, 101), (7, 7)]
    got = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(61)] + [(i, 100) for i in (100, 101, 102)]


def test_shards_are_split_until_they_are_small_and_close_pairs_stay_together(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 6000, dtype=np.uint64)
    near = base ^ (np.uint64(1) << rng.integers(0, 64, 6000, dtype=np.uint64))
    points = spark.createDataFrame([(1, int(p)) for p in np.concatenate([base, near]).view(np.int64)], "shard long, print long")
    shards = {}
    for shard, point in split_shards(points, 700, 2).collect():
        shards.setdefault(shard, set()).add(point)
    assert len(shards) > 17 and max(map(len, shards.values())) <= 700
    of_point = {}
    for shard, own in shards.items():
        for point in own:
            of_point.setdefault(point, set()).add(shard)
    assert all(of_point[a] & of_point[b] for a, b in zip(base.view(np.int64).tolist(), near.view(np.int64).tolist(), strict=True))


def test_job_over_a_stored_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    prints = {r["doc_id"]: slow_simhash("".join(" " if c in "\t\n\v\f\r" else c for c in r["text"] or "")) for r in docs}
    found = jobs.document_near_duplicates(spark, small_dir)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    roots = components(prints)
    assert sorted(map(tuple, found.collect())) == sorted((i, f"{p:016x}", roots[i]) for i, p in prints.items())
