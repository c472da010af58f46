import random

from spendlens.llm.repeated_hashes import _questions, _sorted_unpacked
from spendlens.llm.repeats import _all_cuts


def test_shards_share_the_hashes_of_cuts_evenly(spark, monkeypatch):
    monkeypatch.setattr("spendlens.llm.repeated_hashes.SHARD_HASHES", 1000)
    rng = random.Random(1)
    docs = spark.createDataFrame([(bytes([i]), rng.randbytes(20_000)) for i in range(40)], "key binary, text binary")
    sizes = {}
    for row in _questions(_all_cuts(docs, 200)).collect():
        sizes[row["shard"]] = sizes.get(row["shard"], 0) + len(_sorted_unpacked(row["keys"]))
    assert len(sizes) > 8
    assert max(sizes.values()) < 1.3 * sum(sizes.values()) / len(sizes)
