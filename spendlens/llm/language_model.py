"""Score texts with a word-pair language model smoothed by deleted interpolation.

A word's probability after its predecessor mixes three estimates: how often it followed that
predecessor, how often it occurs at all, and an equal share for every word. The mixture weights depend
on how often the predecessor was seen. They are learned by expectation-maximisation on documents
that were left out of the counts; the final counts include those documents again.

The corpus is read once into chunks of some megabytes, in which words are numbers. Each chunk asks
for the counts of its distinct words and pairs, in blocks sorted by hash, from the shards that add up
all chunks' counts. So a frequent word moves once per chunk, not once per occurrence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest as word_hash

from spendlens.llm.storage import stored

# Bytes of text per chunk, and distinct words and pairs per shard, so that either fits a task.
CHUNK_BYTES, SHARD_KEYS = 8 << 20, 3_000_000
# One training document in this many is left out of the counts that the weights are learned with.
WEIGHT_FOLDS = 10
# Word numbers with a fixed meaning: the end of a text, which also stands before its first word.
END = 0
BUCKETS, STEPS, ROUNDS = 40, 64, 50


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 ``text`` between ASCII white space, with A-Z lower-cased."""
    return (text or b"").lower().split()


def _packed(numbers: np.ndarray) -> bytes:
    return zlib.compress(numbers.tobytes(), 1)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind)


def _chunks(docs: DataFrame, training: Column) -> DataFrame:
    """One row per chunk: documents (id, use, token ends), word numbers and the words' hashes.

    ``use`` is 0 for texts only to be scored, 1 for counted ones and 2 for those that weights are
    learned from. The latter have chunks of their own.
    """
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(WEIGHT_FOLDS)) == 0
    use = F.when(~training, 0).when(spread, 2).otherwise(1).cast("long")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def close(part: str, numbers: dict, docs: list, words: list) -> pd.DataFrame:
        ids, uses, ends = zip(*docs, strict=True)
        words = np.concatenate(words).astype(np.int32)
        hashes = np.fromiter(map(word_hash, numbers), np.uint64, len(numbers))
        row = (part, list(ids), list(uses), np.cumsum(ends).tolist(), _packed(words), hashes.tobytes(), uses[0] == 2)
        return pd.DataFrame([row], columns=["chunk", "ids", "uses", "ends", "words", "hashes", "weighing"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, made = TaskContext.get().partitionId(), 0
        open_chunks = {}
        for batch in batches:
            for doc_id, text, use in zip(batch["doc_id"], batch["text"], batch["use"], strict=True):
                numbers, docs, words, size = open_chunks.setdefault(use == 2, ({b"\n": END}, [], [], [0]))
                own = [*tokens_of(text), b"\n"]
                words.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in own), np.int32, len(own)))
                docs.append((None if pd.isna(doc_id) else doc_id, use, len(own)))
                size[0] += len(text or b"") + 64
                if size[0] >= CHUNK_BYTES:
                    made += 1
                    yield close(f"{part}-{made}", numbers, docs, words)
                    del open_chunks[use == 2]
        for numbers, docs, words, _ in open_chunks.values():
            made += 1
            yield close(f"{part}-{made}", numbers, docs, words)

    schema = f"chunk string, ids array<{kind}>, uses array<long>, ends array<long>, words binary, hashes binary, weighing boolean"
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), use.alias("use"))
    return rows.mapInPandas(read, schema)


def _pairs(chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per token its word, predecessor and use; the words' hashes; the ends of the documents."""
    words, hashes = _unpacked(chunk.words, np.int32), np.frombuffer(chunk.hashes, np.uint64)
    ends = np.asarray(chunk.ends, np.int64)
    before = np.concatenate([[END], words[:-1]])  # each text ends with END, so the next starts after it
    return words, before, np.repeat(np.asarray(chunk.uses), np.diff(ends, prepend=0)), hashes, ends


def _keys(words: np.ndarray, before: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the chunk's distinct words and pairs; where each word and each token's pair is."""
    pairs, which = np.unique(before.astype(np.int64) * len(hashes) + words, return_inverse=True)
    first, second = hashes[pairs // len(hashes)], hashes[pairs % len(hashes)]
    mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # The lowest bit tells words from pairs.
    both = np.concatenate([hashes | np.uint64(1), mixed & ~np.uint64(1)])
    keys, place = np.unique(both, return_inverse=True)
    return keys, place[: len(hashes)], place[len(hashes) :][which]


def _shard_edges(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's even share of all hashes begins among the sorted ``keys``."""
    edges = (np.arange(1, shards, dtype=object) * 2**64 // shards).astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def _asked(chunks: DataFrame, shards: int) -> DataFrame:
    """shard, chunk, keys, counted, left_out: the chunk's distinct words and pairs with its own counts."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in batch.itertuples():
                words, before, uses, hashes, _ = _pairs(chunk)
                keys, of_word, of_pair = _keys(words, before, hashes)
                counts = []
                for use in (1, 2):
                    own = uses == use
                    n = np.bincount(of_pair[own], minlength=len(keys)) + np.bincount(of_word[words[own]], minlength=len(keys))
                    counts.append(n.astype(np.uint32))
                edges = _shard_edges(keys, shards)
                parts = [(s, a, b) for s, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
                rows = [(s, chunk.chunk, keys[a:b].tobytes(), *(_packed(n[a:b]) for n in counts)) for s, a, b in parts]
                yield pd.DataFrame(rows, columns=["shard", "chunk", "keys", "counted", "left_out"])

    schema = "shard long, chunk string, keys binary, counted binary, left_out binary"
    return chunks.select("chunk", "uses", "ends", "words", "hashes").mapInPandas(ask, schema)


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """The corpus counts of all keys that chunks asked one shard for, and what the shard adds to totals."""
    keys = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = []
    for name in ("counted", "left_out"):
        own = np.concatenate([_unpacked(n, np.uint32) for n in rows[name]])
        sums.append(np.bincount(place, weights=own, minlength=len(distinct)).astype(np.int64))
    counted, everything = sums[0], sums[0] + sums[1]
    is_word = (distinct & np.uint64(1)).astype(bool)
    totals = [int(x) for n in (counted, everything) for x in (n[is_word].sum(), (n[is_word] > 0).sum())]
    places = np.split(place, np.cumsum([len(k) for k in keys])[:-1])
    out = rows[["shard", "chunk"]].copy()
    out["counted"] = [_packed(counted[p]) for p in places]
    out["everything"] = [_packed(everything[p]) for p in places]
    out["totals"] = [totals if i == 0 else None for i in range(len(out))]
    return out


def _bucket(seen: np.ndarray) -> np.ndarray:
    """Bucket of a predecessor's count: 0 for none, then one for each doubling."""
    return np.minimum(np.frexp(seen.astype(float))[1], BUCKETS - 1)


def _estimates(chunk, answers: pd.DataFrame, name: str, n_tokens: int):
    """Per token: bucket, share after its predecessor, share of all tokens, count; and the ends."""
    words, before, _, hashes, ends = _pairs(chunk)
    _, of_word, of_pair = _keys(words, before, hashes)
    counts = np.concatenate([_unpacked(n, np.int64) for n in answers.sort_values("shard")[name]])
    seen, single = counts[of_word[before]], counts[of_word[words]]
    return _bucket(seen), counts[of_pair] / np.maximum(seen, 1), single / max(1, n_tokens), single, ends


def learn_weights(events: pd.DataFrame, n_words: int) -> np.ndarray:
    """Mixture weights (pair, word, equal share) per bucket by expectation-maximisation.

    ``events`` counts left-out tokens by bucket and by both shares in steps of a half power of two
    (``STEPS``: never seen). Buckets without events get the weights of the next lower one.
    """
    weights = np.tile([0.0, 0.9, 0.1], (BUCKETS, 1))
    for bucket in range(BUCKETS):
        own = events[events["bucket"] == bucket]
        if own.empty:
            weights[bucket] = weights[bucket - 1] if bucket > 1 else [0.5 * (bucket > 0), 0.9 - 0.5 * (bucket > 0), 0.1]
            continue
        shares = [np.where(own[c] < STEPS, 2.0 ** (-own[c] / 2), 0.0) for c in ("pair", "word")]
        shares = np.stack([*shares, np.full(len(own), 1 / (n_words + 1))], axis=1)
        mix = np.array([0.6, 0.3, 0.1]) if bucket else np.array([0.0, 0.9, 0.1])
        for _ in range(ROUNDS):
            parts = shares * mix
            mix = (parts / parts.sum(axis=1, keepdims=True) * own["n"].to_numpy()[:, None]).sum(axis=0)
            mix /= mix.sum()
        # Every estimate keeps a trace of weight, so that no text is impossible.
        weights[bucket] = mix * (1 - 1e-6) + np.array([0, 0, 1e-6])
    return weights


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with a model of those where ``training`` holds.

    Returns doc_id, n_tokens (with one end per text), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under add-one word frequencies) and score (log10
    probability under the model). NULL counts as an empty text. Without any training text, every
    token has probability one.
    """
    chunks = stored(_chunks(docs, training), "word-chunks")
    size = chunks.agg(F.sum(F.aggregate("ends", F.lit(0).cast("long"), lambda last, end: F.greatest(last, end)))).first()[0]
    shards = max(1, -(-(size or 0) // SHARD_KEYS))
    schema = "shard long, chunk string, counted binary, everything binary, totals array<long>"
    answers = stored(_asked(chunks, shards).groupBy("shard").applyInPandas(_answer, schema), "word-counts")
    totals = answers.where("totals is not null").agg(*[F.sum(F.col("totals")[i]) for i in range(4)]).first()
    counted_tokens, counted_words, all_tokens, all_words = (x or 0 for x in totals)

    def events(chunk: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(chunk):
            return pd.DataFrame({"bucket": [], "pair": [], "word": [], "n": []})
        bucket, pair, word, _, _ = _estimates(next(chunk.itertuples()), own, "counted", counted_tokens)
        with np.errstate(divide="ignore"):
            steps = [np.minimum(np.rint(-2 * np.log2(share)), STEPS).astype(np.int64) for share in (pair, word)]
        table = pd.DataFrame({"bucket": bucket, "pair": steps[0], "word": steps[1]})
        return table.value_counts().rename("n").reset_index()

    def meet(left: DataFrame, right: DataFrame):
        return left.drop("weighing").groupBy("chunk").cogroup(right.drop("totals").groupBy("chunk"))

    weighing = chunks.where("weighing")
    asked = answers.join(weighing.select("chunk"), "chunk", "left_semi").drop("everything")
    seen = meet(weighing, asked).applyInPandas(events, "bucket long, pair long, word long, n long")
    weights = learn_weights(seen.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas(), counted_words)

    def score(chunk: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        chunk = next(chunk.itertuples())
        bucket, pair, word, single, ends = _estimates(chunk, own, "everything", all_tokens)
        mix, starts = weights[bucket], np.concatenate([[0], ends[:-1]])
        model = mix[:, 0] * pair + mix[:, 1] * word + mix[:, 2] / (all_words + 1)
        base = (single + 1) / (all_tokens + all_words + 1)
        sums = [np.add.reduceat(x, starts) for x in ((single > 0).astype(np.int64), np.log10(base), np.log10(model))]
        rows = {"doc_id": pd.Series(list(chunk.ids), dtype=object), "n_tokens": np.diff(ends, prepend=0)}
        return pd.DataFrame(rows | dict(zip(["n_known", "base_score", "score"], sums, strict=True)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    scored = meet(chunks, answers.drop("counted")).applyInPandas(score, schema)
    return scored.withColumn("train_tokens", F.lit(all_tokens).cast("long"))
