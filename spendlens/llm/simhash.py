"""SimHash near-duplicates: 64-bit fingerprints linked at a small Hamming distance, exactly.

Two fingerprints differ in at most two bits exactly if some value differs from each in at most one. So
each distinct fingerprint is sent to itself and its 64 neighbours, and those that meet are linked. That is the same
work for every fingerprint, however many are alike.

For any other distance, neighbours would be too many or too few. Fingerprints are then dealt to shards by a
vantage-point tree: each node splits its points by their Hamming distance from a vantage point, at the median. By the
triangle inequality, two points within the radius can only fall on different sides if the inner one lies within the
radius of the boundary, so just those inner points also visit the outer side, and every close pair meets in some
shard. Shards that are still too large are split again by trees of their own. Within a shard the same splitting goes on until few points are left, which are compared with
each other. Copies share a fingerprint and are never compared.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# A shard holds at most this part of all points, but need not be below the smaller number nor may exceed the larger.
SHARD_SHARE, SMALL_SHARD, LARGE_SHARD = 1 / 256, 4096, 1 << 20
# Points compared directly, and points a tree that splits a shard is fitted on.
LEAF_POINTS = 256
SAMPLE_POINTS = 50_000


def simhash(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """Fingerprint of UTF-8 ``text``: each bit is the majority over the hashes of its word shingles.

    A-Z are lower-cased; words are separated by ASCII white space. A text of fewer than ``width``
    words is one shingle, and one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64)
    votes = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 1 << 15):
        part = hashes[block : block + (1 << 15)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes)).view(np.int64)[0])


def distances(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point)


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and boundary that halve ``points`` best among a few tries; None if none does."""
    best, choice = 0, None
    for point in rng.choice(points, min(8, len(points)), replace=False):
        away = distances(points, point)
        edge = int(np.median(away))
        for edge in (edge - 1, edge):
            inner = np.count_nonzero(away <= edge)
            if min(inner, len(points) - inner) > best:
                best, choice = min(inner, len(points) - inner), (point, edge)
    return choice if best * 8 >= len(points) else None


def fit_tree(sample: np.ndarray, leaf: int, seed: int = SEED) -> list:
    """Nested nodes [point, edge, inner, outer]; a leaf is an empty list."""
    node = _split(sample, np.random.default_rng(seed)) if len(sample) > leaf else None
    if node is None:
        return []
    inside = distances(sample, node[0]) <= node[1]
    return [*node, fit_tree(sample[inside], leaf, seed), fit_tree(sample[~inside], leaf, seed)]


def routes(tree: list, points: np.ndarray, radius: int, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, indexes of the points that go there); any two points within ``radius`` share a leaf."""
    open_nodes = [(tree, np.arange(len(points)), path)]
    while open_nodes:
        node, own, path = open_nodes.pop()
        if not node:
            yield path, own
            continue
        point, edge, inner, outer = node
        away = distances(points[own], point)
        open_nodes.append((inner, own[away <= edge], 2 * path))
        open_nodes.append((outer, own[away > edge - radius], 2 * path + 1))


def close_links(points: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect exactly the points that chains of steps of at most ``radius`` bits connect.

    Each found group is linked to the point it was reached from, so that a dense group of n points
    gives n - 1 links and not all its pairs.
    """
    for _, own in routes(fit_tree(points, LEAF_POINTS), points, radius):
        rest = points[own]
        while len(rest):
            start, rest, front = rest[0], rest[1:], [rest[0]]
            while front and len(rest):
                near = distances(rest, front.pop()) <= radius
                if near.any():
                    front.extend(found := rest[near])
                    rest = rest[~near]
                    yield from ((int(x), int(start)) for x in found)


def split_shards(points: DataFrame, most: int, radius: int) -> DataFrame:
    """``points`` (shard, print) dealt to new shards until none that can be split has more than ``most``.

    Any two points of a shard within ``radius`` still share one afterwards. Each round fits a small tree for every
    large shard on a sample of it; the driver only passes on sizes and trees, one node for some thousand points.
    """
    while True:
        large = points.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > most).collect()
        parts = {row["shard"]: min(1.0, SAMPLE_POINTS / row["n"]) for row in large}

        def sample(batches: Iterator[pd.DataFrame], parts: dict[int, float] = parts) -> Iterator[pd.DataFrame]:
            for batch in batches:
                part = batch["shard"].map(parts).fillna(0.0).to_numpy()
                yield batch[batch["draw"].to_numpy() < part][["shard", "print"]]

        def fit(sample: pd.DataFrame, parts: dict[int, float] = parts) -> pd.DataFrame:
            own = np.sort(sample["print"].to_numpy(np.int64)).view(np.uint64)
            # Half of what a shard may hold leaves room for points near boundaries, which go to both sides.
            leaf = max(min(LEAF_POINTS, most // 2), int(most * parts[int(sample["shard"].iloc[0])] / 2))
            return pd.DataFrame({"shard": sample["shard"][:1], "tree": [pickle.dumps(fit_tree(own, leaf))]})

        sampled = points.withColumn("draw", F.rand(SEED)).mapInPandas(sample, "shard long, print long")
        fitted = sampled.groupBy("shard").applyInPandas(lambda own: fit(own), "shard long, tree binary").collect()
        trees = {row["shard"]: tree for row in fitted if (tree := pickle.loads(row["tree"]))}
        if not trees:
            return points
        sent = points.sparkSession.sparkContext.broadcast(trees)

        def deal(batches: Iterator[pd.DataFrame], sent: Broadcast = sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for shard, own in batch.groupby("shard")["print"]:
                    own = own.to_numpy(np.int64).view(np.uint64)
                    for path, there in routes(sent.value.get(shard, []), own, radius, shard):
                        yield pd.DataFrame({"shard": path, "print": own[there].view(np.int64)})

        points = stored(points.mapInPandas(deal, "shard long, print long"), "shards")


def two_bit_links(prints: DataFrame) -> DataFrame:
    """a, b: links between distinct ``print`` values that differ in at most two bits, enough to connect all of these.

    All that meet at a value are within two bits of each other, so each is linked to the smallest of them.
    """
    flips = [0, *(1 << bit for bit in range(63)), -(1 << 63)]
    near = F.array(*[F.col("print").bitwiseXOR(F.lit(flip).cast("long")) for flip in flips])
    met = prints.select("print", F.explode(near).alias("near"))
    met = met.select(F.min("print").over(W.partitionBy("near")).alias("a"), F.col("print").alias("b"))
    return met.where("a < b")


def fingerprint_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """a, b: links between distinct ``print`` values; their components equal those of all close pairs."""
    if radius == 2:
        return two_bit_links(prints)
    most = min(max(int(prints.count() * SHARD_SHARE), SMALL_SHARD), LARGE_SHARD)

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(shard["print"].to_numpy(np.int64)).view(np.uint64)
        links = np.array(list(close_links(points, radius)), np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    shards = split_shards(prints.select(F.lit(1).cast("long").alias("shard"), "print"), most, radius)
    return shards.groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint, component_id for every row of ``docs`` (doc_id, text; others are ignored).

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest ``doc_id`` that steps
    of at most ``radius`` differing bits reach, the row's own included. NULL and blank texts have
    fingerprint 0 and are linked like all others. Repeated rows come out as often as they went in.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, width) for text in texts], dtype="int64")

    marked = stored(docs.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("print")), "fingerprints")
    first = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(first, radius))
    rooted = first.join(roots, first["print"] == roots["node"], "left")
    rooted = rooted.select("print", "first", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = rooted.join(least, "root").select("print", "component_id")
    digits = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return marked.join(component, "print").select("doc_id", digits, "component_id")
