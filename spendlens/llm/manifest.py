"""A Merkle tree over a dataset, with a witness for every document.

The leaves of each subtree, in order, are appended in runs of ``ARITY`` siblings. A complete run becomes one
node a level higher, and every leaf below it gains its siblings there as the next step of its
witness. Blocks of ``ARITY ** HEIGHT`` leaves are such subtrees and grow side by side; their roots are then
appended in the same way, until each subtree has one root. The subtrees' roots are the leaves of one last tree.
A leaf's witness is that within its block, followed by the witness of its block's root.

So no task sees more than one block, and each block is joined with one witness, however large the subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.llm.storage import stored

ARITY, HEIGHT = 8, 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGITS = 64
# Steps from a leaf to the root: its place in each run, and the digests of the others there, joined.
WITNESS = "array<struct<place: int, siblings: string>>"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as text after its length in bytes and a colon, or ``-`` if it is NULL."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` leads to if it stands where ``witness`` says; only the true leaf gives the true root."""

    def climb(node: Column, step: Column) -> Column:
        before = step["place"] * DIGITS
        left = F.substring(step["siblings"], F.lit(1), before)
        return F.sha2(F.concat(left, node, F.substring(step["siblings"], before + 1, F.length(step["siblings"]))), 256)

    return F.aggregate(witness, leaf, climb)


def proof_digest(witness: Column) -> Column:
    """SHA-256 of all siblings on the way to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: step["siblings"]), ""), 256)


class GrowingTree:
    """A tree that leaves are appended to, with the witness of each as far as it is known."""

    def __init__(self, arity: int = ARITY):
        self.arity = arity
        self.witnesses: list[list[tuple[int, str]]] = []
        # Per level, the run that is still open: each node's digest and the leaves below it.
        self.open: list[list[tuple[str, list[int]]]] = [[]]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, [len(self.witnesses) - 1])

    def _add(self, level: int, digest: str, leaves: list[int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, leaves))
        if len(self.open[level]) == self.arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for place, (_, leaves) in enumerate(run):
            step = place, "".join(digests[:place] + digests[place + 1 :])
            for leaf in leaves:
                self.witnesses[leaf].append(step)
        parent = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._add(level + 1, parent, [leaf for _, leaves in run for leaf in leaves])

    def close(self, height: int | None = None) -> str:
        """The root, after completing every run below ``height`` (default: until a single node remains)."""
        level = 0
        while sum(map(len, self.open)) > 1 if height is None else level < height:
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[-1][0][0]


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with each one's ``place`` in its ``tree`` by ``order``, and the tree's ``last`` place.

    Rows are sorted in ranges that may cut a tree anywhere, and numbered from the counts of earlier ranges.
    ``copy`` lets ranges divide equal rows too.
    """
    copies = nodes.withColumn("copy", F.monotonically_increasing_id())
    in_order = ["tree", *order, "copy"]
    ranges = copies.repartitionByRange(*in_order).sortWithinPartitions(*in_order).drop("copy")
    ranges = stored(ranges.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("seq")), "leaves")
    runs = ranges.groupBy("tree", "part").agg(F.min("seq").alias("first"), F.count("*").alias("n"))
    tree = W.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    last = (F.sum("n").over(tree) - 1).alias("last")
    starts = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), last)
    placed = ranges.join(starts, ["tree", "part"])
    return placed.withColumn("place", F.col("seq") + F.col("shift")).drop("part", "seq", "shift")


def _witnessed(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame], height: int) -> DataFrame:
    """``nodes`` (tree, place, last, digest, ...) with their ``witness`` and what ``finish`` says of their trees.

    ``finish`` gets one node per tree, its root, and returns it with a ``witness`` from there on and further columns.
    """
    span = ARITY**height

    def grow(block: pd.DataFrame) -> pd.DataFrame:
        block, tree = block.sort_values("place", ignore_index=True), GrowingTree()
        for digest in block["digest"]:
            tree.append(digest)
        root = tree.close(height if block["last"][0] >= span else None)
        return block.assign(below=tree.witnesses, root_above=root)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    block = F.floor(F.col("place") / span)
    grown = nodes.groupBy("tree", block).applyInPandas(grow, f"{fields}, below {WITNESS}, root_above string")
    grown = stored(grown, "witnesses")
    tops = grown.where(F.col("place") % span == 0)
    up = [F.floor(F.col(c) / span).cast("long").alias(c) for c in ("place", "last")]
    tops = tops.select("tree", *up, F.col("root_above").alias("digest"))
    complete = tops.where("last > 0").isEmpty()
    above = finish(tops) if complete else _witnessed(tops, finish, height)
    above = above.drop("last", "digest").withColumnsRenamed({"tree": "own_tree", "place": "own_place", "witness": "rest"})
    joined = grown.join(above, (F.col("tree") == F.col("own_tree")) & (block == F.col("own_place")))
    witness = F.concat("below", "rest").alias("witness")
    return joined.select(*nodes.columns, witness, *[c for c in above.columns if c not in ("own_tree", "own_place", "rest")])


def manifest(
    docs: DataFrame, leaf: Column | None = None, keep: Sequence[Column] = (), height: int = HEIGHT
) -> DataFrame:
    """doc_id, leaf, subroot, root, witness, and the ``keep`` columns: one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``lang``, and what ``leaf`` (default: the digest of ``FIELDS``) and ``keep`` read.
    Keep small columns only, since they are sorted along with the leaves; they must not be named like
    this function's own. Leaves of one ``lang`` form a subtree in order of ``doc_id`` (NULL first), then
    of digest, so that repeated rows may change places only with their like. Subtrees stand in order
    of ``lang``, NULL first. A subtree of one leaf has that leaf as its root. An empty table gives no rows.
    """
    leaf = leaf_digest([F.col(name) for name in FIELDS]) if leaf is None else leaf
    # NULL sorts before every language, but only text can be joined.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree")
    leaves = docs.select(tree, "doc_id", leaf.alias("digest"), *keep)

    def last_tree(subtrees: DataFrame) -> DataFrame:
        roots = subtrees.select(F.lit("").alias("tree"), F.col("tree").alias("subtree"), F.col("digest"))
        whole = _witnessed(_numbered(roots, ["subtree"]), root_of_all, height)
        subroot = F.col("digest").alias("subroot")
        return whole.select(F.col("subtree").alias("tree"), F.lit(0).alias("place"), "witness", subroot, "root")

    def root_of_all(tops: DataFrame) -> DataFrame:
        return tops.select("tree", "place", F.array().cast(WITNESS).alias("witness"), F.col("digest").alias("root"))

    found = _witnessed(_numbered(leaves, ["doc_id", "digest"]), last_tree, height)
    kept = [name for name in leaves.columns if name not in ("tree", "doc_id", "digest")]
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "witness", *kept)
