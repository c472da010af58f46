"""Mix sources to target weights by systematic sampling, in DataFrame operations only.

Every document of a source has the same expected number of copies, the source's target over its
size. Documents are lined up by size, their expected copies are summed up along the line, one random
offset is added, and a document is taken once for each whole number its stretch crosses. Lining up
by size spreads the sample over short and long documents alike, so the words taken stay near the
target. How many documents of each size a source has is enough to know what an offset would take, so of
several draws the nearest is used. In small sources a single long document may still put the line off by size
too far; they take the sizes in another order. The line is summed in three steps (sizes within a source, hash buckets within a size,
documents within a bucket), so that no task needs a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2
SEED = 17
# Offsets drawn for each source and order of sizes, and how many orders there are.
OFFSETS, ORDERS = 32, 8
# Documents of one source and size are spread over this many separately numbered buckets.
BUCKETS = 4096


def count_words(text: Column) -> Column:
    """Number of maximal runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Per source, the size that the mix should take.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code-point order, NULL
    last, get ``weights`` in turn and divide ``share`` times the total size by them. No target
    exceeds ``max_repeats`` times the source's size; what is cut off goes to the other sources by
    weight. Empty input gives no rows.

    Filling works like water in vessels: with sources ordered by cap over weight, the final level is
    the highest level found when the first 0, 1, 2, ... sources are full.
    """
    everything = W.partitionBy()
    turn = F.row_number().over(W.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    in_order = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("cap").over(in_order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(in_order.rowsBetween(0, W.unboundedFollowing))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("total") - full) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` is an expression over it. Returns one row per
    input row: ``document`` (a struct of all its columns), ``size``, ``source_size``, ``target`` and
    ``copies``. Extra columns never clash, since they stay inside ``document``. NULL sources form one
    source; documents of size 0 take part and add nothing. The same rows and seed give the same
    copies, in any order and partitioning.
    """
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col("source").alias("source"),
        size.alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BUCKETS)).alias("bucket"),
    )
    line = ["source", "size", "bucket"]
    counts = rows.groupBy(line).agg(F.count("*").alias("n"))
    per_size = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sizes = per_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeats)

    def before(*keys: str, order: str) -> Column:
        earlier = W.partitionBy(*keys).orderBy(order).rowsBetween(W.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(earlier), F.lit(0))

    sizes_in_orders = per_size.withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(ORDERS))))
    turn = F.when(F.col("order") == 1, F.col("size")).otherwise(F.xxhash64(F.lit(seed), "order", "size"))
    sizes_in_orders = sizes_in_orders.withColumn("turn", turn)
    sizes_in_orders = sizes_in_orders.withColumn("earlier_sizes", before("source", "order", order="turn")).drop("turn")
    drawn = _nearest_draws(sizes_in_orders, targets, seed)
    by_size = _join(sizes_in_orders.drop("n"), drawn, ["source", "order"]).drop("order")
    starts = counts.select(*line, before("source", "size", order="bucket").alias("earlier"))
    starts = _join(starts, by_size, ["source", "size"])
    document = F.col("document")
    order = [document["doc_id"], F.xxhash64("document")]
    placed = _join(
        rows.withColumn("nth", F.row_number().over(W.partitionBy(*line).orderBy(*order))), starts, line
    )
    place = F.col("earlier_sizes") + F.col("earlier") + F.col("nth")
    copies = _crossed(place - 1, place).cast("long").alias("copies")
    return placed.select("document", "size", "source_size", "target", copies)


def _crossed(start: Column, end: Column) -> Column:
    """Whole numbers crossed between two places in the line, at the source's ``rate`` and ``offset``."""
    return F.floor(end * F.col("rate") + F.col("offset")) - F.floor(start * F.col("rate") + F.col("offset"))


def _nearest_draws(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``targets`` with each source's ``rate`` (expected copies of a document), and the ``order`` and ``offset`` to use.

    That is the one that comes nearest, but no order but that by size where the difference is below one percent.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "draw", "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    tried = targets.withColumn("rate", rate).withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(OFFSETS))))
    tried = _join(sizes, tried.withColumn("offset", drawn), ["source"])
    words = F.sum(F.col("size") * _crossed(F.col("earlier_sizes"), F.col("earlier_sizes") + F.col("n")))
    source = ["source", "source_size", "target", "rate"]
    found = tried.groupBy(*source, "order", "offset").agg(F.abs(words - F.col("target")).alias("missed"))
    percent = F.when(F.col("target") > 0, F.floor(F.lit(100) * F.col("missed") / F.col("target")))
    best = F.min(F.struct(percent.alias("percent"), "order", "missed", "offset")).alias("best")
    return found.groupBy(*source).agg(best).select(*source, "best.order", "best.offset")


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which NULL equals NULL."""
    right = right.select(*[F.col(k).alias(f"right_{k}") if k in keys else k for k in right.columns])
    same = [left[k].eqNullSafe(right[f"right_{k}"]) for k in keys]
    on = same[0]
    for more in same[1:]:
        on = on & more
    return left.join(right, on).drop(*[f"right_{k}" for k in keys])
