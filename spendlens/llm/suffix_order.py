"""Distributed suffix sorting of many strings, by their local minima.

A suffix is ordered by its symbols up to the next local minimum, and then by the suffix that starts there. So
the pieces from minimum to minimum are sorted and numbered. These numbers form strings at most half as long
(a third, if symbols are hashes), whose suffixes are sorted the same way. With their ranks, one more sort
orders all suffixes. Every sort is a range partitioning; no step needs all strings in one place, until they are
short enough for one task. Runs of one symbol count as a single symbol with a length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.llm.storage import stored, stored_alone

# Strings of up to this length in all are sorted in one task, in some hundred MB of memory.
ONE_TASK = 1_000_000
BLOCK = 1 << 15
# Symbols that a task takes apart at once; a longer string is taken alone.
TOGETHER = 1 << 16

RUN = np.dtype([("symbol", ">u8"), ("length", ">u4")])
KEYS = "owner long, nth int, key binary, after long"


def with_neighbours(df: DataFrame, order: str, reach: int, **columns: tuple[str, int]) -> DataFrame:
    """``df`` with each new column holding that of the row so many places on (or back, if negative).

    ``order`` numbers the rows from 0. They are handled in blocks that overlap by ``reach`` rows.
    """
    block, inside = F.floor(F.col(order) / BLOCK), F.col(order) % BLOCK
    blocks = F.array(
        block, F.when(inside < reach, block - 1), F.when(inside >= BLOCK - reach, block + 1)
    )
    rows = df.withColumn("block", F.explode(F.array_compact(blocks)))
    window = W.partitionBy("block").orderBy(order)
    for name, (column, steps) in columns.items():
        rows = rows.withColumn(name, F.lead(column, steps).over(window))
    return rows.where(F.col("block") == F.floor(F.col(order) / BLOCK)).drop("block")


def sort_in_one_task(symbols: np.ndarray) -> np.ndarray:
    """Rank of each suffix, by doubling the length of the prefixes compared."""
    ranks, length = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while len(ranks) and ranks.max() < len(ranks) - 1:
        after = np.full(len(ranks), -1, np.int64)
        after[:-length] = ranks[length:]
        ranks = np.unique(ranks * (len(ranks) + 1) + after + 1, return_inverse=True)[1]
        length *= 2
    return ranks


def _runs(strings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all strings, each with an end (0) that is smaller than any, and their runs: where each starts,
    whether a larger symbol follows it, and which run is the next local minimum. Ends are minima, too."""
    whole = np.concatenate([part for string in strings for part in (string.astype(np.uint64) + np.uint64(1), np.zeros(1, np.uint64))])
    heads = np.flatnonzero(np.concatenate([[True], whole[1:] != whole[:-1]]))
    values = whole[heads]
    rising = np.append(values[1:] > values[:-1], True)
    minima = np.flatnonzero(rising & ~np.concatenate([[True], rising[:-1]]))
    following = np.searchsorted(minima, np.arange(len(heads)), side="right")
    return whole, heads, rising, minima[following.clip(max=len(minima) - 1)]


def _coded(symbols: np.ndarray, lengths: np.ndarray, rising: np.ndarray) -> bytes:
    """Runs as bytes in suffix order: a longer run comes later if a smaller symbol follows, else earlier."""
    coded = np.empty(len(symbols), RUN)
    coded["symbol"], coded["length"] = symbols, np.where(rising, 2**32 - 1 - lengths, lengths)
    return coded.tobytes()


def portions(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """First row and number of rows of portions that hold about ``TOGETHER`` symbols each."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // TOGETHER)) + 1
    edges = [0, *edges.tolist(), len(sizes)]
    yield from ((a, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a)


def _together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch = batch[batch["symbols"].map(len) > 0]
        yield from (batch[i : i + n] for i, n in portions(batch["symbols"].map(len).to_numpy(np.int64)))


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The runs from each local minimum up to and with the next one."""
    size = RUN.itemsize
    for batch in _together(batches):
        whole, heads, rising, following = _runs(list(batch["symbols"]))
        runs = _coded(whole[heads], np.diff(heads, append=len(whole)), rising)
        ends = whole[heads] == 0
        owners = batch["owner"].to_numpy()[np.cumsum(ends) - ends]
        first = np.unique(following)
        first = first[~ends[first]]
        keys = [runs[a * size : (b + 1) * size] for a, b in zip(first.tolist(), following[first].tolist(), strict=True)]
        yield pd.DataFrame({"owner": owners[first], "nth": first, "key": keys, "after": 0})


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every suffix, its runs up to and with the next local minimum, and the rank of the suffix there."""
    size = RUN.itemsize
    for batch in _together(batches):
        strings = list(batch["symbols"])
        whole, heads, rising, following = _runs(strings)
        lengths = np.diff(heads, append=len(whole))
        runs, ends = _coded(whole[heads], lengths, rising), whole[heads] == 0
        # Equal suffixes that reach the end of their strings are told apart by their owners.
        after = batch["owner"].to_numpy()[np.cumsum(ends) - ends]
        minima = np.unique(following)
        ranks = [own for own in batch["ranks"] if own is not None]
        after[minima[~ends[minima]]] = np.concatenate([*ranks, []]).astype(np.int64)
        run = np.repeat(np.arange(len(heads)), lengths)
        left = heads[run] + lengths[run] - np.arange(len(whole))
        own = _coded(whole, left, rising[run])
        places = np.flatnonzero(whole)
        stops = following[run[places]]
        spans = zip(places.tolist(), (run[places] + 1).tolist(), (stops + 1).tolist(), strict=True)
        keys = [own[i * size : (i + 1) * size] + runs[a * size : b * size] for i, a, b in spans]
        sizes = np.array([len(string) for string in strings])
        nth = np.concatenate([np.arange(n) for n in sizes])
        yield pd.DataFrame({"owner": np.repeat(batch["owner"].to_numpy(), sizes), "nth": nth, "key": keys, "after": after[stops]})


def _numbered(keyed: DataFrame) -> DataFrame:
    """owner, ranks: for each of an owner's rows by ``nth``, how many different (key, after) come before its own."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, last = TaskContext.get().partitionId(), -1, None

        def rows(owner, nth, places, edge) -> pa.RecordBatch:
            columns = [owner, nth, pa.array(np.full(len(places), part, np.int32)), pa.array(places, pa.int64()), edge]
            return pa.RecordBatch.from_arrays(columns, ["owner", "nth", "part", "place", "edge"])

        def edge() -> pa.RecordBatch:
            return rows(pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), [place], pa.array([b"%d " % last[1] + last[0]], pa.binary()))

        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            key, after = batch["key"], batch["after"]
            new = pc.or_(pc.not_equal(key[1:], key[:-1]), pc.not_equal(after[1:], after[:-1])).to_numpy(zero_copy_only=False)
            first = key[0].as_py(), after[0].as_py()
            places = place + np.cumsum(np.concatenate([[first != last], new]))
            if last is None:
                last, place = first, 0
                yield edge()
            last, place = (key[n - 1].as_py(), after[n - 1].as_py()), int(places[-1])
            yield rows(batch["owner"], batch["nth"], places, pa.nulls(n, pa.binary()))
        if last is not None:
            yield edge()

    in_order = keyed.orderBy("key", "after", "owner", "nth")
    placed = stored(in_order.mapInArrow(number, "owner long, nth int, part int, place long, edge binary"), "places")
    # Two rows for each partition: its first and its last key. A key may go on in the next partition.
    edges = placed.where("edge is not null").orderBy("part", "place").collect()
    earlier, total, last = [0] * (edges[-1]["part"] + 1 if edges else 1), 0, None
    for first, final in zip(edges[::2], edges[1::2], strict=True):
        total -= first["edge"] == last
        earlier[first["part"]] = total
        total, last = total + final["place"] + 1, final["edge"]
    rank = F.col("place") + F.get(F.lit(np.array(earlier, np.int64)), F.col("part"))
    ranked = placed.where("edge is null").groupBy("owner").agg(F.sort_array(F.collect_list(F.struct("nth", rank.alias("rank")))).alias("ranks"))
    return ranked.select("owner", F.col("ranks.rank").alias("ranks"))


def _sorted_at_once(strings: pd.DataFrame) -> pd.DataFrame:
    ends = np.arange(-len(strings), 0)
    whole = np.concatenate([part for string, end in zip(strings["symbols"], ends, strict=True) for part in (string, [end])])
    ranks = sort_in_one_task(whole.astype(np.int64)) - len(strings)
    after = np.cumsum([len(string) + 1 for string in strings["symbols"]])
    return pd.DataFrame({"owner": strings["owner"], "ranks": [own[:-1] for own in np.split(ranks, after[:-1])]})


def string_ranks(strings: DataFrame) -> DataFrame:
    """owner, ranks: the rank of every suffix of every string among all of them, from 0 without gaps.

    ``strings`` must be a stored table of owner (long, each once) and symbols (array of long, from 0). A string
    that another one continues comes first. Strings without symbols may be left out. Symbols should be hashes or
    the like, as long rises and falls are slow.
    """
    if (strings.agg(F.sum(F.size("symbols"))).first()[0] or 0) <= ONE_TASK:
        return stored(strings.groupBy().applyInPandas(_sorted_at_once, "owner long, ranks array<long>"), "suffixes")

    def sort() -> DataFrame:
        shorter = stored_alone(lambda: _numbered(strings.mapInPandas(_pieces, KEYS)), "names")
        ranks = string_ranks(shorter.withColumnRenamed("ranks", "symbols"))
        return _numbered(strings.join(ranks, "owner", "left").mapInPandas(_suffixes, KEYS))

    return stored_alone(sort, "suffixes")


def suffix_ranks(string: DataFrame) -> DataFrame:
    """pos, rank of every suffix of one ``string`` (pos from 0 without gaps, symbol from 0; both long)."""
    symbols = F.sort_array(F.collect_list(F.struct("pos", "symbol")))["symbol"].alias("symbols")
    ranks = string_ranks(stored(string.agg(F.lit(0).cast("long").alias("owner"), symbols), "string"))
    return ranks.select(F.posexplode("ranks").alias("pos", "rank"))
