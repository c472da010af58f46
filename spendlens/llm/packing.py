"""Pack documents into fixed-length token sequences with minimum bin slack.

Documents longer than a sequence are cut into full pieces and a rest. How many pieces there are of each
length is all that planning needs, at most ``capacity`` numbers: for one window after another, subset
sums over the lengths left (held as the bits of an integer) show which total comes closest to
capacity, and tracing them back gives how many pieces of each length to take. The same choice is
repeated as long as the lengths last, so planning takes no longer for more documents. Pieces then find
their sequence from their number among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.llm.storage import stored
from spendlens.llm.tokens import byte_tokenizer, tokenizer_file

CAPACITY = 2048
END_ID = 1
# How many windows are filled alike, and how many pieces of each length they take.
Plan = list[tuple[int, dict[int, int]]]
PIECE = "start long, length long, ids_crc32 long, doc_tokens long, part long, nth long"


def padding(total: int, capacity: int) -> int:
    """Padding of a sequence of ``total`` ids: none at a power of two, else up to ``capacity``."""
    return 0 if total & (total - 1) == 0 else capacity - total


def fill_window(left: dict[int, int], capacity: int) -> dict[int, int]:
    """length -> pieces to take from ``left`` (length -> pieces there) for the least padding.

    The longest piece left is always taken, so that long pieces don't remain to the end. Of equally
    padded totals the largest wins.
    """
    seed = max(left)
    room, sums = capacity - seed, 1
    mask, steps = (1 << (room + 1)) - 1, []
    for length in sorted(left, reverse=True):
        count, chunk = min(left[length] - (length == seed), room // length), 1
        while count > 0 and not sums >> room:
            chunk = min(chunk, count)
            steps.append((length, chunk, sums))
            sums |= sums << (length * chunk) & mask
            count, chunk = count - chunk, chunk * 2
    totals = [s for s in range(room + 1) if sums >> s & 1] if not sums >> room else [room]
    rest = min(totals, key=lambda s: (padding(seed + s, capacity), -s))
    taken = {seed: 1}
    for length, chunk, before in reversed(steps):
        if not before >> rest & 1:
            taken[length] = taken.get(length, 0) + chunk
            rest -= length * chunk
    return taken


def plan_windows(counts: dict[int, int], capacity: int) -> Plan:
    """(number of windows, what each takes) until all pieces in ``counts`` are placed."""
    left, plan = dict(counts), []
    while left:
        taken = fill_window(left, capacity)
        times = min(left[length] // n for length, n in taken.items())
        plan.append((times, taken))
        for length, n in taken.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]
    return plan


def _places(plan: Plan) -> dict[int, np.ndarray]:
    """Per length, rows (first piece number, pieces per window, first sequence, offset) in order."""
    rows: dict[int, list] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, taken in plan:
        offset = 0
        for length, n in taken.items():
            rows.setdefault(length, []).append((used.get(length, 0), n, sequence, offset))
            used[length] = used.get(length, 0) + times * n
            offset += length * n
        sequence += times
    return {length: np.array(own, np.int64) for length, own in rows.items()}


def cut_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    short_first: bool = False,
) -> DataFrame:
    """doc_id and one row per piece; ``nth`` numbers a task's pieces (``part``) of one length.

    All pieces of a document hold ``capacity`` ids but the last, or with ``short_first`` the first.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_file())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = byte_tokenizer(content.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.ids(text or "") + end
                total = len(ids) // 4
                first = total % capacity or capacity if short_first else capacity
                cuts = [0, *range(first, total, capacity), total]
                for start, stop in zip(cuts, cuts[1:]):
                    length = stop - start
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start : 4 * stop]), total, part, seen[length]))
                    seen[length] += 1
            columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"]
            yield pd.DataFrame(rows, columns=columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, {PIECE}")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset: one row per piece of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document's ids are those of
    its text (NULL: none) and a final end id. ``start`` counts the ids before the piece. ``tokenizer`` is
    the content of a tokenizer file. Repeated rows are packed as often as they come; an empty table
    gives no rows.
    """
    placed = place_pieces(cut_documents(docs, capacity, tokenizer), lambda counts: plan_windows(counts, capacity))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def place_pieces(pieces: DataFrame, plan: Callable[[dict[int, int]], Plan]) -> DataFrame:
    """The rows of ``cut_documents`` with ``sequence_id`` and ``offset``, as ``plan`` says for their number per length."""
    pieces = stored(pieces, "pieces")
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan(counts))
    earlier = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    per_part = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(per_part, ["part", "length"]).withColumn("nth", F.col("nth") + F.col("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, nths: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        lengths, nths = lengths.to_numpy(), nths.to_numpy()
        for length in np.unique(lengths):
            own, rows = np.flatnonzero(lengths == length), places[int(length)]
            row = rows[np.searchsorted(rows[:, 0], nths[own], side="right") - 1]
            window, slot = np.divmod(nths[own] - row[:, 0], row[:, 1])
            out[own, 0], out[own, 1] = row[:, 2] + window, row[:, 3] + slot * length
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return numbered.withColumn("place", place("length", "nth")).select("*", "place.*").drop("place", "part", "nth", "before")
