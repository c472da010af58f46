"""Find hashes that occur more than once, moving them in packed blocks instead of one row each.

Tasks gather their hashes in chunks. Each chunk asks shards, which hold an even share of all possible
hashes, about its distinct ones, and gets one bit for each. So a frequent hash moves once per chunk.
Hashes are scrambled first, as callers may have picked them by size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hashes per chunk and distinct hashes per shard, so that either fits a task.
CHUNK_HASHES, SHARD_HASHES = 1 << 20, 3_000_000
CHUNK = "chunk string, owners array<{}>, sizes array<int>, places binary, which binary, keys binary, often binary, n_keys long"


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed byte by byte place, since the high bytes of neighbours are alike."""
    return zlib.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _sorted_packed(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _sorted_unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _bits(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


def _scrambled(hashes: np.ndarray) -> np.ndarray:
    """Each hash turned one-to-one into another, so that any choice of hashes spreads over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def in_chunks(found: Iterable[tuple[object, np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Rows of ``CHUNK`` from (owner, places, hashes at these places); the last may be empty."""
    part, made, rows, size = TaskContext.get().partitionId(), 0, [], 0

    def close() -> pd.DataFrame:
        hashes = np.concatenate([row[2] for row in rows] or [[]]).astype(np.uint64)
        places = np.concatenate([row[1] for row in rows] or [[]]).astype(np.int32)
        keys, which = np.unique(_scrambled(hashes), return_inverse=True)
        often = np.packbits(np.bincount(which, minlength=len(keys)) > 1).tobytes()
        owners, sizes = [row[0] for row in rows], [len(row[1]) for row in rows]
        packs = _packed(places), _packed(which.astype(np.int32)), _sorted_packed(keys), often
        columns = [c.split()[0] for c in CHUNK.split(", ")]
        return pd.DataFrame([(f"{part}-{made}", owners, sizes, *packs, len(keys))], columns=columns)

    for row in found:
        if len(row[2]):
            rows.append(row)
            size += len(row[2])
        if size >= CHUNK_HASHES:
            yield close()
            made, rows, size = made + 1, [], 0
    yield close()


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """For all keys that chunks asked one shard about, whether they occur more than once."""
    keys = [_sorted_unpacked(k) for k in rows["keys"]]
    often = np.concatenate([_bits(o, len(k)) for o, k in zip(rows["often"], keys, strict=True)])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    repeated = (np.bincount(place, weights=1 + often, minlength=len(distinct)) > 1)[place]
    parts = np.split(repeated, np.cumsum([len(k) for k in keys])[:-1])
    out = rows[["shard", "chunk"]].copy()
    return out.assign(repeated=[np.packbits(p).tobytes() for p in parts], n=[len(p) for p in parts])


def _questions(chunks: DataFrame) -> DataFrame:
    """shard, chunk, keys, often: the keys of each chunk, dealt to the shards that hold them."""
    shards = max(1, -(-(chunks.agg(F.sum("n_keys")).first()[0] or 0) // SHARD_HASHES))
    borders = (np.arange(1, shards, dtype=object) * 2**64 // shards).astype(np.uint64)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, keys, often in zip(batch["chunk"], batch["keys"], batch["often"], strict=True):
                keys = _sorted_unpacked(keys)
                often = _bits(often, len(keys))
                edges = [0, *np.searchsorted(keys, borders).tolist(), len(keys)]
                parts = [(s, a, b) for s, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
                rows = [(s, chunk, _sorted_packed(keys[a:b]), np.packbits(often[a:b]).tobytes()) for s, a, b in parts]
                yield pd.DataFrame(rows, columns=["shard", "chunk", "keys", "often"])

    return chunks.select("chunk", "keys", "often").mapInPandas(ask, "shard long, chunk string, keys binary, often binary")


def repeated_places(chunks: DataFrame) -> DataFrame:
    """owner, places: where the owner's hashes occur more than once in all ``chunks``.

    ``chunks`` must be a stored table, as it is read more than once. Owners without such places are
    left out; one that was gathered twice is returned twice.
    """

    def settle(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row, answers = next(chunk.itertuples()), answers.sort_values("shard")
        flags = [_bits(bits, n) for bits, n in zip(answers["repeated"], answers["n"], strict=True)]
        repeated = np.concatenate([np.empty(0, bool), *flags])[_unpacked(row.which, np.int32)]
        owner = np.repeat(np.arange(len(row.owners)), np.asarray(row.sizes, np.int64))[repeated]
        own, first = np.unique(owner, return_index=True)
        places = np.split(_unpacked(row.places, np.int32)[repeated], first[1:]) if len(own) else []
        return pd.DataFrame({"owner": [row.owners[i] for i in own], "places": places}, dtype=object)

    answers = _questions(chunks).groupBy("shard").applyInPandas(_answer, "shard long, chunk string, repeated binary, n long")
    kind = chunks.schema["owners"].dataType.elementType.simpleString()
    meeting = chunks.select("chunk", "owners", "sizes", "places", "which").groupBy("chunk").cogroup(answers.groupBy("chunk"))
    return meeting.applyInPandas(settle, f"owner {kind}, places array<int>")
