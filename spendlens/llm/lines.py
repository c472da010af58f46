"""Drop lines that many documents share, with counts that can be taken back.

The state of the corpus is an exact table of how many documents hold each line, and one cuckoo filter
per shard over the lines that are common just now. Adding or removing documents adds to or subtracts
from the counts and moves only those lines in or out of the filters that become common or stop being
so. A document's lines are first looked up in the filters; only what they let through is joined with
the exact table, so nearly all lines are settled without a shuffle and no decision rests on a filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest as digest

from spendlens.llm.line_filter import CuckooFilter
from spendlens.llm.storage import stored

MIN_DOCS = 10
SHARDS = 64
SPACE = b" \t\n\x0b\f\r"
# Filters up to this size in all are sent to every executor; beyond it, all lines are joined.
MAX_FILTER_BYTES = 64 << 20


@dataclass
class LineState:
    """``counts``: key, docs (exact). ``filters``: shard, filter (over keys in ``min_docs``)."""

    counts: DataFrame
    filters: DataFrame
    min_docs: int


def line_keys(text: bytes | None) -> list[bytes]:
    """Per line of UTF-8 ``text``: a 128-bit hash of the line without surrounding ASCII white space and
    with A-Z lower-cased; empty for lines that are then empty."""
    lines = (line.strip(SPACE) for line in (text or b"").lower().split(b"\n"))
    return [digest(line) if line else b"" for line in lines]


def _document_counts(docs: DataFrame) -> DataFrame:
    """key, docs: in how many rows of ``docs`` each line stands."""

    @F.pandas_udf("array<binary>")
    def distinct_keys(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list({*line_keys(text)} - {b""}))

    keys = docs.select(F.explode(distinct_keys(F.col("text").cast("binary"))).alias("key"))
    return keys.groupBy("key").agg(F.count("*").alias("docs"))


def _shard() -> Column:
    """Shard of a key: its first byte, modulo the number of shards."""
    return F.conv(F.hex(F.substring("key", 1, 1)), 16, 10).cast("long") % SHARDS


def _hashes(keys: pd.Series | list[bytes]) -> np.ndarray:
    """The second half of each key as a number, for the filters."""
    return np.frombuffer(b"".join(keys), np.uint64)[1::2]


def _build(keys: pd.DataFrame) -> pd.DataFrame:
    """One shard's filter from all its common keys."""
    hashes, room = _hashes(keys["key"]), len(keys)
    while not (made := CuckooFilter.sized_for(room)).insert(hashes):
        room *= 2
    return pd.DataFrame({"shard": [keys["shard"].iloc[0]], "filter": [made.to_bytes()]})


def _filters(counts: DataFrame, min_docs: int) -> DataFrame:
    common = counts.where(F.col("docs") >= min_docs).select(_shard().alias("shard"), "key")
    return common.groupBy("shard").applyInPandas(_build, "shard long, filter binary")


def new_state(docs: DataFrame, min_docs: int = MIN_DOCS) -> LineState:
    """The state after adding ``docs`` (any columns besides ``text``) to an empty corpus."""
    counts = stored(_document_counts(docs), "line-counts")
    return LineState(counts, stored(_filters(counts, min_docs), "line-filters"), min_docs)


def add_documents(state: LineState, docs: DataFrame) -> LineState:
    """The state with ``docs`` added; every row counts as one document."""
    return _changed(state, docs, 1)


def remove_documents(state: LineState, docs: DataFrame) -> LineState:
    """The state as if ``docs``, which were added earlier, had never been there."""
    return _changed(state, docs, -1)


def _changed(state: LineState, docs: DataFrame, sign: int) -> LineState:
    change = _document_counts(docs).select("key", F.lit(0).alias("old"), (F.col("docs") * sign).alias("by"))
    old = state.counts.select("key", F.col("docs").alias("old"), F.lit(0).alias("by"))
    both = old.unionByName(change).groupBy("key").agg(F.sum("old").alias("old"), F.sum("by").alias("by"))
    both = stored(both.withColumn("docs", F.col("old") + F.col("by")), "line-changes")
    counts = both.where("docs > 0").select("key", "docs")
    was, now = F.col("old") >= state.min_docs, F.col("docs") >= state.min_docs
    moved = both.where(was != now).select(_shard().alias("shard"), "key", now.alias("add"))

    def update(filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        shard = (filters if len(filters) else keys)["shard"].iloc[0]
        kept = CuckooFilter.from_bytes(filters["filter"].iloc[0]) if len(filters) else CuckooFilter.sized_for(len(keys))
        kept.delete(_hashes(keys["key"][~keys["add"]]))
        fits = kept.insert(_hashes(keys["key"][keys["add"]]))
        return pd.DataFrame({"shard": [shard], "filter": [kept.to_bytes() if fits else None]})

    grouped = state.filters.groupBy("shard").cogroup(moved.groupBy("shard"))
    filters = stored(grouped.applyInPandas(update, "shard long, filter binary"), "line-filters")
    full = filters.where("filter is null").select("shard")
    rebuilt = _filters(counts.join(F.broadcast(full), _shard() == full["shard"], "left_semi"), state.min_docs)
    return LineState(counts, filters.where("filter is not null").unionByName(rebuilt), state.min_docs)


def _looked_up(docs: DataFrame, state: LineState) -> DataFrame:
    """doc_id, key: lines that the filters let through; all lines if the filters are too large to send."""
    size = state.filters.agg(F.sum(F.length("filter"))).first()[0] or 0
    small = size <= MAX_FILTER_BYTES
    filters = {r["shard"]: bytes(r["filter"]) for r in state.filters.collect()} if small else None
    sent = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("array<binary>")
    def maybe_common(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = {shard: CuckooFilter.from_bytes(data) for shard, data in (sent.value or {}).items()}
        for texts in batches:
            keys = [list({*line_keys(text)} - {b""}) for text in texts]
            if sent.value is not None:
                flat = [key for own in keys for key in own]
                hashes, shards = _hashes(flat), np.array([key[0] % SHARDS for key in flat], np.int64)
                found = np.zeros(len(flat), bool)
                for shard in known.keys() & {*shards.tolist()}:
                    own = shards == shard
                    found[own] = known[shard].contains(hashes[own])
                flags = iter(found.tolist())
                keys = [[key for key in own if next(flags)] for own in keys]
            yield pd.Series(keys, index=texts.index, dtype=object)

    return docs.select("doc_id", F.explode(maybe_common(F.col("text").cast("binary"))).alias("key"))


def drop_common_lines(docs: DataFrame, state: LineState) -> DataFrame:
    """Remove all lines that at least ``min_docs`` documents of ``state`` hold.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row: ``document`` (a struct of
    all its columns), ``kept`` (the other lines, joined by a line feed), ``n_lines`` and
    ``n_dropped``. A NULL or empty text is one empty line; empty lines are never common. Repeated
    document ids are allowed: a line is common or not whatever document it stands in.
    """
    common = state.counts.where(F.col("docs") >= state.min_docs).select("key")
    hits = _looked_up(docs, state).join(common, "key", "left_semi")
    hits = hits.groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_set("key").alias("hits"))

    @F.pandas_udf("kept string, n_lines long, n_dropped long")
    def without(texts: pd.Series, hits: pd.Series) -> pd.DataFrame:
        out = []
        for text, common_keys in zip(texts, hits, strict=True):
            lines = kept = (text or b"").split(b"\n")
            if common_keys is not None:
                bad = set(common_keys)
                kept = [line for line, key in zip(lines, line_keys(text), strict=True) if key not in bad]
            out.append((b"\n".join(kept).decode(errors="replace"), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["kept", "n_lines", "n_dropped"])

    joined = docs.select(F.struct("*").alias("document"))
    joined = joined.join(hits, F.col("document.doc_id").eqNullSafe(F.col("hit_id")), "left")
    result = without(F.col("document.text").cast("binary"), "hits")
    return joined.select("document", result.alias("result")).select("document", "result.*")
