"""Remove every byte that a long enough repeated string covers, with a suffix array of phrases.

Sorting all suffixes of a corpus byte by byte moves many times its size. Instead, texts are cut where
a hash of 64 bytes is the smallest of all within a window of the repeated length. Equal strings of
that length are cut alike inside, so each holds a cut that occurs elsewhere too; text around other
cuts is settled at once. What remains becomes a string of phrases (hashes of the bytes from cut to
cut), whose suffixes are sorted by local minima. Adjacent suffixes show how many phrases are
repeated from each cut on, which settles all windows inside repeated phrases and gives one
representative for each class of equal ones. Only the ends of repeats, whose first or last phrase is
cut differently, are left: their windows are compared, one by one, with those representatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest as digest

from spendlens.llm.repeated_hashes import CHUNK, in_chunks, repeated_places
from spendlens.llm.storage import stored, stored_alone
from spendlens.llm.suffix_order import portions, string_ranks, with_neighbours

LENGTH, GRAM = 200, 64
FACTOR = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


def rolling_hashes(data: bytes, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, put together from halves."""
    have, power = LETTERS[np.frombuffer(data, np.uint8)], FACTOR
    done, total, size = None, 0, 1
    while True:
        if length & size:
            if done is None:
                done, total = have, size
            else:
                both = min(len(have) - total, len(done))
                shift = np.uint64(pow(FACTOR, size, 2**64))
                done = done[:both] * shift + have[total : total + both]
                total += size
        if total == length:
            break
        have, power = have[:-size] * np.uint64(power) + have[size:], power * power % 2**64
        size *= 2
    done = (done ^ (done >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return done ^ (done >> np.uint64(32))


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return values if size == width else best(values[: size - width], values[width - size :])


def cuts(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose hash is the smallest in some string of ``length`` bytes, and those hashes."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, width = rolling_hashes(data, GRAM), length - GRAM + 1
    least = np.pad(sliding(np.minimum, hashes, width), width - 1)
    places = np.flatnonzero(hashes == sliding(np.maximum, least, width))
    return places, hashes[places]


def _all_cuts(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = (pair for batch in batches for pair in zip(batch["key"], batch["text"], strict=True))
        yield from in_chunks((key, *cuts(text, length)) for key, text in texts)

    return docs.mapInPandas(find, CHUNK.format("binary"))


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """key, start, data, cuts, stretch: the text within ``length`` of cuts that occur more than once."""
    repeated = repeated_places(stored(_all_cuts(docs, length), "cuts"))
    kept = repeated.groupBy(F.col("owner").alias("key")).agg(F.first("places").alias("cuts"))

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, places in zip(batch["key"], batch["text"], batch["cuts"], strict=True):
                places = np.sort(places)
                for own in np.split(places, np.flatnonzero(np.diff(places) > 2 * length - GRAM) + 1):
                    start = max(0, own[0] - (length - GRAM))
                    rows.append((key, start, text[start : own[-1] + length], (own - start).tolist()))
            yield pd.DataFrame(rows, columns=["key", "start", "data", "cuts"])

    near = docs.join(kept, "key").mapInPandas(take, "key binary, start int, data binary, cuts array<int>")
    return near.withColumn("stretch", F.monotonically_increasing_id())


def _layout(data: bytes, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each phrase starts and how far its hash reaches: over the 64 bytes at the next cut."""
    starts = np.unique(np.concatenate([[0], places]))
    return starts, np.concatenate([starts[1:] + GRAM, [len(data)]]).clip(max=len(data))


def _phrases(stretches: DataFrame, length: int) -> DataFrame:
    """stretch, symbols, grams, touched: hashes of all phrases of a stretch and of the first bytes of each, and
    how many phrases the windows that start in each touch.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for stretch, data, places in zip(batch["stretch"], batch["data"], batch["cuts"], strict=True):
                starts, reach = _layout(data, places, length)
                symbols = [digest(data[a:b]) >> 1 for a, b in zip(starts.tolist(), reach.tolist(), strict=True)]
                grams = [digest(data[a : a + GRAM]) >> 1 for a in starts.tolist()]
                last = np.searchsorted(reach, np.append(starts[1:], len(data)) - 1 + length)
                touched = np.minimum(last + 1, len(starts)) - np.arange(len(starts))
                rows.append((stretch, symbols, grams, touched))
            yield pd.DataFrame(rows, columns=["stretch", "symbols", "grams", "touched"])

    schema = "stretch long, symbols array<long>, grams array<long>, touched array<int>"
    return stretches.select("stretch", "data", "cuts").mapInPandas(cut, schema)


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """rank, stretch, nth, gram, ahead: a row for each phrase, with all phrases that its windows touch."""
    for batch in batches:
        for portion in portions(batch["symbols"].value_lengths().to_numpy()):
            some = batch.slice(*portion)
            symbols, grams, touched, ranks = (some[c].flatten() for c in ("symbols", "grams", "touched", "ranks"))
            sizes = some["symbols"].value_lengths().to_numpy()
            nth = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ends = np.cumsum(touched.to_numpy(), dtype=np.int64)
            offsets = np.concatenate([[0], ends])
            which = np.arange(offsets[-1]) + np.repeat(np.arange(len(symbols)) - offsets[:-1], touched.to_numpy())
            ahead = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), symbols.take(pa.array(which)))
            stretch = pa.array(np.repeat(some["stretch"].to_numpy(), sizes))
            yield pa.RecordBatch.from_arrays([ranks, stretch, pa.array(nth, pa.int32()), grams, ahead], ["rank", "stretch", "nth", "gram", "ahead"])


def _repeated_phrases(phrases: DataFrame) -> DataFrame:
    """stretch, shared: per phrase (nth, before, after, open).

    ``before`` and ``after``: how many phrases its suffix shares with the suffix sorted just before it and
    just after it. ``open``: its first bytes also occur near windows that these numbers leave open.
    """
    phrases = stored(phrases, "phrases")
    ranks = string_ranks(phrases.select(F.col("stretch").alias("owner"), "symbols"))
    ranked = phrases.join(ranks.withColumnRenamed("owner", "stretch"), "stretch")
    ranked = ranked.mapInArrow(_one_by_one, "rank long, stretch long, nth int, gram long, ahead array<long>")
    ranked = with_neighbours(ranked, "rank", 1, previous=("ahead", -1), next=("ahead", 1))

    def shared(other: str):
        equal = F.zip_with("ahead", other, lambda a, b: F.coalesce(a == b, F.lit(False)))
        first = F.coalesce(F.array_position(equal, False), F.lit(1))
        return F.when(first == 0, F.size("ahead")).otherwise(first - 1).cast("int")

    columns = [F.size("ahead").alias("touched"), shared("previous").alias("before"), shared("next").alias("after")]
    ranked = stored(ranked.select("stretch", "nth", "gram", *columns), "shared-phrases")
    unsettled = ranked.where(F.greatest("before", "after") < F.col("touched"))
    near = unsettled.select("stretch", F.explode(F.sequence("nth", F.col("nth") + F.col("touched"))).alias("nth")).distinct()
    grams = ranked.join(near, ["stretch", "nth"]).select("gram").distinct().withColumn("open", F.lit(True))
    ranked = ranked.join(grams, "gram", "left")
    return ranked.groupBy("stretch").agg(F.sort_array(F.collect_list(F.struct("nth", "before", "after", "open"))).alias("shared"))


def _windows(stretches: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """Chunks of single windows to compare by hash, each with ``runs`` of windows known to be repeated."""

    columns = ["stretch", "start", "data", "cuts", "shared"]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = []

        def unsettled() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            for stretch, start, data, places, own in (row for batch in batches for row in zip(*(batch[c] for c in columns), strict=True)):
                if len(data) < length:
                    continue
                starts, reach = _layout(data, places, length)
                windows = np.arange(len(data) - length + 1)
                first = np.searchsorted(starts, windows, side="right") - 1
                needed = np.searchsorted(reach, windows + length) - first + 1
                before, after = (np.array([s[c] for s in own])[first] for c in ("before", "after"))
                repeated = np.concatenate([[False], np.maximum(before, after) >= needed, [False]])
                edges = np.flatnonzero(repeated[1:] != repeated[:-1])
                ends = start + edges[1::2] - 1 + length
                runs.extend((stretch, a, b) for a, b in zip((start + edges[::2]).tolist(), ends.tolist(), strict=True))
                # Equal windows hold the same cut. Of equal runs of phrases, only the first in suffix order
                # shows its windows, and only around cuts that are near an open window.
                marks = np.zeros(len(data) + 1, bool)
                marks[starts] = [bool(s["open"]) for s in own]
                marks = marks[: len(data) - GRAM + 1]
                if marks.any():
                    shown = np.flatnonzero((before < needed) & sliding(np.maximum, marks, length - GRAM + 1))
                    yield stretch, start + shown, rolling_hashes(data, length)[shown]

        for chunk in in_chunks(unsettled()):
            yield chunk.assign(runs=[runs.copy()])
            runs.clear()

    joined = stretches.join(shared, "stretch").select(*columns)
    return joined.mapInPandas(judge, CHUNK.format("long") + ", runs array<struct<stretch: long, start: int, end: int>>")


def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """key, starts, ends: everything in each text that is repeated, in overlapping pieces."""
    stretches = stored_alone(lambda: _stretches(texts, length), "stretches")
    shared = stored_alone(lambda: _repeated_phrases(_phrases(stretches, length)), "repeated-phrases")
    found = stored(_windows(stretches, shared, length), "windows")
    ends = F.transform("places", lambda start: start + length)
    single = repeated_places(found).select(F.col("owner").alias("stretch"), F.col("places").alias("starts"), ends.alias("ends"))
    runs = found.select(F.inline("runs")).select("stretch", F.array("start").alias("starts"), F.array("end").alias("ends"))
    lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends")]
    spans = runs.unionByName(single).groupBy("stretch").agg(*lists)
    return spans.join(stretches.select("stretch", "key"), "stretch").groupBy("key").agg(*lists)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove all bytes covered by a string of ``length`` bytes that starts anywhere else as well.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns doc_id, n_bytes, n_removed,
    n_spans and ``kept`` (the remaining bytes). Texts count as UTF-8, NULL as empty; strings lie within
    one text and may overlap. Repeated rows are copies of each other and lose all they share. ``length``
    must exceed 64.
    """
    # Equal rows share a key; each still contributes its own strings, so they count as copies.
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), text)))
    texts = docs.select("doc_id", text.cast("binary").alias("text"), key.alias("key"))
    spans = stored_alone(lambda: _repeated_spans(texts.select("key", "text"), length), "repeated-spans")

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, a, b in zip(texts, starts, ends, strict=True):
            if a is None:
                out.append((0, 0, text))
                continue
            change = np.bincount(a, minlength=len(text) + 1) - np.bincount(b, minlength=len(text) + 1)
            gone = np.cumsum(change)[:-1] > 0
            spans = np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]]))
            out.append((gone.sum(), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    joined = texts.join(spans, "key", "left")
    result = joined.select("doc_id", F.length("text").cast("long").alias("n_bytes"), without("text", "starts", "ends").alias("result"))
    return result.select("doc_id", "n_bytes", "result.*")
