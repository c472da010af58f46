"""Language identification: words first, backing off to shorter and shorter character n-grams.

A word that the model knows scores its smoothed log frequency in each language. An unknown word scores
the mean log frequency of its longest character n-grams that the model knows: five letters, then
four, down to one. A text's language is the one with the highest sum over its words.

That sum says which language fits best, not whether any does. A text is recognised if its share of known words
comes near what the language's own texts have, which differs widely between languages and corpora.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

UNKNOWN = "und"
# Stands for all words together where words are counted.
ALL_WORDS = ""
WORD = re.compile(r"[^\W\d_]+")
MAX_GRAM = 5
SMOOTHING = 0.5
# The model is fitted on about this many labelled documents, drawn by a hash of their id, and as evenly from all
# languages as these have documents.
FIT_DOCUMENTS = 20_000
# Every language brings its most frequent words, so that a frequent language cannot crowd out a rare one:
# an equal part of so many words, but at least the smaller number.
WORDS, LEAST_WORDS = 50_000, 1000
# Unknown words whose n-grams a task remembers.
CACHED_WORDS = 200_000
# A recognised text has at least this part of its language's usual share of known words, after adding some
# known words to each text, so that a few rare words alone are never enough to tell.
LEAST_FAMILIAR, ADDED_WORDS = 0.5, 3


def words_of(text: str | None) -> list[str]:
    """Maximal runs of letters, lower-cased. Signs such as ``²`` that stand in a word are left out."""
    words = WORD.findall(text.lower()) if text else []
    if all(map(str.isalpha, words)):
        return words
    return [letters for word in words if (letters := "".join(filter(str.isalpha, word)))]


@dataclass
class LanguageModel:
    """Log frequencies ``scores``: a row per known word and per known n-gram, a column per language.

    ``occurs`` says which known words occur in which language, and ``usual`` which share of the words of
    another text in each language is expected to do so.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray
    occurs: np.ndarray
    usual: np.ndarray
    seen: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def backed_off(self, word: str) -> tuple[int, ...]:
        """Rows of the word's longest known n-grams; none if not even a letter of it is known."""
        rows = self.seen.get(word)
        if rows is None:
            padded, get, rows = f" {word} ", self.grams.get, ()
            for n in range(min(MAX_GRAM, len(padded)), 0, -1):
                found = [get(padded[i : i + n]) for i in range(len(padded) - n + 1)]
                rows = tuple(row for row in found if row is not None)
                if rows:
                    break
            if len(self.seen) < CACHED_WORDS:
                self.seen[word] = rows
        return rows

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its share of the probability, and whether the text is recognised as that language.

        A text without letters gets ``und``, 0 and False. A model without languages cannot tell, so that any text
        with letters gets ``und``, 0 and True.
        """
        words = words_of(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0, bool(words)
        rows = known = list(map(self.words.get, words))
        weights: list[float] = []
        if None in rows:
            unknown = [word for word, row in zip(words, rows, strict=True) if row is None]
            known = [row for row in rows if row is not None]
            rows = known.copy()
            weights = [1.0] * len(rows)
            for word in unknown:
                if own := self.backed_off(word):
                    rows.extend(own)
                    weights.extend([1 / len(own)] * len(own))
        score = np.array(weights) @ self.scores[rows] if weights else self.scores[rows].sum(axis=0)
        best = int(np.argmax(score))
        familiar = (np.count_nonzero(self.occurs[known, best]) + ADDED_WORDS) / (len(words) + ADDED_WORDS)
        recognised = bool(familiar >= LEAST_FAMILIAR * self.usual[best])
        return self.languages[best], float(1 / np.exp(score - score[best]).sum()), recognised


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    """Per language, with the same small frequency added in all, so that a rare one gains nothing by what it lacks."""
    totals = np.maximum(counts.sum(axis=0), 1)
    return np.log(counts / totals + SMOOTHING / totals.max())


def _even_shares(documents: dict[str, int], wanted: int) -> dict[str, float]:
    """Which part of each language's documents to draw for ``wanted`` in all: the rarest first give all they have."""
    shares = {}
    for i, (lang, n) in enumerate(sorted(documents.items(), key=lambda own: (own[1], own[0]))):
        drawn = min(n, max(1, wanted // (len(documents) - i)))
        shares[lang] = drawn / n
        wanted -= drawn
    return shares


def fit_languages(labelled: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """A model from ``labelled`` (doc_id, text, lang); rows without text or language are ignored.

    Every language in ``lang`` whose texts have words is learned. N-grams are counted over the known words. Ties for the last place
    among a language's words go to the smaller one in code-point order. With nothing to learn from, the model
    answers ``und`` to every text.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    documents = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    shares = [(lang, share * (1 << 30)) for lang, share in _even_shares(documents, fit_documents).items()]
    below = labelled.sparkSession.createDataFrame(shares, "lang string, below double")
    drawn = labelled.join(F.broadcast(below), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("below"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                own = Counter()
                for text in texts:
                    own.update(words_of(text))
                own[ALL_WORDS] = own.total()
                yield pd.DataFrame({"lang": lang, "word": list(own), "n": list(own.values())})

    words = drawn.mapInPandas(count, "lang string, word string, n long")
    words = words.groupBy("word", "lang").agg(F.sum("n").alias("n"))
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "word")).alias("place")
    words = words.select("*", place).groupBy("word").agg(
        F.min("place").alias("place"), F.collect_list(F.struct("lang", "n")).alias("counts")
    )
    # All words together are at least as many as any one of them, so they take the first place in every language.
    own_words = max(LEAST_WORDS, WORDS // max(1, len(documents)))
    all_words, *top = words.where(F.col("place") <= own_words + 1).orderBy("word").collect() or [None]
    languages = sorted(lang for lang, n in (all_words["counts"] if all_words else []) if n)
    column = {lang: i for i, lang in enumerate(languages)}
    tables: list[dict[str, np.ndarray]] = [{} for _ in range(MAX_GRAM + 1)]
    for row in top:
        counts = np.zeros(len(languages))
        for lang, n in row["counts"]:
            counts[column[lang]] = n
        tables[0][row["word"]] = counts
        padded = f" {row['word']} "
        for n in range(1, MAX_GRAM + 1):
            for i in range(len(padded) - n + 1):
                gram = padded[i : i + n]
                tables[n][gram] = tables[n][gram] + counts if gram in tables[n] else counts
    counts = np.array(list(tables[0].values())).reshape(len(top), len(languages))
    # Each word is judged by the others: one that occurs only once would be unknown without that occurrence.
    sizes = dict(all_words["counts"]) if all_words else {}
    usual = np.where(counts > 1, counts, 0).sum(axis=0) / np.array([sizes[lang] for lang in languages])
    names = [name for own in tables for name in own]
    scores = [_log_frequencies(np.array(list(own.values()))) for own in tables if own]
    rows = {name: len(tables[0]) + i for i, name in enumerate(names[len(tables[0]) :])}
    known = {name: i for i, name in enumerate(tables[0])}
    scores = np.concatenate(scores) if scores else np.zeros((0, 0))
    return LanguageModel(languages, known, rows, scores, counts > 0, usual)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: ``document`` (a struct of all its columns), ``lang_pred``, ``score``,
    ``recognised``.

    Only ``text`` is looked at. NULL texts and texts without a letter get ``und`` and score 0. ``score`` compares
    the languages with each other and nears 1 for any long text; ``recognised`` says whether the text
    is in ``lang_pred`` at all, or, if the model has learned no language, whether it has letters.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, recognised boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = sent.value
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang_pred", "score", "recognised"])

    return docs.select(F.struct("*").alias("document"), predict("text").alias("found")).select("document", "found.*")
