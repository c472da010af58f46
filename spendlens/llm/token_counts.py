"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a text; for each position, dynamic
programming keeps the best score up to there and the number of pieces on the way. Ties go to the
path whose last piece is longest, as in the unigram tokenizers themselves. No piece continues past a
space, so every stretch from one space to the next is settled once and then remembered.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
STRETCH = re.compile(f"{SPACE}+[^{SPACE}]*")
# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
CACHED_STRETCHES = 300_000


def unigram_vocabulary(name: str = "piece_bpe_32k.model", folder: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores from a tokenizer file in ``folder`` (default: the one TOKENIZER_DIR names).

    The file lists pieces by falling frequency and holds no probabilities, so the piece of rank r scores
    -ln(r + 1), after Zipf's law, in steps of 1/1024: such sums are exact, and ties real.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    plain.sort(key=lambda i: (-model.get_score(i), i))
    return [(model.id_to_piece(i), -round(math.log(rank + 2) * 1024) / 1024) for rank, i in enumerate(plain)]


@dataclass
class PieceCounter:
    """Counts of pieces; characters outside the vocabulary count one token for each UTF-8 byte."""

    vocabulary: list[tuple[str, float]]

    def __post_init__(self):
        self.pieces = ahocorasick.Automaton()
        for piece, score in self.vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        if self.vocabulary:
            self.pieces.make_automaton()
        self.unknown = min((score for _, score in self.vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.known = {piece for piece, _ in self.vocabulary if len(piece) == 1}
        self.crossing = any(SPACE in piece.lstrip(SPACE) for piece, _ in self.vocabulary)
        self.seen: dict[str, tuple[int, float]] = {}

    def best(self, text: str) -> tuple[int, float]:
        """Pieces and score of the best path through ``text``."""
        scores, counts = [-math.inf] * len(text) + [0.0], [0] * (len(text) + 1)  # the last is position -1
        matches = self.pieces.iter(text) if self.vocabulary else iter(())
        match = next(matches, None)
        for end, letter in enumerate(text):
            best, count = -math.inf, 0
            while match and match[0] == end:  # longest first
                length, score = match[1]
                if (total := scores[end - length] + score) > best:
                    best, count = total, counts[end - length] + 1
                match = next(matches, None)
            if letter not in self.known and (total := scores[end - 1] + self.unknown) > best:
                best, count = total, counts[end - 1] + len(letter.encode())
            scores[end], counts[end] = best, count
        return counts[len(text) - 1], scores[len(text) - 1]

    def count(self, text: str | None) -> tuple[int, float]:
        """Tokens and score of a text; 0 and 0.0 for NULL or an empty text."""
        if not text:
            return 0, 0.0
        text = SPACE + text.replace(" ", SPACE)
        tokens, total, seen = 0, 0.0, self.seen
        for stretch in [text] if self.crossing else STRETCH.findall(text):
            found = seen.get(stretch)
            if found is None:
                found = self.best(stretch)
                if len(seen) < CACHED_STRETCHES:
                    seen[stretch] = found
            tokens += found[0]
            total += found[1]
        return tokens, total


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]] | None = None) -> DataFrame:
    """doc_id, n_tokens, score for every row of ``docs`` (doc_id, text; other columns are ignored)."""
    sent = docs.sparkSession.sparkContext.broadcast(unigram_vocabulary() if vocabulary is None else vocabulary)

    @F.pandas_udf("n_tokens long, score double")
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(sent.value)
        for batch in texts:
            yield pd.DataFrame([counter.count(text) for text in batch], columns=["n_tokens", "score"])

    return docs.select("doc_id", counts("text").alias("found")).select("doc_id", "found.*")
