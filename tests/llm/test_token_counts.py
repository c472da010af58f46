import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from spendlens.llm.token_counts import PieceCounter, count_tokens, unigram_vocabulary


def library(vocabulary):
    """The same vocabulary in the tokenizer library, with bytes for unknown characters."""
    byte_pieces = [(f"<0x{b:02X}>", -1e6) for b in range(256)]
    lowest = min(score for _, score in vocabulary)
    model = models.Unigram([*vocabulary, *((p, lowest) for p, _ in byte_pieces), ("<unk>", lowest)], len(vocabulary) + 256, True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    return tokenizer


@pytest.mark.parametrize("vocabulary", [None, [("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("▁", -1.0), ("▁a", -2.0), ("bb", -1.5)]])
def test_counts_equal_the_tokenizer_library(vocabulary):
    vocabulary = vocabulary or unigram_vocabulary()
    rng, own, other = random.Random(1), PieceCounter(vocabulary), library(vocabulary)
    texts = ["".join(rng.choices(["ab", "a", "b", " ", "the ", "ing", "é", "日", "🙂", "\n", "  "], k=rng.randint(1, 60))) for _ in range(400)]
    for text in [*texts, "plain words in a row", "x" * 3000, " "]:
        if text.startswith("▁") or text.startswith(" "):
            text = "a" + text
        assert own.count(text)[0] == len(other.encode(text, add_special_tokens=False).ids), text


def test_odd_rows(documents):
    docs = documents([(1, None), (2, ""), (2, ""), (None, "word")]).selectExpr("*", "0 as n_tokens", "1 as score")
    got = sorted((r["doc_id"] or 0, r["n_tokens"]) for r in count_tokens(docs).collect())
    assert got == [(0, 1), (1, 0), (2, 0), (2, 0)]
    assert count_tokens(documents([])).collect() == []
