import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlens.llm.packing import fill_window, pack_documents, padding, plan_windows
from spendlens.llm.tokens import ByteTokenizer, tokenizer_file


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def odd_texts():
    rng = random.Random(2)
    signs = "abcXYZ éßñçœ 019 '’  \x1c\x85_-²½ª日本🙂\t\r\n  's 'll don't <|endoftext|>"
    return ["".join(rng.choices(signs, k=rng.randint(1, 200))) for _ in range(300)]


def test_ids_equal_the_tokenizer_library(library):
    own = ByteTokenizer(tokenizer_file())
    special = ["a<|endoftext|>b", "a  <|endoftext|>  b", "<|endoftext|><|endoftext|>", "<|endoftext|"]
    for text in [*odd_texts(), *special, "", " ", "a" * 3000, "plain words, twice. plain words"]:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == library(text)


def test_words_never_seen_before_cost_little(library):
    own, rng = ByteTokenizer(tokenizer_file()), random.Random(8)

    def seconds(ids, texts):
        began = time.process_time()
        for text in texts:
            ids(text)
        return time.process_time() - began

    spent = []
    for _ in range(4):
        # Made-up words, so that next to none comes twice.
        texts = [" ".join("".join(rng.choices("etaoinshrdlu", k=8)) for _ in range(400)) for _ in range(50)]
        spent.append((seconds(own.ids, texts), seconds(library, texts)))
    assert 2 * min(mine for mine, _ in spent) < min(others for _, others in spent)


def test_every_id_is_packed_once(documents, library):
    rng = random.Random(3)
    texts = ["word " * rng.randint(0, 900) for _ in range(120)] + odd_texts()[:40] + [None, "", "long " * 9000]
    docs = documents([*enumerate(texts), (0, texts[0])])
    rows = pack_documents(docs).collect()
    ids = [[*library(t), 1] for t in texts]
    sequences, covered = {}, {}
    for r in rows:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(piece) == r["length"] and len(ids[r["doc_id"]]) == r["doc_tokens"]
        assert zlib.crc32(np.array(piece, "<u4").tobytes()) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        covered[r["doc_id"]] = covered.get(r["doc_id"], 0) + r["length"]
    assert covered == {i: len(x) * (1 + (i == 0)) for i, x in enumerate(ids)}
    padded = 0
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
        padded += padding(end, 2048)
    assert padded < 2048


def test_empty_table(documents):
    assert pack_documents(documents([])).collect() == []


def test_windows_are_filled_as_well_as_possible():
    rng = random.Random(4)
    for _ in range(200):
        left = {rng.randint(1, 40): rng.randint(1, 4) for _ in range(rng.randint(1, 7))}
        sums = {max(left)}
        for length, n in left.items():
            n -= length == max(left)
            sums = {s + length * k for s in sums for k in range(n + 1) if s + length * k <= 40}
        taken = fill_window(left, 40)
        assert all(n <= left[length] for length, n in taken.items())
        best = min(padding(s, 40) for s in sums)
        assert padding(sum(length * n for length, n in taken.items()), 40) == best
        placed = {}
        for times, own in plan_windows(left, 40):
            for length, n in own.items():
                placed[length] = placed.get(length, 0) + times * n
        assert placed == left
