"""Token ids of a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

# How the tokenizer splits text before merging bytes. The group holds all that needs no look ahead, so that a
# word is found in one pass and not by one attempt after another.
SPLIT = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable bytes stand for themselves,
    the others for letters from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """``ids(text)``: little-endian 32-bit ids as bytes.

    As in the library that the file is made for, special tokens that stand in a text get their own id.
    """

    def __init__(self, content: str):
        letters = _byte_letters()
        spec = json.loads(content)
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        words = ((word, rank) for word, rank in spec["model"]["vocab"].items() if word not in special)
        ranks = {bytes(letters[c] for c in word): rank for word, rank in words}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=1)
def byte_tokenizer(content: str) -> ByteTokenizer:
    """The tokenizer of a file's content, built once for all tasks that a process runs in turn."""
    return ByteTokenizer(content)
