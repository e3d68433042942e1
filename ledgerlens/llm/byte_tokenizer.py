"""A byte-level BPE tokenizer, read from its file, with a faster library for the texts on which both agree."""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Characters of whose kind all Unicode versions agree, so that both libraries cut them alike.
_SETTLED = re.compile("[\0-ɏ‐-‧ぁ-ゖァ-ヺ一-龥]*")
_SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer stretches without a change from text to white space or back are left to the exact library.
_LONG_STRETCH = re.compile(r"\S{50000}|\s{50000}")


class ByteTokenizer:
    """Ids of a text without begin or end tokens, and the bytes of each id.

    With ``plain`` the names of special tokens inside a text are ordinary text, else they are these tokens.
    """

    def __init__(self, path: str, plain: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        if (settings.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or settings.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = plain
        self.exact.no_truncation()
        self.exact.no_padding()
        special = {t["id"]: t["content"] for t in settings["added_tokens"]}
        self.names = [] if plain else [*special.values()]
        # Bytes without a printable character of their own are written as those from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)).difference(shown)))}
        vocabulary = settings["model"]["vocab"]
        self.bytes = [b""] * (1 + max([*special, *vocabulary.values()]))
        for token, i in vocabulary.items():
            if i not in special:
                self.bytes[i] = bytes(map(byte.__getitem__, token))
        # Where merges come in the order of ids, merging the least id first gives the same tokens, faster.
        merges = (m if isinstance(m, str) else " ".join(m) for m in settings["model"]["merges"])
        merged = [vocabulary[m.replace(" ", "")] for m in merges]
        self.fast = None
        if merged == sorted(merged):
            ranks = {b: i for i, b in enumerate(self.bytes) if b}
            self.fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if self.fast and _SETTLED.fullmatch(text) and not _LONG_STRETCH.search(text) and not any(name in text for name in self.names):
            return self.fast.encode_to_numpy(text)
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def load(path: str, plain: bool = False) -> ByteTokenizer:
    return ByteTokenizer(path, plain)
