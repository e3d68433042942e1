"""Cutting texts where a byte-level BPE tokenizer always cuts them, so that pieces can be encoded once and reused.

Byte-level BPE splits a text by a fixed pattern before it merges anything, and that
pattern never joins a non-space character to white space after it. A run of white space
with the word that follows can therefore be encoded alone. Special tokens inside a text
are cut out first, as the tokenizer does.

A piece is named by a key: a word after one space, by far the most common piece, by the word
itself; any other piece by its whole text after ``MARK``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import regex
from tokenizers import Tokenizer

MARK = "\uffff"
#: Unicode white space, which the tokenizers' pattern means by its space class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_RUN = re.compile(f"[{SPACE}] ")
#: The pattern by which byte-level BPE splits a text, and the end of the letters on which all Unicode versions agree.
_SPLIT = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LATIN_END = "\u0250"
_PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def load(path: str) -> tuple[Tokenizer, re.Pattern | None]:
    """The tokenizer, without truncation or padding, and a pattern of its special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    with open(path, encoding="utf-8") as f:
        settings = json.load(f)
    if (settings.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or settings.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = sorted((re.escape(t["content"]) for t in settings.get("added_tokens", [])), key=len, reverse=True)
    return tokenizer, re.compile(f"({'|'.join(special)})") if special else None


def keys(text: str, special: re.Pattern | None) -> list[str]:
    """The pieces of a text, in order, by their keys."""
    if not text:
        return []
    if MARK in text:
        return [MARK + text]
    if special and special.search(text):
        parts = special.split(text)
        return [k for i, part in enumerate(parts) for k in ([MARK + part] if i % 2 else keys(part, None))]
    if _SPACE_RUN.search(text):
        return [p[1:] if p[0] == " " else MARK + p for p in _PIECE.findall(text)]
    words = text.split(" ")
    words[0] = MARK + words[0]
    return words


def piece(key: str) -> str:
    """The text that a key names."""
    return key[1:] if key[:1] == MARK else " " + key


def cut(key: str) -> list[str]:
    """The keys of the parts that the tokenizer splits a piece into; the piece's own where that is not certain."""
    if not key or key.isalpha() or max(key[1:], default="") >= _LATIN_END or "<" in key:  # a special token may start so
        return [key]
    return [p[1:] if p[0] == " " and len(p) > 1 else MARK + p for p in _SPLIT.findall(piece(key))]


def encoded(names: list[str], encoder: Tokenizer, block: int = 1000) -> Iterator[tuple[str, bytes]]:
    """Each key with its piece's token ids, as little-endian unsigned 32-bit numbers.

    Words are encoded many at a time, a line each: a line break between letters is always a token of its own.
    """
    line_break = encoder.encode("\n", add_special_tokens=False).ids
    words = [k for k in names if k.removeprefix(MARK).isalpha()] if len(line_break) == 1 else []
    for i in range(0, len(words), block):
        part = words[i : i + block]
        ids = np.array(encoder.encode_batch_fast(["\n".join(map(piece, part))], add_special_tokens=False)[0].ids, "<u4")
        ends = [*np.flatnonzero(ids == line_break[0]).tolist(), len(ids)]
        raw, start = ids.tobytes(), 0
        for key, end in zip(part, ends, strict=True):
            yield key, raw[4 * start : 4 * end]
            start = end + 1
    others = list(set(names).difference(words))
    for key, found in zip(others, encoder.encode_batch_fast(list(map(piece, others)), add_special_tokens=False), strict=True):
        yield key, np.array(found.ids, "<u4").tobytes()
