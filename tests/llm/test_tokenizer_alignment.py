"""Alignment of two tokenizers against a plain count of links, over made-up texts."""

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm import tokenizer_alignment as ta
from ledgerlens.llm.pretokens import default_tokenizer


def plain(texts):
    """Per text: counts, and the groups' ids; links of every pair over all texts."""
    a = Tokenizer.from_file(default_tokenizer())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=ta.piece_tokenizer())
    _, _, bytes_a, bytes_b, *_ = ta.load(default_tokenizer(), ta.piece_tokenizer())
    found, links, held = [], collections.Counter(), collections.defaultdict(set)
    for n, text in enumerate(texts):
        groups, left = [], [[], []]
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            parts = [[table[i] for i in one] for table, one in zip((bytes_a, bytes_b), ids, strict=True)]
            if all(b"".join(p) == f" {text}".encode() for p in parts):
                queues = [list(zip(one, map(len, p), strict=True)) for one, p in zip(ids, parts, strict=True)]
                at = [0, 0]
                while any(queues):
                    side = 0 if at[0] <= at[1] and queues[0] else 1
                    token, size = queues[side].pop(0)
                    left[side].append(token)
                    at[side] += size
                    if at[0] == at[1]:
                        groups.append(left)
                        left = [[], []]
        pairs = [(x[-1], y[-1]) for x, y in groups]
        links.update(pairs)
        for pair in pairs:
            held[pair].add(n)
        found.append((groups, pairs))
    highest = collections.Counter()
    for (_, y), n in links.items():
        highest[y] = max(highest[y], n)
    rows = []
    for groups, pairs in found:
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        rows.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(pairs), sum(links[p] == highest[p[1]] for p in pairs), sum(links[p] for p in pairs), text))
    return rows, {(*p, len(held[p]), n) for p, n in links.items()}


ODD = [None, "", " ", "  two  spaces \n\n next ", "▁", "café Ça 世界 \U0001f600!", "<|endoftext|> </s> <s>", "\x00\x01", "a\r\nb\t \tc", "é Ａ", "͸ ᲀᲁ", "it's we'LL 1234567", "x" * 60_000]


@pytest.mark.parametrize("block", [3_000_000, 50])
def test_every_link_is_counted(spark, monkeypatch, block):
    monkeypatch.setattr(ta, "BLOCK_BYTES", block)
    random.seed(8)
    words = ["the", "of", "international", "Zug", "über", "d'eau", "12.5", "ciudad,", "qwrtzp", "\n", "再见", "end."]
    texts = ODD + [" ".join(random.choices(words, k=random.choice([1, 5, 60, 900]))) for _ in range(120)]
    table = spark.createDataFrame([(t, i // 2, 5) for i, t in enumerate(texts)], "text string, doc_id long, n_links int").repartition(3)
    got, pairs = ta.align(table, default_tokenizer(), ta.piece_tokenizer())
    want, links = plain(texts)
    assert sorted(map(tuple, got.collect())) == sorted((i // 2, *row) for i, row in enumerate(want))
    assert set(map(tuple, pairs.collect())) == links


def test_stored_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = plain([r["text"] for r in rows])[0]
    hashed = sorted((r["doc_id"], *w[:-1], hashlib.sha256(w[-1].encode()).hexdigest() if w[-1] else "") for r, w in zip(rows, want, strict=True))
    assert sorted(map(tuple, ta.aligned_documents(spark, sf001).collect())) == hashed


def test_no_documents(spark):
    got, pairs = ta.align(spark.createDataFrame([], "doc_id string, text string"), default_tokenizer(), ta.piece_tokenizer())
    assert got.count() == pairs.count() == 0
    assert os.path.exists(ta.piece_tokenizer())
