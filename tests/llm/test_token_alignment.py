"""Token alignment against links and groups found byte by byte."""

from __future__ import annotations

import functools
import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tests.llm.rows import SCHEMA, odd_documents, prose
from tokenizers import Tokenizer
from winscore.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(lengths: list[int]) -> list[tuple[int, int]]:
    ends = [sum(lengths[: k + 1]) for k in range(len(lengths))]
    return list(zip([0, *ends], ends))


@functools.cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    return a, b


def plain_tokens(text: str) -> tuple[list, list] | None:
    """(id, first byte, last byte) of both tokenizers' tokens by the libraries themselves."""
    a, b = libraries()
    value = {s: i for i, s in enumerate(token_alignment.byte_symbols())}
    encoded = a.encode(f" {text}", add_special_tokens=False)
    bytes_a = [bytes(value[c] for c in t) for t in encoded.tokens]
    ids_b = b.encode(text)
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, b.encode(text, out_type=str))]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return None
    return [(i, *s) for i, s in zip(encoded.ids, spans([len(x) for x in bytes_a]))], [(i, *s) for i, s in zip(ids_b, spans([len(x) for x in bytes_b]))]


def expected(texts: list[str | None]) -> list[tuple]:
    rows, counts = [], Counter()
    for text in texts:
        if (tokens := plain_tokens(text or "")) is None:
            rows.append(None)
            continue
        a, b = tokens
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        groups, ends = [], sorted({e for *_, e in a} & {e for *_, e in b})
        for start, end in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s < end) for side in (a, b)))
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    return [(0, 0, 0, 0, 0, 0, "") if r is None else (*r[:3], len(r[3]), sum(counts[x] == best[x[1]] for x in r[3]), sum(counts[x] for x in r[3]), r[4]) for r in rows]


def test_alignment_equals_byte_by_byte_search(spark):
    rows = [r for r in odd_documents() if len(r[1] or "") < 2000]
    rows += [(50 + k, t, "a") for k, t in enumerate(("a▁b", " ", "  two  gaps ", "<|endoftext|> <s> <0x41>", "naïve Ünïcode 日本 \x00 🙂́", "word" * 60))]
    rows += [(70 + k, f"{prose(k % 4, 30)} {k}", "a") for k in range(8)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", n_a long, chunk string").repartition(3)
    got = token_alignment.align_documents(docs, *FILES)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(str, got.collect())) == sorted(map(str, (type(got.first())(doc_id=r[0], **dict(zip(got.columns[1:], e))) for r, e in zip(rows, expected([r[1] for r in rows])))))


def test_walkers_in_stretches_find_every_link_once(monkeypatch):
    monkeypatch.setattr(token_alignment, "STRETCH", 3)
    draw = np.random.default_rng(1)
    texts = [(np.unique(np.append(draw.integers(1, n, n // 3), n)), np.unique(np.append(draw.integers(1, n, n // 2), n))) for n in (2, 40, 90, 7)]
    shift = np.cumsum([0, 2, 40, 90])
    a, b = (np.concatenate([t[k] + s for t, s in zip(texts, shift)]) for k in (0, 1))
    link_a, link_b, cut_a, cut_b = token_alignment.walk(a, b, np.array([len(t[0]) for t in texts]))
    starts = [np.concatenate(([0], x[:-1])) for x in (a, b)]
    links = [(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]]
    assert sorted(zip(link_a, link_b)) == links
    assert a[cut_a].tolist() == b[cut_b].tolist() == sorted(set(a) & set(b))


def test_long_runs_of_one_kind():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        pair = token_alignment.TokenizerPair(a.read(), b.read())
    texts = [" " * 200_000 + "x", "y" * 200_000, "\n" * 6000]
    columns, pairs, totals = token_alignment.align(texts, pair)
    assert all(columns["n_links"] >= columns["n_a"]) and totals.sum() == columns["n_links"].sum()
    assert pair.slow_a.encode(f" {texts[1]}").ids == pair._encode_a(f" {texts[1]}")


def test_no_documents(spark):
    assert token_alignment.align_documents(spark.createDataFrame([], SCHEMA), *FILES).isEmpty()
