"""Word counts, token counts and packing against plain Python and the tokenizers library."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, odd_documents
from winscore.llm import host_rules, sequence_packing, token_counts
from winscore.llm.sequence_packing import plan_packing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_counts(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    places: dict[tuple[str, ...], list[int]] = {}
    for k in range(len(words) - 2):
        places.setdefault(tuple(words[k : k + 3]), []).append(k)
    covered = {k + j for found in places.values() if len(found) > 1 for k in found for j in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_word_counts_equal_plain_python(spark):
    rows = [*odd_documents(), (20, "a b\na b\n\n a b\n#x# é", "d")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "n_words")
    judged = host_rules.judge_documents(docs.withColumnRenamed("n_words", "source")).collect()
    assert len(judged) == len(rows)
    for r in judged:
        assert tuple(r[c] for c in host_rules.COUNTS) == expected_counts(r["text"] or "")
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_a_bad_host_loses_all_documents_and_a_small_one_does_not(spark):
    good, bad = odd_documents()[0][1], "too short"
    rows = [(k, good if k % 50 == 0 else bad, "bad") for k in range(400)]
    rows += [(1000 + k, good, "good") for k in range(400)] + [(2000, bad, "tiny"), (2001, good, "tiny")]
    kept = {r["doc_id"] for r in host_rules.keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {*range(1000, 1400), 2001}


def test_own_columns_of_the_input_survive_filtering(spark):
    docs = spark.createDataFrame([(1, odd_documents()[0][1], "a", "mine")], SCHEMA + ", kept string")
    assert host_rules.keep_good_documents(docs).collect() == docs.collect()


def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    extra = [(30, "it's   spaced \n\n out  ", "x"), (31, "aaaaaaaaa !!!??? 12345", "x"), (32, "a\x1cb c  d", "x")]
    docs = spark.createDataFrame([*odd_documents(), *extra], SCHEMA)
    for r in token_counts.add_token_counts(docs, vocabulary("byte_bpe_50k.json")).collect():
        text = r["text"] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_tokens"], r["n_bytes"], r["over_limit"]) == (n, len(text.encode()), n > 512), text[:40]


def test_packing_is_gapless_and_keeps_every_token(spark):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    packed = sequence_packing.pack_documents(docs, vocabulary("word_bpe_49k.json")).collect()
    expected = []
    for doc_id, text, _ in odd_documents():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(doc_id, k // 4096, k, len(ids[k : k + 4096]), zlib.crc32(ids[k : k + 4096].tobytes())) for k in range(0, len(ids), 4096)]
    order = lambda rows: sorted(rows, key=str)
    assert order(tuple(r)[:5] for r in packed) == order(expected)
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 4096


def test_plan_equals_best_fit_decreasing_piece_by_piece():
    draw = np.random.default_rng(5)
    lengths = sorted(draw.integers(1, 101, 400).tolist(), reverse=True)
    rooms: list[int] = []
    for n in lengths:
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - n)
        else:
            rooms.append(100 - n)
    plan = plan_packing({n: lengths.count(n) for n in set(lengths)}, 100)
    used: dict[int, int] = {}
    for n, steps in plan.items():
        for k, (first, each, sequence, _) in enumerate(steps):
            last = steps[k + 1][0] if k + 1 < len(steps) else lengths.count(n)
            for i in range(last - first):
                used[sequence + i // each] = used.get(sequence + i // each, 0) + n
    assert sorted(100 - u for u in used.values()) == sorted(rooms)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert host_rules.judge_documents(empty).isEmpty()
    assert token_counts.add_token_counts(empty, vocabulary("byte_bpe_50k.json")).isEmpty()
    assert sequence_packing.pack_documents(empty, vocabulary("word_bpe_49k.json")).isEmpty()
