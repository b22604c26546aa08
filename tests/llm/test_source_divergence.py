"""Divergence between sources against whole-number arithmetic over all terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from tests.llm.rows import prose
from winscore.llm import source_divergence

SCHEMA = "text string, lang string, source string, term long, _part string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows: list[tuple]) -> set[tuple]:
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = set()
    for lang, documents in seen.items():
        kept = [t for t, n in documents.items() if n >= source_divergence.MIN_DOCUMENTS]

        def shares(count: Counter) -> dict[str, int]:
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (n + len(kept)) for t in kept}

        own = {s: shares(c) for (g, s), c in counts.items() if g == lang}
        all_of_lang = shares(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        for s, p in own.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in own.items() if o != s]
            terms = [(t, (p[t] - all_of_lang[t]) ** 2 // all_of_lang[t]) for t in kept if counts[lang, s][t] and p[t] > all_of_lang[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))
                limit = source_divergence.TOP_TERMS if part == "term" else len(ranked)
                out |= {(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(ranked[:limit])}
    return out


def invented_rows() -> list[tuple]:
    rows = [(prose(k, 40 + 5 * k), "ab"[k % 2], f"s{k % 5}", k, "x") for k in range(60)]
    long_terms = " ".join(c * n for c in "abÄ" for n in (1, 7, 8, 9, 15, 16, 17, 31, 32, 33, 300))
    rows += [(f"{long_terms} Éa'Éa x1x ÀÉ {'z' * 70_000}", "a", s, 1, None) for s in ("s1", "s2", "s9", "s9")]
    return rows + [(None, "a", "s0", 1, "x"), ("", None, None, 1, "x"), ("12 !", "only", "s", 1, "x"), ("one two", "only", "t", 1, "x"), (prose(1, 9), None, "q", 1, "x")]


def test_divergence_equals_whole_number_arithmetic(spark):
    rows = invented_rows()
    got = source_divergence.divergence(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows)


def test_terms_in_several_parts_add_up(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "CELLS", 40)
    rows = invented_rows()[:30]
    assert {tuple(r) for r in source_divergence.divergence(spark.createDataFrame(rows, SCHEMA)).collect()} == expected(rows)


def test_radix_order_is_stable_and_sorted():
    keys = [np.array([3, 1, 3, 1, 2], np.uint32), np.array([1 << 60, 5, 7, 5, 0], np.uint64)]
    assert source_divergence.radix_order(keys).tolist() == [1, 3, 4, 2, 0]


def test_no_documents_give_no_rows(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).isEmpty()
