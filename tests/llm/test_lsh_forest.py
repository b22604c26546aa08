"""Near copies of the signature forest against brute force over all pairs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from tests.llm.rows import SCHEMA, odd_documents, prose
from tests.llm.test_duplicates_and_passages import near_copies
from winscore.llm import lsh_forest


def shingle_set(text: str | None) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(zip(*[words[k:] for k in range(4)])) if len(words) >= 4 else frozenset([tuple(words)] if words else [])


def brute_force(rows: list[tuple]) -> dict[int, int]:
    group, sets = {r[0]: r[0] for r in rows}, [(r[0], shingle_set(r[1])) for r in rows]
    links = [(a, b) for (a, s), (b, t) in combinations(sets, 2) if s and t and 100 * len(s & t) >= 80 * len(s | t)]
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_equal_brute_force(spark):
    rows = [r for r in odd_documents() if r[0] is not None]
    rows += near_copies(100, 11, 40, 1) + near_copies(200, 12, 12, 2) + near_copies(300, 13, 12, 3)
    base = prose(5, 120).split()
    rows += [(1000 + k, " ".join([*base[: k % 100], f"new{k}", *base[k % 100 + 1 :]]), "s") for k in range(300)]
    docs = spark.createDataFrame([(*r, 1, b"x") for r in rows], SCHEMA + ", n int, signature binary").repartition(5)
    got = lsh_forest.group_near_copies(docs)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    expected, sizes = brute_force(rows), {(r[0], len(shingle_set(r[1]))) for r in rows}
    found = got.collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["doc_id"], r["n_shingles"]) in sizes
        assert r["component_id"] == expected[r["doc_id"]] and r["kept"] == (r["component_id"] == r["doc_id"]), r


def test_large_group_held_together_by_one_text(spark):
    """Every copy is similar to the first text, but hardly any to each other."""
    draw, base = np.random.default_rng(4), prose(6, 120).split()
    rows = [(0, " ".join(base), "s")]
    for k in range(1, 700):
        words = list(base)
        for at in draw.choice(30, 3, replace=False):
            words[4 * at] = f"new{k}at{at}"
        rows.append((k, " ".join(words), "s"))
    first = shingle_set(rows[0][1])
    similar = {r[0] for r in rows if 100 * len(first & shingle_set(r[1])) >= 80 * len(first | shingle_set(r[1]))}
    assert len(similar) > 600
    got = lsh_forest.group_near_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert similar <= {r["doc_id"] for r in got if r["component_id"] == 0}


def test_rows_without_id_follow_an_equal_text(spark):
    rows = [(None, "one two three four five", "a"), (7, "One two  three four five", "a"), (None, "other words are here now", "a"), (None, None, "a")]
    got = lsh_forest.group_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(None, 2, 7, False), (7, 2, 7, True), (None, 2, None, True), (None, 0, None, True)], key=str)


def test_neighbours_are_the_same_for_a_table_in_many_ranges(spark):
    draw = np.random.default_rng(3)
    rows = [(k, 100, k, bytes(draw.integers(0, 3, 2 * lsh_forest.HASHES, np.uint8) * (k % 4 == 0))) for k in range(60)]
    sets = spark.createDataFrame(rows, "set_key long, n long, group long, signature binary")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for parts in ("1", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found.append({tuple(r) for r in lsh_forest.candidates(sets, 5).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] and found[0] == found[1]


def test_no_documents(spark):
    assert lsh_forest.group_near_copies(spark.createDataFrame([], SCHEMA)).isEmpty()
