"""Near-duplicate groups and benchmark passages against brute force over all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, odd_documents, prose
from winscore.llm import decontamination, shingle_join
from winscore.llm.components import connected_components


def shingle_set(text: str | None) -> frozenset:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in lowered.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
    return frozenset(zip(*[words[k:] for k in range(5)])) if len(words) >= 5 else frozenset([tuple(words)] if words else [])


def brute_force_groups(rows: list[tuple]) -> dict[int, int]:
    group = {r[0]: r[0] for r in rows if r[0] is not None}
    sets = [(r[0], shingle_set(r[1])) for r in rows if r[0] is not None]
    links = [(a, b) for (a, s), (b, t) in combinations(sets, 2) if s and t and 100 * len(s & t) >= 75 * len(s | t)]
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def near_copies(first_id: int, seed: int, copies: int, edits: int) -> list[tuple]:
    """One made-up text and copies that each differ from the one before in a few words."""
    words, rows = prose(seed, 150).split(), []
    for k in range(copies):
        rows.append((first_id + k, " ".join(words), "s"))
        for e in range(edits):
            words[(37 * k + 50 * e) % 150] = f"edit{seed}x{k}x{e}"
    return rows


def test_groups_equal_brute_force(spark):
    rows = odd_documents() + near_copies(100, 11, 40, 1) + near_copies(200, 12, 12, 2) + near_copies(300, 13, 12, 3)
    passage = prose(77, 70)
    rows += [(400 + k, f"{prose(500 + k, 60)} {passage}", "s") for k in range(15)]
    got = shingle_join.group_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    expected, texts = brute_force_groups(rows), {}
    for r in rows:
        texts.setdefault(r[0], []).append(len(shingle_set(r[1])))
    for r in got:
        assert r["n_shingles"] in texts[r["doc_id"]]
        if r["doc_id"] is not None:
            assert r["component_id"] == expected[r["doc_id"]], r


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(*r, "mine") for r in odd_documents()], SCHEMA + ", _keep string")
    kept = shingle_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, [1, 4, 5, 6, 7, 9, 10, None, 11, 11, 12, 13]))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (102, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100, 102: 100}


def test_components_of_nodes_with_two_parents(spark):
    links = spark.createDataFrame([(1, 3), (3, 4), (4, 5), (5, 2)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(links).collect()} == dict.fromkeys(range(1, 6), 1)


def test_passages_are_found_exact_and_changed(spark):
    item = prose(900, 50)
    changed = item.split()
    changed[25] = "altered"
    half = " ".join(item.split()[:25])
    rows = [
        (1, f"{prose(31, 90)} {item.upper()}. {prose(32, 90)}", "a"), (2, " ".join(changed), "a"), (3, f"{half} {prose(33, 60)}", "a"),
        (4, prose(34, 200), "a"), (5, None, "a"), (6, "", "a"), (None, item, "a"), (7, item + " " + item, "a"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([(1, item), (2, prose(901, 30)), (3, None), (4, "too short"), (None, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.find_passages(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (None, 1), (7, 1)}
    assert found[1, 1] == 1.0 and abs(found[2, 1] - 41 / 51) < 1e-9
    assert {r["doc_id"] for r in decontamination.remove_contaminated(docs, benchmark).collect()} == {3, 4, 5, 6}


def test_clean_rows_stay_beside_contaminated_ones_without_id(spark):
    item = prose(900, 50)
    docs = spark.createDataFrame([(None, item, "a"), (None, prose(31, 90), "b"), (None, None, "c"), (1, item, "d"), (1, prose(32, 90), "e")], SCHEMA)
    kept = decontamination.remove_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r["source"] for r in kept.collect()} == {"b", "c", "e"}


def test_passages_cut_at_their_end_are_found(spark):
    # Their fingerprints differ from the item's in 17 to 19 bits.
    rows, items = [], []
    for seed in (58, 159, 208, 251, 363):
        items.append((seed, prose(seed, 25)))
        rows.append((seed, " ".join([prose(seed + 2, 25), *items[-1][1].split()[:-3], prose(seed + 1, 25)]), "a"))
    found = decontamination.find_passages(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["similarity"]) for r in found.collect()} == {(k, k, 0.75) for k, _ in items}


def best_window(text: list[str], item: list[str]) -> float:
    """The highest weighted shingle similarity of any item-sized window of the text."""
    def runs(words):
        return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))

    wanted, best = runs(item), 0.0
    for start in range(-len(item), len(text)):
        own = runs(text[max(start, 0) : start + len(item)])
        shared = (own & wanted).total()
        best = max(best, shared / (own.total() + wanted.total() - shared))
    return best


def test_passages_equal_a_search_of_all_windows(spark):
    draw = random.Random(5)
    # Made-up items that begin with the same words.
    items = {k: (prose(899, 8) + " " + prose(600 + k, 12 + 3 * k)).split() for k in range(15)}
    rows = []
    for k, item in items.items():
        for edits in range(5):
            words = list(item)
            for _ in range(edits):
                at = draw.randrange(len(words))
                words[at : at + draw.randint(0, 1)] = [f"edit{len(rows)}"] * draw.randint(0, 2)
            before, after = draw.choice([(0, 20), (30, 0), (25, 25)])
            rows.append((len(rows), " ".join([*prose(len(rows), before).split(), *words, *prose(len(rows) + 999, after).split()]), "s"))
    expected = {}
    for doc_id, text, _ in rows:
        for k, item in items.items():
            if (similarity := best_window(text.split(), item)) >= 0.75:
                expected[doc_id, k] = round(similarity, 9)
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = decontamination.find_passages(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in found} == expected and len(expected) > 30


def test_shared_wording_of_items_proposes_few_windows(spark):
    # Made-up items: 2,000 questions that begin alike, and documents with that beginning.
    opening = prose(899, 10)
    benchmark = spark.createDataFrame([(k, f"{opening} {prose(5000 + k, 30)}") for k in range(2000)], "item_id long, text string")
    rows = [(k, f"{prose(k, 40)} {opening} {prose(k + 300, 40)}", "s") for k in range(200)] + [(900, f"{opening} {prose(5007, 30)}", "s")]
    hashed = spark.createDataFrame(rows, SCHEMA).select("doc_id", decontamination.word_hashes(F.col("text")).alias("words"))
    windows = decontamination.propose_windows(hashed.withColumn("content", F.xxhash64("words")), decontamination.benchmark_items(benchmark))
    proposed = windows.collect()
    assert any((r["doc_id"], r["start"]) == (900, 0) for r in proposed) and len(proposed) < len(rows) * 2000 / 100


def test_short_items_are_found_as_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Too short!", "a"), (2, "this is too short to tell", "a"), (3, "short too", "a")], SCHEMA)
    found = decontamination.find_passages(docs, spark.createDataFrame([(4, "too short"), (4, "too short"), (5, "")], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"], r["similarity"]) for r in found.collect()] == [(1, 4, 1.0)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert shingle_join.group_documents(empty).isEmpty()
    assert decontamination.find_passages(empty, spark.createDataFrame([], "item_id long, text string")).isEmpty()
