"""Groups of documents whose word n-grams overlap, found by a prefix-tree join.

A document's set holds its distinct five-word shingles. All sets are sorted in one global
order, rare shingles first. Two sets can only reach the wanted Jaccard similarity if they
share a shingle in their first quarter (first seventh for the smaller one), so documents
meet through these prefixes. Where
many meet, they are not paired with each other: each is held against one pivot, and only
what that leaves unconnected meets further pivots, until every pair is settled.

A pivot's partners form a prefix tree, kept as sorted paths: what two sets have in common
at their start is compared with the pivot once, and a path is left as soon as the shingles
that remain cannot reach the similarity any more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winscore.llm.arrow_text import LOWER, mix, text_chunks, windows
from winscore.llm.components import connected_components
from winscore.llm.runtime import put_back, read_documents, set_aside, ship_package, written

SHINGLE = 5
#: Jaccard similarity in percent that links two documents.
PERCENT = 75
#: Shingles met in at least this many texts come last in the global order, up to the table's
#: size. The order decides only how much work there is, never what is found.
COMMON_TEXTS = 8
COMMON_TABLE = 200_000
COUNTED_TEXTS = 2_000
PARTNERS_PER_TREE = 500
#: By how much the number of pivots of an unsettled group grows from round to round.
PIVOTS_STEP = 8

_COMMON = np.int64(1 << 62)


def text_sets(column: pa.Array, common: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles in the global order.

    A text of fewer than ``SHINGLE`` words counts as one shingle, one without words has
    none. ``common`` has the frequent shingles, the most frequent last.
    """
    by_value = np.argsort(common)
    for texts in text_chunks(column):
        texts.data = LOWER[texts.data]
        starts, ends = texts.word_spans()
        owner = texts.text_of(starts)
        hashes = texts.span_hashes(starts, ends)
        values, at = windows(hashes, owner, SHINGLE)
        words = np.bincount(owner, minlength=len(texts))
        first = np.cumsum(words) - words
        short = np.flatnonzero((words > 0) & (words < SHINGLE))
        whole = [mix(np.array([hash(tuple(hashes[first[k] : first[k] + words[k]].tolist())) & (2**64 - 1)], np.uint64))[0] for k in short]
        values = np.concatenate((values, np.array(whole, np.uint64)))
        owner = np.concatenate((owner[at], short))
        codes = (values & np.uint64((1 << 62) - 1)).astype(np.int64)
        if len(common):
            found = np.minimum(np.searchsorted(common, codes, sorter=by_value), len(common) - 1)
            rank = by_value[found]
            codes = np.where(common[rank] == codes, _COMMON + rank, codes)
        order = np.lexsort((codes, owner))
        codes, owner = codes[order], owner[order]
        fresh = np.ones(len(codes), bool)
        fresh[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
        codes, owner = codes[fresh], owner[fresh]
        yield from np.split(codes, np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])


def set_key(codes: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mix(codes.astype(np.uint64)).sum(dtype=np.uint64).astype(np.int64))


def needed_overlap(n: int, m: int) -> int:
    """The smallest intersection of sets of ``n`` and ``m`` that reaches the similarity."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


def similar_sets(pivot: np.ndarray, sets: list[np.ndarray]) -> list[int]:
    """Indices of the sets that reach the similarity with the pivot.

    The sets are walked as paths of a prefix tree, sizes at its root. Overlaps counted on
    the way to a branch serve all paths below it; a branch is left where the overlap so
    far and the shingles still to come on the shorter side are too few.
    """
    paths = sorted(range(len(sets)), key=lambda k: (len(sets[k]), sets[k].astype(">i8").tobytes()))
    found = []
    before, counts, left_at = np.zeros(0, np.int64), np.zeros(1, np.int64), 0
    for k in paths:
        path = sets[k]
        n = len(path)
        shared = 0
        if len(before) == n:
            differs = before != path
            shared = int(differs.argmax()) if differs.any() else n
            if left_at and shared >= left_at:
                continue
        need = needed_overlap(n, len(pivot))
        rest = path[shared:]
        passed = np.searchsorted(pivot, rest, side="right")
        member = pivot[np.maximum(passed - 1, 0)] == rest
        counts = np.concatenate((counts[: shared + 1], counts[shared] + np.cumsum(member)))
        possible = counts[shared + 1 :] + np.minimum(n - np.arange(shared + 1, n + 1), len(pivot) - passed)
        failed = possible < need
        left_at = shared + int(failed.argmax()) + 1 if failed.any() else 0
        before = path
        if counts[-1] >= need and n:
            found.append(k)
    return found


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles repeated across texts, rarest first; counted over all texts, some thousand at a time."""

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = text_sets(batch.column("text"), np.zeros(0, np.int64))
            while some := list(islice(sets, COUNTED_TEXTS)):
                values, counts = np.unique(np.concatenate(some), return_counts=True)
                keep = counts > 1
                yield pa.RecordBatch.from_arrays([pa.array(values[keep]), pa.array(counts[keep])], ["shingle", "texts"])

    found = docs.select("text").mapInArrow(repeats, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    rows = found.where(F.col("texts") >= COMMON_TEXTS).orderBy(F.desc("texts"), "shingle").limit(COMMON_TABLE).toPandas()
    return rows["shingle"].to_numpy(np.int64)[::-1].copy()


def document_sets(docs: DataFrame, common: Broadcast) -> DataFrame:
    """Per document: doc_id, n_shingles, set_key, and the prefix through which it is found.

    Copies in the same task leave the prefix to the first of them.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[tuple[int, int]] = set()
        for batch in batches:
            sizes, keys, prefixes = [], [], []
            for codes in text_sets(batch.column("text"), common.value):
                n, key = len(codes), set_key(codes)
                sizes.append(n)
                keys.append(key)
                prefixes.append(None if not n or (n, key) in known else codes[: n + (-PERCENT * n // 100) + 1])
                known.add((n, key))
            if sizes:
                columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())]
                columns.append(pa.array(prefixes, pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "prefix"])

    schema = "doc_id long, n_shingles long, set_key long, prefix array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def _can_meet(n: str, place: str, m: str, other_place: str) -> Column:
    """Whether sets of ``n`` and ``m`` shingles can be similar if this shared one is their first.

    ``place`` counts the shingles before it. Similar sets always pass at their first shared
    shingle, so nothing is lost by asking this of every shared one.
    """
    rest = F.least(F.col(n) - F.col(place), F.col(m) - F.col(other_place))
    return (100 + PERCENT) * rest >= PERCENT * (F.col(n) + F.col(m))


def shared_prefixes(sets: DataFrame) -> DataFrame:
    """(shingle, set_key, n, place, pivot, pivot_n, pivot_place) for prefix shingles that sets share.

    The pivot is the smallest set that has the shingle early enough to be similar to a set
    of its own size or larger; sets before it have no partner here and are left out. Rows
    stream through in order, so a shingle may have any number of sets.
    """
    entries = sets.where("prefix is not null").select("set_key", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("place", "shingle"))
    entries = entries.select("shingle", "set_key", "n", F.col("place").cast("long").alias("place"))
    entries = entries.repartition("shingle").sortWithinPartitions("shingle", "n", "set_key")
    names = ["shingle", "set_key", "n", "place", "pivot", "pivot_n", "pivot_place"]

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((4, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate((last, np.stack([c.to_numpy() for c in batch.columns])), axis=1)
            shingle, key, n, place = rows
            at = np.arange(len(shingle))
            new = np.concatenate(([True], shingle[1:] != shingle[:-1]))
            first = np.maximum.accumulate(np.where(new, at, 0))
            leaders = np.append(np.flatnonzero((100 + PERCENT) * (n - place) >= 2 * PERCENT * n), len(at))
            pivot = leaders[np.searchsorted(leaders, first)]
            other = pivot < at
            other[1:] &= (key[1:] != key[:-1]) | (n[1:] != n[:-1]) | new[1:]
            other &= (key != key[np.minimum(pivot, at)]) | (n != n[np.minimum(pivot, at)])
            found = np.concatenate((rows[:, other], rows[1:, pivot[other]]))
            yield pa.RecordBatch.from_arrays([pa.array(r) for r in found], names)
            last = rows[:, pivot[-1:]] if pivot[-1] < len(at) else rows[:, :0]

    return entries.mapInArrow(pair_up, ", ".join(f"{c} long" for c in names))


def plausible_pairs(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The pairs whose prefixes share enough for the whole sets to reach the similarity.

    Up to the earlier end of the two prefixes the shared shingles are known; beyond it, at
    most the rest of the set with that prefix can follow.
    """
    for side in ("a", "b"):
        own = prefixes.select(F.col("set_key").alias(f"_{side}"), F.col("n").alias(f"n_{side}"), F.col("prefix").alias(f"prefix_{side}"))
        pairs = pairs.join(own, F.col(side) == F.col(f"_{side}"))
    a_ends_first = F.element_at("prefix_a", -1) <= F.element_at("prefix_b", -1)
    rest = F.when(a_ends_first, F.col("n_a") - F.size("prefix_a")).otherwise(F.col("n_b") - F.size("prefix_b"))
    possible = F.size(F.array_intersect("prefix_a", "prefix_b")) + rest
    return pairs.where((100 + PERCENT) * possible >= PERCENT * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def stored_sets(docs: DataFrame, wanted: DataFrame, common: Broadcast) -> DataFrame:
    """(key, codes): the whole sets of the documents with the wanted ids."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes in text_sets(batch.column("text"), common.value):
                sets = pa.ListArray.from_arrays(pa.array([0, len(codes)], pa.int32()), pa.array(codes))
                yield pa.RecordBatch.from_arrays([pa.array([set_key(codes)]), sets], ["key", "codes"])

    # Written first, the ids show their size, and a short list goes to the texts instead of the texts to it.
    texts = docs.join(written(wanted, "wanted-texts"), F.col("doc_id") == F.col("id"), "left_semi").select("text")
    return texts.mapInArrow(describe, "key long, codes array<long>")


def verified_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys that reach the similarity.

    Partners of a pivot ``a`` are split into trees of about ``PARTNERS_PER_TREE``, each with
    a copy of the pivot.
    """
    sizes = pairs.groupBy(F.col("a").alias("pivot")).agg(F.ceil(F.count("*") / PARTNERS_PER_TREE).alias("trees"))
    dealt = pairs.join(sizes, F.col("a") == F.col("pivot")).select("a", "b", F.pmod(F.xxhash64("b"), F.col("trees")).alias("tree"))
    members = dealt.select("a", "tree", F.col("b").alias("member")).union(dealt.select("a", "tree", "a").distinct())
    grown = members.join(sets, F.col("member") == F.col("key")).select("a", "tree", (F.col("a") != F.col("key")).alias("partner"), "key", "codes")
    grown = grown.repartition("a", "tree").sortWithinPartitions("a", "tree", "partner")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, pivot = None, np.zeros(0, np.int64)
        for batch in batches:
            a, salt, partner, key = (batch.column(k).to_pylist() for k in range(4))
            waiting: list[tuple[int, np.ndarray]] = []
            links: list[tuple[int, int]] = []

            def settle() -> None:
                links.extend((tree[0], waiting[k][0]) for k in similar_sets(pivot, [s for _, s in waiting]))
                waiting.clear()

            for k, codes in enumerate(batch.column("codes")):
                codes = codes.values.to_numpy()
                if (a[k], salt[k]) != tree:
                    settle()
                    tree = (a[k], salt[k])
                if partner[k]:
                    waiting.append((key[k], codes))
                else:
                    pivot = codes
            settle()
            yield pa.RecordBatch.from_arrays([pa.array([x[s] for x in links], pa.int64()) for s in (0, 1)], ["a", "b"])

    return grown.mapInArrow(compare, "a long, b long")


def group_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked to.

    Links are followed over any number of documents. Rows with equal doc_id count as one
    document. A document without words is linked with nothing. Rows without doc_id link
    nothing and have no component of their own, only that of an equal text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    common = spark.sparkContext.broadcast(common_shingles(docs))
    sets = written(document_sets(docs, common), "document-sets")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    classes = written(filled.groupBy("set_key").agg(F.min("doc_id").alias("id")), "set-classes")
    shared = written(shared_prefixes(sets), "shared-prefixes")
    first = sets.where("prefix is not null").groupBy("set_key").agg(F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"))
    met = shared.select("set_key").union(shared.select("pivot")).distinct().withColumnRenamed("set_key", "_key")
    prefixes = written(first.join(met, F.col("set_key") == F.col("_key"), "left_semi"), "prefixes")

    by_id = filled.select("doc_id", "set_key").distinct().groupBy("doc_id").agg(F.collect_set("set_key").alias("keys")).where(F.size("keys") > 1)
    by_id = by_id.select("doc_id", F.explode("keys").alias("key")).join(classes, F.col("key") == F.col("set_key"))
    links = written(by_id.select(F.col("doc_id").alias("a"), F.col("id").alias("b")), "verified-links")

    pairs = shared.where(_can_meet("n", "place", "pivot_n", "pivot_place")).select(F.col("pivot").alias("a"), F.col("set_key").alias("b")).distinct()
    groups, settled, whole = None, 1, None
    while True:
        pairs = written(plausible_pairs(pairs, prefixes), "pairs")
        if not pairs.isEmpty():
            paired = pairs.select("a").union(pairs.select("b")).distinct()
            if whole is not None:
                paired = paired.join(whole.select("key"), F.col("a") == F.col("key"), "left_anti")
            wanted = classes.join(paired, F.col("set_key") == F.col("a"), "left_semi").select("id")
            more = written(stored_sets(docs, wanted, common), "whole-sets")
            whole = more if whole is None else whole.union(more)
        found = pairs if pairs.isEmpty() else written(_as_ids(verified_links(pairs, whole), classes), "verified-links")
        if groups is None or not found.isEmpty():
            links = links.union(found)
            nodes = written(connected_components(links), "components")
        groups = _unsettled(shared if groups is None else groups, classes, nodes, settled)
        if groups.isEmpty():
            break
        pairs = _further_pairs(groups, settled, PIVOTS_STEP * settled)
        settled *= PIVOTS_STEP
    named = sets.select("doc_id", "n_shingles", "set_key").join(classes.withColumnRenamed("set_key", "_key"), F.col("set_key") == F.col("_key"), "left")
    named = named.join(nodes, F.col("id") == F.col("node"), "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"))


def _as_ids(links: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between sets as links between the first documents that have them."""
    for side in ("a", "b"):
        first = classes.select(F.col("set_key").alias(f"key_{side}"), F.col("id").alias(f"id_{side}"))
        links = links.join(first, F.col(side) == F.col(f"key_{side}"))
    return links.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def _unsettled(groups: DataFrame, classes: DataFrame, nodes: DataFrame, settled: int) -> DataFrame:
    """Groups of sets that share a shingle and still lie in several components.

    Groups with the same members are kept once, for their first shingle. Members are numbered; the pivot, number 1,
    was compared with all others and is left out, and so are all numbers up to ``settled``.
    A group is settled, too, when none of the rest can be a pivot.
    """
    if "number" not in groups.columns:
        members = groups.select("shingle", "set_key", "n", "place")
        alike = members.groupBy("shingle").agg(F.bit_xor(F.xxhash64("set_key")).alias("members"), F.count("*").alias("size"))
        kept = alike.where("size > 1").groupBy("members", "size").agg(F.min("shingle").alias("_shingle")).select("_shingle")
        members = members.join(kept, F.col("shingle") == F.col("_shingle"), "left_semi")
        order = Window.partitionBy("shingle").orderBy("n", "set_key")
        groups = members.select("shingle", "set_key", "n", "place", (F.row_number().over(order) + 1).alias("number"))
    groups = groups.select("shingle", "set_key", "n", "place", "number").join(classes.withColumnRenamed("set_key", "_key"), F.col("set_key") == F.col("_key"))
    groups = groups.join(nodes, F.col("id") == F.col("node"), "left").select(
        "shingle", "set_key", "n", "place", "number", F.coalesce("component", "id").alias("component")
    )
    rest = groups.where(F.col("number") > settled)
    open_groups = rest.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(_can_meet("n", "place", "n", "place")).alias("has_pivot"))
    open_groups = open_groups.where("low <> high and has_pivot").select(F.col("shingle").alias("_shingle"))
    return written(rest.join(open_groups, F.col("shingle") == F.col("_shingle"), "left_semi"), "open-groups")


def _further_pairs(groups: DataFrame, settled: int, upto: int) -> DataFrame:
    """Members numbered over ``settled`` up to ``upto`` against all later ones of other components."""
    pivots = groups.where(F.col("number").between(settled + 1, upto) & _can_meet("n", "place", "n", "place")).select(
        F.col("shingle").alias("_shingle"), F.col("set_key").alias("a"), F.col("n").alias("m"), F.col("place").alias("_place"),
        F.col("number").alias("_number"), F.col("component").alias("_component"),
    )
    met = groups.join(pivots, (F.col("shingle") == F.col("_shingle")) & (F.col("number") > F.col("_number")))
    met = met.where((F.col("component") != F.col("_component")) & _can_meet("n", "place", "m", "_place"))
    return met.select("a", F.col("set_key").alias("b")).distinct()


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of every group, and all rows without doc_id."""
    aside, renamed = set_aside(docs, ["_keep"])
    groups = group_documents(aside.select("doc_id", "text"))
    dropped = written(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_keep")).distinct(), "dropped-copies")
    return put_back(aside.join(dropped, F.col("doc_id") == F.col("_keep"), "left_anti"), docs.columns, renamed)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that every document of the folder belongs to."""
    return group_documents(read_documents(spark, folder, "doc_id", "text"))
