"""Near-equal documents found in a forest of sorted MinHash signatures.

A document's set holds its distinct four-word shingles. Its signature has ``HASHES`` minimum
hashes, and two sets agree in each with a probability equal to their Jaccard similarity.
Every tree of the forest sorts all signatures, each beginning at another place. Documents that
share a long prefix lie side by side there, so neighbours with the longest common prefix are
the candidates. Sparse regions of a tree are told apart by a few hashes, crowded ones by many:
the depth follows from the sorted order.

Candidates count as links only when their full sets reach the similarity. Where more sets begin
alike than a set has neighbours, all that still lie apart are compared by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winscore.llm.arrow_text import LOWER, Texts, mix, text_chunks, windows
from winscore.llm.components import connected_components
from winscore.llm.runtime import read_documents, ship_package, written

SHINGLE = 4
#: Jaccard similarity in percent that links two documents.
PERCENT = 80
TREES = 16
#: Hashes that neighbours share at least; each tree begins so many hashes after the one before.
DEPTH = 3
HASHES = TREES * DEPTH
#: Agreeing hashes of a candidate pair. Sets at the limit agree in 38 on average, and in fewer
#: than 27 about once in ten thousand times.
AGREEING = 27
#: Neighbours before a signature that are looked at once the nearest ones have formed groups.
NEIGHBOURS = 16
#: Sets, and shingles of sets, on either side of a block of comparisons.
BLOCK_SETS = 2_000
BLOCK_SHINGLES = 1 << 20

_SALTS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_PAIR = ["a", "b", "in_a", "in_b", "agreeing"]
_ROW = ["tree", "signed", "n"]


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as 64-bit values, text by text in rising order, and
    how many each text has. Fewer than ``SHINGLE`` words are one shingle."""
    texts.data = LOWER[texts.data]
    starts, ends = texts.word_spans()
    owner = texts.text_of(starts)
    hashes = texts.span_hashes(starts, ends)
    values, at = windows(hashes, owner, SHINGLE)
    words = np.bincount(owner, minlength=len(texts))
    parts = [(values, owner[at])]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(words == n)
        first = (np.cumsum(words) - words)[short]
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = mix(whole + hashes[first + k])
        parts.append((whole, short))
    values, owner = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[fresh], np.bincount(owner[fresh], minlength=len(texts))


def set_keys(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set that is not empty."""
    full = counts[counts > 0]
    sums = np.add.reduceat(mix(values), np.cumsum(full) - full) if len(full) else values[:0]
    return mix(sums + full.astype(np.uint64)).astype(np.int64)


def signatures(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``HASHES`` 16-bit values for each set that is not empty."""
    full = counts[counts > 0]
    first = np.cumsum(full) - full
    out = np.zeros((len(full), HASHES), ">u2")
    for k in range(HASHES if len(full) else 0):
        least = np.minimum.reduceat((values ^ _SALTS[2 * k]) * _SALTS[2 * k + 1], first)
        out[:, k] = mix(least) & np.uint64(0xFFFF)
    return out


def describe_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, set_key and signature, the latter null without words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                values, counts = shingle_sets(texts)
                place = np.cumsum(counts > 0) - 1
                known = pa.array(np.where(counts > 0, place, 0), mask=counts == 0)
                signed = signatures(values, counts)
                signed = pa.array(signed.view(f"V{2 * HASHES}").ravel().tolist(), pa.binary())
                ids = batch.column("doc_id").slice(texts.first, len(texts))
                columns = [ids, pa.array(counts), pa.array(set_keys(values, counts)).take(known), signed.take(known)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "signature"])

    schema = "doc_id long, n_shingles long, set_key long, signature binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def neighbours(rows: pa.RecordBatch, new: int, reach: int) -> np.ndarray:
    """Pairs (a, b, in_a, in_b, agreeing) of sorted signatures in different groups that begin
    alike, b from row ``new`` on. Pairs that cannot be similar have 0 agreeing hashes."""
    tree, key, n, group = (rows.column(c).to_numpy() for c in ("tree", "set_key", "n", "group"))
    signed = np.frombuffer(b"".join(rows.column("signed").to_pylist()), ">u2").reshape(-1, HASHES)
    found = [np.zeros((len(_PAIR), 0), np.int64)]
    at = np.arange(new, len(key))
    for back in range(1, reach + 1):
        at = at[at >= back]
        at = at[(tree[at] == tree[at - back]) & (signed[at, :DEPTH] == signed[at - back, :DEPTH]).all(axis=1)]
        later = at[group[at] != group[at - back]]
        earlier = later - back
        agreeing = (signed[later] == signed[earlier]).sum(axis=1)
        fits = (agreeing >= AGREEING) & (100 * np.minimum(n[later], n[earlier]) >= PERCENT * np.maximum(n[later], n[earlier]))
        ordered = key[earlier] < key[later]
        first, second = np.where(ordered, earlier, later), np.where(ordered, later, earlier)
        found.append(np.stack([key[first], key[second], group[first], group[second], np.where(fits, agreeing, 0)]))
    return np.concatenate(found, axis=1)


def candidates(sets: DataFrame, reach: int) -> DataFrame:
    """Distinct pairs of sets in different groups that are at most ``reach`` places apart in some tree.

    Trees are cut into ranges, so a crowded region is spread over tasks. The signatures next
    to a cut are compared once more across it.
    """
    order = f"concat(substring(signature, {2 * DEPTH} * tree + 1), substring(signature, 1, {2 * DEPTH} * tree))"
    trees = sets.select("set_key", "n", "group", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    rows = trees.select("tree", F.expr(order).alias("signed"), "n", "set_key", "group")

    def compare(batches: Iterator[pa.RecordBatch], edges: bool = True) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if edges and last is None:
                yield edge(batch.slice(0, reach))
            rows = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks().to_batches()[0]
            pairs = neighbours(rows, len(last) if last else 0, reach)
            none = [pa.nulls(pairs.shape[1], rows.column(c).type) for c in _ROW]
            yield pa.RecordBatch.from_arrays([*map(pa.array, pairs), *none], _PAIR + _ROW)
            last = rows.slice(max(len(rows) - reach, 0))
        if edges and last:
            yield edge(last)

    def edge(rows: pa.RecordBatch) -> pa.RecordBatch:
        none = pa.nulls(len(rows), pa.int64())
        own = [rows.column("set_key"), none, rows.column("group"), none, none]
        return pa.RecordBatch.from_arrays([*own, *[rows.column(c) for c in _ROW]], _PAIR + _ROW)

    pair = ", ".join(f"{c} long" for c in _PAIR)
    ranged = rows.repartitionByRange("tree", "signed", "set_key").sortWithinPartitions("tree", "signed", "set_key")
    found = written(ranged.mapInArrow(compare, f"{pair}, tree int, signed binary, n long"), "neighbours")
    # A few rows for each range.
    edges = found.where("signed is not null").select("tree", "signed", "n", F.col("a").alias("set_key"), F.col("in_a").alias("group")).distinct()
    edges = edges.coalesce(1).sortWithinPartitions("tree", "signed", "set_key")
    across = edges.mapInArrow(lambda batches: (b.select(_PAIR) for b in compare(batches, edges=False)), pair)
    return found.where("signed is null").select(*_PAIR).union(across).distinct()


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_key, shingles) of the documents whose ids are wanted."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                values, counts = shingle_sets(texts)
                offsets = np.concatenate(([0], np.cumsum(counts[counts > 0])))
                sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(set_keys(values, counts)), sets], ["set_key", "shingles"])

    # Written first, the ids show their size, and a short list goes to the texts instead of the texts to it.
    texts = docs.join(written(wanted, "wanted-texts"), F.col("doc_id") == F.col("id"), "left_semi").select("text")
    return texts.mapInArrow(describe, "set_key long, shingles array<long>")


def merged(groups: DataFrame, pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The sets with their groups joined where a pair (a, b, in_a, in_b) reaches the similarity."""
    for side in ("a", "b"):
        own = shingles.select(F.col("set_key").alias(f"_{side}"), F.col("shingles").alias(f"set_{side}"))
        pairs = pairs.join(own, F.col(side) == F.col(f"_{side}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    links = pairs.where(100 * shared >= PERCENT * union).select(F.col("in_a").alias("a"), F.col("in_b").alias("b"))
    return joined_groups(groups, links)


def joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The sets with their groups joined by links (a, b) between groups."""
    joined = groups.join(connected_components(links), F.col("group") == F.col("node"), "left")
    return written(joined.select("set_key", "id", "n", "signature", F.coalesce("component", "group").alias("group")), "groups")


def linked_groups(rest: tuple, others: tuple) -> np.ndarray:
    """Pairs of different groups with a set in ``rest`` and one in ``others`` that are similar.

    Both sides are (groups, shingles, number of shingles of each set).
    """
    group, values, counts = others
    known = np.unique(values)
    codes, first = np.searchsorted(known, values), np.cumsum(counts) - counts
    found = [np.zeros((2, 0), np.int64)]
    marked = np.zeros(len(known), bool)
    for own, one in zip(rest[0], np.split(rest[1], np.cumsum(rest[2])[:-1])):
        at = np.searchsorted(known, one)
        at = at[known[np.minimum(at, len(known) - 1)] == one]
        marked[at] = True
        shared = np.add.reduceat(marked[codes], first, dtype=np.int64)
        marked[at] = False
        similar = (100 * shared >= PERCENT * (len(one) + counts - shared)) & (group != own)
        linked = np.unique(group[similar])
        found.append(np.stack([np.full(len(linked), own), linked]))
    return np.unique(np.concatenate(found, axis=1), axis=1)


def crowded_links(sets: DataFrame, shingles: DataFrame) -> DataFrame:
    """Links (a, b) between groups from regions with more sets than the neighbours looked at.

    A region holds the sets that begin alike in a tree. Its largest group is one already, so
    only the rest is compared, with all sets of the region. Blocks of either side meet in
    separate places, so a region of any size is spread over tasks.
    """
    begin = F.expr(f"substring(signature, {2 * DEPTH} * tree + 1, {2 * DEPTH})").alias("begin")
    trees = sets.select("set_key", "n", "group", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    rows = trees.select("tree", begin, "set_key", "n", "group")
    parts = rows.groupBy("tree", "begin", "group").agg(F.count("*").alias("sets"), F.sum("n").alias("n"))
    largest = F.max(F.struct("sets", "n", "group")).alias("largest")
    regions = parts.groupBy("tree", "begin").agg(F.sum("sets").alias("sets"), F.sum("n").alias("n"), largest)
    regions = regions.where((F.col("sets") > NEIGHBOURS + 1) & (F.col("largest.sets") < F.col("sets")))

    def blocks(sets: Column, n: Column) -> Column:
        return F.ceil(F.greatest(sets / BLOCK_SETS, n / BLOCK_SHINGLES))

    regions = written(
        regions.select(
            F.col("tree").alias("_tree"), F.col("begin").alias("_begin"), F.col("largest.group").alias("largest"),
            blocks(F.col("sets"), F.col("n")).alias("blocks"),
            blocks(F.col("sets") - F.col("largest.sets"), F.col("n") - F.col("largest.n")).alias("rest_blocks"),
        ),
        "crowded-regions",
    )
    members = rows.join(regions, (F.col("tree") == F.col("_tree")) & (F.col("begin") == F.col("_begin")))

    def dealt(rows: DataFrame, own: str, other: str, rest: bool) -> DataFrame:
        """Each row in its block of one side, once for every block of the other side."""
        block, others = F.pmod(F.xxhash64("set_key"), F.col(own)).alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        out = rows.select("tree", "begin", block, others, F.lit(rest).alias("rest"), "set_key", "group")
        return out.select("tree", "begin", "blocks", "rest_blocks", "rest", "set_key", "group")

    place = ["tree", "begin", "blocks", "rest_blocks"]
    sides = dealt(members, "blocks", "rest_blocks", False).union(dealt(members.where("group <> largest"), "rest_blocks", "blocks", True))
    own = shingles.withColumnRenamed("set_key", "_key").dropDuplicates(["_key"])
    met = sides.join(own, F.col("set_key") == F.col("_key")).select(F.xxhash64(*place).alias("place"), "rest", "group", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            places = batch.column("place").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
            for start, end in zip(cuts, cuts[1:]):
                if held and end > start and held[0].column("place")[0].as_py() != places[start]:
                    yield links_of(held)
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
        if held:
            yield links_of(held)

    def links_of(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        sides = []
        for rest in (True, False):
            side = rows.filter(pa.compute.equal(rows["rest"], rest)).combine_chunks()
            lists = side["shingles"].combine_chunks()
            sides.append((side["group"].to_numpy(), lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)))
        found = linked_groups(*sides) if all(len(s[0]) for s in sides) else np.zeros((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["a", "b"])

    return met.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "a long, b long").distinct()


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id it is linked to over
    any number of documents) and kept, which is true for one document of each component.

    A document without words is linked with nothing. Each row is judged by its own text, also
    where rows share a doc_id. A row without doc_id links nothing; it belongs to the component
    of an equal set if there is one, else it has none and is kept. Texts are read whole, a few
    megabytes at a time, a longer one by itself.
    """
    ship_package(docs.sparkSession)
    described = written(describe_documents(docs), "signatures")
    known = described.where("n_shingles > 0 and doc_id is not null")
    groups = known.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"))
    groups = written(groups.withColumn("group", F.col("set_key")), "groups")

    # Next neighbours first: the most alike partner of each set, then one pair for every two groups.
    near = written(candidates(groups, 1), "candidates")
    crowded = near.select("a").union(near.select("b")).distinct()
    wanted = groups.join(crowded, F.col("set_key") == F.col("a"), "left_semi")
    shingles = written(full_sets(docs, wanted.select("id")), "full-sets")
    near = near.where("agreeing > 0")
    best = F.max(F.struct("agreeing", "a", "b", "in_a", "in_b")).alias("best")
    groups = merged(groups, near.groupBy("b").agg(best).select("best.*"), shingles)
    near = near.select("agreeing", "a", "b")
    for side in ("a", "b"):
        own = groups.select(F.col("set_key").alias(f"_{side}"), F.col("group").alias(f"in_{side}"))
        near = near.join(own, F.col(side) == F.col(f"_{side}"))
    groups = merged(groups, near.where("in_a <> in_b").groupBy("in_a", "in_b").agg(best).select("best.*"), shingles)
    # Then every pair of farther neighbours that lie in different groups still.
    wanted = groups.join(crowded, F.col("set_key") == F.col("a"), "left_semi")
    groups = merged(groups, candidates(wanted, NEIGHBOURS).where("agreeing > 0"), shingles)
    # At last, regions with more sets than that, as long as they have several groups.
    wanted = groups.join(crowded, F.col("set_key") == F.col("a"), "left_semi")
    links = written(crowded_links(wanted, shingles), "crowded-links")
    if not links.isEmpty():
        groups = joined_groups(groups, links)

    smallest = groups.groupBy("group").agg(F.min("id").alias("component")).withColumnRenamed("group", "_group")
    named = groups.join(smallest, F.col("group") == F.col("_group")).select(F.col("set_key").alias("_key"), "component")
    out = described.join(named, F.col("set_key") == F.col("_key"), "left")
    component = F.coalesce("component", "doc_id")
    kept = F.coalesce(F.col("doc_id") == component, component.isNull())
    return out.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near copies that every document of the folder belongs to."""
    return group_near_copies(read_documents(spark, folder, "doc_id", "text"))
