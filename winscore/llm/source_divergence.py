"""How far the vocabulary of each source departs from other sources of its language.

Terms are counted in numpy. A term of up to 8 bytes is packed into one 64-bit word, one of up
to 16 into two; these are radix-sorted, and equal neighbours are counted as runs. Longer terms
lie in buckets by length and are sorted there as bytes. Spark adds up the counts.

A group is a (lang, source) pair; null text, lang and source count as ''. A language keeps the
terms found in at least ``MIN_DOCUMENTS`` of its documents. With V kept terms, N occurrences
of them in a group, and c of one term, the term's share there is, in billionths,
``1 + floor(10**9 * (c + 1) / (N + V))``. Two shares p and q differ by ``floor((p - q)**2 / q)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winscore.llm.arrow_text import LOWER, Texts, text_chunks
from winscore.llm.runtime import read_documents, ship_package, written

MIN_DOCUMENTS = 3
TOP_TERMS = 200
#: Text counted at once; larger pieces leave fewer partial counts to add up.
COUNTED_BYTES = 2 << 20
#: Shares held at once while the sources of a language are compared.
CELLS = 1_000_000

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_COUNTED = "lang string, source string, term string, count long, documents long"


def padded(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """The spans as rows of ``width`` bytes, filled up with zeros."""
    column = np.arange(width)
    inside = column < lengths[:, None]
    return np.where(inside, data[np.minimum(starts[:, None] + column, max(len(data) - 1, 0))], 0).astype(np.uint8)


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order of unsigned keys, most significant first, by 16 bits at a time."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def count_runs(texts: Texts, group: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (group, start, length, count, documents) of the distinct terms of each group.

    ``group`` numbers the group of every text. ``start`` is one place of the term in the data.
    """
    starts, ends = texts.word_spans(_BETWEEN)
    lengths, owner = ends - starts, texts.text_of(starts)
    size_class = np.maximum(np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64), 3)
    for c in np.unique(size_class):
        at = np.flatnonzero(size_class == c)
        rows = padded(texts.data, starts[at], lengths[at], 1 << int(c))
        groups = group[owner[at]].astype(np.uint32)
        if c <= 4:
            words = list(rows.view(">u8").astype(np.uint64).T)
            order = radix_order([groups, *words])
            new = np.zeros(len(at), bool)
            for key in words:
                new[1:] |= np.diff(key[order]) != 0
        else:
            terms = rows.view(f"S{rows.shape[1]}").ravel()
            order = np.argsort(terms, kind="stable")
            order = order[radix_order([groups[order]])]
            new = np.concatenate(([False], terms[order][1:] != terms[order][:-1]))
        new[1:] |= np.diff(groups[order]) != 0
        new[0] = True
        text = owner[at][order]
        first = np.flatnonzero(new)
        other_text = new | np.concatenate(([True], text[1:] != text[:-1]))
        one = at[order[first]]
        yield groups[order[first]], starts[one], lengths[one], np.diff(first, append=len(at)), np.add.reduceat(other_text.astype(np.int64), first)


def spans_as_strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow string for every span of the data."""
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    strings = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken))
    return strings.cast(pa.string())


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents); every group also has a row for the term ''."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (pc.fill_null(batch.column(c), "").to_pylist() for c in ("lang", "source"))
            numbers: dict[tuple[str, str], int] = {}
            group = np.array([numbers.setdefault(key, len(numbers)) for key in zip(lang, source)], np.int64)
            names = [pa.array([key[k] for key in numbers], pa.string()) for k in (0, 1)]
            none = pa.array(np.zeros(len(numbers), np.int64))
            yield pa.RecordBatch.from_arrays([*names, pa.array([""] * len(numbers), pa.string()), none, none], ["lang", "source", "term", "count", "documents"])
            for texts in text_chunks(batch.column("text"), COUNTED_BYTES):
                texts.data = LOWER[texts.data]
                for groups, starts, lengths, counts, documents in count_runs(texts, group[texts.first :]):
                    columns = [n.take(pa.array(groups)) for n in names]
                    columns += [spans_as_strings(texts.data, starts, lengths), pa.array(counts, pa.int64()), pa.array(documents)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])

    counted = docs.select("lang", "source", "text").mapInArrow(count, _COUNTED)
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _share(count: str, total: str, terms: str) -> Column:
    """The share of a term in billionths; decimals keep the product exact."""
    return 1 + F.expr(f"cast(1000000000 as decimal(10)) * cast({count} + 1 as decimal(20)) div cast({total} + {terms} as decimal(20))")


def _compare_sources(left: pa.Table, right: pa.Table) -> pa.Table:
    """Summed differences of all pairs of a language's sources over one part of its terms."""
    sources = right.column("source").to_pylist()
    row = {s: k for k, s in enumerate(sources)}
    terms = left.column("term").combine_chunks().dictionary_encode()
    shares = np.repeat(right.column("unseen").to_numpy()[:, None], len(terms.dictionary), axis=1)
    shares[np.array([row[s] for s in left.column("source").to_pylist()], np.int64), terms.indices.to_numpy()] = left.column("share").to_numpy()
    sums = np.zeros((len(sources), len(sources)), np.int64)
    for k, own in enumerate(shares):
        sums[k] = ((own - shares) ** 2 // shares).sum(axis=1)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = pa.array(sources, pa.string())
    lang = right.column("lang").combine_chunks()
    return pa.table({"lang": lang.take(pa.array(a)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": sums[a, b]})


def divergence(docs: DataFrame) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) that set each source apart in its language.

    Part ``pair`` has every other source of the language with the summed difference of all
    kept terms, unseen ones included. Part ``term`` has the ``TOP_TERMS`` terms that a source
    uses more than its language does. Ranks start at 1, by falling value, then by item.

    ``docs`` needs text, lang and source; rows count one document each, repeated or not, and
    further columns are ignored. A group without terms still has its pairs. Texts are taken
    in pieces of a few megabytes, a longer one by itself. No documents give no rows.
    """
    ship_package(docs.sparkSession)
    counts = written(term_counts(docs), "term-counts")
    groups = counts.where("term = ''").select("lang", "source")
    in_lang = Window.partitionBy("lang", "term")
    kept = counts.where("term <> ''").withColumns({"everywhere": F.sum("documents").over(in_lang), "in_lang": F.sum("count").over(in_lang)})
    kept = written(kept.where(F.col("everywhere") >= MIN_DOCUMENTS).select("lang", "source", "term", "count", "in_lang"), "kept-terms")

    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    terms = kept.groupBy("lang", "term").agg(F.first("in_lang").alias("in_lang")).groupBy("lang")
    terms = terms.agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_n"))
    sources = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    groups = groups.join(totals, ["lang", "source"], "left").join(terms, "lang", "left").join(sources, "lang").fillna(0, ["n", "terms", "lang_n"])
    parts = F.greatest(F.ceil(F.col("terms") * F.col("sources") / CELLS), F.lit(1))
    groups = written(groups.select("lang", "source", "n", "terms", "lang_n", parts.alias("parts")), "term-groups")

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", F.pmod(F.xxhash64("term"), "parts").alias("part"),
        _share("count", "n", "terms").alias("share"), _share("in_lang", "lang_n", "terms").alias("lang_share"),
    )
    unseen = F.when(F.col("terms") > 0, _share("0", "n", "terms")).otherwise(1)
    groups = groups.select("lang", "source", unseen.alias("unseen"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    compared = shares.select("lang", "part", "source", "term", "share").groupBy("lang", "part").cogroup(groups.groupBy("lang", "part"))
    pairs = compared.applyInArrow(_compare_sources, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    difference = F.expr("(share - lang_share) * (share - lang_share) div lang_share")
    typical = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), difference.alias("value"))
    typical = typical.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS)
    out = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select("*", F.lit("pair").alias("part"), rank.alias("rank")).select(*out).union(typical.withColumn("part", F.lit("term")).select(*out))


def source_term_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each source of the folder's documents apart from others of its language."""
    return divergence(read_documents(spark, folder, "text", "lang", "source"))
