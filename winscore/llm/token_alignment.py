"""Alignment of two tokenizers over the same texts.

Tokenizer A cuts the text, with a space before it, in one way, tokenizer B in another. Both
spell the same bytes, so a token of A and one of B are linked where their bytes overlap, and
the text falls into groups wherever a token of either ends at the same byte.

All documents of a chunk are walked together. One numpy vector holds the place of every
walker in A, another its place in B. A step emits each walker's link, and its cut if both
tokens end there, moves whichever token ends first, and drops the walkers that are done. A
long document has several walkers, each for a stretch of its A tokens.

A link's count is how many links of the whole corpus join the same two token ids. Chunks number
their own id pairs, so counts travel once per chunk and pair instead of once per document.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winscore.llm.pair_merging import byte_symbols
from winscore.llm.runtime import read_documents, ship_package, written

GROUP_BYTES = 4 << 20
#: A tokens that one walker passes.
STRETCH = 256

# How byte-level vocabularies split text before merging.
_PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space beyond this length is more than the faster encoder can take.
_LONG_GAP = re.compile(r"\s{5000}")

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_ENCODED = f"chunk long, doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, links binary, pairs array<long>, pair_links array<long>"
_ALIGNED = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, n_best long, count_sum long, groups_sha256 string"


class TokenTable:
    """The bytes of every token id, one after another."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def spell(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        shift = np.repeat(self.starts[ids] - (np.cumsum(lengths) - lengths), lengths)
        return self.data[np.arange(len(shift)) + shift]


@dataclass
class Tokens:
    """Token ids of several texts and how many each text has."""

    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]]) -> Tokens:
        counts = np.array([len(x) for x in lists], np.int64)
        return cls(np.fromiter((i for x in lists for i in x), np.int64, counts.sum()), counts)

    def only(self, texts: np.ndarray) -> Tokens:
        return Tokens(self.ids[np.repeat(texts, self.counts)], self.counts[texts])


class TokenizerPair:
    """Both tokenizers, from the text of a byte-level ``tokenizer.json`` and the bytes of a sentencepiece model."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(byte_level)
        value = {symbol: b for b, symbol in enumerate(byte_symbols())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(value[s] for s in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast_a = tiktoken.Encoding("byte-level", pat_str=_PRETOKENS, mergeable_ranks=ranks, special_tokens={})
        self.slow_a = Tokenizer.from_str(byte_level)
        self.slow_a.encode_special_tokens = True
        by_id = {i: token for token, i in ranks.items()}
        self.table_a = TokenTable([by_id.get(i, b"") for i in range(max(by_id) + 1)])
        self.model_b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self.model_b.piece_size())
        names = [self.model_b.id_to_piece(i) for i in ids]
        self.table_b = TokenTable([bytes([int(n[1:-1], 16)]) if self.model_b.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids, names)])

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens, np.ndarray]:
        """Tokens of the texts that both tokenizers give back byte for byte, and which texts those are."""
        a = Tokens.of([self._encode_a(f" {t}") if t else [] for t in texts])
        b = Tokens.of(self.model_b.encode(texts, num_threads=1) if texts else [])
        data = [f" {t}".encode() if t else b"" for t in texts]
        sizes = np.array([len(d) for d in data], np.int64)
        data = np.frombuffer(b"".join(data), np.uint8)
        right = np.ones(len(texts), bool)
        for tokens, table in ((a, self.table_a), (b, self.table_b)):
            right &= spelled(tokens, table, data, sizes)
        return a.only(right), b.only(right), right

    def _encode_a(self, text: str) -> list[int]:
        if _LONG_GAP.search(text):
            return self.slow_a.encode(text, add_special_tokens=False).ids
        return self.fast_a.encode_ordinary(text)


def sums_of(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; a run may be empty."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def spelled(tokens: Tokens, table: TokenTable, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text, whether its tokens' bytes are those of the text in ``data``."""
    right = sums_of(table.lengths[tokens.ids], tokens.counts) == sizes
    wrong = table.spell(tokens.only(right).ids) != data[np.repeat(right, sizes)]
    right[right] = sums_of(wrong.astype(np.int64), sizes[right]) == 0
    return right


def walk(ends_a: np.ndarray, ends_b: np.ndarray, counts_a: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links (index in A, index in B) in any order, and cuts in text order, as four arrays.

    ``ends_a`` and ``ends_b`` are the byte ends of all tokens over texts laid end to end.
    """
    stretches = -(-counts_a // STRETCH)
    text = np.repeat(np.arange(len(counts_a)), stretches)
    number = np.arange(len(text)) - (np.cumsum(stretches) - stretches)[text]
    last = np.cumsum(counts_a)[text]
    a = last - counts_a[text] + number * STRETCH
    stop = np.minimum(a + STRETCH, last)
    b = np.searchsorted(ends_b, np.concatenate(([0], ends_a))[a], side="right")
    links, cuts = [(a[:0], b[:0])], [(a[:0], b[:0])]
    while len(a):
        links.append((a, b))
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cuts.append((a[cut], b[cut]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    (link_a, link_b), (cut_a, cut_b) = (tuple(map(np.concatenate, zip(*x))) for x in (links, cuts))
    return link_a, link_b, np.sort(cut_a), np.sort(cut_b)


def group_digests(a: Tokens, b: Tokens, cut_a: np.ndarray, cut_b: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, written like ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
    size_a, size_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
    total = len(a.ids) + len(b.ids)
    ids, sign = np.zeros(total, np.int64), np.full(total, ord(","), np.uint8)
    ids[np.arange(len(a.ids)) + np.repeat(cut_b + 1 - size_b, size_a)] = a.ids
    ids[np.arange(len(b.ids)) + np.repeat(cut_a + 1, size_b)] = b.ids
    sign[cut_a + cut_b + 1 - size_b] = ord("|")
    sign[cut_a + cut_b + 1] = ord(";")
    counts = a.counts + b.counts
    sign[(np.cumsum(counts) - 1)[counts > 0]] = 0
    names = np.arange(ids.max(initial=0) + 1).astype("S")
    digits = names.view(np.uint8).reshape(len(names), -1)
    written_out = np.concatenate((digits[ids], sign[:, None]), axis=1)
    shown = written_out != 0
    ends = np.cumsum(sums_of(shown.sum(axis=1), counts))
    text = memoryview(written_out[shown])
    return [hashlib.sha256(text[start:end]).hexdigest() if end > start else "" for start, end in zip([0, *ends], ends)]


def align(texts: list[str], tokenizers: TokenizerPair) -> tuple[dict[str, np.ndarray | list], np.ndarray, np.ndarray]:
    """Columns of the texts, the chunk's linked id pairs (as one number each) and their counts.

    The column ``links`` has the numbers of a text's pairs in rising order, repeated as often
    as they are linked, as compressed steps from one to the next.
    """
    a, b, right = tokenizers.encode(texts)
    ends_a, ends_b = (np.cumsum(t.lengths[x.ids]) for t, x in ((tokenizers.table_a, a), (tokenizers.table_b, b)))
    link_a, link_b, cut_a, cut_b = walk(ends_a, ends_b, a.counts)
    owner = np.repeat(np.arange(len(a.counts)), a.counts)
    pairs, number, totals = np.unique(a.ids[link_a] * len(tokenizers.table_b.lengths) + b.ids[link_b], return_inverse=True, return_counts=True)
    by_text = np.sort(owner[link_a] * max(len(pairs), 1) + number)
    n_links = np.bincount(owner[link_a], minlength=len(a.counts))
    number = by_text % max(len(pairs), 1)
    steps = np.diff(number, prepend=0)
    first = (np.cumsum(n_links) - n_links)[n_links > 0]
    steps[first] = number[first]
    steps = steps.astype("<u4")
    packed = [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in np.split(steps, np.cumsum(n_links)[:-1])] if len(n_links) else []
    found = {"n_a": a.counts, "n_b": b.counts, "n_groups": np.bincount(owner[cut_a], minlength=len(a.counts)), "n_links": n_links}
    columns: dict[str, np.ndarray | list] = {}
    for name, values in found.items():
        columns[name] = np.zeros(len(texts), np.int64)
        columns[name][right] = values
    for name, values in (("groups_sha256", group_digests(a, b, cut_a, cut_b)), ("links", packed)):
        every = iter(values)
        columns[name] = [next(every) if r else None for r in right]
    return columns, pairs, totals


def _sum_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Add to one chunk's documents what is known about the counts of their links."""
    total, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    number = counts.column("number").to_numpy()
    total[number], best[number] = counts.column("total").to_numpy(), counts.column("best").to_numpy()
    sums = np.zeros((2, len(documents)), np.int64)
    for k, (links, n) in enumerate(zip(documents.column("links").to_pylist(), documents.column("n_links").to_pylist())):
        if n:
            at = np.cumsum(np.frombuffer(pa.decompress(links, 4 * n, "zstd"), "<u4"), dtype=np.int64)
            sums[:, k] = best[at].sum(), total[at].sum()
    columns = {c: documents.column(c) for c in ("doc_id", *COUNTS)}
    return pa.table({**columns, "n_best": sums[0], "count_sum": sums[1], "groups_sha256": documents.column("groups_sha256")})


def align_documents(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """Per document: doc_id, the numbers of A tokens, B tokens, groups and links, how many links
    are the most frequent one of their B token (``n_best``, ties included), the sum of the links'
    counts, and a digest of the groups.

    A null or empty text has no tokens, nor has one that a tokenizer does not give back byte for
    byte; all its numbers are 0 and the digest is ''. Rows with equal or no doc_id stay apart.
    Texts are encoded whole, a few megabytes at a time, a longer one by itself. Columns other
    than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(*files.value)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(batch):
                end = max(int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + GROUP_BYTES, side="right")), start + 1)
                rows = batch.slice(start, end - start)
                columns, pairs, totals = align(pc.fill_null(rows.column("text"), "").to_pylist(), tokenizers)
                digests = [d or "" for d in columns["groups_sha256"]]
                none = pa.nulls(len(rows), pa.list_(pa.int64()))
                fields = [pa.array(np.full(len(rows), chunk)), rows.column("doc_id"), *[pa.array(columns[c]) for c in COUNTS]]
                fields += [pa.array(digests, pa.string()), pa.array(columns["links"], pa.binary()), none, none]
                names = [f.split()[0] for f in _ENCODED.split(", ")]
                yield pa.RecordBatch.from_arrays(fields, names)
                only = {"chunk": [chunk], "pairs": [pairs], "pair_links": [totals]}
                schema = pa.schema([(n, f.type) for n, f in zip(names, fields)])
                yield pa.RecordBatch.from_arrays([pa.array(only.get(f.name, [None]), f.type) for f in schema], schema=schema)
                start, chunk = end, chunk + 1

    encoded = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _ENCODED), "encoded-texts")
    of_chunks = encoded.where("pairs is not null")
    pairs = of_chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "pair_links")).alias("number", "pair"))
    pairs = pairs.select("chunk", "number", F.col("pair.pairs").alias("pair"), F.col("pair.pair_links").alias("links"))
    totals = pairs.groupBy("pair").agg(F.sum("links").alias("total"))
    # A B token meets at most as many A tokens as there are in that vocabulary.
    vocabulary = _vocabulary_size(pieces_file)
    highest = F.max("total").over(Window.partitionBy(F.col("pair") % vocabulary))
    totals = totals.select("pair", "total", (F.col("total") == highest).cast("long").alias("best"))
    known = pairs.join(totals, "pair").select(F.col("chunk").alias("of_chunk"), "number", "total", "best")
    documents = encoded.where("pairs is null").select("chunk", "doc_id", *COUNTS, "groups_sha256", "links")
    return documents.groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInArrow(_sum_up, _ALIGNED)


def _vocabulary_size(pieces_file: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=pieces_file).piece_size()


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The 50k byte-level vocabulary aligned with the 32k piece vocabulary over the folder's documents.

    ``tokenizers`` is the folder of vocabulary files, by default ``TOKENIZER_DIR``.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_documents(spark, folder, "doc_id", "text")
    return align_documents(docs, os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
