"""Best-fit decreasing packing of tokenized documents into fixed-length sequences.

Documents longer than a sequence are cut; every piece then goes to the open sequence with
the least room that still holds it, longest pieces first. Pieces of equal length are
interchangeable, so the packing is planned on the number of pieces of each length: at
most one row per possible length, whatever the size of the corpus. A segment tree over
remaining capacities finds the tightest open sequence in logarithmic time. The plan says
where the first, second, ... piece of each length goes; pieces are numbered within their
length by a distributed sort and look up their place.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winscore.llm.runtime import read_documents, ship_package, written
from winscore.llm.token_counts import GROUP_BYTES, encoder_for
from winscore.operators.ordering import row_numbers

SEQUENCE_TOKENS = 4096
END_ID = 1
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
STEPS = "length long, steps array<struct<first:long, per_sequence:long, sequence:long, offset:long>>"


class CapacityTree:
    """Segment tree over remaining capacities; a leaf is set while a sequence has that much room."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open = bytearray(2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = self.leaves + room
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] | self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``."""
        node = self.leaves + length
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan_packing(pieces_by_length: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """Per length, the steps (first, per_sequence, sequence, offset) of best-fit decreasing.

    Counting pieces of one length from 0, piece ``first + i`` goes to ``sequence +
    i // per_sequence``, at ``offset + length * (i % per_sequence)``. Sequences with equal
    room are kept as runs, so a step places any number of pieces.
    """
    tree = CapacityTree(capacity)
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    plan: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    sequences = 0

    def leave_open(room: int, start: int, count: int) -> None:
        if room and count:
            runs[room].append((start, count))
            tree.mark(room, True)

    for length in sorted(pieces_by_length, reverse=True):
        placed, total = 0, pieces_by_length[length]
        while placed < total:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                start, available = sequences, -(-(total - placed) // (capacity // length))
                sequences += available
            else:
                start, available = runs[room].pop()
                if not runs[room]:
                    tree.mark(room, False)
            each = room // length
            full, rest = divmod(min(total - placed, each * available), each)
            plan[length].append((placed, each, start, capacity - room))
            placed += full * each + rest
            leave_open(room - each * length, start, full)
            leave_open(room - rest * length, start + full, int(rest > 0))
            used = full + (rest > 0)
            leave_open(room, start + used, available - used)
    return dict(plan)


def token_pieces(docs: DataFrame, vocabulary_file: str, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids followed by ``END_ID``, cut into pieces of a sequence at most.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers), and with ``keep_ids``
    the ids themselves. A null or empty text is one piece that holds only ``END_ID``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    end = np.array([END_ID], "<u4").tobytes()
    width = 4 * SEQUENCE_TOKENS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary.value)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), pc.fill_null(batch.column(1), "")
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(texts):
                limit = (ends[at - 1] if at else 0) + GROUP_BYTES
                size = max(int(np.searchsorted(ends, limit, side="right")) - at, 1)
                words = [t.replace("\n", " ").split(" ") for t in texts.slice(at, size).to_pylist()]
                encoder.learn(set().union(*words))
                known, rows = encoder.seen, []
                for doc_id, own in zip(doc_ids[at : at + size], words):
                    ids = b"".join([known[w] for w in own]) + end
                    for k in range(0, len(ids), width):
                        part = ids[k : k + width]
                        rows.append((doc_id, k // width, k // 4, len(part) // 4, zlib.crc32(part), part))
                at += size
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                arrays = [pa.array(c, t) for c, t in zip(columns, kinds)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    arrays.append(pa.array([np.frombuffer(p, "<u4").astype(np.int32) for p in columns[5]]))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names)

    schema = PIECES + (", ids array<int>" if keep_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces with the sequence_id and offset that best-fit decreasing gives them.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``). Repeated rows are packed
    as often as they occur; an empty table gives an empty table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(list(plan_packing(counts, capacity).items()), STEPS)
    numbered = row_numbers(pieces, ["length"], [F.col("doc_id"), F.col("piece")], "_number")
    index = F.col("_number") - 1
    step = F.element_at(F.filter("steps", lambda s: s["first"] <= index), -1)
    placed = numbered.join(F.broadcast(plan), "length").withColumn("_step", step)
    place = index - F.col("_step.first")
    return placed.select(
        *pieces.columns,
        (F.col("_step.sequence") + F.floor(place / F.col("_step.per_sequence"))).alias("sequence_id"),
        (F.col("_step.offset") + F.col("length") * (place % F.col("_step.per_sequence"))).alias("offset"),
    )


def pack_documents(docs: DataFrame, vocabulary_file: str, keep_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece with its place."""
    return pack_pieces(written(token_pieces(docs, vocabulary_file, keep_ids), "token-pieces"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document of the folder packed into sequences of 4096 tokens.

    ``tokenizers`` is the folder of vocabulary files, by default ``TOKENIZER_DIR``.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, folder, "doc_id", "text"), vocabulary)
