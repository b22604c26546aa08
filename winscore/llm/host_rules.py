"""Quality rules for documents, with a verdict on every host.

Each text is held against two base rules: too few words, and too many words in repeated
three-word windows. Failures are then counted by host. A host's failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to them, so a host with a handful
of documents is not condemned by chance. Documents of hosts whose shrunk rate reaches
the limit are rejected along with the documents that fail themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winscore.llm.arrow_text import IS_SPACE, Texts, text_chunks, windows
from winscore.llm.runtime import put_back, read_documents, set_aside, ship_package, with_fields, written

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
HOST_FAILURE_LIMIT = 0.9

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ADDED = [*COUNTS, "base_failed", "host_failure_rate", "host_rejected", "kept"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _count(texts: Texts) -> list[np.ndarray]:
    n = len(texts)
    starts, ends = texts.word_spans()
    owner = texts.text_of(starts)
    first_bytes = ~IS_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)

    lines_from = np.union1d(texts.offsets[:-1], np.flatnonzero(texts.data == 10) + 1)
    lines_from = lines_from[lines_from < len(texts.data)]
    lines_to = np.append(lines_from, len(texts.data))[1:]
    worded = np.searchsorted(starts, lines_to) > np.searchsorted(starts, lines_from)
    lines_from, lines_to = lines_from[worded], lines_to[worded]
    lines_to = lines_to - (texts.data[lines_to - 1] == 10)
    line_owner = texts.text_of(lines_from)
    lines = np.stack([line_owner.astype(np.uint64), texts.span_hashes(lines_from, lines_to)], axis=1)
    order = np.lexsort((lines[:, 1], lines[:, 0]))
    again = np.all(lines[order][1:] == lines[order][:-1], axis=1)

    hashes, at = windows(texts.span_hashes(starts, ends), owner, 3)
    by_text = np.lexsort((hashes, owner[at]))
    same = (hashes[by_text][1:] == hashes[by_text][:-1]) & (owner[at][by_text][1:] == owner[at][by_text][:-1])
    repeated = at[by_text[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(at) else at
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[repeated + k] = True

    return [
        np.bincount(owner, minlength=n),
        texts.totals(first_bytes),
        texts.totals(_SYMBOL[texts.data]),
        np.bincount(line_owner[order][1:][again], minlength=n),
        np.bincount(owner[covered], minlength=n),
    ]


def add_word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with the columns ``COUNTS`` added, taken over whole texts (null: empty).

    n_words: words; word_chars: code points in words; n_symbols: characters of ``#*$%&|<>``;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words in
    three-word windows that occur at least twice in the text.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_count(chunk) for chunk in text_chunks(batch.column(text))]
            columns = [pa.array(np.concatenate(p).astype(np.int64)) for p in zip(*parts)]
            if columns:
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *COUNTS])

    return docs.mapInArrow(count, with_fields(docs.schema, dict.fromkeys(COUNTS, "long")))


def base_rule_failed() -> Column:
    """Whether a counted document breaks one of the two base rules."""
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeats


def host_failure_rates(judged: DataFrame, host: str) -> DataFrame:
    """One row per host: documents, failures and the failure rate shrunk by a beta prior.

    The prior's mean and strength come from all hosts by the method of moments: the spread
    of their rates beyond what chance explains says how much hosts truly differ.
    Documents without a host belong to none and are judged by themselves alone.
    """
    hosts = written(
        judged.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("host_documents"), F.count_if("base_failed").alias("host_failures")),
        "host-failures",
    )
    n, failed = F.col("host_documents"), F.col("host_failures")
    total = hosts.agg(
        F.sum(n).alias("n"), F.sum(failed).alias("k"), F.count("*").alias("hosts"),
        F.sum(failed * failed / n).alias("kk"), F.sum(n * n).alias("nn"),
    ).first()
    if not total["n"]:
        return hosts.withColumn("host_failure_rate", F.lit(0.0))
    size, mean = total["n"], total["k"] / total["n"]
    noise = mean * (1 - mean)
    between = total["kk"] - size * mean * mean - (total["hosts"] - 1) * noise
    scale = size - total["nn"] / size
    spread = max(between / scale, 0.0) if scale > 0 else 0.0
    strength = noise / spread - 1 if spread > 0 else float(size)
    strength = min(max(strength, 1.0), float(size))
    return hosts.withColumn("host_failure_rate", (failed + strength * mean) / (n + strength))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents with the columns ``ADDED``; ``kept`` is the final verdict.

    Input columns with the name of an added column are replaced. An empty table gives an
    empty table, and repeated rows are judged like any other.
    """
    docs, renamed = set_aside(docs.drop(*ADDED), ["_host"])
    counted = add_word_counts(docs, text).withColumn("base_failed", base_rule_failed())
    hosts = host_failure_rates(counted.select(host, "base_failed"), host)
    rates = written(hosts.select(F.col("host").alias("_host"), "host_failure_rate"), "host-rates")
    rejected = F.coalesce(F.col("host_failure_rate") >= HOST_FAILURE_LIMIT, F.lit(False))
    return (
        counted.join(rates, counted[host] == rates["_host"], "left")
        .drop("_host")
        .withColumn("host_rejected", rejected)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
        .withColumnsRenamed(renamed)
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the input's own columns."""
    aside, renamed = set_aside(docs, ADDED)
    return put_back(judge_documents(aside).where("kept"), docs.columns, renamed)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of the folder."""
    judged = judge_documents(read_documents(spark, folder, "doc_id", "source", "text"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "source", "host_failure_rate")
