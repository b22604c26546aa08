"""Token counts of whole texts under a byte-level byte-pair vocabulary."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from winscore.llm.pair_merging import WordEncoder
from winscore.llm.runtime import read_documents, ship_package, with_fields

TOKEN_LIMIT = 512
GROUP_BYTES = 2 << 20
ADDED = ["n_bytes", "n_tokens", "over_limit"]

# A word with the space before it, or white space that no word follows. Byte-level
# vocabularies never join symbols across these borders.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_ENCODERS: dict[str, WordEncoder] = {}


def encoder_for(vocabulary: str) -> WordEncoder:
    """The process's encoder for a vocabulary, so reused workers keep their known words."""
    if vocabulary not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[vocabulary] = WordEncoder(vocabulary)
    return _ENCODERS[vocabulary]


def count_tokens(texts: list[str], encoder: WordEncoder) -> list[int]:
    """Tokens of each text. Special strings inside a text count as one token each."""
    special = re.compile("|".join(map(re.escape, encoder.special)) or r"(?!)")
    chunks, extra = [], []
    for text in texts:
        segments = special.split(text)
        chunks.append([c for s in segments for c in _CHUNKS.findall(s)])
        extra.append(len(segments) - 1)
    encoder.learn(set().union(*chunks))
    known = encoder.seen
    return [n + sum([len(known[c]) for c in own]) // 4 for own, n in zip(chunks, extra)]


def add_token_counts(docs: DataFrame, vocabulary_file: str, text: str = "text") -> DataFrame:
    """The documents with n_bytes (UTF-8), n_tokens and over_limit (more than ``TOKEN_LIMIT``).

    A null text counts as empty: 0 bytes, 0 tokens. Input columns with these names are
    replaced. Texts are counted whole, one after another, so memory follows the longest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    docs = docs.drop(*ADDED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(text), "")
            tokens = pa.array(_in_groups(texts, encoder), pa.int64())
            columns = [pc.binary_length(texts).cast(pa.int64()), tokens, pc.greater(tokens, TOKEN_LIMIT)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *ADDED])

    added = {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}
    return docs.mapInArrow(count, with_fields(docs.schema, added))


def _in_groups(texts: pa.Array, encoder: WordEncoder) -> list[int]:
    """Count groups of texts of about a megabyte, so new words are learned many at a time."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    counts: list[int] = []
    while (start := len(counts)) < len(texts):
        limit = (ends[start - 1] if start else 0) + GROUP_BYTES
        size = max(int(np.searchsorted(ends, limit, side="right")) - start, 1)
        counts += count_tokens(texts.slice(start, size).to_pylist(), encoder)
    return counts


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document under the 50k byte-level vocabulary.

    ``tokenizers`` is the folder of vocabulary files, by default ``TOKENIZER_DIR``.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = add_token_counts(read_documents(spark, folder, "doc_id", "text"), vocabulary)
    return counted.select("doc_id", *ADDED)
