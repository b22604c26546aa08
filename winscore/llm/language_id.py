"""Language identification in two steps: the language family first, then the language.

Both steps decide by one-versus-one linear support vector machines over hashed character
trigrams: between every two families, then between every two languages of the winning
family. Closely related languages thus only meet models trained to tell them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winscore.llm.arrow_text import LOWER, Texts, text_chunks
from winscore.llm.runtime import read_documents, ship_package, with_fields, written

#: About this many labelled texts of each language are learned from at most.
SAMPLE_PER_LANGUAGE = 1_000
FEATURE_BITS = 11
UNDETERMINED = "und"
ADDED = ["lang_pred", "score"]

# Families by ISO 639-1 code; any other label is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "indic": "hi ur bn pa mr gu ne",
    "turkic": "tr az kk ky uz",
    "uralic": "fi et hu",
    "baltic": "lt lv",
    "semitic": "ar he am mt",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def family_of(language: str) -> str:
    return _FAMILY_OF.get(language.lower()[:2] if "-" in language else language.lower(), language)


def trigram_slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed slot of every letter trigram, and the text it belongs to.

    Texts are lower-cased (Latin letters); digits, marks and white space count as one
    blank, however many stand together.
    """
    data = LOWER[texts.data]
    after_c3 = np.concatenate(([False], data[:-1] == 0xC3))
    data[after_c3 & (data >= 0x80) & (data <= 0x9E)] += 32
    letter = (data >= 0x80) | ((data >= 97) & (data <= 122))
    data[~letter] = 32
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    stays = letter.copy()
    stays[1:] |= letter[:-1]
    data, owner = data[stays].astype(np.uint32), owner[stays]
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    slots = (code * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    inside = owner[:-2] == owner[2:]
    return slots[inside].astype(np.int64), owner[:-2][inside]


@dataclass
class LanguageModel:
    """Pairwise linear models: ``weights[:, k]`` and ``bias[k]`` speak for ``pairs[k][0]`` when positive."""

    languages: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def _vote(self, margins: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the name that wins most of its duels (ties: the larger margins), and its narrowest margin."""
        points = np.zeros((len(margins), len(names)))
        narrowest = np.full((len(margins), len(names)), np.inf)
        for k, (a, b) in enumerate(self.pairs):
            if a in names and b in names:
                for name, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                    at = names.index(name)
                    points[:, at] += (margin > 0) + np.tanh(margin) / (2 * len(names))
                    narrowest[:, at] = np.minimum(narrowest[:, at], margin)
        best = points.argmax(axis=1)
        return best, narrowest[np.arange(len(best)), best]

    def predict(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of each row of pairwise margins."""
        families = sorted({f"family:{family_of(x)}" for x in self.languages})
        family, sure = self._vote(margins, families)
        language = np.empty(len(margins), object)
        for k, name in enumerate(families):
            rows = np.flatnonzero(family == k)
            members = [x for x in self.languages if f"family:{family_of(x)}" == name]
            best, within = self._vote(margins[rows], members)
            language[rows] = np.array(members, object)[best]
            sure[rows] = np.minimum(sure[rows], within)
        return language, 1 / (1 + np.exp(-np.clip(2 * sure, -30, 30)))


def _shares(texts: Texts) -> np.ndarray:
    """One row per text: the share of each slot among its trigrams."""
    slots, owner = trigram_slots(texts)
    size = 1 << FEATURE_BITS
    counts = np.bincount(owner * size + slots, minlength=len(texts) * size).reshape(len(texts), size)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def learn_languages(sample: DataFrame) -> LanguageModel:
    """Train the pairwise models on a bounded sample with columns text and lang."""
    ship_package(sample.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text"), 1 << 18):
                langs = batch.column("lang").slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([langs, pa.array(list(_shares(texts)))], ["lang", "shares"])

    known = written(sample.select("text", "lang").mapInArrow(features, "lang string, shares array<double>"), "language-sample")
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    families = {x: f"family:{family_of(x)}" for x in languages}
    duels = [({a}, {b}, a, b) for a, b in combinations(languages, 2) if families[a] == families[b]]
    for a, b in combinations(sorted(set(families.values())), 2):
        duels.append(({x for x in languages if families[x] == a}, {x for x in languages if families[x] == b}, a, b))
    vectors = known.select("lang", array_to_vector("shares").alias("features")).coalesce(2)
    pairs, weights, bias = [], [np.zeros(1 << FEATURE_BITS)], [0.0]
    for left, right, a, b in duels:
        rows = vectors.where(F.col("lang").isin(*left, *right))
        labelled = rows.select("features", F.col("lang").isin(*left).cast("double").alias("label"))
        fitted = LinearSVC(maxIter=8, regParam=0.01, tol=1e-3).fit(labelled)
        pairs.append((a, b))
        weights.append(fitted.coefficients.toArray())
        bias.append(fitted.intercept)
    return LanguageModel(languages, pairs, np.stack(weights[1:] or weights, axis=1), np.array(bias[1:] or bias))


def add_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents with lang_pred and score, judged by their whole texts.

    A text without any letter, and a null one, is ``und`` with score 0, as is every text
    when the model knows no language. Input columns with these names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*ADDED)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for texts in text_chunks(batch.column(text)):
                slots, owner = trigram_slots(texts)
                n = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
                sums = [np.bincount(owner, w[slots], len(texts)) for w in model.weights.T]
                margins = np.stack(sums, axis=1) / n[:, None] + model.bias
                found, score = (
                    model.predict(margins) if model.languages else (np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)))
                )
                latin = texts.totals((LOWER[texts.data] >= 97) & (LOWER[texts.data] <= 122))
                for k in np.flatnonzero(latin == 0):
                    own = texts.data[texts.offsets[k] : texts.offsets[k + 1]].tobytes().decode()
                    if not any(map(str.isalpha, own)):
                        found[k], score[k] = UNDETERMINED, 0.0
                languages += list(found)
                scores.append(score)
            if languages:
                columns = [pa.array(languages, pa.string()), pa.array(np.concatenate(scores))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *ADDED])

    return docs.mapInArrow(identify, with_fields(docs.schema, {"lang_pred": "string", "score": "double"}))


def language_sample(docs: DataFrame) -> DataFrame:
    """A bounded share of the labelled texts of each language, drawn by a hash of doc_id."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect():
        chosen = chosen | ((F.col("lang") == r["lang"]) & (draw < int(1_000_000 * SAMPLE_PER_LANGUAGE / r["n"])))
    return labelled.where(chosen)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = learn_languages(language_sample(read_documents(spark, folder, "doc_id", "text", "lang").where(~held_out)))
    docs = read_documents(spark, folder, "doc_id", "text")
    return add_languages(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *ADDED)
