"""Toxicity scores from a learned lexicon, found again through misspellings.

Terms and stems that mark toxic documents are learned from a bounded sample of labelled
texts and stored in a trie. A Levenshtein automaton of one edit is intersected with the
trie: its states are sets of trie nodes with the edits spent, made as words need them, so
looking a word up costs one table step per character. Around every hit its context tells
quotation from abuse: hits inside a pair of quotation marks, or after a reporting verb in
the same sentence, are counted apart, with a weight of their own in the final score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winscore.llm.runtime import read_documents, ship_package, with_fields, written

#: At most about this many labelled texts of each class are learned from.
TOXIC_SAMPLE, CLEAN_SAMPLE = 4_000, 12_000
MIN_STEM = 3
MIN_FUZZY = 5
#: Terms have at most so many letters; longer words are still found by what they begin with.
MAX_STEM = 64
#: An automaton starts afresh beyond so many states, so that its memory stays bounded.
MAX_STATES = 100_000
THRESHOLD = 0.3
WINDOW = 60
ADDED = ["score", "predicted", "abusive_hits", "quoted_hits"]

_WORD = re.compile(r"\w+")
# Quotations within a line, by the marks of several languages; apostrophes inside words are no marks.
_QUOTED = re.compile(
    r'"[^"\n]*"|“[^“”\n]*”|„[^„“”\n]*[“”]|«[^«»\n]*»|»[^«»\n]*«|‘[^‘’\n]*’'
    r"|(?<!\w)'(?:[^'\n]|(?<=\w)'(?=\w))+'(?!\w)"
)
_SENTENCE_END = re.compile(r"[.!?\n]")
# Verbs that report speech.
_REPORTS = re.compile(
    r"\b(said|says|wrote|writes|called|quoted|quote|sagte|schrieb|nannte|zitiert|"
    r"dit|écrit|appelé|citation|dijo|escribió|llamó|cita)\b"
)


@dataclass
class Lexicon:
    """Terms with their weights; a stem also matches every longer word.

    ``forms`` are whole words, each with the stem it begins with, that are found misspelled, too.
    """

    weights: dict[str, float] = field(default_factory=dict)
    stems: frozenset[str] = frozenset()
    ordinary: frozenset[str] = frozenset()
    model: tuple[float, float, float] = (-4.0, 1.0, 0.25)
    forms: dict[str, str] = field(default_factory=dict)


class FuzzyTrie:
    """A trie of terms intersected with Levenshtein automata of distance one.

    Words shorter than ``MIN_FUZZY`` must be spelled exactly,
    and so must stems, apart from the whole words known to begin with them. Automaton states are built on first use and kept.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.fuzzy = [False]
        for term in sorted({*lexicon.weights, *lexicon.forms}):
            node = 0
            for ch in term:
                if ch not in self.children[node]:
                    self.children[node][ch] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.fuzzy.append(False)
                node = self.children[node][ch]
            self.term[node] = lexicon.forms.get(term, term)
            self.fuzzy[node] = len(term) >= MIN_FUZZY and (term not in lexicon.stems or term in lexicon.forms)
        self._begin()

    def _begin(self) -> None:
        start = frozenset([(0, 0)])
        self.states = {start: 0}
        self.members = [start]
        self.moves: list[dict[str, int]] = [{}]
        self.found: list[tuple[str, int] | None] = [None]
        self.final = [False]

    def _step(self, state: int, ch: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            below = self.children[node]
            if ch in below:
                reached.add((below[ch], edits))
            if edits == 0:
                reached.add((node, 1))
                reached.update((child, 1) for child in below.values())
                reached.update((self.children[c][ch], 1) for c in below.values() if ch in self.children[c])
        key = frozenset(reached)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            self._describe(key)
        self.moves[state][ch] = self.states[key]
        return self.states[key]

    def _describe(self, members: frozenset[tuple[int, int]]) -> None:
        """What a word that ends in this state matches, and whether longer words match too."""
        ends = [(edits, node) for node, edits in members if self.term[node]]
        ends += [(1, c) for n, e in members if e == 0 and n for c in self.children[n].values() if self.term[c]]
        stems = [self.term[n] for e, n in ends if e == 0 and self.term[n] in self.lexicon.stems]
        usable = [(e, self.term[n]) for e, n in ends if e == 0 or self.fuzzy[n]]
        self.found.append((stems[0], 0) if stems else (min(usable)[1], min(usable)[0]) if usable else None)
        self.final.append(bool(stems) or not members)

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term and its distance, or None."""
        if len(self.members) > MAX_STATES:
            self._begin()
        state = 0
        for ch in word:
            nxt = self.moves[state].get(ch)
            state = self._step(state, ch) if nxt is None else nxt
            if self.final[state]:
                break
        hit = self.found[state]
        return None if hit and hit[1] and word in self.lexicon.ordinary else hit


class Scorer:
    """Evidence of abuse and of quotation in texts."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.trie = FuzzyTrie(lexicon)
        self.lexicon = lexicon
        self.checked: set[str] = set()
        self.hits: dict[str, float] = {}

    def evidence(self, text: str) -> tuple[float, float, int, int]:
        """Weight of abusive and of quoted hits, and the number of each."""
        lowered = text.lower()
        words = set(_WORD.findall(lowered))
        if len(self.checked) > 1_000_000:
            self.checked = set()
        for word in words - self.checked:
            if match := self.trie.match(word):
                self.hits[word] = self.lexicon.weights[match[0]] / (1 + match[1])
        self.checked |= words
        if self.hits.keys().isdisjoint(words):
            return 0.0, 0.0, 0, 0
        quotations = [m.span() for m in _QUOTED.finditer(lowered)]
        abusive, quoted = {}, {}
        counts = [0, 0]
        for m in _WORD.finditer(lowered):
            if weight := self.hits.get(m[0]):
                sentence = _SENTENCE_END.split(lowered[max(0, m.start() - WINDOW) : m.start()])[-1]
                last = bisect_right(quotations, m.span()) - 1
                is_quote = last >= 0 and m.end() <= quotations[last][1] or bool(_REPORTS.search(sentence))
                (quoted if is_quote else abusive)[m[0]] = weight
                counts[is_quote] += 1
        quoted = {w: v for w, v in quoted.items() if w not in abusive}
        return sum(abusive.values(), 0.0), sum(quoted.values(), 0.0), counts[0], counts[1]


def probability(abusive: np.ndarray, quoted: np.ndarray, model: tuple[float, float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model[0] + model[1] * abusive + model[2] * quoted, -30, 30)))


def _contexts(sample: DataFrame) -> DataFrame:
    """Distinct (toxic, word, word before it): copies of a text add nothing."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}_]+"), lambda w: w != "")
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("previous"))
    return (
        sample.select("toxic", F.explode(pairs).alias("p"))
        .where("p.word is not null")
        .select("toxic", "p.word", F.xxhash64("p.previous").alias("previous"))
        .distinct()
    )


def learn_lexicon(sample: DataFrame, clean_share: float = 0.9) -> Lexicon:
    """Terms that mark toxic texts, from a bounded sample with columns text and toxic.

    Every prefix of at least ``MIN_STEM`` characters is weighed by how many distinct
    contexts it has in toxic and in clean texts. Of nested prefixes the one with the
    strongest evidence stands, the longest among equals. ``clean_share`` is the share of
    clean texts outside the sample.
    """
    contexts = written(_contexts(sample), "toxicity-contexts")
    sizes = {r["toxic"]: r["n"] for r in contexts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Lexicon()
    share = sizes[1] / (sizes[0] + sizes[1])
    stem = F.explode(F.transform(F.sequence(F.lit(MIN_STEM), F.least(F.length("word"), F.lit(MAX_STEM))), lambda k: F.substring(F.col("word"), F.lit(1), k)))
    prefixes = contexts.where(F.length("word") >= MIN_STEM)
    counted = (
        prefixes.select("toxic", "previous", F.length("word").alias("letters"), stem.alias("stem"))
        .groupBy("stem")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"), F.max("letters").alias("longest"))
        .where(F.col("t") >= 3)
    )
    t, both = F.col("t"), F.col("t") + F.col("c")
    surplus = t * F.log(t / (both * share)) + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (both * (1 - share)))).otherwise(0.0)
    needed = math.log(sizes[1])
    strong = counted.withColumn("evidence", surplus).where((t > 3 * share * both) & (F.col("evidence") > needed))
    rows = strong.orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").collect()
    weights: dict[str, float] = {}
    stems, taken = set(), set()
    for r in rows:
        term = r["stem"]
        if term in taken or any(term[:k] in weights for k in range(MIN_STEM, len(term))):
            continue
        weights[term] = math.log((r["t"] + 0.5) / (r["c"] + 0.5) * (1 - share) / share)
        taken.update(term[:k] for k in range(MIN_STEM, len(term) + 1))
        if r["longest"] > len(term):
            stems.add(term)
    forms = _whole_words(contexts.where("toxic = 1").select("word").distinct(), stems)
    draft = Lexicon(weights, frozenset(stems), forms=forms)
    ordinary = _misspelled_but_ordinary(contexts.where("toxic = 0").select("word").distinct(), draft)
    lexicon = Lexicon(weights, frozenset(stems), ordinary, forms=forms)
    lexicon.model = _calibrate(add_scores(sample, lexicon).select("toxic", "abusive", "quoted").toPandas(), clean_share)
    return lexicon


def _whole_words(words: DataFrame, stems: set[str]) -> dict[str, str]:
    """The words that begin with a stem of at least ``MIN_FUZZY`` letters, with that stem."""
    long_stems = {s for s in stems if len(s) >= MIN_FUZZY}
    if not long_stems:
        return {}
    stem = F.explode(F.transform(F.sequence(F.lit(MIN_FUZZY), F.least(F.length("word"), F.lit(MAX_STEM))), lambda k: F.substring(F.col("word"), F.lit(1), k)))
    begun = words.where(F.length("word") >= MIN_FUZZY).select("word", stem.alias("stem"))
    known = words.sparkSession.createDataFrame([(s,) for s in sorted(long_stems)], "stem string")
    return {r["word"]: r["stem"] for r in begun.join(F.broadcast(known), "stem").collect()}


def _misspelled_but_ordinary(words: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Words of clean texts that only look like misspelled terms."""
    ship_package(words.sparkSession)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = FuzzyTrie(lexicon)
        for batch in batches:
            yield batch[[bool((m := trie.match(w)) and m[1]) for w in batch["word"]]]

    return frozenset(r["word"] for r in words.mapInPandas(near, "word string").collect())


def _calibrate(scored: pd.DataFrame, clean_share: float) -> tuple[float, float, float]:
    """Logistic weights for abusive and quoted evidence, drawn towards a quarter for quotes."""
    x = np.column_stack([np.ones(len(scored)), scored["abusive"], scored["quoted"]])
    y = scored["toxic"].to_numpy(float)
    row_weight = np.where(y == 1, (1 - clean_share) / max(y.mean(), 1e-9), clean_share / max(1 - y.mean(), 1e-9))
    prior, pull = np.array([-4.0, 1.0, 0.25]), np.array([1.0, 4.0, 4.0])
    beta = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (row_weight * (y - p)) - pull * (beta - prior)
        curvature = (x * (row_weight * p * (1 - p))[:, None]).T @ x + np.diag(pull)
        step = np.linalg.solve(curvature, gradient)
        beta = beta + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(max(beta[1], 0.0)), float(np.clip(beta[2], 0.0, max(beta[1], 0.0)))


def add_scores(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """The documents with score, predicted, hit counts and the evidence behind them.

    Whole texts are read. A null or empty text has no evidence and gets the score that
    goes with none. Input columns with the names of added ones are replaced.
    """
    ship_package(docs.sparkSession)
    added = {"abusive": "double", "quoted": "double", "abusive_hits": "long", "quoted_hits": "long", "score": "double"}
    docs = docs.drop(*added, "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [scorer.evidence(t.as_py() or "") for t in batch.column(text)]
            abusive, quoted, hits, quotes = (np.array(c) for c in zip(*found))
            columns = [abusive, quoted, hits, quotes, probability(abusive, quoted, lexicon.model)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], [*batch.schema.names, *added])

    scored = docs.mapInArrow(score, with_fields(docs.schema, added))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """Texts of a bounded sample of labelled documents, and the share of clean labels.

    ``labels`` has doc_id and toxic (0 or 1). The sample is drawn by a hash of doc_id and
    holds about ``TOXIC_SAMPLE`` and ``CLEAN_SAMPLE`` rows at most, so it can be broadcast.
    """
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    sizes = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    limits = {1: TOXIC_SAMPLE, 0: CLEAN_SAMPLE}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for label, n in sizes.items():
        chosen = chosen | ((F.col("toxic") == label) & (draw < int(1_000_000 * limits[label] / n)))
    sample = labels.where(chosen).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return written(texts, "toxicity-sample"), sizes.get(0, 0) / max(sum(sizes.values()), 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels.

    The rest of the documents is marked as held out, for judging the scores.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = read_documents(spark, folder, "doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").cast("int"))
    lexicon = learn_lexicon(*labelled_sample(docs, labels.where(~held_out)))
    return add_scores(docs, lexicon).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *ADDED)
