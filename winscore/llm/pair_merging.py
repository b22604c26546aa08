"""Byte-pair encoding of many words at once with numpy.

All words of a batch lie one after another in ragged arrays. Every round finds each
word's adjacent pair of lowest rank, merges all its occurrences in all words together,
and looks up ranks again only beside the merged symbols. Words without a known pair are
finished. Vocabularies are read from ``tokenizer.json`` files; a word outside the Latin
script is left to the ``tokenizers`` library, so its Unicode rules always hold.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import regex

NEVER = np.int64(1 << 40)
CACHED_WORDS = 200_000
#: A letter beyond the Latin ones handled here; the first of its two bytes marks a border.
_BREAK = "\u01ff"
_LATIN = re.compile(r"[\x00-\x1b\x20-\u017f]*")


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def _bytes_of(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of Latin strings without gaps, and the number of bytes of each."""
    data = np.frombuffer("".join([p + _BREAK for p in parts]).encode(), np.uint8)
    breaks = np.flatnonzero(data == _BREAK.encode()[0])
    stays = np.ones(len(data), bool)
    stays[breaks] = stays[breaks + 1] = False
    return data[stays], np.diff(breaks, prepend=-2) - 2


class PairMerger:
    """Applies a vocabulary's merges to byte strings."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = "") -> None:
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + suffix] for s in symbols], np.int64)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        left = np.repeat(self.inner, 256)
        self.first_inner = self.ranks(left, np.tile(self.inner, 256))
        self.first_final = self.ranks(left, np.tile(self.final, 256))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NEVER)

    def encode(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words one after another, and the number of ids of each.

        ``data`` holds the words' bytes without gaps, ``lengths`` the bytes of each word.
        """
        symbols = self.inner[data]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[data[last]]
        pairs = data[:-1].astype(np.int64) << 8 | data[1:]
        ranks = np.append(self.first_inner[pairs], NEVER)
        before_last = last[lengths > 1] - 1
        ranks[before_last] = self.first_final[pairs[before_last]]
        ranks[last] = NEVER
        which = np.arange(len(lengths))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(which):
            lowest = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
            active = lowest != NEVER
            if not active.all():
                rows = np.repeat(active, lengths)
                done.append((which[~active], lengths[~active], symbols[~rows]))
                which, lengths, lowest = which[active], lengths[active], lowest[active]
                symbols, ranks = symbols[rows], ranks[rows]
                if not len(which):
                    break
            word = np.repeat(np.arange(len(which)), lengths)
            at = np.flatnonzero(ranks == lowest[word])
            # In a run such as "aaa" the same pair overlaps itself: take every other one.
            new_run = np.concatenate(([True], np.diff(at) > 1))
            run_start = at[np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))]
            at = at[(at - run_start) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            lengths = lengths - np.bincount(word[at], minlength=len(which))
            at = at - np.arange(len(at))
            symbols, ranks = symbols[stays], ranks[stays]
            ends = np.zeros(len(symbols), bool)
            ends[np.cumsum(lengths) - 1] = True
            stale = np.concatenate((at, at[at > 0] - 1))
            ranks[stale] = NEVER
            stale = stale[~ends[stale]]
            ranks[stale] = self.ranks(symbols[stale], symbols[stale + 1])
        return self._in_order(done)

    @staticmethod
    def _in_order(done: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        if not done:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        which, lengths, symbols = (np.concatenate(x) for x in zip(*done))
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(which)
        lengths = lengths[order]
        shift = np.repeat(starts[order] - (np.cumsum(lengths) - lengths), lengths)
        return symbols[np.arange(len(symbols)) + shift], lengths


class WordEncoder:
    """Token ids of white-space separated words, remembering the words it has seen.

    ``vocabulary`` is the text of a ``tokenizer.json`` with a byte-level BPE model. Words
    are encoded without special tokens being added; special strings inside a word count
    as their special token, as the library has it.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        model = spec["model"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merger = PairMerger(model["vocab"], pairs, model["end_of_word_suffix"] or "")
        self.library = Tokenizer.from_str(vocabulary)
        self.lower = "Lowercase" in json.dumps(spec["normalizer"])
        pieces = [spec["pre_tokenizer"], *spec["pre_tokenizer"].get("pretokenizers", [])]
        own = next((p["pattern"]["Regex"] for p in pieces if p["type"] == "Split"), None)
        # The split that byte-level tokenizers use when the file names none.
        usual = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.pretokens = regex.compile(own or usual)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.seen: dict[str, bytes] = {"": b""}

    def learn(self, words: set[str]) -> None:
        """Encode the words that are new."""
        new = words.difference(self.seen)
        if len(self.seen) + len(new) > CACHED_WORDS:
            self.seen = {"": b""}
            new = words.difference(self.seen)
        plain = list(new) if _LATIN.fullmatch("".join(new)) else [w for w in new if _LATIN.fullmatch(w)]
        if any(s in "\n".join(plain) for s in self.special):
            plain = [w for w in plain if not any(s in w for s in self.special)]
        parts, owner = [], []
        for k, word in enumerate(map(str.lower, plain) if self.lower else plain):
            if word.isalpha():
                parts.append(word)
                owner.append(k)
            else:
                found = self.pretokens.findall(word)
                parts += found
                owner += [k] * len(found)
        ids, lengths = self.merger.encode(*_bytes_of(parts))
        per_word = np.bincount(np.array(owner, np.int64), lengths, len(plain)).astype(np.int64)
        raw = ids.astype("<u4").tobytes()
        ends = (4 * np.cumsum(per_word)).tolist()
        for word, start, end in zip(plain, [0, *ends], ends):
            self.seen[word] = raw[start:end]
        rest = [w for w in new if w not in self.seen]
        for word, encoding in zip(rest, self.library.encode_batch(rest, add_special_tokens=False)):
            self.seen[word] = np.array(encoding.ids, "<u4").tobytes()
