"""Find licences in files through a positional index of their rare words.

The index lists where the rarest words of each licence wording stand in it; rarity is measured over the corpus.
A file's occurrences of these words each say where the wording would begin. Where enough of them agree, but for a
few inserted or missing words, the wording's mandatory phrase is looked for and the rest compared. Each wording has
rare words of its own, so that it is decided whatever else a file holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsleuth.llm.blocks import ALPHANUMERIC, codes_of, text_blocks, with_id, word_table
from chainsleuth.llm.licence_texts import TEMPLATES

#: Phrases that count wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Rare words indexed for each wording, and the share of them that must agree on its place.
RARE_WORDS = 8
LEAST_AGREED = 0.5
#: Share of a wording's words that must stand in their places.
LEAST_MATCH = 0.6
#: Words may stand so many places off in long wordings; in short ones, one place for every eight words.
MOST_SHIFT = 8
#: Places compared at a time.
COMPARED = 2_000


def _words(text: str) -> list[bytes]:
    return text.encode().translate(ALPHANUMERIC).split()


def _vocabulary() -> pa.Array:
    """All words of the wordings and phrases."""
    return pa.array(sorted({w for text in (*PHRASES, *(wording for _, wording, _ in TEMPLATES)) for w in _words(text)}), pa.binary())


def word_rarity(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of each licence word over the whole corpus (as many numbers as the templates have words)."""

    def run(batches):
        vocabulary = _vocabulary()
        for _, texts in text_blocks(batches):
            table = word_table(texts, ALPHANUMERIC)
            own = codes_of(table.words, vocabulary)[table.codes] if len(table.words) else np.zeros(0, np.int64)
            at = np.flatnonzero(own >= 0)
            of_text = np.searchsorted(table.first, at, side="right") - 1
            pairs = np.unique(of_text * len(vocabulary) + own[at])
            counts = np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([vocabulary, pa.array([None], pa.binary())]), pa.array(np.append(counts, len(texts)))], ["word", "n"])

    counted = {r.word: r.n for r in docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counted.pop(None, 0)
    return {bytes(w): float(np.log((total + 1) / (n + 1))) for w, n in counted.items()}


def _places(own: np.ndarray, first: np.ndarray, phrase: np.ndarray, rarest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase begins in a block's words, and in which texts; ``rarest``: place of its rarest word."""
    at = np.flatnonzero(own == phrase[rarest])
    texts, at = np.searchsorted(first, at, side="right") - 1, at - rarest
    stands = (at >= first[texts]) & (at + len(phrase) <= first[texts + 1])
    at, texts = at[stands], texts[stands]
    for i, word in enumerate(phrase):
        stands = own[at + i] == word
        at, texts = at[stands], texts[stands]
    return at, texts


@dataclass
class Wording:
    """A licence wording as word codes; ``postings``: the places of each of its rare words, the rarest first."""

    label: str
    words: np.ndarray
    phrase: np.ndarray
    before: int
    postings: list[tuple[int, np.ndarray]]
    shift: int

    @classmethod
    def indexed(cls, label: str, wording: str, phrase: str, vocabulary: pa.Array, rarity: np.ndarray) -> Wording:
        words, key = (codes_of(pa.array(_words(t), pa.binary()), vocabulary) for t in (wording, phrase))
        before = next(i for i in range(len(words)) if (words[i : i + len(key)] == key).all())
        own = np.unique(words)
        rare = own[np.argsort(-rarity[own], kind="stable")][:RARE_WORDS]
        return cls(label, words, key, before, [(int(w), np.flatnonzero(words == w)) for w in rare], min(MOST_SHIFT, len(words) // 8))

    def starts(self, places_of) -> np.ndarray:
        """Where the wording may begin: places on which enough of its rare words agree."""
        voted = [np.sort(np.concatenate([places_of(word) - offset for offset in offsets])) for word, offsets in self.postings]
        needed = int(np.ceil(LEAST_AGREED * len(voted)))
        # Of any so many rare words, one is among the first; its places are all there is to look at.
        starts = np.unique(np.concatenate(voted[: len(voted) - needed + 1]))
        agreed = np.zeros(len(starts), np.int64)
        for places in voted:
            agreed += np.searchsorted(places, starts + self.shift, side="right") > np.searchsorted(places, starts - self.shift)
        return starts[agreed >= needed]

    def matched(self, own: np.ndarray, starts: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Share of the wording's words that stand in their places, but for the shift, in the texts from
        ``first`` to ``end``; 0 where the phrase is missing."""
        reach = np.arange(-self.shift, len(self.words) + self.shift)
        at = starts[:, None] + reach
        inside = (at >= first[:, None]) & (at < end[:, None])
        near = np.where(inside, own[np.clip(at, 0, len(own) - 1)], -1)
        same, phrase = np.zeros((len(starts), len(self.words)), bool), np.zeros(len(starts), bool)
        for shift in range(2 * self.shift + 1):
            same |= near[:, shift : shift + len(self.words)] == self.words
            phrase |= (near[:, shift + self.before : shift + self.before + len(self.phrase)] == self.phrase).all(axis=1)
        return np.where(phrase, same.mean(axis=1), 0.0)


def recognised(own: np.ndarray, first: np.ndarray, wordings: list[Wording]) -> tuple[list[set[str]], np.ndarray]:
    """Labels of each text of a block, and the largest share of a wording that it holds; ``own``: its word codes."""
    order = np.argsort(own, kind="stable")
    ordered = own[order]
    places_of = lambda word: order[np.searchsorted(ordered, word) : np.searchsorted(ordered, word, side="right")]
    labels, best = [set() for _ in first[1:]], np.zeros(len(first) - 1)
    for wording in wordings:
        every = wording.starts(places_of)
        for i in range(0, len(every), COMPARED):
            starts = every[i : i + COMPARED]
            # A wording that begins before its text still has its middle there.
            middle = np.clip(starts + wording.before, 0, len(own) - 1)
            texts = np.searchsorted(first, middle, side="right") - 1
            share = wording.matched(own, starts, first[texts], first[texts + 1])
            enough = share >= LEAST_MATCH
            np.maximum.at(best, texts[enough], share[enough])
            for text in np.unique(texts[enough]).tolist():
                labels[text].add(wording.label)
    return labels, best


def find_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, phrases, labels, score) of every row; a null text has no words.

    ``phrases`` lists where the words of a known phrase stand, as (label, start); ``labels`` those of
    recognised wordings, sorted; ``score`` is the largest matched share of a wording, 1 if only
    phrases were found, else 0.
    """
    rarity, kept = word_rarity(docs), docs.select("doc_id", "text")

    def run(batches):
        vocabulary = _vocabulary()
        rare = np.array([rarity.get(w, 0.0) for w in vocabulary.to_pylist()])
        phrases = [(label, codes_of(pa.array(_words(p), pa.binary()), vocabulary)) for p, label in PHRASES.items()]
        wordings = [Wording.indexed(*template, vocabulary, rare) for template in TEMPLATES]
        for rows, texts in text_blocks(batches):
            table = word_table(texts, ALPHANUMERIC)
            own = codes_of(table.words, vocabulary)[table.codes] if len(table.words) else np.zeros(0, np.int64)
            bases = [[] for _ in texts]
            for label, phrase in phrases:
                for place, doc in zip(*map(np.ndarray.tolist, _places(own, table.first, phrase, int(np.argmax(rare[phrase]))))):
                    bases[doc].append({"label": label, "start": place - int(table.first[doc])})
            labels, best = recognised(own, table.first, wordings) if len(own) else ([()] * len(texts), np.zeros(len(texts)))
            scores = np.where(best > 0, best, [float(bool(b)) for b in bases])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(table.first).astype(np.int64)), pa.array(bases, pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))), pa.array([sorted(found) for found in labels], pa.list_(pa.string())), pa.array(scores)],
                ["doc_id", "n_words", "phrases", "labels", "score"],
            )

    return kept.mapInArrow(run, with_id(docs, "n_words long, phrases array<struct<label:string,start:long>>, labels array<string>, score double"))
