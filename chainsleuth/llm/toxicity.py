"""Toxic documents by a support vector machine over a subsequence string kernel.

The kernel compares short strings by the letter triples that they share, gaps allowed and damped, so
that words with inserted, swapped or appended characters stay close to the insult they come from. The
machine works on Nystroem features of a few hundred landmark words. Because these features are sums
over triples, the fitted machine folds into one weight per triple, which scores whole corpora.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsleuth.llm.blocks import text_blocks, with_id
from chainsleuth.llm.graph import stored

#: At most so many labelled documents are used to fit the model.
FIT_ROWS = 20_000
#: At most so many words of either kind, and landmarks among them.
FIT_WORDS = 3_000
LANDMARKS = 256
#: Words whose triples are held at a time.
WORDS_HELD = 4_000
#: Words with a lower margin say nothing about a text.
EVIDENT = 0.3
WIDTH, STEP, SPAN, DECAY = 12, 4, 6, 0.7
TRIPLES = [t for t in combinations(range(WIDTH), 3) if t[2] - t[0] < SPAN]

#: Digits and signs that stand for letters inside words.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_SPACE = {*range(0x09, 0x0E), 0x20}
#: Capitals become small; so do accented Latin ones, by their second byte.
_FOLDED = {**{c: c + 32 for c in (*range(0x41, 0x5B), *range(0x80, 0x9F))}, **{c: 0x20 for c in _SPACE}, **{ord(a): ord(b) for a, b in LOOKALIKES.items()}}
_TABLE = bytes(_FOLDED.get(c, c) for c in range(256))
#: Other signs, digits and the first bytes of longer characters are taken out, which closes gaps.
_DROPPED = bytes(c for c in range(256) if c >= 0xC0 or c < 0x80 and c not in _SPACE and not 0x61 <= _FOLDED.get(c, c) <= 0x7A)
_LETTERS = np.array([c - 0x61 if 0x61 <= c <= 0x7A else 26 + c % 6 for c in range(256)], np.int64)
_SPELLED = re.compile(rb"(?:(?<= )|^)([a-z]) (?=[a-z] [a-z](?: |$)|[a-z](?: |$))")


def spoken_words(text: bytes) -> set[bytes]:
    """Distinct words with look-alikes as letters and signs left out; letters that stand alone in a row make one word."""
    return set(_SPELLED.sub(rb"\1", b" ".join(text.translate(_TABLE, _DROPPED).split())).split())


def triple_features(words: list[bytes]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, float]], np.ndarray]:
    """For words cut into overlapping pieces of up to WIDTH letters: the word of each piece; for each
    triple of places, the pieces that have it, their triples of letters and its weight; the pieces' norms."""
    owner, pieces = [], []
    for i, word in enumerate(words):
        for at in range(0, max(1, len(word) - WIDTH + STEP), STEP):
            owner.append(i)
            pieces.append(word[at : at + WIDTH])
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    letters = _LETTERS[np.frombuffer(b"".join(p.ljust(WIDTH, b"a") for p in pieces), np.uint8).reshape(-1, WIDTH)[order]]
    parts, norms = [], np.zeros(len(pieces))
    for i, j, k in TRIPLES:
        have, weight = int(np.searchsorted(-lengths, -k)), DECAY ** (k - i - 2)  # pieces longer than k come first
        parts.append((np.arange(have), letters[:have, i] << 10 | letters[:have, j] << 5 | letters[:have, k], weight))
        norms[:have] += weight**2
    return np.array(owner, np.int64)[order], parts, np.sqrt(np.maximum(norms, 1.0))


def kernel_rows(words: list[bytes]) -> np.ndarray:
    """Normed triple weights of each word's first piece; their dot products are the kernel."""
    owner, parts, norms = triple_features([w[:WIDTH] for w in words])
    rows = np.zeros((len(words), 1 << 15), np.float32)
    for have, triples, weight in parts:
        np.add.at(rows, (owner[have], triples), weight / norms[have])
    return rows


@dataclass
class ToxicityModel:
    """``weights`` and ``bias`` give a word's margin; ``scale`` turns a text's margins into a probability."""

    weights: np.ndarray
    bias: float
    scale: np.ndarray

    def margins(self, words: list[bytes]) -> np.ndarray:
        """Each word's margin, from its most toxic piece."""
        return np.concatenate([np.zeros(0), *(self._margins(words[i : i + WORDS_HELD]) for i in range(0, len(words), WORDS_HELD))])

    def _margins(self, words: list[bytes]) -> np.ndarray:
        owner, parts, norms = triple_features(words)
        sums = np.zeros(len(norms))
        for have, triples, weight in parts:
            sums[: len(have)] += weight * self.weights[triples]
        best = np.full(len(words), -np.inf)
        np.maximum.at(best, owner, sums / norms + self.bias)
        return best

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Per text: 1, and the logarithm of the sum of its words' margins above EVIDENT."""
        spoken = [spoken_words(t) for t in texts]
        every = [w for w in set().union(*spoken) if len(w) > 2]
        found = np.zeros((len(texts), 2))
        found[:, 0] = 1.0
        if every:
            margins = self.margins(every)
            high = {every[i]: margins[i] for i in np.flatnonzero(margins > EVIDENT)}
            names = set(high)
            for row, own in zip(found, spoken):
                if above := [high[w] for w in own & names]:
                    row[1] = np.log1p(10 * sum(m - EVIDENT for m in above))
        return found

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.scale, -500, 500)))


def _svm(rows: np.ndarray, signs: np.ndarray, cost: float = 10_000.0, rounds: int = 30) -> np.ndarray:
    """Squared-hinge linear machine by Newton steps, both classes weighing the same."""
    each = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())) * cost
    weights, active = np.zeros(rows.shape[1]), np.ones(len(rows), bool)
    for _ in range(rounds):
        a = rows[active] * each[active, None]
        weights = np.linalg.solve(a.T @ rows[active] + np.eye(rows.shape[1]), a.T @ signs[active])
        now = signs * (rows @ weights) < 1
        if (now == active).all():
            break
        active = now
    return weights


def _machine(insults: list[bytes], common: list[bytes]) -> ToxicityModel:
    """The machine that tells the two kinds of words apart, folded into triple weights."""
    every, signs = insults + common, np.array([1.0] * len(insults) + [-1.0] * len(common))
    half = LANDMARKS // 2
    landmarks = kernel_rows(insults[:half] + common[-(LANDMARKS - min(half, len(insults))) :])
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    good = values > 1e-3 * values.max()
    folded = landmarks.T @ (vectors[:, good] / np.sqrt(values[good]))
    features = np.concatenate([kernel_rows(every[i : i + 500]) @ folded for i in range(0, len(every), 500)])
    machine = _svm(np.column_stack([features, np.ones(len(every))]), signs)
    return ToxicityModel(folded @ machine[:-1], float(machine[-1]), np.zeros(2))


def _logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(rows.shape[1]), rows.T @ (labels - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def word_classes(sample: DataFrame) -> DataFrame:
    """(word, toxic, clean): in how many toxic and clean documents of ``sample`` each word occurs."""

    def run(batches):
        for rows, texts in text_blocks(batches):
            labels, counts = rows.column(0).to_pylist(), {}
            for label, text in zip(labels, texts):
                for word in spoken_words(text):
                    counts.setdefault(word, [0, 0])[1 - label] += 1
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array([c[0] for c in counts.values()], pa.int64()), pa.array([c[1] for c in counts.values()], pa.int64())], ["word", "toxic", "clean"])

    words = sample.select("toxic", "text").mapInArrow(run, "word binary, toxic long, clean long")
    return words.where(F.length("word") > 2).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """(toxic, text) of up to ``rows`` labelled documents, picked by a hash of their id."""
    picked = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("label_id"), "toxic").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("label_id")).select("toxic", "text")


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from up to ``rows`` documents that have a label (``labels``: doc_id, toxic 0 or 1).

    Labels mark whole documents. Words that occur in toxic documents far more often than chance allows
    are the examples of insults, words of clean documents the others; the machine learns to tell them
    apart, and a text is judged by its most toxic words. Without such words, or without both labels,
    every text gets the share of toxic labels as its score.
    """
    sample = stored(labelled_sample(docs, labels, rows), "labelled")
    n_toxic, n = sample.agg(F.sum("toxic"), F.count("*")).first()
    share = ((n_toxic or 0) + 0.5) / (n + 1)
    constant = ToxicityModel(np.zeros(1 << 15), -1.0, np.array([np.log(share / (1 - share)), 0]))
    if not n_toxic or n_toxic == n:
        return constant
    words = stored(word_classes(sample), "word-classes")
    found = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    other = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - found) / (1 - share))).otherwise(0.0)
    surprise = F.col("toxic") * F.log(found / share) + other
    insult = (F.col("toxic") > 0) & (found > 0.9) & (surprise > float(np.log(words.count()) + 2))
    insults = [bytes(r.word) for r in words.where(insult).orderBy(surprise.desc(), "word").limit(FIT_WORDS).collect()]
    if not insults:
        return constant
    common = [bytes(r.word) for r in words.where(F.col("clean") >= 1).where(found <= 0.5).orderBy(F.xxhash64("word")).limit(2 * FIT_WORDS).collect()]
    model = _machine(insults, common)

    def mistaken(batches):
        for batch in batches:
            names = batch.column(0).to_pylist()
            yield batch.filter(pa.array(model.margins(names) > 0 if names else [], pa.bool_()))

    near = words.where(F.col("clean") >= 1).where(found <= 0.5).select("word").mapInArrow(mistaken, "word binary")
    common += [bytes(r.word) for r in near.orderBy(F.xxhash64("word")).limit(FIT_WORDS).collect()]
    model = _machine(insults, common)

    def run(batches):
        for rows_, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([rows_.column(0), *map(pa.array, model.features(texts).T)], ["toxic", "f0", "f1"])

    judged = sample.mapInArrow(run, "toxic int, f0 double, f1 double").toPandas().to_numpy(float)
    model.scale = _logistic(judged[:, 1:], judged[:, 0])
    return model


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row: the probability that its whole text is toxic. A null text is empty."""
    kept = docs.select("doc_id", "text")

    def run(batches):
        for rows, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(model.scores(texts))], ["doc_id", "score"])

    return kept.mapInArrow(run, with_id(docs, "score double"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""

    def run(batches):
        for rows, texts in text_blocks(batches):
            yield rows.filter(pa.array(model.scores(texts) < threshold))

    return docs.mapInArrow(run, docs.schema)
