"""Text quality by a factorisation machine over hashed words, structure and metadata.

Every feature has a weight and a short vector; two features that occur together add the product of
their vectors. The sum over all pairs follows from the sum of the vectors and the sum of their squares,
so a text costs time in proportion to its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsleuth.llm.blocks import SPACED, text_blocks, with_id, word_table

#: At most so many labelled documents are used to fit the model.
FIT_ROWS = 8_000
#: Features that words are hashed to, and numbers in each feature's vector.
BUCKETS, FACTORS = 1 << 12, 8
EPOCHS, BATCH, STEP, DECAY = 15, 128, 0.01, 1e-4
#: Standardised structure values are cut to this size.
WIDEST = 4.0

_KINDS = {"capital": range(0x41, 0x5B), "letter": range(0x61, 0x7B), "digit": range(0x30, 0x3A), "line end": [0x0A], "stop": map(ord, ".,;:'\"()-?!"), "space": [0x20, 0x09, 0x0D], "beyond": range(0x80, 0x100)}
_KIND = {c: i for i, codes in enumerate(_KINDS.values()) for c in codes}
#: Each byte's kind; what is left are other signs.
_BY_KIND = bytes(_KIND.get(c, len(_KINDS)) for c in range(256))
STRUCTURE = 4 + len(_KINDS) + 1


@dataclass
class Features:
    """Word features of several texts one after another, where each text's begin, and dense values per text."""

    buckets: np.ndarray
    values: np.ndarray
    first: np.ndarray
    dense: np.ndarray


def features(texts: list[bytes], metadata: np.ndarray) -> Features:
    """Words hashed and weighed by the logarithm of their count, each text's to length 1; then structure and ``metadata``."""
    table = word_table(texts, SPACED)
    n_words = np.diff(table.first)
    hashed = np.fromiter((crc32(w) % BUCKETS for w in table.words.to_pylist()), np.int64, len(table.words))
    owner = np.repeat(np.arange(len(texts)), n_words)
    keys, counts = np.unique(owner * BUCKETS + hashed[table.codes], return_counts=True)
    owner, values = keys // BUCKETS, 1 + np.log(counts)
    values /= np.sqrt(np.bincount(owner, values**2, minlength=len(texts)))[owner]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    sizes = np.fromiter(map(len, texts), float, len(texts))
    kinds = np.array([[t.count(k) for k in range(len(_KINDS) + 1)] for t in (t.translate(_BY_KIND) for t in texts)], float).reshape(len(texts), -1)
    shape = np.column_stack([np.log1p(sizes), np.log1p(n_words), np.diff(first) / np.maximum(n_words, 1), np.log1p(sizes / np.maximum(n_words, 1))])
    return Features((keys % BUCKETS).astype(np.int32), values.astype(np.float32), first, np.column_stack([shape, kinds / np.maximum(sizes, 1)[:, None], metadata]))


@dataclass
class QualityModel:
    """``weights`` (one per feature, the last for all texts) and ``vectors``, over words, then standardised dense values."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def dense(self, found: Features) -> np.ndarray:
        """Standardised dense values; missing ones count as average."""
        return np.clip(np.nan_to_num((found.dense - self.mean) / self.spread), -WIDEST, WIDEST)

    def scores(self, found: Features) -> np.ndarray:
        """Probability of each text to be good, pairs of features included."""
        squares = (self.vectors**2).sum(axis=1)
        of_words = np.column_stack([self.vectors[:BUCKETS], self.weights[:BUCKETS]]).astype(np.float32)
        sums, own = np.zeros((len(found.dense), FACTORS + 2)), np.flatnonzero(np.diff(found.first))
        if len(own):
            summed = np.column_stack([of_words[found.buckets] * found.values[:, None], squares[found.buckets].astype(np.float32) * found.values**2])
            sums[own] = np.add.reduceat(summed, found.first[own], axis=0)
        dense = self.dense(found)
        together = sums[:, :FACTORS] + dense @ self.vectors[BUCKETS:]
        alone = sums[:, -1] + dense**2 @ squares[BUCKETS:]
        total = self.weights[-1] + sums[:, FACTORS] + dense @ self.weights[BUCKETS:-1] + ((together**2).sum(axis=1) - alone) / 2
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _trained(found: Features, good: np.ndarray, seed: int = 5) -> QualityModel:
    """Logistic loss by Adam over small batches, which alone are spread out over all features."""
    mean = np.nan_to_num(np.nanmean(found.dense, axis=0))
    spread = np.maximum(np.nan_to_num(np.nanstd(found.dense, axis=0)), 1e-3)
    size, rng, share = BUCKETS + found.dense.shape[1], np.random.default_rng(seed), (good.sum() + 0.5) / (len(good) + 1)
    model = QualityModel(mean, spread, np.zeros(size + 1), rng.normal(0, 0.01, (size, FACTORS)))
    model.weights[-1] = np.log(share / (1 - share))
    dense, moments, step = model.dense(found), [np.zeros((size + 1, FACTORS + 1)) for _ in range(2)], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(good))
        for rows in (order[i : i + BATCH] for i in range(0, len(order), BATCH)):
            x = np.zeros((len(rows), size + 1))
            x[:, BUCKETS:-1], x[:, -1] = dense[rows], 1.0
            for i, r in enumerate(rows):
                own = slice(found.first[r], found.first[r + 1])
                x[i, found.buckets[own]] = found.values[own]
            both, inner = x[:, :-1], x[:, :-1] @ model.vectors
            total = x @ model.weights + ((inner**2).sum(axis=1) - both**2 @ (model.vectors**2).sum(axis=1)) / 2
            error = (1 / (1 + np.exp(-np.clip(total, -500, 500))) - good[rows]) / len(rows)
            slope = np.zeros((size + 1, FACTORS + 1))
            slope[:, -1] = error @ x
            slope[:-1, :-1] = both.T @ (error[:, None] * inner) - model.vectors * (error @ both**2)[:, None]
            slope[:-1] += DECAY * np.column_stack([model.vectors, model.weights[:-1]])
            step += 1
            moments[0] += 0.1 * (slope - moments[0])
            moments[1] += 0.001 * (slope**2 - moments[1])
            move = STEP * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
            model.weights -= move[:, -1]
            model.vectors -= move[:-1, :-1]
    return model


def _metadata(rows: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Logarithms of numeric columns; null and negative values are missing."""
    columns = [np.asarray(rows.column(rows.schema.get_field_index(n)).to_pandas(), float) for n in names]
    values = np.column_stack(columns) if columns else np.zeros((len(rows), 0))
    return np.log1p(np.where(values >= 0, values, np.nan))


def fit(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), rows: int = FIT_ROWS) -> QualityModel:
    """Learn from up to ``rows`` documents that have a label (``labels``: doc_id, quality 0 or 1), picked by a
    hash of their id. ``metadata`` names numeric columns of ``docs`` to use beside the text.

    The driver holds the features of these documents, at most BUCKETS each. Without both labels every
    text gets the share of good ones as its score.
    """
    picked = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(F.col("doc_id").alias("label_id"), F.col("quality").cast("int").alias("good"))
    picked = picked.orderBy(F.xxhash64("label_id"), "good").limit(rows)
    sample = docs.select("doc_id", "text", *(F.col(c).cast("double").alias(f"m_{i}") for i, c in enumerate(metadata)))
    sample = sample.join(F.broadcast(picked), F.col("doc_id") == F.col("label_id")).drop("label_id")
    names = [f"m_{i}" for i in range(len(metadata))]

    def run(batches):
        for block, texts in text_blocks(batches):
            found = features(texts, _metadata(block, names))
            ends = pa.array(found.first.astype(np.int32))
            values = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (found.buckets, found.values)]
            yield pa.RecordBatch.from_arrays([block.column(0), block.column(block.schema.get_field_index("good")), *values, pa.array(list(found.dense))], ["doc_id", "good", "buckets", "values", "dense"])

    table = sample.mapInArrow(run, with_id(docs, "good int, buckets array<int>, values array<float>, dense array<double>")).toArrow().sort_by("doc_id").combine_chunks()
    width = STRUCTURE + len(metadata)
    good = np.asarray(table.column("good"), float)
    if len(set(good.tolist())) < 2:
        share = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(np.zeros(width), np.ones(width), np.append(np.zeros(BUCKETS + width), np.log(share / (1 - share))), np.zeros((BUCKETS + width, FACTORS)))
    lengths = np.asarray(table.column("buckets").combine_chunks().value_lengths())
    flat = [np.asarray(table.column(c).combine_chunks().flatten()) for c in ("buckets", "values", "dense")]
    return _trained(Features(flat[0], flat[1], np.append(0, np.cumsum(lengths)), flat[2].reshape(len(good), -1)), good)


def scored(docs: DataFrame, model: QualityModel, metadata: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, score) of every row: the probability that its whole text is good. A null text is empty.

    ``metadata`` names the columns that the model was fitted with.
    """
    names = [f"m_{i}" for i in range(len(metadata))]
    kept = docs.select("doc_id", "text", *(F.col(c).cast("double").alias(n) for c, n in zip(metadata, names)))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for rows, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sent.value.scores(features(texts, _metadata(rows, names))))], ["doc_id", "score"])

    return kept.mapInArrow(run, with_id(docs, "score double"))
