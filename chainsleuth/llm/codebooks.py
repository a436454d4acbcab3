"""Vectors as short codes: one codebook entry for each part of a vector, found by Orchard's search.

Every entry has a list of the others by distance. A search walks the list of the best entry found so
far, moves on to a better entry's list, and ends where the list passes twice the distance to that entry:
by the triangle inequality nothing beyond can be nearer. All arithmetic is in whole numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsleuth.llm.graph import stored

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Scaled components are cut to this size, which keeps squared distances within 64 bits.
LARGEST = 1 << 27
#: Rows searched at a time.
SEARCHED = 4096


@dataclass
class Codebook:
    """``entries``; ``lists``: each entry's others, nearest first, itself included; ``gaps``: their squared distances."""

    entries: np.ndarray
    lists: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebook:
        apart = np.stack([((entries - e) ** 2).sum(axis=1) for e in entries])
        lists = np.argsort(apart, axis=1, kind="stable")
        return cls(entries, lists, np.take_along_axis(apart, lists, axis=1))

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each row's nearest entry (of equal ones the first) and its squared distance.

        All rows take their next step together; those that are done drop out.
        """
        size = len(self.entries)
        best, place = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        distance = ((rows - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(rows), size), bool)
        visited[:, 0] = True
        active = np.arange(len(rows))
        while True:
            active = active[place[active] < size]
            active = active[self.gaps[best[active], place[active]] <= 4 * distance[active]]
            if not len(active):
                return best, distance
            entry = self.lists[best[active], place[active]]
            place[active] += 1
            new = ~visited[active, entry]
            row, entry = active[new], entry[new]
            visited[row, entry] = True
            found = ((rows[row] - self.entries[entry]) ** 2).sum(axis=1)
            better = (found < distance[row]) | (found == distance[row]) & (entry < best[row])
            row, entry = row[better], entry[better]
            best[row], distance[row], place[row] = entry, found[better], 0


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, numbers): floor(SCALE * x) of each component; vectors that are null or hold null or non-finite ones are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("long"))
    kept = stored(vectors.where(F.col("embedding").isNotNull() & usable).select("vec_id", "label", scaled.alias("numbers")), "whole-numbers")
    length = -(-(kept.agg(F.max(F.size("numbers"))).first()[0] or 1) // PARTS) * PARTS
    filled = F.when(F.size("numbers") == length, F.col("numbers")).otherwise(F.concat("numbers", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("numbers"))))
    return kept.withColumn("numbers", filled)


def _searched(batches, books: list[Codebook]):
    """Rows of the batches, their parts as (part, row, component), and each part's nearest entry and distance."""
    for batch in batches:
        for at in range(0, batch.num_rows, SEARCHED):
            rows = batch.slice(at, SEARCHED)
            numbers = np.asarray(rows.column(rows.schema.get_field_index("numbers")).flatten()).reshape(len(rows), PARTS, -1).transpose(1, 0, 2)
            yield rows, numbers, [book.nearest(own) for book, own in zip(books, numbers)]


def _moved(numbers: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused entries stay."""
    sent, (size, width) = numbers.sparkSession.sparkContext.broadcast(books), books[0].entries.shape

    def sums(batches):
        totals, counts = np.zeros((PARTS, size, width), np.int64), np.zeros((PARTS, size), np.int64)
        for _, parts, found in _searched(batches, sent.value):
            for part, (own, (best, _)) in enumerate(zip(parts, found)):
                np.add.at(totals[part], best, own)
                counts[part] += np.bincount(best, minlength=size)
        part, entry = np.nonzero(counts)
        every = np.concatenate([counts[part, entry][:, None], totals[part, entry]], axis=1)
        keys = (np.repeat(x, width + 1) for x in (part, entry))
        yield pa.RecordBatch.from_arrays([*map(pa.array, keys), pa.array(np.tile(np.arange(width + 1), len(part))), pa.array(every.ravel())], ["part", "entry", "place", "total"])

    summed = numbers.select("numbers").mapInArrow(sums, "part long, entry long, place long, total long").groupBy("part", "entry", "place").agg(F.sum("total").alias("total"))
    every = np.zeros((PARTS, size, width + 1), np.int64)
    part, entry, place, total = (np.asarray(c) for c in summed.toArrow().columns)
    every[part, entry, place] = total
    used = every[:, :, 0] > 0
    means = every[:, :, 1:] // np.maximum(every[:, :, :1], 1)
    return [Codebook.of(np.where(u[:, None], m, b.entries)) for u, m, b in zip(used, means, books)]


def learn(numbers: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[Codebook]:
    """A codebook for each part, learned from all rows; it starts as the parts of the smallest ids.

    Each round sums the parts of every entry inside the tasks, so that only totals are shuffled and a
    table of the codebooks' own size reaches the driver.
    """
    first = numbers.orderBy("vec_id", "numbers").limit(entries).select("numbers").collect()
    start = np.array([r.numbers for r in first], np.int64).reshape(len(first), PARTS, -1)
    books = [Codebook.of(start[:, part]) for part in range(PARTS)]
    for _ in range(rounds):
        books = _moved(numbers, books)
    return books


def encode(numbers: DataFrame, books: list[Codebook]) -> DataFrame:
    """(vec_id, label, codes, error): the entry of each part, and the summed squared distances to them."""
    sent = numbers.sparkSession.sparkContext.broadcast(books)

    def run(batches):
        for rows, _, found in _searched(batches, sent.value):
            codes = np.stack([best for best, _ in found], axis=1)
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * PARTS), pa.array(codes.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), listed, pa.array(sum(d for _, d in found))], ["vec_id", "label", "codes", "error"])

    kept = numbers.select("vec_id", "label", "numbers")
    types = dict(kept.dtypes)
    return kept.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, codes array<int>, error long")


def compress(vectors: DataFrame) -> tuple[DataFrame, list[Codebook]]:
    """Codes of all usable vectors (``vectors``: vec_id, embedding, label) and the codebooks that decode them.

    Shorter vectors count as padded with zeros. Without usable vectors there are no codes and no codebooks.
    """
    numbers = whole_numbers(vectors)
    if numbers.isEmpty():
        return numbers.select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), []
    books = learn(numbers)
    return encode(numbers, books), books
