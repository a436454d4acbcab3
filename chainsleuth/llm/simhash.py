"""Near-duplicate documents by SimHash fingerprints, found through Golay-code fuzzy hashing.

The perfect binary Golay code puts every 23-bit word within 3 bits of exactly one codeword. The
codewords nearest to a word and to its 23 one-bit neighbours are its keys (1 or 6 of them); two words
that differ in at most 2 bits have such a neighbour in common, hence a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsleuth.llm.blocks import SPACED, text_blocks, with_id
from chainsleuth.llm.graph import connected_components, stored

HASH_SEED = 42
MAX_DISTANCE = 2
#: Generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Bits of a fingerprint's three segments, each padded with zeros to 23.
SEGMENTS = (22, 21, 21)
#: Fingerprints with the same key are compared in pairs up to this many, else through shared neighbours.
PAIRWISE = 64


def fingerprint(text: bytes, shingle_words: int = 3, step: int = 1 << 16) -> int:
    """Bit i is 1 if it is set in over half of the hashes of the text's shingles, repeats included."""
    words = text.translate(SPACED).split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts, stops = np.concatenate([[0], ends[: n - 1]]), ends[len(words) - n :] - 1
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, n, step):
        hashes = [digest(flat[a:b], HASH_SEED) for a, b in zip(starts[i : i + step].tolist(), stops[i : i + step].tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) of every row; a text without words, or null, has the fingerprint 0."""
    kept = docs.select("doc_id", "text")

    def run(batches):
        for rows, texts in text_blocks(batches):
            found = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column(0), found], ["doc_id", "fp"])

    return kept.mapInArrow(run, with_id(docs, "fp long"))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator polynomial."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


def _corrections() -> np.ndarray:
    """For each remainder, the error pattern of at most 3 bits that leaves it."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], np.int64)
    table = np.zeros(1 << 11, np.int64)
    table[_syndromes(errors)] = errors
    return table


def golay_keys(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """24 codeword indices per 23-bit word: those of the word and its one-bit neighbours (with repeats)."""
    near = words[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])[None, :]
    return (near ^ table[_syndromes(near)]) >> 11


def fuzzy_keys(prints: DataFrame) -> DataFrame:
    """(key, fp): a segment as it is, with a Golay key of the next segment.

    Of three segments with at most 2 errors in all, one has none and the next has at most 2, so that
    any two fingerprints to be linked share a key.
    """

    def run(batches):
        table = _corrections()
        for batch in batches:
            every = np.asarray(batch.column(0)).astype(np.int64)
            for fps in np.array_split(every, max(1, len(every) // 20_000)):
                at, parts = 0, []
                for width in SEGMENTS:
                    parts.append(fps >> at & ((1 << width) - 1))
                    at += width
                for i, part in enumerate(parts):
                    keys = np.sort(golay_keys(parts[(i + 1) % 3], table), axis=1)
                    new = np.diff(keys, axis=1, prepend=-1) != 0
                    row, _ = np.nonzero(new)
                    yield pa.RecordBatch.from_arrays([pa.array(i << 40 | part[row] << 12 | keys[new]), pa.array(fps[row])], ["key", "fp"])

    return prints.select("fp").mapInArrow(run, "key long, fp long")


def links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all fingerprints (distinct ``fp``) with at most 2 differing bits.

    Where many fingerprints share a key, pairs would grow with the square of their number. There,
    each is listed under itself and its 64 one-bit neighbours: fingerprints listed together differ
    in at most 2 bits, and all that do are listed together, at most 65 at a time.
    """
    keyed = fuzzy_keys(prints)
    sizes = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key-sizes")
    shared = stored(keyed.join(sizes, "key"), "shared-keys")
    few, many = shared.where(F.col("n") <= PAIRWISE), shared.where(F.col("n") > PAIRWISE).select("fp").distinct()
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    pairs = few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key").where((F.col("a") < F.col("b")) & near)
    neighbours = F.concat(F.array("fp"), F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i))))
    listed = many.select("fp", F.explode(neighbours).alias("near")).groupBy("near").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    stars = listed.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a != b")
    return pairs.select("a", "b").union(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp, component_id): documents linked, directly or through others, by fingerprints that
    differ in at most 2 bits; component_id is the smallest doc_id among them. Equal fingerprints are
    handled as one, so copies cost no pairs. Rows with a null id get the component of their fingerprint."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-prints")
    grouped = connected_components(links(distinct))
    placed = distinct.join(grouped, distinct["fp"] == grouped["node"], "left").select("fp", "least", F.coalesce("component", "fp").alias("component"))
    placed = stored(placed, "placed-prints")
    smallest = stored(placed.groupBy("component").agg(F.min("least").alias("component_id")), "component-ids")
    named = stored(placed.join(smallest, "component").select("fp", "component_id"), "named-prints")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id. Rows with equal ids
    count as one document, rows with a null id stay."""
    found = near_duplicates(docs, shingle_words)
    extra = found.where("doc_id != component_id").select(F.col("doc_id").alias("extra_id")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["extra_id"], "left_anti")
