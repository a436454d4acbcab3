"""Score texts with probabilistic suffix trees, and with plain word frequencies.

The main tree predicts each word from up to two words before it. A context is kept when its next-word
distribution diverges from that of the contexts inside it; a word is scored from the longest kept
suffix of what precedes it, smoothed by the shorter ones. Below them all stands the frequency of the
word, however rare, or, for words never seen, a second tree that spells them; its symbols are 32 classes of
bytes.

The tree holds every run that occurs LEAST_COUNT times, whatever the size of the corpus. Each place of a text is
sent once, as three words, to the part of its middle word. There stand all runs that begin or end with that word,
so that a part counts its runs, decides on its contexts and scores its places by itself, and returns one sum per text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsleuth.llm.blocks import SPACED, WordTable, text_blocks, with_id, word_table
from chainsleuth.llm.graph import stored

#: Runs of two or three words are learned from so many occurrences on, at every corpus size.
LEAST_COUNT = 2
#: Words with this share of all tokens are sent to every task: at most 1 / HEAD_SHARE of them.
HEAD_SHARE = 5e-7
#: Places are counted in parts of about so many, and of this share of all places at least, which bounds the number
#: of parts. Words with more places than a part are spread over several.
PART_PLACES = 1 << 20
RUN_SHARE = 4e-5
#: Taken off each count of a next word, for words not seen in a context.
DISCOUNT = 0.75
#: Standard deviations of chance that a context's divergence must exceed (0.1 %).
LEAST_DEVIATION = 3.09

#: Stands for the end of a text, and before its first word for the start; and what keys of runs are multiplied by.
END, MIX = 0x1B873593CC9E2D51, 0x2545F4914F6CDD1D
#: Sums of log10 probabilities are returned in whole steps of this size, which compress better than floats.
STEP = 2.0**-23

#: Bytes of text whose places are sent together; each takes some twenty numbers a word.
PLACE_BLOCK_BYTES = 3 << 20

#: For spelling: letters of context, the share of all places a context must have (which bounds the
#: contexts), the likelihood ratio it must reach (chi-squared, 31 degrees, 0.1 %), and the weight of
#: the shorter context's distribution, in counts.
DEPTH = 4
LEAST_SHARE = 1e-5
LEAST_RATIO = 61.1
PARENT_WEIGHT = 4.0

SPACE, START, DIGIT, OTHER, TRAIL, LEAD = range(26, 32)
WORD, GRAM, BYTE, TEXT = range(4)
FAR_PAIRS, LEARNED, SCORED, TEXTS = range(4)


def _classes() -> np.ndarray:
    """a-z, space, start of word (byte 0), digits, other ASCII, and the two kinds of bytes beyond it."""
    classes = np.full(256, OTHER, np.uint32)
    classes[ord("a") : ord("z") + 1] = np.arange(26)
    classes[0x30:0x3A], classes[0x80:0xC0], classes[0xC0:] = DIGIT, TRAIL, LEAD
    classes[0x20], classes[0] = SPACE, START
    return classes


CLASSES = _classes()


def symbols(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, contexts, lengths) of the words' bytes, each word followed by a space.

    ``contexts`` holds the DEPTH classes before each byte, 5 bits each, the last in the lowest bits;
    before a word stand start marks.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    flat = np.frombuffer(b"".join(b"\0" * DEPTH + w + b" " for w in words), np.uint8)
    coded, contexts = CLASSES[flat], np.zeros(len(flat), np.uint32)
    for back in range(1, DEPTH + 1):
        contexts[back:] |= coded[:-back] << (5 * (back - 1))
    counted = np.ones(len(flat), bool)
    counted[((np.cumsum(lengths + DEPTH) - lengths - DEPTH)[:, None] + np.arange(DEPTH)).ravel()] = False
    return flat[counted], contexts[counted], lengths


def as_bytes(words: pa.Array) -> list[bytes]:
    """Many times faster than the array's own ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False).tolist()


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes stand for words in all counts; among 10^8 words, two are equal with a chance of 1 in 3,000."""
    return np.fromiter(map(xxhash.xxh64_intdigest, as_bytes(words)), np.uint64, len(words)).view(np.int64)


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of ``times`` of each."""
    own, at = np.unique(keys, return_inverse=True)
    return own, np.bincount(at, times, minlength=len(own))


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word, each run of DEPTH + 1 classes inside words and each byte
    occurs in the column ``text``, and the number of texts."""

    def run(batches):
        for _, block in text_blocks(batches):
            table = word_table(block, SPACED)
            times = np.bincount(table.codes, minlength=len(table.words))
            flat, contexts, lengths = symbols(as_bytes(table.words))
            of_places = np.repeat(times, lengths)
            counted = ((WORD, word_hashes(table.words), times), (GRAM, *summed(contexts << 5 | CLASSES[flat], of_places)), (BYTE, *summed(flat, of_places)), (TEXT, [0], [len(block)]))
            for kind, keys, n in counted:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(np.asarray(keys, np.int64)), pa.array(np.asarray(n, np.int64))], ["kind", "key", "n"])

    counts = texts.select("text").mapInArrow(run, "kind int, key long, n long")
    return stored(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")


def kept_contexts(counts: DataFrame) -> pa.Table:
    """(depth, context, next, n) of the spelling contexts that pass both tests."""
    grams = counts.where(F.col("kind") == GRAM)
    level, kept = grams.select(F.expr("key >> 5").alias("context"), F.expr("key & 31").alias("next"), "n"), None
    levels = {DEPTH: level}
    for depth in range(DEPTH - 1, -1, -1):
        levels[depth] = levels[depth + 1].groupBy(F.expr(f"context & {32**depth - 1}").alias("context"), "next").agg(F.sum("n").alias("n"))
        levels[depth] = stored(levels[depth], "contexts")
    total = levels[0].agg(F.sum("n")).first()[0] or 0
    kept = levels[0].select(F.lit(0).alias("depth"), "context", "next", "n")
    for depth in range(1, DEPTH + 1):
        parent = levels[depth - 1]
        sums = levels[depth].groupBy("context").agg(F.sum("n").alias("total")).where(F.col("total") >= LEAST_SHARE * total)
        above = parent.groupBy("context").agg(F.sum("n").alias("parent_total")).withColumnRenamed("context", "parent")
        own = levels[depth].join(sums, "context").withColumn("parent", F.expr(f"context & {32 ** (depth - 1) - 1}"))
        both = own.join(parent.select(F.col("context").alias("parent"), "next", F.col("n").alias("parent_n")), ["parent", "next"]).join(above, "parent")
        gain = 2 * F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / (F.col("parent_n") / F.col("parent_total"))))
        passed = both.groupBy("context").agg(gain.alias("gain")).where(F.col("gain") >= LEAST_RATIO).select("context")
        kept = kept.union(levels[depth].join(passed, "context").select(F.lit(depth), "context", "next", "n"))
    return kept.toArrow()


@dataclass
class SpellingTree:
    """``state``: the longest kept suffix of each full context; ``log_next``: log10 of its next-class
    probabilities; ``log_byte``: log10 of each byte's share in its class."""

    state: np.ndarray
    log_next: np.ndarray
    log_byte: np.ndarray

    @classmethod
    def fitted(cls, kept: pa.Table, of_bytes: np.ndarray) -> SpellingTree:
        depths, contexts, nexts, n = (np.asarray(kept.column(c)).astype(np.int64) for c in range(4))
        state = np.zeros(32**DEPTH, np.int32)
        root = np.bincount(nexts[depths == 0], n[depths == 0], minlength=32) + 0.1
        rows = [(root / root.sum())[None, :]]
        for depth in range(1, DEPTH + 1):
            at = depths == depth
            own, index = np.unique(contexts[at], return_inverse=True)
            if len(own):
                parents = np.concatenate(rows)[state[own]]
                counted = np.zeros((len(own), 32))
                counted[index, nexts[at]] = n[at]
                first = sum(map(len, rows))
                rows.append((counted + PARENT_WEIGHT * parents) / (counted.sum(axis=1, keepdims=True) + PARENT_WEIGHT))
                state.reshape(-1, 32**depth)[:, own] = np.arange(first, first + len(own), dtype=np.int32)
        shares = of_bytes + 0.5
        return cls(state, np.log10(np.concatenate(rows)).astype(np.float32), np.log10(shares / np.bincount(CLASSES, shares, minlength=32)[CLASSES]))

    def spelled(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word's bytes, its space included."""
        if not words:
            return np.zeros(0)
        flat, contexts, lengths = symbols(words)
        return np.add.reduceat(self.log_next[self.state[contexts], CLASSES[flat]] + self.log_byte[flat], np.cumsum(lengths) - lengths)


def places_in(known: np.ndarray, keys: np.ndarray, absent: int = -1) -> np.ndarray:
    """Place of each key in the sorted array ``known``; ``absent`` where it isn't there."""
    if not len(known):
        return np.full(len(keys), absent, np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, absent)


def packed(*columns: np.ndarray) -> bytes:
    """Columns of any lengths, compressed with their bytes grouped by place."""
    raw = b"".join(np.ascontiguousarray(c.view(np.uint8).reshape(len(c), c.itemsize).T).tobytes() for c in columns)
    return np.array([len(raw), *map(len, columns)], np.int64).tobytes() + pa.compress(raw, codec="zstd", asbytes=True)


def unpacked(buffer: pa.Buffer, *types: type) -> list[np.ndarray]:
    size, *lengths = np.frombuffer(buffer, np.int64, 1 + len(types)).tolist()
    raw, at, columns = np.frombuffer(pa.decompress(buffer[8 * (1 + len(types)) :], size, codec="zstd"), np.uint8), 0, []
    for kind, length in zip(map(np.dtype, types), lengths):
        columns.append(np.ascontiguousarray(raw[at : at + length * kind.itemsize].reshape(kind.itemsize, length).T).view(kind).ravel())
        at += length * kind.itemsize
    return columns


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, a place where each stands, and how often it does."""
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[firsts], order[firsts], np.diff(firsts, append=len(keys))


def followed(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of runs with one more word."""
    return (run ^ run >> 29) * MIX + word


@dataclass
class Vocabulary:
    """The frequent words and the end, most frequent first. Their code is their place here; that of other words is
    their hash.

    ``order`` sorts the ``keys``; ``n`` are the counts, and ``spread`` the number of parts each word's places go to.
    """

    keys: np.ndarray
    order: np.ndarray
    n: np.ndarray
    spread: np.ndarray
    parts: int
    total: int
    mass: int
    end: int

    @classmethod
    def of(cls, frequent: pa.Table, total: int, mass: int) -> Vocabulary:
        keys, n = np.asarray(frequent["key"]), np.asarray(frequent["n"])
        first = np.lexsort((keys, -n))
        keys, n = keys[first], n[first]
        order = np.argsort(keys)
        most = max(PART_PLACES, RUN_SHARE * total)
        return cls(keys[order], order, n, np.ceil(np.maximum(n, 1) / most).astype(np.int64), max(1, int(np.ceil(total / most))), total, mass, int(np.flatnonzero(keys == END)[0]))

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        at = places_in(self.keys, hashes)
        return np.where(at >= 0, self.order[at], hashes)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        return codes.view(np.uint64) < len(self.n)

    def of_codes(self, values: np.ndarray, codes: np.ndarray, other) -> np.ndarray:
        """The ``values`` of frequent words, and ``other`` for the rest."""
        held = self.holds(codes)
        return np.where(held, values[np.where(held, codes, 0)], other)

    def first_part(self, middle: np.ndarray) -> np.ndarray:
        return ((middle * MIX).view(np.uint64) >> np.uint64(33)).view(np.int64) % self.parts

    def part(self, before: np.ndarray, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The part of each place. All places with the same two first words are in the same."""
        part, spread = self.first_part(middle), self.of_codes(self.spread, middle, 1)
        wide = np.flatnonzero(spread > 1)
        by = np.where(middle[wide] == self.end, last[wide], before[wide])
        part[wide] += ((by * MIX).view(np.uint64) >> np.uint64(35)).view(np.int64) % spread[wide]
        return part % self.parts

    def places(self, table: WordTable, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word and end of a block: the codes of the two words before it, and its own. At the start of a
        text both words before are the end."""
        last = np.insert(codes[table.codes], table.first[1:], self.end)
        middle = np.concatenate([[self.end], last[:-1]])
        before = np.concatenate([[self.end], middle[:-1]])
        return np.where(middle == self.end, self.end, before), middle, last


    def packed_places(self, before: np.ndarray, middle: np.ndarray, last: np.ndarray, owner: np.ndarray, spelled: np.ndarray) -> bytes:
        """Places with their texts' rows and how their middle words are spelled. Hashes stand apart from the short codes."""
        held = [self.holds(c) for c in (before, middle, last)]
        short = [np.where(h, c, len(self.n)).astype(np.int32) for h, c in zip(held, (before, middle, last))]
        return packed(*short, np.diff(owner, prepend=np.int32(0)), *(c[~h] for h, c in zip(held, (before, middle, last))), spelled[~held[1]])

    def unpacked_places(self, buffer: pa.Buffer) -> list[np.ndarray]:
        *short, owner, before, middle, last, of_rare = unpacked(buffer, *[np.int32] * 4, *[np.int64] * 3, np.float32)
        rare, places = [c == len(self.n) for c in short], [c.astype(np.int64) for c in short]
        for column, at, hashes in zip(places, rare, (before, middle, last)):
            column[at] = hashes
        spelled = np.zeros(len(owner), np.float32)
        spelled[rare[1]] = of_rare
        return [*places, np.cumsum(owner, dtype=np.int32), spelled]


def by_part(parts: np.ndarray, *columns: np.ndarray, pack: Callable[..., bytes] = packed) -> tuple[np.ndarray, list[bytes]]:
    """The parts that occur, and the packed columns of each."""
    order = np.argsort(parts.astype(np.uint16), kind="stable")
    parts, columns = parts[order], [c[order] for c in columns]
    firsts = np.flatnonzero(np.diff(parts, prepend=-1))
    return parts[firsts], [pack(*(c[a:b] for c in columns)) for a, b in zip(firsts, [*firsts[1:], len(parts)])]


def part_rows(kinds: np.ndarray, parts: np.ndarray, data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array(kinds.astype(np.int32)), pa.array(data, pa.binary())], ["part", "kind", "data"])


def far_pairs(texts: DataFrame, words: DataFrame, sent: Broadcast) -> DataFrame:
    """(part, kind, data): pairs that their first word's part can't judge by itself, since the last word is not a
    frequent one or the first is spread over several parts; with the counts of the pair and of its last word."""

    def run(batches):
        known = sent.value
        for _, block in text_blocks(batches):
            table = word_table(block, SPACED)
            _, middle, last = known.places(table, known.codes(word_hashes(table.words)))
            far = ~known.holds(last) | (known.of_codes(known.spread, middle, 1) > 1)
            middle, last = middle[far], last[far]
            _, first, n = grouped(followed(middle, last))
            yield pa.RecordBatch.from_arrays([pa.array(middle[first]), pa.array(last[first]), pa.array(n.astype(np.int64))], ["middle", "last", "n"])

    def dealt(batches):
        known = sent.value
        for batch in batches:
            middle, last, n, n_last = (np.asarray(c) for c in batch.columns)
            copies = known.of_codes(known.spread, middle, 1)
            nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            columns = middle, last, n, known.of_codes(known.n, last, n_last)
            parts, data = by_part((np.repeat(known.first_part(middle), copies) + nth) % known.parts, *(np.repeat(c, copies) for c in columns))
            yield part_rows(np.full(len(parts), FAR_PAIRS), parts, data)

    pairs = texts.select("text").mapInArrow(run, "middle long, last long, n long").groupBy("middle", "last").agg(F.sum("n").alias("n"))
    frequent = F.col("n") >= LEAST_COUNT
    counted = pairs.where(frequent).join(words.where(frequent).select(F.col("key").alias("last"), F.col("n").alias("n_last")), "last", "left")
    return counted.select("middle", "last", "n", F.coalesce("n_last", F.lit(0))).mapInArrow(dealt, "part int, kind int, data binary")


def fitted(context: np.ndarray, n: np.ndarray, size: np.ndarray, expected: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(contexts, log_left, p, gain): the kept contexts and the share that each leaves to its suffix; for each run the
    probability of its last word, and what the run adds to a text's log10 probability.

    A run occurs ``n`` times and its ``context``, all but its last word, ``size`` times; ``expected`` and ``lower``
    are the share and the probability of the last word after the shorter context.
    """
    if not len(context):
        return context, np.zeros(0), np.zeros(0), np.zeros(0)
    contexts, first, at, followers = np.unique(context, return_index=True, return_inverse=True, return_counts=True)
    of, added = size[first], lambda values: np.bincount(at, values, len(contexts))
    rest, rest_expected = np.maximum(of - added(n), 0), np.maximum(1 - added(expected), 1e-9)
    ratio = 2 * (added(n * np.log(n / size / expected)) + rest * np.log(np.maximum(rest, 1e-9) / of / rest_expected))
    kept = ratio > followers * (1 - 2 / (9 * followers) + LEAST_DEVIATION * np.sqrt(2 / (9 * followers))) ** 3  # of chi-squared
    left = np.where(kept, (rest + DISCOUNT * followers) / of, 1.0)
    p = np.where(kept[at], (n - DISCOUNT) / size + left[at] * lower, lower)
    return contexts[kept], np.log10(left[kept]), p, np.where(kept[at], np.log10(p / (left[at] * lower)), 0.0)


class Weights:
    """Weights by key; 0 for keys that have none. A table of the keys' last bits spares most searches for these."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        keys, weights = keys[weights != 0], weights[weights != 0]
        order = np.argsort(keys)
        self.keys, self.weights = keys[order], np.append(weights[order], 0.0)
        self.may_hold = np.zeros(1 << 20, bool)
        self.may_hold[keys & (1 << 20) - 1] = True

    def add_to(self, score: np.ndarray, keys: np.ndarray) -> None:
        at = np.flatnonzero(self.may_hold[keys & (1 << 20) - 1])
        score[at] += self.weights[places_in(self.keys, keys[at])]


@dataclass
class PartTree:
    """What the tree holds for the middle words of one part: the counts of those that are not frequent, and the
    weights of contexts and runs. Each place is the context of exactly one next word, so what a context leaves to
    its suffix is a weight of the place, and a text's score is the sum of all weights in it."""

    rare: tuple[np.ndarray, np.ndarray]
    after_word: Weights
    pairs: Weights
    after_pair: Weights
    triples: Weights

    @classmethod
    def of(cls, known: Vocabulary, far: list[np.ndarray], before: np.ndarray, middle: np.ndarray, last: np.ndarray) -> PartTree:
        rare = np.unique(middle[~known.holds(middle)], return_counts=True)
        pair = followed(middle, last)
        _, first, n = grouped(pair)
        near = (n >= LEAST_COUNT) & known.holds(last[first]) & (known.of_codes(known.spread, middle[first], 1) == 1)
        first, n = first[near], n[near]
        context, word = np.concatenate([middle[first], far[0]]), np.concatenate([last[first], far[1]])
        n, n_word = np.concatenate([n, far[2]]), np.concatenate([known.n[last[first]], far[3]])
        size = known.of_codes(known.n, context, np.append(rare[1], 0)[places_in(rare[0], context)])
        after_word, log_left, p, gain = fitted(context, n, size, n_word / max(1, known.total), (n_word + (word == known.end)) / known.mass)
        key = followed(context, word)
        order = np.argsort(key)
        keys, shares, p = key[order], (n / size)[order], p[order]

        inside = middle != known.end
        run = followed(before, middle)[inside]
        triple, pair = followed(run, last[inside]), pair[inside]
        contexts, sizes = np.unique(run, return_counts=True)
        own, first, n = grouped(triple)
        own, first, n = own[n >= LEAST_COUNT], first[n >= LEAST_COUNT], n[n >= LEAST_COUNT]
        shorter = places_in(keys, pair[first])
        after_pair, log_left_pair, _, gain_triple = fitted(run[first], n, sizes[places_in(contexts, run[first])], shares[shorter], p[shorter])
        return cls(rare, Weights(after_word, log_left), Weights(key, gain), Weights(after_pair, log_left_pair), Weights(own, gain_triple))

    def sums(self, known: Vocabulary, log_unseen: float, before: np.ndarray, middle: np.ndarray, last: np.ndarray, owner: np.ndarray, spelled: np.ndarray) -> bytes:
        """Per text with places in this part: its row in the block, its score, and of its rare words the known ones
        and their plain log10 frequencies."""
        score, inside = np.zeros(len(middle)), middle != known.end
        self.after_word.add_to(score, middle)
        self.pairs.add_to(score, followed(middle, last))
        run, longer = followed(before, middle)[inside], np.zeros(np.count_nonzero(inside))
        self.after_pair.add_to(longer, run)
        self.triples.add_to(longer, followed(run, last[inside]))
        score[inside] += longer
        rare = np.flatnonzero(~known.holds(middle))
        n = np.append(self.rare[1], 0)[places_in(self.rare[0], middle[rare])]
        score[rare] += np.where(n > 0, np.log10(np.maximum(n, 1) / known.mass), log_unseen + spelled[rare])
        rows, at = np.unique(owner, return_inverse=True)
        seen = np.bincount(at[rare], n > 0, len(rows)).astype(np.int32)
        return packed(np.diff(rows, prepend=np.int32(0)), steps(np.bincount(at, score, len(rows))), seen, steps(np.bincount(at[rare], np.log10(n + 0.1), len(rows))))


def of_texts(doc_id: pa.DataType) -> pa.StructType:
    """What is known of a text before its places are judged: from frequent words alone."""
    return pa.struct([("doc_id", doc_id), ("n_tokens", pa.int64()), ("known", pa.int64()), ("log", pa.float64()), ("score", pa.float64())])


def with_block(rows: pa.RecordBatch, block: int, texts: pa.Array) -> pa.RecordBatch:
    return rows.append_column("block", pa.array(np.full(len(texts), block))).append_column("texts", texts)


def steps(values: np.ndarray) -> np.ndarray:
    return np.rint(values / STEP).astype(np.int64)


def score_texts(docs: DataFrame, learn: DataFrame | Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    Both models are counted over all texts of ``learn``, which is a table or a condition on ``docs``; with a
    condition, each text is read and sent once for both purposes. Tokens are the words and one end per text.
    ``base_score`` is the text's log10 probability by smoothed word frequencies, ``score`` that by the
    suffix trees. A null text counts as empty: an end alone. With nothing to learn from, every token
    and class is equally likely.
    """
    spark, own = docs.sparkSession, isinstance(learn, Column)
    texts = docs.select("doc_id", "text", (F.coalesce(learn, F.lit(False)) if own else F.lit(False)).alias("learned"), F.lit(True).alias("scored"))
    learn = docs.where(learn) if own else learn
    if not own:
        texts = texts.union(learn.select(F.lit(None).cast(docs.schema["doc_id"].dataType), "text", F.lit(True), F.lit(False)))
    counts = corpus_counts(learn)
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    n_texts = counts.where(F.col("kind") == TEXT).agg(F.sum("n")).first()[0] or 0
    distinct, total = words.agg(F.count("*"), F.sum("n")).first()
    total = (total or 0) + n_texts
    scale = float(np.log10(total + 0.1 * (distinct + (n_texts > 0) + 1)))
    #: Each distinct word counts once for words never seen, which are spelled.
    mass = total + distinct + 2
    log_unseen = float(np.log10((distinct + 1) / mass))
    end_score, end_log = float(np.log10((n_texts + 1) / mass)), float(np.log10(n_texts + 0.1))
    often = (F.col("n") >= HEAD_SHARE * total) | (F.col("n") > PART_PLACES)
    ends = spark.createDataFrame([(END, n_texts)], "key long, n long")
    sent = spark.sparkContext.broadcast(Vocabulary.of(words.where(often).union(ends).toArrow(), total, mass))
    of_bytes = np.zeros(256)
    for key, n in counts.where(F.col("kind") == BYTE).select("key", "n").collect():
        of_bytes[key] = n
    sent_spelling = spark.sparkContext.broadcast(SpellingTree.fitted(kept_contexts(counts), of_bytes))

    def placed(batches):
        known, spelling, task, block = sent.value, sent_spelling.value, TaskContext.get().partitionId(), 0
        for rows, texts in text_blocks(batches, PLACE_BLOCK_BYTES):
            table = word_table(texts, SPACED)
            codes = known.codes(word_hashes(table.words))
            places, lengths = known.places(table, codes), np.diff(table.first)
            keys = 2 * known.part(*places) + np.repeat(~np.asarray(rows["learned"]), lengths + 1)
            found, spelled, scored = known.holds(codes), np.zeros(len(codes), np.float32), rows["scored"][0].as_py()
            if scored:
                spelled[~found] = spelling.spelled(as_bytes(table.words.filter(pa.array(~found))))
            owner = np.repeat(np.arange(len(texts), dtype=np.int32) if scored else np.full(len(texts), -1, np.int32), lengths + 1)
            of_middle = np.concatenate([np.zeros(1, np.float32), np.insert(spelled[table.codes], table.first[1:], 0)[:-1]])
            keys, data = by_part(keys, *places, owner, of_middle, pack=known.packed_places)
            lists = pa.nulls(len(keys), pa.list_(of_texts(rows["doc_id"].type)))
            yield with_block(part_rows(LEARNED + keys % 2, keys // 2, data), task << 32 | block, lists)
            if scored:
                of_text, times = np.repeat(np.arange(len(texts)), lengths), known.of_codes(known.n, codes, 1)
                added = lambda values: np.bincount(of_text, np.where(found, values, 0.0)[table.codes], len(texts)).astype(float)
                columns = rows["doc_id"], lengths.astype(np.int64) + 1, added(1.0).astype(np.int64), added(np.log10(times + 0.1)), added(np.log10(times / mass))
                own = pa.StructArray.from_arrays(list(map(pa.array, columns)), fields=list(of_texts(rows["doc_id"].type)))
                yield with_block(part_rows(np.array([TEXTS]), np.array([block % known.parts]), [None]), task << 32 | block, pa.ListArray.from_arrays([0, len(texts)], own))
            block += 1

    def judged(batches):
        known = sent.value
        rows = ((batch, i, *key) for batch in batches for i, key in enumerate(zip(batch["part"].to_pylist(), batch["kind"].to_pylist())))
        joined = lambda found, width: [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * width
        for _, of_part in groupby(rows, itemgetter(2)):
            far, tree = [], None
            for kind, of_kind in groupby(of_part, itemgetter(3)):
                if kind == FAR_PAIRS:
                    far = [unpacked(batch["data"][i].as_buffer(), *[np.int64] * 4) for batch, i, *_ in of_kind]
                    continue
                if kind == TEXTS:
                    yield from (batch.slice(i, 1).select(["data", "block", "texts"]) for batch, i, *_ in of_kind)
                    continue
                found = ((batch, i, known.unpacked_places(batch["data"][i].as_buffer())) for batch, i, *_ in of_kind)
                if tree is None:
                    found = list(found) if kind == LEARNED else found
                    tree = PartTree.of(known, joined(far, 4), *joined([c[:3] for _, _, c in found] if kind == LEARNED else [], 3))
                for batch, i, columns in found:
                    if columns[3][0] >= 0:
                        yield batch.slice(i, 1).select(["block", "texts"]).add_column(0, "data", pa.array([tree.sums(known, log_unseen, *columns)], pa.binary()))

    def joined_up(table: pa.Table) -> pa.Table:
        texts = table["texts"].combine_chunks().flatten()
        doc_id, n_tokens, n_known, log, score = texts.flatten()
        n_known, log, score = (np.array(c) for c in (n_known, log, score))
        for data in table["data"].drop_null():
            rows, of_runs, seen, of_rare = unpacked(data.as_buffer(), np.int32, np.int64, np.int32, np.int64)
            rows = np.cumsum(rows)
            score[rows] += of_runs * STEP
            n_known[rows] += seen
            log[rows] += of_rare * STEP
        return pa.table({"doc_id": doc_id, "n_tokens": n_tokens, "n_known": n_known + int(n_texts > 0), "train_tokens": np.full(len(score), total), "base_score": log + end_log - np.asarray(n_tokens) * scale, "score": score + end_score})

    of_block = f"block long, texts array<struct<{with_id(docs, 'n_tokens long, known long, log double, score double')}>>"
    places = texts.mapInArrow(placed, f"part int, kind int, data binary, {of_block}")
    dealt = places.unionByName(far_pairs(learn, words, sent), allowMissingColumns=True).repartition(sent.value.parts, "part").sortWithinPartitions("part", "kind")
    return dealt.mapInArrow(judged, f"data binary, {of_block}").groupBy("block").applyInArrow(joined_up, with_id(docs, "n_tokens long, n_known long, train_tokens long, base_score double, score double"))
