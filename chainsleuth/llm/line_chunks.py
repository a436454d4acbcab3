"""Remove multi-line passages that repeat anywhere in a corpus, by content-defined chunks of lines.

A long line is a chunk of its own. Among short lines, a chunk ends where the hash of two consecutive
lines says so. Boundaries thus depend on the lines around them alone, and a passage is cut alike wherever
it stands. Short lines beside a long one are also compared together with it, so that they go with its passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsleuth.llm.blocks import text_blocks, with_id
from chainsleuth.llm.graph import stored

#: One in so many pairs of lines ends a chunk.
DIVISOR = 2
#: A line is long, and adjacent repeated lines make up a passage, from so many words on, or so many bytes, as
#: scripts without spaces need; less is no passage but lines that many texts share, such as closing brackets.
LEAST_WORDS = 10
LEAST_BYTES = 100
#: A repeated line alone is a passage only from so many words or bytes on; less is a stock sentence.
ALONE_WORDS = 50
ALONE_BYTES = 400


def holds(text: bytes, words: int, size: int) -> bool:
    """Whether a text has so many words or bytes."""
    return len(text) >= size or len(text.split(None, words)) >= words


def line_chunks(lines: list[bytes], divisor: int = DIVISOR) -> list[tuple[int, int]]:
    """(first line, end) of each chunk."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, lines), np.uint64, len(lines))
    rolling = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) >> np.uint64(32)
    ends = [*(np.flatnonzero(rolling % np.uint64(divisor) == 0) + 2).tolist(), len(lines)]
    found, start = [], 0
    for end in ends:
        if end - start >= 2 or end == len(lines) > start:
            found.append((start, end))
            start = end
    return found


def compared_chunks(lines: list[bytes], divisor: int = DIVISOR) -> list[tuple[int, int]]:
    """(first line, end) of all that is looked for elsewhere: each long line, the chunks of two or more short
    lines between them, and short lines together with the long line before or after them."""
    long = [i for i, line in enumerate(lines) if holds(line, LEAST_WORDS, LEAST_BYTES)]
    found = [(i, i + 1) for i in long]
    for before, after in zip([-1, *long], [*long, len(lines)]):
        if after - before > 1:
            short = [(before + 1 + start, before + 1 + end) for start, end in line_chunks(lines[before + 1 : after], divisor)]
            found += [(start, end) for start, end in short if end - start > 1]
            if before >= 0:
                found.append((before, short[0][1]))
            if after < len(lines):
                found.append((short[-1][0], after + 1))
    return found


def chunked(docs: DataFrame, divisor: int = DIVISOR) -> DataFrame:
    """(row_key, doc_id, line, lines, hash, chunk) of every chunk that is compared."""
    kept = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))

    def run(batches):
        for rows, texts in text_blocks(batches):
            owner, line, lines, chunks = [], [], [], []
            for i, text in enumerate(texts):
                own = text.split(b"\n")
                for start, end in compared_chunks(own, divisor):
                    owner.append(i)
                    line.append(start)
                    lines.append(end - start)
                    chunks.append(b"\n".join(own[start:end]))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, chunks), np.uint64, len(chunks)).view(np.int64)
            at = pa.array(owner, pa.int32())
            yield pa.RecordBatch.from_arrays([rows.column(0).take(at), rows.column(2).take(at), pa.array(line, pa.int32()), pa.array(lines, pa.int32()), pa.array(hashes), pa.array(chunks, pa.binary())], ["doc_id", "row_key", "line", "lines", "hash", "chunk"])

    return kept.mapInArrow(run, with_id(docs, "row_key long, line int, lines int, hash long, chunk binary"))


def repeated_chunks(docs: DataFrame, divisor: int = DIVISOR) -> DataFrame:
    """(row_key, line, lines) of every chunk that occurs before, by id and then line, byte for byte."""
    chunks, place = chunked(docs, divisor), F.struct("doc_id", "row_key", "line", "lines")
    known = stored(chunks.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").select("hash", "first"), "repeated-hashes")
    shared = stored(chunks.join(known, "hash").withColumn("is_first", place.eqNullSafe(F.col("first"))), "shared-chunks")
    firsts = stored(shared.where("is_first").select("hash", F.col("chunk").alias("kept")).dropDuplicates(["hash"]), "first-chunks")
    return shared.where("NOT is_first").join(firsts, "hash").where("chunk = kept").select("row_key", "line", "lines")


def is_passage(lines: list[bytes]) -> bool:
    return holds(b"\n".join(lines), *((LEAST_WORDS, LEAST_BYTES) if len(lines) > 1 else (ALONE_WORDS, ALONE_BYTES)))


def without_repeated_chunks(docs: DataFrame, divisor: int = DIVISOR) -> DataFrame:
    """(doc_id, text, n_lines, n_removed) of every row, repeated chunks taken out of the text.

    The first occurrence stays, and so do repeated lines too short for a passage. A null text stays null and has no lines. Rows equal in id and text
    count as one document.
    """
    cuts = stored(repeated_chunks(docs, divisor), "cuts").distinct().groupBy("row_key").agg(F.collect_list(F.struct("line", "lines")).alias("cuts"))
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    joined = keyed.join(cuts, "row_key", "left").select("doc_id", "text", "cuts")

    def run(batches):
        for rows, texts in text_blocks(batches):
            kept, n_lines, n_removed = [], [], []
            for text, null, cut in zip(texts, rows.column(1).is_null().to_pylist(), rows.column(2).to_pylist()):
                lines = [] if null else text.split(b"\n")
                stay = np.ones(len(lines), bool)
                for c in cut or ():
                    stay[c["line"] : c["line"] + c["lines"]] = False
                edges = np.flatnonzero(np.diff(stay, prepend=True, append=True)).tolist()
                for start, end in zip(edges[0::2], edges[1::2]):
                    stay[start:end] = not is_passage(lines[start:end])
                kept.append(None if null else (text if stay.all() else b"\n".join(lines[i] for i in np.flatnonzero(stay))))
                n_lines.append(len(lines))
                n_removed.append(int((~stay).sum()))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64())], ["doc_id", "text", "n_lines", "n_removed"])

    return joined.mapInArrow(run, with_id(docs, "text string, n_lines long, n_removed long"))
