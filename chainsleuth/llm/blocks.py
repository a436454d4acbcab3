"""Whole texts as word tables: Arrow batches are cut into blocks of bounded size and tokenised
with array operations, so that a task's memory depends on the block size and its longest text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 6 << 20

_LOWER = {c: c + 32 for c in range(0x41, 0x5B)}


def _table(separators: set[int]) -> bytes:
    return bytes(0x20 if c in separators else _LOWER.get(c, c) for c in range(256))


#: Words are runs of anything but white space; A-Z become a-z.
SPACED = _table({0x20, *range(0x09, 0x0E)})
#: Words are runs of a-z, digits and characters beyond ASCII; A-Z become a-z.
ALPHANUMERIC = _table({*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


def text_blocks(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows of the batches in blocks of about ``limit`` text bytes, with the UTF-8 bytes of the
    column ``text`` (null: empty). A longer text makes a block of its own."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary())
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
        row, done = 0, 0
        while row < len(ends):
            end = max(row + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(row, end - row), [t or b"" for t in texts.slice(row, end - row).to_pylist()]
            row, done = end, ends[end - 1]


def with_id(df: DataFrame, columns: str) -> str:
    """Schema of ``doc_id``, as it is in ``df``, and further columns."""
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}, {columns}"


@dataclass
class WordTable:
    """``codes``: each word's place in ``words``; ``first``: where each text's words begin, and their total."""

    words: pa.Array
    codes: np.ndarray
    first: np.ndarray


def word_table(texts: list[bytes], table: bytes) -> WordTable:
    flat = np.frombuffer(b"\n".join(texts).translate(table), np.uint8)
    inside = flat != 0x20
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(flat[inside])])
    coded = words.dictionary_encode()
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return WordTable(coded.dictionary, np.asarray(coded.indices), np.searchsorted(starts, begins))


def codes_of(words: pa.Array, among: pa.Array) -> np.ndarray:
    """Place of each of ``words`` in ``among``; -1 where it is absent."""
    return np.asarray(pc.fill_null(pc.index_in(words, value_set=among), -1))
