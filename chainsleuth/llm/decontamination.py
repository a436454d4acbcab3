"""Find benchmark passages in a corpus through a positional inverted index stored by blocks of text.

Each row of the index covers one block of documents and lists, for every word, the places where it
stands. Passages are looked up from their rarest word: its places, less its offset in the passage, are
intersected with those of the other words.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsleuth.llm.blocks import ALPHANUMERIC, codes_of, text_blocks, word_table
from chainsleuth.llm.graph import stored

WINDOW = 10
#: Passages looked up in one pass over the index; more are handled in further passes.
PASSAGES = 200_000
#: The index is written in groups of about so many bytes, and sent to Python workers in batches of that size. An entry
#: holds megabytes, so that limits on the number of rows would let a task gather a whole partition.
GROUP_BYTES = 16 << 20

MATCHES = "array<struct<item_id:{id}, start:int, words:int, exact:boolean>>"


def build_index(docs: DataFrame) -> DataFrame:
    """One row per block: its documents' ids and first words, its distinct words, and their places,
    word after word (``begins`` tells where each word's places begin)."""
    kept = docs.select("doc_id", "text")
    id_type = kept.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for rows, texts in text_blocks(batches):
            table = word_table(texts, ALPHANUMERIC)
            places = np.argsort(table.codes, kind="stable").astype(np.int32)
            begins = np.concatenate([[0], np.cumsum(np.bincount(table.codes, minlength=len(table.words)))])
            lists = [rows.column(0), pa.array(table.first.astype(np.int32)), table.words, pa.array(begins.astype(np.int32)), pa.array(places)]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists], ["ids", "first", "words", "begins", "places"])

    blocks = kept.mapInArrow(run, f"ids array<{id_type}>, first array<int>, words array<binary>, begins array<int>, places array<int>")
    by_size = {"parquet.block.size": str(GROUP_BYTES), "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "positional-index", by_size)


def passages(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, words): every run of ``window`` words of an item, or all its words if it has fewer."""
    kept = items.select("item_id", "text")

    def run(batches):
        for rows, texts in text_blocks(batches):
            of_item, found = [], []
            for i, text in enumerate(texts):
                words = text.translate(ALPHANUMERIC).split()
                for at in range(max(1, len(words) - window + 1) if words else 0):
                    of_item.append(i)
                    found.append(words[at : at + window])
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(of_item, pa.int32())), pa.array(found, pa.list_(pa.binary()))], ["item_id", "words"])

    return kept.mapInArrow(run, f"item_id {kept.schema['item_id'].dataType.simpleString()}, words array<binary>").distinct()


def aligned(wanted: list[tuple[int, np.ndarray]], slop: int) -> np.ndarray:
    """Starts at which all words stand at their offsets, give or take ``slop`` places. ``wanted``: the
    offset and the places of each word, the rarest word first."""
    offset, places = wanted[0]
    starts = places.astype(np.int64) - offset
    for offset, places in wanted[1:]:
        if not len(starts):
            break
        at = np.searchsorted(places, starts + offset - slop)
        found = at < len(places)
        found[found] = places[at[found]] <= starts[found] + offset + slop
        starts = starts[found]
    return starts


class PassageSet:
    """Passages with the items they belong to, as places in one list of distinct words."""

    def __init__(self, rows: pa.Table):
        items: dict[tuple[bytes, ...], list] = {}
        for item, words in zip(rows["item_id"].to_pylist(), rows["words"].to_pylist()):
            items.setdefault(tuple(words), []).append(item)
        distinct = {w: i for i, w in enumerate(dict.fromkeys(w for words in items for w in words))}
        self.items = list(items.values())
        self.words = pa.array(list(distinct), pa.binary())
        self.lengths = np.array([len(w) for w in items], np.int64)
        self.coded = np.full((len(items), max(self.lengths, default=1)), -1, np.int64)
        for row, words in zip(self.coded, items):
            row[: len(words)] = [distinct[w] for w in words]

    def matches(self, words: pa.Array, begins: np.ndarray, places: np.ndarray, first: np.ndarray, slop: int) -> dict[int, list[tuple]]:
        """By document of one index row: (item, start, words, exact), starts counted in the document."""
        codes = codes_of(self.words, words)
        counts = np.append(np.where(codes >= 0, np.diff(begins)[codes] if len(words) else 0, 0), np.iinfo(np.int64).max)
        coded = counts[self.coded]  # the padding, -1, is the last
        found: dict[int, list[tuple]] = {}
        for i in np.flatnonzero(coded.min(axis=1) > 0):
            n = self.lengths[i]
            own = [(k, places[begins[c] : begins[c + 1]]) for k in np.argsort(coded[i, :n], kind="stable") for c in [codes[self.coded[i, k]]]]
            starts = aligned(own, slop)
            if not len(starts):
                continue
            exact = set(aligned(own, 0).tolist()) if slop else None
            docs = np.searchsorted(first, starts, side="right") - 1
            for start, doc in zip(starts.tolist(), docs.tolist()):
                if doc >= 0 and start + n <= first[doc + 1]:
                    found.setdefault(doc, []).extend((item, start - int(first[doc]), int(n), exact is None or start in exact) for item in self.items[i])
        return found


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """(doc_id, n_words, matches) for every row of ``docs``.

    ``matches`` lists where passages of the items stand, as (item_id, start, words, exact). With
    ``slop``, passages whose words each stand within that many places of their own are listed too,
    with exact = false. A null text has no words, an item without words has no passages.
    """
    spark, id_type = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(GROUP_BYTES))
    index = build_index(docs)
    wanted = stored(passages(items, window), "passages")
    parts = max(1, -(-wanted.count() // PASSAGES))
    kind = MATCHES.format(id=id_type)

    def looked_up(part: int) -> DataFrame:
        rows = wanted.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).toArrow()
        sent = spark.sparkContext.broadcast(PassageSet(rows))
        match_type = pa.list_(pa.struct([("item_id", rows.schema.field("item_id").type), ("start", pa.int32()), ("words", pa.int32()), ("exact", pa.bool_())]))

        def run(batches):
            for batch in batches:
                for row in range(batch.num_rows):
                    cell = lambda name, r=row, b=batch: b.column(b.schema.get_field_index(name))[r].values
                    first = np.asarray(cell("first"))
                    found = sent.value.matches(cell("words"), np.asarray(cell("begins")), np.asarray(cell("places")), first, slop)
                    n = len(first) - 1
                    listed = pa.array([[dict(zip(("item_id", "start", "words", "exact"), m)) for m in found.get(d, ())] for d in range(n)], match_type)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(n, batch.column(batch.schema.get_field_index("block"))[row].as_py())), pa.array(np.arange(n, dtype=np.int32)), cell("ids"), pa.array(np.diff(first).astype(np.int64)), listed], ["block", "place", "doc_id", "n_words", "matches"])

        return index.mapInArrow(run, f"block long, place int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, matches {kind}")

    found = reduce(DataFrame.union, [looked_up(part) for part in range(parts)])
    if parts > 1:
        found = found.groupBy("block", "place", "doc_id", "n_words").agg(F.flatten(F.collect_list("matches")).alias("matches"))
    return found.select("doc_id", "n_words", "matches")


def words_hit(matches):
    """Number of words inside any of the matches."""
    spans = F.array_sort(F.array_distinct(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["words"]).alias("end")))))
    nothing = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto"))
    covered = F.aggregate(spans, nothing, lambda done, s: F.struct((done["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["upto"]))).alias("hit"), F.greatest(s["end"], done["upto"]).alias("upto")))
    return covered["hit"].cast("long")


def without_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a passage of an item word for word. Rows with a null id stay."""
    hit = find_passages(docs, items, window).where(F.size("matches") > 0).select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs["doc_id"] == hit["hit_id"], "left_anti")
