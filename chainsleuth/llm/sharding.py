"""Spread documents over shards through fixed virtual slots and a stored slot-to-shard map."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsleuth.llm.graph import stored

SLOTS = 4096
#: Rows of a slot are numbered in so many cells, which bounds what one task sorts.
CELLS = 16


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot, cell). The id alone decides the slot, for good.
    A null text has no bytes; every row costs 8 bytes more than its text."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(8)
    return docs.select(
        "doc_id",
        size.cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
        F.pmod(F.xxhash64("text", "doc_id"), F.lit(CELLS)).cast("int").alias("cell"),
    )


def slot_bytes(rows: DataFrame) -> dict[int, int]:
    """Bytes per slot: at most as many numbers as there are slots."""
    return {r[0]: r[1] for r in rows.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def balanced_map(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A new map: the largest slot goes to the emptiest shard, one after the other."""
    heap = [(0, s) for s in range(shards)]
    heapify(heap)
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        full, shard = heappop(heap)
        placed[slot] = shard
        heappush(heap, (full + sizes.get(slot, 0), shard))
    return placed


def rebalanced_map(current: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.02) -> dict[int, int]:
    """``current`` edited for new sizes or another number of shards: slots move only out of closed
    shards and from the fullest to the emptiest shard, until these are within ``tolerance`` of the
    mean or no move brings them nearer."""
    placed = dict(current)
    load = dict.fromkeys(range(shards), 0)
    for slot, shard in placed.items():
        if shard < shards:
            load[shard] += sizes.get(slot, 0)
    for slot in sorted((s for s, shard in placed.items() if shard >= shards), key=lambda s: (-sizes.get(s, 0), s)):
        placed[slot] = min(load, key=lambda s: (load[s], s))
        load[placed[slot]] += sizes.get(slot, 0)
    mean = sum(load.values()) / shards
    while True:
        high, low = max(load, key=lambda s: (load[s], -s)), min(load, key=lambda s: (load[s], s))
        gap = load[high] - load[low]
        movable = [s for s, shard in placed.items() if shard == high and 0 < sizes.get(s, 0) < gap]
        if gap <= tolerance * mean or not movable:
            return placed
        slot = min(movable, key=lambda s: (abs(gap / 2 - sizes[s]), s))
        placed[slot] = low
        load[high] -= sizes[slot]
        load[low] += sizes[slot]


def save_map(spark, path: str, version: int, placed: dict[int, int]) -> None:
    """Store a version of the map; an existing version is never overwritten."""
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark, path: str, version: int | None = None) -> dict[int, int]:
    """A stored version of the map, the newest one unless stated."""
    rows = spark.read.parquet(path)
    wanted = rows.agg(F.max("version")).first()[0] if version is None else version
    return {r.virtual_slot: r.shard for r in rows.where(F.col("version") == wanted).collect()}


def assigned(rows: DataFrame, placed: dict[int, int]) -> DataFrame:
    """Rows of ``slotted`` with ``shard`` and ``slot``, their place in the shard from 0 without gaps.

    Places are counted per slot and cell; where each begins follows from the counts of those before.
    """
    spark = rows.sparkSession
    where = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    counts = rows.groupBy("virtual_slot", "cell").count().join(F.broadcast(where), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot", "cell").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("virtual_slot", "cell", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begins"))
    within = F.row_number().over(Window.partitionBy("virtual_slot", "cell").orderBy("doc_id", "text_crc32")) - 1
    numbered = rows.withColumn("within", within).join(F.broadcast(begins), ["virtual_slot", "cell"])
    return numbered.withColumn("slot", (F.col("begins") + F.col("within")).cast("long")).drop("begins", "within", "cell")


def shard(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot, shard, slot) of every document, shards near equal in
    bytes; the map behind it is stored under ``map_path`` as its first version."""
    rows = stored(slotted(docs, slots), "slotted")
    save_map(docs.sparkSession, map_path, 1, balanced_map(slot_bytes(rows), shards, slots))
    return assigned(rows, load_map(docs.sparkSession, map_path, 1))


def with_shards(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """``docs`` with the column ``shard`` (an existing one is replaced), by a map stored as in ``shard``."""
    rows = slotted(docs, slots)
    save_map(docs.sparkSession, map_path, 1, balanced_map(slot_bytes(rows), shards, slots))
    placed = F.array(*(F.lit(s) for _, s in sorted(load_map(docs.sparkSession, map_path, 1).items())))
    return docs.withColumn("shard", F.element_at(placed, F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int") + 1))
