"""What each order of the quality filters removes, for all orders at once.

A document counts by its mask, the set of filters it fails. Among the orders of the filters, taken in
lexicographic order, those that remove a mask at a given step form a few intervals: every prefix whose
last filter is the first one failed stands for one. So counts are added where an interval begins and
taken off where it ends, and running sums over the orders give every total.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsleuth.llm.graph import stored

#: A: short; B: repetitive; C: many capitals; D: holds symbols; E: a copy of an earlier document.
FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
COPY = 1 << FILTERS.index("E")


def failed_alone(text: Column) -> Column:
    """Mask of the filters A to D that ``text`` fails (null: empty), words being runs of anything but white space."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    short = F.size(words) < 50
    repetitive = 100 * F.size(F.array_distinct(words)) < 65 * F.size(words)
    fails = [short, repetitive, 100 * capitals.cast("long") > 5 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))


def removal_intervals(filters: int = len(FILTERS)) -> list[tuple[int, int, int, int]]:
    """(mask, step, first, end): orders first to end - 1 remove documents of ``mask`` at ``step``.

    The place of a prefix's first order is read off as a Lehmer code: each filter counts the smaller
    ones still unused, times the number of ways to order the rest.
    """
    found = []
    for step in range(1, filters + 1):
        for prefix in permutations(range(filters), step):
            unused = [sum(q not in prefix[:i] for q in range(p)) for i, p in enumerate(prefix)]
            first = sum(n * factorial(filters - 1 - i) for i, n in enumerate(unused))
            passed = sum(1 << p for p in prefix[:-1])
            found += [(m, step, first, first + factorial(filters - step)) for m in range(1 << filters) if m >> prefix[-1] & 1 and not m & passed]
    return found


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents of each source by the filters that they fail.

    Copies are first counted by text, source and labels, so that a text that occurs very often is a few
    rows when its earliest document is looked up. Of rows with the same id and text, one is the earliest;
    rows without an id come last. Labels that repeat an id count once, by their highest values.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("label_id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), failed_alone(F.col("text")).alias("alone"))
    marked = rows.join(marks, F.col("doc_id") == F.col("label_id"), "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    alike = marked.groupBy("digest", "alone", "part", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    earliest = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")) == 1
    kept = alike.withColumn("kept", earliest.cast("long"))
    split = kept.select("part", "good", "toxic", F.inline(F.array(F.struct(F.col("alone").alias("mask"), F.col("kept").alias("n")), F.struct((F.col("alone") + COPY).alias("mask"), (F.col("n") - F.col("kept")).alias("n")))))
    return split.groupBy("part", "mask").agg(F.sum("n").alias("n"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source (``part``; null: empty), order of the filters and step, with document counts.

    kept: left after the step; removed: taken out by it; redundant: fail its filter but were removed
    before; unique_fails: fail its filter only; good_lost, toxic_lost: removed ones labelled so;
    shapley: what its filter removes, summed over all orders. ``docs``: doc_id, text, source;
    ``labels``: doc_id, quality, toxic. Without documents there are no rows.
    """
    spark, counts, steps = docs.sparkSession, ["n", "good", "toxic"], len(FILTERS)
    masks = stored(mask_counts(docs, labels), "filter-masks")
    intervals = spark.createDataFrame(removal_intervals(), "mask int, step int, first int, end int")
    ends = masks.join(F.broadcast(intervals), "mask").select("part", "step", F.inline(F.array(
        F.struct(F.col("first").alias("place"), *counts), F.struct(F.col("end").alias("place"), *((-F.col(c)).alias(c) for c in counts))
    )))
    changes = ends.groupBy("part", "step", "place").agg(*(F.sum(c).alias(c) for c in counts))

    fails = lambda i: F.col("mask").bitwiseAND(1 << i) != 0
    listed = lambda test: F.array(*(F.sum(F.when(test(i), F.col("n")).otherwise(0)) for i in range(steps)))
    totals = masks.groupBy("part").agg(F.sum("n").alias("total"), listed(fails).alias("failing"), listed(lambda i: F.col("mask") == 1 << i).alias("alone"))
    grid = totals.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(ORDERS) - 1))).alias("place")).select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    names = spark.createDataFrame(list(enumerate(ORDERS)), "place int, filter_order string")
    changed = grid.join(F.broadcast(names), "place").join(changes, ["part", "step", "place"], "left")

    upto = Window.partitionBy("part", "step").orderBy("place")
    removed = changed.withColumns({c: F.sum(F.coalesce(c, F.lit(0))).over(upto) for c in counts})
    own = F.instr(F.lit(FILTERS), F.substr("filter_order", "step", F.lit(1)))
    whole = removed.withColumn("filter", own).withColumn("shapley", F.sum("n").over(Window.partitionBy("part", "filter")))
    gone = F.sum("n").over(Window.partitionBy("part", "place").orderBy("step"))
    return whole.select(
        "part", "filter_order", "step", (F.col("total") - gone).alias("kept"), F.col("n").alias("removed"),
        (F.element_at("failing", F.col("filter")) - F.col("n")).alias("redundant"), F.element_at("alone", F.col("filter")).alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"), "shapley",
    )
