"""Mix sources to target weights by thresholds on a hash of each document.

Every document has a fixed random-looking place between 0 and 2**60. A source whose
target is 2.4 times its size gives two whole passes over its documents, and in a third
pass the documents placed below a threshold. The threshold comes from nested histograms: words are
summed by source and hash bucket, and only the bucket in which the budget runs out is
divided further. No document is sorted against another, and a source may hold any share
of the rows, because the sums are taken before anything is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from pitchlog.llm.tables import stored

PLACES = 1 << 60
#: Parts into which a boundary bucket is divided at each step.
FANOUT = 256
#: The last boundary bucket is filled document by document once it holds no more than this.
LAST_DOCS = 256


def add_targets(totals: DataFrame, cap: float = 3.0) -> DataFrame:
    """Add ``target`` to ``totals(source, weight, source_size)``, one row per source.

    The sources share the sum of all sizes by weight. No target exceeds ``cap`` times its
    source's size; what is cut off goes to the other sources by weight. The result is the
    level ``x`` at which the smaller of ``cap * source_size`` and ``x * weight`` sums to the
    total, found in one pass over the sources ordered by how soon they reach their cap.
    Weights must be positive.
    """
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap_size") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum("cap_size").over(before), F.lit(0.0))
    used_weight = F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        totals.withColumn("cap_size", F.col("source_size") * F.lit(float(cap)))
        .withColumn("level", (F.sum("source_size").over(everything) - used) / (F.sum("weight").over(everything) - used_weight))
        .withColumn("capped", F.col("cap_size") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("capped"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("capped"), F.col("cap_size")).otherwise(F.col("level") * F.col("weight")))
        .drop("cap_size", "level", "capped")
    )


def place(doc_id: str = "doc_id", seed: int = 1):
    """A document's fixed place in the order in which its source is used up."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(PLACES))


def _narrowed(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Divide each boundary bucket and keep the part in which the budget runs out."""
    wide = (F.col("docs") > LAST_DOCS) & (F.col("width") > 1)
    step = F.greatest(F.expr(f"width div {FANOUT}"), F.lit(1))
    parts = (
        sized.alias("d")
        .join(plan.where(wide).alias("p"), F.expr("d.source <=> p.source and d.place >= p.low and d.place < p.low + p.width"))
        .groupBy("p.source", F.expr(f"(d.place - p.low) div greatest(p.width div {FANOUT}, 1)").alias("part"))
        .agg(F.sum("d.size").alias("words"), F.count("*").alias("part_docs"))
    )
    running = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    edge = (
        parts.alias("x")
        .join(plan.alias("p"), F.expr("x.source <=> p.source and x.before <= p.budget"))
        .groupBy("p.source")
        .agg(F.max(F.struct("x.part", "x.before", "x.part_docs")).alias("edge"))
    )
    return (
        plan.alias("p")
        .join(edge.alias("e"), F.expr("p.source <=> e.source"), "left")
        .select("p.*", "e.edge")
        .withColumns(
            {
                "low": F.coalesce(F.col("low") + F.col("edge.part") * step, "low"),
                "budget": F.coalesce(F.col("budget") - F.col("edge.before"), "budget"),
                "width": F.when(F.col("edge").isNull(), F.col("width")).otherwise(step),
                "docs": F.coalesce("edge.part_docs", "docs"),
            }
        )
        .drop("edge")
    )


def mix_plan(sized: DataFrame, weights: DataFrame, cap: float = 3.0) -> DataFrame:
    """How much of each source the mix takes: one row per source.

    ``sized(source, place, size)`` has a row for each document, ``weights(source, weight)``
    one for each source. The plan holds ``source_size`` and ``target``, the number of whole
    passes in ``passes``, the threshold ``low``, and in ``extra`` the places at or above it
    that still fit the budget. Documents of one place are taken together or not at all.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    shares = totals.alias("t").join(weights.alias("w"), F.expr("t.source <=> w.source")).select("t.*", "w.weight")
    plan = stored(
        add_targets(shares, cap)
        .withColumn("passes", F.coalesce(F.floor(F.col("target") / F.expr("nullif(source_size, 0)")), F.lit(0)))
        .withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumns({"low": F.lit(0).cast("long"), "width": F.lit(PLACES)}),
        "mix-plan",
    )
    while plan.where((F.col("docs") > LAST_DOCS) & (F.col("width") > 1)).limit(1).count():
        plan = stored(_narrowed(sized, plan), "mix-plan")
    last = (
        sized.alias("d")
        .join(plan.alias("p"), F.expr("d.source <=> p.source and d.place >= p.low and d.place < p.low + p.width"))
        .groupBy("p.source", "d.place", "p.budget")
        .agg(F.sum("d.size").alias("size"))
        .groupBy("source", "budget")
        .agg(F.sort_array(F.collect_list(F.struct("place", "size"))).alias("docs"))
        .select(
            "source",
            F.expr(
                """aggregate(docs, struct(budget as budget, cast(array() as array<bigint>) as extra),
                   (got, doc) -> if(doc.size <= got.budget,
                       struct(got.budget - doc.size as budget, array_append(got.extra, doc.place) as extra), got)).extra"""
            ).alias("extra"),
        )
    )
    return stored(
        plan.alias("p")
        .join(last.alias("l"), F.expr("p.source <=> l.source"), "left")
        .select("p.source", "source_size", "target", "passes", "low", F.coalesce("extra", F.expr("cast(array() as array<bigint>)")).alias("extra")),
        "mix-plan",
    )


def times_taken():
    """How often the mix takes a document, from its ``place`` and its source's row of the plan."""
    more = (F.col("place") < F.col("low")) | F.array_contains("extra", F.col("place"))
    return F.col("passes") + more.cast("long")


def cycled_weights(sized: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, weight``: the weights of ``cycle`` in turn over the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(cycle)))
    sources = sized.select("source").distinct()
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), turn + 1).cast("long"))


def mix_sources(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """What a weighted mix of all sources takes from each document.

    Reads ``doc_id, source, text``; returns ``doc_id, source, size, source_size, target,
    taken``. ``size`` is the number of runs of characters other than ASCII white space, 0
    for a null or empty text. Null is a source like any other. Rows with the same
    ``doc_id`` and source are taken equally often. An empty table gives no rows, and
    reruns give the same mix.
    """
    sized = stored(docs.select("doc_id", "source", place().alias("place"), word_count("text").alias("size")), "sized-documents")
    plan = mix_plan(sized, cycled_weights(sized, cycle), cap)
    return (
        sized.alias("d")
        .join(plan.alias("p"), F.expr("d.source <=> p.source"))
        .select("doc_id", "d.source", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken"))
    )


def word_count(text: str):
    r"""Number of runs of characters outside ``[\x20\x09-\x0D]``; 0 for null."""
    spaced = F.translate(F.col(text), "\t\n\x0b\x0c\r", "     ")
    return F.coalesce(F.size(F.array_remove(F.split(spaced, " +"), "")), F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it.

    Columns stay as they are, whatever their names. See ``mix_sources`` for odd rows. Texts without words cost
    nothing, but are not taken more often than others.
    """
    sized = stored(docs.select("source", place().alias("place"), word_count("text").alias("size")), "sized-documents")
    plan = mix_plan(sized, cycled_weights(sized, cycle), cap).withColumnRenamed("source", "of_source")
    rows = docs.select(F.struct("*").alias("row"), place().alias("place"))
    return (
        rows.join(plan, F.expr("row.source <=> of_source"))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.least(times_taken(), F.lit(math.ceil(cap))).cast("int"))))
        .select("row.*")
    )
