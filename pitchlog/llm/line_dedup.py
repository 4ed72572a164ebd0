"""Drop lines that an earlier document already holds.

Only hashes of lines are shuffled, never text. They are range-partitioned by hash with a
secondary sort by document and position, and each run of equal hashes is streamed past its
first document. Hashes that make up a noticeable share of all lines would put one run in
one task; there can only be a few of those, so their first documents are found by an
aggregate and sent to every task. The result is a bitmap of kept lines for each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pitchlog.llm.tables import stored

#: A line hash in more than this share of all lines is resolved apart from the sorted runs.
#: There are at most 1 / FREQUENT such hashes, which bounds what is broadcast.
FREQUENT = 0.002
WORD_BITS = 63
BLANKS = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, text_hash, position, h1, h2`` of every line whose key has ``min_chars`` code points.

    The key is the line without ASCII white space at its ends, with A-Z in lower case.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    key = F.translate(F.trim(F.col("line"), F.lit(BLANKS)), capitals, capitals.lower())
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .select("doc_id", "text_hash", "position", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "text_hash", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )


def dropped_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``doc_id, text_hash, words``: the lines to drop as a bitmap, for documents that lose any.

    Bit ``i % 63`` of element ``i div 63`` stands for line ``i``. Elements after the last
    dropped line are left out, as are documents that keep every line.
    """
    lines = stored(line_hashes(docs.where("doc_id is not null"), min_chars), "line-hashes")
    often = lines.stat.freqItems(["h1"], FREQUENT).select(F.explode("h1_freqItems").alias("h1"))
    frequent = stored(
        lines.join(F.broadcast(often), "h1").groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id")), "frequent-lines"
    )
    marked = lines.join(F.broadcast(frequent), ["h1", "h2"], "left")
    runs = Window.partitionBy("h1", "h2").orderBy("doc_id", "position")
    streamed = (
        marked.where("first_id is null")
        .repartitionByRange("h1", "h2")
        .withColumn("first_id", F.first("doc_id").over(runs))
    )
    dropped = marked.where("first_id is not null").unionByName(streamed).where("doc_id > first_id")
    bits = F.bit_or(F.expr(f"shiftleft(1L, position % {WORD_BITS})"))
    entries = (
        dropped.groupBy("doc_id", "text_hash", F.expr(f"position div {WORD_BITS}").alias("at"))
        .agg(bits.alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("at", "bits"))).alias("entries"))
    )
    dense = """flatten(transform(entries, (e, i) -> concat(
        array_repeat(0L, cast(e.at - if(i = 0, 0, entries[i - 1].at + 1) as int)), array(e.bits))))"""
    return entries.select("doc_id", "text_hash", F.expr(dense).alias("words"))


def with_kept_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``n_lines``, ``n_dropped`` and the text left in ``kept``.

    A line key of at least ``min_chars`` code points that occurs in two or more documents
    keeps its lines only in the smallest ``doc_id`` that holds it. A null or empty text is
    one empty line. Rows with the same ``doc_id`` are one document. A row without a
    ``doc_id`` is compared with nothing and keeps every line. An empty table gives no rows.
    """
    dropped = dropped_lines(docs, min_chars).select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), "words")
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(dropped, (F.col("row.doc_id") == F.col("of_doc")) & (F.xxhash64("row.text") == F.col("of_text")), "left")
    lines = _lines(F.col("row.text"))
    keep = F.filter(
        lines,
        lambda line, i: F.coalesce(
            F.getbit(F.get("words", F.floor(i / WORD_BITS).cast("int")), i % WORD_BITS), F.lit(0)
        )
        == 0,
    )
    return (
        joined.select("row", "words", F.size(lines).cast("long").alias("n_lines"))
        .withColumn("n_dropped", F.coalesce(F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.bit_count(w)), F.lit(0).cast("long")))
        .withColumn("kept", F.when(F.col("words").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(F.array_join(keep, "\n")))
        .drop("words")
    )


def dedup_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """The documents with repeated lines taken out of ``text``; other columns stay as they are.

    A text that loses no line is returned unchanged, null included. ``n_chars``, where the
    table has it, is counted again for the texts that changed.
    """
    kept = with_kept_lines(docs, min_chars)
    changed = {"text": F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(
            F.col("row.n_chars")
        )
    return kept.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
