"""Document fingerprints that can be added to and subtracted from.

A document is a multiset of paragraphs. Every paragraph is hashed to a wide vector, and the
vectors are summed word by word modulo a power of two. The sum does not depend on the order
of the paragraphs, and one is inserted or deleted by adding or subtracting its vector,
without reading the rest of the document.

The first two words sum hashes of whole paragraphs and tell documents apart. The third is
the number of pieces. These are all runs of six words within a paragraph, one from each word on, so
that an inserted word changes only the runs around it; a shorter paragraph is one piece. The other words count, in
lanes of 31 bits, the pieces whose hash has a given bit set. About half the pieces do, and
the deviations from that half are a random projection of the multiset. The angle between two
fingerprints therefore estimates how much of their text the documents share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from pitchlog.llm.tables import stored

#: Sums are taken modulo 2**62, so that an addition never overflows a long.
MASK = (1 << 62) - 1
#: Two lanes to a word, each wide enough for the pieces of the longest text that a row can hold.
LANE_BITS = 31
#: Hashes are first counted in narrow lanes, no more at a time than these can hold.
NARROW_BITS = 5
BATCH = (1 << NARROW_BITS) - 1
#: The narrow lanes' places in each half of a word.
NARROW_PLACES = range(0, LANE_BITS - NARROW_BITS, NARROW_BITS)
NARROW_ONES = sum(1 << p | 1 << (p + LANE_BITS) for p in NARROW_PLACES)
#: Words for the 60 bits that are counted of a hash.
HASH_WORDS = NARROW_BITS * len(NARROW_PLACES)
#: Words in a piece, few enough that half a paragraph still has pieces of its own.
PIECE_WORDS = 6
#: Neighbouring documents that are handled together when each is compared with the next.
BLOCK_DOCS = 128


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _bit_counts(hashes: Column) -> Column:
    """How many hashes have each of 60 bits set, in lanes of ``HASH_WORDS`` longs."""
    n = F.size(hashes)
    starts = F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(BATCH))).otherwise(F.array().cast("array<int>"))
    places = F.array(*map(F.lit, NARROW_PLACES))

    def counts(bit: int) -> Column:
        batches = F.transform(
            starts,
            lambda start: F.aggregate(
                F.sequence(start, F.least(start + BATCH, n) - 1),
                F.lit(0).cast("long"),
                lambda total, i: total + F.shiftright(hashes[i], bit).bitwiseAND(F.lit(NARROW_ONES)),
            ),
        )
        return F.aggregate(
            batches,
            F.array_repeat(F.lit(0).cast("long"), len(NARROW_PLACES)),
            lambda total, batch: F.zip_with(
                total,
                places,
                lambda t, p: t + F.call_function("shiftright", batch, p).bitwiseAND(F.lit(BATCH | BATCH << LANE_BITS)),
            ),
        )

    return F.concat(*map(counts, range(NARROW_BITS)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of 63 longs; null is an empty text."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.split(text, "\n", -1)
    more = r"(?:[^\S\n]++\S++)"
    runs = rf"(?<!\S)(?=(\S++{more}{{{PIECE_WORDS - 1}}}))"
    short = rf"(?md)^[^\S\n]*+(\S++{more}{{0,{PIECE_WORDS - 2}}}+)[^\S\n]*+$"
    pieces = F.concat(*(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) for pattern in (runs, short)))

    def whole(seed: int) -> Column:
        return F.array(
            F.aggregate(
                paragraphs,
                F.lit(0).cast("long"),
                lambda total, p: (total + F.xxhash64(F.lit(seed), p).bitwiseAND(F.lit(MASK))).bitwiseAND(F.lit(MASK)),
            )
        )

    def projected(pieces: Column) -> Column:
        def counts(seed: int) -> Column:
            return _once(F.transform(pieces, lambda p: F.xxhash64(F.lit(seed), p)), _bit_counts)

        return F.concat(F.array(F.size(pieces).cast("long")), counts(3), counts(4))

    return F.concat(whole(1), whole(2), _once(pieces, projected))


def inserted(print_: Column, paragraphs: Column) -> Column:
    """A document's fingerprint after the text ``paragraphs`` was put between, before or after its own paragraphs."""
    return F.zip_with(print_, fingerprint(paragraphs), lambda a, b: (a + b).bitwiseAND(F.lit(MASK)))


def deleted(print_: Column, paragraphs: Column) -> Column:
    """A document's fingerprint after whole ``paragraphs`` of it were taken out, in whatever order they are given."""
    return F.zip_with(print_, fingerprint(paragraphs), lambda a, b: (a - b).bitwiseAND(F.lit(MASK)))


def _projection(print_: Column) -> Column:
    """Each lane's count of set bits as its deviation from half the pieces, times two."""
    half, size = 1 << (LANE_BITS - 1), 1 << LANE_BITS
    shifts = F.array(F.lit(0), F.lit(LANE_BITS))
    return F.flatten(
        F.transform(
            F.slice(print_, 4, 2 * HASH_WORDS),
            lambda word: F.transform(
                shifts,
                lambda s: (
                    F.pmod(F.call_function("shiftright", word, s).bitwiseAND(F.lit(size - 1)) * 2 - print_[2] + half, F.lit(size)) - half
                ).cast("double"),
            ),
        )
    )


def _product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of pieces that two fingerprints have in common, from 0 to 1.

    Equal fingerprints give 1. The standard error is about 0.09.
    """
    pa, pb = _projection(a), _projection(b)
    shared = 2 * _product(pa, pb) / F.greatest(_product(pa, pa) + _product(pb, pb), F.lit(1.0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), shared)))


def as_text(print_: Column) -> Column:
    """A fingerprint's words in hexadecimal, 16 digits each."""
    return F.array_join(F.transform(print_, lambda word: F.lpad(F.hex(word), 16, "0")), "")


def _visitors(keys: DataFrame) -> DataFrame:
    """``key, block``: the largest key of each block, and the next higher block that it visits.

    The highest block's largest key visits the lowest block. ``keys(key, block)`` has one row
    for each document; blocks are put in order in groups, so no task orders them all.
    """
    heads = keys.groupBy("block").agg(F.max("key").alias("key")).withColumn("group", F.expr("block div 4096"))
    groups = heads.groupBy("group").agg(F.min("block").alias("lowest"))
    groups = groups.select(
        "group",
        F.coalesce(
            F.lead("lowest").over(Window.orderBy("group")), F.min("lowest").over(Window.partitionBy())
        ).alias("group_above"),
    )
    above = F.lead("block").over(Window.partitionBy("group").orderBy("block"))
    return (
        heads.withColumn("above", above).join(groups, "group").select("key", F.coalesce("above", "group_above").alias("block"))
    )


def with_next(docs: DataFrame, **columns: Column) -> DataFrame:
    """``doc_id``, ``columns`` and ``next_`` columns of the next document by descending ``doc_id``.

    The last document is followed by the first. Documents without an id come last. The rows
    are dealt out once, in blocks of about ``BLOCK_DOCS`` neighbours. Each block also gets a
    copy of the row that follows it.
    """
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high = low or 0, high or 0
    width = max(1, BLOCK_DOCS * ((high - low) // max(rows, 1) + 1))
    key = F.coalesce("doc_id", F.lit(low - 1))
    block = F.expr(f"key div {width}L")
    visitors = stored(_visitors(docs.select(key.alias("key")).withColumn("block", block)), "next-documents")
    named = [c.alias(name) for name, c in columns.items()]
    rows = docs.select("doc_id", key.alias("key"), *docs.columns[1:])
    own = rows.withColumn("block", block).withColumn("visits", F.lit(False))
    copies = rows.join(visitors, "key").withColumn("visits", F.lit(True))
    order = Window.partitionBy("block").orderBy("visits", F.desc("key"))
    both = own.unionByName(copies).select("doc_id", "key", "block", "visits", *named)
    nexts = [F.lead(name).over(order).alias(f"next_{name}") for name in columns]
    return both.select("doc_id", "visits", *columns, *nexts).where("not visits").drop("visits")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, before and after half of it is replaced.

    The edit replaces the last ``floor(n_chars / 2)`` code points of a text by as many from
    the start of the next document (all of it, if it is shorter), by descending ``doc_id``.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. The last two are ``likeness`` to the edited text and to the next document.

    Reads only ``doc_id`` and ``text``. Equal texts have equal fingerprints, and so have texts
    whose paragraphs differ in order alone. A null text is empty. Among rows with the same
    ``doc_id``, any may come first. A table of one row is its own next document. An empty
    table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    pairs = with_next(docs.select("doc_id", "text"), text=text, print=fingerprint(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    return (
        pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
        .withColumn("edited_print", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            as_text(F.col("print")).alias("fingerprint"),
            as_text(F.col("edited_print")).alias("edited_fingerprint"),
            likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
            likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        )
    )
