"""JSON arrays of any size, taken apart by many tasks at once.

A text is cut at every ``}``. What a piece does to the reader's state, inside or outside a string and so many brackets
deep, depends on the state before it, but there are only two cases: the piece begins outside a string or inside.
Both are worked out for each piece and composed over blocks of pieces, so each block learns the state that it begins
with from a few numbers for each block before it. An element ends where a bracket closes at depth one. From there on every element
is checked and handled on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlog.operators.quantiles import running_sum
from pitchlog.session import stored

BLOCK_PIECES = 100_000
_CLOSE = "}"
_SPACE = " \t\n\r"
_PIECE = ("archive", "kind", "block", "at", "piece", "closed")


def body_pieces(archives: DataFrame, body: str = "body") -> DataFrame:
    """The pieces of the bodies of ``archives(name, kind, body)``; a null body is an empty text."""
    parts = F.split(F.coalesce(F.col(body), F.lit("")), _CLOSE, -1)
    # The optimizer moves no expression past an explode, so a body is split once and not for each of its pieces.
    split = archives.select(F.col("name").alias("archive"), "kind", F.explode(F.array(parts)).alias("parts"))
    pieces = split.select("archive", "kind", F.size("parts").alias("_n"), F.posexplode("parts").alias("at", "piece"))
    block = F.floor(F.col("at") / BLOCK_PIECES)
    return pieces.withColumns({"block": block, "closed": F.col("at") < F.col("_n") - 1}).select(*_PIECE)


def file_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The pieces of archive files, each file read in several splits if it is large.

    ``archive`` is the file's path and ``kind`` its name without ``.json``.
    """
    raw = spark.read.option("lineSep", _CLOSE).text(path)
    pieces = stored(
        raw.select(
            F.col("_metadata.file_path").alias("archive"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"), F.col("value").alias("piece"), F.col("_metadata.file_size").alias("size"),
        ),
        "archive-pieces",
    )
    # The last piece of a file is closed only if its bytes and one separator for each piece fill the file.
    files = pieces.groupBy("archive", "size").agg(
        F.max(F.struct("block", "at")).alias("last"), F.sum(F.octet_length("piece") + 1).alias("filled")
    )
    open_end = (F.struct("block", "at") == F.col("last")) & (F.col("filled") > F.col("size"))
    kind = F.regexp_extract("archive", r"([^/]+?)(?:\.json)?$", 1)
    return pieces.join(files, ["archive", "size"]).withColumns({"closed": ~open_end, "kind": kind}).select(*_PIECE)


def _depth(text: Column) -> Column:
    """Brackets opened less brackets closed in text outside strings; the piece's own end is not part of it."""
    return F.octet_length(F.regexp_replace(text, r"[^\[{]+", "")) - F.octet_length(F.regexp_replace(text, r"[^\]]+", ""))


def _with_effects(pieces: DataFrame) -> DataFrame:
    """Adds the quotes of each piece, and its change of depth if it begins outside (``out``) or inside (``in``) a string."""
    # A backslash and what follows it never end a string.
    parts = F.split(F.regexp_replace("piece", r"(?s)\\.", ""), '"', -1)
    quotes = F.size("_parts") - 1

    def change(first: int) -> Column:
        outside = F.array_join(F.filter("_parts", lambda p, i: i % 2 == first), "")
        ends_outside = F.col("closed") & ((quotes + first) % 2 == 0)
        return _depth(outside) - ends_outside.cast("int")

    return pieces.withColumn("_parts", parts).withColumns({"quotes": quotes, "out": change(0), "in": change(1)}).drop("_parts")


def _with_cuts(pieces: DataFrame) -> DataFrame:
    """Adds ``cut``: 1 where an element of the array ends with the piece, else 0."""
    keys, order = ["archive", "kind"], Window.partitionBy("archive", "kind", "block").orderBy("at")
    # Within a block, both cases are followed: the block begins outside a string, or inside.
    inside = F.coalesce(F.sum("quotes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    now = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = pieces.withColumn("_inside", inside).withColumns(
        {
            "_out": F.sum(F.when(F.col("_inside") == 0, F.col("out")).otherwise(F.col("in"))).over(now),
            "_in": F.sum(F.when(F.col("_inside") == 0, F.col("in")).otherwise(F.col("out"))).over(now),
        }
    )
    whole = local.groupBy(*keys, "block").agg(F.sum("quotes").alias("q"), F.max_by("_out", "at").alias("o"), F.max_by("_in", "at").alias("i"))
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        whole.withColumn("starts_inside", F.coalesce(F.sum("q").over(before), F.lit(0)) % 2)
        .withColumn("_change", F.when(F.col("starts_inside") == 0, F.col("o")).otherwise(F.col("i")))
        .select(*keys, "block", "starts_inside", F.coalesce(F.sum("_change").over(before), F.lit(0)).alias("starts_at"))
    )
    depth = F.col("starts_at") + F.when(F.col("starts_inside") == 0, F.col("_out")).otherwise(F.col("_in"))
    outside = (F.col("_inside") + F.col("quotes") + F.col("starts_inside")) % 2 == 0
    cut = (F.col("closed") & outside & (depth == 1)).cast("int")
    return local.join(starts, [*keys, "block"]).select(*_PIECE, cut.alias("cut"))


def array_elements(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per element: archive, kind, pos, value; archive and kind of the texts that are not one JSON array).

    A value that is an object is the element's text as it stands. Other values are written anew.
    The pieces are worked through once, and the elements are stored.
    """
    cuts = stored(_with_cuts(stored(_with_effects(pieces), "json-pieces")), "json-cuts")
    numbered = running_sum(cuts, ["archive", "kind"], ["at"], "cut", F.col("block"), "_n")
    text = F.concat("piece", F.when(F.col("closed"), _CLOSE).otherwise(""))
    segments = (
        numbered.groupBy("archive", "kind", (F.col("_n") - F.col("cut")).alias("segment"))
        .agg(F.sort_array(F.collect_list(F.struct("block", "at", text.alias("text")))).alias("parts"), F.bool_or(~F.col("closed")).alias("last"))
        .select("archive", "kind", "segment", "last", F.trim(F.array_join("parts.text", ""), F.lit(_SPACE)).alias("text"))
    )
    # Every segment begins with the array's bracket or a comma, and the last ends with a bracket.
    first = F.col("segment") == 0
    bare = F.when(F.col("last") & ~first & (F.col("text") == "]"), "").when(
        F.startswith("text", F.when(first, F.lit("[")).otherwise(F.lit(","))) & (~F.col("last") | F.endswith("text", F.lit("]"))),
        F.trim(F.expr("substring(text, 2, length(text) - if(last, 2, 1))"), F.lit(_SPACE)),
    )
    listed = F.concat(F.lit("[["), F.col("bare"), F.lit("]]"))
    # Spark's parser reads one value and ignores what follows it. Within another array, that is a second element.
    valid = F.size(F.from_json(listed, "array<string>", {"allowSingleQuotes": "false"})) == 1
    nothing = F.when(F.col("last") & (first | (F.col("text") == "]")) & (F.col("bare") == ""), F.array().cast("array<string>"))
    record = F.when(valid & F.startswith("bare", F.lit("{")), F.array("bare"))
    others = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("bare"), F.lit("]"))), "$", "array<variant>")
    values = F.coalesce(nothing, record, F.when(valid & (F.col("bare") != ""), F.transform(others, lambda e: F.to_json(e))))
    elements = stored(segments.withColumn("bare", bare).select("archive", "kind", "segment", "last", values.alias("values")), "json-elements")

    whole = elements.groupBy("archive", "kind").agg((F.bool_and(F.col("values").isNotNull()) & F.bool_or("last")).alias("whole"))
    sized = elements.withColumn("_size", F.coalesce(F.size("values"), F.lit(0)))
    placed = running_sum(sized, ["archive", "kind"], ["segment"], "_size", F.floor(F.col("segment") / BLOCK_PIECES), "_end")
    rows = placed.join(whole.where("whole"), ["archive", "kind"], "left_semi").select(
        "archive", "kind", (F.col("_end") - F.col("_size")).alias("_start"), F.posexplode("values").alias("_i", "value")
    )
    found = rows.select("archive", "kind", (F.col("_start") + F.col("_i")).cast("int").alias("pos"), "value")
    return found, whole.where(~F.col("whole")).select("archive", "kind")
