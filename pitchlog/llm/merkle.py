"""A hash tree over a dataset, with a proof for every row.

Rows are the leaves of one tree for each group, and the groups' roots are the leaves of one more
tree. Only every ``KEPT_LEVELS``-th level is written. A proof needs the levels between too: they are
computed again from the stored nodes below, one aligned subtree at a time, and are never kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pitchlog.llm.ordering import numbered
from pitchlog.session import stored

FANOUT = 8
#: Levels from one stored level to the next. A task handles subtrees of FANOUT ** KEPT_LEVELS nodes.
KEPT_LEVELS = 2
SUBTREE = FANOUT**KEPT_LEVELS
PATH = "array<struct<before: string, after: string>>"


def record_hash(*values: str | Column) -> Column:
    """The SHA-256 of a record in lower-case hex. Values are marked by their length in UTF-8 bytes, null by ``-``."""

    def field(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _parents(nodes: Column) -> Column:
    """The nodes above a subtree's neighbouring nodes."""
    firsts = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(firsts, lambda i: F.sha2(_joined(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT))), 256))


def _levels(nodes: str, total: str) -> list[Column]:
    """The nodes of a subtree on every level from a stored one to the next; ``total`` counts the whole tree's.

    A tree ends with its root: levels above that repeat it.
    """
    levels, left = [F.col(nodes)], F.col(total)
    for _ in range(KEPT_LEVELS):
        levels.append(F.when(left > 1, _parents(levels[-1])).otherwise(levels[-1]))
        left = F.ceil(left / FANOUT)
    return levels


def _subtrees(level: DataFrame, *carried: str) -> DataFrame:
    """The nodes of each aligned subtree in order, at most ``SUBTREE`` of them."""
    members = F.sort_array(F.collect_list(F.struct("place", "node", *carried)))
    return (
        level.groupBy("tree", F.expr(f"place div {SUBTREE}").alias("subtree"), "total")
        .agg(members.alias("members"))
        .withColumn("nodes", F.col("members.node"))
    )


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of every tree, from the leaves to a single root for each ``tree``.

    ``leaves`` has ``tree``, ``place`` (from 0 within the tree) and ``node``.
    """
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("total"))
    level = stored(leaves.join(sizes, "tree"), "hash-tree-level")
    levels, most = [level], level.agg(F.max("total")).first()[0] or 0
    while most > 1:
        top = F.element_at(_levels("nodes", "total")[-1], 1)
        above = _subtrees(level).select("tree", F.col("subtree").alias("place"), top.alias("node"), F.ceil(F.col("total") / SUBTREE).alias("total"))
        level = stored(above, "hash-tree-level")
        levels.append(level)
        most = -(-most // SUBTREE)
    return levels


def _paths(levels: list[DataFrame], roots: DataFrame, carried: str) -> DataFrame:
    """The way from every leaf to the root: the siblings before and after it on each level.

    ``roots(tree, place, path, roots)`` has the rest of the way above each tree's root, and what to hand down.
    """
    above = roots
    for level in reversed(levels[:-1]):
        kept = [carried] if carried in level.columns else []
        found, left, at, path = _levels("nodes", "total"), F.col("total"), F.col("at"), []
        subtrees = _subtrees(level, *kept).withColumns({f"level{i}": c for i, c in enumerate(found[:-1])})
        for i in range(KEPT_LEVELS):
            first = F.floor(at / FANOUT).cast("int") * FANOUT
            before = F.slice(f"level{i}", first + 1, at - first)
            after = F.slice(f"level{i}", at + 2, first + FANOUT - 1 - at)
            path.append(F.when(left > 1, F.struct(_joined(before).alias("before"), _joined(after).alias("after"))))
            left, at = F.ceil(left / FANOUT), F.floor(at / FANOUT).cast("int")
        joined = subtrees.join(above.withColumnRenamed("place", "subtree"), ["tree", "subtree"])
        own = F.filter(F.array(*path), lambda step: step.isNotNull())
        above = joined.select("*", F.posexplode("members").alias("at", "member")).select(
            "tree", F.col("member.place").alias("place"), F.concat(own, "path").cast(PATH).alias("path"), "roots",
            F.col("member.node").alias("node"), *(F.col(f"member.{c}").alias(c) for c in kept),
        )
    if len(levels) == 1:  # every leaf is a root
        above = levels[0].join(roots, ["tree", "place"])
    return above


def prove(leaves: DataFrame) -> DataFrame:
    """``item, leaf, subroot, root, path`` for each row of ``leaves(tree, place, node, item)``.

    ``tree`` is text that is never null; trees are ordered by it bytewise. ``subroot`` is the root of a row's
    tree and ``root`` that of all. ``path`` lists the siblings ``before`` and ``after`` the
    row's node on each level, from its leaf to the root. A tree of one leaf has that leaf as its root.
    """
    levels = stored_levels(leaves)
    tops = levels[-1].select(F.lit("").alias("all"), F.col("tree").alias("item"), "node")
    top_levels = stored_levels(numbered(tops, ["item"], "all").withColumnRenamed("all", "tree"))
    nothing = F.array().cast(PATH)
    root = top_levels[-1].select("tree", "place", nothing.alias("path"), F.col("node").alias("roots"))
    trees = _paths(top_levels, root, "item").select(
        F.col("item").alias("tree"), F.lit(0).cast("long").alias("place"), "path",
        F.struct(F.col("node").alias("subroot"), F.col("roots").alias("root")).alias("roots"),
    )
    return _paths(levels, trees, "item").select("item", F.col("node").alias("leaf"), "roots.subroot", "roots.root", "path")


def proof_digest(path: str | Column) -> Column:
    """The SHA-256 of all siblings of a path, level by level and from left to right."""
    return F.sha2(_joined(F.flatten(F.transform(path, lambda step: F.array(step["before"], step["after"])))), 256)


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf and its path lead to. It is the true root only for the true leaf."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def manifest(docs: DataFrame, changed: Column | None = None) -> DataFrame:
    """A proof for every document, in one tree for each ``lang``: ``doc_id, leaf, subroot, root, path, presented``.

    A leaf hashes ``doc_id, source, lang, n_chars, text``. Leaves ascend by ``doc_id``, null first, and rows
    with the same ``doc_id`` by their leaves; repeated rows are leaves of their own. A null ``lang`` is a
    tree of its own, before all others. ``presented`` is the leaf with ``changed`` in place of
    the text, for checks of a copy; without ``changed`` it is the leaf. No documents give no rows.
    """
    others = ("doc_id", "source", "lang", "n_chars")
    leaf = record_hash(*others, "text")
    copy = F.lit(None).cast("string") if changed is None else F.when(~changed.eqNullSafe(F.col("text")), record_hash(*others, changed))
    # The mark before a language's name keeps null apart from the empty name and before it.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    hashed = stored(docs.select(tree.alias("tree"), "doc_id", leaf.alias("node"), copy.alias("copy")), "record-hashes")
    leaves = numbered(hashed, ["doc_id", "node"], "tree").select("tree", "place", "node", F.struct("doc_id", "copy").alias("item"))
    return prove(leaves).select(
        "item.doc_id", "leaf", "subroot", "root", "path", F.coalesce("item.copy", "leaf").alias("presented")
    )
