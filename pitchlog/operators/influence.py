"""Influence in a weighted network, where links from influential nodes count for more."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlog.session import stored

DAMPING = 0.85
#: Largest relative error of an influence before it is scaled to sum to 1.
PRECISION = 1e-7
#: Steps between two written tables, which end the lineage. Their levels are then blended.
STEPS = 6


def _step(shares: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every node gets 1, and its share of the damped last levels of those that link to it.

    A node's own row in ``shares`` carries its earlier levels along, so that a step uses ``nodes`` only once.
    """
    return (
        shares.join(nodes, F.col("source") == F.col("node"))
        .groupBy(F.col("target").alias("node"))
        .agg(
            (F.sum(F.col("share") * F.element_at("levels", -1)) + 1).alias("level"),
            F.first(F.when(F.col("own"), F.col("levels")), ignorenulls=True).alias("levels"),
        )
        .select("node", F.array_append("levels", F.col("level")).alias("levels"))
    )


def _blend(products: list[float]) -> list[float]:
    """Weights, summing to 1, for which the weighted moves of ``STEPS`` steps nearly cancel out.

    ``products`` are the moves' inner products. The levels blended alike are much closer to the
    solution than the last ones (reduced rank extrapolation).
    """
    weights = np.linalg.lstsq(np.reshape(products, (STEPS, STEPS)), np.ones(STEPS), rcond=1e-13)[0]
    return (weights / weights.sum()).tolist()


def influence(links: DataFrame) -> DataFrame:
    """``node, influence, rank`` from ``links(source, target, weight)``, one row per pair, weights positive.

    Influence is where a walker spends its time who follows links by weight, and who jumps to
    any node with probability 0.15, or always from a node without outgoing links. Such
    jumps only scale the solution, so they are left out and the levels are scaled
    to sum to 1 at the end. No links give no rows. ``links`` is read several times, so pass a stored table.

    If no level moves by more than ``d`` in a step, all further steps together change none by more
    than ``d`` times its value, because each level is at least 1. That decides when to stop. Levels start
    at their average, so groups without links between them have their right totals at once.
    """
    out = links.groupBy("source").agg(F.sum("weight").alias("total"))
    share = DAMPING * F.col("weight") / F.col("total")
    linked = links.join(out, "source").select("source", "target", share.alias("share"), F.lit(False).alias("own"))
    nodes = links.select(F.explode(F.array("source", "target")).alias("node")).distinct()
    own = nodes.select(F.col("node").alias("source"), F.col("node").alias("target"), F.lit(0.0).alias("share"), F.lit(True).alias("own"))
    shares = stored(linked.unionByName(own), "influence-shares")
    nodes = shares.where("own").select(F.col("source").alias("node"))
    start = F.lit(1 / (1 - DAMPING))
    moves = [F.col("levels")[i + 1] - F.col("levels")[i] for i in range(STEPS)]
    while True:
        nodes = nodes.select("node", F.array(start).alias("levels"))
        for _ in range(STEPS):
            nodes = _step(shares, nodes)
        nodes = stored(nodes, "influence-levels")
        total, change, products = nodes.agg(
            F.sum(F.element_at("levels", -1)), F.max(F.abs(moves[-1])), F.array(*(F.sum(a * b) for a in moves for b in moves))
        ).first()
        if change is None or change <= PRECISION:
            return _ranked(nodes.select("node", (F.element_at("levels", -1) / F.lit(total)).alias("influence")))
        start = sum(F.lit(w) * F.col("levels")[i + 1] for i, w in enumerate(_blend(products)))


def _ranked(nodes: DataFrame) -> DataFrame:
    """Adds ``rank`` by influence: a node's place in its sorted partition plus the rows of earlier ones."""
    placed = stored(nodes.orderBy(F.desc("influence"), "node").withColumn("at", F.monotonically_increasing_id()), "influence-order")
    part = F.shiftright("at", 33).alias("part")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy(part)
        .agg(F.count("*").alias("n"), F.min("at").alias("first"))
        .select("part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    )
    return placed.withColumn("part", part).join(parts, "part").select("node", "influence", (F.col("at") + F.col("shift")).cast("int").alias("rank"))
