"""How likely a shot is to score, by its distance from the goal and the part of the body."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.functions import codes as C
from pitchlog.functions.tags import has_tag, is_code

#: The pitch in metres. Positions are percentages of it, and the goal's centre lies at x = 100, y = 50.
PITCH = (105.0, 68.0)
HEAD_OR_BODY = 403


class GoalChance(NamedTuple):
    """A shot scores with chance ``1 / (1 + exp(-(a + b * distance + c * head)))``."""

    a: float
    b: float
    c: float


def shots(events: DataFrame) -> DataFrame:
    """``playerId, distance, head, goal`` of every shot with a position."""
    at = F.get("positions", F.lit(0))
    across = [(F.lit(centre) - at[axis]) * F.lit(size / 100) for centre, axis, size in zip((100, 50), ("x", "y"), PITCH)]
    return events.where(is_code("eventId", C.SHOT) & at["x"].isNotNull() & at["y"].isNotNull()).select(
        "playerId", F.sqrt(across[0] * across[0] + across[1] * across[1]).alias("distance"),
        has_tag(HEAD_OR_BODY).cast("int").alias("head"), has_tag(C.GOAL).alias("goal"),
    )


def _logit(model: GoalChance) -> Column:
    return F.lit(model.a) + F.lit(model.b) * F.col("distance") + F.lit(model.c) * F.col("head")


def chance(model: GoalChance) -> Column:
    """The chance of a row of ``shots``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_logit(model)))


def _sums(counted: DataFrame, model: GoalChance) -> tuple[float, np.ndarray, np.ndarray]:
    """The penalised log-likelihood at ``model``, its gradient and its curvature, from one aggregate."""
    p, n, inputs = chance(model), F.col("n"), [F.lit(1.0), F.col("distance"), F.col("head")]
    against = F.when(F.col("goal"), -_logit(model)).otherwise(_logit(model))
    likelihood = -n * (F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against))))
    first = [n * (F.col("goal").cast("int") - p) * x for x in inputs]
    second = [n * p * (1 - p) * x * y for x in inputs for y in inputs]
    columns = [F.coalesce(F.sum(c), F.lit(0.0)).alias(f"s{i}") for i, c in enumerate([likelihood, *first, *second])]
    sums, at = np.array(counted.agg(*columns).first(), dtype=float), np.array(model)
    return sums[0] - at @ at / 2, sums[1:4] - at, sums[4:].reshape(3, 3) + np.eye(3)


def fit_goal_chance(found: DataFrame) -> GoalChance:
    """Fits the chance to ``shots`` by Newton's method, with the penalty ``(a**2 + b**2 + c**2) / 2``.

    The penalised likelihood has a single maximum. Shots that look alike are counted once for
    all, and every step is one small aggregate over the counts. Without shots, all three are 0.
    """
    counted = found.groupBy("distance", "head", "goal").agg(F.count("*").alias("n")).persist()
    model = GoalChance(0.0, 0.0, 0.0)
    value, gradient, curvature = _sums(counted, model)
    for _ in range(50):
        step = np.linalg.solve(curvature, gradient)
        if np.abs(step).max() < 1e-10:
            break
        while True:  # a step that overshoots is halved
            next_model = GoalChance(*(float(x) for x in np.array(model) + step))
            next_value, *more = _sums(counted, next_model)
            if next_value >= value - 1e-9 * abs(value):
                break
            step = step / 2
        model, value, (gradient, curvature) = next_model, next_value, more
    counted.unpersist()
    return model


def expected_goals(found: DataFrame, model: GoalChance) -> DataFrame:
    """Per player other than 0: shots, goals, and the goals that their shots were worth."""
    return found.where("playerId <> 0").groupBy("playerId").agg(
        F.count("*").alias("shots"), F.count_if("goal").alias("goals"), F.sum(chance(model)).alias("expected_goals")
    )
