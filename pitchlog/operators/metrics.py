"""Per-group match metrics from one shared aggregate of conditional counts.

All ratios of a group come from a single ``groupBy().agg()`` of ``count_if``
columns, so the events are scanned and shuffled once whatever metrics are
asked for, and the partial aggregate runs map-side before the shuffle.

Two formula sets exist. ``literal`` keeps the historical arithmetic: the
neutral-duel tag (702) in the pass denominator, unweighted neutral duels, and
duels left out of contribution. ``corrected`` uses key passes (302) in the
pass denominator, half-weights neutral duels and adds duels to contribution.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.functions import codes as C
from pitchlog.functions.tags import has_tag, is_code

TagTest = Callable[[int], Column]

COUNTER_COLUMNS = (
    "events",
    "passes",
    "pass_accurate",
    "pass_accurate_key",
    "pass_neutral",
    "pass_key",
    "duels",
    "duels_won",
    "duels_neutral",
    "free_kicks",
    "free_kicks_accurate",
    "penalties",
    "shots",
    "shots_on_target_goal",
    "shots_on_target_other",
    "fouls",
    "own_goals",
)


def counter_exprs(tag: TagTest = has_tag) -> list[Column]:
    """The conditional counts every metric is derived from."""
    is_pass = is_code("eventId", C.PASS)
    is_duel = is_code("eventId", C.DUEL)
    is_fk = is_code("eventId", C.FREE_KICK)
    is_shot = is_code("eventId", C.SHOT)
    acc = tag(C.ACCURATE)
    return [
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_pass).alias("passes"),
        F.count_if(is_pass & acc).alias("pass_accurate"),
        F.count_if(is_pass & acc & tag(C.KEY_PASS)).alias("pass_accurate_key"),
        F.count_if(is_pass & tag(C.DUEL_NEUTRAL)).alias("pass_neutral"),
        F.count_if(is_pass & tag(C.KEY_PASS)).alias("pass_key"),
        F.count_if(is_duel).alias("duels"),
        F.count_if(is_duel & tag(C.DUEL_WON)).alias("duels_won"),
        F.count_if(is_duel & tag(C.DUEL_NEUTRAL)).alias("duels_neutral"),
        F.count_if(is_fk).alias("free_kicks"),
        F.count_if(is_fk & acc).alias("free_kicks_accurate"),
        F.count_if(is_fk & is_code("subEventId", C.PENALTY)).alias("penalties"),
        F.count_if(is_shot).alias("shots"),
        F.count_if(is_shot & acc & tag(C.GOAL)).alias("shots_on_target_goal"),
        F.count_if(is_shot & acc & ~tag(C.GOAL)).alias("shots_on_target_other"),
        F.count_if(is_code("eventId", C.FOUL)).alias("fouls"),
        F.count_if(tag(C.OWN_GOAL)).alias("own_goals"),
    ]


def match_counters(
    events: DataFrame,
    keys: Sequence[str] = ("matchId", "playerId"),
    tag: TagTest = has_tag,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per group with every counter; ``extra`` adds more aggregates."""
    aggs = counter_exprs(tag) + list(extra)
    if keys:
        return events.groupBy(*keys).agg(*aggs)
    return events.agg(*aggs)


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def pass_accuracy_expr(formula: str = "literal") -> Column:
    num = F.col("pass_accurate") + F.lit(2) * F.col("pass_accurate_key")
    other = "pass_neutral" if formula == "literal" else "pass_key"
    den = F.col("passes") + F.lit(2) * F.col(other)
    return F.when(F.col("passes") > 0, _ratio(num, den))


def duel_effectiveness_expr(formula: str = "literal") -> Column:
    if formula == "literal":
        num = (F.col("duels_won") + F.col("duels_neutral")).cast("double")
    else:
        num = F.col("duels_won").cast("double") + F.lit(0.5) * F.col("duels_neutral")
    return _ratio(num, F.col("duels"))


def free_kick_effectiveness_expr() -> Column:
    return _ratio(F.col("free_kicks_accurate") + F.col("penalties"), F.col("free_kicks"))


def shot_effectiveness_expr() -> Column:
    return _ratio(F.col("shots_on_target_goal") + F.col("shots_on_target_other"), F.col("shots"))


def with_metrics(counters: DataFrame, formula: str = "literal") -> DataFrame:
    """Adds the four ratios, contribution and performance to a counter table.

    A ratio is null when its denominator is 0 and counts as 0 inside
    contribution. Performance is contribution reduced by 0.5% per foul and 5%
    per own goal; it is not clamped.
    """
    if formula not in ("literal", "corrected"):
        raise ValueError(f"unknown formula {formula!r}")
    df = counters.withColumns(
        {
            "pass_accuracy": pass_accuracy_expr(formula),
            "duel_effectiveness": duel_effectiveness_expr(formula),
            "free_kick_effectiveness": free_kick_effectiveness_expr(),
            "shot_effectiveness": shot_effectiveness_expr(),
        }
    )
    terms = [
        F.coalesce(F.col("pass_accuracy"), F.lit(0.0)),
        F.coalesce(F.col("free_kick_effectiveness"), F.lit(0.0)),
        F.coalesce(F.col("shot_effectiveness"), F.lit(0.0)),
    ]
    if formula == "corrected":
        terms.append(F.coalesce(F.col("duel_effectiveness"), F.lit(0.0)))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    df = df.withColumn("contribution", total / F.lit(4.0))
    penalty = F.col("fouls") * F.lit(0.5) / F.lit(100.0) + F.col("own_goals") * F.lit(5.0) / F.lit(100.0)
    return df.withColumn("performance", F.col("contribution") * (F.lit(1.0) - penalty))


def match_metrics(
    events: DataFrame,
    keys: Sequence[str] = ("matchId", "playerId"),
    formula: str = "literal",
    tag: TagTest = has_tag,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Counters plus metrics per group of ``keys`` (empty keys: one row overall)."""
    return with_metrics(match_counters(events, keys, tag, extra), formula)
