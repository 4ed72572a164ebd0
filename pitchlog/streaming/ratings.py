"""Player metrics and ratings as tables that every micro-batch brings up to date.

A match changes a rating by an affine map ``r -> r * 0.5**n + b``, and maps in a row compose into one. They are kept
as a calendar tree: a player's matches, days and spans of 32 days. An event changes the counts of
its match and player, so one path of the tree is composed again, from the match up to the player's rating,
however late the event arrives. Nothing else is read or written, apart from the day's other matches and their like on
the levels above.

Each table is a log. A batch writes the rows that it changes, and the latest row of a key counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.functions.time import utc_day
from pitchlog.operators import metrics as M
from pitchlog.operators import ratings as R
from pitchlog.streaming import sinks as K

KEYS = ("matchId", "playerId")
METRICS = (
    *KEYS, "events", "pass_accuracy", "duel_effectiveness", "free_kick_effectiveness", "shot_effectiveness",
    "fouls", "own_goals", "contribution", "performance",
)
#: Folders of the counts. A batch reads only those of its own matches.
MATCH_PARTS = 16
SPAN_DAYS = 32
_NODE = ("n", "b")


def _touched(table: DataFrame, column: str) -> Column:
    """Whether a log's row lies in a folder that ``table`` has rows for. There are few folders, by calendar or number."""
    return F.col(column).isin([r[0] for r in table.select(column).distinct().collect()])


def update_metrics(new: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Adds the counts of ``new``, distinct events, and writes the metrics of their matches and players anew.

    Returns the rows written, with the time of a player's first event in the match now and before.
    """
    spark, part = new.sparkSession, F.coalesce(F.pmod("matchId", F.lit(MATCH_PARTS)), F.lit(0)).cast("int")
    counts = M.match_counters(new, KEYS, extra=[F.min("event_time").alias(R.ORDER_TIME)]).withColumn("part", part)
    K.write_batch(counts, f"{out}/counts", batch_id, ["part"])
    log = K.read_log(spark, f"{out}/counts").where(F.col(K.BATCH) <= batch_id)
    changed = log.where(F.col(K.BATCH) == batch_id)
    before = F.when(F.col(K.BATCH) < batch_id, F.col(R.ORDER_TIME))
    totals = (
        log.where(_touched(changed, "part")).join(changed.select(*KEYS), [*KEYS], "left_semi").groupBy(*KEYS)
        .agg(*(F.sum(c).alias(c) for c in M.COUNTER_COLUMNS), F.min(R.ORDER_TIME).alias(R.ORDER_TIME), F.min(before).alias("before"))
    )
    K.write_batch(M.with_metrics(totals).select(*METRICS, R.ORDER_TIME, "before"), f"{out}/metrics", batch_id)
    return K.read_log(spark, f"{out}/metrics").where(F.col(K.BATCH) == batch_id)


def _span(day: str = "day") -> Column:
    return F.floor(F.unix_date(day) / SPAN_DAYS).cast("int")


def _level(spark: SparkSession, path: str, batch_id: int, within: DataFrame, parent: list[str], child: list[str]) -> DataFrame:
    """The current nodes at ``path`` below the ``parent`` nodes that ``within`` names."""
    log = K.read_log(spark, path).where((F.col(K.BATCH) <= batch_id) & _touched(within, "span"))
    below = log.join(within.select(*parent).distinct(), parent, "left_semi")
    return K.latest(below, [*dict.fromkeys([*parent, *child])]).where("n > 0")


def _write_level(nodes: DataFrame, changed: DataFrame, keys: list[str], path: str, batch_id: int) -> None:
    """Writes the composed ``nodes``, and an empty one for each changed key that has lost its last match."""
    kept = changed.select(*keys).distinct().join(nodes, keys, "left")
    values = {"n": F.coalesce("n", F.lit(0).cast("long")), "b": F.coalesce("b", F.lit(0.0))}
    K.write_batch(kept.withColumns(values), path, batch_id, ["span"])


def update_ratings(metrics: DataFrame, prior: DataFrame | None, batch_id: int, out: str) -> None:
    """Places the changed matches in the calendar tree and upserts the ratings of their players by ``playerId``."""
    spark = metrics.sparkSession
    placed = metrics.where("playerId is not null").withColumns({"day": utc_day(R.ORDER_TIME), "was": utc_day("before")})
    leaf = ["playerId", "day", "matchId", R.ORDER_TIME, "performance"]
    moved = placed.where("was <> day").withColumn("day", F.col("was")).select(*leaf, F.lit(0).alias("n"))
    leaves = placed.select(*leaf, F.lit(1).alias("n")).unionByName(moved).withColumn("span", _span())
    K.write_batch(leaves, f"{out}/matches", batch_id, ["span"])
    changed = K.read_log(spark, f"{out}/matches").where(F.col(K.BATCH) == batch_id)

    matches = _level(spark, f"{out}/matches", batch_id, changed, ["playerId", "span", "day"], ["matchId"])
    days = R.day_composites(matches).withColumn("span", _span())
    _write_level(days, changed, ["playerId", "span", "day"], f"{out}/days", batch_id)

    days = _level(spark, f"{out}/days", batch_id, changed, ["playerId", "span"], ["day"])
    spans = R.composed(days, ["playerId", "span"], ["day"])
    _write_level(spans, changed, ["playerId", "span"], f"{out}/spans", batch_id)

    players = changed.select("playerId").distinct()
    spans = K.latest(K.read_log(spark, f"{out}/spans").where(F.col(K.BATCH) <= batch_id).join(players, "playerId", "left_semi"), ["playerId", "span"])
    rated = R.applied(R.composed(spans, ["playerId"], ["span"]), prior)
    K.write_batch(rated.select("playerId", "matches", "rating"), f"{out}/ratings", batch_id)


def read_metrics(spark: SparkSession, out: str) -> DataFrame:
    """The current literal metrics per match and player."""
    log = K.read_log(spark, f"{out}/metrics", f"{_METRICS_SCHEMA}, {K.BATCH} long")
    return K.latest(log.select(*METRICS, K.BATCH), [*KEYS]).select(*METRICS)


def read_ratings(spark: SparkSession, out: str) -> DataFrame:
    """The current rating of every player with events, and the number of matches behind it."""
    log = K.read_log(spark, f"{out}/ratings", f"playerId long, matches long, rating double, {K.BATCH} long")
    return K.latest(log, ["playerId"]).select("playerId", "matches", "rating")


_WHOLE = {*KEYS, "events", "fouls", "own_goals"}
_METRICS_SCHEMA = ", ".join(f"{c} {'long' if c in _WHOLE else 'double'}" for c in METRICS)
