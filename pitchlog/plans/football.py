"""Football queries over the stored tables: one function of (spark, base) each.

``base`` is the folder holding the tables as ``<name>.parquet``. Every query
reads whole tables and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlog.functions import codes as C
from pitchlog.functions.tags import has_tag
from pitchlog.functions.time import utc_day
from pitchlog.operators import events as E
from pitchlog.operators import metrics as M
from pitchlog.operators import ratings as R
from pitchlog.sources.tables import read_table

EVENT_COLUMNS = [
    "id", "matchId", "matchPeriod", "eventSec", "eventId", "subEventId", "eventName",
    "subEventName", "playerId", "teamId", "tags", "positions", "event_time", "received_at",
]
LITERAL_COLUMNS = [
    "matchId", "playerId", "events", "pass_accuracy", "duel_effectiveness",
    "free_kick_effectiveness", "shot_effectiveness", "fouls", "own_goals",
    "contribution", "performance",
]


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "match_events")


def _distinct_events(spark: SparkSession, base: str) -> DataFrame:
    return E.dedupe_events(_events(spark, base))


def match_performance(events: DataFrame, formula: str = "literal") -> DataFrame:
    """Metrics per (matchId, playerId) over distinct rows, with the match's first event time."""
    return M.match_metrics(
        E.dedupe_events(events),
        ("matchId", "playerId"),
        formula,
        extra=[F.min("event_time").alias(R.ORDER_TIME)],
    )


def player_final_ratings(spark: SparkSession, base: str, use_prior: bool = True) -> DataFrame:
    perf = match_performance(_events(spark, base))
    prior = read_table(spark, base, "prior_ratings") if use_prior else None
    return R.final_ratings(perf, prior)


# -- filters and dimensions -------------------------------------------------


def filter_events_by_tags(spark: SparkSession, base: str) -> DataFrame:
    """Accurate key passes not marked inaccurate, of any event type."""
    return E.filter_tags(_events(spark, base), all_of=(C.ACCURATE, C.KEY_PASS), none_of=(C.INACCURATE,))


def filter_match_events(spark: SparkSession, base: str) -> DataFrame:
    """All penalty kicks: free kicks (eventId 3) with subEventId 35."""
    return E.filter_events(_events(spark, base), event_id=C.FREE_KICK, sub_event_id=C.PENALTY)


def player_ids(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "players").select("Id")


def seed_profiles(players: DataFrame) -> DataFrame:
    """Players with contribution 0, performance 0, rating 0.5 and chemistry 0.5."""
    return players.withColumns(
        {
            "contribution": F.lit(0.0),
            "performance": F.lit(0.0),
            "rating": F.lit(C.RATING_SEED),
            "chemistry": F.lit(C.CHEMISTRY_SEED),
        }
    )


def load_player_profiles(spark: SparkSession, base: str) -> DataFrame:
    return seed_profiles(read_table(spark, base, "players"))


def dedupe_match_events(spark: SparkSession, base: str) -> DataFrame:
    return _distinct_events(spark, base).select(*EVENT_COLUMNS)


def validate_match_events(spark: SparkSession, base: str) -> DataFrame:
    _, bad = E.split_valid(
        _events(spark, base), read_table(spark, base, "players"), read_table(spark, base, "teams")
    )
    return bad.select("id", "matchId", "playerId", "reasons")


def unknown_player_events(spark: SparkSession, base: str) -> DataFrame:
    return E.unknown_player_events(_events(spark, base), read_table(spark, base, "players"))


def matches_without_header(spark: SparkSession, base: str) -> DataFrame:
    return E.matches_without_header(_events(spark, base), read_table(spark, base, "match_headers"))


def latest_match_headers(spark: SparkSession, base: str) -> DataFrame:
    return E.latest_headers(read_table(spark, base, "match_headers"))


def late_event_audit(spark: SparkSession, base: str) -> DataFrame:
    return E.late_event_audit(_events(spark, base))


def events_with_match_header(spark: SparkSession, base: str) -> DataFrame:
    return E.events_with_header(_events(spark, base), read_table(spark, base, "match_headers"))


# -- per match and player metrics -------------------------------------------


def _per_match(spark: SparkSession, base: str, formula: str = "literal") -> DataFrame:
    return M.match_metrics(_distinct_events(spark, base), ("matchId", "playerId"), formula)


def match_player_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _per_match(spark, base).select(*LITERAL_COLUMNS)


def match_player_metrics_corrected(spark: SparkSession, base: str) -> DataFrame:
    return _per_match(spark, base, "corrected").select(
        "matchId", "playerId", "pass_accuracy", "duel_effectiveness", "free_kick_effectiveness",
        "shot_effectiveness", "contribution", "performance",
    )


def pass_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return _per_match(spark, base).select(
        "matchId", "playerId", "passes", F.col("pass_accurate").alias("accurate"),
        F.col("pass_accurate_key").alias("accurate_key"), F.col("pass_neutral").alias("neutral"),
        "pass_accuracy",
    )


def duel_effectiveness(spark: SparkSession, base: str) -> DataFrame:
    return _per_match(spark, base).select(
        "matchId", "playerId", "duels", F.col("duels_won").alias("won"),
        F.col("duels_neutral").alias("neutral"), "duel_effectiveness",
    )


def free_kick_effectiveness(spark: SparkSession, base: str) -> DataFrame:
    return _per_match(spark, base).select(
        "matchId", "playerId", "free_kicks", F.col("free_kicks_accurate").alias("accurate"),
        "penalties", "free_kick_effectiveness",
    )


def shot_effectiveness(spark: SparkSession, base: str) -> DataFrame:
    return _per_match(spark, base).select(
        "matchId", "playerId", "shots", F.col("shots_on_target_goal").alias("on_target_goals"),
        F.col("shots_on_target_other").alias("on_target_other"), "shot_effectiveness",
    )


def foul_count(spark: SparkSession, base: str) -> DataFrame:
    return _per_match(spark, base).select("matchId", "playerId", "fouls")


def own_goal_count(spark: SparkSession, base: str) -> DataFrame:
    return _per_match(spark, base).select("matchId", "playerId", "own_goals")


def player_contribution(spark: SparkSession, base: str) -> DataFrame:
    return _per_match(spark, base).select("matchId", "playerId", "contribution")


def player_performance(spark: SparkSession, base: str) -> DataFrame:
    return _per_match(spark, base).select("matchId", "playerId", "contribution", "fouls", "own_goals", "performance")


def feed_wide_contribution(spark: SparkSession, base: str) -> DataFrame:
    """One contribution over all distinct events, ignoring player and match."""
    return M.match_metrics(_distinct_events(spark, base), ()).select("events", "contribution")


def team_match_metrics(spark: SparkSession, base: str) -> DataFrame:
    return M.match_metrics(_distinct_events(spark, base), ("matchId", "teamId")).select(
        "matchId", "teamId", "events", "pass_accuracy", "duel_effectiveness",
        "free_kick_effectiveness", "shot_effectiveness", "fouls", "own_goals", "contribution",
    )


def player_season_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Metrics per player over all matches pooled.

    Counters are additive, so they are summed from the per-match table: the
    number of per-match rows is the number of matches, with no distinct count.
    """
    per_match = M.match_counters(_distinct_events(spark, base), ("matchId", "playerId"))
    pooled = per_match.groupBy("playerId").agg(
        F.count(F.lit(1)).alias("matches"), *[F.sum(c).alias(c) for c in M.COUNTER_COLUMNS]
    )
    return M.with_metrics(pooled).select(
        "playerId", "matches", "events", "pass_accuracy", "duel_effectiveness",
        "free_kick_effectiveness", "shot_effectiveness", "fouls", "own_goals", "contribution",
        "performance",
    )


def match_scores(spark: SparkSession, base: str) -> DataFrame:
    """Goals per team per match, own goals counting for the opponent, for two-team matches."""
    per_team = _distinct_events(spark, base).groupBy("matchId", "teamId").agg(
        F.count_if(has_tag(C.GOAL)).alias("goals"), F.count_if(has_tag(C.OWN_GOAL)).alias("_og")
    )
    w = Window.partitionBy("matchId")
    scored = per_team.withColumns(
        {"_teams": F.count(F.lit(1)).over(w), "_match_og": F.sum("_og").over(w)}
    ).filter(F.col("_teams") == 2)
    conceded = F.col("_match_og") - F.col("_og")
    return scored.select(
        "matchId", "teamId", "goals", conceded.alias("own_goals_conceded"),
        (F.col("goals") + conceded).alias("score"),
    )


def frequent_event_players(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` players with the most distinct events, playerId 0 left out."""
    counts = (
        _distinct_events(spark, base)
        .filter(F.col("playerId") != 0)
        .groupBy("playerId")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    top = counts.orderBy(F.col("events").desc(), F.col("playerId").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("playerId").asc()))
    return top.select(rank.cast("int").alias("rank"), "playerId", "events")


def approx_active_players(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players (other than 0) per UTC day, by HyperLogLog++.

    A relative standard deviation of 1% keeps estimates within 5% of the exact
    count with five standard errors to spare; each day's sketch is a fixed
    16 KB, merged map-side before the shuffle.
    """
    ev = _events(spark, base).withColumn("day", utc_day("event_time"))
    return ev.groupBy("day").agg(
        F.approx_count_distinct(F.when(F.col("playerId") != 0, F.col("playerId")), rsd)
        .cast("double")
        .alias("active_players")
    )


# -- ratings ------------------------------------------------------------------


def player_rating(spark: SparkSession, base: str) -> DataFrame:
    """Final rating per player from the 0.5 seed, prior ratings ignored."""
    return player_final_ratings(spark, base, use_prior=False).select("playerId", "matches", "rating")


def update_player_ratings(spark: SparkSession, base: str) -> DataFrame:
    return player_final_ratings(spark, base).select("playerId", "matches", "start_rating", "rating")


def rating_history(spark: SparkSession, base: str) -> DataFrame:
    perf = match_performance(_events(spark, base))
    return R.rating_history(perf, read_table(spark, base, "prior_ratings"))


def top_rated_players(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` players with the highest final rating, playerId 0 left out."""
    ratings = player_final_ratings(spark, base).filter(F.col("playerId") != 0)
    order = [F.col("rating").desc(), F.col("playerId").asc()]
    top = ratings.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "playerId", "rating", "matches")


def refresh_player_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Player profiles with the last match's contribution and performance and the final rating."""
    players = read_table(spark, base, "players")
    prior = read_table(spark, base, "prior_ratings")
    perf = match_performance(_events(spark, base))
    last = perf.groupBy("playerId").agg(
        F.max_by(
            F.struct("contribution", "performance"), F.struct(R.ORDER_TIME, "matchId")
        ).alias("_last")
    )
    ratings = R.final_ratings(perf, prior).select("playerId", "rating")
    start = R.with_start_ratings(players.select(F.col("Id").alias("playerId")), prior)
    return (
        players.select("Id", "shortName")
        .join(start, F.col("Id") == start["playerId"], "left")
        .drop("playerId")
        .join(last, F.col("Id") == last["playerId"], "left")
        .drop("playerId")
        .join(ratings, F.col("Id") == ratings["playerId"], "left")
        .select(
            "Id",
            "shortName",
            F.coalesce("_last.contribution", F.lit(0.0)).alias("contribution"),
            F.coalesce("_last.performance", F.lit(0.0)).alias("performance"),
            F.coalesce("rating", "start_rating").alias("rating"),
            F.lit(C.CHEMISTRY_SEED).alias("chemistry"),
        )
    )


def competition_leaderboard(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Per competition, the ``n`` players with the best mean match performance."""
    comp = (
        read_table(spark, base, "match_headers")
        .filter(F.col("competitionId").isNotNull())
        .groupBy(F.col("wyId").alias("matchId"))
        .agg(F.min("competitionId").alias("competitionId"), F.max("competitionId").alias("_cmax"))
        .filter(F.col("competitionId") == F.col("_cmax"))
        .drop("_cmax")
    )
    perf = match_performance(_events(spark, base)).filter(F.col("playerId") != 0)
    per_player = (
        perf.join(comp, "matchId")
        .groupBy("competitionId", "playerId")
        .agg(F.count(F.lit(1)).alias("matches"), F.avg("performance").alias("avg_performance"))
    )
    w = Window.partitionBy("competitionId").orderBy(F.col("avg_performance").desc(), F.col("playerId").asc())
    return (
        per_player.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("competitionId", "rank", "playerId", "matches", "avg_performance")
    )


def player_pair_chemistry(spark: SparkSession, base: str) -> DataFrame:
    """Each pair of players in the same match, with both final ratings and the 0.5 seed.

    The pairs are the output itself; they come from an equi-join on matchId, so
    their number is bounded by the squad sizes of one match.
    """
    ev = _events(spark, base)
    present = ev.filter(F.col("playerId") != 0).select("matchId", "playerId").distinct()
    a = present.select("matchId", F.col("playerId").alias("player_a"))
    b = present.select("matchId", F.col("playerId").alias("player_b"))
    pairs = a.join(b, "matchId").filter(F.col("player_a") < F.col("player_b"))
    ratings = R.final_ratings(match_performance(ev), read_table(spark, base, "prior_ratings"))
    return R.chemistry(pairs.select("matchId", "player_a", "player_b"), ratings)


def player_form_trend(spark: SparkSession, base: str, last: int = 10, steady: float = 0.01) -> DataFrame:
    """Each player's form: the least-squares slope of performance over their last ``last`` matches.

    Matches are ordered by the player's first event time in the match, then
    matchId; x numbers the kept matches 1..n from oldest to newest. The rank
    filter lets Spark keep at most ``last`` rows per player in each partition
    before the shuffle, so no player's history is gathered whole. trend is
    'improving' when the slope is above ``steady``, 'declining' when below
    -``steady``, 'steady' otherwise, and null with fewer than two matches.
    playerId 0 (no player) is left out.
    """
    perf = match_performance(_events(spark, base)).filter(F.col("playerId") != 0)
    newest = Window.partitionBy("playerId").orderBy(F.col(R.ORDER_TIME).desc(), F.col("matchId").desc())
    kept = perf.withColumn("_back", F.row_number().over(newest)).filter(F.col("_back") <= last)
    per = kept.groupBy("playerId").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min(R.ORDER_TIME).alias("first_match_time"),
        F.max(R.ORDER_TIME).alias("last_match_time"),
        F.avg("performance").alias("mean_performance"),
        # x = n + 1 - back numbers the kept matches from oldest to newest; the
        # slope over x is minus the slope over back.
        (-F.regr_slope("performance", F.col("_back").cast("double"))).alias("slope"),
    )
    slope = F.when(F.col("matches") >= 2, F.col("slope"))
    trend = (
        F.when(slope > steady, F.lit("improving"))
        .when(slope < -steady, F.lit("declining"))
        .when(slope.isNotNull(), F.lit("steady"))
    )
    return per.select(
        "playerId", "matches", "first_match_time", "last_match_time", "mean_performance",
        slope.alias("slope"), trend.alias("trend"),
    )


def team_possession_chains(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive events by one team, per match and team, as a proxy for possession.

    Distinct events of a match are ordered by period, eventSec, then id; a
    chain is a maximal run of consecutive events with one teamId inside one
    period. The ordering window is partitioned by match, so it holds one
    match's events at most.
    """
    ev = _distinct_events(spark, base).select("matchId", "matchPeriod", "eventSec", "id", "teamId")
    order = Window.partitionBy("matchId").orderBy("matchPeriod", "eventSec", "id")
    starts = ev.withColumn(
        "_start",
        ~F.coalesce(
            (F.lag("teamId").over(order) == F.col("teamId"))
            & (F.lag("matchPeriod").over(order) == F.col("matchPeriod")),
            F.lit(False),
        ),
    )
    chain_no = F.sum(F.col("_start").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    chains = (
        starts.withColumn("_chain", chain_no)
        .groupBy("matchId", "teamId", "_chain")
        .agg(F.count(F.lit(1)).alias("_len"))
    )
    return chains.groupBy("matchId", "teamId").agg(
        F.count(F.lit(1)).alias("chains"),
        F.sum("_len").alias("events"),
        F.avg("_len").alias("mean_chain_length"),
        F.max("_len").alias("longest_chain"),
    )


# -- reference SQL (DuckDB, tables registered as views under their names) ----------

_DISTINCT_TAGGED = """
WITH d AS (SELECT DISTINCT * FROM match_events),
t AS (
  SELECT *, coalesce(list_transform(tags, lambda x: x.id), []) AS ids FROM d
),
f AS (
  SELECT matchId, playerId, teamId, event_time, eventId, subEventId,
    coalesce(eventId = 8, false) AS is_pass, coalesce(eventId = 1, false) AS is_duel,
    coalesce(eventId = 3, false) AS is_fk, coalesce(eventId = 10, false) AS is_shot,
    coalesce(eventId = 2, false) AS is_foul, coalesce(subEventId = 35, false) AS is_pen,
    coalesce(list_contains(ids, 1801), false) AS t1801, coalesce(list_contains(ids, 302), false) AS t302,
    coalesce(list_contains(ids, 702), false) AS t702, coalesce(list_contains(ids, 703), false) AS t703,
    coalesce(list_contains(ids, 101), false) AS t101, coalesce(list_contains(ids, 102), false) AS t102
  FROM t
)"""

_COUNTERS = """
  count(*) AS events,
  count(*) FILTER (WHERE is_pass) AS P,
  count(*) FILTER (WHERE is_pass AND t1801) AS A,
  count(*) FILTER (WHERE is_pass AND t1801 AND t302) AS K,
  count(*) FILTER (WHERE is_pass AND t702) AS N,
  count(*) FILTER (WHERE is_duel) AS D,
  count(*) FILTER (WHERE is_duel AND t703) AS DW,
  count(*) FILTER (WHERE is_duel AND t702) AS DN,
  count(*) FILTER (WHERE is_fk) AS F,
  count(*) FILTER (WHERE is_fk AND t1801) AS FA,
  count(*) FILTER (WHERE is_fk AND is_pen) AS FP,
  count(*) FILTER (WHERE is_shot) AS S,
  count(*) FILTER (WHERE is_shot AND t1801 AND t101) AS SG,
  count(*) FILTER (WHERE is_shot AND t1801 AND NOT t101) AS SO,
  count(*) FILTER (WHERE is_foul) AS fouls,
  count(*) FILTER (WHERE t102) AS own_goals"""

_RATIOS = """
  CASE WHEN P > 0 THEN (A + 2 * K)::DOUBLE / (P + 2 * N)::DOUBLE END AS pass_accuracy,
  CASE WHEN D > 0 THEN (DW + DN)::DOUBLE / D::DOUBLE END AS duel_effectiveness,
  CASE WHEN F > 0 THEN (FA + FP)::DOUBLE / F::DOUBLE END AS free_kick_effectiveness,
  CASE WHEN S > 0 THEN (SG + SO)::DOUBLE / S::DOUBLE END AS shot_effectiveness"""

_CONTRIB = """
  (coalesce(pass_accuracy, 0.0::DOUBLE) + coalesce(free_kick_effectiveness, 0.0::DOUBLE)
   + coalesce(shot_effectiveness, 0.0::DOUBLE)) / 4.0::DOUBLE"""

_PERF = """
  contribution * (1.0::DOUBLE - (fouls * 0.5::DOUBLE / 100.0::DOUBLE + own_goals * 5.0::DOUBLE / 100.0::DOUBLE))"""

_PER_MATCH = (
    _DISTINCT_TAGGED
    + """,
c AS (SELECT matchId, playerId, min(event_time) AS first_event_time, """
    + _COUNTERS
    + """ FROM f GROUP BY matchId, playerId),
r AS (SELECT *, """
    + _RATIOS
    + """ FROM c),
m AS (SELECT *, """
    + _CONTRIB
    + """ AS contribution FROM r),
pm AS (SELECT *, """
    + _PERF
    + """ AS performance FROM m)"""
)

MATCH_PLAYER_METRICS_SQL = (
    _PER_MATCH
    + """
SELECT matchId, playerId, events, pass_accuracy, duel_effectiveness, free_kick_effectiveness,
  shot_effectiveness, fouls, own_goals, contribution, performance FROM pm"""
)
PASS_ACCURACY_SQL = _PER_MATCH + """
SELECT matchId, playerId, P AS passes, A AS accurate, K AS accurate_key, N AS neutral, pass_accuracy FROM pm"""
DUEL_EFFECTIVENESS_SQL = _PER_MATCH + """
SELECT matchId, playerId, D AS duels, DW AS won, DN AS neutral, duel_effectiveness FROM pm"""
FREE_KICK_EFFECTIVENESS_SQL = _PER_MATCH + """
SELECT matchId, playerId, F AS free_kicks, FA AS accurate, FP AS penalties, free_kick_effectiveness FROM pm"""
SHOT_EFFECTIVENESS_SQL = _PER_MATCH + """
SELECT matchId, playerId, S AS shots, SG AS on_target_goals, SO AS on_target_other, shot_effectiveness FROM pm"""
FOUL_COUNT_SQL = _PER_MATCH + "\nSELECT matchId, playerId, fouls FROM pm"
OWN_GOAL_COUNT_SQL = _PER_MATCH + "\nSELECT matchId, playerId, own_goals FROM pm"
PLAYER_CONTRIBUTION_SQL = _PER_MATCH + "\nSELECT matchId, playerId, contribution FROM pm"
PLAYER_PERFORMANCE_SQL = _PER_MATCH + "\nSELECT matchId, playerId, contribution, fouls, own_goals, performance FROM pm"

FEED_WIDE_CONTRIBUTION_SQL = (
    _DISTINCT_TAGGED
    + """,
c AS (SELECT """
    + _COUNTERS
    + """ FROM f),
r AS (SELECT *, """
    + _RATIOS
    + """ FROM c)
SELECT events, """
    + _CONTRIB
    + """ AS contribution FROM r"""
)

TEAM_MATCH_METRICS_SQL = (
    _DISTINCT_TAGGED
    + """,
c AS (SELECT matchId, teamId, """
    + _COUNTERS
    + """ FROM f GROUP BY matchId, teamId),
r AS (SELECT *, """
    + _RATIOS
    + """ FROM c)
SELECT matchId, teamId, events, pass_accuracy, duel_effectiveness, free_kick_effectiveness,
  shot_effectiveness, fouls, own_goals, """
    + _CONTRIB
    + """ AS contribution FROM r"""
)

MATCH_SCORES_SQL = (
    _DISTINCT_TAGGED
    + """,
g AS (SELECT matchId, teamId, count(*) FILTER (WHERE t101) AS goals, count(*) FILTER (WHERE t102) AS og
      FROM f GROUP BY matchId, teamId),
two AS (SELECT matchId FROM g GROUP BY matchId HAVING count(*) = 2)
SELECT a.matchId, a.teamId, a.goals, b.og AS own_goals_conceded, a.goals + b.og AS score
FROM g a JOIN g b ON a.matchId = b.matchId AND a.teamId <> b.teamId
WHERE a.matchId IN (SELECT matchId FROM two)"""
)

FREQUENT_EVENT_PLAYERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_events),
c AS (SELECT playerId, count(*) AS events FROM d WHERE playerId <> 0 GROUP BY playerId)
SELECT CAST(row_number() OVER (ORDER BY events DESC, playerId) AS INTEGER) AS rank, playerId, events
FROM c ORDER BY events DESC, playerId LIMIT 20"""

LATE_EVENT_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_events),
x AS (SELECT matchId, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay FROM d)
SELECT matchId, count(*) AS events, count(*) FILTER (WHERE delay > 600) AS late_events, max(delay) AS max_delay_s
FROM x GROUP BY matchId"""

UNKNOWN_PLAYER_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_events)
SELECT playerId, count(*) AS events, count(DISTINCT matchId) AS matches,
  min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM d WHERE playerId <> 0 AND playerId NOT IN (SELECT Id FROM players)
GROUP BY playerId"""

MATCHES_WITHOUT_HEADER_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_events),
e AS (SELECT matchId, count(*) AS events FROM d GROUP BY matchId),
h AS (SELECT wyId AS matchId, count(*) AS header_rows FROM match_headers GROUP BY wyId)
SELECT matchId, 'no_header' AS problem, events, 0::BIGINT AS header_rows FROM e
WHERE matchId NOT IN (SELECT matchId FROM h)
UNION ALL
SELECT matchId, 'no_events' AS problem, 0::BIGINT AS events, header_rows FROM h
WHERE matchId NOT IN (SELECT matchId FROM e)"""

FILTER_MATCH_EVENTS_SQL = "SELECT * FROM match_events WHERE eventId = 3 AND subEventId = 35"

FILTER_EVENTS_BY_TAGS_SQL = """
SELECT * FROM match_events
WHERE coalesce(list_contains(list_transform(tags, lambda x: x.id), 1801), false)
  AND coalesce(list_contains(list_transform(tags, lambda x: x.id), 302), false)
  AND NOT coalesce(list_contains(list_transform(tags, lambda x: x.id), 1802), false)"""

PLAYER_IDS_SQL = "SELECT Id FROM players"

_RATING_FOLD = (
    _PER_MATCH
    + """,
o AS (SELECT playerId, matchId, first_event_time, performance,
        row_number() OVER (PARTITION BY playerId ORDER BY first_event_time, matchId) AS rn
      FROM pm),
s AS (SELECT DISTINCT o.playerId, {start} AS start_rating FROM o {prior_join}),
fold AS (
  WITH RECURSIVE r(playerId, rn, rating) AS (
    SELECT playerId, 0::BIGINT, start_rating FROM s
    UNION ALL
    SELECT r.playerId, o.rn, (o.performance + r.rating) / 2.0::DOUBLE
    FROM r JOIN o ON o.playerId = r.playerId AND o.rn = r.rn + 1
  )
  SELECT * FROM r
),
fin AS (
  SELECT s.playerId, n.matches, s.start_rating, fold.rating
  FROM s JOIN (SELECT playerId, max(rn) AS matches FROM o GROUP BY playerId) n ON n.playerId = s.playerId
  JOIN fold ON fold.playerId = s.playerId AND fold.rn = n.matches
)"""
)
_PRIOR_JOIN = "LEFT JOIN prior_ratings p ON p.playerId = o.playerId"

PLAYER_RATING_SQL = (
    _RATING_FOLD.format(start="0.5::DOUBLE", prior_join="")
    + "\nSELECT playerId, matches, rating FROM fin"
)
UPDATE_PLAYER_RATINGS_SQL = (
    _RATING_FOLD.format(start="coalesce(p.rating, 0.5::DOUBLE)", prior_join=_PRIOR_JOIN)
    + "\nSELECT playerId, matches, start_rating, rating FROM fin"
)
TOP_RATED_PLAYERS_SQL = (
    _RATING_FOLD.format(start="coalesce(p.rating, 0.5::DOUBLE)", prior_join=_PRIOR_JOIN)
    + """
SELECT CAST(row_number() OVER (ORDER BY rating DESC, playerId) AS INTEGER) AS rank, playerId, rating, matches
FROM fin WHERE playerId <> 0 ORDER BY rating DESC, playerId LIMIT 10"""
)
RATING_HISTORY_SQL = (
    _RATING_FOLD.format(start="coalesce(p.rating, 0.5::DOUBLE)", prior_join=_PRIOR_JOIN)
    + """
SELECT o.playerId, o.matchId, CAST(o.rn AS INTEGER) AS seq, o.first_event_time, o.performance, fold.rating
FROM o JOIN fold ON fold.playerId = o.playerId AND fold.rn = o.rn"""
)

DEDUPE_MATCH_EVENTS_SQL = "SELECT DISTINCT * FROM match_events"

LOAD_PLAYER_PROFILES_SQL = """
SELECT *, 0.0::DOUBLE AS contribution, 0.0::DOUBLE AS performance, 0.5::DOUBLE AS rating, 0.5::DOUBLE AS chemistry
FROM players"""

VALIDATE_MATCH_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_events),
r AS (
  SELECT id, matchId, playerId, list_sort(list_distinct(list_filter([
      CASE WHEN eventId IS NULL THEN 'null_event' END,
      CASE WHEN eventId NOT BETWEEN 1 AND 10 THEN 'unknown_event' END,
      CASE WHEN matchPeriod IS NULL OR matchPeriod NOT IN ('1H', '2H', 'E1', 'E2') THEN 'bad_period' END,
      CASE WHEN playerId <> 0 AND playerId NOT IN (SELECT Id FROM players) THEN 'unknown_player' END,
      CASE WHEN teamId NOT IN (SELECT teamId FROM teams) THEN 'unknown_team' END,
      CASE WHEN len(list_transform(tags, lambda t: t.id)) <> len(list_distinct(list_transform(tags, lambda t: t.id)))
           THEN 'repeated_tag' END,
      CASE WHEN epoch_us(received_at) - epoch_us(event_time) > 600000000 THEN 'late' END
    ], lambda x: x IS NOT NULL))) AS reasons
  FROM d
)
SELECT * FROM r WHERE len(reasons) > 0"""

PLAYER_SEASON_METRICS_SQL = (
    _DISTINCT_TAGGED
    + """,
c AS (SELECT playerId, count(DISTINCT matchId) AS matches, """
    + _COUNTERS
    + """ FROM f GROUP BY playerId),
r AS (SELECT *, """
    + _RATIOS
    + """ FROM c),
m AS (SELECT *, """
    + _CONTRIB
    + """ AS contribution FROM r)
SELECT playerId, matches, events, pass_accuracy, duel_effectiveness, free_kick_effectiveness, shot_effectiveness,
  fouls, own_goals, contribution, """
    + _PERF
    + """ AS performance FROM m"""
)

COMPETITION_LEADERBOARD_SQL = (
    _PER_MATCH
    + """,
comp AS (SELECT wyId AS matchId, min(competitionId) AS competitionId FROM match_headers
         WHERE competitionId IS NOT NULL GROUP BY wyId HAVING min(competitionId) = max(competitionId)),
agg AS (SELECT comp.competitionId, pm.playerId, count(*) AS matches, avg(pm.performance) AS avg_performance
        FROM pm JOIN comp USING (matchId) WHERE pm.playerId <> 0 GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY competitionId ORDER BY avg_performance DESC, playerId) AS rank FROM agg)
SELECT competitionId, CAST(rank AS INTEGER) AS rank, playerId, matches, avg_performance FROM ranked WHERE rank <= 10"""
)

PLAYER_PAIR_CHEMISTRY_SQL = (
    _RATING_FOLD.format(start="coalesce(p.rating, 0.5::DOUBLE)", prior_join=_PRIOR_JOIN)
    + """,
present AS (SELECT DISTINCT matchId, playerId FROM match_events WHERE playerId <> 0)
SELECT a.matchId, a.playerId AS player_a, b.playerId AS player_b, ra.rating AS rating_a, rb.rating AS rating_b,
  0.5::DOUBLE AS chemistry
FROM present a JOIN present b ON a.matchId = b.matchId AND a.playerId < b.playerId
LEFT JOIN fin ra ON ra.playerId = a.playerId LEFT JOIN fin rb ON rb.playerId = b.playerId"""
)

REFRESH_PLAYER_PROFILES_SQL = (
    _RATING_FOLD.format(start="coalesce(p.rating, 0.5::DOUBLE)", prior_join=_PRIOR_JOIN)
    + """,
last AS (SELECT playerId, arg_max(struct_pack(contribution := contribution, performance := performance),
                                  struct_pack(t := first_event_time, m := matchId)) AS v FROM pm GROUP BY playerId)
SELECT pl.Id, pl.shortName, coalesce(last.v.contribution, 0.0) AS contribution,
  coalesce(last.v.performance, 0.0) AS performance,
  coalesce(fin.rating, pr.rating, 0.5::DOUBLE) AS rating, 0.5::DOUBLE AS chemistry
FROM players pl LEFT JOIN last ON last.playerId = pl.Id LEFT JOIN fin ON fin.playerId = pl.Id
LEFT JOIN prior_ratings pr ON pr.playerId = pl.Id"""
)

LATEST_MATCH_HEADERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_headers),
r AS (SELECT *, count(*) OVER (PARTITION BY wyId) AS versions,
        row_number() OVER (PARTITION BY wyId ORDER BY received_at DESC, competitionId NULLS LAST, seasonId NULLS LAST,
          gameweek NULLS LAST, dateutc NULLS LAST, label NULLS LAST, homeTeamId NULLS LAST, awayTeamId NULLS LAST,
          venue NULLS LAST, status NULLS LAST) AS k
      FROM d)
SELECT wyId, competitionId, seasonId, gameweek, dateutc, label, homeTeamId, awayTeamId, venue, status, received_at, versions
FROM r WHERE k = 1"""

EVENTS_WITH_MATCH_HEADER_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_events),
h AS (SELECT *, row_number() OVER (PARTITION BY wyId ORDER BY received_at, venue NULLS LAST,
        competitionId NULLS LAST, status NULLS LAST) AS k FROM match_headers)
SELECT d.id, d.matchId, d.playerId, d.eventId, d.event_time, h.wyId IS NOT NULL AS has_header,
  h.competitionId, h.seasonId, h.venue, h.status, h.dateutc
FROM d LEFT JOIN h ON h.wyId = d.matchId AND h.k = 1"""

STREAM_PLAYER_RATING_SQL = (
    _RATING_FOLD.format(start="coalesce(p.rating, 0.5::DOUBLE)", prior_join=_PRIOR_JOIN)
    + "\nSELECT playerId, matches, rating FROM fin"
)

_ON_TIME = """
WITH d AS (SELECT DISTINCT * FROM match_events WHERE epoch_us(received_at) - epoch_us(event_time) <= 600000000),
b AS (SELECT playerId, epoch_us(event_time) // 5000000 * 5000000 AS s FROM d)"""

PLAYER_ACTIVITY_SQL = _ON_TIME + """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, playerId, count(*) AS events
FROM b GROUP BY s, playerId"""

PLAYER_ACTIVITY_SLIDING_SQL = _ON_TIME + """,
w AS (SELECT playerId, s AS ws FROM b UNION ALL SELECT playerId, s - 5000000 FROM b)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, playerId, count(*) AS events
FROM w GROUP BY ws, playerId"""

ACTIVE_PLAYERS_SQL = _ON_TIME + """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end,
  count(DISTINCT playerId) FILTER (WHERE playerId <> 0) AS active_players
FROM b GROUP BY s"""

MATCH_PLAYER_METRICS_CORRECTED_SQL = (
    _DISTINCT_TAGGED
    + """,
c AS (SELECT matchId, playerId, """
    + _COUNTERS
    + """, count(*) FILTER (WHERE is_pass AND t302) AS Q FROM f GROUP BY matchId, playerId),
r AS (SELECT *,
  CASE WHEN P > 0 THEN (A + 2 * K)::DOUBLE / (P + 2 * Q)::DOUBLE END AS pass_accuracy,
  CASE WHEN D > 0 THEN (DW::DOUBLE + 0.5::DOUBLE * DN) / D::DOUBLE END AS duel_effectiveness,
  CASE WHEN F > 0 THEN (FA + FP)::DOUBLE / F::DOUBLE END AS free_kick_effectiveness,
  CASE WHEN S > 0 THEN (SG + SO)::DOUBLE / S::DOUBLE END AS shot_effectiveness FROM c),
m AS (SELECT *, (coalesce(pass_accuracy, 0.0::DOUBLE) + coalesce(free_kick_effectiveness, 0.0::DOUBLE)
     + coalesce(shot_effectiveness, 0.0::DOUBLE) + coalesce(duel_effectiveness, 0.0::DOUBLE)) / 4.0::DOUBLE AS contribution FROM r)
SELECT matchId, playerId, pass_accuracy, duel_effectiveness, free_kick_effectiveness, shot_effectiveness, contribution, """
    + _PERF
    + """ AS performance FROM m"""
)

PLAYER_FORM_TREND_SQL = (
    _PER_MATCH
    + """,
k AS (SELECT *, row_number() OVER (PARTITION BY playerId ORDER BY first_event_time DESC, matchId DESC) AS back
      FROM pm WHERE playerId <> 0),
g AS (SELECT playerId, count(*) AS matches, min(first_event_time) AS first_match_time,
        max(first_event_time) AS last_match_time, avg(performance) AS mean_performance,
        -regr_slope(performance, back::DOUBLE) AS s
      FROM k WHERE back <= 10 GROUP BY playerId)
SELECT playerId, matches, first_match_time, last_match_time, mean_performance,
  CASE WHEN matches >= 2 THEN s END AS slope,
  CASE WHEN matches < 2 THEN NULL WHEN s > 0.01 THEN 'improving' WHEN s < -0.01 THEN 'declining' ELSE 'steady' END AS trend
FROM g"""
)

TEAM_POSSESSION_CHAINS_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_events),
o AS (SELECT matchId, teamId, matchPeriod,
        lag(teamId) OVER w AS pt, lag(matchPeriod) OVER w AS pp,
        row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY matchId ORDER BY matchPeriod, eventSec, id)),
s AS (SELECT *, CASE WHEN pt = teamId AND pp = matchPeriod THEN 0 ELSE 1 END AS st FROM o),
c AS (SELECT *, sum(st) OVER (PARTITION BY matchId ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ch FROM s),
l AS (SELECT matchId, teamId, ch, count(*) AS len FROM c GROUP BY ALL)
SELECT matchId, teamId, count(*) AS chains, sum(len)::BIGINT AS events, avg(len) AS mean_chain_length, max(len) AS longest_chain
FROM l GROUP BY matchId, teamId"""
