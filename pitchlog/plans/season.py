"""Season queries over the stored match events: league tables, playing time and passing networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlog.functions import codes as C
from pitchlog.functions.tags import has_tag, is_code
from pitchlog.operators import events as E
from pitchlog.operators.influence import influence
from pitchlog.plans.football import LATEST_MATCH_HEADERS_SQL, MATCH_SCORES_SQL, match_scores
from pitchlog.session import stored
from pitchlog.sources.tables import read_table


def competition_standings(spark: SparkSession, base: str) -> DataFrame:
    """The league table of each competition and season: 3 points for a win, 1 for a draw.

    Only matches with two teams and a header that names a competition count. Teams level on
    points are ordered by goal difference, goals scored, then ``teamId``.
    """
    headers = E.latest_headers(read_table(spark, base, "match_headers")).where("competitionId is not null")
    seasons = headers.select(F.col("wyId").alias("matchId"), "competitionId", "seasonId")
    both = F.sum("score").over(Window.partitionBy("matchId"))
    results = match_scores(spark, base).select("matchId", "teamId", "score", (both - F.col("score")).alias("against"))
    table = (
        results.join(seasons, "matchId")
        .groupBy("competitionId", "seasonId", "teamId")
        .agg(
            F.count("*").alias("played"),
            F.count_if(F.col("score") > F.col("against")).alias("won"),
            F.count_if(F.col("score") == F.col("against")).alias("drawn"),
            F.count_if(F.col("score") < F.col("against")).alias("lost"),
            F.sum("score").alias("goals_for"),
            F.sum("against").alias("goals_against"),
        )
        .withColumn("points", 3 * F.col("won") + F.col("drawn"))
    )
    order = Window.partitionBy("competitionId", "seasonId").orderBy(
        F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"), "teamId"
    )
    return table.select(
        "competitionId", "seasonId", F.row_number().over(order).alias("position"), "teamId",
        "played", "won", "drawn", "lost", "goals_for", "goals_against", "points",
    )


def player_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Minutes that each player was on the pitch per match, to put other metrics in proportion.

    The time from a player's first to last event of each period, added up over the periods, so
    breaks do not count.
    """
    micros = F.unix_micros("event_time")
    periods = (
        read_table(spark, base, "match_events")
        .where("playerId <> 0")
        .groupBy("matchId", "playerId", "matchPeriod")
        .agg((F.max(micros) - F.min(micros)).alias("micros"))
    )
    total = F.coalesce(F.sum("micros"), F.lit(0)) / F.lit(60e6)
    return periods.groupBy("matchId", "playerId").agg(total.alias("minutes"))


def partnerships(events: DataFrame) -> DataFrame:
    """Minutes that each pair of team-mates shared on the pitch, and the goals for and against meanwhile.

    In each period of a match, a player is on the pitch from their first to their last event for the team. A pair
    is an equi-join within one team's period, so the number of pairs is bounded by the squads. The
    minutes can serve as the ``score`` of ``operators.ratings.chemistry``.
    """
    period = ["matchId", "matchPeriod"]
    events = events.select("id", *period, "teamId", "playerId", "event_time", "goal", "own_goal")
    stretches = (
        events.where("playerId <> 0").groupBy(*period, "teamId", "playerId")
        .agg(F.min("event_time").alias("since"), F.max("event_time").alias("until"))
    )
    side = lambda s: stretches.select(*period, "teamId", *(F.col(c).alias(f"{c}_{s}") for c in ("playerId", "since", "until")))
    shared = (
        side("a").join(side("b"), [*period, "teamId"]).where("playerId_a < playerId_b")
        .select(
            *period, "teamId", F.col("playerId_a").alias("player_a"), F.col("playerId_b").alias("player_b"),
            F.greatest("since_a", "since_b").alias("since"), F.least("until_a", "until_b").alias("until"),
        )
        .where("since <= until")
    )
    # Goals of a period at one time by one team: there are few, whatever the number of events.
    goals = (
        events.where("goal or own_goal").groupBy(*period, "event_time", F.col("teamId").alias("scorer"))
        .agg(F.count_if("goal").alias("goals"), F.count_if("own_goal").alias("own_goals"))
    )
    pair, ours = ["teamId", "player_a", "player_b"], F.col("scorer") == F.col("teamId")
    scored = shared.join(goals, period).where("event_time between since and until").select(
        "matchId", *pair, F.lit(0).cast("long").alias("micros"),
        F.when(ours, F.col("goals")).otherwise(F.col("own_goals")).alias("goals_for"),
        F.when(ours, F.col("own_goals")).otherwise(F.col("goals")).alias("goals_against"),
    )
    none = F.lit(0).cast("long")
    times = shared.select(
        "matchId", *pair, (F.unix_micros("until") - F.unix_micros("since")).alias("micros"), none.alias("goals_for"), none.alias("goals_against")
    )
    sums = [F.sum(c).alias(c) for c in ("micros", "goals_for", "goals_against")]
    by_match = times.unionByName(scored).groupBy("matchId", *pair).agg(*sums)
    return by_match.groupBy(*pair).agg(F.count("*").alias("matches"), *sums).select(
        *pair, "matches", (F.col("micros") / 6e7).alias("minutes"), "goals_for", "goals_against"
    )


def player_partnerships(spark: SparkSession, base: str) -> DataFrame:
    """``partnerships`` over all stored match events, each distinct row once."""
    events = E.dedupe_events(read_table(spark, base, "match_events"))
    return partnerships(events.withColumns({"goal": has_tag(C.GOAL), "own_goal": has_tag(C.OWN_GOAL)}))


PLAYER_PARTNERSHIPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_events),
e AS (SELECT *, coalesce(list_contains(list_transform(tags, lambda t: t.id), 101), false) AS g,
        coalesce(list_contains(list_transform(tags, lambda t: t.id), 102), false) AS o FROM d),
s AS (SELECT matchId, matchPeriod, teamId, playerId, min(event_time) AS since, max(event_time) AS until
      FROM e WHERE playerId <> 0 GROUP BY ALL),
p AS (SELECT a.matchId, a.matchPeriod, a.teamId, a.playerId AS player_a, b.playerId AS player_b,
        greatest(a.since, b.since) AS since, least(a.until, b.until) AS until
      FROM s a JOIN s b ON a.matchId = b.matchId AND a.matchPeriod = b.matchPeriod AND a.teamId = b.teamId AND a.playerId < b.playerId
      WHERE greatest(a.since, b.since) <= least(a.until, b.until)),
x AS (SELECT p.*, (SELECT count(*) FROM e WHERE e.matchId = p.matchId AND e.matchPeriod = p.matchPeriod
          AND event_time BETWEEN since AND until AND CASE WHEN e.teamId = p.teamId THEN g ELSE o END) AS gf,
        (SELECT count(*) FROM e WHERE e.matchId = p.matchId AND e.matchPeriod = p.matchPeriod
          AND event_time BETWEEN since AND until AND CASE WHEN e.teamId = p.teamId THEN o ELSE g END) AS ga FROM p)
SELECT teamId, player_a, player_b, count(DISTINCT matchId) AS matches, sum(epoch_us(until) - epoch_us(since)) / 6e7 AS minutes,
  CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
FROM x GROUP BY ALL"""


def pass_network(spark: SparkSession, base: str) -> DataFrame:
    """Who passes to whom: completed passes between each pair of team-mates in every match.

    An accurate pass is received by the player of the next event of the period, if that is a
    team-mate. Events at one time with one id count as one moment, whose first player by
    team and player id is the possible receiver.
    """
    is_pass = is_code("eventId", C.PASS) & has_tag(C.ACCURATE) & (F.col("playerId") != 0)
    moments = (
        read_table(spark, base, "match_events")
        .where("event_time is not null and id is not null")
        .repartition("matchId")
        .groupBy("matchId", "matchPeriod", "event_time", "id")
        .agg(
            F.min(F.struct("teamId", "playerId")).alias("first"),
            F.collect_set(F.when(is_pass, F.struct("teamId", F.col("playerId").alias("passer")))).alias("passes"),
        )
    )
    period = Window.partitionBy("matchId", "matchPeriod").orderBy("event_time", "id")
    return (
        moments.withColumn("next", F.lead("first").over(period))
        .select("matchId", "next", F.inline("passes"))
        .where("next.teamId = teamId and next.playerId <> 0 and next.playerId <> passer")
        .groupBy("matchId", "teamId", "passer", F.col("next.playerId").alias("receiver"))
        .agg(F.count("*").alias("passes"))
    )


def playmaker_ranking(spark: SparkSession, base: str) -> DataFrame:
    """All players by their influence in the season's passing network.

    Passes from players who are themselves much sought after weigh more than others.
    """
    pairs = stored(pass_network(spark, base).groupBy("passer", "receiver").agg(F.sum("passes").alias("passes")), "season-passes")
    ends = F.explode(
        F.array(
            F.struct(F.col("passer").alias("playerId"), F.col("passes").alias("made"), F.lit(0).cast("long").alias("received")),
            F.struct(F.col("receiver").alias("playerId"), F.lit(0).cast("long").alias("made"), F.col("passes").alias("received")),
        )
    )
    players = (
        pairs.select(ends.alias("end"))
        .groupBy("end.playerId")
        .agg(F.sum("end.made").alias("passes_made"), F.sum("end.received").alias("passes_received"))
    )
    ranked = influence(pairs.toDF("source", "target", "weight")).withColumnRenamed("node", "playerId")
    return players.join(ranked, "playerId").select("playerId", "passes_made", "passes_received", "influence", "rank")


COMPETITION_STANDINGS_SQL = f"""
WITH s AS ({MATCH_SCORES_SQL}), h AS ({LATEST_MATCH_HEADERS_SQL}),
m AS (SELECT h.competitionId, h.seasonId, a.teamId, a.score AS f, b.score AS g
      FROM s a JOIN s b ON a.matchId = b.matchId AND a.teamId <> b.teamId JOIN h ON h.wyId = a.matchId
      WHERE h.competitionId IS NOT NULL),
t AS (SELECT competitionId, seasonId, teamId, count(*) AS played, count(*) FILTER (WHERE f > g) AS won,
        count(*) FILTER (WHERE f = g) AS drawn, count(*) FILTER (WHERE f < g) AS lost,
        sum(f)::BIGINT AS goals_for, sum(g)::BIGINT AS goals_against
      FROM m GROUP BY ALL)
SELECT competitionId, seasonId, row_number() OVER (PARTITION BY competitionId, seasonId
    ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC, teamId)::INT AS position,
  teamId, played, won, drawn, lost, goals_for, goals_against, 3 * won + drawn AS points FROM t"""

PLAYER_MINUTES_SQL = """
WITH p AS (SELECT matchId, playerId, matchPeriod, max(epoch_us(event_time)) - min(epoch_us(event_time)) AS us
           FROM match_events WHERE playerId <> 0 GROUP BY ALL)
SELECT matchId, playerId, coalesce(sum(us), 0)::DOUBLE / 60e6 AS minutes FROM p GROUP BY ALL"""

PASS_NETWORK_SQL = """
WITH k AS (SELECT matchId, matchPeriod, event_time, id, teamId, playerId,
             row_number() OVER (PARTITION BY matchId, matchPeriod, event_time, id ORDER BY teamId, playerId) AS n
           FROM match_events),
nx AS (SELECT matchId, matchPeriod, event_time, id,
         lead(teamId) OVER w AS next_team, lead(playerId) OVER w AS receiver
       FROM k WHERE n = 1 WINDOW w AS (PARTITION BY matchId, matchPeriod ORDER BY event_time, id)),
p AS (SELECT DISTINCT matchId, matchPeriod, event_time, id, teamId, playerId AS passer FROM match_events
      WHERE eventId = 8 AND playerId <> 0 AND len(list_filter(tags, lambda t: t.id = 1801)) > 0)
SELECT p.matchId, p.teamId, p.passer, nx.receiver, count(*) AS passes
FROM p JOIN nx USING (matchId, matchPeriod, event_time, id)
WHERE nx.next_team = p.teamId AND nx.receiver <> 0 AND nx.receiver <> p.passer
GROUP BY ALL"""
