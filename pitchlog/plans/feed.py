"""Feed and archive queries: raw JSON lines and archives to typed rows and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlog.functions.tags import has_tag_id
from pitchlog.operators import metrics as M
from pitchlog.operators.quantiles import running_sum
from pitchlog.session import stored
from pitchlog.sources import archives as A
from pitchlog.sources import feed as FD
from pitchlog.sources.tables import read_table
from pitchlog.streaming import sinks as K

#: Events of a round whose order is worked out by one task at a time.
REPLAY_BLOCK = 100_000

FEED_METRIC_COLUMNS = [
    "matchId", "playerId", "events", "pass_accuracy", "duel_effectiveness", "free_kick_effectiveness",
    "shot_effectiveness", "fouls", "own_goals", "contribution", "performance",
]


def read_json_archives(spark: SparkSession, base: str) -> DataFrame:
    return A.read_json_archives(read_table(spark, base, "event_archives"))


def ingest_match_feed(spark: SparkSession, base: str) -> DataFrame:
    events, _, _ = FD.split_feed(read_table(spark, base, "feed_lines"))
    return events.select("file", "line_no", "received_at", *FD.EVENT_COLUMNS)


def feed_metrics(events: DataFrame, keys=("matchId", "playerId")) -> DataFrame:
    """Literal match metrics over typed feed events (flat ``tag_ids``)."""
    return M.match_metrics(events, keys, tag=lambda t: has_tag_id(t, "tag_ids"))


def feed_match_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Literal metrics per (matchId, playerId) from feed lines; identical event lines count once."""
    lines = read_table(spark, base, "feed_lines").select("value").distinct()
    events = FD.feed_events(lines, keep=())
    return feed_metrics(events).select(*FEED_METRIC_COLUMNS)


def replay_feed(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(feed rows, rounds not replayed) from each round's events and matches archives.

    A round is an archive name up to its last slash. Within a round, a header
    precedes every run of consecutive events with one matchId; it is the first
    element of the matches archive with that wyId. ``seq`` is each record's
    position in the round's feed: an event's array position plus the headers
    emitted up to its run. ``value`` is the record as it stands in the archive.
    """
    elements, bad = A.split_archives(archives)
    of_round = F.regexp_extract("archive", r"^(.*)/[^/]*$", 1).alias("round")
    bad = bad.select(F.regexp_extract("name", r"^(.*)/[^/]*$", 1).alias("round"), "name", "kind")
    rows = elements.select(of_round, "kind", "pos", "value").join(bad.select("round").distinct(), "round", "left_anti")
    parsed = FD.parse_records(rows).select(
        "round", "kind", "pos", "value", F.when(F.col("kind") == "events", F.col("_r.matchId")).otherwise(F.col("_r.wyId")).alias("matchId"),
        F.col("_r.id").alias("event_id"), F.col("_r.gameweek").try_cast("int").alias("gameweek"),
    )
    records = stored(parsed, "replayed-records")
    headers = (
        records.where("kind = 'matches'").groupBy("round", "matchId").agg(F.min(F.struct("pos", "gameweek", "value")).alias("header"))
    )
    events = records.where("kind = 'events'")
    # The last event of each block of positions also begins the next one, so no task orders a whole round.
    block, following = (F.floor((F.col("pos") + i) / REPLAY_BLOCK) for i in (0, 1))
    seen = events.select("round", "pos", "matchId", block.alias("own"), F.explode(F.array_distinct(F.array(block, following))).alias("block"))
    earlier = F.lag("matchId").over(Window.partitionBy("round", "block").orderBy("pos"))
    starts = seen.withColumn("starts", (F.col("pos") == 0) | ~earlier.eqNullSafe(F.col("matchId"))).where("starts and own = block")
    runs = starts.join(headers, ["round", "matchId"]).select("round", "pos", F.lit(1).alias("emits"), "header")
    marked = events.drop("gameweek").join(runs, ["round", "pos"], "left").withColumn("emits", F.coalesce("emits", F.lit(0)))
    counted = running_sum(marked, ["round"], ["pos"], "emits", block, "headers")
    records = F.expr(
        """transform(if(emits = 1, array(true, false), array(false)), is_header -> struct(
            pos + headers - int(is_header) as seq, if(is_header, 'header', 'event') as kind, matchId,
            if(is_header, null, event_id) as event_id, if(is_header, header.gameweek, null) as gameweek,
            if(is_header, header.value, value) as value))"""
    )
    return counted.select("round", F.inline(records)), bad


def replay_archives_to_feed(spark: SparkSession, base: str) -> DataFrame:
    feed, _ = replay_feed(read_table(spark, base, "event_archives"))
    return feed.select("round", F.col("seq").cast("long").alias("seq"), "kind", "matchId", "event_id", "gameweek")


#: Folders of the stored event history. An event's match decides which it belongs to.
HISTORY_FOLDERS = 16
HISTORY = ("id", "matchId", "matchPeriod", "eventSec", "eventId", "subEventId", "playerId", "teamId", "tag_ids")
_HISTORY_SCHEMA = """id long, matchId long, matchPeriod string, eventSec double, eventId int, subEventId int, playerId long,
    teamId long, tag_ids array<int>, source string"""


def sourced_events(events: DataFrame, lines: DataFrame, archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the events of all three inputs with their ``source``; the archives that are not JSON arrays).

    The source is ``table`` for typed match events, ``feed`` for lines of the live feed and ``archive`` for elements of
    event archives. Repeated events stay.
    """
    elements, bad = A.split_archives(archives.where("kind = 'events'"))
    tags = F.coalesce(F.transform("tags", lambda t: t["id"]), F.array().cast("array<int>")).alias("tag_ids")
    sources = {
        "table": events.select(*HISTORY[:-1], tags),
        "feed": FD.feed_events(lines, keep=()).select(*HISTORY),
        "archive": FD.feed_events(elements, keep=()).select(*HISTORY),
    }
    found = [df.withColumn("source", F.lit(name)) for name, df in sources.items()]
    return found[0].unionByName(found[1]).unionByName(found[2]), bad


def read_event_history(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct event of the history at ``path`` once, with the names of its ``sources`` in order."""
    rows = K.read_log(spark, path, _HISTORY_SCHEMA)
    return rows.groupBy(*HISTORY).agg(F.sort_array(F.collect_set("source")).alias("sources"))


# -- reference SQL (DuckDB, tables registered as views under their names) ----------


def _int_field(name: str, t: str = "BIGINT") -> str:
    return (
        f"CASE WHEN regexp_full_match(j->>'$.{name}', '-?\\d+') "
        f"THEN TRY_CAST(j->>'$.{name}' AS {t}) END"
    )


_FEED_EVENT_FIELDS = f"""
  {_int_field('id')} AS id, {_int_field('matchId')} AS matchId, {_int_field('playerId')} AS playerId,
  {_int_field('teamId')} AS teamId, {_int_field('eventId', 'INTEGER')} AS eventId,
  {_int_field('subEventId', 'INTEGER')} AS subEventId, j->>'$.matchPeriod' AS matchPeriod,
  TRY_CAST(j->>'$.eventSec' AS DOUBLE) AS eventSec, j->>'$.eventName' AS eventName,
  j->>'$.subEventName' AS subEventName,
  coalesce(list_transform(CAST(json_extract(j, '$.tags[*].id') AS VARCHAR[]), lambda x: TRY_CAST(x AS INTEGER)),
           []) AS tag_ids"""

_FEED_RECORDS = """
p AS (SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
      FROM {source}),
e AS (SELECT * FROM p WHERE j IS NOT NULL AND list_contains(json_keys(j), 'eventId'))"""

INGEST_MATCH_FEED_SQL = (
    "WITH "
    + _FEED_RECORDS.format(source="feed_lines")
    + "\nSELECT file, line_no, received_at, "
    + _FEED_EVENT_FIELDS
    + "\nFROM e"
)

_FEED_FLAGS = """,
t AS (SELECT *, """ + _FEED_EVENT_FIELDS + """ FROM e),
f AS (
  SELECT *, coalesce(eventId = 8, false) AS is_pass, coalesce(eventId = 1, false) AS is_duel,
    coalesce(eventId = 3, false) AS is_fk, coalesce(eventId = 10, false) AS is_shot,
    coalesce(eventId = 2, false) AS is_foul, coalesce(subEventId = 35, false) AS is_pen,
    list_contains(tag_ids, 1801) AS t1801, list_contains(tag_ids, 302) AS t302, list_contains(tag_ids, 702) AS t702,
    list_contains(tag_ids, 703) AS t703, list_contains(tag_ids, 101) AS t101, list_contains(tag_ids, 102) AS t102,
    epoch_us(received_at) // 5000000 * 5000000 AS ws
  FROM t
)"""


def feed_metrics_sql(source: str, keys: str, select: str) -> str:
    from pitchlog.plans.football import _CONTRIB, _COUNTERS, _PERF, _RATIOS

    return (
        "WITH "
        + _FEED_RECORDS.format(source=source)
        + _FEED_FLAGS
        + f""",
c AS (SELECT {keys}, """
        + _COUNTERS
        + f""" FROM f GROUP BY {keys}),
r AS (SELECT *, """
        + _RATIOS
        + """ FROM c),
m AS (SELECT *, """
        + _CONTRIB
        + """ AS contribution FROM r),
pm AS (SELECT *, """
        + _PERF
        + f""" AS performance FROM m)
SELECT {select} FROM pm"""
    )


FEED_MATCH_METRICS_SQL = feed_metrics_sql(
    "(SELECT DISTINCT value, NULL::TIMESTAMP AS received_at FROM feed_lines)",
    "matchId, playerId",
    "matchId, playerId, events, pass_accuracy, duel_effectiveness, free_kick_effectiveness, shot_effectiveness, "
    "fouls, own_goals, contribution, performance",
)
LIVE_FEED_CONTRIBUTION_SQL = feed_metrics_sql(
    "feed_lines",
    "ws",
    "make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, events, contribution",
)
WINDOWED_MATCH_METRICS_SQL = feed_metrics_sql(
    "feed_lines",
    "ws, matchId, playerId",
    "make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, matchId, playerId, events, "
    "pass_accuracy, free_kick_effectiveness, shot_effectiveness, fouls, own_goals, contribution, performance",
)

_ARCHIVE_ELEMENTS = """
a AS (SELECT name, kind, regexp_extract(name, '^(.*)/[^/]*$', 1) AS round,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body END END AS arr
      FROM event_archives),
el AS (SELECT name, kind, round, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS j
       FROM (SELECT *, CAST(json_extract(arr, '$[*]') AS JSON[]) AS items FROM a WHERE arr IS NOT NULL))"""

READ_JSON_ARCHIVES_SQL = "WITH " + _ARCHIVE_ELEMENTS + """
SELECT name AS archive, kind, pos, CAST(j AS VARCHAR) AS value FROM el"""

REPLAY_ARCHIVES_TO_FEED_SQL = "WITH " + _ARCHIVE_ELEMENTS + f""",
bad AS (SELECT DISTINCT round FROM a WHERE arr IS NULL),
ev AS (SELECT round, pos, {_int_field('matchId')} AS matchId, {_int_field('id')} AS event_id
       FROM el WHERE kind = 'events' AND round NOT IN (SELECT round FROM bad)),
hd AS (SELECT round, matchId, arg_min(gameweek, pos) AS gameweek FROM (
         SELECT round, pos, {_int_field('wyId')} AS matchId, {_int_field('gameweek', 'INTEGER')} AS gameweek
         FROM el WHERE kind = 'matches' AND round NOT IN (SELECT round FROM bad)) GROUP BY ALL),
s AS (SELECT ev.*, lag(matchId) OVER (PARTITION BY round ORDER BY pos) IS DISTINCT FROM matchId
        OR row_number() OVER (PARTITION BY round ORDER BY pos) = 1 AS start FROM ev),
m AS (SELECT s.*, hd.gameweek AS hgw, CAST(s.start AND hd.matchId IS NOT NULL AS INTEGER) AS emit
      FROM s LEFT JOIN hd ON hd.round = s.round AND hd.matchId = s.matchId),
c AS (SELECT *, sum(emit) OVER (PARTITION BY round ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hb
      FROM m)
SELECT round, CAST(pos + hb AS BIGINT) AS seq, 'event' AS kind, matchId, event_id, CAST(NULL AS INTEGER) AS gameweek FROM c
UNION ALL
SELECT round, CAST(pos + hb - 1 AS BIGINT), 'header', matchId, CAST(NULL AS BIGINT), hgw FROM c WHERE emit = 1"""


BUILD_EVENT_HISTORY_SQL = "WITH " + _ARCHIVE_ELEMENTS + f""",
raw AS (SELECT 'feed' AS source, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END END AS j
        FROM feed_lines
        UNION ALL SELECT 'archive', CASE WHEN json_type(j) = 'OBJECT' THEN j END FROM el WHERE kind = 'events'),
typed AS (SELECT source, {_FEED_EVENT_FIELDS} FROM raw WHERE j IS NOT NULL AND list_contains(json_keys(j), 'eventId')),
every AS (
  SELECT id, matchId, matchPeriod, eventSec, eventId, subEventId, playerId, teamId, tag_ids, source FROM typed
  UNION ALL
  SELECT id, matchId, matchPeriod, eventSec, eventId, subEventId, playerId, teamId,
    coalesce(list_transform(tags, lambda t: t.id), []), 'table' FROM match_events)
SELECT id, matchId, matchPeriod, eventSec, eventId, subEventId, playerId, teamId, tag_ids, list_sort(list(DISTINCT source)) AS sources
FROM every GROUP BY ALL"""

_FEED_HEADERS = """,
h AS (SELECT CAST(j->>'$.wyId' AS BIGINT) AS wyId, j AS hj, row_number() OVER (PARTITION BY j->>'$.wyId' ORDER BY received_at, file, line_no) AS n
      FROM p WHERE j IS NOT NULL AND list_contains(json_keys(j), 'competitionId') AND list_contains(json_keys(j), 'wyId')
        AND json_type(j, '$.wyId') IN ('UBIGINT', 'BIGINT'))"""

EVENTS_WITH_HEADER_SQL = (
    "WITH " + _FEED_RECORDS.format(source="feed_lines") + _FEED_HEADERS + f""",
t AS (SELECT file, line_no, {_FEED_EVENT_FIELDS} FROM e)
SELECT file, line_no, id, matchId, playerId, wyId IS NOT NULL AS has_header, CAST(hj->>'$.competitionId' AS BIGINT) AS competitionId,
  CAST(hj->>'$.seasonId' AS BIGINT) AS seasonId, CAST(hj->>'$.gameweek' AS INTEGER) AS gameweek, hj->>'$.label' AS label, hj->>'$.status' AS status
FROM t LEFT JOIN h ON h.wyId = t.matchId AND n = 1"""
)

LIVE_SCOREBOARD_SQL = (
    "WITH " + _FEED_RECORDS.format(source="feed_lines") + _FEED_HEADERS + f""",
t AS (SELECT DISTINCT value, {_FEED_EVENT_FIELDS} FROM e),
g AS (SELECT matchId, teamId, count(*) FILTER (WHERE list_contains(tag_ids, 101)) AS goals,
        count(*) FILTER (WHERE list_contains(tag_ids, 102)) AS own
      FROM t WHERE matchId IS NOT NULL AND teamId IS NOT NULL GROUP BY ALL)
SELECT matchId, hj->>'$.label' AS label, teamId, hj->'$.teamsData'->CAST(teamId AS VARCHAR)->>'$.side' AS side,
  CAST(goals + sum(own) OVER (PARTITION BY matchId) - own AS BIGINT) AS score
FROM g LEFT JOIN h ON h.wyId = g.matchId AND n = 1"""
)
