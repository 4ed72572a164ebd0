"""The live feed's matches with their headers, whichever of the two arrives first.

The first header of a match counts, by time of arrival, file and line. Headers, events and results are logs below the
job's folder. When a batch brings the first header of a match, or one from before the header known so far, the results
of that match's stored events are written again, and the latest result counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlog.functions import codes as C
from pitchlog.functions.tags import has_tag_id
from pitchlog.session import run_dir
from pitchlog.sources import feed as FD
from pitchlog.sources.tables import read_table_stream
from pitchlog.streaming import sinks as K

#: Folders of the logs. A batch reads only those of its own matches.
PARTS = 16
_ORDER = ("received_at", "file", "line_no")
_HEADER = "competitionId long, seasonId long, gameweek int, label string, status string"
_HEADER_FIELDS = tuple(c.split()[0] for c in _HEADER.split(", "))
_EVENT = "file string, line_no int, id long, matchId long, playerId long"
_EVENT_FIELDS = tuple(c.split()[0] for c in _EVENT.split(", "))


def _part(match: str = "matchId") -> Column:
    return F.coalesce(F.pmod(match, F.lit(PARTS)), F.lit(0)).cast("int").alias("part")


def _log(spark: SparkSession, path: str, schema: str, batch_id: int, parts: list[int]) -> DataFrame:
    """The rows of a log up to a batch, from the folders of ``parts``."""
    return K.read_log(spark, path, f"{schema}, part int, {K.BATCH} long").where((F.col(K.BATCH) <= batch_id) & F.col("part").isin(parts))


def _update_headers(records: DataFrame, batch_id: int, out: str) -> tuple[DataFrame, list[int]]:
    """Stores the headers of a batch. Returns the header of each match in the folders that the batch touches, and those folders.

    ``is_new`` marks headers that only count since this batch.
    """
    r = F.col("_r")
    fields = [r["competitionId"].alias("competitionId"), r["seasonId"].alias("seasonId"), r["gameweek"].try_cast("int").alias("gameweek"), r["label"].alias("label"), r["status"].alias("status")]
    headers = (
        records.where(F.col("is_header") & F.array_contains("_keys", "wyId") & r["wyId"].isNotNull())
        .select(r["wyId"].alias("matchId"), F.struct(*_ORDER, *fields, F.get_json_object("value", "$.teamsData").alias("teams")).alias("header"))
        .groupBy("matchId").agg(F.min("header").alias("header")).withColumn("part", _part())
    )
    K.write_batch(headers, f"{out}/headers", batch_id, ["part"])
    keys = records.select(F.explode(F.array(r["matchId"], r["wyId"])).alias("matchId"))
    parts = [row[0] for row in keys.select(_part()).distinct().collect()]
    schema = f"matchId long, header struct<received_at timestamp, file string, line_no int, {_HEADER}, teams string>"
    log = _log(records.sparkSession, f"{out}/headers", schema, batch_id, parts)
    first = log.groupBy("matchId").agg(F.min(F.struct("header", K.BATCH)).alias("f"))
    return first.select("matchId", "f.header", (F.col(f"f.{K.BATCH}") == batch_id).alias("is_new")), parts


def events_with_header_job(lines: DataFrame, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Gives every event line of the feed its match's header, also if the header comes later."""

    def write(batch: DataFrame, batch_id: int) -> None:
        records = FD.parse_records(batch).persist()
        events = records.where("is_event").select("file", "line_no", "_r.id", "_r.matchId", "_r.playerId")
        K.write_batch(events.withColumn("part", _part()), f"{out}/events", batch_id, ["part"])
        headers, parts = _update_headers(records, batch_id, out)
        stored = _log(batch.sparkSession, f"{out}/events", _EVENT, batch_id, parts)
        joined = stored.join(headers, "matchId", "left").where((F.col(K.BATCH) == batch_id) | F.col("is_new"))
        found = joined.select(*_EVENT_FIELDS, F.col("header").isNotNull().alias("has_header"), *(F.col(f"header.{c}").alias(c) for c in _HEADER_FIELDS))
        K.write_batch(found, f"{out}/joined", batch_id)
        records.unpersist()

    return K.for_each_batch(lines, write, checkpoint, once)


def read_events_with_header(spark: SparkSession, out: str) -> DataFrame:
    """Every event line so far, with the header that counts for its match so far."""
    log = K.read_log(spark, f"{out}/joined", f"{_EVENT}, has_header boolean, {_HEADER}, {K.BATCH} long")
    return K.latest(log, ["file", "line_no"]).select(*_EVENT_FIELDS, "has_header", *_HEADER_FIELDS)


_SCORE = "matchId long, teamId long, goals long, own_goals long"


def scoreboard_job(lines: DataFrame, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Keeps the score of every match in the feed current. Events with the same text count once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, records = batch.sparkSession, FD.parse_records(batch).persist()
        tag_ids = FD.event_fields()[-1]
        events = records.where("is_event and _r.matchId is not null and _r.teamId is not null").select(
            F.sha2("value", 256).alias("text"), "_r.matchId", "_r.teamId", tag_ids
        )
        flags = {"goal": has_tag_id(C.GOAL, "tag_ids").cast("int"), "own_goal": has_tag_id(C.OWN_GOAL, "tag_ids").cast("int")}
        K.store_new_rows(events.withColumns(flags).drop("tag_ids"), batch_id, f"{out}/events", _part())
        new = K.read_log(spark, f"{out}/events", f"matchId long, teamId long, goal int, own_goal int, {K.BATCH} long").where(F.col(K.BATCH) == batch_id)
        counts = new.groupBy("matchId", "teamId").agg(F.sum("goal").alias("goals"), F.sum("own_goal").alias("own_goals"))
        K.write_batch(counts.withColumn("part", _part()), f"{out}/counts", batch_id, ["part"])

        headers, parts = _update_headers(records, batch_id, out)
        log = _log(spark, f"{out}/counts", _SCORE, batch_id, parts)
        changed = log.where(F.col(K.BATCH) == batch_id).select("matchId").union(headers.where("is_new").select("matchId")).distinct()
        teams = log.join(changed, "matchId", "left_semi").groupBy("matchId", "teamId").agg(F.sum("goals").alias("goals"), F.sum("own_goals").alias("own"))
        match = teams.groupBy("matchId").agg(F.sum("own").alias("all_own"))
        side = F.from_json("header.teams", "map<string, struct<side: string>>")[F.col("teamId").cast("string")]["side"]
        scores = teams.join(match, "matchId").join(headers, "matchId", "left").select(
            "matchId", F.col("header.label").alias("label"), "teamId", F.when(side.isin("home", "away"), side).alias("side"),
            (F.col("goals") + F.col("all_own") - F.col("own")).alias("score"),
        )
        K.write_batch(scores, f"{out}/scores", batch_id)
        records.unpersist()

    return K.for_each_batch(lines, write, checkpoint, once)


def read_scoreboard(spark: SparkSession, out: str) -> DataFrame:
    """The current score of every team in every match: ``matchId, label, teamId, side, score``."""
    log = K.read_log(spark, f"{out}/scores", f"matchId long, label string, teamId long, side string, score long, {K.BATCH} long")
    return K.latest(log, ["matchId", "teamId"]).select("matchId", "label", "teamId", "side", "score")


def _run(spark: SparkSession, base: str, job) -> str:
    folder = run_dir(spark, job.__name__)
    K.run_available(job(read_table_stream(spark, base, "feed_lines"), f"{folder}/out", f"{folder}/checkpoint", once=True))
    return f"{folder}/out"


def stream_events_with_header_query(spark: SparkSession, base: str) -> DataFrame:
    return read_events_with_header(spark, _run(spark, base, events_with_header_job))


def live_scoreboard_query(spark: SparkSession, base: str) -> DataFrame:
    return read_scoreboard(spark, _run(spark, base, scoreboard_job))
