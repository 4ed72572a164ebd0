"""Batch jobs that persist query results as tables on shared storage.

Tables are Parquet folders. Clean events are appended. Upserts keep each table as a series of
versions, ``<table>/v=<n>``; a job reads the latest version, combines it
with the new rows and writes the next version, so readers never see a half
written table and a failed run leaves the previous version in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.operators import events as E
from pitchlog.operators import scheduler as S
from pitchlog.operators import shots as SHOTS
from pitchlog.operators import summaries as SUM
from pitchlog.plans import feed as FEED
from pitchlog.plans import football as FB
from pitchlog.session import run_dir
from pitchlog.sources import archives as A
from pitchlog.sources import files as FILES
from pitchlog.sources.logs import EVENT_COLUMNS as LOG_COLUMNS
from pitchlog.sources.logs import log_events, parse_logs
from pitchlog.sources.tables import PLAYERS, TEAMS, read_table
from pitchlog.streaming import sinks as K

VERSION = "v"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Writes ``df`` as a Parquet table at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _latest_version(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    try:
        t = spark.read.parquet(path)
    except AnalysisException:
        return None, 0
    top = t.agg(F.max(VERSION)).first()[0]
    if top is None:
        return None, 0
    return t.filter(F.col(VERSION) == top).drop(VERSION), int(top)


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of a versioned table."""
    df, _ = _latest_version(spark, path)
    if df is None:
        raise FileNotFoundError(path)
    return df


def _write_version(df: DataFrame, path: str, version: int) -> None:
    (
        df.withColumn(VERSION, F.lit(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(VERSION)
        .parquet(path)
    )


def merge_events(spark: SparkSession, rows: DataFrame, path: str, folder: Column | None = None) -> int:
    """Appends the distinct event ``rows`` that the table at ``path`` does not hold yet; a rerun adds none.

    Rows already stored are only read for the folders that ``rows`` touch, days unless ``folder`` says otherwise, and never
    written again. Returns the number of rows added. ``streaming.football.read_events`` reads a table of match events.
    """
    column = f"{K.BATCH} long"
    last = K.read_log(spark, path, column).agg(F.max(K.BATCH)).first()[0]
    run = 0 if last is None else last + 1
    K.store_new_rows(rows, run, path, K.by_day("event_time") if folder is None else folder)
    return K.read_log(spark, path, column).where(F.col(K.BATCH) == run).count()


def upsert(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str], newer: str | None = None) -> None:
    """Upserts ``rows`` by ``keys``; with ``newer`` the row with the larger value of it wins."""
    current, version = _latest_version(spark, path)
    if current is None:
        merged = rows
    elif newer is None:
        merged = current.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)
    else:
        both = current.withColumn("_new", F.lit(1)).unionByName(rows.withColumn("_new", F.lit(2)))
        values = [c for c in rows.columns if c not in keys]
        best = both.groupBy(*keys).agg(F.max(F.struct(F.col(newer).alias("_order"), F.col("_new"), *values)).alias("_b"))
        merged = best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in values]).select(*rows.columns)
    _write_version(merged, path, version + 1)


# -- jobs over the stored tables --------------------------------------------------


def clean_events_job(spark: SparkSession, base: str, out: str) -> int:
    """Merges match events into a clean events table, each distinct row once."""
    return merge_events(spark, read_table(spark, base, "match_events"), out)


def validate_events_job(spark: SparkSession, base: str, clean: str, quarantine: str) -> None:
    """Writes rows passing every check to ``clean`` and failing rows with reasons to ``quarantine``."""
    ok, bad = E.split_valid(
        read_table(spark, base, "match_events"), read_table(spark, base, "players"), read_table(spark, base, "teams")
    )
    write_table(ok, clean)
    write_table(bad, quarantine)


def match_dimension_job(spark: SparkSession, base: str, out: str) -> None:
    """Merges the latest header of each match into the match dimension; newer received_at wins."""
    upsert(spark, E.latest_headers(read_table(spark, base, "match_headers")), out, ["wyId"], newer="received_at")


def ratings_job(spark: SparkSession, base: str, out: str) -> None:
    """Upserts each player's folded rating; players without new matches keep their stored row."""
    upsert(spark, FB.update_player_ratings(spark, base), out, ["playerId"])


def profiles_job(spark: SparkSession, base: str, profiles: str, teams: str) -> None:
    """Writes the seeded player profiles and the teams table."""
    write_table(FB.load_player_profiles(spark, base), profiles)
    write_table(read_table(spark, base, "teams"), teams)


def refresh_profiles_job(spark: SparkSession, base: str, profiles: str) -> None:
    """Merges each player's latest contribution, performance and rating into the profile table by Id."""
    upsert(spark, FB.refresh_player_profiles(spark, base), profiles, ["Id"])


def metrics_job(spark: SparkSession, base: str, out: str) -> None:
    """Writes the per-(match, player) metrics table."""
    write_table(FB.match_player_metrics(spark, base), out)


def archives_job(spark: SparkSession, base: str, out: str, quarantine: str) -> None:
    """Writes archive elements, and the names of archives that are not JSON arrays to a quarantine."""
    rows, bad = A.split_archives(read_table(spark, base, "event_archives"))
    write_table(rows, out)
    write_table(bad, quarantine)


def replay_feed_job(spark: SparkSession, base: str, out: str, report: str) -> None:
    """Writes each round's replayed feed as lines of JSON records in seq order, one folder per round.

    The lines are those of a live feed: ``sources.feed.parse_records`` reads them. Files in order of their
    names hold a round in order, however many there are.
    """
    feed, bad = FEED.replay_feed(read_table(spark, base, "event_archives"))
    (
        feed.repartitionByRange("round", "seq")
        .sortWithinPartitions("round", "seq")
        # A record may be spread over several lines in its archive. No text in JSON holds a bare line break.
        .select("round", F.regexp_replace("value", r"[\r\n]+", " ").alias("value"))
        .write.mode("overwrite")
        .partitionBy("round")
        .text(out)
    )
    write_table(bad, report)


def event_history_job(events: DataFrame, lines: DataFrame, archives: DataFrame, out: str, report: str) -> int:
    """Adds all events of a match event table, feed lines and archives to the history at ``out``.

    Each event is stored once for each kind of source that holds it, so a rerun adds no rows. Returns the number of
    rows added. ``plans.feed.read_event_history`` reads the table. ``report`` lists the archives that are not JSON arrays.
    """
    found, bad = FEED.sourced_events(events, lines, archives)
    write_table(bad, report)
    folder = F.coalesce(F.pmod("matchId", F.lit(FEED.HISTORY_FOLDERS)), F.lit(0)).cast("int")
    return merge_events(events.sparkSession, found, out, folder)


def latency_summaries_job(lines: DataFrame, out: str) -> None:
    """Stores small latency summaries of the runs whose log ``lines`` are given; a run given again replaces its own.

    ``operators.summaries.latency_report`` makes its report from the summaries at ``out`` alone.
    """
    latency = S.task_latency(log_events(lines, [S.RECEIVED, S.FINISHED], "worker"))
    last = K.read_log(lines.sparkSession, out, f"{K.BATCH} long").agg(F.max(K.BATCH)).first()[0]
    K.write_batch(SUM.latency_summaries(latency), out, 0 if last is None else last + 1)


def goal_chance_job(events: DataFrame, out: str) -> None:
    """Fits how likely a shot is to score to distinct ``events``, and writes the model to ``out`` as one row ``a, b, c``."""
    model = SHOTS.fit_goal_chance(SHOTS.shots(events))
    write_table(events.sparkSession.createDataFrame([model], "a double, b double, c double"), out)


def read_latency_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The current summary of every run, ``run_id, months``."""
    return K.latest(K.read_log(spark, path, f"{SUM.SUMMARIES}, {K.BATCH} long"), ["run_id"])


def log_ingest_batch_job(spark: SparkSession, base: str, out: str, quarantine: str) -> None:
    """Writes the typed log event table of all runs and quarantines invalid lines."""
    events, bad = parse_logs(read_table(spark, base, "log_lines"))
    write_table(events.select(*LOG_COLUMNS), out, partition_by=("run_id",))
    write_table(bad, quarantine)


def run_folders_job(spark: SparkSession, root: str, lines: str, workers: str) -> None:
    """Writes the log lines and the configured workers of all run folders below ``root``."""
    write_table(FILES.read_run_logs(spark, root), lines)
    write_table(FILES.read_run_configs(spark, root), workers)


def squads_job(spark: SparkSession, players_csv: str, teams_csv: str, players: str, teams: str) -> None:
    """Writes the player and team tables from their CSV files."""
    write_table(FILES.read_csv(spark, players_csv, PLAYERS), players)
    write_table(FILES.read_csv(spark, teams_csv, TEAMS), teams)


def build_event_history(spark: SparkSession, base: str) -> DataFrame:
    """One history of all events in the match event table, the live feed and the archives, without repeats."""
    out = run_dir(spark, "event-history")
    event_history_job(*(read_table(spark, base, t) for t in ("match_events", "feed_lines", "event_archives")), f"{out}/events", f"{out}/invalid")
    return FEED.read_event_history(spark, f"{out}/events")


def latency_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Task latency percentiles for each month and overall, read from stored summaries of the runs."""
    out = run_dir(spark, "latency-summaries")
    latency_summaries_job(read_table(spark, base, "log_lines"), out)
    return SUM.latency_report(read_latency_summaries(spark, out))


def expected_goals(spark: SparkSession, base: str) -> DataFrame:
    """Every player's goals beside what their shots were worth, by a model fitted to all shots and stored."""
    events, out = E.dedupe_events(read_table(spark, base, "match_events")), run_dir(spark, "goal-chance")
    goal_chance_job(events, out)
    return SHOTS.expected_goals(SHOTS.shots(events), SHOTS.GoalChance(*spark.read.parquet(out).select("a", "b", "c").first()))
