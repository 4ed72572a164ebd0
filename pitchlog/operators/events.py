"""Cleaning, filtering, validation and reconciliation of match events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.functions import codes as C
from pitchlog.functions.tags import all_tags, no_tags
from pitchlog.functions.time import seconds_between

LATE_AFTER_S = 600.0


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per distinct row; rows sharing an id but differing elsewhere all stay.

    Rows are dealt out by match first. Equal rows then lie together, and what is grouped by
    match and player afterwards needs no second shuffle.
    """
    return events.repartition("matchId").dropDuplicates()


def filter_events(
    events: DataFrame,
    event_id: int | None = None,
    sub_event_id: int | None = None,
    player_id: int | None = None,
) -> DataFrame:
    """Rows meeting every given equality; a null value never matches."""
    cond = F.lit(True)
    for column, value in (("eventId", event_id), ("subEventId", sub_event_id), ("playerId", player_id)):
        if value is not None:
            cond = cond & F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    return events.filter(cond)


def filter_tags(events: DataFrame, all_of: Iterable[int] = (), none_of: Iterable[int] = ()) -> DataFrame:
    """Rows carrying every tag of ``all_of`` and none of ``none_of``."""
    return events.filter(all_tags(list(all_of)) & no_tags(list(none_of)))


def delay_seconds() -> Column:
    return seconds_between("received_at", "event_time")


def with_reasons(events: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Adds ``reasons``: the sorted distinct checks each row fails.

    Players and teams are dimensions; the joins are left joins on their keys so
    Catalyst can broadcast them when their size, known from the scan, is under
    the broadcast threshold.
    """
    p = players.select(F.col("Id").alias("_pid")).distinct()
    t = teams.select(F.col("teamId").alias("_tid")).distinct()
    df = events.join(p, F.col("playerId") == F.col("_pid"), "left").join(
        t, F.col("teamId") == F.col("_tid"), "left"
    )
    ids = F.transform("tags", lambda x: x["id"])
    checks = [
        F.when(F.col("eventId").isNull(), F.lit("null_event")),
        F.when(~F.col("eventId").between(C.EVENT_ID_MIN, C.EVENT_ID_MAX), F.lit("unknown_event")),
        F.when(
            ~F.coalesce(F.col("matchPeriod").isin(*C.MATCH_PERIODS), F.lit(False)), F.lit("bad_period")
        ),
        F.when((F.col("playerId") != 0) & F.col("_pid").isNull(), F.lit("unknown_player")),
        F.when(F.col("_tid").isNull(), F.lit("unknown_team")),
        F.when(
            F.coalesce(F.size(ids) != F.size(F.array_distinct(ids)), F.lit(False)), F.lit("repeated_tag")
        ),
        F.when(delay_seconds() > F.lit(LATE_AFTER_S), F.lit("late")),
    ]
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return df.withColumn("reasons", reasons).drop("_pid", "_tid")


def split_valid(events: DataFrame, players: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, failing rows with reasons) over the distinct rows."""
    checked = with_reasons(dedupe_events(events), players, teams)
    clean = checked.filter(F.size("reasons") == 0).drop("reasons")
    bad = checked.filter(F.size("reasons") > 0)
    return clean, bad


def unknown_player_events(events: DataFrame, players: DataFrame) -> DataFrame:
    """Players in events but not in the dimension, with their rows, matches and time span."""
    known = players.select(F.col("Id").alias("playerId"))
    rows = dedupe_events(events.filter(F.col("playerId") != 0)).join(known, "playerId", "left_anti")
    per_match = rows.groupBy("playerId", "matchId").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    return per_match.groupBy("playerId").agg(
        F.sum("n").alias("events"),
        F.count(F.lit(1)).alias("matches"),
        F.min("first").alias("first_event_time"),
        F.max("last").alias("last_event_time"),
    )


def matches_without_header(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Matches with events but no header, and headers without events."""
    ev = dedupe_events(events).groupBy("matchId").agg(F.count(F.lit(1)).alias("events"))
    hd = headers.groupBy(F.col("wyId").alias("matchId")).agg(F.count(F.lit(1)).alias("header_rows"))
    no_header = ev.join(hd, "matchId", "left_anti").select(
        "matchId", F.lit("no_header").alias("problem"), "events", F.lit(0).cast("long").alias("header_rows")
    )
    no_events = hd.join(ev, "matchId", "left_anti").select(
        "matchId", F.lit("no_events").alias("problem"), F.lit(0).cast("long").alias("events"), "header_rows"
    )
    return no_header.unionByName(no_events)


def _nulls_last(*cols: str) -> list[Column]:
    out = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def latest_headers(headers: DataFrame) -> DataFrame:
    """One header per wyId: the latest received; ties go to the smallest row, nulls last.

    ``versions`` counts the distinct rows of the match. A per-key
    ``min(struct)`` keeps this a single hash aggregate with a map-side partial.
    """
    cols = [c for c in headers.columns]
    key = F.struct(
        (-F.unix_micros("received_at")).alias("_neg_recv"),
        *[e.alias(f"_k{i}") for i, e in enumerate(_nulls_last(*cols))],
        *[F.col(c).alias(c) for c in cols],
    )
    best = (
        headers.dropDuplicates()
        .groupBy("wyId")
        .agg(F.min(key).alias("_best"), F.count(F.lit(1)).alias("versions"))
    )
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols], "versions")


def first_headers(headers: DataFrame) -> DataFrame:
    """One header per wyId: the earliest received; ties by venue, competitionId, status, nulls last."""
    cols = headers.columns
    key = F.struct(
        F.unix_micros("received_at").alias("_recv"),
        *[e.alias(f"_k{i}") for i, e in enumerate(_nulls_last("venue", "competitionId", "status"))],
        *[F.col(c).alias(c) for c in cols],
    )
    best = headers.groupBy("wyId").agg(F.min(key).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def events_with_header(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct events with their match's first header; events without one are kept."""
    h = first_headers(headers).select(
        F.col("wyId").alias("matchId"),
        F.lit(True).alias("has_header"),
        "competitionId",
        "seasonId",
        "venue",
        "status",
        "dateutc",
    )
    ev = dedupe_events(events).select("id", "matchId", "playerId", "eventId", "event_time")
    return ev.join(h, "matchId", "left").select(
        "id",
        "matchId",
        "playerId",
        "eventId",
        "event_time",
        F.coalesce("has_header", F.lit(False)).alias("has_header"),
        "competitionId",
        "seasonId",
        "venue",
        "status",
        "dateutc",
    )


def late_event_audit(events: DataFrame, late_after_s: float = LATE_AFTER_S) -> DataFrame:
    """Per match: distinct rows, those arriving more than ``late_after_s`` late, and the worst delay."""
    d = dedupe_events(events).withColumn("_delay", delay_seconds())
    return d.groupBy("matchId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_delay") > F.lit(late_after_s)).alias("late_events"),
        F.max("_delay").alias("max_delay_s"),
    )
