"""Parsing of the live match feed: one JSON record per line.

A line is a record when it parses as one JSON object and nothing else. Records
with the key ``eventId`` are events and records with ``competitionId`` are match
headers; a record with both keys is both, and records with neither
(heartbeats) are dropped. Lines that are not JSON objects, blank lines
included, go to a quarantine.

A value of an unexpected type nulls only its own field. Numbers in quotes are
text and so null, and fields of nested objects play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlog.functions.time import utc_timestamp
from pitchlog.sources.tables import TAGS

_NUMBERS = ("id", "matchId", "playerId", "teamId", "eventId", "subEventId", "wyId", "competitionId", "seasonId", "gameweek")
_TEXTS = ("matchPeriod", "eventSec", "eventName", "subEventName", "tags", "dateutc", "label", "status")
RECORD = T.StructType([*(T.StructField(f, T.LongType()) for f in _NUMBERS), *(T.StructField(f, T.StringType()) for f in _TEXTS)])

EVENT_COLUMNS = [
    "id", "matchId", "playerId", "teamId", "eventId", "subEventId", "matchPeriod", "eventSec",
    "eventName", "subEventName", "tag_ids",
]
HEADER_COLUMNS = ["wyId", "competitionId", "seasonId", "gameweek", "dateutc", "label", "status"]


def parse_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``is_record``, ``is_event``, ``is_header`` and the record's own fields in ``_r``.

    Spark's parser reads one object and ignores what follows it. As the only element of an
    array, the same text is valid just when nothing does.
    """
    alone = F.from_json(F.concat(F.lit("["), F.col(value), F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    keys = F.when(F.size(alone) == 1, F.json_object_keys(alone[0]))
    return lines.withColumns({"_keys": keys, "_r": F.from_json(F.col(value), RECORD)}).withColumns(
        {
            "is_record": F.col("_keys").isNotNull(),
            "is_event": F.coalesce(F.array_contains("_keys", "eventId"), F.lit(False)),
            "is_header": F.coalesce(F.array_contains("_keys", "competitionId"), F.lit(False)),
        }
    )


def event_fields() -> list[Column]:
    """Typed event columns from a parsed record."""
    r = F.col("_r")
    tags = F.from_json(r["tags"], TAGS)
    return [
        r["id"].alias("id"),
        r["matchId"].alias("matchId"),
        r["playerId"].alias("playerId"),
        r["teamId"].alias("teamId"),
        r["eventId"].try_cast("int").alias("eventId"),
        r["subEventId"].try_cast("int").alias("subEventId"),
        r["matchPeriod"].alias("matchPeriod"),
        r["eventSec"].try_cast("double").alias("eventSec"),
        r["eventName"].alias("eventName"),
        r["subEventName"].alias("subEventName"),
        F.coalesce(F.transform(tags, lambda t: t["id"]), F.array().cast("array<int>")).alias("tag_ids"),
    ]


def header_fields() -> list[Column]:
    """Typed match header columns from a parsed record."""
    r = F.col("_r")
    return [
        r["wyId"].alias("wyId"),
        r["competitionId"].alias("competitionId"),
        r["seasonId"].alias("seasonId"),
        r["gameweek"].try_cast("int").alias("gameweek"),
        utc_timestamp(r["dateutc"], "yyyy-MM-dd HH:mm:ss").alias("dateutc"),
        r["label"].alias("label"),
        r["status"].alias("status"),
    ]


def split_feed(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no", "received_at")) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed events, typed headers, quarantined lines) of raw feed lines."""
    parsed = parse_records(lines)
    events = parsed.filter("is_event").select(*keep, *event_fields())
    headers = parsed.filter("is_header").select(*keep, *header_fields())
    bad = parsed.filter(~F.col("is_record")).select(*keep, "value")
    return events, headers, bad


def feed_events(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no", "received_at")) -> DataFrame:
    """Typed event rows of raw feed lines; other lines are skipped."""
    return parse_records(lines).filter("is_event").select(*keep, *event_fields())
