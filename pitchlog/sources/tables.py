"""Readers for the stored tables, with explicit schemas.

A table lives at ``<base>/<name>.parquet``, which may be a single file or a
folder of part files. Batch readers take the path as is; stream readers use a
glob of it because Spark's file stream source needs a folder or a pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TAGS = T.ArrayType(T.StructType([T.StructField("id", T.IntegerType())]))
POSITIONS = T.ArrayType(
    T.StructType([T.StructField("y", T.IntegerType()), T.StructField("x", T.IntegerType())])
)

MATCH_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("matchId", T.LongType()),
        T.StructField("matchPeriod", T.StringType()),
        T.StructField("eventSec", T.DoubleType()),
        T.StructField("eventId", T.IntegerType()),
        T.StructField("subEventId", T.IntegerType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("subEventName", T.StringType()),
        T.StructField("playerId", T.LongType()),
        T.StructField("teamId", T.LongType()),
        T.StructField("tags", TAGS),
        T.StructField("positions", POSITIONS),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MATCH_HEADERS = T.StructType(
    [
        T.StructField("wyId", T.LongType()),
        T.StructField("competitionId", T.LongType()),
        T.StructField("seasonId", T.LongType()),
        T.StructField("gameweek", T.IntegerType()),
        T.StructField("dateutc", T.TimestampType()),
        T.StructField("label", T.StringType()),
        T.StructField("homeTeamId", T.LongType()),
        T.StructField("awayTeamId", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PLAYERS = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("shortName", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("birthDate", T.DateType()),
        T.StructField("birthArea", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("foot", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("currentTeamId", T.LongType()),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("teamId", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("officialName", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

PRIOR_RATINGS = T.StructType(
    [
        T.StructField("playerId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("as_of", T.TimestampType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

EVENT_ARCHIVES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

WORKER = T.StructType(
    [
        T.StructField("worker_id", T.IntegerType()),
        T.StructField("slots", T.IntegerType()),
        T.StructField("port", T.IntegerType()),
    ]
)

WORKER_CONFIGS = T.StructType(
    [T.StructField("run_id", T.StringType()), T.StructField("workers", T.ArrayType(WORKER))]
)

TASK_SPEC = T.StructType(
    [T.StructField("task_id", T.StringType()), T.StructField("duration", T.IntegerType())]
)

JOB_REQUESTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("map_tasks", T.ArrayType(TASK_SPEC)),
        T.StructField("reduce_tasks", T.ArrayType(TASK_SPEC)),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "match_events": MATCH_EVENTS,
    "match_headers": MATCH_HEADERS,
    "players": PLAYERS,
    "teams": TEAMS,
    "prior_ratings": PRIOR_RATINGS,
    "feed_lines": FEED_LINES,
    "event_archives": EVENT_ARCHIVES,
    "worker_configs": WORKER_CONFIGS,
    "job_requests": JOB_REQUESTS,
    "log_lines": LOG_LINES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one stored table; known tables are read with their schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def stream_path(base: str, name: str) -> str:
    """A path the file stream source accepts for a file or a folder of parts."""
    p = table_path(base, name)
    return p[:-1] + "[" + p[-1] + "]"


def read_table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of one stored table: every file under it is read once.

    ``max_files_per_trigger`` bounds each micro-batch when a stream catches up on a large
    table. It changes how the input is cut into batches, never the result.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(base, name))
