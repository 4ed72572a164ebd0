"""Readers for data as it lies on disk: CSV dimensions, the feed's text files and the folders of scheduler runs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlog.sources.config import flatten_worker_config
from pitchlog.sources.tables import PLAYERS, TEAMS, WORKER

#: Stands for an empty field while a CSV file is read, so that empty text in quotes is not taken for null.
_NULL = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header line, typed by ``schema``.

    An empty field is null and a pair of quotes is empty text. Quoted text may hold commas, line breaks and
    doubled quotes, and keeps its outer spaces. A header that does not match the schema is an error.
    Because of the line breaks a file is read by one task, so large tables need several files.
    """
    return (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, escape='"', nullValue=_NULL, emptyValue="", enforceSchema=False)
        .csv(path)
    )


def squads(players: DataFrame, teams: DataFrame) -> DataFrame:
    """All players with the name of their current team in ``teamName``, null without one."""
    names = teams.select(F.col("teamId").alias("currentTeamId"), F.col("name").alias("teamName"))
    return players.join(names, "currentTeamId", "left").select(*players.columns, "teamName")


def load_squads(spark: SparkSession, players_path: str, teams_path: str) -> DataFrame:
    """``squads`` from the CSV files of players and teams."""
    return squads(read_csv(spark, players_path, PLAYERS), read_csv(spark, teams_path, TEAMS))


def read_run_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every log file below ``root``: ``run_id, source, worker_id, line_no, line``.

    Files are ``<root>/runs/<run_id>/log/master.txt`` and ``worker_<id>.txt``. A large file is
    read in several splits. A line's number is its place in its split plus the number of
    lines in the file's earlier splits, so no file is sorted or read by one task.
    """
    name = r"/runs/([^/]+)/log/(master|worker)_?(\d*)\.txt$"
    raw = spark.read.options(lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.txt").text(f"{root}/runs")
    lines = raw.where(F.col("_metadata.file_path").rlike(name)).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("path", "split")
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .select("path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    )
    return lines.join(splits, ["path", "split"]).select(
        F.url_decode(F.replace(F.regexp_extract("path", name, 1), F.lit("+"), F.lit("%2B"))).alias("run_id"),
        F.regexp_extract("path", name, 2).alias("source"),
        F.regexp_extract("path", name, 3).try_cast("int").alias("worker_id"),
        (F.col("at") + F.col("shift")).alias("line_no"),
        "line",
    )


def read_feed_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """The lines of the feed's text files below ``folder`` as a stream: ``file`` (its path in the folder) and ``value``.

    A file is read once and as a whole. ``files_per_batch`` bounds a micro-batch when the stream catches up.
    """
    lines = (
        spark.readStream.options(lineSep="\n", recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .text(folder)
        .select(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"), "value")
    )
    root = re.sub(r"^\w+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    start = F.locate(root, "path") + len(root)
    return lines.select(F.substring("path", start, F.length("path")).alias("file"), "value")


def read_run_configs(spark: SparkSession, root: str) -> DataFrame:
    """The configured workers of every run, ``run_id, worker_id, slots, port``, from ``runs/<run_id>/config.json``."""
    schema = T.StructType([T.StructField("workers", T.ArrayType(WORKER))])
    run = F.regexp_extract(F.col("_metadata.file_path"), r"/runs/([^/]+)/config\.json$", 1)
    configs = spark.read.schema(schema).json(f"{root}/runs/*/config.json", multiLine=True)
    return flatten_worker_config(configs.select(F.url_decode(F.replace(run, F.lit("+"), F.lit("%2B"))).alias("run_id"), "workers"))
