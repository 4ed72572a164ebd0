"""Structured Streaming jobs over scheduler logs.

Log lines are parsed by the same column expressions as the batch table
(:mod:`pitchlog.sources.logs`), so stream and batch agree line for line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from pitchlog.functions.time import seconds_between
from pitchlog.session import run_dir
from pitchlog.sources.config import flatten_worker_config
from pitchlog.sources.logs import EVENT_COLUMNS, log_events, tag_lines, typed_events
from pitchlog.sources.tables import LOG_LINES, read_table, read_table_stream
from pitchlog.streaming import sinks as K


def log_ingest_job(lines: DataFrame, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Typed log events to ``out/events`` and invalid lines to ``out/quarantine``, each batch once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_lines(batch).persist()
        K.write_batch(typed_events(tagged).select(*EVENT_COLUMNS), f"{out}/events", batch_id)
        K.write_batch(tagged.filter(~F.col("valid")).select("path", "line_no", "line"), f"{out}/quarantine", batch_id)
        tagged.unpersist()

    return K.for_each_batch(lines, write, checkpoint, once)


def read_log_events(spark: SparkSession, out: str) -> DataFrame:
    """The typed events stored so far."""
    return K.read_log(spark, f"{out}/events", log_events(spark.createDataFrame([], LOG_LINES)).schema).select(*EVENT_COLUMNS)


_TASK = ("run_id", "worker_id", "task_id")


def task_latency_job(lines: DataFrame, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Appends each micro-batch's latest receive and finish per (run, worker, task)."""
    ev = log_events(lines, ["TASK RECEIVED", "TASK FINISHED"], "worker")

    def write(batch: DataFrame, batch_id: int) -> None:
        times = batch.groupBy(*_TASK).agg(
            F.max(F.when(F.col("kind") == "TASK RECEIVED", F.col("ts"))).alias("received"),
            F.max(F.when(F.col("kind") == "TASK FINISHED", F.col("ts"))).alias("finished"),
        )
        K.write_batch(times, out, batch_id)

    return K.for_each_batch(ev, write, checkpoint, once)


def read_task_latency(spark: SparkSession, out: str) -> DataFrame:
    """Latency of every task whose last receive and last finish have both been seen, in that order."""
    schema = "run_id string, worker_id int, task_id string, received timestamp, finished timestamp, batch_id long"
    t = K.read_log(spark, out, schema).groupBy(*_TASK).agg(F.max("received").alias("received"), F.max("finished").alias("finished"))
    return t.filter(F.col("finished") >= F.col("received")).select(
        *_TASK, "received", "finished", seconds_between("finished", "received").alias("latency_s")
    )


#: Folders of the tasks seen. A batch reads only those of its own runs.
_RUN_PARTS = 16
_USED = "run_id string, worker_id int, dispatched long, completed long"


def free_slots_job(lines: DataFrame, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Keeps ``out/workers``, the tasks sent to and completed by each worker, current with every micro-batch.

    Dispatches add up; a task counts as completed once, however often that is logged.
    """
    ev = log_events(lines, ["TASK SENT TO", "TASK COMPLETED AT"], "master").select(*_TASK, "kind")
    part = F.pmod(F.xxhash64("run_id"), F.lit(_RUN_PARTS)).cast("int").alias("part")

    def write(batch: DataFrame, batch_id: int) -> None:
        tasks = batch.groupBy(*_TASK).agg(
            F.count_if(F.col("kind") == "TASK SENT TO").alias("dispatched"),
            F.max((F.col("kind") == "TASK COMPLETED AT").cast("long")).alias("completed"),
        )
        K.write_batch(tasks.withColumn("part", part), f"{out}/tasks", batch_id, ["part"])
        touched = batch.select("run_id", "worker_id").distinct()
        parts = [r[0] for r in touched.select(part).distinct().collect()]
        seen = K.read_log(batch.sparkSession, f"{out}/tasks").where((F.col(K.BATCH) <= batch_id) & F.col("part").isin(parts))
        by_task = seen.join(touched, ["run_id", "worker_id"], "left_semi").groupBy(*_TASK)
        used = by_task.agg(F.sum("dispatched").alias("d"), F.max("completed").alias("c")).groupBy("run_id", "worker_id")
        K.write_batch(used.agg(F.sum("d").alias("dispatched"), F.sum("c").alias("completed")), f"{out}/workers", batch_id)

    return K.for_each_batch(ev, write, checkpoint, once)


def read_free_slots(spark: SparkSession, out: str, workers: DataFrame) -> DataFrame:
    """Every configured worker's free slots, its full capacity when no line named it."""
    used = K.latest(K.read_log(spark, f"{out}/workers", f"{_USED}, {K.BATCH} long"), ["run_id", "worker_id"])
    d, c = (F.coalesce(x, F.lit(0).cast("long")) for x in ("dispatched", "completed"))
    return workers.join(used, ["run_id", "worker_id"], "left").select(
        "run_id", "worker_id", "slots", d.alias("dispatched"), c.alias("completed"), (F.col("slots") - d + c).alias("free_slots")
    )


_JOB = ("run_id", "job_id")
_JOB_OUT = "run_id string, job_id bigint, tasks bigint, completed_at timestamp"
#: What is known of a job: when it was asked for, the tasks it lists, and the first completion of each task.
_KNOWN = "asked long, listed array<string>, task_ids array<string>, times array<long>"
_OPEN, _EMITTED, _EXPIRED = "open", "emitted", "expired"


def _merge(known: tuple, rows: Iterable[pd.DataFrame]) -> tuple:
    """``known`` with the earliest request and completions of more rows."""
    asked, listed, task_ids, times = known
    request = None if asked is None else (asked, list(listed))
    done = dict(zip(task_ids or [], times or []))
    for frame in rows:
        for at, task, tasks in zip(frame["at"], frame["task_id"], frame["listed"]):
            if tasks is not None:
                found = (int(at), list(tasks))
                request = found if request is None else min(request, found)
            elif at < done.get(task, at + 1):
                done[task] = int(at)
    return (*(request or (None, None)), list(done), list(done.values()))


def _track_job(patience_ms: int):
    """Follows one job over micro-batches. It comes out once, when its last listed task completes."""

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        phase, *known = state.get if state.exists else (_OPEN, None, None, [], [])
        out = lambda kind, tasks, done, facts: pd.DataFrame(
            [(kind, *key, tasks, done, *facts)], columns=["kind", *_JOB, "tasks", "done", "asked", "listed", "task_ids", "times"]
        )
        if state.hasTimedOut:
            state.update((_EXPIRED, None, None, [], []))
            yield out(_EXPIRED, None, None, known)
            return
        if phase == _EMITTED:
            return
        frames = list(frames)
        asked, listed, task_ids, times = known = _merge(known, frames)
        if phase == _EXPIRED:  # the rest of what is known lies in a table
            yield out("resumed", None, None, known)
            return
        done = dict(zip(task_ids, times))
        if listed and all(t in done for t in listed):
            state.update((_EMITTED, None, None, [], []))
            yield out(_EMITTED, len(listed), max(done[t] for t in listed), (None, None, None, None))
            return
        state.update((_OPEN, *known))
        state.setTimeoutTimestamp(int(max(f["arrived"].max() for f in frames).timestamp() * 1000) + patience_ms)

    return run


def job_completion_job(lines: DataFrame, out: str, checkpoint: str, once: bool = False, patience_s: float = 86_400) -> StreamingQuery:
    """Appends each job to ``out/jobs`` once, in the micro-batch that completes its last listed task.

    Requests and completions wait for each other in the state store, in whatever order the logs
    are read. What is known of a job without news for ``patience_s`` seconds moves to the table
    ``out/expired``, and only a mark stays in the store. If the job resumes, that table is read again.
    Patience is measured by arrival, not by log time, so no line is ever too late to count.
    """
    asked = F.col("kind") == "RECEIVED JOB REQUEST"
    ev = log_events(lines, ["RECEIVED JOB REQUEST", "TASK COMPLETED AT"], "master").select(
        *_JOB, "task_id", F.unix_micros("ts").alias("at"),
        F.when(asked, F.array_distinct(F.concat("map_task_ids", "reduce_task_ids"))).alias("listed"),
        F.current_timestamp().alias("arrived"),
    )
    followed = (
        ev.withWatermark("arrived", "0 seconds").groupBy(*_JOB)
        .applyInPandasWithState(
            _track_job(int(patience_s * 1000)), f"kind string, run_id string, job_id long, tasks long, done long, {_KNOWN}",
            f"phase string, {_KNOWN}", "append", "EventTimeTimeout",
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        jobs = batch.where(F.col("kind") == _EMITTED).select(*_JOB, "tasks", F.timestamp_micros("done").alias("completed_at"))
        K.write_batch(batch.where(F.col("kind") != _EMITTED).select(*_JOB, *_KNOWN_COLUMNS), f"{out}/expired", batch_id)
        resumed = batch.where("kind = 'resumed'").select(*_JOB)
        if not resumed.isEmpty():
            known = K.read_log(spark, f"{out}/expired").where(F.col(K.BATCH) <= batch_id).join(resumed, [*_JOB], "left_semi")
            emitted = K.read_log(spark, f"{out}/jobs", f"{_JOB_OUT}, {K.BATCH} long").where(F.col(K.BATCH) < batch_id)
            jobs = jobs.unionByName(_complete(known).join(emitted, [*_JOB], "left_anti"))
        K.write_batch(jobs, f"{out}/jobs", batch_id)

    return K.for_each_batch(followed, write, checkpoint, once)


_KNOWN_COLUMNS = ("asked", "listed", "task_ids", "times")


def _complete(known: DataFrame) -> DataFrame:
    """The jobs whose listed tasks are all complete by what several rows know together."""
    listed = (
        known.where("asked is not null").groupBy(*_JOB).agg(F.min(F.struct("asked", "listed")).alias("request"))
        .select(*_JOB, F.explode("request.listed").alias("task_id"))
    )
    done = known.select(*_JOB, F.explode(F.arrays_zip("task_ids", "times")).alias("t")).groupBy(*_JOB, F.col("t.task_ids").alias("task_id"))
    return (
        listed.join(done.agg(F.min("t.times").alias("done")), [*_JOB, "task_id"], "left").groupBy(*_JOB)
        .agg(F.count("*").alias("tasks"), F.count("done").alias("complete"), F.timestamp_micros(F.max("done")).alias("completed_at"))
        .where("tasks = complete").drop("complete")
    )


def read_completed_jobs(spark: SparkSession, out: str) -> DataFrame:
    """Jobs emitted so far, with their number of tasks and the time of the last one."""
    return K.read_log(spark, f"{out}/jobs", _JOB_OUT).select(*_JOB, "tasks", "completed_at")


def _run(spark: SparkSession, job: str, start) -> str:
    d = run_dir(spark, job)
    K.run_available(start(f"{d}/out", f"{d}/checkpoint"))
    return f"{d}/out"


def stream_log_ingest_query(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table_stream(spark, base, "log_lines")
    out = _run(spark, "stream_log_ingest", lambda o, c: log_ingest_job(lines, o, c, once=True))
    return read_log_events(spark, out)


def stream_task_latency_query(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table_stream(spark, base, "log_lines")
    out = _run(spark, "stream_task_latency", lambda o, c: task_latency_job(lines, o, c, once=True))
    return read_task_latency(spark, out)


def current_free_slots_query(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table_stream(spark, base, "log_lines")
    workers = flatten_worker_config(read_table(spark, base, "worker_configs"))
    out = _run(spark, "current_free_slots", lambda o, c: free_slots_job(lines, o, c, once=True))
    return read_free_slots(spark, out, workers)


def stream_job_completion_query(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table_stream(spark, base, "log_lines")
    out = _run(spark, "stream_job_completion", lambda o, c: job_completion_job(lines, o, c, once=True))
    return read_completed_jobs(spark, out)
