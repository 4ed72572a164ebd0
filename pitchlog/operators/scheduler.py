"""Scheduler run analysis over the typed log event table.

Inputs are the typed events of :mod:`pitchlog.sources.logs` (one row per valid
line) and, where configured workers matter, the flattened worker
configuration. Every result is a grouped aggregate or an equi-join on
(run_id, ...) keys; per-key order questions use bucketed windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlog.functions.time import seconds_between
from pitchlog.operators.quantiles import median_stats, running_sum

RECEIVED = "TASK RECEIVED"
STARTED = "TASK STARTED"
FINISHED = "TASK FINISHED"
SENT = "TASK SENT TO"
COMPLETED = "TASK COMPLETED AT"
REQUEST = "RECEIVED JOB REQUEST"
JOB_DONE = "FINISHED EXECUTING JOB"
WORKER_UP = "WORKER HAS STARTED"

MAP_TASK = r"_M\d+$"
REDUCE_TASK = r"_R\d+$"


def _kind(events: DataFrame, kind: str, source: str | None = None) -> DataFrame:
    cond = F.col("kind") == kind
    if source:
        cond = cond & (F.col("source") == source)
    return events.filter(cond)


def _earliest(*cols: str) -> Column:
    """Order key of a log line: time, then file and line number."""
    return F.struct(F.col("ts"), F.col("path"), F.col("line_no"), *[F.col(c) for c in cols])


def task_event_times(events: DataFrame) -> DataFrame:
    """Worker receive, start and finish lines as typed events."""
    ev = events.filter(
        (F.col("source") == "worker") & F.col("kind").isin(RECEIVED, STARTED, FINISHED)
    )
    return ev.select(
        "run_id",
        "worker_id",
        "line_no",
        "ts",
        F.regexp_extract("kind", r"^TASK (\w+)$", 1).alias("event"),
        "job_id",
        "task_id",
        F.when(F.col("kind") == RECEIVED, F.col("duration")).alias("duration"),
    )


def job_arrivals(events: DataFrame) -> DataFrame:
    """Per (run_id, job_id): the earliest job request line, its lists and last-listed reduce."""
    first = (
        _kind(events, REQUEST, "master")
        .groupBy("run_id", "job_id")
        .agg(F.min(_earliest("map_task_ids", "reduce_task_ids")).alias("_r"))
    )
    return first.select(
        "run_id",
        "job_id",
        F.col("_r.ts").alias("arrival"),
        F.col("_r.map_task_ids").alias("map_task_ids"),
        F.col("_r.reduce_task_ids").alias("reduce_task_ids"),
        F.try_element_at(F.col("_r.reduce_task_ids"), F.lit(-1)).alias("last_reduce"),
    )


def task_latency(events: DataFrame) -> DataFrame:
    """Per (run_id, worker_id, task_id): latest receive, latest finish and the time between."""
    ev = events.filter((F.col("source") == "worker") & F.col("kind").isin(RECEIVED, FINISHED))
    g = ev.groupBy("run_id", "worker_id", "task_id").agg(
        F.max(F.when(F.col("kind") == RECEIVED, F.col("ts"))).alias("received"),
        F.max(F.when(F.col("kind") == FINISHED, F.col("ts"))).alias("finished"),
        F.max(F.when(F.col("kind") == RECEIVED, F.struct("ts", "line_no", "duration"))).alias("_recv"),
    )
    lat = F.when(F.col("finished") >= F.col("received"), seconds_between("finished", "received"))
    return g.select(
        "run_id",
        "worker_id",
        "task_id",
        F.substring_index("task_id", "_", 1).try_cast("bigint").alias("job_id"),
        "received",
        "finished",
        lat.alias("latency_s"),
        F.col("_recv.duration").alias("duration"),
    )


def task_finishes(events: DataFrame) -> DataFrame:
    """Per (run_id, task_id): the latest finish line in any worker file of the run."""
    return (
        _kind(events, FINISHED, "worker")
        .groupBy("run_id", "task_id")
        .agg(F.max("ts").alias("end"))
    )


def task_completions(events: DataFrame) -> DataFrame:
    """Per (run_id, task_id): the earliest completion line of the master log."""
    return (
        _kind(events, COMPLETED, "master")
        .groupBy("run_id", "task_id")
        .agg(F.min("ts").alias("completed_at"))
    )


def job_latency_last_listed(events: DataFrame) -> DataFrame:
    """Arrival to the latest finish of the job's last-listed reduce task."""
    arr = job_arrivals(events).filter(F.col("last_reduce").isNotNull())
    fin = task_finishes(events).withColumnRenamed("task_id", "last_reduce")
    return arr.join(fin, ["run_id", "last_reduce"]).select(
        "run_id", "job_id", "last_reduce", "arrival", "end",
        seconds_between("end", "arrival").alias("latency_s"),
    )


def job_latency_all_tasks(events: DataFrame) -> DataFrame:
    """Arrival to the last finish of all listed tasks, for jobs whose every task finished."""
    arr = job_arrivals(events)
    ids = F.array_distinct(F.concat("map_task_ids", "reduce_task_ids"))
    listed = arr.select("run_id", "job_id", "arrival", F.explode(ids).alias("task_id"))
    g = (
        listed.join(task_finishes(events), ["run_id", "task_id"], "left")
        .groupBy("run_id", "job_id", "arrival")
        .agg(F.count(F.lit(1)).alias("tasks"), F.count("end").alias("_done"), F.max("end").alias("end"))
    )
    return g.filter(F.col("tasks") == F.col("_done")).select(
        "run_id", "job_id", "tasks", "arrival", "end", seconds_between("end", "arrival").alias("latency_s")
    )


def latency_stats(values: DataFrame, keys: list[str], value: str, count_name: str) -> DataFrame:
    """Count, mean and exact median of ``value`` per group, from one pass over ``values``."""
    stats = median_stats(values, keys, value, count_name, "mean_s", "median_s")
    return stats.select(*keys, count_name, "mean_s", "median_s")


def _zero_fill(df: DataFrame, count_name: str) -> DataFrame:
    return df.withColumns(
        {
            count_name: F.coalesce(F.col(count_name), F.lit(0).cast("long")),
            "mean_s": F.coalesce(F.col("mean_s"), F.lit(0.0)),
            "median_s": F.coalesce(F.col("median_s"), F.lit(0.0)),
        }
    )


def worker_latency_stats(events: DataFrame, workers: DataFrame) -> DataFrame:
    """Task latency count, mean and exact median per configured worker; zeros when idle."""
    stats = latency_stats(task_latency(events), ["run_id", "worker_id"], "latency_s", "tasks")
    conf = workers.select("run_id", "worker_id").distinct()
    return _zero_fill(conf.join(stats, ["run_id", "worker_id"], "left"), "tasks").select(
        "run_id", "worker_id", "tasks", "mean_s", "median_s"
    )


def worker_utilisation(tasks: DataFrame, master: DataFrame, workers: DataFrame) -> DataFrame:
    """Share of each configured worker's slot time that its tasks used.

    ``tasks`` is the result of :func:`task_latency`. A run lasts from the first to the last
    line of its ``master`` log. A worker that was given more tasks than it has slots can exceed 1.
    """
    busy = tasks.groupBy("run_id", "worker_id").agg(F.sum("latency_s").alias("busy_s"))
    runs = master.groupBy("run_id").agg(seconds_between(F.max("ts"), F.min("ts")).alias("_length"))
    capacity = F.col("slots") * F.col("_length")
    return (
        workers.join(busy, ["run_id", "worker_id"], "left")
        .join(runs, "run_id", "left")
        .select(
            "run_id",
            "worker_id",
            "slots",
            F.coalesce("busy_s", F.lit(0.0)).alias("busy_s"),
            capacity.alias("capacity_s"),
            (F.coalesce("busy_s", F.lit(0.0)) / F.nullif(capacity, F.lit(0.0))).alias("utilisation"),
        )
    )


def job_latency_stats(events: DataFrame, workers: DataFrame) -> DataFrame:
    """Job latency (last-listed reduce) count, mean and exact median per configured run."""
    stats = latency_stats(job_latency_last_listed(events), ["run_id"], "latency_s", "jobs")
    runs = workers.select("run_id").distinct()
    return _zero_fill(runs.join(stats, "run_id", "left"), "jobs").select("run_id", "jobs", "mean_s", "median_s")


def log_latency_report(events: DataFrame, workers: DataFrame) -> DataFrame:
    """Task latency per configured worker and job latency per run, as one report."""
    tasks = worker_latency_stats(events, workers).select(
        "run_id", F.lit("task").alias("measure"), "worker_id", F.col("tasks").alias("n"), "mean_s", "median_s"
    )
    jobs = job_latency_stats(events, workers).select(
        "run_id", F.lit("job").alias("measure"), F.lit(None).cast("int").alias("worker_id"),
        F.col("jobs").alias("n"), "mean_s", "median_s",
    )
    return tasks.unionByName(jobs)


def duration_latency_profile(events: DataFrame) -> DataFrame:
    """Task latency statistics per declared duration over all runs and workers."""
    lat = task_latency(events).filter(F.col("latency_s").isNotNull())
    stats = median_stats(lat, ["duration"], "latency_s", "tasks", "mean_s", "median_s")
    return stats.select("duration", "tasks", "mean_s", "median_s", F.col("min").alias("min_s"), F.col("max").alias("max_s"))


def approx_latency_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 task latency per worker of each run."""
    lat = task_latency(events).filter(F.col("latency_s").isNotNull())
    q = F.percentile_approx("latency_s", [0.5, 0.9, 0.99], accuracy)
    return lat.groupBy("run_id", "worker_id").agg(F.count(F.lit(1)).alias("tasks"), q.alias("_q")).select(
        "run_id", "worker_id", "tasks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def master_job_latency(events: DataFrame) -> DataFrame:
    """Request arrival to the job-finished line of the master log."""
    arr = _kind(events, REQUEST, "master").groupBy("run_id", "job_id").agg(F.min("ts").alias("arrival"))
    fin = _kind(events, JOB_DONE, "master").groupBy("run_id", "job_id").agg(F.min("ts").alias("finished"))
    return arr.join(fin, ["run_id", "job_id"]).select(
        "run_id", "job_id", "arrival", "finished", seconds_between("finished", "arrival").alias("latency_s")
    )


def run_throughput(events: DataFrame) -> DataFrame:
    """Length of each run from its master log, with job and task throughput."""
    m = events.filter(F.col("source") == "master")
    g = m.groupBy("run_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(F.when(F.col("kind") == REQUEST, F.col("job_id"))).alias("jobs"),
        F.count_distinct(F.when(F.col("kind") == SENT, F.col("task_id"))).alias("tasks"),
    )
    length = seconds_between("last_ts", "first_ts")
    return g.withColumn("length_s", length).select(
        "run_id", "first_ts", "last_ts", "length_s", "jobs", "tasks",
        F.when(F.col("length_s") != 0, F.col("jobs") / F.col("length_s")).alias("jobs_per_s"),
        F.when(F.col("length_s") != 0, F.col("tasks") / F.col("length_s")).alias("tasks_per_s"),
    )


def first_dispatch(events: DataFrame) -> DataFrame:
    """Per (run_id, task_id): the earliest dispatch line's time and worker."""
    d = _kind(events, SENT, "master").groupBy("run_id", "task_id").agg(F.min(_earliest("worker_id")).alias("_d"))
    return d.select("run_id", "task_id", F.col("_d.worker_id").alias("worker_id"), F.col("_d.ts").alias("sent_at"))


def task_dispatch_delay(events: DataFrame) -> DataFrame:
    """Dispatch line to the chosen worker's first receive line, in seconds."""
    recv = (
        _kind(events, RECEIVED, "worker")
        .groupBy("run_id", "worker_id", "task_id")
        .agg(F.min("ts").alias("received_at"))
    )
    return first_dispatch(events).join(recv, ["run_id", "worker_id", "task_id"]).select(
        "run_id", "task_id", "worker_id", "sent_at", "received_at",
        seconds_between("received_at", "sent_at").alias("delay_s"),
    )


def task_run_time(events: DataFrame) -> DataFrame:
    """Start to finish on the worker, beside the declared duration of the latest receive."""
    ev = events.filter((F.col("source") == "worker") & F.col("kind").isin(RECEIVED, STARTED, FINISHED))
    is_recv = F.col("kind") == RECEIVED
    g = ev.groupBy("run_id", "worker_id", "task_id").agg(
        F.max(F.when(F.col("kind") == STARTED, F.col("ts"))).alias("started"),
        F.max(F.when(F.col("kind") == FINISHED, F.col("ts"))).alias("finished"),
        F.max(F.when(is_recv, F.struct("ts", "line_no", "duration"))).alias("_recv"),
        F.count_if(~is_recv).alias("_sf"),
    ).filter(F.col("_sf") > 0)
    run_s = F.when(F.col("finished") >= F.col("started"), seconds_between("finished", "started"))
    return g.select(
        "run_id", "worker_id", "task_id", F.col("_recv.duration").alias("duration"), "started", "finished",
        run_s.alias("run_s"),
    ).withColumn("ratio", F.when(F.col("duration") != 0, F.col("run_s") / F.col("duration")))


def lost_tasks(events: DataFrame) -> DataFrame:
    """Dispatched tasks never finished by their worker nor completed at the master."""
    disp = first_dispatch(events)
    worker = (
        events.filter((F.col("source") == "worker") & F.col("kind").isin(RECEIVED, STARTED, FINISHED))
        .groupBy("run_id", "worker_id", "task_id")
        .agg(
            F.count_if(F.col("kind") == FINISHED).alias("_fin"),
            F.count_if(F.col("kind") == STARTED).alias("_sta"),
            F.count_if(F.col("kind") == RECEIVED).alias("_rec"),
        )
    )
    done = task_completions(events).select("run_id", "task_id")
    d = disp.join(done, ["run_id", "task_id"], "left_anti").join(worker, ["run_id", "worker_id", "task_id"], "left")
    state = (
        F.when(F.col("_sta") > 0, F.lit("started")).when(F.col("_rec") > 0, F.lit("received")).otherwise(F.lit("sent"))
    )
    return d.filter(F.coalesce(F.col("_fin"), F.lit(0)) == 0).select(
        "run_id", "task_id", "worker_id", "sent_at", state.alias("last_state")
    )


def job_progress(events: DataFrame) -> DataFrame:
    """Per requested job: completed and outstanding tasks, map-stage end, job end and logged finish."""
    arr = job_arrivals(events)
    ids = F.array_distinct(F.concat("map_task_ids", "reduce_task_ids"))
    listed = arr.select("run_id", "job_id", F.explode(ids).alias("task_id")).withColumn(
        "_map", F.col("task_id").rlike(MAP_TASK)
    )
    comp = listed.join(task_completions(events), ["run_id", "task_id"], "left")
    g = comp.groupBy("run_id", "job_id").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.count("completed_at").alias("completed"),
        F.count_if(F.col("_map")).alias("_maps"),
        F.count_if(F.col("_map") & F.col("completed_at").isNotNull()).alias("_maps_done"),
        F.max(F.when(F.col("_map"), F.col("completed_at"))).alias("_maps_end"),
        F.max("completed_at").alias("_end"),
    )
    fin = _kind(events, JOB_DONE, "master").groupBy("run_id", "job_id").agg(F.min("ts").alias("finished_logged_at"))
    g = arr.select("run_id", "job_id").join(g, ["run_id", "job_id"], "left").join(fin, ["run_id", "job_id"], "left")
    total = F.coalesce(F.col("total_tasks"), F.lit(0).cast("long"))
    completed = F.coalesce(F.col("completed"), F.lit(0).cast("long"))
    return g.select(
        "run_id",
        "job_id",
        total.alias("total_tasks"),
        completed.alias("completed"),
        (total - completed).alias("outstanding"),
        F.when(F.col("_maps") == F.col("_maps_done"), F.col("_maps_end")).alias("maps_done_at"),
        F.when(total == completed, F.col("_end")).alias("job_done_at"),
        "finished_logged_at",
    )


def reduce_release_delay(events: DataFrame) -> DataFrame:
    """Gap between a job's map stage completing and its first reduce dispatch."""
    prog = job_progress(events).filter(F.col("maps_done_at").isNotNull()).select("run_id", "job_id", "maps_done_at")
    arr = job_arrivals(events)
    reduces = arr.select("run_id", "job_id", F.explode(F.array_distinct("reduce_task_ids")).alias("task_id"))
    sent = _kind(events, SENT, "master").groupBy("run_id", "task_id").agg(F.min("ts").alias("_sent"))
    first = reduces.join(sent, ["run_id", "task_id"]).groupBy("run_id", "job_id").agg(
        F.min("_sent").alias("first_reduce_sent")
    )
    return prog.join(first, ["run_id", "job_id"]).select(
        "run_id", "job_id", "maps_done_at", "first_reduce_sent",
        seconds_between("first_reduce_sent", "maps_done_at").alias("delay_s"),
    )


def worker_task_counts(events: DataFrame, workers: DataFrame) -> DataFrame:
    """Per configured worker: distinct tasks dispatched (maps, reduces), received and finished."""
    sent = (
        _kind(events, SENT, "master").select("run_id", "worker_id", "task_id").distinct()
        .groupBy("run_id", "worker_id")
        .agg(
            F.count(F.lit(1)).alias("dispatched"),
            F.count_if(F.col("task_id").rlike(MAP_TASK)).alias("maps"),
            F.count_if(F.col("task_id").rlike(REDUCE_TASK)).alias("reduces"),
        )
    )
    wk = (
        events.filter((F.col("source") == "worker") & F.col("kind").isin(RECEIVED, FINISHED))
        .select("run_id", "worker_id", "task_id", "kind").distinct()
        .groupBy("run_id", "worker_id")
        .agg(
            F.count_if(F.col("kind") == RECEIVED).alias("received"),
            F.count_if(F.col("kind") == FINISHED).alias("finished"),
        )
    )
    conf = workers.select("run_id", "worker_id").distinct()
    out = conf.join(sent, ["run_id", "worker_id"], "left").join(wk, ["run_id", "worker_id"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "run_id", "worker_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("dispatched", "maps", "reduces", "received", "finished")],
    )


def slot_changes(events: DataFrame) -> DataFrame:
    """Dispatches (-1) and first completions per (run, worker, task) (+1)."""
    disp = _kind(events, SENT, "master").select(
        "run_id", "worker_id", "ts", "task_id", F.lit(-1).alias("delta")
    )
    comp = (
        _kind(events, COMPLETED, "master")
        .groupBy("run_id", "worker_id", "task_id")
        .agg(F.min("ts").alias("ts"))
        .select("run_id", "worker_id", "ts", "task_id", F.lit(1).alias("delta"))
    )
    return disp.unionByName(comp)


def slot_occupancy(events: DataFrame, workers: DataFrame, bucket: str = "hour") -> DataFrame:
    """Free slots of each worker after every dispatch and completion.

    The running sum is bucketed by ``bucket`` of the event time, so a busy
    worker's history is not sorted in one task.
    """
    conf = workers.groupBy("run_id", "worker_id").agg(F.first("slots").alias("_slots"))
    changes = slot_changes(events)
    run = running_sum(
        changes, ["run_id", "worker_id"], ["ts", "delta", "task_id"], "delta",
        F.date_trunc(bucket, F.col("ts")), "_sum",
    )
    return run.join(conf, ["run_id", "worker_id"], "left").select(
        "run_id", "worker_id", "ts", "task_id", "delta",
        (F.coalesce(F.col("_slots"), F.lit(0)) + F.col("_sum")).cast("int").alias("free_slots"),
    )


def peak_slot_use(events: DataFrame, workers: DataFrame, bucket: str = "hour") -> DataFrame:
    """Per configured worker: most tasks held at once and whether that exceeded its slots."""
    changes = slot_changes(events)
    run = running_sum(
        changes, ["run_id", "worker_id"], ["ts", "delta", "task_id"], "delta",
        F.date_trunc(bucket, F.col("ts")), "_sum",
    )
    g = run.groupBy("run_id", "worker_id").agg(
        F.max(-F.col("_sum")).alias("_peak"), F.count_if(F.col("delta") == -1).alias("_disp")
    )
    conf = workers.select("run_id", "worker_id", "slots")
    out = conf.join(g, ["run_id", "worker_id"], "left")
    peak = F.coalesce(F.col("_peak"), F.lit(0)).cast("int")
    return out.select(
        "run_id", "worker_id", "slots",
        F.coalesce(F.col("_disp"), F.lit(0).cast("long")).alias("dispatched"),
        peak.alias("peak_in_use"),
        (F.col("slots") - peak).alias("min_free"),
        (peak > F.col("slots")).alias("over_subscribed"),
    )


def config_mismatch(events: DataFrame, workers: DataFrame) -> DataFrame:
    """Configured workers whose logged start differs, never started, or started unconfigured."""
    logged = (
        _kind(events, WORKER_UP, "worker")
        .groupBy("run_id", "worker_id")
        .agg(F.min(_earliest("slots", "port")).alias("_w"))
        .select("run_id", "worker_id", F.col("_w.slots").alias("logged_slots"), F.col("_w.port").alias("logged_port"), F.lit(True).alias("_in_log"))
    )
    conf = workers.select(
        "run_id", "worker_id", F.col("slots").alias("config_slots"), F.col("port").alias("config_port"),
        F.lit(True).alias("_in_conf"),
    )
    both = conf.join(logged, ["run_id", "worker_id"], "full")
    differs = ~F.col("config_slots").eqNullSafe(F.col("logged_slots")) | ~F.col("config_port").eqNullSafe(F.col("logged_port"))
    problem = (
        F.when(F.col("_in_log").isNull(), F.lit("not_started"))
        .when(F.col("_in_conf").isNull(), F.lit("not_configured"))
        .when(differs, F.lit("differs"))
    )
    return both.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        "run_id", "worker_id", "problem", "config_slots", "config_port", "logged_slots", "logged_port"
    )


def repeated_log_records(events: DataFrame) -> DataFrame:
    """Per run: tasks received twice, completed twice, or finished without a receive."""
    runs = events.select("run_id").distinct()
    wk = (
        events.filter((F.col("source") == "worker") & F.col("kind").isin(RECEIVED, FINISHED))
        .groupBy("run_id", "worker_id", "task_id")
        .agg(F.count_if(F.col("kind") == RECEIVED).alias("_r"), F.count_if(F.col("kind") == FINISHED).alias("_f"))
        .groupBy("run_id")
        .agg(
            F.count_if(F.col("_r") > 1).alias("repeat_receives"),
            F.count_if((F.col("_f") > 0) & (F.col("_r") == 0)).alias("finish_without_receive"),
        )
    )
    comp = (
        _kind(events, COMPLETED, "master")
        .groupBy("run_id", "worker_id", "task_id")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("run_id")
        .agg(F.count_if(F.col("_c") > 1).alias("repeat_completions"))
    )
    zero = F.lit(0).cast("long")
    return runs.join(wk, "run_id", "left").join(comp, "run_id", "left").select(
        "run_id",
        F.coalesce("repeat_receives", zero).alias("repeat_receives"),
        F.coalesce("repeat_completions", zero).alias("repeat_completions"),
        F.coalesce("finish_without_receive", zero).alias("finish_without_receive"),
    )


def log_line_quality(tagged: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Per file: lines, valid and invalid counts, time span, and valid lines out of time order.

    ``tagged`` is the output of :func:`pitchlog.sources.logs.tag_lines`. A
    valid line is out of order when its time is earlier than that of the
    nearest preceding valid line. Files are cut into chunks of ``chunk_lines``
    lines. Inside a chunk a window finds each line's preceding valid time;
    each chunk is then summarised (counts, first and last valid line), and the
    first valid line of a chunk is compared with the last valid line of the
    chunks before it, read from those summaries. The lines are read once and
    no long file is sorted in one task.
    """
    ts_valid = F.when(F.col("valid"), F.col("ts"))
    local = Window.partitionBy("path", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    lines = tagged.select("path", "line_no", "valid", ts_valid.alias("_tv")).withColumns(
        {"_chunk": F.floor(F.col("line_no") / F.lit(chunk_lines))}
    ).withColumn("_prev", F.last("_tv", ignorenulls=True).over(local))
    chunks = lines.groupBy("path", "_chunk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("valid").alias("valid"),
        F.min("_tv").alias("first_ts"),
        F.max("_tv").alias("last_ts"),
        F.count_if(F.col("valid") & (F.col("_tv") < F.col("_prev"))).alias("_local_ooo"),
        F.min(F.when(F.col("valid"), F.struct("line_no", "_tv"))).alias("_first"),
        F.max(F.when(F.col("valid"), F.struct("line_no", "_tv"))).alias("_last"),
    )
    before = Window.partitionBy("path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_carry", F.last(F.col("_last._tv"), ignorenulls=True).over(before))
    return chunks.groupBy("path").agg(
        F.sum("lines").alias("lines"),
        F.sum("valid").alias("valid"),
        (F.sum("lines") - F.sum("valid")).alias("invalid"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        (F.sum("_local_ooo") + F.count_if(F.col("_first._tv") < F.col("_carry"))).alias("out_of_order"),
    )
