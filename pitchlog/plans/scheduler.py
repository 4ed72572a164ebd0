"""Scheduler-log queries over the stored tables: one function of (spark, base) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.operators import scheduler as S
from pitchlog.sources import config as CF
from pitchlog.sources.logs import EVENT_COLUMNS, log_events, parse_logs, tag_lines
from pitchlog.sources.tables import read_table


RECV, START, FIN = S.RECEIVED, S.STARTED, S.FINISHED
SENT, DONE, REQ, JOB_DONE = S.SENT, S.COMPLETED, S.REQUEST, S.JOB_DONE


def _events(spark: SparkSession, base: str, kinds=None, source=None) -> DataFrame:
    """Typed log events; with ``kinds`` only candidate lines of those kinds are parsed."""
    return log_events(read_table(spark, base, "log_lines"), kinds, source)


def _workers(spark: SparkSession, base: str) -> DataFrame:
    return CF.flatten_worker_config(read_table(spark, base, "worker_configs"))


def flatten_worker_config(spark: SparkSession, base: str) -> DataFrame:
    return _workers(spark, base)


def explode_job_requests(spark: SparkSession, base: str) -> DataFrame:
    return CF.explode_job_requests(read_table(spark, base, "job_requests"))


def job_task_counts(spark: SparkSession, base: str) -> DataFrame:
    return CF.job_task_counts(read_table(spark, base, "job_requests"))


def ingest_scheduler_logs(spark: SparkSession, base: str) -> DataFrame:
    events, _ = parse_logs(read_table(spark, base, "log_lines"))
    return events.select(*EVENT_COLUMNS)


def task_event_times(spark: SparkSession, base: str) -> DataFrame:
    return S.task_event_times(_events(spark, base, [RECV, START, FIN], "worker"))


def job_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return S.job_arrivals(_events(spark, base, [REQ], "master"))


def task_latency(spark: SparkSession, base: str) -> DataFrame:
    return S.task_latency(_events(spark, base, [RECV, FIN], "worker")).drop("duration")


def job_latency_last_listed(spark: SparkSession, base: str) -> DataFrame:
    return S.job_latency_last_listed(_events(spark, base, [REQ, FIN]))


def job_latency_all_tasks(spark: SparkSession, base: str) -> DataFrame:
    return S.job_latency_all_tasks(_events(spark, base, [REQ, FIN]))


def worker_latency_stats(spark: SparkSession, base: str) -> DataFrame:
    return S.worker_latency_stats(_events(spark, base, [RECV, FIN], "worker"), _workers(spark, base))


def worker_utilisation(spark: SparkSession, base: str) -> DataFrame:
    """How busy each worker was over its run, to see which runs have too few or too many workers."""
    tasks = S.task_latency(_events(spark, base, [RECV, FIN], "worker"))
    return S.worker_utilisation(tasks, _events(spark, base, source="master"), _workers(spark, base))


def job_latency_stats(spark: SparkSession, base: str) -> DataFrame:
    return S.job_latency_stats(_events(spark, base, [REQ, FIN]), _workers(spark, base))


def log_latency_report(spark: SparkSession, base: str) -> DataFrame:
    """Mean and median task latency per worker and job latency per run, in seconds.

    The typed events are built once and reused by both halves of the report.
    """
    return S.log_latency_report(_events(spark, base, [REQ, RECV, FIN]), _workers(spark, base))


def master_job_latency(spark: SparkSession, base: str) -> DataFrame:
    return S.master_job_latency(_events(spark, base, [REQ, JOB_DONE], "master"))


def run_throughput(spark: SparkSession, base: str) -> DataFrame:
    return S.run_throughput(_events(spark, base, source="master"))


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_latency_quantiles(_events(spark, base, [RECV, FIN], "worker"))


def duration_latency_profile(spark: SparkSession, base: str) -> DataFrame:
    return S.duration_latency_profile(_events(spark, base, [RECV, FIN], "worker"))


def config_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return S.config_mismatch(_events(spark, base, [S.WORKER_UP], "worker"), _workers(spark, base))


def repeated_log_records(spark: SparkSession, base: str) -> DataFrame:
    return S.repeated_log_records(_events(spark, base))


def log_line_quality(spark: SparkSession, base: str) -> DataFrame:
    return S.log_line_quality(tag_lines(read_table(spark, base, "log_lines")))


def job_progress(spark: SparkSession, base: str) -> DataFrame:
    return S.job_progress(_events(spark, base, [REQ, DONE, JOB_DONE], "master"))


def slot_occupancy(spark: SparkSession, base: str) -> DataFrame:
    return S.slot_occupancy(_events(spark, base, [SENT, DONE], "master"), _workers(spark, base))


def peak_slot_use(spark: SparkSession, base: str) -> DataFrame:
    return S.peak_slot_use(_events(spark, base, [SENT, DONE], "master"), _workers(spark, base))


def task_dispatch_delay(spark: SparkSession, base: str) -> DataFrame:
    return S.task_dispatch_delay(_events(spark, base, [SENT, RECV]))


def task_run_time(spark: SparkSession, base: str) -> DataFrame:
    return S.task_run_time(_events(spark, base, [RECV, START, FIN], "worker"))


def lost_tasks(spark: SparkSession, base: str) -> DataFrame:
    return S.lost_tasks(_events(spark, base, [SENT, DONE, RECV, START, FIN]))


def reduce_release_delay(spark: SparkSession, base: str) -> DataFrame:
    return S.reduce_release_delay(_events(spark, base, [REQ, DONE, SENT], "master"))


def worker_task_counts(spark: SparkSession, base: str) -> DataFrame:
    return S.worker_task_counts(_events(spark, base, [SENT, RECV, FIN]), _workers(spark, base))


def request_log_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Submitted requests against logged arrivals: missing on a side, or different task sets."""
    requests = read_table(spark, base, "job_requests")
    jobs = requests.select("run_id", CF.job_id_number().alias("job_id")).distinct()
    req = jobs.join(CF.request_sets(requests), ["run_id", "job_id"], "left").select(
        "run_id",
        "job_id",
        F.lit(True).alias("in_requests"),
        F.coalesce("requested_tasks", F.lit(0).cast("long")).alias("requested_tasks"),
        F.coalesce("_maps", F.array().cast("array<string>")).alias("_rm"),
        F.coalesce("_reduces", F.array().cast("array<string>")).alias("_rr"),
    )
    arr = S.job_arrivals(_events(spark, base, [REQ], "master")).select(
        "run_id",
        "job_id",
        F.lit(True).alias("in_log"),
        F.size(F.array_distinct(F.concat("map_task_ids", "reduce_task_ids"))).cast("long").alias("logged_tasks"),
        F.array_sort(F.array_distinct("map_task_ids")).alias("_lm"),
        F.array_sort(F.array_distinct("reduce_task_ids")).alias("_lr"),
    )
    both = req.join(arr, ["run_id", "job_id"], "full")
    present = F.col("in_requests").isNotNull() & F.col("in_log").isNotNull()
    match = F.when(present, (F.col("_rm") == F.col("_lm")) & (F.col("_rr") == F.col("_lr")))
    return both.select(
        "run_id",
        "job_id",
        F.coalesce("in_requests", F.lit(False)).alias("in_requests"),
        F.coalesce("in_log", F.lit(False)).alias("in_log"),
        "requested_tasks",
        "logged_tasks",
        match.alias("tasks_match"),
    )


# -- reference SQL (DuckDB, tables registered as views under their names) ----------

_LOG_PATH = r"^(?:.*/)?runs/([^/]+)/log/(master|worker_(\d+))\.txt$"
_LOG_HEADER = r"^(\d{2}/\d{2}/\d{4}, \d{2}:\d{2}:\d{2}\.\d{6})(:?\t) *([A-Z][A-Z ]*?) * = \[(.*)\]( COMPLETED)?$"
_KIND_BODY = (
    ("RECEIVED JOB REQUEST", r"job_id:\d+, map_tasks_ids:\[(?:'[^']*'(?:, '[^']*')*)?\], reduce_tasks_ids:\[(?:'[^']*'(?:, '[^']*')*)?\]"),
    ("TASK SENT TO", r"worker_id:\d+, task_id:[^,\s\]]+, job_id:\d+, duration:\d+"),
    ("TASK COMPLETED AT", r"worker_id:\d+, task_id:[^,\s\]]+"),
    ("FINISHED EXECUTING JOB", r"job_id:\d+"),
    ("CONNECTION INCOMING", r"host:[^,\s\]]+, port:\d+"),
    ("CONNECTION OUTGOING", r"host:[^,\s\]]+, port:\d+"),
    ("WORKER HAS STARTED", r"worker_id:\d+, port:\d+, slots:\d+"),
    ("TASK RECEIVED", r"job_id:\d+, task_id:[^,\s\]]+, duration:\d+"),
    ("TASK STARTED", r"job_id:\d+, task_id:[^,\s\]]+"),
    ("TASK FINISHED", r"job_id:\d+, task_id:[^,\s\]]+"),
    ("UPDATE SENT TO MASTER", r"job_id:\d+, task_id:[^,\s\]]+"),
)
_BODY_CASE = "CASE kind " + " ".join(
    "WHEN '{}' THEN regexp_full_match(body, '{}')".format(k, p.replace("'", "''")) for k, p in _KIND_BODY
) + " ELSE false END"

# Typed events of valid lines: the CTE ``ev`` shared by the log queries below.
LOG_EVENTS_CTE = f"""
WITH l AS (
  SELECT path, line_no, coalesce(line, '') AS line,
    regexp_extract(path, '{_LOG_PATH}', 1) AS run_id,
    regexp_extract(path, '{_LOG_PATH}', 2) AS file,
    TRY_CAST(nullif(regexp_extract(path, '{_LOG_PATH}', 3), '') AS INTEGER) AS file_worker
  FROM log_lines
),
h AS (
  SELECT *, regexp_extract(line, '{_LOG_HEADER}', 1) AS ts_text, regexp_extract(line, '{_LOG_HEADER}', 2) AS sep,
    regexp_extract(line, '{_LOG_HEADER}', 3) AS kind, regexp_extract(line, '{_LOG_HEADER}', 4) AS body,
    regexp_extract(line, '{_LOG_HEADER}', 5) AS done
  FROM l WHERE regexp_matches(line, '{_LOG_HEADER}')
),
ev AS (
  SELECT path, line_no, run_id, CASE WHEN file = 'master' THEN 'master' ELSE 'worker' END AS source,
    try_strptime(ts_text, '%m/%d/%Y, %H:%M:%S.%f') AS ts, kind,
    CASE WHEN file = 'master' THEN TRY_CAST(nullif(regexp_extract(body, '(?:^|, )worker_id:([^,\\]]*)', 1), '') AS INTEGER)
         ELSE file_worker END AS worker_id,
    nullif(regexp_extract(body, '(?:^|, )task_id:([^,\\]]*)', 1), '') AS task_id,
    TRY_CAST(nullif(regexp_extract(body, '(?:^|, )job_id:([^,\\]]*)', 1), '') AS BIGINT) AS job_id,
    TRY_CAST(nullif(regexp_extract(body, '(?:^|, )duration:([^,\\]]*)', 1), '') AS INTEGER) AS duration,
    TRY_CAST(nullif(regexp_extract(body, '(?:^|, )slots:([^,\\]]*)', 1), '') AS INTEGER) AS slots,
    TRY_CAST(nullif(regexp_extract(body, '(?:^|, )port:([^,\\]]*)', 1), '') AS INTEGER) AS port,
    regexp_extract_all(regexp_extract(body, 'map_tasks_ids:\\[([^\\]]*)\\]', 1), '''([^'']*)''', 1) AS map_ids,
    regexp_extract_all(regexp_extract(body, 'reduce_tasks_ids:\\[([^\\]]*)\\]', 1), '''([^'']*)''', 1) AS reduce_ids
  FROM h
  WHERE ((file = 'master' AND sep = chr(9)) OR (file LIKE 'worker%' AND sep = ':' || chr(9)))
    AND ((done = ' COMPLETED') = (kind = 'UPDATE SENT TO MASTER'))
    AND try_strptime(ts_text, '%m/%d/%Y, %H:%M:%S.%f') IS NOT NULL
    AND {_BODY_CASE}
)"""

TASK_LATENCY_SQL = LOG_EVENTS_CTE + """,
tl AS (
  SELECT run_id, worker_id, task_id,
    max(ts) FILTER (WHERE kind = 'TASK RECEIVED') AS received,
    max(ts) FILTER (WHERE kind = 'TASK FINISHED') AS finished
  FROM ev WHERE source = 'worker' AND kind IN ('TASK RECEIVED', 'TASK FINISHED')
  GROUP BY run_id, worker_id, task_id
)
SELECT run_id, worker_id, task_id, TRY_CAST(split_part(task_id, '_', 1) AS BIGINT) AS job_id, received, finished,
  CASE WHEN finished >= received THEN (epoch_us(finished) - epoch_us(received)) / 1e6 END AS latency_s
FROM tl"""

WORKER_LATENCY_STATS_SQL = LOG_EVENTS_CTE + """,
tl AS (
  SELECT run_id, worker_id, task_id,
    max(ts) FILTER (WHERE kind = 'TASK RECEIVED') AS received,
    max(ts) FILTER (WHERE kind = 'TASK FINISHED') AS finished
  FROM ev WHERE source = 'worker' AND kind IN ('TASK RECEIVED', 'TASK FINISHED')
  GROUP BY run_id, worker_id, task_id
),
lat AS (
  SELECT run_id, worker_id, (epoch_us(finished) - epoch_us(received)) / 1e6 AS s
  FROM tl WHERE finished >= received
),
st AS (SELECT run_id, worker_id, count(*) AS tasks, avg(s) AS mean_s, median(s) AS median_s FROM lat GROUP BY ALL),
conf AS (SELECT run_id, w.worker_id AS worker_id FROM (SELECT run_id, unnest(workers) AS w FROM worker_configs))
SELECT conf.run_id, conf.worker_id, coalesce(st.tasks, 0) AS tasks, coalesce(st.mean_s, 0.0) AS mean_s,
  coalesce(st.median_s, 0.0) AS median_s
FROM conf LEFT JOIN st ON st.run_id = conf.run_id AND st.worker_id = conf.worker_id"""

JOB_ARRIVALS_SQL = LOG_EVENTS_CTE + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, job_id ORDER BY ts, path, line_no) AS k
  FROM ev WHERE source = 'master' AND kind = 'RECEIVED JOB REQUEST'
)
SELECT run_id, job_id, ts AS arrival, map_ids AS map_task_ids, reduce_ids AS reduce_task_ids,
  CASE WHEN len(reduce_ids) > 0 THEN reduce_ids[-1] END AS last_reduce
FROM r WHERE k = 1"""

JOB_LATENCY_LAST_LISTED_SQL = LOG_EVENTS_CTE + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, job_id ORDER BY ts, path, line_no) AS k
  FROM ev WHERE source = 'master' AND kind = 'RECEIVED JOB REQUEST'
),
a AS (SELECT run_id, job_id, ts AS arrival, reduce_ids[-1] AS last_reduce FROM r WHERE k = 1 AND len(reduce_ids) > 0),
fin AS (SELECT run_id, task_id, max(ts) AS "end" FROM ev WHERE source = 'worker' AND kind = 'TASK FINISHED' GROUP BY ALL)
SELECT a.run_id, a.job_id, a.last_reduce, a.arrival, fin."end",
  (epoch_us(fin."end") - epoch_us(a.arrival)) / 1e6 AS latency_s
FROM a JOIN fin ON fin.run_id = a.run_id AND fin.task_id = a.last_reduce"""

MASTER_JOB_LATENCY_SQL = LOG_EVENTS_CTE + """,
a AS (SELECT run_id, job_id, min(ts) AS arrival FROM ev WHERE source = 'master' AND kind = 'RECEIVED JOB REQUEST' GROUP BY ALL),
f AS (SELECT run_id, job_id, min(ts) AS finished FROM ev WHERE source = 'master' AND kind = 'FINISHED EXECUTING JOB' GROUP BY ALL)
SELECT a.run_id, a.job_id, a.arrival, f.finished, (epoch_us(f.finished) - epoch_us(a.arrival)) / 1e6 AS latency_s
FROM a JOIN f ON a.run_id = f.run_id AND a.job_id = f.job_id"""

WORKER_TASK_COUNTS_SQL = LOG_EVENTS_CTE + """,
s AS (
  SELECT run_id, worker_id, count(DISTINCT task_id) AS dispatched,
    count(DISTINCT task_id) FILTER (WHERE regexp_matches(task_id, '_M\\d+$')) AS maps,
    count(DISTINCT task_id) FILTER (WHERE regexp_matches(task_id, '_R\\d+$')) AS reduces
  FROM ev WHERE source = 'master' AND kind = 'TASK SENT TO' GROUP BY ALL
),
w AS (
  SELECT run_id, worker_id,
    count(DISTINCT task_id) FILTER (WHERE kind = 'TASK RECEIVED') AS received,
    count(DISTINCT task_id) FILTER (WHERE kind = 'TASK FINISHED') AS finished
  FROM ev WHERE source = 'worker' GROUP BY ALL
),
conf AS (SELECT DISTINCT run_id, w.worker_id AS worker_id FROM (SELECT run_id, unnest(workers) AS w FROM worker_configs))
SELECT conf.run_id, conf.worker_id, coalesce(s.dispatched, 0) AS dispatched, coalesce(s.maps, 0) AS maps,
  coalesce(s.reduces, 0) AS reduces, coalesce(w.received, 0) AS received, coalesce(w.finished, 0) AS finished
FROM conf LEFT JOIN s USING (run_id, worker_id) LEFT JOIN w USING (run_id, worker_id)"""

_REQUESTS_CTE = """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, job_id ORDER BY ts, path, line_no) AS k
  FROM ev WHERE source = 'master' AND kind = 'RECEIVED JOB REQUEST'
),
a AS (SELECT run_id, job_id, ts AS arrival, map_ids, reduce_ids FROM r WHERE k = 1),
listed AS (SELECT DISTINCT run_id, job_id, unnest(list_concat(map_ids, reduce_ids)) AS task_id FROM a),
comp AS (SELECT run_id, task_id, min(ts) AS completed_at FROM ev
         WHERE source = 'master' AND kind = 'TASK COMPLETED AT' GROUP BY ALL)"""

LOG_LINE_QUALITY_SQL = LOG_EVENTS_CTE + """,
v AS (SELECT path, line_no, ts, lag(ts) OVER (PARTITION BY path ORDER BY line_no) AS prev FROM ev),
q AS (SELECT path, count(*) AS valid, min(ts) AS first_ts, max(ts) AS last_ts,
        count(*) FILTER (WHERE ts < prev) AS out_of_order FROM v GROUP BY path),
n AS (SELECT path, count(*) AS lines FROM log_lines GROUP BY path)
SELECT n.path, n.lines, coalesce(q.valid, 0) AS valid, n.lines - coalesce(q.valid, 0) AS invalid,
  q.first_ts, q.last_ts, coalesce(q.out_of_order, 0) AS out_of_order
FROM n LEFT JOIN q USING (path)"""

JOB_LATENCY_ALL_TASKS_SQL = LOG_EVENTS_CTE + _REQUESTS_CTE + """,
fin AS (SELECT run_id, task_id, max(ts) AS fin FROM ev WHERE source = 'worker' AND kind = 'TASK FINISHED' GROUP BY ALL),
j AS (SELECT l.run_id, l.job_id, count(*) AS tasks, count(fin.fin) AS done, max(fin.fin) AS "end"
      FROM listed l LEFT JOIN fin USING (run_id, task_id) GROUP BY ALL)
SELECT j.run_id, j.job_id, j.tasks, a.arrival, j."end", (epoch_us(j."end") - epoch_us(a.arrival)) / 1e6 AS latency_s
FROM j JOIN a USING (run_id, job_id) WHERE j.tasks = j.done"""

JOB_PROGRESS_SQL = LOG_EVENTS_CTE + _REQUESTS_CTE + """,
lc AS (SELECT l.run_id, l.job_id, l.task_id, regexp_matches(l.task_id, '_M\\d+$') AS is_map, comp.completed_at
       FROM listed l LEFT JOIN comp USING (run_id, task_id)),
g AS (SELECT run_id, job_id, count(*) AS total_tasks, count(completed_at) AS completed,
        count(*) FILTER (WHERE is_map) AS maps, count(completed_at) FILTER (WHERE is_map) AS maps_done,
        max(completed_at) FILTER (WHERE is_map) AS maps_end, max(completed_at) AS job_end
      FROM lc GROUP BY ALL),
f AS (SELECT run_id, job_id, min(ts) AS finished_logged_at FROM ev
      WHERE source = 'master' AND kind = 'FINISHED EXECUTING JOB' GROUP BY ALL)
SELECT a.run_id, a.job_id, coalesce(g.total_tasks, 0) AS total_tasks, coalesce(g.completed, 0) AS completed,
  coalesce(g.total_tasks, 0) - coalesce(g.completed, 0) AS outstanding,
  CASE WHEN coalesce(g.maps, 0) = coalesce(g.maps_done, 0) THEN g.maps_end END AS maps_done_at,
  CASE WHEN coalesce(g.total_tasks, 0) = coalesce(g.completed, 0) THEN g.job_end END AS job_done_at,
  f.finished_logged_at
FROM a LEFT JOIN g USING (run_id, job_id) LEFT JOIN f USING (run_id, job_id)"""

SLOT_OCCUPANCY_SQL = LOG_EVENTS_CTE + """,
d AS (SELECT run_id, worker_id, ts, task_id, -1 AS delta FROM ev WHERE source = 'master' AND kind = 'TASK SENT TO'
      UNION ALL
      SELECT run_id, worker_id, min(ts), task_id, 1 FROM ev WHERE source = 'master' AND kind = 'TASK COMPLETED AT'
      GROUP BY run_id, worker_id, task_id),
conf AS (SELECT run_id, w.worker_id AS worker_id, min(w.slots) AS slots
         FROM (SELECT run_id, unnest(workers) AS w FROM worker_configs) GROUP BY ALL)
SELECT d.run_id, d.worker_id, d.ts, d.task_id, d.delta,
  CAST(coalesce(conf.slots, 0) + sum(d.delta) OVER (PARTITION BY d.run_id, d.worker_id ORDER BY d.ts, d.delta, d.task_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS free_slots
FROM d LEFT JOIN conf ON conf.run_id = d.run_id AND conf.worker_id = d.worker_id"""

LOST_TASKS_SQL = LOG_EVENTS_CTE + """,
s AS (SELECT *, row_number() OVER (PARTITION BY run_id, task_id ORDER BY ts, path, line_no) AS k
      FROM ev WHERE source = 'master' AND kind = 'TASK SENT TO'),
d AS (SELECT run_id, task_id, worker_id, ts AS sent_at FROM s WHERE k = 1),
w AS (SELECT run_id, worker_id, task_id,
        count(*) FILTER (WHERE kind = 'TASK FINISHED') AS fin,
        count(*) FILTER (WHERE kind = 'TASK STARTED') AS sta,
        count(*) FILTER (WHERE kind = 'TASK RECEIVED') AS rec
      FROM ev WHERE source = 'worker' GROUP BY ALL),
c AS (SELECT DISTINCT run_id, task_id FROM ev WHERE source = 'master' AND kind = 'TASK COMPLETED AT')
SELECT d.run_id, d.task_id, d.worker_id, d.sent_at,
  CASE WHEN coalesce(w.sta, 0) > 0 THEN 'started' WHEN coalesce(w.rec, 0) > 0 THEN 'received' ELSE 'sent' END AS last_state
FROM d LEFT JOIN w USING (run_id, worker_id, task_id)
WHERE coalesce(w.fin, 0) = 0 AND NOT EXISTS (SELECT 1 FROM c WHERE c.run_id = d.run_id AND c.task_id = d.task_id)"""

RUN_THROUGHPUT_SQL = LOG_EVENTS_CTE + """,
g AS (SELECT run_id, min(ts) AS first_ts, max(ts) AS last_ts,
        count(DISTINCT job_id) FILTER (WHERE kind = 'RECEIVED JOB REQUEST') AS jobs,
        count(DISTINCT task_id) FILTER (WHERE kind = 'TASK SENT TO') AS tasks
      FROM ev WHERE source = 'master' GROUP BY run_id)
SELECT run_id, first_ts, last_ts, (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS length_s, jobs, tasks,
  CASE WHEN last_ts <> first_ts THEN jobs / ((epoch_us(last_ts) - epoch_us(first_ts)) / 1e6) END AS jobs_per_s,
  CASE WHEN last_ts <> first_ts THEN tasks / ((epoch_us(last_ts) - epoch_us(first_ts)) / 1e6) END AS tasks_per_s
FROM g"""

DURATION_LATENCY_PROFILE_SQL = LOG_EVENTS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, worker_id, task_id ORDER BY ts DESC, line_no DESC) AS k
      FROM ev WHERE source = 'worker' AND kind = 'TASK RECEIVED'),
tl AS (SELECT run_id, worker_id, task_id,
         max(ts) FILTER (WHERE kind = 'TASK RECEIVED') AS received,
         max(ts) FILTER (WHERE kind = 'TASK FINISHED') AS finished
       FROM ev WHERE source = 'worker' AND kind IN ('TASK RECEIVED', 'TASK FINISHED') GROUP BY ALL),
lat AS (SELECT r.duration, (epoch_us(tl.finished) - epoch_us(tl.received)) / 1e6 AS s
        FROM tl JOIN r ON r.run_id = tl.run_id AND r.worker_id = tl.worker_id AND r.task_id = tl.task_id AND r.k = 1
        WHERE tl.finished >= tl.received)
SELECT duration, count(*) AS tasks, avg(s) AS mean_s, median(s) AS median_s, min(s) AS min_s, max(s) AS max_s
FROM lat GROUP BY duration"""

FLATTEN_WORKER_CONFIG_SQL = """
SELECT run_id, w.worker_id AS worker_id, w.slots AS slots, w.port AS port
FROM (SELECT run_id, unnest(workers) AS w FROM worker_configs)"""

EXPLODE_JOB_REQUESTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_requests),
j AS (SELECT *, CASE WHEN regexp_full_match(job_id, '-?\\d+') THEN TRY_CAST(job_id AS BIGINT) END AS jid FROM d)
SELECT run_id, jid AS job_id, 'map' AS stage, CAST(generate_subscripts(map_tasks, 1) - 1 AS INTEGER) AS pos,
  unnest(map_tasks).task_id AS task_id, unnest(map_tasks).duration AS duration FROM j
UNION ALL
SELECT run_id, jid, 'reduce', CAST(generate_subscripts(reduce_tasks, 1) - 1 AS INTEGER),
  unnest(reduce_tasks).task_id, unnest(reduce_tasks).duration FROM j"""

JOB_TASK_COUNTS_SQL = """
WITH j AS (SELECT *, CASE WHEN regexp_full_match(job_id, '-?\\d+') THEN TRY_CAST(job_id AS BIGINT) END AS jid FROM job_requests),
t AS (SELECT run_id, jid, 'map' AS stage, unnest(map_tasks).task_id AS task_id FROM j
      UNION ALL SELECT run_id, jid, 'reduce', unnest(reduce_tasks).task_id FROM j),
c AS (SELECT run_id, jid, count(DISTINCT task_id) FILTER (WHERE stage = 'map') AS m,
        count(DISTINCT task_id) FILTER (WHERE stage = 'reduce') AS r FROM t GROUP BY ALL),
k AS (SELECT DISTINCT run_id, jid FROM j)
SELECT k.run_id, k.jid AS job_id, coalesce(c.m, 0) AS map_tasks, coalesce(c.r, 0) AS reduce_tasks,
  coalesce(c.m, 0) + coalesce(c.r, 0) AS total_tasks
FROM k LEFT JOIN c ON c.run_id = k.run_id AND c.jid IS NOT DISTINCT FROM k.jid"""

TASK_EVENT_TIMES_SQL = LOG_EVENTS_CTE + """
SELECT run_id, worker_id, line_no, ts, regexp_extract(kind, '^TASK (\\w+)$', 1) AS event, job_id, task_id,
  CASE WHEN kind = 'TASK RECEIVED' THEN duration END AS duration
FROM ev WHERE source = 'worker' AND kind IN ('TASK RECEIVED', 'TASK STARTED', 'TASK FINISHED')"""

TASK_DISPATCH_DELAY_SQL = LOG_EVENTS_CTE + """,
s AS (SELECT *, row_number() OVER (PARTITION BY run_id, task_id ORDER BY ts, path, line_no) AS k
      FROM ev WHERE source = 'master' AND kind = 'TASK SENT TO'),
r AS (SELECT run_id, worker_id, task_id, min(ts) AS received_at FROM ev
      WHERE source = 'worker' AND kind = 'TASK RECEIVED' GROUP BY ALL)
SELECT s.run_id, s.task_id, s.worker_id, s.ts AS sent_at, r.received_at,
  (epoch_us(r.received_at) - epoch_us(s.ts)) / 1e6 AS delay_s
FROM s JOIN r ON r.run_id = s.run_id AND r.worker_id = s.worker_id AND r.task_id = s.task_id WHERE s.k = 1"""

TASK_RUN_TIME_SQL = LOG_EVENTS_CTE + """,
g AS (SELECT run_id, worker_id, task_id,
        max(ts) FILTER (WHERE kind = 'TASK STARTED') AS started,
        max(ts) FILTER (WHERE kind = 'TASK FINISHED') AS finished,
        arg_max(duration, struct_pack(t := ts, l := line_no)) FILTER (WHERE kind = 'TASK RECEIVED') AS duration,
        count(*) FILTER (WHERE kind <> 'TASK RECEIVED') AS sf
      FROM ev WHERE source = 'worker' AND kind IN ('TASK RECEIVED', 'TASK STARTED', 'TASK FINISHED') GROUP BY ALL),
x AS (SELECT *, CASE WHEN finished >= started THEN (epoch_us(finished) - epoch_us(started)) / 1e6 END AS run_s
      FROM g WHERE sf > 0)
SELECT run_id, worker_id, task_id, duration, started, finished, run_s,
  CASE WHEN duration <> 0 THEN run_s / duration END AS ratio FROM x"""

CONFIG_MISMATCH_SQL = LOG_EVENTS_CTE + """,
w AS (SELECT run_id, worker_id, slots AS logged_slots, port AS logged_port,
        row_number() OVER (PARTITION BY run_id, worker_id ORDER BY ts, path, line_no) AS k
      FROM ev WHERE source = 'worker' AND kind = 'WORKER HAS STARTED'),
conf AS (SELECT run_id, c.worker_id AS worker_id, c.slots AS config_slots, c.port AS config_port
         FROM (SELECT run_id, unnest(workers) AS c FROM worker_configs)),
j AS (SELECT coalesce(conf.run_id, w.run_id) AS run_id, coalesce(conf.worker_id, w.worker_id) AS worker_id,
        conf.run_id IS NOT NULL AS in_conf, w.run_id IS NOT NULL AS in_log,
        config_slots, config_port, logged_slots, logged_port
      FROM conf FULL JOIN (SELECT * FROM w WHERE k = 1) w ON w.run_id = conf.run_id AND w.worker_id = conf.worker_id)
SELECT run_id, worker_id,
  CASE WHEN NOT in_log THEN 'not_started' WHEN NOT in_conf THEN 'not_configured' ELSE 'differs' END AS problem,
  config_slots, config_port, logged_slots, logged_port
FROM j
WHERE NOT in_log OR NOT in_conf OR config_slots IS DISTINCT FROM logged_slots OR config_port IS DISTINCT FROM logged_port"""

REPEATED_LOG_RECORDS_SQL = LOG_EVENTS_CTE + """,
runs AS (SELECT DISTINCT run_id FROM ev),
w AS (SELECT run_id, worker_id, task_id, count(*) FILTER (WHERE kind = 'TASK RECEIVED') AS r,
        count(*) FILTER (WHERE kind = 'TASK FINISHED') AS f
      FROM ev WHERE source = 'worker' AND kind IN ('TASK RECEIVED', 'TASK FINISHED') GROUP BY ALL),
c AS (SELECT run_id, worker_id, task_id, count(*) AS n FROM ev
      WHERE source = 'master' AND kind = 'TASK COMPLETED AT' GROUP BY ALL)
SELECT runs.run_id,
  (SELECT count(*) FROM w WHERE w.run_id = runs.run_id AND w.r > 1) AS repeat_receives,
  (SELECT count(*) FROM c WHERE c.run_id = runs.run_id AND c.n > 1) AS repeat_completions,
  (SELECT count(*) FROM w WHERE w.run_id = runs.run_id AND w.f > 0 AND w.r = 0) AS finish_without_receive
FROM runs"""

JOB_LATENCY_STATS_SQL = LOG_EVENTS_CTE + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, job_id ORDER BY ts, path, line_no) AS k
  FROM ev WHERE source = 'master' AND kind = 'RECEIVED JOB REQUEST'
),
a AS (SELECT run_id, job_id, ts AS arrival, reduce_ids[-1] AS last_reduce FROM r WHERE k = 1 AND len(reduce_ids) > 0),
fin AS (SELECT run_id, task_id, max(ts) AS fin FROM ev WHERE source = 'worker' AND kind = 'TASK FINISHED' GROUP BY ALL),
lat AS (SELECT a.run_id, (epoch_us(fin.fin) - epoch_us(a.arrival)) / 1e6 AS s
        FROM a JOIN fin ON fin.run_id = a.run_id AND fin.task_id = a.last_reduce),
st AS (SELECT run_id, count(*) AS jobs, avg(s) AS mean_s, median(s) AS median_s FROM lat GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM worker_configs)
SELECT runs.run_id, coalesce(st.jobs, 0) AS jobs, coalesce(st.mean_s, 0.0) AS mean_s, coalesce(st.median_s, 0.0) AS median_s
FROM runs LEFT JOIN st USING (run_id)"""

INGEST_SCHEDULER_LOGS_SQL = LOG_EVENTS_CTE + """
SELECT path, line_no, run_id, source, ts, kind, worker_id,
  CASE WHEN kind = 'TASK COMPLETED AT' THEN TRY_CAST(split_part(task_id, '_', 1) AS BIGINT) ELSE job_id END AS job_id,
  task_id, duration,
  CASE WHEN kind = 'RECEIVED JOB REQUEST' THEN map_ids END AS map_task_ids,
  CASE WHEN kind = 'RECEIVED JOB REQUEST' THEN reduce_ids END AS reduce_task_ids,
  nullif(regexp_extract(body, '(?:^|, )host:([^,\\]]*)', 1), '') AS host, port, slots
FROM (SELECT ev.*, h.body FROM ev JOIN h USING (path, line_no))"""

STREAM_TASK_LATENCY_SQL = LOG_EVENTS_CTE + """,
tl AS (
  SELECT run_id, worker_id, task_id,
    max(ts) FILTER (WHERE kind = 'TASK RECEIVED') AS received,
    max(ts) FILTER (WHERE kind = 'TASK FINISHED') AS finished
  FROM ev WHERE source = 'worker' AND kind IN ('TASK RECEIVED', 'TASK FINISHED')
  GROUP BY run_id, worker_id, task_id
)
SELECT run_id, worker_id, task_id, received, finished, (epoch_us(finished) - epoch_us(received)) / 1e6 AS latency_s
FROM tl WHERE finished >= received"""

CURRENT_FREE_SLOTS_SQL = LOG_EVENTS_CTE + """,
d AS (SELECT run_id, worker_id, count(*) AS n FROM ev WHERE source = 'master' AND kind = 'TASK SENT TO' GROUP BY ALL),
c AS (SELECT run_id, worker_id, count(DISTINCT task_id) AS n FROM ev
      WHERE source = 'master' AND kind = 'TASK COMPLETED AT' GROUP BY ALL),
conf AS (SELECT run_id, w.worker_id AS worker_id, w.slots AS slots FROM (SELECT run_id, unnest(workers) AS w FROM worker_configs))
SELECT conf.run_id, conf.worker_id, conf.slots, coalesce(d.n, 0) AS dispatched, coalesce(c.n, 0) AS completed,
  conf.slots - coalesce(d.n, 0) + coalesce(c.n, 0) AS free_slots
FROM conf LEFT JOIN d USING (run_id, worker_id) LEFT JOIN c USING (run_id, worker_id)"""

STREAM_JOB_COMPLETION_SQL = LOG_EVENTS_CTE + _REQUESTS_CTE + """,
g AS (SELECT l.run_id, l.job_id, count(*) AS tasks, count(comp.completed_at) AS done, max(comp.completed_at) AS completed_at
      FROM listed l LEFT JOIN comp USING (run_id, task_id) GROUP BY ALL)
SELECT run_id, job_id, tasks, completed_at FROM g WHERE tasks = done"""

REDUCE_RELEASE_DELAY_SQL = LOG_EVENTS_CTE + _REQUESTS_CTE + """,
maps AS (SELECT l.run_id, l.job_id, count(*) AS n, count(comp.completed_at) AS done, max(comp.completed_at) AS maps_done_at
         FROM listed l LEFT JOIN comp USING (run_id, task_id) WHERE regexp_matches(l.task_id, '_M\\d+$') GROUP BY ALL),
red AS (SELECT DISTINCT run_id, job_id, unnest(reduce_ids) AS task_id FROM a),
sent AS (SELECT run_id, task_id, min(ts) AS s FROM ev WHERE source = 'master' AND kind = 'TASK SENT TO' GROUP BY ALL),
fr AS (SELECT red.run_id, red.job_id, min(sent.s) AS first_reduce_sent FROM red JOIN sent USING (run_id, task_id) GROUP BY ALL)
SELECT maps.run_id, maps.job_id, maps.maps_done_at, fr.first_reduce_sent,
  (epoch_us(fr.first_reduce_sent) - epoch_us(maps.maps_done_at)) / 1e6 AS delay_s
FROM maps JOIN fr USING (run_id, job_id) WHERE maps.n = maps.done"""

PEAK_SLOT_USE_SQL = LOG_EVENTS_CTE + """,
d AS (SELECT run_id, worker_id, ts, task_id, -1 AS delta FROM ev WHERE source = 'master' AND kind = 'TASK SENT TO'
      UNION ALL
      SELECT run_id, worker_id, min(ts), task_id, 1 FROM ev WHERE source = 'master' AND kind = 'TASK COMPLETED AT'
      GROUP BY run_id, worker_id, task_id),
r AS (SELECT run_id, worker_id, delta, -sum(delta) OVER (PARTITION BY run_id, worker_id ORDER BY ts, delta, task_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS in_use FROM d),
g AS (SELECT run_id, worker_id, max(in_use) AS peak, count(*) FILTER (WHERE delta = -1) AS dispatched FROM r GROUP BY ALL),
conf AS (SELECT run_id, w.worker_id AS worker_id, w.slots AS slots FROM (SELECT run_id, unnest(workers) AS w FROM worker_configs))
SELECT conf.run_id, conf.worker_id, conf.slots, coalesce(g.dispatched, 0) AS dispatched,
  CAST(coalesce(g.peak, 0) AS INTEGER) AS peak_in_use, CAST(conf.slots - coalesce(g.peak, 0) AS INTEGER) AS min_free,
  coalesce(g.peak, 0) > conf.slots AS over_subscribed
FROM conf LEFT JOIN g USING (run_id, worker_id)"""

REQUEST_LOG_RECONCILIATION_SQL = LOG_EVENTS_CTE + _REQUESTS_CTE + """,
j AS (SELECT *, CASE WHEN regexp_full_match(job_id, '-?\\d+') THEN TRY_CAST(job_id AS BIGINT) END AS jid FROM job_requests),
t AS (SELECT run_id, jid, 'map' AS stage, unnest(map_tasks).task_id AS task_id FROM j
      UNION ALL SELECT run_id, jid, 'reduce', unnest(reduce_tasks).task_id FROM j),
rq AS (SELECT k.run_id, k.jid AS job_id,
         list_sort(list_distinct(list(t.task_id) FILTER (WHERE t.stage = 'map' AND t.task_id IS NOT NULL))) AS rm,
         list_sort(list_distinct(list(t.task_id) FILTER (WHERE t.stage = 'reduce' AND t.task_id IS NOT NULL))) AS rr,
         count(DISTINCT t.task_id) AS requested_tasks
       FROM (SELECT DISTINCT run_id, jid FROM j) k
       LEFT JOIN t ON t.run_id = k.run_id AND t.jid IS NOT DISTINCT FROM k.jid GROUP BY ALL),
lg AS (SELECT run_id, job_id, list_sort(list_distinct(map_ids)) AS lm, list_sort(list_distinct(reduce_ids)) AS lr,
         len(list_distinct(list_concat(map_ids, reduce_ids))) AS logged_tasks FROM a)
SELECT coalesce(rq.run_id, lg.run_id) AS run_id, coalesce(rq.job_id, lg.job_id) AS job_id,
  rq.run_id IS NOT NULL AS in_requests, lg.run_id IS NOT NULL AS in_log, rq.requested_tasks, lg.logged_tasks,
  CASE WHEN rq.run_id IS NOT NULL AND lg.run_id IS NOT NULL
       THEN coalesce(rq.rm, []) = coalesce(lg.lm, []) AND coalesce(rq.rr, []) = coalesce(lg.lr, []) END AS tasks_match
FROM rq FULL JOIN lg ON lg.run_id = rq.run_id AND lg.job_id = rq.job_id"""

LOG_LATENCY_REPORT_SQL = LOG_EVENTS_CTE + """,
tl AS (SELECT run_id, worker_id, task_id,
         max(ts) FILTER (WHERE kind = 'TASK RECEIVED') AS received, max(ts) FILTER (WHERE kind = 'TASK FINISHED') AS finished
       FROM ev WHERE source = 'worker' AND kind IN ('TASK RECEIVED', 'TASK FINISHED') GROUP BY ALL),
tlat AS (SELECT run_id, worker_id, (epoch_us(finished) - epoch_us(received)) / 1e6 AS s FROM tl WHERE finished >= received),
tst AS (SELECT run_id, worker_id, count(*) AS n, avg(s) AS mean_s, median(s) AS median_s FROM tlat GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, job_id ORDER BY ts, path, line_no) AS k
      FROM ev WHERE source = 'master' AND kind = 'RECEIVED JOB REQUEST'),
a AS (SELECT run_id, job_id, ts AS arrival, reduce_ids[-1] AS last_reduce FROM r WHERE k = 1 AND len(reduce_ids) > 0),
fin AS (SELECT run_id, task_id, max(ts) AS fin FROM ev WHERE source = 'worker' AND kind = 'TASK FINISHED' GROUP BY ALL),
jlat AS (SELECT a.run_id, (epoch_us(fin.fin) - epoch_us(a.arrival)) / 1e6 AS s
         FROM a JOIN fin ON fin.run_id = a.run_id AND fin.task_id = a.last_reduce),
jst AS (SELECT run_id, count(*) AS n, avg(s) AS mean_s, median(s) AS median_s FROM jlat GROUP BY run_id),
conf AS (SELECT run_id, w.worker_id AS worker_id FROM (SELECT run_id, unnest(workers) AS w FROM worker_configs))
SELECT conf.run_id, 'task' AS measure, conf.worker_id, coalesce(tst.n, 0) AS n, coalesce(tst.mean_s, 0.0) AS mean_s,
  coalesce(tst.median_s, 0.0) AS median_s
FROM conf LEFT JOIN tst USING (run_id, worker_id)
UNION ALL
SELECT runs.run_id, 'job', CAST(NULL AS INTEGER), coalesce(jst.n, 0), coalesce(jst.mean_s, 0.0), coalesce(jst.median_s, 0.0)
FROM (SELECT DISTINCT run_id FROM worker_configs) runs LEFT JOIN jst USING (run_id)"""

WORKER_UTILISATION_SQL = f"""
WITH t AS ({TASK_LATENCY_SQL}), r AS ({RUN_THROUGHPUT_SQL}),
b AS (SELECT run_id, worker_id, sum(latency_s) AS busy_s FROM t GROUP BY ALL),
c AS (SELECT run_id, unnest(workers) AS w FROM worker_configs)
SELECT c.run_id, c.w.worker_id, c.w.slots, coalesce(busy_s, 0) AS busy_s, c.w.slots * length_s AS capacity_s,
  coalesce(busy_s, 0) / nullif(c.w.slots * length_s, 0) AS utilisation
FROM c LEFT JOIN b ON b.run_id = c.run_id AND b.worker_id = c.w.worker_id LEFT JOIN r ON r.run_id = c.run_id"""
