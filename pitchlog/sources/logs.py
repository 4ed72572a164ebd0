"""Parsing of scheduler logs into one typed event table.

A log line is a month-first time ``MM/dd/yyyy, HH:mm:ss.SSSSSS``, a
separator (a tab in ``master.txt``, a colon and a tab in ``worker_<id>.txt``),
then ``KIND = [name:value, ...]``. Each kind has a fixed list of fields. The
parse is one projection of regular expressions evaluated in the JVM: a header
pattern splits time, separator, kind and body, and the body is checked against
the single pattern of its kind. Lines failing any step are invalid and go to
a quarantine instead of the event table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.functions.time import utc_timestamp

# Kinds written by the master, the workers, or both (connections).
MASTER_KINDS = ("RECEIVED JOB REQUEST", "TASK SENT TO", "TASK COMPLETED AT", "FINISHED EXECUTING JOB")
WORKER_KINDS = ("WORKER HAS STARTED", "TASK RECEIVED", "TASK STARTED", "TASK FINISHED", "UPDATE SENT TO MASTER")
SHARED_KINDS = ("CONNECTION INCOMING", "CONNECTION OUTGOING")

TIME_FORMAT = "MM/dd/yyyy, HH:mm:ss.SSSSSS"

_NUM = r"(\d+)"
_TOKEN = r"([^,\s\]]+)"
_LIST = r"\[((?:'[^']*'(?:, '[^']*')*)?)\]"

# Body pattern of each kind: its fields, in order, as name:value.
BODY_PATTERNS = {
    "RECEIVED JOB REQUEST": rf"^job_id:{_NUM}, map_tasks_ids:{_LIST}, reduce_tasks_ids:{_LIST}$",
    "TASK SENT TO": rf"^worker_id:{_NUM}, task_id:{_TOKEN}, job_id:{_NUM}, duration:{_NUM}$",
    "TASK COMPLETED AT": rf"^worker_id:{_NUM}, task_id:{_TOKEN}$",
    "FINISHED EXECUTING JOB": rf"^job_id:{_NUM}$",
    "CONNECTION INCOMING": rf"^host:{_TOKEN}, port:{_NUM}$",
    "CONNECTION OUTGOING": rf"^host:{_TOKEN}, port:{_NUM}$",
    "WORKER HAS STARTED": rf"^worker_id:{_NUM}, port:{_NUM}, slots:{_NUM}$",
    "TASK RECEIVED": rf"^job_id:{_NUM}, task_id:{_TOKEN}, duration:{_NUM}$",
    "TASK STARTED": rf"^job_id:{_NUM}, task_id:{_TOKEN}$",
    "TASK FINISHED": rf"^job_id:{_NUM}, task_id:{_TOKEN}$",
    "UPDATE SENT TO MASTER": rf"^job_id:{_NUM}, task_id:{_TOKEN}$",
}

_HEADER = (
    r"^(\d{2}/\d{2}/\d{4}, \d{2}:\d{2}:\d{2}\.\d{6})(:?\t) *([A-Z][A-Z ]*?) * = \[(.*)\]( COMPLETED)?$"
)
_PATH = r"^(?:.*/)?runs/([^/]+)/log/(master|worker_(\d+))\.txt$"

EVENT_COLUMNS = [
    "path", "line_no", "run_id", "source", "ts", "kind", "worker_id", "job_id", "task_id",
    "duration", "map_task_ids", "reduce_task_ids", "host", "port", "slots",
]


_SEP = "\u0001"


def _field(name: str) -> Column:
    """The value of ``name:`` in the body of a valid line, or null when it has no such field."""
    return F.col("_kv")[name]


def _ids(name: str) -> Column:
    inner = F.regexp_extract("_body", rf"{name}:\[([^\]]*)\]", 1)
    return F.regexp_extract_all(inner, F.lit(r"'([^']*)'"), 1)


def _body_valid() -> Column:
    cases = None
    for kind, pattern in BODY_PATTERNS.items():
        test = F.col("_body").rlike(pattern)
        cases = F.when(F.col("kind") == kind, test) if cases is None else cases.when(F.col("kind") == kind, test)
    return cases.otherwise(F.lit(False))


def prefilter(lines: DataFrame, kinds: Sequence[str] | None = None, source: str | None = None) -> DataFrame:
    """Lines that may hold one of ``kinds`` from files of ``source``.

    Plain substring tests that every valid line of those kinds passes, so the
    regular expressions below run only on candidate lines.
    """
    cond = F.lit(True)
    if kinds:
        any_kind = F.lit(False)
        for k in kinds:
            any_kind = any_kind | F.col("line").contains(k)
        cond = cond & any_kind
    if source == "master":
        cond = cond & F.col("path").endswith("/master.txt")
    elif source == "worker":
        cond = cond & F.col("path").contains("/worker_")
    return lines.filter(cond)


def tag_lines(lines: DataFrame) -> DataFrame:
    """Adds run_id, source, the file's worker id, and the split of each line.

    The header pattern runs once per line: ``regexp_replace`` rewrites a
    matching line into its five parts joined by a control character, and a
    ``split`` takes them apart. The parts then pass through a one-row
    ``explode``: filters on the parsed fields cannot be pushed below a
    generator, so the optimizer never copies the pattern into each predicate
    that uses a part. ``valid`` is true for lines of a known kind with the
    right separator, fields and suffix and a real calendar time.
    """
    line = F.coalesce(F.col("line"), F.lit(""))
    joined = F.regexp_replace(line, _HEADER, _SEP.join(f"${i}" for i in range(1, 6)))
    df = lines.withColumns(
        {
            "_pm": F.regexp_extract("path", _PATH, 2),
            "_pw": F.regexp_extract("path", _PATH, 3),
            "run_id": F.regexp_extract("path", _PATH, 1),
            "_parts": F.when(~line.contains(_SEP), F.split(joined, _SEP)),
        }
    )
    head = F.coalesce(F.size("_parts") == 5, F.lit(False))
    split = F.struct(
        head.alias("head"),
        F.when(head, F.col("_parts")[0]).alias("ts_text"),
        F.when(head, F.col("_parts")[1]).alias("sep"),
        F.when(head, F.col("_parts")[2]).alias("kind"),
        F.when(head, F.col("_parts")[3]).alias("body"),
        F.when(head, F.col("_parts")[4]).alias("done"),
    )
    df = df.select(
        *[c for c in lines.columns],
        "run_id",
        F.when(F.col("_pm") == "master", F.lit("master")).when(F.col("_pw") != "", F.lit("worker")).alias("source"),
        F.when(F.col("_pw") != "", F.col("_pw").try_cast("int")).alias("_file_worker"),
        F.explode(F.array(split)).alias("_s"),
    )
    df = df.select(
        *[c for c in df.columns if c != "_s"],
        F.col("_s.head").alias("_head"),
        utc_timestamp(F.col("_s.ts_text"), TIME_FORMAT).alias("ts"),
        F.col("_s.sep").alias("_sep"),
        F.col("_s.kind").alias("kind"),
        F.col("_s.body").alias("_body"),
        F.col("_s.done").alias("_done"),
    )
    expected_sep = F.when(F.col("source") == "master", F.lit("\t")).when(F.col("source") == "worker", F.lit(":\t"))
    suffix_ok = (F.col("_done") == " COMPLETED") == (F.col("kind") == "UPDATE SENT TO MASTER")
    valid = (
        F.col("_head")
        & F.col("ts").isNotNull()
        & F.coalesce(F.col("_sep") == expected_sep, F.lit(False))
        & suffix_ok
        & _body_valid()
    )
    return df.withColumn("valid", F.coalesce(valid, F.lit(False)))


def typed_events(tagged: DataFrame) -> DataFrame:
    """The typed event table from tagged valid lines.

    Field values come from one ``str_to_map`` of the body; the job request,
    whose lists hold commas, is read with its own patterns.
    """
    is_request = F.col("kind") == "RECEIVED JOB REQUEST"
    v = tagged.filter("valid").withColumn(
        "_kv", F.when(~is_request, F.str_to_map(F.col("_body"), F.lit(", "), F.lit(":")))
    )
    task_id = _field("task_id")
    is_master = F.col("source") == "master"
    job_from_task = F.substring_index(task_id, "_", 1).try_cast("bigint")
    job = F.when(is_request, F.regexp_extract("_body", r"^job_id:(\d+)", 1)).otherwise(_field("job_id"))
    return v.select(
        "path",
        "line_no",
        "run_id",
        "source",
        "ts",
        "kind",
        F.when(is_master, _field("worker_id").try_cast("int")).otherwise(F.col("_file_worker")).alias("worker_id"),
        F.when(F.col("kind") == "TASK COMPLETED AT", job_from_task).otherwise(job.try_cast("bigint")).alias("job_id"),
        task_id.alias("task_id"),
        _field("duration").try_cast("int").alias("duration"),
        F.when(is_request, _ids("map_tasks_ids")).alias("map_task_ids"),
        F.when(is_request, _ids("reduce_tasks_ids")).alias("reduce_task_ids"),
        _field("host").alias("host"),
        _field("port").try_cast("int").alias("port"),
        _field("slots").try_cast("int").alias("slots"),
    )


def parse_logs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed events, quarantined invalid lines with path, line_no and line)."""
    tagged = tag_lines(lines)
    bad = tagged.filter(~F.col("valid")).select("path", "line_no", "line")
    return typed_events(tagged), bad


def log_events(lines: DataFrame, kinds: Sequence[str] | None = None, source: str | None = None) -> DataFrame:
    """The typed event table of the valid lines, optionally only of ``kinds`` from ``source`` files."""
    ev = typed_events(tag_lines(prefilter(lines, kinds, source)))
    if kinds:
        ev = ev.filter(F.col("kind").isin(*kinds))
    if source:
        ev = ev.filter(F.col("source") == source)
    return ev
