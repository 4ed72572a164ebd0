"""Structured Streaming jobs over match events and the live feed.

Each job reads its source as a stream, checkpoints to ``checkpoint`` and keeps
its result table under ``out`` (see :mod:`pitchlog.streaming.sinks`), so a
stopped job resumes where it left off. The ``*_query`` functions take the
stored tables' folder, run the job over everything there with an
``availableNow`` trigger under a fresh folder of the shared checkpoint
directory, and return the resulting table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlog.functions.tags import has_tag_id
from pitchlog.functions.time import seconds_between
from pitchlog.operators import metrics as M
from pitchlog.session import run_dir
from pitchlog.sources import feed as FD
from pitchlog.sources.tables import MATCH_EVENTS, read_table, read_table_stream
from pitchlog.streaming import ratings as T
from pitchlog.streaming import sinks as K

LATE_AFTER_S = 600.0


def store_events_job(
    events: DataFrame, out: str, checkpoint: str, once: bool = False, update: Callable[[DataFrame, int], None] | None = None
) -> StreamingQuery:
    """Keeps a clean table of match events, in which each distinct row is stored once.

    ``update(new, batch_id)`` gets the rows of each micro-batch that are new, to bring other tables up to date.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        K.store_new_rows(batch, batch_id, out, K.by_day("event_time"))
        if update:
            new = K.read_log(batch.sparkSession, out, f"{K.BATCH} long").where(F.col(K.BATCH) == batch_id)
            if not new.isEmpty():
                update(new, batch_id)

    return K.for_each_batch(events, write, checkpoint, once)


def read_events(spark: SparkSession, out: str) -> DataFrame:
    """The distinct events stored so far."""
    return K.read_log(spark, out, MATCH_EVENTS).select(*MATCH_EVENTS.fieldNames())


def player_tables_job(
    events: DataFrame, out: str, checkpoint: str, once: bool = False, prior: DataFrame | None = None, rate: bool = True
) -> StreamingQuery:
    """Keeps the tables of events, match metrics and player ratings current with every micro-batch.

    ``ratings.read_metrics`` and ``ratings.read_ratings`` read them at any time. ``prior`` holds the
    ratings that players start from. Without ``rate`` no ratings are kept.
    """

    def update(new: DataFrame, batch_id: int) -> None:
        metrics = T.update_metrics(new, batch_id, out)
        if rate:
            T.update_ratings(metrics, prior, batch_id, out)

    return store_events_job(events, f"{out}/events", checkpoint, once, update)


# -- windowed activity ----------------------------------------------------------


def _on_time(events: DataFrame) -> DataFrame:
    return events.filter(seconds_between("received_at", "event_time") <= F.lit(LATE_AFTER_S))


def _window_start(seconds: int) -> Column:
    """The start of the window that an event falls into, in seconds since 1970."""
    return (F.floor(F.unix_micros("event_time") / F.lit(seconds * 1_000_000)) * seconds).alias("start")


def _windows(seconds: int) -> list[Column]:
    return [F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + seconds).alias("window_end")]


_ACTIVITY = f"start long, playerId long, events long, {K.BATCH} long"


def player_activity_job(events: DataFrame, out: str, checkpoint: str, once: bool = False, seconds: int = 5) -> StreamingQuery:
    """Appends each micro-batch's new events per player and window of play time to ``out/activity``.

    Events that arrived over 10 minutes late are left out. Repeated rows count once, so the events are stored too.
    """

    def update(new: DataFrame, batch_id: int) -> None:
        counts = _on_time(new).groupBy(_window_start(seconds), "playerId").agg(F.count("*").alias("events"))
        K.write_batch(counts, f"{out}/activity", batch_id)

    return store_events_job(events, f"{out}/events", checkpoint, once, update)


def read_player_activity(spark: SparkSession, out: str, seconds: int = 5, windows: int = 1) -> DataFrame:
    """Events per player and window, from the counts alone.

    ``seconds`` is the job's. With ``windows`` above 1, as many neighbouring windows are taken together, and
    one such longer window starts with every short one.
    """
    counts = K.read_log(spark, f"{out}/activity", _ACTIVITY)
    if windows > 1:
        starts = F.sequence(F.col("start") - (windows - 1) * seconds, F.col("start"), F.lit(seconds).cast("long"))
        counts = counts.withColumn("start", F.explode(starts))
    totals = counts.groupBy("start", "playerId").agg(F.sum("events").alias("events"))
    return totals.select(*_windows(seconds * windows), "playerId", "events")


def active_players_job(events: DataFrame, out: str, checkpoint: str, once: bool = False, seconds: int = 5) -> StreamingQuery:
    """Appends a bitmap of each micro-batch's players for every window of play time to ``out``.

    A row holds the bits of 64 neighbouring ids. Bits that are set again change nothing, so repeated rows need no care
    and no event is stored. ``playerId`` 0 and null stand for no player; their windows are kept, without a bit.
    """
    player = F.coalesce("playerId", F.lit(0))

    def write(batch: DataFrame, batch_id: int) -> None:
        bit = F.when(player != 0, F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(player, F.lit(64)).cast("int"))).otherwise(0)
        words = _on_time(batch).groupBy(_window_start(seconds), F.shiftright(player, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
        K.write_batch(words, out, batch_id)

    return K.for_each_batch(events.select("event_time", "received_at", "playerId"), write, checkpoint, once)


def read_active_players(spark: SparkSession, out: str, seconds: int = 5) -> DataFrame:
    """The number of distinct players in each window, from the bitmaps alone; ``seconds`` is the job's."""
    words = K.read_log(spark, out, f"start long, word long, bits long, {K.BATCH} long")
    merged = words.groupBy("start", "word").agg(F.bit_or("bits").alias("bits"))
    players = merged.groupBy("start").agg(F.sum(F.bit_count("bits")).alias("active_players"))
    return players.select(*_windows(seconds), "active_players")


# -- live feed --------------------------------------------------------------------


def _feed_events(lines: DataFrame) -> DataFrame:
    return FD.feed_events(lines, keep=("received_at",))


def _feed_tag(t: int):
    return has_tag_id(t, "tag_ids")


_WINDOW = ("window_start", "window_end")
_KIND = {"window_start": "timestamp", "window_end": "timestamp", "matchId": "long", "playerId": "long", "events": "long", "fouls": "long", "own_goals": "long"}


def _counts_schema(keys: tuple) -> str:
    return ", ".join([*(f"{c} {_KIND[c]}" for c in (*_WINDOW, *keys)), *(f"{c} long" for c in (*M.COUNTER_COLUMNS, K.BATCH))])


def _write_counts(batch: DataFrame, keys: tuple, path: str, batch_id: int) -> None:
    """Appends a micro-batch's counters per 5-second arrival window and ``keys``."""
    events = _feed_events(batch).withColumn("w", F.window("received_at", "5 seconds"))
    counters = M.match_counters(events, ("w", *keys), tag=_feed_tag)
    K.write_batch(counters.select(F.col("w.start").alias(_WINDOW[0]), F.col("w.end").alias(_WINDOW[1]), *counters.columns[1:]), path, batch_id)


def _summed(counts: DataFrame, keys: tuple) -> DataFrame:
    """Metrics from the counters that all micro-batches added to a group."""
    return M.with_metrics(counts.groupBy(*_WINDOW, *keys).agg(*(F.sum(c).alias(c) for c in M.COUNTER_COLUMNS)))


def live_contribution_job(lines: DataFrame, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Counts all feed events per 5-second arrival window, for the live figure of the feed."""
    return K.for_each_batch(lines, lambda batch, batch_id: _write_counts(batch, (), out, batch_id), checkpoint, once)


def read_live_contribution(spark: SparkSession, out: str) -> DataFrame:
    """Contribution of all feed events per arrival window."""
    return _summed(K.read_log(spark, out, _counts_schema(())), ()).select(*_WINDOW, "events", "contribution")


#: Files whose figures are printed for one micro-batch at most. All are kept.
FIGURES_SHOWN = 1000
FIGURES = "file string, events long, contribution double"


def live_figures_job(lines: DataFrame, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Prints the contribution of each feed file as it arrives, and keeps it in ``out``.

    ``lines(file, value)`` comes from ``read_feed_stream``. A file is never split between
    micro-batches, so its figure is final. Files without an event have none.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        counters = M.match_counters(FD.feed_events(batch, keep=("file",)), ("file",), tag=_feed_tag)
        K.write_batch(M.with_metrics(counters).select("file", "events", "contribution"), out, batch_id)
        K.read_log(batch.sparkSession, out, f"{FIGURES}, {K.BATCH} long").where(F.col(K.BATCH) == batch_id).orderBy("file").show(FIGURES_SHOWN, truncate=False)

    return K.for_each_batch(lines, write, checkpoint, once)


def read_live_figures(spark: SparkSession, out: str) -> DataFrame:
    """The figures printed so far: ``file, events, contribution``."""
    return K.read_log(spark, out, FIGURES).select("file", "events", "contribution")


WINDOW_KEYS = ("matchId", "playerId")
WINDOW_METRICS = (
    "window_start", "window_end", "matchId", "playerId", "events", "pass_accuracy", "free_kick_effectiveness",
    "shot_effectiveness", "fouls", "own_goals", "contribution", "performance",
)


def windowed_metrics_job(lines: DataFrame, out: str, checkpoint: str, once: bool = False, silent_s: float = 3600) -> StreamingQuery:
    """Metrics per arrival window, match and player. Each window is appended to ``out/final`` once, when it has passed.

    A window has passed when every source of the feed, a folder of its files, has sent a line from after its end. Sources
    that have been silent for ``silent_s`` seconds are not waited for. Lines that arrive for a window after that are
    not lost: the window's corrected metrics are appended to ``out/late``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_counts(batch, WINDOW_KEYS, f"{out}/counts", batch_id)
        source = F.regexp_extract("file", "^(.*)/", 1).alias("source")
        K.write_batch(batch.groupBy(source).agg(F.max("received_at").alias("seen")), f"{out}/sources", batch_id)
        before = _passed(spark, out, batch_id)
        sources = K.read_log(spark, f"{out}/sources").where(F.col(K.BATCH) <= batch_id).groupBy("source").agg(F.max("seen").alias("seen"))
        heard = sources.join(sources.agg(F.max("seen").alias("newest"))).where(seconds_between("newest", "seen") <= silent_s)
        now = heard.select(F.greatest(F.min("seen"), F.lit(before).cast("timestamp")).alias("passed"))
        K.write_batch(now, f"{out}/progress", batch_id)
        counts = K.read_log(spark, f"{out}/counts", _counts_schema(WINDOW_KEYS)).where(F.col(K.BATCH) <= batch_id)
        until = F.lit(_passed(spark, out, batch_id + 1))
        old = F.coalesce(F.col("window_end") <= F.lit(before).cast("timestamp"), F.lit(False))
        K.write_batch(_summed(counts.where((F.col("window_end") <= until) & ~old), WINDOW_KEYS).select(*WINDOW_METRICS), f"{out}/final", batch_id)
        touched = counts.where(old & (F.col(K.BATCH) == batch_id)).select(*_WINDOW, *WINDOW_KEYS)
        again = counts.where(old).alias("c").join(
            touched.alias("t"), [F.col(f"c.{k}").eqNullSafe(F.col(f"t.{k}")) for k in (*_WINDOW, *WINDOW_KEYS)], "left_semi"
        )
        K.write_batch(_summed(again, WINDOW_KEYS).select(*WINDOW_METRICS), f"{out}/late", batch_id)

    return K.for_each_batch(lines, write, checkpoint, once)


def _passed(spark: SparkSession, out: str, batch_id: int) -> dt.datetime | None:
    """The time up to which windows had passed before a batch."""
    log = K.read_log(spark, f"{out}/progress", f"passed timestamp, {K.BATCH} long")
    return log.where(F.col(K.BATCH) < batch_id).agg(F.max("passed")).first()[0]


def read_windowed_metrics(spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
    """Literal metrics per (arrival window, match, player) of the windows that have passed, late lines included.

    ``ended`` says that the feed is over, so the last windows count too.
    """
    schema = f"{', '.join(f'{c} {_KIND.get(c, "double")}' for c in WINDOW_METRICS)}, {K.BATCH} long"
    closed = K.read_log(spark, f"{out}/final", schema).unionByName(K.read_log(spark, f"{out}/late", schema))
    current = K.latest(closed, [*_WINDOW, *WINDOW_KEYS]).select(*WINDOW_METRICS)
    if not ended:
        return current
    last = F.lit(_passed(spark, out, 2**62)).cast("timestamp")
    counts = K.read_log(spark, f"{out}/counts", _counts_schema(WINDOW_KEYS)).where(F.coalesce(F.col("window_end") > last, F.lit(True)))
    return current.unionByName(_summed(counts, WINDOW_KEYS).select(*WINDOW_METRICS))


def feed_ingest_job(lines: DataFrame, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Typed feed events to ``out/events``, headers to ``out/headers`` and unparseable lines to ``out/quarantine``.

    Each micro-batch goes to its own partition of each table, so a batch
    replayed after a stop is rewritten rather than added twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        events, headers, bad = FD.split_feed(batch)
        K.write_batch(events, f"{out}/events", batch_id)
        K.write_batch(headers, f"{out}/headers", batch_id)
        K.write_batch(bad, f"{out}/quarantine", batch_id)

    return K.for_each_batch(lines, write, checkpoint, once)


# -- registered runs over the stored tables -------------------------------------------------


def _run(spark: SparkSession, job: str, start) -> str:
    d = run_dir(spark, job)
    K.run_available(start(f"{d}/out", f"{d}/checkpoint"))
    return f"{d}/out"


def player_activity_query(spark: SparkSession, base: str) -> DataFrame:
    events = read_table_stream(spark, base, "match_events")
    return read_player_activity(spark, _run(spark, "player_activity", lambda o, c: player_activity_job(events, o, c, once=True)))


def player_activity_sliding_query(spark: SparkSession, base: str) -> DataFrame:
    events = read_table_stream(spark, base, "match_events")
    out = _run(spark, "player_activity_sliding", lambda o, c: player_activity_job(events, o, c, once=True))
    return read_player_activity(spark, out, windows=2)


def active_players_query(spark: SparkSession, base: str) -> DataFrame:
    events = read_table_stream(spark, base, "match_events")
    return read_active_players(spark, _run(spark, "active_players", lambda o, c: active_players_job(events, o, c, once=True)))


def stream_match_metrics_query(spark: SparkSession, base: str) -> DataFrame:
    events = read_table_stream(spark, base, "match_events")
    return T.read_metrics(spark, _run(spark, "stream_match_metrics", lambda o, c: player_tables_job(events, o, c, once=True, rate=False)))


def stream_player_rating_query(spark: SparkSession, base: str) -> DataFrame:
    events, prior = read_table_stream(spark, base, "match_events"), read_table(spark, base, "prior_ratings")
    return T.read_ratings(spark, _run(spark, "stream_player_rating", lambda o, c: player_tables_job(events, o, c, once=True, prior=prior)))


def stream_dedupe_query(spark: SparkSession, base: str) -> DataFrame:
    events = read_table_stream(spark, base, "match_events")
    return read_events(spark, _run(spark, "stream_dedupe_match_events", lambda o, c: store_events_job(events, o, c, once=True)))


def live_feed_contribution_query(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table_stream(spark, base, "feed_lines")
    out = _run(spark, "live_feed_contribution", lambda o, c: live_contribution_job(lines, o, c, once=True))
    return read_live_contribution(spark, out)


def windowed_match_metrics_query(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table_stream(spark, base, "feed_lines")
    out = _run(spark, "windowed_match_metrics", lambda o, c: windowed_metrics_job(lines, o, c, once=True))
    return read_windowed_metrics(spark, out, ended=True)
