"""Durable micro-batch sinks on shared storage.

A stream appends each micro-batch to its own ``batch_id`` partition of a table and
overwrites that partition only, so a batch replayed after a failure rewrites the same rows
instead of adding them twice. What a batch appends can be added up in any order: distinct rows,
counts, or extremes. The current result is an aggregate over the table, so no state is
kept between batches, and no row is too late or too early to count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"
FOLDER = "folder"
ROW_KEY = ("row_key1", "row_key2")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Writes one micro-batch into its own partition of ``path``, replacing a replayed attempt."""
    out = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, BATCH).parquet(path)


def for_each_batch(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, once: bool) -> StreamingQuery:
    """Starts a stream that hands every micro-batch with rows to ``write``, computed once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                write(batch, batch_id)
        finally:
            batch.unpersist()

    return start(stream.writeStream.foreachBatch(run), checkpoint, once)


#: JSON text holds times to the millisecond unless it is told otherwise.
_EXACT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def by_day(time: str) -> Column:
    """The number of the UTC day of ``time``, 0 if that is null."""
    return F.coalesce(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"), F.lit(0))


def store_new_rows(batch: DataFrame, batch_id: int, path: str, folder: Column) -> None:
    """Appends the rows of a micro-batch that the table does not hold yet, each once.

    The table is partitioned by ``folder``, a number that a row always gets again. A batch is compared only with the folders
    that it touches, through two hashes of each row's JSON text, in which nulls and repeated
    array elements keep their place and times every digit. Rows are gathered by folder before they are written, so a
    batch adds one file to a folder unless it has very many rows for it.
    """
    text = F.to_json(F.struct("*"), _EXACT)
    rows = batch.withColumns({ROW_KEY[0]: F.xxhash64(text), ROW_KEY[1]: F.xxhash64(F.lit(1), text), FOLDER: folder})
    rows = rows.dropDuplicates([*ROW_KEY])
    touched = [r[0] for r in batch.select(folder.alias(FOLDER)).distinct().collect()]  # a number for each folder
    schema = rows.withColumn(BATCH, F.lit(0).cast("long")).schema
    stored = read_log(batch.sparkSession, path, schema).where(F.col(FOLDER).isin(touched) & (F.col(BATCH) < batch_id))
    new = rows.join(stored.select(*ROW_KEY), [*ROW_KEY], "left_anti")
    write_batch(new.hint("rebalance", F.col(FOLDER)), path, batch_id, [FOLDER])


def latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key that the latest batch wrote."""
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    last = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_last"))
    return last.select(*keys, *(F.col(f"_last.{c}").alias(c) for c in values))


def read_log(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows of a change log, or an empty frame of ``schema`` when nothing was written yet."""
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


TRIGGER = "5 seconds"


def start(writer, checkpoint: str, once: bool, trigger: str = TRIGGER) -> StreamingQuery:
    """Starts a stream writer checkpointed at ``checkpoint``.

    ``once`` processes everything available and stops (``availableNow``);
    otherwise the query runs on a processing-time trigger.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=trigger)
    return writer.start()


def run_available(query: StreamingQuery) -> None:
    """Waits for a query started with ``trigger(availableNow=True)`` and re-raises its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
