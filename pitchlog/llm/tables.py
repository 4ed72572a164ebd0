"""Intermediate tables of multi-step jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlog.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    The table is computed once, its lineage ends at the files, and any executor can
    read it after another is lost. Its true size is known from then on, so a join
    broadcasts it only when it is under ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffles it otherwise.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
