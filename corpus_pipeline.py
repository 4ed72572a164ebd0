"""Prepare a corpus for training: filter, de-duplicate, mix and pack its documents.

``STAGES`` lists the steps in order. Each takes a session, the documents left so far and the
folder of the stored tables, and returns a DataFrame. Its result is written as Parquet and
read back before the next step, so a lost executor costs at most one step's work. All steps but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchlog.llm.line_dedup import dedup_lines
from pitchlog.llm.mixing import mixed_documents, word_count
from pitchlog.llm.ngram_join import ngram_links
from pitchlog.llm.packing import pack
from pitchlog.llm.quality import fit_quality, quality, text_statistics
from pitchlog.llm.queries import GOOD_FROM
from pitchlog.llm.tables import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject.

    It learns from all of ``labels``. Texts are reduced to their statistics where they are
    read, for fitting and again for scoring, so no text is shuffled.
    """
    stats = docs.select("doc_id", text_statistics(F.col("text")).alias("stats"))
    model = fit_quality(stats, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality(model, text_statistics(F.col("text"))) >= GOOD_FROM)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document already holds."""
    return dedup_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest ``doc_id``.

    Of several rows with that ``doc_id``, any one stays. Rows without a ``doc_id`` all stay.
    """
    ids = ngram_links(docs).where("doc_id is not null").groupBy(F.col("doc_id").alias("repeated_id"))
    repeated = stored(
        ids.agg(F.min("class_id").alias("class_id"), F.count("*").alias("n")).where("repeated_id <> class_id or n > 1"),
        "repeated-documents",
    )
    several = stored(repeated.where("repeated_id = class_id").select("repeated_id"), "documents-of-several-rows")
    rows, same_id = docs.select(F.struct("*").alias("row")), F.col("row.doc_id") == F.col("repeated_id")
    once = rows.join(repeated, same_id, "left_anti")
    first = rows.join(several, same_id, "left_semi").groupBy("row.doc_id").agg(F.any_value("row").alias("row")).select("row")
    return once.unionByName(first).select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them, 0 to 3 times."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training batches: a row for each padded sequence."""
    return pack(docs.select("doc_id", word_count("text").alias("size")))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", without_near_duplicates),
    ("mixing sources to target weights", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
