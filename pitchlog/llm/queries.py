"""Queries over the stored corpus tables, one for each operator.

Every function takes a session and the folder that holds the tables, works on the whole
table, and returns one row for each document, page or query vector unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pitchlog.llm.fingerprints import fingerprint_edits
from pitchlog.llm.kd_search import largest_products
from pitchlog.llm.line_dedup import with_kept_lines
from pitchlog.llm.merkle import folded, manifest, proof_digest
from pitchlog.llm.mixing import mix_sources, word_count
from pitchlog.llm.neighbours import nearest
from pitchlog.llm.ngram_join import ngram_links
from pitchlog.llm.packing import pack
from pitchlog.llm.quality import fit_quality, quality, text_statistics
from pitchlog.llm.resampling import resample
from pitchlog.llm.tables import stored
from pitchlog.llm.token_files import read_checksums, write_token_ids
from pitchlog.llm.toxicity import fit_toxicity, toxicity
from pitchlog.llm.url_filter import Rule, judge_urls
from pitchlog.session import run_dir

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _part(parts: int) -> Column:
    """The part of the documents that a document belongs to, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """What a mix with source weights 1, 2, 3 in turn takes from each document, at most 3 times over."""
    return mix_sources(_table(spark, base, "documents"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document. A third of the documents is held out from training."""
    docs = _table(spark, base, "documents")
    model = fit_toxicity(docs, _table(spark, base, "labels").where(_part(3) != 1))
    scored = docs.select("doc_id", (_part(3) == 1).alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document. A fifth of the documents is held out from training."""
    stats = stored(_table(spark, base, "documents").select("doc_id", text_statistics(F.col("text")).alias("stats")), "text-statistics")
    model = fit_quality(stats, _table(spark, base, "labels").where(_part(5) != 0))
    scored = stats.select("doc_id", (_part(5) == 0).alias("held_out"), quality(model, F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document before and after half of it is replaced."""
    return fingerprint_edits(_table(spark, base, "documents"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a checksum of what is left."""
    kept = with_kept_lines(_table(spark, base, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def token_checksums(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Position, length and checksum of each document's token ids, read back from the written files.

    ``tokenizer_dir`` holds the vocabulary file and defaults to the variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = run_dir(spark, "token-ids")
    write_token_ids(_table(spark, base, "documents"), f"{folder}/byte_bpe_50k.json", path)
    return read_checksums(spark, path)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth vector: 5 rows for each of them."""
    vectors = _table(spark, base, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, base, "pages"), URL_RULES)


def packed_batches(spark: SparkSession, base: str) -> DataFrame:
    """Training batches over all documents, measured in words: a row for each padded sequence."""
    return pack(_table(spark, base, "documents").select("doc_id", word_count("text").alias("size")))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The class and number of links of each document, by five-word n-grams and similarity 0.8."""
    return ngram_links(_table(spark, base, "documents"))


def largest_inner_products(spark: SparkSession, base: str) -> DataFrame:
    """The 10 other vectors with the largest inner product with every hundredth vector, in steps of 1/1024."""
    vectors = _table(spark, base, "embeddings")
    return largest_products(vectors, vectors.where("vec_id % 100 = 0"), 10)


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn by likeness to the benchmark texts, with the others unranked."""
    return resample(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def verified_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's proof in the dataset's hash tree, checked on a copy in which a third of the texts lost its capitals."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    copy = F.when(_part(3) == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    proofs = manifest(_table(spark, base, "documents"), copy)
    root = folded("presented", "path")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"), root.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
