"""Draws the documents that resemble a target text collection most, by importance weights.

Words and pairs of neighbouring words fall into hash buckets. How much more frequent a bucket is in
the target than in the documents is its gain, and a document's weight is the mean gain of its
features. Gumbel noise on the weights turns taking the highest scores into sampling without
replacement. The lowest score that is still drawn is found by counting around random pivots, so only the
documents drawn are ever sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from pitchlog.llm.ordering import numbered
from pitchlog.llm.words import PLAIN
from pitchlog.session import stored

BUCKETS = 10_000
#: Bytes of a text whose words are held at a time.
PIECE = 1 << 20
PIVOTS = 24


def feature_buckets(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of a text's words and pairs of neighbouring words, in pieces.

    Words are runs of ASCII letters and digits and of all characters outside ASCII, with A-Z in lower case. The
    words of a pair are joined by a space. A null text has none.
    """
    data, start, last = (text or "").encode().translate(PLAIN), 0, None
    while start < len(data):
        end = data.find(b" ", start + PIECE) if len(data) - start > PIECE else -1
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        single = list(map(zlib.crc32, words))
        # A checksum goes on from that of the word before: no pair is ever joined.
        before = single[:-1] if last is None else [last, *single[:-1]]
        after = words[1:] if last is None else words
        pairs = map(zlib.crc32, [b" " + w for w in after], before)
        yield np.array([*single, *pairs], dtype=np.int64) % BUCKETS
        start, last = end, single[-1] if single else last


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts(text)`` fall into each bucket."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for frame in frames:
            for text in frame["text"]:
                for found in feature_buckets(text):
                    counts += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "n": counts[used]})

    summed = texts.select("text").mapInPandas(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in summed.collect():  # at most BUCKETS rows
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over that in the source, rounded down."""
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weights(gains: np.ndarray) -> Callable[[Column], Column]:
    """A column function from text to ``n_features`` and ``weight``, the mean gain rounded down (0 without features)."""

    @F.pandas_udf("n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n = total = 0
            for found in feature_buckets(text):
                n += len(found)
                total += int(gains[found].sum())
            rows.append((n, total // n if n else 0))
        return pd.DataFrame(rows, columns=["n_features", "weight"])

    return weigh


def gumbel(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number that depends on the id and seed only, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def kth_smallest(rows: DataFrame, key: Column, k: int, seed: int = 7):
    """The ``k``-th smallest ``key``, a struct, of ``rows``, from 1, by distributed quickselect.

    Each round draws random pivots between the limits known so far and counts, in one pass and
    exactly, how many keys lie below, at and above each. The limits close in on the ``k``-th key until
    it is a pivot. Only pivots and counts reach the driver.
    """
    keys = rows.select(key.alias("key"))
    schema = keys.schema["key"].dataType
    low = high = None
    while True:
        live = keys
        if low is not None:
            live = live.where(F.col("key") > _literal(low, schema))
        if high is not None:
            live = live.where(F.col("key") < _literal(high, schema))
        pivots = sorted(
            (r["key"] for r in live.orderBy(F.xxhash64("key", F.lit(seed))).limit(PIVOTS).collect()),
            key=lambda r: tuple((x is not None, x) for x in r),
        )
        if not pivots:
            raise ValueError(f"there are fewer than {k} keys")
        limits = [_literal(p, schema) for p in pivots]
        counts = keys.agg(
            *(F.count_if(F.col("key") < p).alias(f"below{i}") for i, p in enumerate(limits)),
            *(F.count_if(F.col("key") == p).alias(f"at{i}") for i, p in enumerate(limits)),
        ).first()
        for i, pivot in enumerate(pivots):
            below, at = counts[f"below{i}"], counts[f"at{i}"]
            if below < k <= below + at:
                return limits[i]
            if below < k:
                low = pivot
            else:
                high = pivot
                break
        seed += 1


def _literal(row, schema) -> Column:
    """A struct of constants with the types of ``schema``."""
    return F.struct(*(F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, schema)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null for those not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down: those with the highest
    scores, equal ones by ``doc_id``, null first. Null and empty texts have no features and weight 0.
    Repeated rows are documents of their own, with the same score. An empty table gives no rows; an
    empty target only makes rare features count more.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", weights(gains)(F.col("text")).alias("w")).select("doc_id", "w.n_features", "w.weight")
    score = (F.col("weight") + gumbel(F.col("doc_id"), seed)).alias("score")
    scored = stored(weighed.select("*", score, F.monotonically_increasing_id().alias("row")), "importance-scores")
    # Each word but the first also ends a pair.
    enough = F.col("n_features") >= 2 * min_words - 1
    count = percent * scored.where(enough).count() // 100
    if not count:
        return scored.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    order = F.struct((-F.col("score")).alias("score"), "doc_id", "n_features", "row")
    last = kth_smallest(scored.where(enough), order, count)
    drawn = enough & (order <= last)
    winners = numbered(scored.where(drawn).withColumn("all", F.lit(0)), [-F.col("score"), "doc_id", "n_features", "row"], "all", "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return winners.select(*columns, (F.col("rank") + 1).alias("rank")).unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
