"""Group documents into training batches with as little padding as possible.

All sequences of a batch are padded to one length. The lengths to pad to come from dynamic
programming over the histogram of all lengths. Batches of a fixed token budget are then
formed among the sequences that share a padded length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from pitchlog.llm.tables import stored

#: Sequences numbered by one task; longer buckets are numbered in several parts.
PART_ROWS = 2048


def best_lengths(counts: np.ndarray, buckets: int) -> list[int]:
    """The padded lengths, at most ``buckets`` of them, with the least padding in total.

    ``counts[i]`` is the number of sequences of length ``i``. Every length is padded to the
    next of the returned lengths. The largest length that occurs is one of them.
    """
    used = np.flatnonzero(counts)
    if not len(used):
        return []
    rows = np.concatenate([[0], np.cumsum(counts[used])]).astype(np.float64)
    # cost[j]: tokens after padding of the j shortest lengths, with the buckets so far.
    cost = np.concatenate([[0.0], np.full(len(used), np.inf)])
    choices = []
    for _ in range(min(buckets, len(used))):
        new, choice = cost.copy(), np.full(len(used) + 1, -1)
        for j in range(1, len(used) + 1):
            total = cost[:j] + (rows[j] - rows[:j]) * used[j - 1]
            i = int(np.argmin(total))
            if total[i] < new[j]:
                new[j], choice[j] = total[i], i
        cost = new
        choices.append(choice)
    lengths, j = [], len(used)
    for choice in reversed(choices):
        if j and choice[j] >= 0:
            lengths.append(int(used[j - 1]))
            j = int(choice[j])
    return lengths[::-1]


def pack(
    sizes: DataFrame, context: int = 4096, step: int = 1, buckets: int = 16, batch_tokens: int = 65536
) -> DataFrame:
    """Batches of padded sequences: ``doc_id, piece, start, length, padded, batch, slot``.

    ``sizes(doc_id, size)`` has a row for each document. A document longer than ``context``
    is cut into consecutive pieces, so that all its tokens are kept. ``start`` is the piece's first
    token. The padded lengths are those with the least padding in total; with a ``step`` above 1, the least among its
    multiples. A batch holds as
    many sequences of one ``padded`` length as fit in ``batch_tokens``, at least one, and only the
    last batch of each length may hold fewer. Batches are numbered within their length.

    The rows are one for each piece. Documents of size 0 or null have nothing to pack and no
    rows. Rows with the same ``doc_id`` are packed each on their own. No rows give no batches.
    """
    pieces = stored(
        sizes.where("size > 0")
        .select("doc_id", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(size - 1) div {context}"))).alias("piece"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece") * context).alias("start"),
            F.least(F.lit(context), F.col("size") - F.col("piece") * context).alias("length"),
        )
        .withColumn("steps", F.ceil(F.col("length") / step)),
        "pieces",
    )
    counts = np.zeros(-(-context // step) + 1, dtype=np.int64)
    for steps, n in pieces.groupBy("steps").count().collect():  # at most context / step rows
        counts[steps] = n
    lengths = best_lengths(counts, buckets)
    if not lengths:
        return pieces.select("doc_id", "piece", "start", "length", *(F.lit(0).cast("long").alias(c) for c in ("padded", "batch", "slot")))
    ends = np.cumsum(counts)
    rows = np.diff([0, *(ends[n] for n in lengths)])
    bucket = F.size(F.filter(F.array(*map(F.lit, lengths)), lambda n: n < F.col("steps")))
    parts = F.array(*(F.lit(int(-(-n // PART_ROWS))).cast("long") for n in rows))
    dealt = (
        pieces.withColumn("bucket", bucket)
        .withColumn("padded", (F.element_at(F.array(*map(F.lit, lengths)), F.col("bucket") + 1) * step).cast("long"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.element_at(parts, F.col("bucket") + 1)))
    )
    before = Window.partitionBy("bucket").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(
        dealt.groupBy("bucket", "part")
        .agg(F.count("*").alias("n"))
        .select("bucket", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")),
        "pack-offsets",
    )
    within = Window.partitionBy("bucket", "part").orderBy(F.xxhash64("piece", "doc_id"), "doc_id", "piece", "length")
    return (
        dealt.withColumn("n", F.row_number().over(within) - 1)
        .join(offsets, ["bucket", "part"])
        .withColumn("n", F.col("n") + F.col("offset"))
        .withColumn("fits", F.greatest(F.lit(1), F.expr(f"{batch_tokens} div padded")))
        .select("doc_id", "piece", "start", "length", "padded", F.expr("n div fits").alias("batch"), F.expr("n % fits").alias("slot"))
    )
