"""Quality scores from document statistics.

A Gaussian kernel over a few statistics of a text tells prose from shouting, symbol noise,
tables and repetition, wherever the boundary runs. Random Fourier features approximate the
kernel, so that a ridge regression on them can be fitted from sums: each partition adds up
its part of the normal equations, and only the totals reach the driver. An isotonic
step then turns the regression's value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pitchlog.llm.tables import stored

STATISTICS = ("log_words", "word_length", "distinct", "repeated", "capitals", "symbols", "bars", "full_stops", "lines")
LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bytes that are not symbols: letters, digits, white space, common punctuation, and all beyond ASCII.
ORDINARY = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b).isspace() or chr(b) in ".,;:'\"?-")
FEATURES = 192
FOLDS = 5
#: Score intervals in which the isotonic step counts labels.
BINS = 1000


def statistics(text: str | None) -> tuple[float, ...]:
    """The ``STATISTICS`` of a whole text; all 0 for a null or empty one."""
    text = text or ""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    data = text.encode("utf-8", "replace")
    n, size = len(words), len(data)
    return (
        float(np.log1p(n)),
        min(size / n, 40.0),
        len(set(words)) / n**0.8,
        sum(map(eq, words, words[1:])) / n,
        (size - len(data.translate(None, LETTERS))) / size,
        len(data.translate(None, ORDINARY)) / size,
        text.count("|") / n,
        text.count(".") / n,
        text.count("\n") / n,
    )


def text_statistics(text: Column) -> Column:
    """``statistics`` of a column of texts as an array of doubles. One text at a time is held as a Python string."""

    @F.arrow_udf("array<double>")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return of_texts(text)


def _table(stats: pa.Array) -> np.ndarray:
    """A row of statistics for each text."""
    return stats.flatten().to_numpy().reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class QualityModel:
    """Random features of standardised statistics, their weights, and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: np.ndarray

    def features(self, stats: pd.Series | np.ndarray) -> np.ndarray:
        x = (np.vstack(list(stats)) - self.centre) / self.scale
        waves = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(x), 1))])

    def values(self, stats: pd.Series | np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights if len(stats) else np.empty((0, *self.weights.shape[1:]))

    def scores(self, stats: pd.Series | np.ndarray) -> np.ndarray:
        return self.curve[_bin(self.values(stats))]


def _bin(values: np.ndarray) -> np.ndarray:
    """The interval of a regression value; values run from about 0 to 1."""
    return np.clip((values + 0.5) * (BINS / 2), 0, BINS - 1).astype(np.int64)


def isotonic(ones: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The rising curve closest to ``ones / rows``, filled in between intervals that have rows."""
    used = np.flatnonzero(rows)
    if not len(used):
        return np.full(len(rows), 0.5)
    steps: list[list[float]] = []
    for i in used:
        steps.append([float(ones[i]), float(rows[i]), 1])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            a, b, n = steps.pop()
            steps[-1] = [steps[-1][0] + a, steps[-1][1] + b, steps[-1][2] + n]
    levels = np.concatenate([np.full(int(n), a / b) for a, b, n in steps])
    return np.interp(np.arange(len(rows)), used, levels)


def fit_quality(stats: DataFrame, labels: DataFrame, ridge: float = 1.0, seed: int = 3) -> QualityModel:
    """Fit on every document with a label.

    ``stats(doc_id, stats)`` holds ``text_statistics``, ``labels(doc_id, quality)`` a label
    of 1 for good or 0 for poor. Null labels and labels without a document are passed over;
    a document with both labels counts as good. Without any usable label every score is 0.5.

    The normal equations are summed for each of ``FOLDS`` parts of the documents. Leaving a
    part out is then a subtraction, so the calibration sees only scores of documents that
    the regression behind them was not fitted on.
    """
    marks = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    known = stored(
        stats.select("doc_id", "stats").join(marks, "doc_id").withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")),
        "labelled-statistics",
    )
    k = len(STATISTICS)
    moments = known.agg(
        *(F.avg(F.col("stats")[i]) for i in range(k)), *(F.stddev_pop(F.col("stats")[i]) for i in range(k))
    ).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array([m or 0.0 for m in moments[:k]]),
        np.array([max(s or 0.0, 1e-3) for s in moments[k:]]),
        rng.normal(0, 1 / np.sqrt(k), (k, FEATURES)),
        rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.full(BINS, 0.5),
    )
    if moments[0] is None:
        return model
    width = FEATURES + 1

    def part_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, width, width + 1))
        for frame in frames:
            for fold, rows in frame.groupby("fold"):
                z = model.features(rows["stats"])
                sums[fold] += z.T @ np.column_stack([z, rows["label"].to_numpy(dtype=float)])
        yield pd.DataFrame({"part": np.arange(FOLDS * width), "sums": list(sums.reshape(-1, width + 1))})

    totals = np.zeros((FOLDS * width, width + 1))
    added = (
        known.mapInPandas(part_sums, "part int, sums array<double>")
        .groupBy("part")
        .agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(width + 1))).alias("sums"))
    )
    for part, sums in added.collect():  # FOLDS * width rows, whatever the size of the corpus
        totals[part] = sums
    totals = totals.reshape(FOLDS, width, width + 1)

    def solved(sums: np.ndarray) -> np.ndarray:
        penalty = ridge * np.eye(width)
        penalty[-1, -1] = 1e-9
        return np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    held_out = QualityModel(
        model.centre, model.scale, model.directions, model.phases,
        np.column_stack([solved(totals.sum(axis=0) - totals[fold]) for fold in range(FOLDS)]), model.curve,
    )

    @F.pandas_udf("int")
    def score_bin(stats: pd.Series, fold: pd.Series) -> pd.Series:
        values = held_out.values(stats)
        return pd.Series(_bin(values[np.arange(len(values)), fold.to_numpy()]).astype(np.int32))

    ones, rows = np.zeros(BINS), np.zeros(BINS)
    counted = known.select("label", score_bin("stats", "fold").alias("bin")).groupBy("bin").agg(F.sum("label"), F.count("*"))
    for bin_, good, n in counted.collect():  # at most BINS rows
        ones[bin_], rows[bin_] = good, n
    return QualityModel(
        model.centre, model.scale, model.directions, model.phases, solved(totals.sum(axis=0)), isotonic(ones, rows)
    )


def quality(model: QualityModel, stats: Column) -> Column:
    """The model's score for an array of ``text_statistics``, from 0 to 1."""

    @F.arrow_udf("double")
    def of_statistics(stats: pa.Array) -> pa.Array:
        return pa.array(model.scores(_table(stats)))

    return of_statistics(stats)
