"""Toxicity scores from subword embeddings.

A passage is ``PASSAGE_WORDS`` words long. Its vector is the average of the vectors of all its
character n-grams, and a linear softmax turns it into class probabilities. Vectors and
softmax are trained together. A misspelling or inflection that never occurred in training
shares most of its n-grams, and so its score, with the word it comes from. A document is as
toxic as its worst passage, so a few words count the same in a short text and in a long one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from pitchlog.llm.words import blocks

BUCKETS = 1 << 17
GRAM_BYTES = (3, 4, 5)
#: One word: neighbours would only dilute the n-grams of a rare insult.
PASSAGE_WORDS = 1


@dataclass(frozen=True)
class Grams:
    """N-grams of a block of texts: bucket and passage of each, and the passages' documents."""

    bucket: np.ndarray
    passage: np.ndarray
    doc_of: np.ndarray


def grams_of(run: list[bytes]) -> Grams:
    """The n-grams within each word, its borders included, of texts given as plain bytes."""
    data = np.frombuffer(b"  ".join([b"", *run, b""]), dtype=np.uint8)
    blank = data == 32
    starts = blank[:-1] & ~blank[1:]
    word = np.cumsum(starts)
    limits = np.cumsum([0] + [len(t) + 2 for t in run])
    first_word = np.concatenate([[0], word])[limits]
    words = np.diff(first_word)
    passages = -(-words // PASSAGE_WORDS)
    first_passage = np.cumsum(passages) - passages
    doc_of = np.repeat(np.arange(len(run)), passages)
    doc = np.repeat(np.arange(len(run)), words)
    in_doc = np.arange(len(doc)) - first_word[doc]
    passage_of = (first_passage[doc] + in_doc // PASSAGE_WORDS).astype(np.int32)
    buckets, owners = [], []
    code = data.astype(np.uint32) * np.uint32(0x01000193)
    for n in range(2, max(GRAM_BYTES) + 1):
        code = code[:-1] * np.uint32(0x9E3779B1) + data[n - 1 :]
        if n == 2:
            inside = np.ones(len(code), dtype=bool)
        else:
            inside = inside[: len(code)] & ~blank[n - 2 : n - 2 + len(code)]
        if n in GRAM_BYTES:
            at = np.flatnonzero(inside)
            mixed = code[at] ^ (code[at] >> np.uint32(15))
            buckets.append(((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(15)).astype(np.int32))
            owners.append(passage_of[np.maximum(word[np.minimum(at + 1, len(word) - 1)] - 1, 0)] if len(passage_of) else at[:0])
    return Grams(np.concatenate(buckets), np.concatenate(owners), doc_of)


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram adds to the log-odds of its passage, and the log-odds without any."""

    gains: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability of being toxic for each text: that of its worst passage."""
        return np.concatenate([np.empty(0), *(self._block(run) for run in blocks(texts))])

    def _block(self, run: list[bytes]) -> np.ndarray:
        grams = grams_of(run)
        odds = np.full(len(run), self.bias)
        if len(grams.doc_of):
            n = len(grams.doc_of)
            sums = np.bincount(grams.passage, self.gains[grams.bucket], n)
            mean = sums / np.maximum(np.bincount(grams.passage, minlength=n), 1)
            worst = np.full(len(run), -np.inf)
            np.maximum.at(worst, grams.doc_of, mean)
            odds = self.bias + np.where(np.isfinite(worst), worst, 0.0)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(texts: list[str], labels: np.ndarray, dims: int = 8, epochs: int = 12, rate: float = 0.5, seed: int = 5) -> ToxicityModel:
    """Fit n-gram vectors and the softmax over them by stochastic gradient descent.

    In the first epochs every passage of a document carries its label; from then on only its
    worst passage does. Steps are scaled by each n-gram's own past gradients.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (dims, 2)).astype(np.float32)
    share = min(max(float(np.mean(labels)) if len(labels) else 0.0, 1e-3), 1 - 1e-3)
    bias = np.array([0.0, np.log(share / (1 - share))])
    past, past_softmax, past_bias = np.full(BUCKETS, 1e-6, dtype=np.float32), 1e-6, 1e-6
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), 64):
            chosen = order[low : low + 64]
            for run, wanted in _labelled_blocks([texts[i] for i in chosen], labels[chosen]):
                g = grams_of(run)
                if not len(g.bucket):
                    continue
                n = len(g.doc_of)
                count = np.maximum(np.bincount(g.passage, minlength=n), 1)
                lean = vectors @ (softmax[:, 1] - softmax[:, 0])
                odds = np.bincount(g.passage, lean[g.bucket], n) / count + bias[1] - bias[0]
                if epoch < 2:
                    weight = 1 / np.bincount(g.doc_of)[g.doc_of]
                else:
                    worst = np.lexsort((odds, g.doc_of))
                    last = np.flatnonzero(np.append(np.diff(g.doc_of[worst]) != 0, True))
                    weight = np.zeros(n)
                    weight[worst[last]] = 1.0
                error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - wanted[g.doc_of]) * weight
                used = np.flatnonzero(weight[g.passage] > 0)
                bucket, passage = g.bucket[used], g.passage[used]
                pull = np.bincount(bucket, (error / count)[passage], BUCKETS).astype(np.float32)
                touched = np.flatnonzero(pull)
                mean_vectors = pull[touched] @ vectors[touched]
                past[touched] += pull[touched] ** 2
                step = rate * pull[touched] / np.sqrt(past[touched])
                vectors[touched] -= step[:, None] * (softmax[:, 1] - softmax[:, 0])[None, :]
                past_softmax += float(mean_vectors @ mean_vectors)
                softmax[:, 1] -= 0.1 * rate * mean_vectors / np.sqrt(past_softmax)
                softmax[:, 0] += 0.1 * rate * mean_vectors / np.sqrt(past_softmax)
                past_bias += float(error.sum()) ** 2
                bias[1] -= 0.1 * rate * error.sum() / np.sqrt(past_bias)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def _labelled_blocks(texts: list[str], labels: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray]]:
    at = 0
    for run in blocks(texts):
        yield run, labels[at : at + len(run)]
        at += len(run)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, toxic_docs: int = 1200, other_docs: int = 1800, longest: int = 200_000
) -> ToxicityModel:
    """Train on a sample of the documents that ``labels(doc_id, toxic)`` marks 1 or 0.

    At most ``toxic_docs`` and ``other_docs`` labels of each kind are drawn, by a hash of
    ``doc_id``, so that reruns draw the same. Texts of more than ``longest`` characters are
    not trained on. With these bounds the sample fits on one machine at any corpus size.
    Null labels and labels without a document are passed over. Without any label of one
    kind, every text gets a score near the other kind's.
    """
    order = F.xxhash64("doc_id")
    known = labels.select("doc_id", "toxic").where("doc_id is not null")
    drawn = known.where("toxic = 1").orderBy(order).limit(toxic_docs)
    drawn = drawn.union(known.where("toxic = 0").orderBy(order).limit(other_docs))
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .where(F.length("text") <= longest)
        .orderBy(order)
        .select("text", "toxic")
        .toPandas()
    )
    return train(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=np.int64))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The model's score for a whole text, from 0 to 1; a null text counts as empty."""
    return F.pandas_udf(lambda texts: pd.Series(model.scores(texts)), "double")(text)
