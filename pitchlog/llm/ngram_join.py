"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands. Documents that agree on a whole band are
candidates, found by a shuffle on band hashes. Every candidate pair is then verified
on its full n-gram sets. Pairs are counted where they are verified and are never
written out, so a group of thousands of copies costs no rows beyond its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitchlog.llm.components import components
from pitchlog.llm.tables import stored
from pitchlog.llm.words import blocks, mix, shingles, word_hashes

#: Documents in a block of a large candidate group; two blocks are compared at a time.
BLOCK_DOCS = 256
#: N-grams whose membership is multiplied at a time, which bounds the matrices' memory.
GRAM_CHUNK = 4096


def choose_bands(threshold: float, recall: float, hashes: int) -> tuple[int, int]:
    """``(bands, rows)``: the most selective split of ``hashes`` that still finds a pair at
    ``threshold`` with probability ``recall``, which is ``1 - (1 - threshold**rows)**bands``."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - threshold**rows) ** bands >= recall:
            return bands, rows
    raise ValueError(f"{hashes} hashes cannot reach recall {recall} at similarity {threshold}")


def _wordless_keys(text: str | None) -> np.ndarray:
    """The identity of a text without words as two hashes; null equals only null."""
    data = b"null" if text is None else b"text" + text.encode("utf-8", "replace")
    return np.frombuffer(blake2b(data, digest_size=16).digest(), dtype=np.int64)


def _signatures(n: int, bands: int, rows: int):
    """Per document: its words' identity as two hashes, and one hash for each band.

    A text without words is identified by its characters. Texts are taken from Arrow block by block,
    so that a worker never holds a whole batch of them as Python strings.
    """
    factors = np.random.default_rng(11).integers(1, 2**62, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    places = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in blocks(text.as_py() for text in batch["text"]):
                ids, texts = (batch[name].slice(at, len(block)) for name in ("doc_id", "text"))
                at += len(block)
                words, counts = word_hashes(block)
                full = counts > 0
                starts = (np.cumsum(counts) - counts)[full]
                order = np.arange(len(words), dtype=np.uint64) - np.repeat(np.cumsum(counts) - counts, counts).astype(np.uint64)
                grams, sizes = shingles(words, counts, n)
                firsts = (np.cumsum(sizes) - sizes)[full]
                out = {"doc_id": ids, "words": pa.array(counts)}
                wordless = [_wordless_keys(texts[i].as_py()) for i in np.flatnonzero(~full).tolist()]
                for place, (name, salt) in enumerate((("key1", 1), ("key2", 2))):
                    key = np.zeros(len(block), dtype=np.uint64)
                    if full.any():
                        key[full] = np.add.reduceat(mix(words + order * mix(np.array([salt], dtype=np.uint64))), starts)
                    key = key.view(np.int64)
                    key[~full] = [keys[place] for keys in wordless]
                    out[name] = pa.array(key)
                found = np.zeros((len(block), bands), dtype=np.uint64)
                if full.any():
                    for band in range(bands):
                        for row in range(rows):
                            least = np.minimum.reduceat(grams * factors[band * rows + row], firsts)
                            found[full, band] += mix(least) * places[row]
                ends = np.arange(len(block) + 1, dtype=np.int32) * bands
                out["bands"] = pa.ListArray.from_arrays(ends, found.view(np.int64).ravel())
                yield pa.RecordBatch.from_pydict(out)

    return run


def _verified(n: int, threshold: float):
    """Links among the documents of one group, or between two blocks of a large group."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        grams = []
        for block in blocks(frame["text"]):
            found, sizes = shingles(*word_hashes(block), n)
            grams += [np.unique(part) for part in np.split(found, np.cumsum(sizes)[:-1])]
        sizes = np.fromiter(map(len, grams), dtype=np.int64, count=len(grams))
        vocabulary, column = np.unique(np.concatenate(grams), return_inverse=True)
        row = np.repeat(np.arange(len(grams)), sizes)
        by_column = np.argsort(column, kind="stable")
        row, column = row[by_column], column[by_column]
        shared = np.zeros((len(grams), len(grams)), dtype=np.float32)
        for low in range(0, len(vocabulary), GRAM_CHUNK):
            a, b = np.searchsorted(column, [low, low + GRAM_CHUNK])
            has = np.zeros((len(grams), GRAM_CHUNK), dtype=np.float32)
            has[row[a:b], column[a:b] - low] = 1
            shared += has @ has.T
        linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
        np.fill_diagonal(linked, False)
        root = np.arange(len(grams))
        while True:
            nearest = np.where(linked, root[None, :], len(grams)).min(axis=1)
            lower = np.minimum(root, nearest)
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        if frame["first"][0] != frame["second"][0]:
            # Pairs inside one block are counted where the block meets itself.
            linked &= frame["block"].to_numpy()[:, None] != frame["block"].to_numpy()[None, :]
        ids = frame["doc_id"].to_numpy()
        return pd.DataFrame({"doc_id": ids, "links": linked @ frame["copies"].to_numpy(), "root": ids[root]})

    return run


def ngram_links(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.998, hashes: int = 128
) -> DataFrame:
    """One row per document: ``doc_id, class_id, links``.

    Two documents are linked when the Jaccard similarity of their sets of word
    ``n``-grams is at least ``threshold``. ``links`` counts a document's partners, exact
    copies included. ``class_id`` is the smallest ``doc_id`` that links lead to.

    Reads only ``doc_id`` and ``text``. Words are compared without case or punctuation. A
    text shorter than ``n`` words counts as one n-gram. A text without words is linked only to
    texts of the same characters, and a null text only to null texts. Repeated rows are copies of each other, and a
    ``doc_id`` must not stand for two texts. A null ``doc_id`` has null results. An empty table gives no rows.

    Texts with equal words are joined as one before anything is compared. Candidate
    groups are the connected components of shared bands. A group of more than
    ``BLOCK_DOCS`` documents is verified block against block, in tasks of bounded size.
    """
    bands, rows = choose_bands(threshold, recall, hashes)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        docs.where("doc_id is not null").mapInArrow(
            _signatures(n, bands, rows), "doc_id long, words long, key1 long, key2 long, bands array<long>"
        ),
        "signatures",
    )
    texts = stored(
        signed.groupBy("key1", "key2").agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.any_value("words").alias("words"),
            F.any_value("bands").alias("bands"),
        ),
        "texts",
    )
    banded = texts.where("words > 0").select("first_id", F.posexplode("bands").alias("band", "hash"))
    met = banded.groupBy("band", "hash").agg(F.min("first_id").alias("b"), F.max("first_id").alias("top")).where("b < top")
    candidates = banded.join(met, ["band", "hash"]).select(F.col("first_id").alias("a"), "b")
    groups = stored(components(candidates), "candidate-groups")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("n_blocks"))
    members = stored(
        groups.join(sizes, "component")
        .join(texts.select(F.col("first_id").alias("node"), "copies"), "node")
        .select(
            F.col("node").alias("doc_id"),
            "component",
            "copies",
            "n_blocks",
            F.pmod(F.xxhash64("node"), "n_blocks").alias("block"),
        ),
        "members",
    )
    verified = stored(
        docs.join(members, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .groupBy("component", "first", "second")
        .applyInPandas(_verified(n, threshold), "doc_id long, links long, root long"),
        "links",
    )
    classes = components(verified.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    linked = verified.groupBy("doc_id").agg(F.sum("links").alias("near"))
    known = stored(
        texts.select("key1", "key2", "first_id", "copies")
        .join(linked.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        .join(classes.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "key1",
            "key2",
            F.coalesce("component", "first_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"),
        ),
        "known-texts",
    )
    found = signed.select("doc_id", "key1", "key2").join(known, ["key1", "key2"]).select("doc_id", "class_id", "links")
    unnamed = docs.where("doc_id is null").select(
        "doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(None).cast("long").alias("links")
    )
    return found.unionByName(unnamed)
