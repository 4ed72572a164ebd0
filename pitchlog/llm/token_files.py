"""Token ids of a corpus in compact binary blocks.

Documents are tokenised in ascending ``doc_id`` order and their ids are written in blocks of
about a million. Within a block, ids are replaced by their rank by frequency, so the usual
ones fit in a byte. Each rank takes one to four whole bytes. The lengths stand apart in control
bytes, four ranks to a byte, which lets numpy decode a whole block through a lookup table.

The blocks are rows of a Parquet table. Spark commits its files as a whole, so a lost
executor leaves no partial output, and any store that Spark writes to will do.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pitchlog.llm.words import blocks, span_hashes

BLOCK_IDS = 1 << 20
BLOCK_SCHEMA = """part int, block int, doc_ids array<bigint>, n_tokens array<bigint>, ids_by_rank binary,
    controls binary, ranks binary"""
#: Ends every document.
END_ID = 0
#: Distinct words whose ids a Python worker remembers.
KNOWN_WORDS = 2_000_000
_LENGTHS = np.array([[(c >> (2 * i) & 3) + 1 for i in range(4)] for c in range(256)], dtype=np.uint8)

_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
#: Bytes that begin a character which is not white space, whatever follows.
_VISIBLE = np.array([32 < b < 127 or b >= 0xC3 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``ids_by_rank, controls, ranks`` of an array of unsigned 32-bit ids."""
    used, at, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(used), dtype="<u4")
    rank[order] = np.arange(len(used))
    ranks = rank[at]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    four = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    four[: len(ids)] = extra
    controls = four.reshape(-1, 4) @ np.array([1, 4, 16, 64], dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return used[order].astype("<u4").tobytes(), controls.astype(np.uint8).tobytes(), data.tobytes()


def unpack_ids(ids_by_rank: bytes, controls: bytes, ranks: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack_ids`` packed."""
    lengths = _LENGTHS[np.frombuffer(controls, dtype=np.uint8)].reshape(-1)[:n]
    wide = np.zeros((n, 4), dtype=np.uint8)
    wide[np.arange(4) < lengths[:, None]] = np.frombuffer(ranks, dtype=np.uint8)
    return np.frombuffer(ids_by_rank, dtype="<u4")[wide.view("<u4").reshape(-1)]


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class WordEncoder:
    """A byte-level BPE tokenizer that remembers the ids of words.

    Such a tokenizer splits a text into words before it merges anything, so each distinct word
    needs encoding only once. Texts are cut only where that split always falls: before a
    space that a visible character follows, after a run of letters, and after a single line
    break. Words are remembered by a 64-bit hash.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        model = parsed["model"]
        #: Tokens that are recognised by name within a text, before it is split into words.
        self.named = [t["content"].encode() for t in parsed.get("added_tokens") or []]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        #: Encodes one word of letters without splitting it again.
        self.letters_only = BPE(vocab=model["vocab"], merges=merges, cache_capacity=0)
        self.characters = _byte_characters()
        self._forget()

    def _forget(self) -> None:
        self.words = np.empty(0, dtype=np.uint64)
        self.starts = np.empty(0, dtype=np.int64)
        self.counts = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def encode(self, run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and each text's number of ids."""
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        joined = b"".join(run)
        limits = np.cumsum([0] + [len(t) for t in run])
        if not joined:
            return self.ids[:0], np.zeros(len(run), dtype=np.int64)
        if any(name in joined for name in self.named):
            found = [self._with_names(t) for t in run]
            return np.concatenate(found), np.array([len(ids) for ids in found])
        data = np.frombuffer(joined, dtype=np.uint8)
        letter = _LETTER[data]
        # A byte pair that begins with 0xC3 is an accented letter, but for the signs of multiplication and division.
        accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        letter[:-1] |= accented
        letter[1:] |= accented
        visible = _VISIBLE[data]
        cut = np.zeros(len(data), dtype=bool)
        cut[:-1] = (data[:-1] == 32) & visible[1:]
        cut[1:] |= letter[:-1] & ~letter[1:] & (data[1:] < 128)
        cut[2:] |= (data[1:-1] == 10) & visible[2:] & (_VISIBLE[data[:-2]] | letter[:-2])
        cut[limits[:-1][np.diff(limits) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, at, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        where = np.searchsorted(self.words, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        if len(self.words):
            known = self.words[np.minimum(where, len(self.words) - 1)] == hashes
        if not known.all():
            new = np.flatnonzero(~known)
            others = np.concatenate([[0], np.cumsum(~letter)])
            first, last = starts[at[new]], ends[at[new]]
            inner = np.minimum(first + (data[first] == 32), last)
            plain = (others[last] == others[inner]) & (last > inner)
            self._learn(hashes[new], [joined[a:b] for a, b in zip(first, last)], plain)
            where = np.searchsorted(self.words, hashes)
        word = where[back]
        counts = self.counts[word]
        total = np.cumsum(counts)
        ids = self.ids[np.repeat(self.starts[word] - (total - counts), counts) + np.arange(total[-1])]
        before = np.concatenate([[0], total])[np.searchsorted(starts, limits)]
        return ids, np.diff(before)

    def _with_names(self, text: bytes) -> np.ndarray:
        """The ids of one text; one that holds a token's name is left to the tokenizer as a whole."""
        if any(name in text for name in self.named):
            return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, dtype=np.uint32)
        return self.encode([text])[0]

    def _learn(self, hashes: np.ndarray, words: list[bytes], plain: np.ndarray) -> None:
        """Encode new words; ``plain`` marks those of letters alone, with or without a space before them."""
        tokenize, names, found = self.letters_only.tokenize, self.characters, []
        for word, letters in zip(words, plain.tolist()):
            if letters:
                found.append([t.id for t in tokenize(word.decode("latin-1").translate(names))])
            else:
                found.append(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        place = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, place, hashes)
        self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, place, counts)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=counts.sum())])


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder for each tokenizer and Python worker, kept from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def _blocks_of_ids(definition: str):
    def row(block: int, doc_ids: list, counts: list, ids: list[np.ndarray]) -> pd.DataFrame:
        packed = pack_ids(np.concatenate(ids))
        return pd.DataFrame(
            [(TaskContext.get().partitionId(), block, doc_ids, np.concatenate(counts), *packed)],
            columns=["part", "block", "doc_ids", "n_tokens", "ids_by_rank", "controls", "ranks"],
        )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, block, size = _encoder(definition), 0, 0
        doc_ids, counts, ids = [], [], []
        for frame in frames:
            named, at = frame["doc_id"].astype(object).where(frame["doc_id"].notna(), None).tolist(), 0
            for texts in blocks(frame["text"], lambda t: (t or "").encode()):
                found, n = encoder.encode(texts)
                ids.append(np.insert(found, np.cumsum(n), END_ID))
                counts.append(n + 1)
                doc_ids += named[at : at + len(texts)]
                at += len(texts)
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield row(block, doc_ids, counts, ids)
                    block, size = block + 1, 0
                    doc_ids, counts, ids = [], [], []
        if doc_ids:
            yield row(block, doc_ids, counts, ids)

    return run


def write_token_ids(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Tokenise ``docs(doc_id, text)`` and write the ids to ``path``, in ascending ``doc_id`` order.

    ``tokenizer_file`` defines a byte-level BPE tokenizer; the driver reads it and sends it to
    the executors. Special tokens are not added, but where a text holds the name of one, the tokenizer
    takes it for that token. Each document ends with ``END_ID``; a null or empty text has that id alone. Rows with
    the same ``doc_id`` follow each other, and rows without one come first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(_blocks_of_ids(definition), BLOCK_SCHEMA).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in ``path``; ``start`` counts the ids before it."""
    return _read(spark, path, "ids array<bigint>", lambda ids: [ids.astype(np.int64)])


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in ``path``.

    The checksum covers the document's ids as little-endian unsigned 32-bit integers.
    """
    return _read(spark, path, "n_tokens long, ids_crc32 long", lambda ids: [len(ids), zlib.crc32(ids.astype("<u4").tobytes())])


def _read(spark: SparkSession, path: str, columns: str, describe) -> DataFrame:
    names = [c.split()[0] for c in columns.split(",")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ends = np.cumsum(row.n_tokens)
                ids = unpack_ids(row.ids_by_rank, row.controls, row.ranks, int(ends[-1]))
                out = pd.DataFrame([describe(part) for part in np.split(ids, ends[:-1])], columns=names)
                out.insert(0, "doc_id", pd.array(row.doc_ids, dtype="Int64"))
                out.insert(1, "within", ends - row.n_tokens)
                yield out.assign(part=row.part, block=row.block)

    stored_blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = stored_blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select(
        "part",
        "block",
        (F.col("part_start") + F.coalesce(F.sum("n").over(earlier.partitionBy("part").orderBy("block")), F.lit(0))).alias("block_start"),
    )
    decoded = stored_blocks.mapInPandas(run, f"doc_id long, within long, {columns}, part int, block int")
    return decoded.join(starts, ["part", "block"]).select("doc_id", (F.col("block_start") + F.col("within")).alias("start"), *names)
