"""Judge urls by lists of host and path rules, held in Bloom filter cascades.

A rule such as ``example.org/en/`` covers a host with its subdomains and every path that
begins with the rule's. Each url therefore has a few keys, one for each shape of rule, and is
covered when one of them is listed. A cascade answers that for all keys of the corpus without
a join and without error: its first filter holds the listed keys, the second the corpus's keys that
the first one lets through by mistake, the third the listed keys that the second one lets
through, and so on until no mistake is left.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

BITS_PER_KEY = 12
PROBES = 6
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host``, its subdomains, and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def shape(self) -> tuple[int, int]:
        """Number of labels in the host and of characters in the path."""
        return self.host.count(".") + 1, len(self.path)


@dataclass
class Cascade:
    """Exact membership of hashed keys, for the keys that it was built over."""

    levels: list[np.ndarray] = field(default_factory=list)

    def _places(self, level: int, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        bits = np.uint64(len(self.levels[level]))
        steps = np.arange(1, PROBES + 1, dtype=np.uint64) + np.uint64(level * PROBES)
        return (h1[:, None] ^ (h2[:, None] | np.uint64(1)) * steps[None, :] * np.uint64(0x9E3779B97F4A7C15)) % bits

    def add(self, h1: np.ndarray, h2: np.ndarray) -> None:
        """Append a level that holds these keys."""
        self.levels.append(np.zeros(max(64, BITS_PER_KEY * len(h1)), dtype=bool))
        self.levels[-1][self._places(len(self.levels) - 1, h1, h2).ravel()] = True

    def passed(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """How many levels in a row let each key through."""
        depth, inside = np.zeros(len(h1), dtype=np.int32), np.ones(len(h1), dtype=bool)
        for level, bits in enumerate(self.levels):
            inside = inside & bits[self._places(level, h1, h2)].all(axis=1)
            depth += inside
        return depth

    def depth(self, h1: Column, h2: Column) -> Column:
        """``passed`` as a column. An odd number means that the key is listed."""

        def run(a: pd.Series, b: pd.Series) -> pd.Series:
            return pd.Series(self.passed(a.to_numpy(np.int64).view(np.uint64), b.to_numpy(np.int64).view(np.uint64)))

        return F.pandas_udf(run, "int")(h1, h2)


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(F.lit(1), key), F.xxhash64(F.lit(2), key)


def _as_arrays(hashed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = hashed.toPandas().to_numpy(dtype=np.int64).reshape(-1, 2).view(np.uint64)
    return rows[:, 0], rows[:, 1]


def build_cascade(listed: Sequence[str], universe: DataFrame) -> Cascade:
    """A cascade that is exact for every ``key`` of ``universe``.

    The driver holds the list, which its caller passed in, and the few keys of the corpus
    that the levels so far mistake for listed ones. A filter of 12 bits a key lets one key in
    300 through. When the mistakes outnumber the list, its first filter is doubled instead, so
    that what reaches the driver stays in proportion to the list.
    """
    spark = universe.sparkSession
    keys = spark.createDataFrame([(k,) for k in sorted(set(listed))], "key string").select(*_hashes(F.col("key")))
    h1, h2 = _as_arrays(keys)
    hashed = universe.select(*(h.alias(n) for h, n in zip(_hashes(F.col("key")), ("h1", "h2"))))
    own = set(zip(h1.tolist(), h2.tolist()))
    most = 1000 + 4 * len(own)
    cascade, spread = Cascade(), 1
    cascade.add(h1, h2)
    while True:
        depth = cascade.depth(F.col("h1"), F.col("h2"))
        # Keys that come through every level: listed ones and, after an odd number of levels, mistakes.
        through = hashed.where(depth == len(cascade.levels)).distinct()
        if len(cascade.levels) % 2:
            found = _as_arrays(through.limit(most + len(own) + 1))
            wrong = np.array([pair not in own for pair in zip(found[0].tolist(), found[1].tolist())], dtype=bool)
            if wrong.sum() > most:
                spread *= 2
                cascade = Cascade()
                cascade.add(np.resize(h1, len(h1) * spread), np.resize(h2, len(h2) * spread))
                continue
            next1, next2 = found[0][wrong], found[1][wrong]
        else:
            left = cascade.passed(h1, h2) == len(cascade.levels)
            next1, next2 = h1[left], h2[left]
        if not len(next1):
            return cascade
        cascade.add(next1, next2)


def url_parts(url: Column) -> dict[str, Column]:
    """``host`` and ``path`` of a url.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case. The path is what follows, up to ``?``, ``#`` or the end. Both are empty for null
    and for a url without ``://``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    located = F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", 1), F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", 2)
    return {"host": F.translate(located[0], CAPITALS, CAPITALS.lower()), "path": located[1]}


def _keys(shapes: Sequence[tuple[int, int]]) -> list[Column]:
    """For each shape of rule the only rule text of that shape that could cover the url, else null."""
    return [
        F.when(
            (F.length("path") >= length) & (F.size(F.split("host", r"\.")) >= labels),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)),
        )
        for labels, length in shapes
    ]


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages(page_id, url)``.

    ``rule`` is the longest rule that covers the url and ``verdict`` is that rule's. A url that no
    rule covers has a null ``rule`` and is on no list: its verdict is ``otherwise``. See
    ``url_parts`` for null and malformed urls. Repeated rows are judged each on their own.
    Without rules every url gets ``otherwise``.
    """
    shapes = sorted({rule.shape for rule in rules}, key=lambda s: (s[1], s[0]))
    located = pages.select("page_id", F.col("url").alias("url")).select("page_id", *(c.alias(n) for n, c in url_parts(F.col("url")).items()))
    judged = located.withColumn("found", F.lit(None).cast("struct<length:int,rule:string,verdict:string>"))
    if rules:
        universe = located.select(F.explode(F.array(*_keys(shapes))).alias("key")).where("key is not null")
        hits = []
        for verdict in sorted({rule.verdict for rule in rules}):
            cascade = build_cascade([r.text for r in rules if r.verdict == verdict], universe)
            for key in _keys(shapes):
                listed = key.isNotNull() & (cascade.depth(*_hashes(key)) % 2 == 1)
                hits.append(F.when(listed, F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit(verdict).alias("verdict"))))
        judged = located.withColumn("found", F.array_max(F.array(*hits)))
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")
    )
