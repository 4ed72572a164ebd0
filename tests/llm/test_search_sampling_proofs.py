"""Inner-product search, importance resampling and hash-tree proofs against direct versions, on small rows made up here."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlog.llm import kd_search, merkle, ordering, resampling

VECTORS = "vec_id long, embedding array<double>"
DOCS = "doc_id long, text string, lang string, source string, n_chars int"


# -- search ---------------------------------------------------------------------


def _best(rows, asked, k):
    """The same search over Python's whole numbers, of any size."""
    usable = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            w = [min(max(math.floor(1024.0 * x), -(2**63)), 2**63 - 1) for x in v]
            usable[i] = min(usable.get(i, w), w)
    found = []
    for q in (i for i in usable if asked(i)):
        scores = [
            (-min(max(sum(a * b for a, b in zip(usable[q], v)), -(2**63)), 2**63 - 1), i)
            for i, v in usable.items()
            if i != q and len(v) == len(usable[q])
        ]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(kd_search, "SHARD", 150)  # several shards and blocks
    monkeypatch.setattr(kd_search, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate((rng.normal(size=(500, 6)) * 0.3).tolist())]
    rows += [(i, [0.5] * 6) for i in range(500, 900)]  # a common vector, with ties
    rows += [(900, None), (901, [None] * 6), (910, [math.nan] * 6), (920, [math.inf] * 6), (None, [9.0] * 6)]
    rows += [(930, [1.0, 2.0]), (931, [2.0, 1.0]), (940, []), (950, []), (960, [0.0] * 6)]
    rows += [(970, [1e9] * 6), (971, [-3e12] * 6), (980, [1e300] * 6), rows[10], (20, [0.1] * 6)]
    table = spark.createDataFrame(rows, VECTORS).withColumns({c: F.lit("own") for c in ("vector", "score", "shard", "dims")})
    got = kd_search.largest_products(table, table.where("vec_id % 10 = 0"), 7)
    assert got.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == _best(rows, lambda i: i % 10 == 0, 7)
    nothing = table.limit(0)
    assert kd_search.largest_products(nothing, nothing).count() == kd_search.largest_products(nothing, table).count() == 0


def test_search_in_one_tree_skips_leaves_without_losing_any():
    rng = np.random.default_rng(5)
    centres = rng.integers(-900, 900, (20, 4))
    vectors = np.repeat(centres, 200, axis=0) + rng.integers(-20, 20, (4000, 4))
    order, runs = kd_search._split(vectors)
    sizes = [b - a for a, b in runs[len(runs) // 2 :]]
    assert sorted(order) == list(range(4000)) and sum(sizes) == 4000 and max(sizes) <= kd_search.LEAF
    first, last = np.array(runs).T
    opened = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                opened.append(key)
            return super().__getitem__(key)

    tree = {"ids": order.astype(np.int64), "vectors": vectors[order].view(Watched), "first": first, "last": last}
    query = centres[3]
    bounds = np.array([np.maximum(query * vectors[order][a:b].min(0), query * vectors[order][a:b].max(0)).sum() for a, b in runs], float)
    got = kd_search._search(tree, bounds, query, -1, 5, kd_search.LONG.min)
    assert sorted(got, reverse=True) == sorted(((int(s), -i) for i, s in enumerate(vectors @ query)), reverse=True)[:5]
    assert len(opened) < len(sizes) / 2


# -- resampling -----------------------------------------------------------------

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    return [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["Alpha", "beta2", "Straße", "ÄRGER", "x_y", "don't", "9", "末", "gamma"]
    made = [None, "", " \t ", "One", "…", "a\x00b\x7fc"]
    return made + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(300)]


@pytest.mark.parametrize("piece", [1 << 20, 5])
def test_features_do_not_depend_on_pieces(texts, monkeypatch, piece):
    monkeypatch.setattr(resampling, "PIECE", piece)
    for text in texts:
        assert sorted(b for found in resampling.feature_buckets(text) for b in found) == sorted(_features(text))


def test_resampling_equals_a_sort_of_all_scores(spark, texts, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 3)  # several rounds
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[50]), (7, texts[7]), (7, texts[7])]
    target = ["alpha alpha ärger", None, "gamma 9 9"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("score", "rank", "row")})
    likes = spark.createDataFrame([(t,) for t in target], "text string")
    counts = [np.bincount(sum(map(_features, some), []), minlength=10_000).tolist() for some in ([t for _, t in rows], target)]
    s, t = map(sum, counts)
    gains = [math.floor(1000 * math.log((b + 1) * (s + 10_000) / ((a + 1) * (t + 10_000)))) for a, b in zip(*counts)]
    expected = []
    for i, text in rows:
        own = _features(text)
        weight = sum(gains[f] for f in own) // len(own) if own else 0
        share = (int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    order = sorted((r for r in expected if r[1] >= 39), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = order[: 25 * len(order) // 100]
    for r in drawn:
        expected.remove(r)
    got = list(map(tuple, resampling.resample(docs, likes).collect()))
    assert sorted(r for r in got if r[4]) == sorted((*r, i) for i, r in enumerate(drawn, 1))
    assert sorted(map(str, (r[:4] for r in got if not r[4]))) == sorted(map(str, expected))
    assert resampling.resample(docs.limit(0), likes).count() == 0
    assert resampling.resample(docs.limit(1), likes.limit(0)).count() == 1


def test_kth_smallest_with_repeated_keys(spark):
    rows = spark.createDataFrame([(i % 5 if i % 3 else None,) for i in range(90)], "x int")
    values = sorted((r.x for r in rows.collect()), key=lambda x: (x is not None, x))
    for k in (1, 30, 31, 55, 90):
        at = resampling.kth_smallest(rows, F.struct("x"), k)
        assert spark.range(1).select(at["x"]).first()[0] == values[k - 1]


def test_rows_are_numbered_within_groups(spark):
    rows = spark.createDataFrame([(i % 3, (i * 37) % 50 if i % 4 else None) for i in range(400)], "g int, x int")
    got = ordering.numbered(rows, ["x"], "g").collect()
    for g in range(3):
        own = sorted((r.place, r.x) for r in got if r.g == g)
        assert [p for p, _ in own] == list(range(len(own)))
        assert [x for _, x in own] == sorted((x for _, x in own), key=lambda x: (x is not None, x))


# -- proofs -----------------------------------------------------------------------


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _way(levels, i):
    for nodes in levels[:-1]:
        run, at = nodes[i // 8 * 8 :][:8], i % 8
        yield "".join(run[:at]), "".join(run[at + 1 :])
        i //= 8


def test_proofs_lead_to_the_root(spark):
    # Trees of one leaf, of a full run, of a run and a lone leaf, and over more than one stored level.
    sizes = {None: 1, "": 2, "de": 8, "en": 9, "fr": 64, "it": 65, "pt": 73, "ru": 600, "中": 513, "é": 7}
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i * 7919 % 10_007, None if i % 50 == 0 else f"Text {i} Ä", lang, "web" if i % 3 else None, i))
    rows += [(None, "No id", "en", None, None), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("own") for c in ("leaf", "tree", "path", "item", "node")})
    got = merkle.manifest(docs, F.lower("text")).withColumns({"digest": merkle.proof_digest("path"), "folded": merkle.folded("presented", "path")})

    trees = {}
    for lang in sizes:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0], _leaf(*r)))
        trees[lang] = own, _tree([_leaf(*r) for r in own])
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    top = _tree([trees[lang][1][-1][0] for lang in order])
    expected = []
    for lang, (own, levels) in trees.items():
        for at, row in enumerate(own):
            way = [*_way(levels, at), *_way(top, order.index(lang))]
            node = _leaf(row[0], row[1] and row[1].lower(), *row[2:])
            for before, after in way:
                node = _h(before, node, after)
            expected.append((row[0], _leaf(*row), levels[-1][0], top[-1][0], _h(*(s for step in way for s in step)), node))
    found = [(r.doc_id, r.leaf, r.subroot, r.root, r.digest, r.folded) for r in got.collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert sum(r[5] == r[3] for r in found) == sum(r[1] is None for r in rows)  # only rows without a text are unchanged
    assert merkle.manifest(docs.limit(0)).count() == 0
    one = merkle.manifest(docs.limit(1)).first()
    assert one.root == one.subroot == one.leaf == one.presented and one.path == []
