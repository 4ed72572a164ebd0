"""Corpus operators against brute force, round trips and held-out labels, on small rows made up here."""

import hashlib
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitchlog.llm import fingerprints, line_dedup, mixing, neighbours, ngram_join, packing, quality, token_files, toxicity, url_filter
from pitchlog.llm.components import components
from pitchlog.session import run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Odd and ordinary texts by id: null, empty, one word, repeated, near copies, a very long one."""
    rng = random.Random(4)
    base = _prose(rng, 200)
    words = base.split()
    near = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in (0, 60, 120)]
    shared = "A line that several documents share"
    made = [None, "", "word", base, base, *near, f"{shared}\nown line of this one", f" {shared.upper()} \nshort\nshort", "\n\n"]
    made += [f"{_prose(rng, rng.randint(5, 90))}\n{shared if i % 3 else 'x'}" for i in range(40)]
    return dict(enumerate([*made, _prose(rng, 30_000)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 4}", None) for i, t in texts.items()]
    # Columns with names that the operators might use themselves.
    return spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("own") for c in ("size", "kept", "place", "row", "words")})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_mix_meets_targets_and_returns_rows_unchanged(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r.size for r in rows)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    sources = {r.source: (r.source_size, r.target) for r in rows}
    total = sum(size for size, _ in sources.values())
    assert sum(t for _, t in sources.values()) == pytest.approx(total)
    left, weights = total, {s: 1 + i % 3 for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s)))}
    capped = set()
    while over := [s for s in weights if s not in capped and left * weights[s] / sum(w for x, w in weights.items() if x not in capped) > 3 * sources[s][0]]:
        capped |= set(over)
        left = total - sum(3 * sources[s][0] for s in capped)
    for s, (size, target) in sources.items():
        free = sum(w for x, w in weights.items() if x not in capped)
        assert target == pytest.approx(3 * size if s in capped else left * weights[s] / free)
        sizes = [r.size for r in rows if r.source == s and r.size]
        assert abs(sum(r.taken for r in rows if r.source == s) - target) <= max(sizes, default=0)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixing.mix_sources(empty).count() == mixing.mixed_documents(empty).count() == 0


def test_texts_without_words_are_not_taken_more_often_than_others(spark):
    # The second source is small and has the larger weight, so it is taken three times as a whole.
    rows = [(i, "many words here", "a") for i in range(60)] + [(100, "one", "b"), (101, "", "b"), (102, None, "b")]
    counts = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("doc_id").count()
    copies = {r.doc_id: r["count"] for r in counts.collect()}
    assert copies[100] == 3 and copies.get(101, 0) <= 3 and copies.get(102, 0) <= 3


def test_mix_narrows_a_large_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LAST_DOCS", 4)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.when(F.col("id") % 3 > 0, "x").otherwise("y").alias("source"))
    got = mixing.mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 3 for r in got)


def test_repeated_lines_stay_in_the_first_document(docs, texts, empty, monkeypatch):
    blanks = " \t\n\x0b\x0c\r"
    first = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            first.setdefault(line.strip(blanks).lower(), i)
    expected = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(x.strip(blanks)) < 10 or first[x.strip(blanks).lower()] == i]
        expected[i] = (len(lines), len(lines) - len(keep), "\n".join(keep))
    for frequent in (line_dedup.FREQUENT, 0.5):  # with and without lines resolved apart
        monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
        got = line_dedup.with_kept_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "kept").collect()
        assert {r[0]: tuple(r[1:]) for r in got} == expected
    left = line_dedup.dedup_lines(docs)
    assert left.columns == docs.columns and left.where("text is null").count() == 1
    assert line_dedup.dedup_lines(empty).count() == 0


def test_drops_lines_beyond_the_first_bitmap_word(spark):
    lines = [f"line number {i:04d}" for i in range(400)]
    docs = spark.createDataFrame([(1, "\n".join(lines[150:300:7])), (2, "\n".join(lines))], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert kept[2].split("\n") == [x for x in lines if x not in lines[150:300:7]]


def test_fingerprints_ignore_order_and_follow_edits(spark, docs, texts, empty):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, [*order[1:], order[0]]):
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
        assert (rows[i].fingerprint == rows[i].edited_fingerprint) == (text == edited)
    assert rows[3].fingerprint == rows[4].fingerprint != rows[5].fingerprint
    assert rows[4].near_next == 1.0 and rows[6].near_next > 0.7
    long = order[0]
    assert 0.3 < rows[long].near_edited < 0.8
    same = spark.createDataFrame([("one\ntwo\nthree",), ("three\none\ntwo",), ("one\ntwo",)], "text string")
    prints = [r[0] for r in same.select(fingerprints.fingerprint(F.col("text"))).collect()]
    assert prints[0] == prints[1] != prints[2]
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_paragraphs_are_inserted_and_deleted_without_the_rest(spark, texts):
    document, more = f"{texts[3]}\n\n{texts[8]}", f"{texts[5]}\n\nshort one\n{texts[3]}"
    rows = spark.createDataFrame([(document, more, f"{more}\n{document}", "\n".join(reversed(more.split("\n"))))], "own string, more string, both string, back string")
    own, both = (fingerprints.fingerprint(F.col(c)) for c in ("own", "both"))
    grown = fingerprints.inserted(own, F.col("more"))
    found = rows.select(grown == both, fingerprints.deleted(both, F.col("back")) == own, fingerprints.deleted(grown, F.col("more")) == own)
    assert list(found.first()) == [True, True, True]


def _likeness(spark, pairs):
    prints = spark.createDataFrame(pairs, "a string, b string").select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"))
    return [r[0] for r in prints.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]


def test_likeness_of_a_piece_repeated_very_often(spark):
    line = "the same six words each time\n"
    half = "".join(f"{i} is not like any other\n" for i in range(20_000))
    (shared,) = _likeness(spark, [(line * 40_000, line * 20_000 + half)])
    assert shared == pytest.approx(0.8, abs=0.05)


def test_likeness_survives_an_inserted_word(spark, texts):
    text = texts[3]
    words = text.split()
    middle = " ".join([*words[:90], "added", *words[90:]])
    assert min(_likeness(spark, [(text, f"added {text}"), (text, middle), ("a b\n c d e \n" + text, "c d e\n" + text)])) > 0.9


def test_token_files_round_trip(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(file)
    path = run_dir(spark, "token-test")
    token_files.write_token_ids(docs, file, path)
    ids = {r.doc_id: r for r in token_files.read_token_ids(spark, path).collect()}
    sums = {r.doc_id: r for r in token_files.read_checksums(spark, path).collect()}
    start = 0
    for i in sorted(texts):
        expected = [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert (ids[i].start, ids[i].ids) == (start, expected)
        assert sums[i].ids_crc32 == zlib.crc32(np.array(expected, dtype="<u4").tobytes())
        start += len(expected)
    path = run_dir(spark, "token-test")
    token_files.write_token_ids(empty, file, path)
    assert token_files.read_checksums(spark, path).count() == 0


def test_words_are_cut_where_the_tokenizer_cuts():
    from tokenizers import Tokenizer

    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    plain, rng = Tokenizer.from_file(file), random.Random(2)
    with open(file, encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    parts = ["a", "The", " ", " ", "  ", "\n", "\t", "é", "don't", "12", ".", "!?", "<|endoftext|>", "ß", "日本", "\x1c", "\x85", "×", "　", "word", "\r\n"]
    for _ in range(400):
        run = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3)]
        ids, counts = encoder.encode([t.encode() for t in run])
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [plain.encode(t, add_special_tokens=False).ids for t in run]


def test_wide_ids_pack_into_more_bytes():
    ids = np.concatenate([np.arange(70_000, dtype=np.uint32), np.full(9, 3_000_000_000, dtype=np.uint32)])
    assert (token_files.unpack_ids(*token_files.pack_ids(ids), len(ids)) == ids).all()


@pytest.mark.parametrize("block", [8192, 40])
def test_nearest_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", block // 10)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [0.0] * 16), (951, [float("nan")] * 16), (952, [1.0, None] + [0.0] * 14), (953, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd + rows[:60] * 3, "vec_id long, embedding array<float>")  # repeated rows count once
    got = neighbours.nearest(table, table.where("vec_id % 50 = 0"), 5).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    for q in range(0, 300, 50):
        cosine = (unit @ unit[q]).round(12)
        cosine[q] = -2
        best = np.lexsort((np.arange(300), -cosine))[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == best.tolist()
    assert len(got) == 30
    assert neighbours.nearest(table.where("vec_id < 3"), table.where("vec_id = 0"), 5).count() == 2
    assert neighbours.nearest(table.limit(0), table.limit(0), 5).count() == 0


def test_urls_follow_the_longest_rule(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "a.org", "/es/"), url_filter.Rule("block", "com", "/de/")]
    urls = {
        "http://A.org/es/1?x": ("a.org/es/", "block"),
        "http://b.a.org/es/": ("a.org/es/", "block"),
        "http://xa.org/es/": ("org/", "allow"),
        "http://a.org": (None, "allow"),
        "http://com/de/": ("com/de/", "block"),
        "http://acom/de/": (None, "allow"),
        "com/de/": (None, "allow"),
        None: (None, "allow"),
        "": (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_cascade_is_exact_over_its_keys(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 3)  # many mistakes, so that several levels are needed
    listed = [f"k{i}" for i in range(0, 3000, 10)]
    keys = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = url_filter.build_cascade(listed, keys)
    h1, h2 = (F.xxhash64(F.lit(i), "key") for i in (1, 2))
    found = keys.where(cascade.depth(h1, h2) % 2 == 1).collect()
    assert len(cascade.levels) > 2 and sorted(r.key for r in found) == sorted(listed)


def test_lengths_have_the_least_padding():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 5, 13)
    counts[12] = 1

    def padding(ends):
        return sum(n * (min(e for e in ends if e >= i) - i) for i, n in enumerate(counts) if n)

    from itertools import combinations

    best = min(padding([*ends, 12]) for k in range(3) for ends in combinations(range(12), k))
    assert padding(packing.best_lengths(counts, 3)) == best


def test_batches_hold_every_token_once(spark):
    sizes = spark.createDataFrame([(i, s) for i, s in enumerate([0, None, 1, 100, 250, 7, 7, *range(1, 90)])], "doc_id long, size long")
    rows = packing.pack(sizes, context=100, step=4, buckets=4, batch_tokens=300).collect()
    assert sum(r.length for r in rows) == 1 + 100 + 250 + 14 + sum(range(1, 90))
    assert all(r.length <= r.padded for r in rows) and len({(r.padded, r.batch, r.slot) for r in rows}) == len(rows)
    for padded in {r.padded for r in rows}:
        own = [r for r in rows if r.padded == padded]
        fits = max(1, 300 // padded)
        assert max(r.slot for r in own) < fits and max(r.batch for r in own) == (len(own) - 1) // fits
    assert packing.pack(sizes.limit(0)).count() == 0


def test_batches_have_the_least_padding_of_all(spark):
    from itertools import combinations

    lengths = [3, 3, 9, 10, 11, 17, 30, 31, 31, 50]
    sizes = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, size long")
    best = min(sum(min(e for e in (*ends, 50) if e >= n) for n in lengths) for ends in combinations(range(1, 50), 2))
    assert sum(r.padded for r in packing.pack(sizes, context=100, buckets=3).collect()) == best


def test_near_duplicates_equal_brute_force(docs, texts, empty, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 3)  # groups of several blocks

    def grams(text):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(t) for i, t in texts.items()}
    links = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    got = {r.doc_id: r for r in ngram_join.ngram_links(docs).collect()}
    assert {i: r.links for i, r in got.items()} == {i: len(js) for i, js in links.items()}
    assert {got[i].class_id for i in range(3, 8)} == {3}
    assert ngram_join.ngram_links(empty).count() == 0


def test_one_row_stays_of_equal_documents(spark):
    text = "the same words in every one of these documents"
    rows = [(1, text), (1, text), (2, text), (3, ""), (4, ""), (5, "--"), (5, "--"), (6, "--"), (7, None), (8, None), (9, "other"), (None, text), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("own"))
    links = {r.doc_id: (r.class_id, r.links) for r in ngram_join.ngram_links(docs.where("doc_id > 2")).collect()}
    assert links == {3: (3, 1), 4: (3, 1), 5: (5, 2), 6: (5, 2), 7: (7, 1), 8: (7, 1), 9: (9, 0)}
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, text), (0, text), (1, text), (3, ""), (5, "--"), (7, None), (9, "other")]


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - F.when(F.col("id") % 20 > 0, 1).otherwise(0)).alias("b"))
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {i: i // 20 * 20 for i in range(60)}


def _accuracy(scored, labels, label):
    rows = scored.join(labels, "doc_id").select("score", label).collect()
    return np.mean([(r.score >= 0.5) == r[1] for r in rows])


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        text, toxic, good = _prose(rng, rng.randint(20, 80)), i % 4 == 0, i % 3 > 0
        if toxic:  # an invented insult with invented endings
            text = text.replace(" ", f" grumblewort{rng.choice('abcdefghij')} ", 1)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), int(toxic), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    train, test = table.where("doc_id % 5 > 0"), table.where("doc_id % 5 = 0")
    model = toxicity.fit_toxicity(train, train)
    assert _accuracy(test.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("score")), table, "toxic") > 0.95
    assert model.scores(["x grumblewortzz y"])[0] > 0.5 > model.scores(["", None])[1]
    stats = table.select("doc_id", quality.text_statistics(F.col("text")).alias("stats"))
    fitted = quality.fit_quality(stats, train)
    assert _accuracy(stats.join(test.select("doc_id"), "doc_id").select("doc_id", quality.quality(fitted, F.col("stats")).alias("score")), table, "quality") > 0.95
    for labels in (table.limit(0), table.withColumns({"toxic": F.lit(None).cast("int"), "quality": F.lit(None).cast("int")})):
        assert 0 <= toxicity.fit_toxicity(table, labels).scores(["text"])[0] <= 1
        assert quality.fit_quality(stats, labels).scores(pd.Series([[0.0] * len(quality.STATISTICS)]))[0] == 0.5
