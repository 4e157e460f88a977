"""Corpus operators against plain Python versions, on small rows made for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklab.llm import decontaminate, neardup, perplexity, pieces, shards, substring, toxicity, urlfilter, warc
from clicklab.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _prose(seed: int, n: int) -> str:
    """Invented words, so that only copies share passages."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeiklmnorst") for _ in range(draw.randint(2, 8))) for _ in range(n))


def _texts() -> list[tuple]:
    """Copies, near copies, a passage that many texts share, ties, nulls, an empty and a very long text."""
    base, shared = _prose(1, 120), _prose(2, 30)
    words = base.split()
    near = [" ".join([*words[:k], "changed", *words[k + 1 :]]) for k in (10, 60, 110)]
    texts = [base, base, *near, base.upper(), None, "", " \t\n", "one two", "one  two", "a a a a a a a a a a a a a a a a", _prose(3, 9000)]
    texts += [f"{_prose(10 + k, 20 + k)}\n{shared} {_prose(50 + k, 12)}" for k in range(6)]
    rows = [(100 - 3 * k, t) for k, t in enumerate(texts)]
    return [*rows, rows[0], (None, base), (None, None), (7, "ünï ▁ço­dé  \U0001f600\r\n x")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 1, 2.5, "x") for i, t in _texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, score double, block string")


def test_repeated_passages(docs):
    rows, first = _texts(), {}
    windows = lambda w: [tuple(w[k : k + 13]) for k in range(len(w) - 12)]
    for i, t in rows:
        for w in windows(WORD.findall(t or "")) if i is not None else ():
            first[w] = min(i, first.get(w, i))
    want = []
    for i, t in rows:
        words = WORD.findall(t or "")
        gone = set()
        for k, w in enumerate(windows(words)) if i is not None else ():
            if first[w] < i:
                gone.update(range(k, k + 13))
        want.append((str(i), len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    for settings in ({}, {"block_bytes": 900, "phrases": 7}):
        got = substring.remove_repeats(docs, **settings).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in got) == sorted(want)


def _shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))) if words else frozenset()


def test_near_duplicates(docs):
    rows = [(i, _shingles(t)) for i, t in _texts() if i is not None]
    component = {i: i for i, _ in rows}
    for (a, s), (b, t) in combinations(rows, 2):
        if s and t and 100 * len(s & t) >= 85 * len(s | t):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    for most in (8_000_000, 150):  # the second deals clusters over several tasks
        got = neardup.near_duplicates(docs, percent=85, group_shingles=most).where("doc_id is not null").collect()
        assert sorted((r.doc_id, r.component_id, r.n_shingles) for r in got) == sorted((i, component[i], len(s)) for i, s in rows)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_benchmark_leaks(spark, docs):
    item = " ".join(_prose(2, 30).split()[3:25])
    items = spark.createDataFrame([(1, item), (2, _prose(99, 20)), (3, None), (4, ""), (5, "One, two!"), (1, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(docs, items).collect()}
    assert got == {(i, 1) for i, t in _texts() if t and item in t} | {(i, 5) for i, t in _texts() if t in ("one two", "one  two")}
    assert decontaminate.contained_items(docs, items.limit(0)).count() == 0


def test_short_items_inside_documents(spark):
    texts = ["he said: Forty two. Then he left the room", "forty-two", "two forty and the rest of it", "a b c d e f g", "two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, "forty two"), (2, "c d e f"), (3, "rest"), (4, "b c d e f g"), (5, "c e")], "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(docs, items).collect()}
    assert got == {(0, 1), (1, 1), (3, 2), (2, 3), (3, 4)}


def test_quality_counts(docs):
    got = {r.doc_id: r for r in perplexity.quality(docs).collect()}
    for i, t in _texts():
        words = WORD.findall(t or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 500 else set()
        if i is not None:
            assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    assert not got[100 - 3 * 7].kept


def test_quality_sees_word_order(spark):
    # Invented texts: each word has three words that may follow it; the last ten texts have their words shuffled.
    # All words begin and end alike, so that letters across a border say nothing.
    draw, words = random.Random(5), [f"ota{w}{k}ato" for k, w in enumerate(_prose(7, 300).split())]
    texts = []
    for k in range(400):
        at, text = draw.randrange(300), []
        for _ in range(200):
            text.append(words[at])
            at = (at * 7 + draw.choice((1, 50, 111))) % 300
        if k >= 390:
            draw.shuffle(text)
        texts.append((k, " ".join(text), "en"))
    got = {r.doc_id: r.kept for r in perplexity.quality(spark.createDataFrame(texts, "doc_id int, text string, lang string")).collect()}
    assert sum(got[k] for k in range(390)) > 380 and not any(got[k] for k in range(390, 400))


def test_word_model_sums_to_one(spark):
    rows = [(k % 3 + h, k % 5, k % 7, k % 4, k % 2 + 1) for h in (0, 9) for k in range(60)]
    grams = spark.createDataFrame(sorted({r[:3]: r for r in rows}.values()), "u long, v long, w long, n_0 long, n_1 long")
    once = lambda df, *keys: df.groupBy(*keys).agg(*[F.count_if(F.col(f"n_{h}") > 0).alias(f"n_{h}") for h in (0, 1)])
    twos = once(grams, "v", "w")
    low = perplexity._smoothed(once(twos, "w"), [])
    total = low.agg(F.sum("seen_1") + F.first("left_1")).first()[0]
    assert total == pytest.approx(1)
    middle = perplexity._smoothed(twos, ["v"], low, ["w"]).where("v = 1")
    assert middle.count() == 7  # all words follow this one
    assert middle.agg(F.sum("seen_1") + F.first("left_1")).first()[0] == pytest.approx(1)


def test_language_model_sums_to_one():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 24, 500)).astype(np.int32)
    model = perplexity.KneserNey(keys, np.arange(len(keys)) % 7 + 1)
    for context in (int(keys[0]) >> 6, int(keys[77]) >> 6, 12345):
        assert model.probability(np.arange(64) + (context << 6)).sum() == pytest.approx(1, abs=1e-6)


def test_pieces_are_the_most_probable(spark):
    table = {piece: (i, score) for piece, i, score in pieces.piece_table(MODEL)}
    cost = {i: score for i, score in table.values()}
    words = [" the", " Verschiedenheit", "a", " ", "\n", " naïveté", " 漢字x", "(())", " 2024", "é" * 40, " 😀"]
    got = pieces.segment(spark.createDataFrame([(w,) for w in words], "word string"), spark, MODEL).collect()
    assert sorted(r.word for r in got) == sorted(words)
    for row in got:
        best = [0.0]
        for end in range(1, len(row.word) + 1):
            options = [best[end - 1] - pieces.BYTE_COST * len(row.word[end - 1].encode())] if row.word[end - 1] not in table else []
            options += [best[a] + table[row.word[a:end]][1] for a in range(end) if row.word[a:end] in table]
            best.append(max(options))
        assert sum(cost.get(i, -pieces.BYTE_COST) for i in row.pieces) == pytest.approx(best[-1])


def test_pieces_round_trip(docs):
    got = pieces.decode(pieces.encode(docs, MODEL, block_bytes=5000), MODEL).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == sorted((str(i), t or "") for i, t in _texts())


def test_words_are_found_and_shuffled_once(docs):
    coded = pieces.encode(docs, MODEL, block_bytes=5000)
    coded.collect()
    final = coded._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("_words(") == 1


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow")], "host string, path string, verdict string")
    urls = ["http://a.org/x/1", "http://B.A.org/x/y/z?q", "http://ba.org/x/1", "https://a.org", "http://a.org/x", None, "a.org/x/", "http://a.com/x/", "http://a.org/x/1"]
    got = urlfilter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert [r.rule for r in sorted(got)] == ["a.org/x/", "a.org/x/y", "org/", None, "org/", None, None, None, "a.org/x/"]


def test_shards(docs):
    got = shards.shard(docs, shards=3).toPandas()
    assert len(got) == len(_texts()) and got.groupby(["size", "text_crc32"]).shard.nunique().max() == 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    bins, runs = shards.pack([(6, 2), (5, 1), (4, 2), (1, 3)], 10)
    assert bins == 3 and sum(b - a + 1 for _, a, b, _ in runs) == 8
    assert shards.shard(docs.limit(0)).count() == 0


def test_shards_beside_a_large_group():
    for sizes in ([(300, 1), (1, 600)], [(300, 2), (90, 1), (7, 50), (1, 250)]):
        bins, runs = shards.pack(sizes, shards.capacity_for(sizes, 8))
        loads = [sum(s * (b - a + 1) for s, a, b, own in runs if own == k) for k in range(bins)]
        rest = [x for x in loads if x < 300]
        assert bins == 8 and max(rest) - min(rest) <= 10
    assert shards.pack([(5, 1), (3, 1)], shards.capacity_for([(5, 1), (3, 1)], 8))[0] == 2


def test_toxicity_on_held_out_rows(spark):
    # Invented texts; "grubble" and "snorkface" stand for insults.
    rows = [(k, _prose(k, 40) + (" grubble, snorkface" if k % 5 == 0 else "")) for k in range(600)] + [(1000, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(600)], "doc_id long, toxic int")
    got = toxicity.toxicity(docs, labels, held_out=F.col("doc_id") % 4 == 2).toPandas()
    held = got[got.held_out]
    assert len(got) == 602 and ((held.doc_id % 5 == 0) == (held.predicted == 1)).mean() > 0.97


def test_archives_round_trip(spark):
    warc.register(spark)
    pages = [(1, "http://a/\r\nb", "x" * 1500), (2, None, "x" * 1500), (3, "http://c/", "é" * 9), (4, "http://d/", "é" * 9), (5, "http://e/", None), (6, "http://f/", "\r\n\r\n" * 2000)]
    folder = work_dir(spark, "warc-test")
    warc.records(spark.createDataFrame(pages, "page_id long, url string, html string")).write.format("warc").mode("append").save(folder)
    rows = {int(r.record_id.rpartition(":")[2]): r for r in spark.read.format("warc").load(folder).collect()}
    assert {k for k, r in rows.items() if r.record_type == "revisit"} == {1} and rows[1].refers_to == "urn:page:2"
    for k, _, html in pages[1:]:
        assert bytes(rows[k].payload) == (html or "").encode() and rows[k].payload_digest == hashlib.sha1((html or "").encode()).hexdigest()
    assert spark.read.format("warc").load(folder).where("record_type = 'revisit'").count() == 1


def test_archives_keep_earlier_records(spark):
    warc.register(spark)
    folder = work_dir(spark, "warc-test")
    page = lambda k: warc.records(spark.createDataFrame([(k, "http://a/", f"page {k}")], "page_id long, url string, html string")).write.format("warc")
    read = lambda: {(r.record_type, r.record_id, bytes(r.payload)) for r in spark.read.format("warc").load(folder).collect()}
    first, second, third = (("response", f"urn:page:{k}", b"page %d" % k) for k in (1, 2, 3))
    page(1).mode("append").save(folder)
    page(2).mode("append").save(folder)
    assert read() == {first, second}
    # An invented archive from elsewhere, with one gzip member for each record.
    record = "WARC/1.0\r\nwarc-type: {0}\r\nWARC-Record-ID: <urn:{0}>\r\nContent-Type: text/plain\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    kinds = ("resource", "conversion", "metadata")
    with open(f"{folder.removeprefix('file:')}/other.warc.gz", "wb") as f:
        f.write(b"".join(gzip.compress(record.format(k).encode()) for k in kinds))
    assert read() == {first, second} | {(k, f"urn:{k}", b"hello") for k in kinds}
    assert spark.read.format("warc").load(folder).where("record_type = 'conversion'").count() == 1
    spark.read.format("warc").load(folder).where("record_type = 'resource'").write.format("warc").mode("append").save(f"{folder}-copy")
    assert bytes(spark.read.format("warc").load(f"{folder}-copy").first().payload) == b"hello"
    page(3).mode("overwrite").save(folder)
    assert read() == {third}
