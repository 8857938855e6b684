"""The corpus operators against brute force, exact round trips and held-out
texts, over rows built here.  All texts are made up for the tests; disguised
and odd ones are deliberate."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadspark.llm import fingerprints, html_text, language_id, mixing, quality, sentencepiece_nbest, simhash, token_files, toxicity, vp_tree
from leadspark.llm.common import likely_in, prepare, written
from leadspark.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, score string, fingerprint string"
#: Nulls, blanks, repeats, a long text, and columns named like results.
ODD = [
    (1, "one two three four five", "en", "a", "x", "y"),
    (1, "one two three four five", "en", "a", "x", "y"),
    (2, None, None, None, None, None),
    (3, "", "en", "a", "x", "y"),
    (4, " \n\t ", "en", "b", "x", "y"),
    (None, "no id here", "en", "b", "x", "y"),
    (5, "▁ marks  and\n\ntwo  spaces é 漢字 🙂 \x1c", "fr", "b", "x", "y"),
    (6, "long words " * 20_000, "en", None, "x", "y"),
    (7, "12345 !!! ???", "de", "a", "x", "y"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return prepare(spark).createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(rng: random.Random, syllables: str, count: int) -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(count))


# ---- main text ---------------------------------------------------------------

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div id="cookie-notice">We use cookies on this site, please accept them all now.</div>
<nav><a href="/">Home</a></nav><article class=post><header><h1>A &amp; B</h1></header><p>First   paragraph with <b>bold</b> words,<br>and a second line of it.
<p>Tiny.</p><aside>Read this too</aside><p>Last &#39;one&#39; of the article, again with enough words.</p><script>var x = "<p>no</p>"</script></article>
<section class="comments"><article><p>Nice article, thank you very much for writing all of this!</p></article></section><form><p>Write us</p></form><footer>&copy; 2025</footer></body></html>"""


def test_main_text_of_an_article():
    want = "A & B\n\nFirst paragraph with bold words, and a second line of it.\n\nTiny.\n\nLast 'one' of the article, again with enough words."
    assert html_text.main_text(PAGE) == want


def test_pages_without_an_article_or_text(spark):
    long = "A sentence that is long enough to count as content of the page. " * 3
    plain = f"<body><ul class='menu'><li>x</li></ul><div><p>{long}</p><p>{long}</p></div>"
    pages = prepare(spark).createDataFrame([(1, "u", plain, "a"), (2, None, None, "b"), (3, "u", "", "c"), (4, "u", "<nav>only", "d")], "page_id long, url string, html string, n_chars string")
    out = {r.page_id: r for r in html_text.extract(pages).collect()}
    assert out[1].text == f"{long.strip()}\n\n{long.strip()}" and out[1].n_chars == len(out[1].text)
    assert [out[i].text for i in (2, 3, 4)] == ["", "", ""]
    assert html_text.extract(pages.limit(0)).count() == 0


LONG = "A sentence that is long enough to count as content of the page. " * 3


@pytest.mark.parametrize("wrapper", ["content has-sidebar", "post comments-open", "widget"])
def test_wrappers_named_after_other_parts_keep_their_text(wrapper):
    page = f"<body><div class='{wrapper}'><h1>Headline</h1><p>{LONG}</p><div class='sidebar-left'><p>Aside</p></div><p>{LONG}</p></div></body>"
    assert html_text.main_text(page) == f"Headline\n\n{LONG.strip()}\n\n{LONG.strip()}"


def test_sections_headings_and_captions_of_an_article_stay():
    parts = [f"<section id='{i}'><h2 id='share'>{i}</h2><p>{LONG}</p></section>" for i in ("related-work", "social-impact", "share-prices")]
    page = f"<article>{''.join(parts)}<figure><img><figcaption>A caption</figcaption></figure><div class='related-posts'><p>More</p></div></article>"
    want = [x for i in ("related-work", "social-impact", "share-prices") for x in (i, LONG.strip())] + ["A caption"]
    assert html_text.main_text(page).split("\n\n") == want


def test_short_blocks_at_the_edges_of_a_text_stay():
    texts = ["A headline", "By someone", *[LONG.strip() * 2] * 8, "Short end.", "Bye."]
    page = "<body><div class='menu'>Home</div><div>" + "".join(f"<p>{t}</p>" for t in texts) + "</div><div><p>Imprint</p></div></body>"
    assert html_text.main_text(page).split("\n\n") == texts


def test_long_comments_are_no_content():
    page = f"<article><p>{LONG}</p></article><div id='comments'><article><p>{LONG * 5}</p></article></div>"
    assert html_text.main_text(page) == LONG.strip()


# ---- classifiers -------------------------------------------------------------


def test_quality_learns_junk_passages(spark, odd, none):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        text = words(rng, "the an in on re st ou", 150)
        if i % 4 == 0:
            text = " ".join(w + "%%%" for w in text.split()[:90]) + text
        rows.append((i, text, int(i % 4 != 0)))
    data = prepare(spark).createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(data.where("doc_id < 300"), data)
    out = data.where("doc_id >= 300").select("quality", quality.score(F.col("text"), model).alias("p")).toPandas()
    assert ((out.p >= 0.5) == (out.quality == 1)).mean() > 0.95
    scores = odd.select(quality.score(F.col("text"), model).alias("p")).toPandas().p
    assert len(scores) == len(ODD) and scores.between(0, 1).all()
    assert quality.train(none, data)["encode"].shape[0] == quality.FEATURES


def test_disguised_words_are_restored_and_scored(spark, odd, none):
    rng = random.Random(2)
    rows = [(i, words(rng, "the an in on re st ou ba", 40) + (" zorgblat " if i % 3 == 0 else " "), int(i % 3 == 0)) for i in range(600)]
    data = prepare(spark).createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(data, data)
    disguised = ["z0rgbl4t", "z o r g b l a t", "zooooorgblat", "z.o.r.g.b.l.a.t", "ZORGBLAT!", "the in on ba", "", None]
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(disguised)], "id int, text string")
    scores = texts.select("id", toxicity.score(F.col("text"), model).alias("p")).orderBy("id").toPandas().p
    assert list(scores >= 0.5) == [True] * 5 + [False] * 3
    assert odd.select(toxicity.score(F.col("text"), model).alias("p")).toPandas().p.between(0, 1).all()
    assert toxicity.train(none, data.limit(0))["weights"] == {}


def test_doubled_accented_and_spread_letters_are_read(spark):
    # Made-up texts; "stupid" and "scum" stand for words that mark toxic ones.
    rng = random.Random(12)
    rows = [(i, words(rng, "the an in on re st ou ba", 40) + (" stupid " if i % 6 == 0 else " scum " if i % 6 == 3 else " class "), int(i % 3 == 0)) for i in range(600)]
    data = prepare(spark).createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(data, data)
    bad = ["stuupid", "stüpïd", "stu\u0301pid", "you are a s t u p i d man", "a - s t u p i d", "$(um", "stupid,!!"]
    good = ["the class", "on 5 2025 1,000 $455", "i a o", "| | | |", "漢漢字 Дом"]
    texts = spark.createDataFrame(list(enumerate(bad + good)), "id int, text string")
    scores = texts.select("id", toxicity.score(F.col("text"), model).alias("p")).orderBy("id").toPandas().p
    assert list(scores >= 0.5) == [True] * len(bad) + [False] * len(good)


def test_weak_marks_of_toxic_texts_add_up(spark):
    # Made-up words: each stands in half of the toxic texts and in some clean ones.
    rng = random.Random(13)
    weak = ["zorg", "blat", "quim", "vexu", "plok", "drun"]
    rows = []
    for i in range(1500):
        toxic = i % 5 == 0
        marks = [w for w in weak if rng.random() < (0.6 if toxic else 0.06)]
        rows.append((i, " ".join([words(rng, "the an in on re st ou ba", 30), *marks]), int(toxic)))
    data = prepare(spark).createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(data, data.where("doc_id < 1000"))
    out = data.where("doc_id >= 1000").select("toxic", (toxicity.score(F.col("text"), model) >= 0.5).alias("found")).toPandas()
    assert out[out.toxic == 1].found.mean() > 0.85 and out[out.toxic == 0].found.mean() < 0.05


def test_languages_of_held_out_texts(spark, odd, none):
    rng = random.Random(3)
    kinds = {"aa": "the an ing on re st", "bb": "sch ung der ein keit", "cc": "ción que los as mente"}
    rows = [(i, words(rng, syllables, 30), lang) for i, (lang, syllables) in enumerate(list(kinds.items()) * 100)]
    data = prepare(spark).createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language_id.train(data.where("doc_id < 200"))
    out = data.where("doc_id >= 200").select("lang", language_id.predict(F.col("text"), prototypes).alias("f")).toPandas()
    assert (out.f.map(lambda f: f["lang"]) == out.lang).mean() > 0.98
    odd_out = odd.select("text", language_id.predict(F.col("text"), prototypes).alias("f")).toPandas()
    assert set(odd_out[odd_out.text.isin([None, "", "12345 !!! ???"])].f.map(lambda f: f["lang"])) == {language_id.UNKNOWN}
    assert language_id.train(none) == {}


def test_languages_are_learned_from_all_texts(spark):
    # Made-up texts: one language has nearly all of them, thirty others one each.
    every = prepare(spark).range(24_000).select(F.lit("the rest and the other").alias("text"), F.col("id").alias("doc_id"))
    data = every.withColumn("lang", F.when(F.col("doc_id") % 800 == 0, F.concat(F.lit("l"), F.col("doc_id").cast("string"))).otherwise("aa"))
    data = data.withColumn("text", F.when(F.col("lang") != "aa", F.concat("text", F.lit(" "), F.translate("lang", "l0123456789", "zqxjkvwyhbf"))).otherwise(F.col("text")))
    prototypes = language_id.train(data)
    assert len(prototypes) == 31
    least = language_id.least_scores(data, prototypes)
    assert all(scores[-1] > 0.9 for scores in least.values())


def test_percentiles_are_exact(spark):
    rng = random.Random(15)
    rows = [(g, rng.choice([rng.random(), rng.random() / 50, 0.25])) for g, n in (("a", 2_000), ("b", 101), ("c", 2), ("d", 1)) for _ in range(n)]
    rows += [("e", 0.5)] * 300
    df = spark.createDataFrame(rows, "g string, v double")
    for share in (0.01, 0.5):
        want = {r.g: r.p for r in df.groupBy("g").agg(F.percentile("v", F.lit(share)).alias("p")).collect()}
        got = {r.g: r.least for r in language_id.percentiles(df, ["g"], "v", share).collect()}
        assert got == pytest.approx(want, abs=1e-12)


def test_all_labelled_texts_improve_the_quality_model(spark):
    # Made-up texts: junk repeats a sign or a word.
    rng = random.Random(14)
    rows = [(i, words(rng, "the an in on re st ou ba", 40) if i % 2 else rng.choice(["$$ || ", "buy "]) * 30, i % 2) for i in range(600)]
    data = prepare(spark).createDataFrame(rows, "doc_id long, text string, quality int")

    def loss(model):
        p = data.select("quality", quality.score(F.col("text"), model).alias("p")).toPandas()
        return -np.log(np.clip(np.where(p.quality == 1, p.p, 1 - p.p), 1e-9, 1)).mean()

    bags = [quality.passages(text, quality.word_codes()) for _, text, _ in rows]
    first = quality.fit(bags[:2], np.array([1, 0]), steps=5)
    encoded = spark.createDataFrame([(y, bytearray(b.astype(np.float16).tobytes())) for (_, _, y), b in zip(rows, bags, strict=True)], "y int, bag binary")
    better = quality.improved(first, encoded)
    assert loss(better) < loss(first)
    assert loss(quality.train(data, data, first_rows=50)) < 0.1


def test_learning_quality_shuffles_no_texts(spark, monkeypatch, capsys):
    data = prepare(spark).createDataFrame([(i, f"text {i}", i % 2) for i in range(40)], "doc_id long, text string, quality int")
    tables = []
    monkeypatch.setattr(quality, "written", lambda df, name: tables.append(df) or written(df, name))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        quality.train(data.select("doc_id", "text"), data.where("doc_id < 30").select("doc_id", "quality"))
        capsys.readouterr()
        tables[0].explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    shuffled = re.findall(r"^\(\d+\) Exchange.*\nInput.*", capsys.readouterr().out, re.M)
    assert any("bag#" in s for s in shuffled)
    assert not any("text#" in s for s in shuffled)
    assert sorted((r.id, r.y) for r in tables[0].collect()) == [(i, i % 2) for i in range(30)]


def test_rows_of_known_ids_are_kept_and_most_others_go(spark):
    ids = spark.range(-3_000, 3_000).select((F.col("id") * 7_919).alias("id"))
    rows = spark.range(-3_000, 9_000).select((F.col("id") * 7_919).alias("id"), F.lit("x").alias("text"))
    rows = rows.union(rows)
    kept = likely_in(rows, ids, "id")
    assert kept.columns == ["id", "text"]
    assert kept.join(ids, "id").count() == 12_000
    assert kept.count() < 12_100
    assert likely_in(rows, ids.limit(0), "id").count() == 0
    without = spark.createDataFrame([(None,)], "id long")
    assert likely_in(without, without, "id").count() == 0


def test_texts_in_a_language_never_learned_go(spark):
    rng = random.Random(14)
    kinds = {"aa": "the an ing on re st", "bb": "sch ung der ein keit", None: "ción que los as mente"}
    rows = [(i, words(rng, syllables, rng.choice([12, 30, 200])), lang) for i, (lang, syllables) in enumerate(list(kinds.items()) * 200)]
    data = prepare(spark).createDataFrame([*rows, (900, "12 !", "aa"), (901, None, "aa")], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_language(spark, data, "").select("doc_id").collect()}
    shares = {lang: np.mean([i in kept for i, _, x in rows if x == lang]) for lang in kinds}
    assert shares["aa"] > 0.95 and shares["bb"] > 0.95 and shares[None] < 0.02 and not kept & {900, 901}


# ---- vectors -----------------------------------------------------------------


@pytest.mark.parametrize("factor", [1.0, 1.3])
def test_nearest_vectors_against_brute_force(spark, factor):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(900, 8)), np.repeat(rng.normal(size=(1, 8)), 300, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(2000, None, "x"), (2001, [0.0] * 8, "x"), (2002, [float("nan")] * 8, "x"), (2003, [None] * 8, "x"), (5, vectors[5].tolist(), "x")]
    df = prepare(spark).createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    out = vp_tree.nearest(df, df.where("vec_id % 20 = 0"), k=10, factor=factor).toPandas()
    exact = vectors.astype(float)
    hits = 0
    for q, found in out.groupby("query_id"):
        products = (exact * exact[q]).sum(axis=1)
        order = sorted((i for i in range(1200) if i != q), key=lambda i: (-round(products[i], 12), i))[:10]
        found = found.sort_values("rank")
        assert list(found["rank"]) == list(range(1, 11)) and np.allclose(found.score, products[found.vec_id])
        hits += len(set(order) & set(found.vec_id))
    assert out.query_id.nunique() == 60 and hits >= (600 if factor == 1 else 540)
    assert vp_tree.nearest(df.limit(0), df.limit(0)).count() == 0
    assert vp_tree.nearest(df.where("vec_id < 3"), df.where("vec_id = 0"), k=10).count() == 2


# ---- fingerprints --------------------------------------------------------------


def test_fingerprints_of_edited_texts(odd, none):
    out = fingerprints.fingerprint_edits(odd).toPandas()
    texts = sorted(((-1 if i is None else i, t or "") for i, t, *_ in ODD), key=lambda x: (-x[0], x[1]))
    want = set()
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        want.add((i, len(text), hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()))
    assert len(out) == len(ODD) and set(zip(out.doc_id.fillna(-1).astype(int), out.n_chars, out.edited_sha256, strict=True)) == want
    assert out.near_edited.between(0, 1).all() and out.near_next.between(0, 1).all()
    assert out[out.doc_id == 1].fingerprint.nunique() == 1
    assert fingerprints.fingerprint_edits(none).count() == 0


def test_fingerprints_add_up_and_ignore_order(spark):
    df = spark.createDataFrame([("a b c\nd e", "d e\na b c", "a b c", "d e")], "whole string, turned string, first string, second string")
    for c in df.columns:
        df = fingerprints.with_fingerprint(df, F.col(c), f"{c}_print")
    w, t, a, b = (F.col(f"{c}_print") for c in ("whole", "turned", "first", "second"))
    text = fingerprints.as_text
    row = df.select(text(w) == text(t), text(fingerprints.combined(a, b)) == text(w), text(fingerprints.combined(w, b, -1)) == text(a), text(a) != text(b)).first()
    assert tuple(row) == (True, True, True, True)


def test_near_duplicates_against_brute_force(spark, odd, none):
    rng = random.Random(6)
    texts = []
    for _ in range(60):
        base = words(rng, "the an in on re st ou ba", 200).split()
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 12])):
            copy = base.copy()
            copy[rng.randrange(200)] = "other"
            texts.append(" ".join(copy))
    df = prepare(spark).createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = simhash.near_duplicates(df).toPandas().sort_values("doc_id")
    prints = [int(x, 16) for x in out.fingerprint]
    assert prints == [simhash.fingerprint(t, 3) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                root[i] = root[j] = min(root[i], root[j])
        if all(root[i] == root[j] for i, j in itertools.combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3):
            break
    assert list(out.component_id) == root and len(set(root)) < len(texts)
    assert simhash.without_near_duplicates(df).count() == len(set(root))
    found = simhash.near_duplicates(odd).toPandas()
    assert set(found[found.doc_id.isin([2, 3, 4])].component_id) == {2} and len(found) == len(ODD)
    kept = simhash.without_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == found.fingerprint.nunique()
    assert simhash.near_duplicates(none).count() == 0


def test_segment_keys_miss_no_three_bit_difference():
    rng = np.random.default_rng(7)
    a = rng.integers(0, 1 << 64, 2000, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in a], dtype=np.uint64)
    keys = [set(zip(*simhash.segment_keys(x), strict=True)) for x in (a, a ^ flips)]
    assert {i for i, _ in keys[0] & keys[1]} == set(range(2000))


def test_small_batches_are_compared_together():
    rng = np.random.default_rng(9)
    prints = rng.integers(0, 64, 3000)
    keyed = pd.DataFrame({"print": prints, "key": np.sort(rng.integers(0, 400, 3000)).astype(np.int32), "part": np.zeros(3000, dtype=np.int64)})
    table = pa.Table.from_pandas(keyed, preserve_index=False)
    small = [table.schema.empty_table().to_batches(), *(table.slice(i, 7).to_batches() for i in range(0, 3000, 7))]
    frames = list(simhash.gathered(itertools.chain(*small), 1000))
    assert [len(f) for f in frames] == [1001, 1001, 998]
    assert pd.concat(frames, ignore_index=True).equals(keyed)
    assert list(simhash.gathered(iter([]), 1000)) == []
    one_by_one, together = (pd.concat(simhash._edges_of_sorted(iter(x), 1)) for x in ([keyed[i : i + 1] for i in range(3000)], frames))
    assert sorted(map(tuple, one_by_one.to_numpy())) == sorted(map(tuple, together.to_numpy())) and len(together)


def test_links_are_found_in_few_calls(spark, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    edges = simhash._edges_of_sorted

    def counted(frames, max_bits):
        def each():
            for frame in frames:
                calls.add(1)
                yield frame

        return edges(each(), max_bits)

    monkeypatch.setattr(simhash, "_edges_of_sorted", counted)
    df = prepare(spark).range(3000).select(F.xxhash64("id").alias("print"))
    simhash.fingerprint_links(df).count()
    assert 0 < calls.value <= 60


def test_hot_keys_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    values = [i for i in range(1 << 6)]
    df = prepare(spark).createDataFrame([(v,) for v in values], "print long")
    roots = simhash.components(df.select(F.col("print").alias("node")), simhash.fingerprint_links(df, 1))
    assert roots.select("root").distinct().count() == 1


# ---- mixing ----------------------------------------------------------------------


def test_mix_meets_its_targets(spark, odd, none):
    rng = random.Random(8)
    rows = [(i, words(rng, "the an in on", rng.randint(1, 60)), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(500)]
    df = prepare(spark).createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix(df, ["doc_id", "source"]).select("doc.*", "size", "source_size", "target", "taken").toPandas()
    assert (out["size"] == [len(rows[i][1].split()) for i in out.doc_id]).all() and (out.taken <= 2 * out["size"]).all()
    by = out.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by.taken - by.target) <= 1).all() and (by.target <= 2 * by["size"]).all()
    level = {s: None for s in by.index}
    weights, left, open_ = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True)), 1.5 * by["size"].sum(), [("?" if pd.isna(s) else s) for s in by.index]
    sizes = {("?" if pd.isna(s) else s): v for s, v in by["size"].items()}
    weights["?"] = weights.pop(None)
    level = {}
    while True:
        unit = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if unit * weights[s] > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            level[s] = 2 * sizes[s]
            left -= level[s]
            open_.remove(s)
    level |= {s: unit * weights[s] for s in open_}
    assert all(abs(level["?" if pd.isna(s) else s] - t) < 1e-6 for s, t in by.target.items())
    mixed = mixing.mixed_rows(df)
    assert mixed.columns == df.columns and mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == out.taken.sum()
    assert mixing.mix(odd, ["doc_id"]).count() == len(ODD) and mixing.mix(none, ["doc_id"]).count() == 0


# ---- tokens ----------------------------------------------------------------------


def test_token_files_come_back(odd, none):
    from tokenizers import Tokenizer

    file, folder = vocabulary("byte_bpe_50k.json"), f"{work_dir(odd.sparkSession, 'test')}/ids"
    token_files.write_tokens(odd, file, folder)
    tokenizer, before = Tokenizer.from_file(file), 0
    out = token_files.with_checksums(token_files.read_tokens(odd.sparkSession, folder)).toPandas().sort_values(["start"])
    for (_, text), row in zip(sorted(((-1 if i is None else i, t or "") for i, t, *_ in ODD)), out.itertuples(), strict=True):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)
    token_files.write_tokens(none, file, f"{folder}-none")
    assert token_files.read_tokens(odd.sparkSession, f"{folder}-none").count() == 0


def test_piece_segmentations_are_the_best_ones():
    pieces = sentencepiece_nbest.Pieces(vocabulary("piece_bpe_32k.model"), 4)

    def every(text: str, end: int):
        if end == 0:
            yield 0.0, b""
        for start in range(end):
            options = [pieces.ids[text[start:end]]] if text[start:end] in pieces.ids else [pieces._spelled(text[start:end])] if end - start == 1 else []
            for ids, score in options:
                for before, path in every(text, start):
                    yield before + score, path + ids

    for text in ("the house, is", "a.b\nc  d", "▁x é漢", "x². an s."):
        want = sorted(every(f" {text}", len(text) + 1), key=lambda x: -x[0])[:4]
        got = pieces.encode(text)
        assert np.allclose([s for s, _ in got], [s for s, _ in want]) and got[0][1].tobytes() == want[0][1]
        assert len({ids.tobytes() for _, ids in got}) == len(want) and {pieces.decode(ids) for _, ids in got} == {text}


def test_remembered_choices_hold_each_value_once():
    pieces = sentencepiece_nbest.Pieces(vocabulary("piece_bpe_32k.model"), 2)
    (_, first), (_, second) = pieces.search(" house", 2)
    _, ids, _, further = pieces.memo[" house"]
    assert (ids, further) == (first, (second,))


def test_pieces_decode_to_the_same_texts(odd, none):
    model = vocabulary("piece_bpe_32k.model")
    coded = sentencepiece_nbest.encode(odd, model)
    out = sentencepiece_nbest.decode(coded, model).toPandas()
    assert sorted(out.text) == sorted(t or "" for _, t, *_ in ODD)
    assert sentencepiece_nbest.encode(none, model).count() == 0


@pytest.mark.parametrize("part", ["<li class=menu>x", "<div class=menu>x", "<table><tr><td>x", "<![foo[ x ]]>", "</p>"])
def test_pages_with_many_unclosed_elements(part):
    start = time.process_time()
    html_text.main_text(part * 8_000 + "</i></div>" * 8_000)
    assert time.process_time() - start < 1
    assert html_text.main_text("<article><p>Some text.<![foo[ x ]]> More.</p></article>") == "Some text. More."


def test_far_off_ids_leave_no_run_with_most_rows(spark):
    ids = [*range(1, 3_000), 10**15, 10**15 + 7, -(10**12)]
    rows = prepare(spark).createDataFrame([(i, str(i)) for i in ids], "id long, text string")
    runs = rows.select(F.col("id").alias("_place"), F.lit(0).cast("long").alias("_run"))
    for _ in range(1 + fingerprints.CUTS):
        runs = fingerprints._cut_again(runs, 55)
    assert runs.groupBy("_run").count().agg(F.max("count")).first()[0] < 300
    ordered = sorted(ids, reverse=True)
    found = {r.id: r.next_text for r in fingerprints.with_next(rows, "id", "text", ["text"]).collect()}
    assert found == {a: str(b) for a, b in zip(ordered, ordered[1:] + ordered[:1], strict=True)}
