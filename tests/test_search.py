"""Fuzzy search against a scan of every index term with a swap-aware edit
distance, and highlight marks on the hits."""

from __future__ import annotations

import random
import re
import unicodedata

from pyspark.sql import functions as F

from leadspark.operators import search as SE
from leadspark.plans.params import busiest
from leadspark.session import work_dir
from leadspark.streaming import search_index as SI
from tests.helpers import sf_dir


def distance(s: str, t: str) -> int:
    """Damerau-Levenshtein distance; swapped letters may be edited further."""
    last: dict[str, int] = {}
    far = len(s) + len(t)
    d = {(i, -1): far for i in range(-1, len(s) + 1)} | {(-1, j): far for j in range(-1, len(t) + 1)}
    d |= {(i, 0): i for i in range(len(s) + 1)} | {(0, j): j for j in range(len(t) + 1)}
    for i in range(1, len(s) + 1):
        match = 0
        for j in range(1, len(t) + 1):
            row, column = last.get(t[j - 1], 0), match
            same = s[i - 1] == t[j - 1]
            if same:
                match = j
            swapped = d[row - 1, column - 1] + (i - row - 1) + 1 + (j - column - 1) if row and column else far
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (not same), swapped)
        last[s[i - 1]] = i
    return d[len(s), len(t)]


def fold(tok: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", tok.lower()) if not unicodedata.combining(c))


def index_terms(text: str) -> set[str]:
    out = set()
    for tok in re.findall(r"[^\W_]+", text or ""):
        t = fold(tok)
        out.update(t[:n] for n in range(2, min(15, len(t)) + 1))
    return out


def _index(spark):
    d = sf_dir("sf0.01")
    contacts = spark.read.parquet(f"{d}/contacts.parquet")
    docs = SE.search_documents(contacts, spark.read.parquet(f"{d}/enrichment_records.parquet"), spark.read.parquet(f"{d}/scrape_tasks.parquet"))
    ws = contacts.groupBy("workspace_id").count().orderBy("count", ascending=False).first().workspace_id
    return docs, SE.postings(docs), ws


def test_fuzzy_matches_term_scan(spark):
    docs, posts, ws = _index(spark)
    q = "analsyt managr sales"
    got = {r.record_id: r.min_edits for r in SE.fuzzy_search(docs, posts, ws, q).collect()}
    want = {}
    for r in docs.where(docs.workspace_id == ws).collect():
        terms = set()
        for f in SE.TEXT_FIELDS:
            terms |= index_terms(getattr(r, f))
        best = None
        for tok in q.lower().split():
            k = 0 if len(tok) < 3 else 1 if len(tok) <= 5 else 2
            for term in terms:
                if abs(len(term) - len(tok)) <= k:
                    d = distance(term, tok)
                    if d <= k and (best is None or d < best):
                        best = d
        if best is not None:
            want[r.record_id] = best
    assert got == want and len(want) > 0


def test_edit_distance_is_exact_up_to_two(spark):
    rng = random.Random(6)
    pairs = [("ca", "abc"), ("abc", "ca"), ("", ""), ("a", ""), ("ab", "ba"), ("abcd", "badc")]
    pairs += [tuple("".join(rng.choices("abc", k=rng.randint(0, 6))) for _ in range(2)) for _ in range(3_000)]
    df = spark.createDataFrame(pairs, "s string, t string")
    for r in df.select("s", "t", SE.edit_distance(F.col("s"), F.col("t")).alias("d")).collect():
        want = distance(r.s, r.t)
        assert r.d == want if want <= 2 else r.d > 2, r


def _documents(spark, rows):
    docs = spark.createDataFrame(rows, "record_id string, name string, company string")
    none = [F.lit(None).cast("string").alias(c) for c in ("email", "job_title", "location")]
    return docs.select("*", F.lit("w").alias("workspace_id"), F.lit("contact").alias("document_type"), *none)


def test_score_grows_with_every_matched_term(spark):
    # Made-up documents: both terms in different fields, one term, none.
    docs = _documents(spark, [("both", "Ana", "Mill"), ("one", "Ana", "Park"), ("none", "Zoe", "Park")])
    got = {r.record_id: r.score for r in SE.full_text_search(docs, SE.postings(docs), "w", "ana mill").collect()}
    assert got.keys() == {"both", "one"} and got["both"] > got["one"] > 0


def test_highlight_marks_whole_words(spark):
    # Made-up names, the last one long.
    docs = _documents(spark, [("a", "José Díaz", "The Joseph-Mill"), ("b", "x " * 200 + "Josef, Jose " + "y " * 200, None)])
    got = {r.record_id: r.highlights for r in SE.search_highlight(docs, SE.postings(docs), "w", "jose", around=4).collect()}
    assert got == {
        "a": {"name": "<mark>José</mark> Díaz", "company": "The <mark>Joseph</mark>-Mill"},
        "b": {"name": "x x <mark>Josef</mark>, <mark>Jose</mark> y"},
    }


def test_a_word_is_stored_once_for_all_its_terms(spark):
    # Made-up documents: words with the same beginning, a repeated one, a long one and one of a letter.
    docs = _documents(spark, [("a", "Manager Mango manager x", "Donaudampfschifffahrt")])
    posts = SE.postings(docs)
    assert {(r.field, r.word, r.tf, r.field_length) for r in posts.collect()} == {
        ("name", "manager", 2, 4), ("name", "mango", 1, 4), ("company", "donaudampfschif", 1, 1),
    }
    terms = {(r.field, r.term): r.tf for r in SE.term_postings(posts).collect()}
    assert len(terms) == 6 + 4 - 2 + 14
    assert terms["name", "ma"] == terms["name", "man"] == 3 and terms["name", "mang"] == 1 and terms["name", "mana"] == 2


def test_stored_index_follows_the_change_feed(spark):
    """Searches of the stored index equal searches of an index built anew from
    the documents that are left."""
    folder = sf_dir("sf0.01")
    ws = busiest(spark.read.parquet(f"{folder}/contacts.parquet"))
    out = work_dir(spark, "followed-index")
    SI.build_index(spark, folder, out)
    before = SI.open_index(spark, out, ws)[0].count()
    SI.start_search_index(spark, folder, out)
    docs, posts = SI.open_index(spark, out, ws)
    left = SI.current_documents(spark, out).where(F.col("workspace_id") == ws)
    assert sorted(r[0] for r in docs.select("record_id").collect()) == sorted(r[0] for r in left.select("record_id").collect())
    assert 0 < docs.count() < before
    for q in ("ma", "co an"):
        stored, anew = (sorted(map(tuple, SE.full_text_search(d, p, ws, q).select("record_id", F.round("score", 6)).collect())) for d, p in ((docs, posts), (left, SE.postings(left))))
        assert stored == anew and stored


def test_documents_are_computed_once_to_be_stored(spark):
    # Made-up contacts: a repeated one, one without texts, and ones without a workspace or an id.
    rows = [("a", "w", "Ana Mill ana"), ("a", "w", "Ana Mill ana"), ("b", "w", None), ("c", None, "Zoe Park"), (None, "v", "Bo Ana")]
    contacts = spark.createDataFrame(rows, "contact_id string, workspace_id string, name string")
    texts = [F.lit(None).cast("string").alias(c) for c in ("email", "company", "job_title", "location", "phone", "domain")]
    times = [F.lit(None).cast("timestamp").alias(c) for c in ("created_at", "updated_at")]
    docs = SE.contact_documents(contacts.select("*", *texts, F.lit(None).cast("array<string>").alias("tags"), *times))
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(name):
        computed.add(1)
        return name

    versions = docs.withColumn("name", seen.asNondeterministic()("name")).select(
        F.lit("contacts").alias("channel"), F.lit(0).cast("long").alias("_seq"), F.lit(False).alias("_deleted"), *SE.DOC_COLUMNS
    )
    out = work_dir(spark, "stored-once")
    SI.write_version(versions, 0, out)
    assert computed.value == len(rows)
    kept = spark.read.parquet(f"{out}/documents").select("record_id", "workspace_id", "name")
    assert sorted(map(str, kept.collect())) == sorted(map(str, contacts.select(F.col("contact_id").alias("record_id"), "workspace_id", "name").collect()))
    posts = spark.read.parquet(f"{out}/postings").select("workspace_id", "record_id", "word", "tf", "field_length").collect()
    assert {tuple(r) for r in posts} == {("w", "a", "ana", 4, 3), ("w", "a", "mill", 2, 3), (None, "c", "zoe", 1, 2), (None, "c", "park", 1, 2), ("v", None, "bo", 1, 2), ("v", None, "ana", 1, 2)}
    assert len(posts) == 6


def test_highlight_marks_hits(spark):
    docs, posts, ws = _index(spark)
    rows = SE.search_highlight(docs, posts, ws, "manager").collect()
    assert rows
    for r in rows:
        assert any("<mark>" in v.lower() for v in r.highlights.values())


def test_terms_are_counted_by_grouping_words(spark):
    rows = [("w", "a", "name", "mara", 2, 4), ("w", "a", "name", "marlo", 1, 4), ("w", "a", "name", "bo", 1, 4), ("w", "b", "name", "mara", 1, 1)]
    posts = spark.createDataFrame(rows, "workspace_id string, record_id string, field string, word string, tf int, field_length int")
    terms = SE.term_postings(posts)
    assert sorted((r.record_id, r.term, r.tf, r.field_length) for r in terms.collect()) == [
        ("a", "bo", 1, 4), ("a", "ma", 3, 4), ("a", "mar", 3, 4), ("a", "mara", 2, 4), ("a", "marl", 1, 4), ("a", "marlo", 1, 4),
        ("b", "ma", 1, 1), ("b", "mar", 1, 1), ("b", "mara", 1, 1),
    ]
    # The plan is written from the result down: terms are made last and not grouped.
    plan = terms._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
