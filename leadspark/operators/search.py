"""Workspace search over contacts, enrichment attempts and scrape results.

Documents are rebuilt from the three sources; postings hold, per document,
text field and word, the word's frequency and the field length.  The index
terms of a word are its beginnings, so a query reads the words that begin with
its terms in one workspace; stored postings are sorted by both, so the work of
a search is proportional to what matches.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions.jsonfields import is_json_object
from leadspark.functions.terms import MAX_GRAM, MIN_GRAM, TOKEN, fold, query_tokens, tokens
from leadspark.operators.ordering import page_of

TEXT_FIELDS = ("name", "email", "company", "job_title", "location")
FIELD_QUERY_FIELDS = TEXT_FIELDS + ("domain",)
KEYWORD_FIELDS = ("document_type", "provider_slug", "enrichment_status", "scrape_target_type", "tags")
SUGGEST_FIELDS = ("name", "company", "job_title")
DOC_COLUMNS = (
    "document_type", "record_id", "workspace_id", "name", "email", "company", "job_title", "location", "phone", "domain",
    "provider_slug", "enrichment_status", "enrichment_fields", "tags", "source_url", "scrape_target_type", "raw_data",
    "created_at", "updated_at",
)
K1, B = 1.2, 0.75
#: Tokens in a field of common length.
TYPICAL_LENGTH = 3
MAX_WINDOW = 10_000
MAX_PAGE_SIZE = 100


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


def _json_string(v: Column, key: str) -> Column:
    path = f"$['{key}']"
    return F.when(F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "STRING", F.try_variant_get(v, path, "string"))


def contact_documents(contacts: DataFrame) -> DataFrame:
    """Search documents of contacts (company or contact)."""
    return contacts.select(
        F.when(F.length(F.col("company")) > 0, F.lit("company")).otherwise(F.lit("contact")).alias("document_type"),
        F.col("contact_id").alias("record_id"), "workspace_id", "name", "email", "company", "job_title", "location", "phone", "domain",
        _null("string").alias("provider_slug"), _null("string").alias("enrichment_status"),
        _null("array<string>").alias("enrichment_fields"), "tags", _null("string").alias("source_url"),
        _null("string").alias("scrape_target_type"), _null("string").alias("raw_data"), "created_at", "updated_at",
    )


def _out_fields(text: Column) -> dict[str, Column]:
    v = F.when(is_json_object(text), F.try_parse_json(text))
    f = {k: _json_string(v, k) for k in ("name", "email", "company", "location", "phone", "domain")}
    f["job_title"] = F.coalesce(_json_string(v, "job_title"), _json_string(v, "jobTitle"))
    return f


def enrichment_documents(records: DataFrame) -> DataFrame:
    """Search documents of distinct attempt rows, fields from their output object."""
    r = records.distinct()
    f = _out_fields(F.col("output_data"))
    keys = F.when(is_json_object(F.col("output_data")), F.array_sort(F.json_object_keys("output_data"))).otherwise(F.array().cast("array<string>"))
    return r.select(
        F.lit("enrichment_record").alias("document_type"), "record_id", "workspace_id",
        f["name"].alias("name"), f["email"].alias("email"), f["company"].alias("company"), f["job_title"].alias("job_title"),
        f["location"].alias("location"), f["phone"].alias("phone"), f["domain"].alias("domain"),
        "provider_slug", F.col("status").alias("enrichment_status"), keys.alias("enrichment_fields"),
        _null("array<string>").alias("tags"), _null("string").alias("source_url"), _null("string").alias("scrape_target_type"),
        F.col("output_data").alias("raw_data"), "created_at", "updated_at",
    )


def scrape_documents(tasks: DataFrame) -> DataFrame:
    """Search documents of scrape tasks with a stored result."""
    t = tasks.where(F.col("result").isNotNull())
    f = _out_fields(F.col("result"))
    return t.select(
        F.lit("scrape_result").alias("document_type"), F.col("task_id").alias("record_id"), "workspace_id",
        f["name"].alias("name"), f["email"].alias("email"), f["company"].alias("company"), f["job_title"].alias("job_title"),
        f["location"].alias("location"), f["phone"].alias("phone"), F.col("target_domain").alias("domain"),
        _null("string").alias("provider_slug"), _null("string").alias("enrichment_status"), _null("array<string>").alias("enrichment_fields"),
        _null("array<string>").alias("tags"), F.col("target_url").alias("source_url"), F.col("target_type").alias("scrape_target_type"),
        F.col("result").alias("raw_data"), "created_at", F.coalesce("completed_at", "created_at").alias("updated_at"),
    )


def search_documents(contacts: DataFrame, records: DataFrame, tasks: DataFrame) -> DataFrame:
    """One document per distinct source row of the three sources."""
    return contact_documents(contacts).unionByName(enrichment_documents(records)).unionByName(scrape_documents(tasks))


def field_words(docs: DataFrame) -> DataFrame:
    """(workspace_id, record_id, field, word, field_length) for each word of
    the text fields that has index terms, as far as they go."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in TEXT_FIELDS])
    long = docs.select("workspace_id", "record_id", F.inline(pairs)).where(F.length("text") > 0)
    toks = long.select("workspace_id", "record_id", "field", tokens(F.col("text")).alias("toks"))
    toks = toks.select("workspace_id", "record_id", "field", F.size("toks").cast("int").alias("field_length"), F.explode("toks").alias("tok"))
    words = toks.select("workspace_id", "record_id", "field", F.substring(fold(F.lower("tok")), 1, MAX_GRAM).alias("word"), "field_length")
    return words.where(F.length("word") >= MIN_GRAM)


def counted(words: DataFrame) -> DataFrame:
    """Postings: the words of each field with their frequency."""
    return words.groupBy("workspace_id", "record_id", "field", "word").agg(
        F.count(F.lit(1)).cast("int").alias("tf"), F.first("field_length").alias("field_length")
    )


def postings(docs: DataFrame) -> DataFrame:
    """(workspace_id, record_id, field, word, tf, field_length) for the text fields."""
    return counted(field_words(docs))


def _terms(word: Column) -> Column:
    """The index terms of a posting's word."""
    return F.transform(F.sequence(F.lit(MIN_GRAM), F.length(word)), lambda k: F.substring(word, F.lit(1), k))


def term_postings(posts: DataFrame, *versions: str) -> DataFrame:
    """(workspace_id, record_id, field, term, tf, field_length): postings by
    index term.  ``versions`` are further columns that tell documents apart."""
    # Words share a term only if they begin alike, so few words are grouped and not their many terms.
    alike = posts.groupBy("workspace_id", "record_id", *versions, "field", F.substring("word", 1, MIN_GRAM).alias("start")).agg(
        F.collect_list(F.struct("word", "tf")).alias("words"), F.first("field_length").alias("field_length")
    )
    terms = F.array_distinct(F.flatten(F.transform("words", lambda w: _terms(w["word"]))))
    each = alike.select("workspace_id", "record_id", "field", F.explode(terms).alias("term"), "words", "field_length")
    having = F.filter("words", lambda w: w["word"].startswith(F.col("term")))
    total = F.aggregate(having, F.lit(0), lambda n, w: n + w["tf"])
    tf = F.when(F.size("words") == 1, F.col("words")[0]["tf"]).otherwise(total)
    return each.select("workspace_id", "record_id", "field", "term", tf.alias("tf"), "field_length")


# ---- queries ----------------------------------------------------------------

def query_terms(spark, q: str) -> list[str]:
    """The distinct lower-cased tokens of a query, by the same expression as
    the index."""
    one = spark.createDataFrame([(q or "",)], "q string")
    return one.select(F.array_distinct(query_tokens(F.col("q")))).first()[0]


def _scope(posts: DataFrame, ws: str, fields=TEXT_FIELDS) -> DataFrame:
    return posts.where((F.col("workspace_id") == ws) & F.col("field").isin(*fields))


def _hits(posts: DataFrame, ws: str, terms: list[str], fields=TEXT_FIELDS) -> DataFrame:
    """The postings of the words that begin with one of the terms.  Terms are
    constants here, so a stored index is read only where they stand."""
    begins = F.lit(False)
    for term in terms:
        if MIN_GRAM <= len(term) <= MAX_GRAM:
            begins = begins | F.col("word").startswith(term)
    return _scope(posts, ws, fields).where(begins)


def relevance(posts: DataFrame, docs_in_ws: int, terms: list[str], ws: str) -> DataFrame:
    """Per document, the sum over its query terms of the best BM25 value that
    a term has in one of the text fields (k1 = 1.2, b = 0.75)."""
    found = _hits(posts, ws, terms)
    hits = term_postings(found).where(F.col("term").isin(*terms)) if terms else found.withColumn("term", F.col("word"))
    rarity = hits.groupBy("term").agg(F.count_distinct("record_id").alias("df"))
    idf = F.log(F.lit(1.0) + (F.lit(float(docs_in_ws)) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("field_length") / TYPICAL_LENGTH))
    best = hits.groupBy("record_id", "term").agg(F.max(norm).alias("norm"))
    # One row for each query term.
    return best.join(F.broadcast(rarity), "term").groupBy("record_id").agg(F.sum(idf * F.col("norm")).alias("score"))


def _docs_of(docs: DataFrame, ws: str) -> DataFrame:
    return docs.where(F.col("workspace_id") == ws)


def full_text_search(docs: DataFrame, posts: DataFrame, ws: str, q: str) -> DataFrame:
    """Documents of a workspace matching any query token in a text field, with a BM25 score; all for a blank query."""
    d = _docs_of(docs, ws)
    if not (q or "").strip():
        return d.select("record_id", "document_type", "name", F.lit(1.0).alias("score"))
    n = d.count()
    scores = relevance(posts, n, query_terms(docs.sparkSession, q), ws)
    return d.join(scores, "record_id", "inner").select("record_id", "document_type", "name", "score")


def _matching_ids(docs: DataFrame, posts: DataFrame, ws: str, q: str) -> DataFrame:
    if not (q or "").strip():
        return _docs_of(docs, ws).select("record_id")
    return _hits(posts, ws, query_terms(docs.sparkSession, q)).select("record_id").distinct()


def _swaps(text: Column) -> Column:
    """A text with each pair of neighbouring letters swapped once; the text
    itself, if it has none."""
    n = F.length(text)
    swapped = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(1)), F.substring(text, i, F.lit(1)), F.substring(text, i + 2, n)),
    )
    return F.when(n > 1, swapped).otherwise(F.array(text))


def edit_distance(a: Column, b: Column) -> Column:
    """The fewest insertions, deletions, substitutions and swaps of
    neighbours between two texts, exact up to two.

    With one swap the other edit comes after it (``a`` is swapped) or before
    it (``b`` is); two swaps leave texts that are one swap from both."""
    after = F.array_min(F.transform(_swaps(a), lambda x: F.levenshtein(x, b)))
    before = F.array_min(F.transform(_swaps(b), lambda x: F.levenshtein(a, x)))
    both = F.when(F.arrays_overlap(_swaps(a), _swaps(b)), 2)
    return F.least(F.levenshtein(a, b), after + 1, before + 1, both)


def allowed_edits(fuzziness, length: Column) -> Column:
    """Allowed edits per query token: the given number, or by token length for AUTO."""
    if fuzziness in (0, 1, 2):
        return F.lit(int(fuzziness))
    return F.when(length < 3, 0).when(length <= 5, 1).otherwise(2)


def fuzzy_search(docs: DataFrame, posts: DataFrame, ws: str, q: str, fuzziness="AUTO") -> DataFrame:
    """Documents with an index term within the allowed edits of a query token.

    The workspace's terms of about a token's length are compared with it by
    Spark's Levenshtein distance first (a swap costs two there), the few that
    are left by the exact distance.
    """
    spark = docs.sparkSession
    qt = spark.createDataFrame([(t,) for t in query_terms(spark, q)], "qtok string")
    qt = qt.withColumn("k", allowed_edits(fuzziness, F.length("qtok")))
    qt = qt.select("qtok", "k", F.explode(F.sequence(F.length("qtok") - F.col("k"), F.length("qtok") + F.col("k"))).alias("len"))
    p = _scope(posts, ws)
    grams = p.select("word").distinct().select("word", F.explode(_terms(F.col("word"))).alias("term"))
    vocab = grams.select("term").distinct().withColumn("len", F.length("term"))
    cand = vocab.join(F.broadcast(qt), "len", "inner").where(F.levenshtein("term", "qtok") <= 2 * F.col("k"))
    cand = cand.withColumn("d", edit_distance(F.col("term"), F.col("qtok"))).where(F.col("d") <= F.col("k"))
    near = cand.groupBy("term").agg(F.min("d").alias("d"))
    best = grams.join(near, "term").groupBy("word").agg(F.min("d").alias("d"))
    hits = p.join(best, "word", "inner").groupBy("record_id").agg(F.min("d").cast("int").alias("min_edits"))
    return _docs_of(docs, ws).join(hits, "record_id", "inner").select("record_id", "document_type", "min_edits")


FIELD_QUERY = re.compile(r"^(\w+):(.+)$", re.S)


def parse_field_query(q: str) -> tuple[str | None, str]:
    """('field', value) for a field:value query on an allowed field, else (None, q)."""
    s = (q or "").strip()
    m = FIELD_QUERY.match(s)
    if m and m.group(1) in FIELD_QUERY_FIELDS:
        return m.group(1), m.group(2)
    return None, s


def field_query_search(docs: DataFrame, posts: DataFrame, ws: str, q: str) -> DataFrame:
    """Documents matching a field:value query in that field, else a free-text match."""
    field, value = parse_field_query(q)
    d = _docs_of(docs, ws)
    if field is None:
        ids = _matching_ids(docs, posts, ws, value)
        return d.join(ids, "record_id", "left_semi").select("record_id", "document_type", _null("string").alias("matched_field"))
    if field == "domain":
        m = d.where(F.col("domain") == F.lit(value))
    else:
        ids = _hits(posts, ws, query_terms(docs.sparkSession, value), (field,)).select("record_id").distinct()
        m = d.join(ids, "record_id", "left_semi")
    return m.select("record_id", "document_type", F.lit(field).alias("matched_field"))


def apply_filters(d: DataFrame, filters: dict | None) -> DataFrame:
    """Keyword lists (document value in the list; tags: any overlap) and
    created_at / updated_at ranges with optional inclusive gte / lte."""
    for key, val in (filters or {}).items():
        if key in ("created_at", "updated_at"):
            if val.get("gte") is not None:
                d = d.where(F.col(key) >= F.lit(val["gte"]))
            if val.get("lte") is not None:
                d = d.where(F.col(key) <= F.lit(val["lte"]))
        elif key == "tags":
            if val:
                d = d.where(F.coalesce(F.arrays_overlap("tags", F.array(*[F.lit(v) for v in val])), F.lit(False)))
        elif key in KEYWORD_FIELDS:
            if val:
                d = d.where(F.col(key).isin(*val))
        else:
            raise ValueError(f"unknown filter {key}")
    return d


def matching_documents(docs: DataFrame, posts: DataFrame, ws: str, q: str, filters: dict | None = None) -> DataFrame:
    """Documents of a workspace matching the query and every filter."""
    d = apply_filters(_docs_of(docs, ws), filters)
    return d.join(_matching_ids(docs, posts, ws, q), "record_id", "left_semi")


def search_facets(docs: DataFrame, posts: DataFrame, ws: str, q: str, filters: dict | None, facets, top: int = 20) -> DataFrame:
    """The twenty largest value counts per facet field over all matching documents."""
    bad = [f for f in facets if f not in KEYWORD_FIELDS]
    if bad:
        raise ValueError(f"unknown facets {bad}")
    m = matching_documents(docs, posts, ws, q, filters)
    values = [F.struct(F.lit(f).alias("facet"), (F.array_distinct(f) if f == "tags" else F.array(f)).alias("values")) for f in facets]
    each = m.select(F.inline(F.array(*values))).select("facet", F.explode("values").alias("value")).where(F.col("value").isNotNull())
    allf = each.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("facet").orderBy(F.desc("count"), F.asc("value"))
    return allf.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select("facet", "value", "count", "rank")


def search_result_page(docs, posts, ws, q, filters, page=1, page_size=20, sort_field="created_at", direction="desc") -> DataFrame:
    """One sorted page of matching documents with total and page count; empty beyond the result window."""
    if not 1 <= page_size <= MAX_PAGE_SIZE or page < 1:
        raise ValueError("page >= 1 and page_size in 1..100")
    m = matching_documents(docs, posts, ws, q, filters)
    if page * page_size > MAX_WINDOW:
        return m.select("record_id", _null("long").alias("position"), _null("long").alias("total"), _null("long").alias("total_pages")).limit(0)
    if sort_field not in ("created_at", "updated_at", "name"):
        raise ValueError("sort by created_at, updated_at or name")
    key = F.col(sort_field).asc_nulls_last() if direction == "asc" else F.col(sort_field).desc_nulls_last()
    p = page_of(m, [key, F.col("record_id").asc()], page, page_size)
    return p.select("record_id", "position", "total", F.ceil(F.col("total") / page_size).cast("long").alias("total_pages"))


def highlighted(text: Column, terms: list[str], around: int) -> Column:
    """The first word of a text that begins with a query term, and up to
    ``around`` words and separators on both sides, every such word in <mark>;
    null without one.  Words are compared as the index does, so "jose" marks
    "José"."""
    pieces = F.regexp_extract_all(text, F.lit(rf"{TOKEN}|[^\p{{L}}\p{{N}}]+"), 0)

    def found(piece: Column) -> Column:
        plain = fold(F.lower(piece))
        return F.exists(F.array(*map(F.lit, terms)), lambda term: (F.length(term) >= MIN_GRAM) & (F.length(term) <= MAX_GRAM) & plain.startswith(term))

    marked = F.transform(pieces, lambda p: F.struct(found(p).alias("hit"), F.when(found(p), F.concat(F.lit("<mark>"), p, F.lit("</mark>"))).otherwise(p).alias("text")))
    first = F.array_position(F.transform(marked, lambda p: p["hit"]), F.lit(True)).cast("int")
    start = F.greatest(first - around, F.lit(1))
    return F.when(first > 0, F.array_join(F.transform(F.slice(marked, start, first - start + 1 + around), lambda p: p["text"]), ""))


def search_highlight(docs, posts, ws, q, page_size: int = 20, around: int = 12) -> DataFrame:
    """For the top page of hits by score: each text field with a matched word,
    as a fragment with its matched words in <mark>."""
    hits = full_text_search(docs, posts, ws, q).orderBy(F.desc("score"), F.asc("record_id")).limit(page_size)
    d = _docs_of(docs, ws).join(hits.select("record_id", "score"), "record_id")
    terms = query_terms(docs.sparkSession, q)
    if not terms:
        return d.select("record_id", "score", _null("map<string,string>").alias("highlights"))
    entries = F.array(*[F.struct(F.lit(f).alias("k"), highlighted(F.col(f), terms, around).alias("v")) for f in TEXT_FIELDS])
    return d.select("record_id", "score", F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull())).alias("highlights"))


def search_suggest(docs: DataFrame, posts: DataFrame, ws: str, prefix: str, top: int = 10) -> DataFrame:
    """The ten most frequent name, company and title values among documents matching a prefix."""
    if not 2 <= len(prefix) <= 100:
        raise ValueError("prefix of 2 to 100 characters")
    ids = _hits(posts, ws, query_terms(docs.sparkSession, prefix), SUGGEST_FIELDS).select("record_id").distinct()
    m = _docs_of(docs, ws).join(ids, "record_id", "left_semi")
    vals = m.select(F.explode(F.array(*[F.trim(F.col(f)) for f in SUGGEST_FIELDS])).alias("v")).where(F.length("v") > 0)
    g = vals.groupBy(F.lower("v").alias("key")).agg(F.count(F.lit(1)).alias("count"), F.min("v").alias("suggestion"))
    top_rows = g.orderBy(F.desc("count"), F.asc("key")).limit(top)
    w = Window.orderBy(F.desc("count"), F.asc("key"))
    return top_rows.select("key", "suggestion", "count", F.row_number().over(w).cast("int").alias("rank"))


def index_inventory(docs: DataFrame) -> DataFrame:
    """Per workspace: documents in total and per document type."""
    t = F.col("document_type")
    return docs.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("document_count"),
        F.count_if(t == "contact").cast("long").alias("contacts"),
        F.count_if(t == "company").cast("long").alias("companies"),
        F.count_if(t == "enrichment_record").cast("long").alias("enrichment_records"),
        F.count_if(t == "scrape_result").cast("long").alias("scrape_results"),
    )


def rebuild_counts(contacts: DataFrame, records: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per source: rows indexed, and rows indexed without usable fields
    (attempt output or scrape result that is not a JSON object)."""
    r = records.distinct()
    t = tasks.where(F.col("result").isNotNull())
    parts = [
        contacts.agg(F.lit("contacts").alias("source"), F.count(F.lit(1)).alias("indexed"), F.lit(0).cast("long").alias("failed")),
        r.agg(F.lit("enrichment_records").alias("source"), F.count(F.lit(1)).alias("indexed"),
              F.count_if(F.col("output_data").isNotNull() & ~is_json_object(F.col("output_data"))).cast("long").alias("failed")),
        t.agg(F.lit("scrape_tasks").alias("source"), F.count(F.lit(1)).alias("indexed"),
              F.count_if(~is_json_object(F.col("result"))).cast("long").alias("failed")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def upsert_index_status(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Per workspace index status: an update replaces a column only where it
    is not null (the old value is kept otherwise)."""
    cols = [c for c in current.columns if c != "workspace_id"]
    j = current.alias("o").join(updates.alias("n"), "workspace_id", "full_outer")
    return j.select("workspace_id", *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in cols])
