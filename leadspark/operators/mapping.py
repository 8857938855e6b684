"""Header mapping for imports, CRM field mapping, and plain-language record
filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.operators.contacts import CONTACT_FIELDS

SUGGEST_MIN = 0.5
SUGGEST_TOP = 3


def header_words(h: Column) -> Column:
    """A header's letters and digits in lower case, its words one space apart."""
    return F.trim(F.regexp_replace(F.lower(h), r"[^\p{L}\p{N}]+", " "))


def similarity(a: Column, b: Column) -> Column:
    """1 - Levenshtein / longer length; 1 when both are empty."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(1.0)).otherwise(F.lit(1.0) - F.levenshtein(a, b) / longest)


def suggest_field_mappings(uploads: DataFrame) -> DataFrame:
    """Up to three contact fields per header of each upload, with the likeness
    of the field's closest known header name in percent (50 or more; equal ones
    in catalogue order).

    Each upload carries its headers and the catalogue of known names, so a
    header is compared inside its own row, without a join."""
    known = F.transform("known_headers", lambda k: F.struct(k["field"].alias("field"), header_words(k["alias"]).alias("name")))
    u = uploads.where(F.col("headers").isNotNull()).select("document_id", "headers", known.alias("known"))
    u = u.withColumn("fields", F.array_distinct(F.transform("known", lambda k: k["field"])))
    h = u.select("document_id", "known", "fields", F.posexplode("headers").alias("at", "header")).withColumn("words", header_words(F.col("header")))

    def scored(field: Column, place: Column) -> Column:
        names = F.filter("known", lambda k: k["field"] == field)
        best = F.array_max(F.transform(names, lambda k: similarity(F.col("words"), k["name"])))
        return F.struct(best.alias("likeness"), (-place).alias("order"), field.alias("field"))

    likely = F.filter(F.transform("fields", scored), lambda s: (s["likeness"] >= SUGGEST_MIN) & (F.length("words") > 0))
    top = h.select("document_id", "at", "header", F.posexplode(F.slice(F.sort_array(likely, asc=False), 1, SUGGEST_TOP)).alias("rank", "s"))
    return top.select(
        "document_id", (F.col("at") + 1).alias("position"), "header", (F.col("rank") + 1).alias("rank"), "s.field",
        F.floor(F.col("s.likeness") * 100 + 0.5).cast("int").alias("confidence"),
    )


# ---- CRM mapping --------------------------------------------------------------

# Default contact-to-CRM field mappings: (contact field, CRM field, direction).
DEFAULT_CRM_MAPPINGS = (
    ("email", "email", "both"),
    ("company", "company", "both"),
    ("job_title", "jobtitle", "both"),
    ("phone", "phone", "both"),
)


def crm_push(contacts: DataFrame, mappings=DEFAULT_CRM_MAPPINGS) -> DataFrame:
    """Contact -> CRM record: every push/both mapping present, nulls kept."""
    m = [(c, r) for c, r, d in mappings if d in ("push", "both")]
    for c, _ in m:
        if c not in contacts.columns:
            raise ValueError(f"unknown contact field {c}")
    record = F.map_from_arrays(F.array(*[F.lit(r) for _, r in m]), F.array(*[F.col(c).cast("string") for c, _ in m]))
    return contacts.select("contact_id", record.alias("crm_record"))


def crm_pull(records: DataFrame, mappings=DEFAULT_CRM_MAPPINGS) -> DataFrame:
    """CRM record -> contact fields: keys present in the record are renamed;
    absent keys are omitted."""
    m = [(c, r) for c, r, d in mappings if d in ("pull", "both")]
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.lit(r).alias("src")) for c, r in m])
    present = F.filter(pairs, lambda p: F.map_contains_key(F.col("crm_record"), p["src"]))
    fields = F.map_from_entries(F.transform(present, lambda p: F.struct(p["k"], F.try_element_at(F.col("crm_record"), p["src"]))))
    return records.select("contact_id", fields.alias("fields"))


def crm_sync_summary(pushed: DataFrame) -> DataFrame:
    """Total, succeeded (a record with at least one non-empty value), failed,
    and status completed / partially_completed."""
    ok = F.exists(F.map_values("crm_record"), lambda v: F.coalesce(F.length(v) > 0, F.lit(False)))
    s = pushed.agg(F.count(F.lit(1)).alias("total"), F.count_if(ok).cast("long").alias("succeeded"))
    s = s.withColumn("failed", F.col("total") - F.col("succeeded"))
    return s.withColumn("status", F.when(F.col("failed") == 0, F.lit("completed")).otherwise(F.lit("partially_completed")))


# ---- plain-language filters ------------------------------------------------------

ATTEMPT_STATUSES = ("success", "failed", "skipped")


def field_names(uploads: DataFrame) -> DataFrame:
    """(word, field): the one-word names that uploads' catalogues know for
    contact fields; a word known for two fields names the first of them."""
    k = uploads.where(F.col("known_headers").isNotNull()).select(F.posexplode("known_headers").alias("at", "k"))
    k = k.where(F.col("k.field").isin(*CONTACT_FIELDS)).select(header_words(F.col("k.alias")).alias("word"), "k.field", "at")
    return k.where(~F.col("word").contains(" ")).groupBy("word").agg(F.min_by("field", F.struct("at", "field")).alias("field"))


def parse_queries(queries: DataFrame, names: DataFrame) -> DataFrame:
    """(query_id, field, value) filters of plain-language queries: a word that
    names a field takes the next word as its value, unless that names a field
    too, and an attempt status selects itself.  The first mention counts."""
    said = queries.select("query_id", F.split(F.trim(F.lower("text")), r"\s+").alias("words"))
    said = said.select("query_id", "words", F.posexplode("words").alias("at", "word"))
    said = said.select("query_id", "at", "word", F.try_element_at("words", F.col("at") + 2).alias("value"))
    named = said.join(names, "word").join(names.select(F.col("word").alias("value")), "value", "left_anti").where(F.length("value") > 0)
    status = said.where(F.col("word").isin(*ATTEMPT_STATUSES)).select("query_id", "at", F.lit("status").alias("field"), F.col("word").alias("value"))
    every = named.select("query_id", "at", "field", "value").unionByName(status)
    return every.groupBy("query_id", "field").agg(F.min_by("value", "at").alias("value"))


def apply_queries(queries: DataFrame, filters: DataFrame, contacts: DataFrame, records: DataFrame) -> DataFrame:
    """What each query finds in its workspace: contacts that have every field
    filter's value as a word of that field, and attempts of the status.

    Values meet contacts by equal words, so a query touches only contacts that
    share a word with it."""
    wanted = filters.join(queries.select("query_id", "workspace_id"), "query_id")
    fields = wanted.where(F.col("field") != "status")
    cells = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in CONTACT_FIELDS]))
    words = contacts.select("workspace_id", "contact_id", cells)
    words = words.select("workspace_id", "contact_id", "field", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("value"))
    met = fields.join(words, ["workspace_id", "field", "value"]).groupBy("query_id", "contact_id").agg(F.count(F.lit(1)).alias("n"))
    found = met.join(fields.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")), ["query_id", "n"])
    found = found.select("query_id", F.lit("contact").alias("record_type"), F.col("contact_id").alias("record_id"))
    status = wanted.where(F.col("field") == "status").select("query_id", "workspace_id", F.col("value").alias("status"))
    attempts = status.join(records.select("record_id", "workspace_id", "status").distinct(), ["workspace_id", "status"])
    return found.unionByName(attempts.select("query_id", F.lit("enrichment_record").alias("record_type"), "record_id"))


def replace_mappings(existing: DataFrame, new_rows: DataFrame, ws: str, integration: str) -> DataFrame:
    """The mapping table after replacing every row of (workspace,
    integration) with ``new_rows``; other rows are untouched."""
    keep = existing.where(~((F.col("workspace_id") == ws) & (F.col("integration") == integration)))
    add = new_rows.select(F.lit(ws).alias("workspace_id"), F.lit(integration).alias("integration"), *[c for c in new_rows.columns if c not in ("workspace_id", "integration")])
    return keep.unionByName(add, allowMissingColumns=True)
