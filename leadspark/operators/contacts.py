"""Contact (sheet row) operations: exact and fuzzy duplicates, merges,
deletes, saved views, filters, cell edits, bulk status updates, CSV.

Contact fields that these operations read are the seven text columns below.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions.text import csv_field, ts_text
from leadspark.operators.close_pairs import close_pairs
from leadspark.operators.ordering import chunked_positions, page_of
from leadspark.sources.sinks import stored
from leadspark.sources.versions import VersionedTable

CONTACT_FIELDS = ("name", "email", "phone", "company", "job_title", "location", "domain")
DEFAULT_EXPORT_COLUMNS = ("contact_id", "name", "email", "phone", "company", "job_title", "location", "domain", "tags")


def _check_fields(fields, allowed=CONTACT_FIELDS):
    bad = [f for f in fields if f not in allowed]
    if bad:
        raise ValueError(f"unknown contact fields: {bad}")


def _scope(contacts: DataFrame, ws: str | None) -> DataFrame:
    return contacts if ws is None else contacts.where(F.col("workspace_id") == ws)


def dedup_key(fields) -> Column:
    """Values of ``fields`` joined with '|', nulls as empty (exact, case kept)."""
    return F.concat_ws("|", *[F.coalesce(F.col(f), F.lit("")) for f in fields])


def dedup_scan_exact(contacts: DataFrame, fields, ws: str | None = None) -> DataFrame:
    """Groups of >= 2 contacts of a workspace sharing the key, biggest first."""
    _check_fields(fields)
    if not 1 <= len(fields) <= 5:
        raise ValueError("between 1 and 5 key fields")
    c = _scope(contacts, ws).select("workspace_id", "contact_id", dedup_key(fields).alias("key_value"))
    g = c.groupBy("workspace_id", "key_value").agg(
        F.count(F.lit(1)).alias("count"), F.array_sort(F.collect_list("contact_id")).alias("contact_ids")
    )
    return g.where(F.col("count") >= 2).orderBy(F.desc("count"), F.asc("key_value"), F.asc("workspace_id"))


def filled_fields(fields=CONTACT_FIELDS) -> Column:
    """Number of fields that are non-null and non-empty after trimming."""
    total = F.lit(0)
    for f in fields:
        total = total + F.when(F.length(F.trim(F.col(f))) > 0, 1).otherwise(0)
    return total


def dedup_merge(contacts: DataFrame, fields, strategy: str = "keep_newest", ws: str | None = None) -> DataFrame:
    """Survivor per exact-duplicate group and the action for every contact.

    The survivor of a group is found with a partially aggregated ``min`` of a
    ranking struct, then joined back; a large group therefore never has to
    sit in one window partition.
    """
    _check_fields(fields)
    newest = -F.unix_micros(F.col("updated_at"))
    if strategy == "keep_newest":
        rank = F.struct(newest.alias("a"), F.col("contact_id").alias("id"))
    elif strategy == "keep_most_complete":
        rank = F.struct((-filled_fields()).alias("f"), newest.alias("a"), F.col("contact_id").alias("id"))
    else:
        raise ValueError("strategy must be keep_newest or keep_most_complete")
    c = _scope(contacts, ws).select("workspace_id", "contact_id", dedup_key(fields).alias("_k"), rank.alias("_r"))
    surv = c.groupBy("workspace_id", "_k").agg(F.min("_r").getField("id").alias("survivor_id"))
    j = c.join(surv, ["workspace_id", "_k"], "inner")
    return j.select(
        "contact_id",
        "survivor_id",
        F.when(F.col("survivor_id") == F.col("contact_id"), F.lit("kept")).otherwise(F.lit("merged")).alias("action"),
    )


def merge_activity(decisions: DataFrame) -> DataFrame:
    """One 'dedup_merge' activity row per survivor listing the merged ids."""
    m = decisions.where(F.col("action") == "merged")
    return m.groupBy(F.col("survivor_id").alias("record_id")).agg(
        F.lit("dedup_merge").alias("action"), F.array_sort(F.collect_list("contact_id")).alias("merged_ids")
    )


def bulk_delete(contacts: DataFrame, ws: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remaining contacts and the distinct contacts removed.

    ``ids`` is a one-column frame (contact_id) and may repeat ids.  Only
    contacts of ``ws`` are removed; the id list is never collected.
    """
    targets = contacts.where(F.col("workspace_id") == ws).join(
        ids.select("contact_id").distinct(), "contact_id", "left_semi"
    )
    remaining = contacts.join(targets.select("contact_id", "workspace_id"), ["contact_id", "workspace_id"], "left_anti")
    return remaining, targets


def merge_contacts(table: VersionedTable, activity: VersionedTable, fields, strategy: str, ws: str | None = None) -> DataFrame:
    """Merge exact duplicates in the stored table and record one activity row
    per survivor; returns the decisions of :func:`dedup_merge`."""
    decisions = stored(dedup_merge(table.current(), fields, strategy, ws), "merge-decisions")
    table.change("contact_id", gone=decisions.where("action = 'merged'"))
    activity.change("record_id", rows=merge_activity(decisions))
    return decisions


def delete_contacts(table: VersionedTable, activity: VersionedTable, ws: str, ids: DataFrame) -> int:
    """Delete contacts of a workspace from the stored table, record one
    activity row for each, and return how many there were."""
    _, targets = bulk_delete(table.current(), ws, ids)
    targets = stored(targets.select("contact_id").distinct(), "deleted-contacts")
    activity.change("record_id", rows=targets.select(F.col("contact_id").alias("record_id"), F.lit("bulk_delete").alias("action"), F.array().cast("array<string>").alias("merged_ids")))
    return table.change("contact_id", gone=targets).removed


def write_cell_edits(table: VersionedTable, edits: DataFrame, deleted: DataFrame, added: DataFrame) -> DataFrame:
    """Apply an edit log to the stored table, writing changed rows only;
    returns the rows of :func:`apply_cell_edits`.  Columns that the log
    doesn't name keep their values; added rows have null there."""
    now = table.current()
    result = stored(apply_cell_edits(now, edits, deleted, added), "edited-contacts")
    others = now.select("contact_id", *[c for c in now.columns if c != "contact_id" and c not in CONTACT_FIELDS])
    table.change("contact_id", gone=deleted, rows=result.where("changed").drop("changed").join(others, "contact_id", "left"))
    return result


def contacts_grid_view(contacts: DataFrame, ws: str, filters, sort_col: str, direction: str, page: int, page_size: int) -> DataFrame:
    """A saved view: case-insensitive contains filters, sort with null
    placement (first ascending, last descending), one page."""
    _check_fields([c for c, _ in filters])
    if sort_col not in CONTACT_FIELDS + ("created_at", "updated_at"):
        raise ValueError(f"cannot sort by {sort_col}")
    c = contacts.where(F.col("workspace_id") == ws)
    for col, text in filters:
        c = c.where(F.coalesce(F.lower(F.col(col)).contains(text.lower()), F.lit(False)))
    key = F.col(sort_col).asc_nulls_first() if direction == "asc" else F.col(sort_col).desc_nulls_last()
    return page_of(c, [key, F.col("contact_id").asc()], page, page_size).select("contact_id", "position", "total")


TEXT_OPS = ("equals", "contains", "starts_with", "ends_with", "gt", "lt", "gte", "lte")
FILTER_FIELDS = CONTACT_FIELDS + ("created_at", "updated_at")


def condition(field: str, op: str, value: str) -> Column:
    """One filter condition as a Column; null values fail every condition."""
    if field not in FILTER_FIELDS or op not in TEXT_OPS:
        raise ValueError(f"rejected condition {field} {op}")
    c = F.col(field)
    v = F.lit(value)
    if field in ("created_at", "updated_at"):
        v = F.to_timestamp(F.lit(value))
        if op in ("equals", "contains", "starts_with", "ends_with"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
            v = F.lit(value)
    expr = {
        "equals": lambda: c == v,
        "contains": lambda: c.contains(v),
        "starts_with": lambda: c.startswith(v),
        "ends_with": lambda: c.endswith(v),
        "gt": lambda: c > v,
        "lt": lambda: c < v,
        "gte": lambda: c >= v,
        "lte": lambda: c <= v,
    }[op]()
    return F.coalesce(expr, F.lit(False))


def record_filter(contacts: DataFrame, ws: str, conditions) -> DataFrame:
    """Contacts of ``ws`` passing every condition; an unknown field or
    operator rejects the whole request (no rows)."""
    c = contacts.where(F.col("workspace_id") == ws)
    try:
        cols = [condition(f, o, v) for f, o, v in conditions]
    except ValueError:
        return c.select("contact_id").limit(0)
    for cond in cols:
        c = c.where(cond)
    return c.select("contact_id")


def apply_cell_edits(contacts: DataFrame, edits: DataFrame, deleted: DataFrame, added: DataFrame) -> DataFrame:
    """Apply an edit log (contact_id, field, new_value, ts, log_seq), deletes
    (contact_id) and added rows (contact_id + fields) to the contacts.

    Per (contact, field) the latest ts wins (ties: later in the log).  Edits
    of unknown or deleted contacts are ignored.  ``changed`` marks rows whose
    fields differ from the stored ones, and added rows.
    """
    latest = edits.groupBy("contact_id", "field").agg(
        F.max(F.struct("ts", "log_seq", "new_value")).getField("new_value").alias("new_value")
    )
    per_contact = latest.groupBy("contact_id").agg(F.map_from_entries(F.collect_list(F.struct("field", "new_value"))).alias("_edits"))
    kept = contacts.join(deleted.select("contact_id").distinct(), "contact_id", "left_anti")
    j = kept.join(per_contact, "contact_id", "left")
    cols = []
    changed = F.lit(False)
    for f in CONTACT_FIELDS:
        has = F.coalesce(F.map_contains_key("_edits", F.lit(f)), F.lit(False))
        newv = F.when(has, F.col("_edits").getItem(f)).otherwise(F.col(f))
        cols.append(newv.alias(f))
        changed = changed | ~F.col(f).eqNullSafe(newv)
    base = j.select("contact_id", *cols, changed.alias("changed"))
    add = added.select("contact_id", *[F.col(f).cast("string") for f in CONTACT_FIELDS], F.lit(True).alias("changed"))
    return base.unionByName(add)


def bulk_status_update(contacts: DataFrame, updates: DataFrame) -> DataFrame:
    """Latest (ts, then list order) update per (contact, field) of known
    contacts; the value falls back to the stored field when null."""
    w = updates.groupBy("contact_id", "field").agg(
        F.max(F.struct("ts", "list_seq", "status", "value")).alias("u")
    )
    known = w.join(contacts.select("contact_id", *CONTACT_FIELDS), "contact_id", "inner")
    stored = F.lit(None).cast("string")
    for f in CONTACT_FIELDS:
        stored = F.when(F.col("field") == f, F.col(f)).otherwise(stored)
    return known.select(
        "contact_id", "field", F.col("u.status").alias("status"), F.coalesce(F.col("u.value"), stored).alias("value")
    )


TARGET_FIELDS = CONTACT_FIELDS


def header_auto_map(headers: DataFrame, targets=TARGET_FIELDS) -> DataFrame:
    """Map each header (rows with position and header, plus any upload key
    columns) to the target field equal to it after lower-casing both sides
    (no trimming); null when none.  The targets are a literal lookup, so no
    join is needed."""
    lookup = F.create_map(*[x for t in targets for x in (F.lit(t.lower()), F.lit(t))])
    keys = [c for c in headers.columns if c not in ("position", "header")]
    return headers.select(*keys, F.col("position").cast("int"), "header", F.try_element_at(lookup, F.lower("header")).alias("field"))


# ---- CSV --------------------------------------------------------------------

def _export_value(c: DataFrame, name: str) -> Column:
    dtype = c.schema[name].dataType.simpleString()
    col = F.col(name)
    if dtype.startswith("array"):
        return F.array_join(col, ";")
    if dtype.startswith("timestamp"):
        return ts_text(col)
    return col.cast("string")


def contacts_csv_lines(contacts: DataFrame, columns=DEFAULT_EXPORT_COLUMNS, ws: str | None = None, ids: DataFrame | None = None) -> DataFrame:
    """RFC 4180 lines: line 0 is the header, then one line per contact by
    created_at, contact_id.  Line numbers come from chunked positions, so no
    single task numbers the whole table."""
    c = _scope(contacts, ws)
    if ids is not None:
        c = c.join(ids.select("contact_id").distinct(), "contact_id", "left_semi")
    # Internal columns (leading underscore) never leave the platform.
    columns = [n for n in columns if not n.startswith("_")]
    line = F.concat_ws(",", *[csv_field(_export_value(c, n)) for n in columns])
    body = c.select("contact_id", "created_at", line.alias("line"))
    body = chunked_positions(
        body, [], [F.col("created_at").asc(), F.col("contact_id").asc()], F.date_trunc("hour", F.col("created_at")), position="line_no"
    )
    header = contacts.sparkSession.createDataFrame([(0, None, ",".join(columns))], "line_no long, contact_id string, line string")
    return header.unionByName(body.select(F.col("line_no").cast("long"), "contact_id", "line"))


def write_lines(lines: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ordered lines as text part files; part files are in line order
    (range partitioned on line_no), header first."""
    n = partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.repartitionByRange(n, "line_no")
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(path)
    )


def _ordered_text(spark, path: str) -> DataFrame:
    """Physical lines of the text files under ``path`` with their 1-based
    line number (files in name order, lines in file order)."""
    raw = spark.read.text(path).select(
        F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_i"), F.col("value")
    )
    return chunked_positions(raw, [], [F.col("_file").asc(), F.col("_i").asc()], F.col("_file"), position="line_no")


def csv_import_preview(spark, path: str) -> DataFrame:
    """Naive validation of an uploaded CSV: split lines at line breaks and at
    every comma (quotes ignored), strip one outer quote per piece, compare the
    piece count with the header's."""
    lines = _ordered_text(spark, path)
    header = lines.where(F.col("line_no") == 1).select(F.size(F.split("value", ",", -1)).alias("width"))
    body = lines.where((F.col("line_no") > 1) & (F.length("value") > 0))
    j = body.join(F.broadcast(header), how="left")
    pieces = F.size(F.split("value", ",", -1)).cast("int")
    valid = pieces == F.col("width")
    return j.select(
        F.col("line_no").cast("long"),
        pieces.alias("pieces"),
        valid.alias("valid"),
        F.when(~valid, F.format_string("expected %d columns, got %d", F.col("width"), pieces)).alias("error"),
    )


IMPORT_MAPPING = (("contact_id", "external_id"), ("name", "name"), ("email", "email"), ("company", "company"), ("job_title", "title"))


def contacts_csv_import(spark, path: str, mapping=IMPORT_MAPPING) -> DataFrame:
    """Parse an RFC 4180 CSV (quoted commas, quotes and line breaks) and map
    headers to fields; a record with an empty mapped value is skipped with
    the first such target as reason.

    The files are read without Spark's header option (which would drop the
    first record of every part file); record 1 in file order is the header.
    """
    raw = (
        spark.read.option("header", "false").option("multiLine", "true").option("quote", '"').option("escape", '"')
        .option("mode", "PERMISSIVE").csv(path)
        .select("*", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_i"))
    )
    data_cols = [c for c in raw.columns if c not in ("_file", "_i")]
    numbered = chunked_positions(raw, [], [F.col("_file").asc(), F.col("_i").asc()], F.col("_file"), position="_rec")
    header = numbered.where(F.col("_rec") == 1).select(*data_cols).first()
    names = {} if header is None else {str(v): c for c, v in zip(data_cols, header) if v is not None}
    missing = [src for src, _ in mapping if src not in names]
    if missing:
        raise ValueError(f"CSV header lacks mapped columns: {missing}")
    body = numbered.where(F.col("_rec") > 1)
    cols = [F.coalesce(F.col(names[src]), F.lit("")).alias(dst) for src, dst in mapping]
    out = body.select((F.col("_rec") - 1).cast("long").alias("line_no"), *cols)
    reason = None
    for _, dst in mapping:
        cond = F.col(dst) == ""
        reason = F.when(cond, F.lit(f"empty field: {dst}")) if reason is None else reason.when(cond, F.lit(f"empty field: {dst}"))
    return out.select("*", F.when(reason.isNull(), F.lit("imported")).otherwise(F.lit("skipped")).alias("status"), reason.alias("reason"))


# ---- fuzzy duplicates ---------------------------------------------------------

def dedup_fuzzy(contacts: DataFrame, fields=("name", "email"), threshold: float = 0.8, ws: str | None = None) -> DataFrame:
    """Pairs of contacts of one workspace whose mean field similarity is at
    least ``threshold``; record_a is the later-created one."""
    _check_fields(fields)
    c = _scope(contacts, ws).select("workspace_id", "contact_id", "created_at", *fields)
    # A field empty in either record adds 0, so a record needs at least
    # ceil(threshold * fields) non-empty fields to reach the threshold with
    # anyone; the others are dropped before any comparison.
    need = math.ceil(threshold * len(fields) - 1e-9)
    filled = sum((F.when(F.length(F.col(f)) > 0, 1).otherwise(0) for f in fields), F.lit(0))
    c = c.where(filled >= need)
    pairs = close_pairs(c, "workspace_id", "contact_id", list(fields), threshold)
    a_newer = (F.col("a.created_at") > F.col("b.created_at")) | ((F.col("a.created_at") == F.col("b.created_at")) & (F.col("a.contact_id") < F.col("b.contact_id")))
    return pairs.select(
        "workspace_id",
        F.when(a_newer, F.col("a.contact_id")).otherwise(F.col("b.contact_id")).alias("record_a"),
        F.when(a_newer, F.col("b.contact_id")).otherwise(F.col("a.contact_id")).alias("record_b"),
        (F.floor(F.col("score") * 100 + 0.5) / 100).alias("similarity"),
    )


def write_import(result: DataFrame, imported_path: str, rejects_path: str) -> None:
    """Imported rows to the import table, skipped rows (line and reason) to
    the rejects table."""
    from leadspark.sources.sinks import write_table

    write_table(result.where(F.col("status") == "imported").drop("status", "reason"), imported_path)
    write_table(result.where(F.col("status") == "skipped").select("line_no", "reason"), rejects_path)
