"""Attempt-row reports: hygiene, output-key completeness, quality scores and
the JSON-lines export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions.jsonfields import is_json_object
from leadspark.functions.numbers import round_half_up_int
from leadspark.functions.text import ts_iso
from leadspark.operators.events import distinct_records
from leadspark.operators.ordering import chunked_positions, page_of


def hygiene_counts(records: DataFrame, as_of: datetime) -> DataFrame:
    """Per workspace: distinct attempt rows updated within 30, 60 and 90 days of as_of, and stale ones."""
    r = distinct_records(records, "workspace_id", "updated_at")

    def since(days: int) -> Column:
        return F.col("updated_at") >= F.lit(as_of) - F.expr(f"INTERVAL {days} DAYS")

    return r.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(since(30)).cast("long").alias("updated_30d"),
        F.count_if(since(60)).cast("long").alias("updated_60d"),
        F.count_if(since(90)).cast("long").alias("updated_90d"),
        F.count_if(~since(90)).cast("long").alias("stale"),
    )


def field_completeness(records: DataFrame) -> DataFrame:
    """Share of a workspace's rows whose output object has each key."""
    r = distinct_records(records, "workspace_id", "output_data")
    totals = r.groupBy("workspace_id").agg(F.count(F.lit(1)).alias("total"))
    keys = r.select("workspace_id", F.explode(F.array_distinct(F.json_object_keys("output_data"))).alias("field"))
    present = keys.groupBy("workspace_id", "field").agg(F.count(F.lit(1)).alias("present_count"))
    j = present.join(totals, "workspace_id", "inner")
    return j.select(
        "workspace_id", "field", "present_count", "total",
        F.round(F.lit(100.0) * F.col("present_count") / F.col("total"), 0).cast("int").alias("completeness_pct"),
    )


def _missing(v: Column) -> Column:
    """A JSON value that counts as missing: null or the empty string."""
    return F.coalesce((F.schema_of_variant(v) == "VOID") | (F.to_json(v) == '""'), F.lit(True))


def quality_scores(records: DataFrame, as_of: datetime) -> DataFrame:
    """Confidence (filled share of output keys), freshness in days and a
    verdict per key, one row per record."""
    r = distinct_records(records, "workspace_id", "updated_at", "output_data")
    m = F.when(is_json_object(F.col("output_data")), F.from_json("output_data", "map<string,variant>"))
    r = r.select("workspace_id", "record_id", "updated_at", m.alias("m"))
    keys = F.coalesce(F.size(F.map_keys("m")), F.lit(0))
    filled = F.coalesce(F.size(F.map_filter("m", lambda k, v: ~_missing(v))), F.lit(0))
    fresh = F.floor((F.unix_micros(F.lit(as_of)) - F.unix_micros(F.col("updated_at"))) / F.lit(86_400_000_000)).cast("int")
    conf = F.when(keys == 0, F.lit(0)).otherwise(round_half_up_int(F.lit(100.0) * filled / keys))
    verdict = F.transform_values(
        "m",
        lambda k, v: F.when(_missing(v), F.lit("missing")).when(F.col("freshness_days") > 90, F.lit("stale")).otherwise(F.lit("good")),
    )
    out = r.select("workspace_id", "record_id", conf.cast("int").alias("confidence"), fresh.alias("freshness_days"), "m")
    return out.select(
        "workspace_id", "record_id", "confidence", "freshness_days",
        F.coalesce(verdict, F.create_map().cast("map<string,string>")).alias("field_scores"),
    )


def quality_summary(scores: DataFrame) -> DataFrame:
    """Per workspace: scored records, mean confidence and freshness (half-up), and band counts."""
    return scores.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("total_scored"),
        F.floor(F.avg("confidence") + 0.5).cast("long").alias("avg_confidence"),
        F.floor(F.avg("freshness_days") + 0.5).cast("long").alias("avg_freshness_days"),
        F.count_if(F.col("confidence") >= 80).cast("long").alias("high"),
        F.count_if((F.col("confidence") >= 50) & (F.col("confidence") < 80)).cast("long").alias("medium"),
        F.count_if(F.col("confidence") < 50).cast("long").alias("low"),
    )


def _embedded_json(c: Column) -> Column:
    """Parsed JSON when the text parses, else the raw text as a JSON string."""
    as_string = F.variant_get(F.parse_json(F.to_json(F.struct(c.alias("v")))), "$.v", "variant")
    return F.when(c.isNull(), F.lit(None).cast("variant")).when(
        F.try_parse_json(c).isNotNull(), F.try_parse_json(c)
    ).otherwise(as_string)


def records_export(
    records: DataFrame,
    ws: str,
    status: str | None = None,
    provider_slug: str | None = None,
    date_from: datetime | None = None,
    date_to: datetime | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Attempts of a workspace as JSON lines, newest first, optional filters."""
    r = distinct_records(records.where(F.col("workspace_id") == ws))
    if status is not None:
        r = r.where(F.col("status") == status)
    if provider_slug is not None:
        r = r.where(F.col("provider_slug") == provider_slug)
    if date_from is not None:
        r = r.where(F.col("created_at") >= F.lit(date_from))
    if date_to is not None:
        r = r.where(F.col("created_at") <= F.lit(date_to))
    doc = F.struct(
        "record_id", "job_id", "provider_slug", "field_name", "status", "credits_consumed", "error_reason",
        ts_iso(F.col("created_at")).alias("created_at"),
        _embedded_json(F.col("input_data")).alias("input_data"),
        _embedded_json(F.col("output_data")).alias("output_data"),
    )
    r = r.select("record_id", "created_at", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))
    order = [F.col("created_at").desc(), F.col("record_id").asc()]
    if limit is not None:
        return page_of(r, order, 1, limit).select("position", "record_id", "json")
    p = chunked_positions(r, [], order, F.date_trunc("hour", F.col("created_at")), chunk_descending=True)
    return p.select(F.col("position").cast("long"), "record_id", "json")


def upsert_quality_scores(spark, scores: DataFrame, table: str, run_at: datetime) -> str:
    """Upsert a scoring run into the score table (one row per workspace and
    record, the latest run wins).  Each run writes a new version folder
    ``<table>/v=<run time>``; readers take the newest version."""
    from leadspark.sources.sinks import read_or_none, upsert_latest, write_table

    current = latest_quality_scores(spark, table)
    merged = upsert_latest(current, scores.withColumn("scored_at", F.lit(run_at)), ["workspace_id", "record_id"], "scored_at")
    path = f"{table}/v={run_at.strftime('%Y%m%dT%H%M%S%f')}"
    write_table(merged, path)
    return path


def latest_quality_scores(spark, table: str) -> DataFrame | None:
    """The newest version of the quality score table, or None when there is none."""
    from leadspark.sources.sinks import read_or_none

    allv = read_or_none(spark, table)
    if allv is None:
        return None
    newest = allv.agg(F.max("v")).first()[0]
    return allv.where(F.col("v") == newest).drop("v")
