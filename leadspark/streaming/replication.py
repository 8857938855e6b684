"""Replication of the change feed into event tables (Structured Streaming).

For every micro-batch (``foreachBatch``):

1. decode the notifications of the channel (JSON payload with a non-empty
   string id);
2. resolve the ids with a join against the current source rows (the
   enrichment and scrape channels also join the job, as the events carry
   the job's creation time);
3. append the resolved events to the event table, partitioned by month of
   created_at and by batch id, and the unresolved or unparsable
   notifications to the dead-letter table.

Writes use dynamic partition overwrite on the batch id, so a micro-batch
replayed after a failure rewrites exactly its own output: restarts from
the checkpoint neither lose nor double rows.  Readers keep the latest
version of every event (largest notification seq), so a re-delivered event
replaces its earlier row.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from leadspark.functions.jsonfields import is_json_object, json_path, value_kind
from leadspark.functions.numbers import duration_ms
from leadspark.operators import events as E
from leadspark.operators.replication import CHANNEL_ID_KEYS
from leadspark.sources.tables import read_table
from leadspark.streaming.sources import run_available, stream_table

EVENT_KEYS = {"enrichment_records": "record_id", "credit_transactions": "transaction_id", "scrape_tasks": "task_id"}


def counted(batch: DataFrame, channel: str) -> DataFrame:
    """Notifications of ``channel`` with their id (null when unusable)."""
    key = CHANNEL_ID_KEYS[channel]
    v = F.try_parse_json(F.col("payload"))
    ident = F.when(is_json_object(F.col("payload")) & (value_kind(v, key) == "STRING"), F.try_variant_get(v, json_path(key), "string"))
    b = batch.where(F.col("channel") == channel).select("seq", "payload", "received_at", ident.alias("entity_id"))
    return b.withColumn("entity_id", F.when(F.col("entity_id") != "", F.col("entity_id")))


def channel_rows(spark: SparkSession, folder: str, channel: str, ids: DataFrame | None = None) -> DataFrame:
    """Current denormalised rows of a channel, keyed by ``entity_id``.

    With ``ids`` (one column, ``entity_id``: the ids a micro-batch names)
    the source is first semi-joined with them - the ids are the small,
    broadcastable side - so a batch reads the table but shuffles and
    denormalises only the rows it needs.
    """

    def only(df: DataFrame, key: str) -> DataFrame:
        return df if ids is None else df.join(ids.select(F.col("entity_id").alias(key)).distinct(), key, "left_semi")

    if channel == "enrichment_records":
        rec = E.distinct_records(only(read_table(spark, folder, "enrichment_records"), "record_id"))
        jobs = read_table(spark, folder, "enrichment_jobs").select("job_id", F.col("created_at").alias("job_created_at"))
        r = rec.join(jobs, "job_id", "inner")
        return r.select(
            F.col("record_id").alias("entity_id"), "record_id", "workspace_id", "job_id", "provider_slug",
            F.coalesce("field_name", F.lit("unknown")).alias("enrichment_field"), "status",
            F.col("credits_consumed").cast("int").alias("credits_consumed"),
            duration_ms(F.col("created_at"), F.col("updated_at")).alias("duration_ms"),
            F.col("error_reason").alias("error_category"), "created_at", "job_created_at",
        )
    if channel == "credit_transactions":
        ev = E.credit_events(only(read_table(spark, folder, "credit_transactions"), "transaction_id"))
        return ev.select(
            F.col("transaction_id").alias("entity_id"), "transaction_id", "workspace_id", "transaction_type", "amount", "source",
            "reference_id", "provider_slug", "created_at",
        )
    if channel == "scrape_tasks":
        ev = E.scrape_events(only(read_table(spark, folder, "scrape_tasks"), "task_id"), read_table(spark, folder, "scrape_jobs"))
        return ev.select(
            F.col("task_id").alias("entity_id"), "task_id", "workspace_id", "job_id", "target_domain", "target_type", "status",
            "duration_ms", "proxy_used", "error_category", "created_at", "job_created_at",
        )
    raise ValueError(f"not a replicated channel: {channel}")


def _write(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))


def replicate_batch(spark: SparkSession, folder: str, channel: str, out: str, batch: DataFrame, batch_id: int) -> None:
    """Replicate one micro-batch: events, dead letters and stats under its batch id."""
    notes = counted(batch, channel).persist()
    rows = channel_rows(spark, folder, channel, notes.where(F.col("entity_id").isNotNull()).select("entity_id"))
    j = notes.join(rows, "entity_id", "left")
    key = EVENT_KEYS[channel]
    resolved = j.where(F.col(key).isNotNull()).drop("payload", "received_at", "entity_id")
    resolved = E.with_event_month(resolved).withColumnRenamed("seq", "_seq").withColumn("batch_id", F.lit(batch_id))
    flushed = Observation(f"flushed-{channel}-{batch_id}")
    _write(resolved.observe(flushed, F.count(F.lit(1)).alias("n")), f"{out}/events", ["event_month", "batch_id"])
    dead = j.where(F.col(key).isNull()).select(
        "seq", F.lit(channel).alias("channel"), F.col("payload").alias("event_payload"),
        F.when(F.col("entity_id").isNull(), F.lit("unparsable")).otherwise(F.lit("not_found")).alias("error_reason"),
        "received_at", F.lit(batch_id).alias("batch_id"),
    )
    failed = Observation(f"failed-{channel}-{batch_id}")
    _write(dead.observe(failed, F.count(F.lit(1)).alias("n")), f"{out}/dead_letter", ["batch_id"])
    stats = spark.createDataFrame(
        [(channel, int(flushed.get["n"]), int(failed.get["n"]), datetime.now(timezone.utc))],
        "channel string, flushed long, failed long, flushed_at timestamp",
    ).withColumn("batch_id", F.lit(batch_id))
    _write(stats, f"{out}/stats", ["batch_id"])
    notes.unpersist()


def start_replication(spark: SparkSession, folder: str, channel: str, out: str, max_files_per_trigger: int | None = None):
    """Run the replication stream over everything available, then stop."""
    feed = stream_table(spark, folder, "change_feed", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        replicate_batch(spark, folder, channel, out, batch, batch_id)

    return run_available(feed.writeStream.foreachBatch(each), os.path.join(out, "_checkpoint"))


def current_events(spark: SparkSession, out: str, channel: str, folder: str | None = None) -> DataFrame:
    """The event table as of now: the latest version of every event.

    When no micro-batch resolved anything there are no files yet; with the
    source ``folder`` given, an empty table of the right shape is returned.
    """
    from pyspark.errors import AnalysisException

    key = EVENT_KEYS[channel]
    path = f"{out}/events"
    try:
        ev = spark.read.parquet(path)
    except AnalysisException:
        if folder is None:
            raise
        return channel_rows(spark, folder, channel).drop("entity_id").limit(0)
    w = Window.partitionBy(key).orderBy(F.desc("_seq"))
    return ev.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_seq", "batch_id", "event_month")


def stream_stats(spark: SparkSession, out: str) -> DataFrame:
    """Per micro-batch: events flushed, notifications dead-lettered, and the
    flush time (observed on the writes, no extra passes)."""
    return spark.read.parquet(f"{out}/stats")


DEAD_LETTER_SCHEMA = "seq long, channel string, event_payload string, error_reason string, received_at timestamp, batch_id int"


def dead_letters(spark: SparkSession, out: str) -> DataFrame:
    """Notifications dead-lettered by the replication stream."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(f"{out}/dead_letter")
    except AnalysisException:
        return spark.createDataFrame([], DEAD_LETTER_SCHEMA)
