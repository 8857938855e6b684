"""Incremental search index from the change feed (Structured Streaming).

Each micro-batch keeps, per (channel, id), its latest notification.  A
DELETE writes a tombstone; any other operation rebuilds the document from
the current source row (a semi-join of the batch's ids with the source),
and an id whose row no longer exists (or a task without a result) also
writes a tombstone.  Document versions and their postings are appended
under the batch id (a replayed batch overwrites its own output); the
current index is the latest version of every document that is not a
tombstone, so replays leave the same documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspark.functions.jsonfields import is_json_object, json_path, value_kind
from leadspark.operators import search as SE
from leadspark.sources.tables import read_table
from leadspark.streaming.sources import run_available, stream_table

INDEXED = {"contacts": "contact_id", "enrichment_records": "record_id", "scrape_tasks": "task_id"}


def latest_changes(batch: DataFrame) -> DataFrame:
    """Latest valid notification per (channel, id) in a batch."""
    v = F.try_parse_json(F.col("payload"))
    ident = None
    for ch, key in INDEXED.items():
        val = F.when(value_kind(v, key) == "STRING", F.try_variant_get(v, json_path(key), "string"))
        ident = F.when(F.col("channel") == ch, val) if ident is None else ident.when(F.col("channel") == ch, val)
    b = batch.where(F.col("channel").isin(*INDEXED) & is_json_object(F.col("payload"))).select(
        "seq", "channel", ident.alias("record_id"), F.try_variant_get(v, "$.op", "string").alias("op")
    )
    b = b.where(F.col("record_id").isNotNull() & (F.col("record_id") != ""))
    w = Window.partitionBy("channel", "record_id").orderBy(F.desc("seq"))
    return b.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _source_docs(spark: SparkSession, folder: str, changed: DataFrame) -> DataFrame:
    ids = {ch: changed.where((F.col("channel") == ch) & ~F.coalesce(F.col("op") == "DELETE", F.lit(False))).select(F.col("record_id").alias(key))
           for ch, key in INDEXED.items()}
    c = read_table(spark, folder, "contacts").join(ids["contacts"], "contact_id", "left_semi")
    r = read_table(spark, folder, "enrichment_records").join(ids["enrichment_records"], "record_id", "left_semi")
    t = read_table(spark, folder, "scrape_tasks").join(ids["scrape_tasks"], "task_id", "left_semi")
    docs = SE.contact_documents(c).withColumn("channel", F.lit("contacts"))
    docs = docs.unionByName(SE.enrichment_documents(r).withColumn("channel", F.lit("enrichment_records")))
    docs = docs.unionByName(SE.scrape_documents(t).withColumn("channel", F.lit("scrape_tasks")))
    return docs


def index_batch(spark: SparkSession, folder: str, out: str, batch: DataFrame, batch_id: int) -> None:
    """Index one micro-batch: document versions, tombstones and postings under its batch id."""
    changed = latest_changes(batch)
    docs = _source_docs(spark, folder, changed)
    versions = changed.join(docs, ["channel", "record_id"], "left").select(
        "channel", "record_id", F.col("seq").alias("_seq"),
        (F.col("document_type").isNull()).alias("_deleted"),
        *[c for c in SE.DOC_COLUMNS if c != "record_id"],
    )
    write_version(versions, batch_id, out)


#: Batch and sequence number of the full build, before every notification.
FULL_BUILD = -1


def build_index(spark: SparkSession, folder: str, out: str) -> None:
    """Store the documents of all source rows and their postings as the
    versions that the change feed then replaces."""
    sources = {
        "contacts": SE.contact_documents(read_table(spark, folder, "contacts")),
        "enrichment_records": SE.enrichment_documents(read_table(spark, folder, "enrichment_records")),
        "scrape_tasks": SE.scrape_documents(read_table(spark, folder, "scrape_tasks")),
    }
    docs = None
    for channel, d in sources.items():
        d = d.withColumn("channel", F.lit(channel))
        docs = d if docs is None else docs.unionByName(d)
    versions = docs.select(
        "channel", "record_id", F.lit(FULL_BUILD).cast("long").alias("_seq"), F.lit(False).alias("_deleted"),
        *[c for c in SE.DOC_COLUMNS if c != "record_id"],
    )
    write_version(versions, FULL_BUILD, out)


def _write_sorted(df: DataFrame, batch_id: int, order: list[str], path: str) -> None:
    rows = df.sortWithinPartitions(*order).withColumn("batch_id", F.lit(batch_id))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def write_version(documents: DataFrame, batch_id: int, out: str) -> None:
    """Write documents and their postings under a batch id, replacing what an
    earlier run of the same batch wrote.  Both are sorted by workspace, and
    postings by word, so that a query reads only the parts that it needs.

    Documents are rebalanced by workspace: finding ranges would compute them
    twice, and a large workspace is split over several files.  Postings are made
    from the stored documents, which are spread before they are cut into words,
    so the words of a document are counted where it stands."""
    _write_sorted(documents.hint("rebalance", "workspace_id"), batch_id, ["workspace_id"], f"{out}/documents")
    schema = documents.withColumn("batch_id", F.lit(batch_id)).schema
    written = documents.sparkSession.read.schema(schema).parquet(f"{out}/documents").where((F.col("batch_id") == batch_id) & ~F.col("_deleted"))
    _write_sorted(SE.postings(written.repartitionByRange("workspace_id", "record_id")), batch_id, ["workspace_id", "word"], f"{out}/postings")


def open_index(spark: SparkSession, out: str, ws: str) -> tuple[DataFrame, DataFrame]:
    """The current documents and postings of one workspace, read from the
    stored index.  Of the full build only the workspace's part is read; later
    versions count wherever they are, as a deleted document has no workspace."""
    v = spark.read.parquet(f"{out}/documents")
    v = v.where((F.col("workspace_id") == ws) | (F.col("batch_id") > FULL_BUILD))
    latest = v.groupBy("channel", "record_id").agg(F.max(F.struct("_seq", "batch_id")).alias("v")).select("channel", "record_id", "v.*")
    docs = v.where((F.col("workspace_id") == ws) & ~F.col("_deleted")).join(latest, ["channel", "record_id", "_seq", "batch_id"], "left_semi")
    posts = spark.read.parquet(f"{out}/postings").where(F.col("workspace_id") == ws)
    live = posts.join(docs.select("record_id", "batch_id"), ["record_id", "batch_id"], "left_semi")
    return docs.select(*SE.DOC_COLUMNS), live.select("workspace_id", "record_id", "field", "word", "tf", "field_length")


def current_postings(spark: SparkSession, out: str) -> DataFrame:
    """The postings of the current documents by index term: of each document's
    latest version, unless that is a tombstone.  A batch holds one version of a
    document, so its id and batch name the version."""
    v = spark.read.parquet(f"{out}/documents")
    latest = v.groupBy("channel", "record_id").agg(F.max(F.struct("_seq", "batch_id", "_deleted")).alias("v"))
    live = latest.where(~F.col("v._deleted")).select("record_id", F.col("v.batch_id").alias("batch_id"))
    # A document's words stand together here, so its many terms are counted without moving them.
    posts = spark.read.parquet(f"{out}/postings").repartition("record_id", "batch_id").join(live, ["record_id", "batch_id"], "left_semi")
    return SE.term_postings(posts, "batch_id")


def start_search_index(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None = None):
    """Run the incremental index stream over everything available, then stop."""
    feed = stream_table(spark, folder, "change_feed", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        index_batch(spark, folder, out, batch, batch_id)

    return run_available(feed.writeStream.foreachBatch(each), os.path.join(out, "_checkpoint"))


def current_documents(spark: SparkSession, out: str, folder: str | None = None) -> DataFrame:
    """The current index: the latest version of each document that is not a
    tombstone (an empty index of the right shape when nothing was written
    yet and the source ``folder`` is given)."""
    from pyspark.errors import AnalysisException

    try:
        v = spark.read.parquet(f"{out}/documents")
    except AnalysisException:
        if folder is None:
            raise
        return SE.contact_documents(read_table(spark, folder, "contacts")).select(*SE.DOC_COLUMNS).limit(0)
    w = Window.partitionBy("channel", "record_id").orderBy(F.desc("_seq"))
    latest = v.withColumn("_rn", F.row_number().over(w)).where((F.col("_rn") == 1) & ~F.col("_deleted"))
    return latest.select(*SE.DOC_COLUMNS)
