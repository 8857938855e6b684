"""Search jobs: index rebuild, postings, queries, facets, pages, highlights,
suggestions and the index inventory.

Query parameters: the busiest contacts workspace, and fixed query texts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadspark.operators import search as SE
from leadspark.plans.params import UTC, busiest
from leadspark.session import configure, work_dir
from leadspark.sources.tables import read_table, table_state
from leadspark.streaming import search_index as SI

QUERY = "data manager"
FUZZY_QUERY = "analsyt managr"
FIELD_QUERY = "company:labs"
SUGGEST_PREFIX = "ma"
FACETS = ("document_type", "provider_slug", "enrichment_status", "scrape_target_type", "tags")
FILTERS = {"created_at": {"gte": datetime(2025, 2, 1, tzinfo=UTC)}}


SOURCES = ("contacts", "enrichment_records", "scrape_tasks")
#: Folder of the index that this application stored for a state of the tables.
_STORED: dict[tuple, str] = {}


def _stored_index(spark: SparkSession, folder: str) -> str:
    """Folder of the stored index of the tables.  It is built when an
    application first asks for it, and again when a table has changed."""
    configure(spark)
    state = tuple(table_state(spark, folder, name) for name in SOURCES)
    key = (spark.sparkContext.applicationId, folder, state)
    if key not in _STORED:
        out = work_dir(spark, "search-index")
        SI.build_index(spark, folder, out)
        _STORED[key] = out
    return _STORED[key]


def _workspace_index(spark: SparkSession, folder: str):
    """The stored documents and postings of the busiest contacts workspace."""
    out = _stored_index(spark, folder)
    ws = busiest(read_table(spark, folder, "contacts"))
    return *SI.open_index(spark, out, ws), ws


def search_index_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index of all workspaces anew, store its documents and
    postings for the searches, and return the documents."""
    _STORED.pop(next((k for k in _STORED if k[:2] == (spark.sparkContext.applicationId, folder)), None), None)
    return SI.current_documents(spark, _stored_index(spark, folder))


def search_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Term postings of every workspace's documents."""
    return SI.current_postings(spark, _stored_index(spark, folder))


def index_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per workspace and type."""
    return SE.index_inventory(SI.current_documents(spark, _stored_index(spark, folder)))


def full_text_search(spark: SparkSession, folder: str) -> DataFrame:
    """BM25-scored matches of a free-text query in the busiest contacts workspace."""
    docs, posts, ws = _workspace_index(spark, folder)
    return SE.full_text_search(docs, posts, ws, QUERY)


def fuzzy_search(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of a misspelled query within the allowed edits, with the smallest distance."""
    docs, posts, ws = _workspace_index(spark, folder)
    return SE.fuzzy_search(docs, posts, ws, FUZZY_QUERY, "AUTO")


def field_query_search(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of a field:value query in its field."""
    docs, posts, ws = _workspace_index(spark, folder)
    return SE.field_query_search(docs, posts, ws, FIELD_QUERY)


def search_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Top facet values over the documents of the busiest contacts workspace created from February 2025."""
    docs, posts, ws = _workspace_index(spark, folder)
    return SE.search_facets(docs, posts, ws, "", FILTERS, FACETS)


def search_result_page(spark: SparkSession, folder: str) -> DataFrame:
    """One page of search hits sorted by name, with totals."""
    docs, posts, ws = _workspace_index(spark, folder)
    return SE.search_result_page(docs, posts, ws, QUERY, FILTERS, page=1, page_size=20, sort_field="name", direction="asc")


def search_highlight(spark: SparkSession, folder: str) -> DataFrame:
    """Matched terms marked in the top hits, with short fragments."""
    docs, posts, ws = _workspace_index(spark, folder)
    return SE.search_highlight(docs, posts, ws, QUERY)


def search_suggest(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent name, company and title values matching a prefix."""
    docs, posts, ws = _workspace_index(spark, folder)
    return SE.search_suggest(docs, posts, ws, SUGGEST_PREFIX)


def search_rebuild_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows indexed and rows without usable fields, per source."""
    configure(spark)
    return SE.rebuild_counts(read_table(spark, folder, "contacts"), read_table(spark, folder, "enrichment_records"), read_table(spark, folder, "scrape_tasks"))
