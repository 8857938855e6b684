"""leadspark: Spark jobs for a lead-enrichment platform's data.

The package turns the platform's raw tables (enrichment attempts, credit
ledger, scrape tasks, contacts, change feed, request log) into dashboard
aggregates, event tables, search documents, settlement tables and audit
reports.  Every operator is a function from DataFrames to a DataFrame built
from Spark's own expressions, joins, windows and aggregations, so Catalyst
plans it and the work is partitioned across the cluster.

Layout:
    sources/    reading the raw tables, writing CSV / JSON-lines / event tables
    functions/  reusable Column expressions (rounding, buckets, CSV quoting,
                URL and text cleaning, search terms)
    operators/  DataFrame -> DataFrame operators, one module per domain
    streaming/  Structured Streaming jobs over the change feed and attempt log
    plans/      ready-to-run jobs taking (spark, folder) with default
                parameters, each beside the SQL that states its result
"""

__all__ = ["session"]
