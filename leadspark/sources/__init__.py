"""Reading the platform's tables and writing job outputs."""

from leadspark.sources.tables import read_table, TABLES

__all__ = ["read_table", "TABLES"]
