"""Writing job outputs: Parquet tables (optionally partitioned), keyed
upserts where the latest run wins, and JSON-lines / CSV exports.

Parquet has no row updates, so an upsert rewrites the table from the union
of the stored and the new rows, keeping the latest row per key; the result
is written to a new folder and swapped in by the caller (readers never see
a half-written table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspark.session import work_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write Parquet, with dynamic partition overwrite when partitioned."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read
    back: later steps neither recompute it nor lose it with an executor."""
    path = f"{work_dir(df.sparkSession, name)}/{name}"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at path, or None when nothing is there."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_latest(existing: DataFrame | None, new: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Rows of ``existing`` and ``new`` with one row per key: the largest
    ``version`` wins (new rows win ties)."""
    n = new.withColumn("_new", F.lit(1))
    if existing is None:
        return new
    allrows = existing.withColumn("_new", F.lit(0)).unionByName(n)
    w = Window.partitionBy(*keys).orderBy(F.desc(version), F.desc("_new"))
    return allrows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_new")


def write_json_lines(df: DataFrame, path: str, json_col: str = "json", order: str = "position") -> None:
    """One JSON document per line, in ``order``, as ordered part files."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, order).sortWithinPartitions(order).select(json_col).write.mode("overwrite").text(path)
