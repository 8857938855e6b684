"""Positions and running totals over large ordered sets without a single task.

A window ``partitionBy(key).orderBy(ts)`` puts a whole key in one task; a
global ``row_number()`` puts the whole table in one task.  Both break when one
workspace holds a third of the rows.  Here the order is cut into *chunks* by
a coarse, order-preserving expression of the leading sort column (for
example the day of ``created_at``):

1. count (and sum) rows per (key, chunk) - a small partially-aggregated table;
2. a window over that small table gives each chunk its offset;
3. a window per (key, chunk) numbers rows inside the chunk;
4. offset + local value is the exact global position / running total.

Step 3 shuffles on (key, chunk), so a hot key is spread over as many tasks
as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunked_positions(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    chunk: Column,
    chunk_descending: bool = False,
    running_sum_of: str | None = None,
    position: str = "position",
    running: str = "running_total",
) -> DataFrame:
    """Add ``position`` (1-based in ``order`` within ``keys``) and optionally
    the running sum of ``running_sum_of`` in that order.

    ``chunk`` must be monotone in ``order`` (ascending, or descending when
    ``chunk_descending``), e.g. the day of the leading timestamp.
    """
    d = df.withColumn("_chunk", chunk)
    part = keys + ["_chunk"]
    aggs = [F.count(F.lit(1)).alias("_n")]
    if running_sum_of:
        aggs.append(F.sum(running_sum_of).cast("long").alias("_s"))
    sizes = d.groupBy(*part).agg(*aggs)
    chunk_order = F.col("_chunk").desc() if chunk_descending else F.col("_chunk").asc()
    before = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *part,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_off"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_off")] if running_sum_of else []),
    )
    inner = Window.partitionBy(*part).orderBy(*order)
    out = d.join(offsets, part, "inner").withColumn(position, F.col("_n_off") + F.row_number().over(inner))
    if running_sum_of:
        upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn(running, F.col("_s_off") + F.sum(running_sum_of).over(upto))
    return out.drop("_chunk", "_n_off", *(["_s_off"] if running_sum_of else []))


def page_of(df: DataFrame, order: list[Column], page: int, page_size: int) -> DataFrame:
    """Rows at positions (page-1)*page_size+1 .. page*page_size of ``order``,
    with ``position`` and ``total`` (all rows of ``df``).

    The top page*page_size rows come from a distributed top-k
    (TakeOrderedAndProject); only those are numbered.  ``order`` must be a
    total order (end with a unique key).
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be >= 1")
    k = page * page_size
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    total = df.count()
    return numbered.where(F.col("position") > (page - 1) * page_size).withColumn("total", F.lit(total).cast("long"))


def keyset_page(df: DataFrame, key: str, cursor: str | None, page_size: int) -> tuple[DataFrame, str | None]:
    """The next ``page_size`` rows after ``cursor`` in ``key`` order, and the
    next cursor (only when the page is full).  A range predicate plus a
    distributed top-k: no offset scan over earlier pages."""
    d = df if cursor is None else df.where(F.col(key) > F.lit(cursor))
    page = d.orderBy(F.col(key).asc()).limit(page_size)
    keys = [r[0] for r in page.select(key).collect()]
    return page, (keys[-1] if len(keys) == page_size else None)
