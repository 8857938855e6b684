"""Nearest neighbours by inner product with vantage-point trees.

An extra coordinate gives all vectors the same length; for such vectors the
largest inner product is the smallest distance, and distances obey the
triangle inequality.  The vectors are dealt over shards.  Each shard builds a
tree that splits its vectors by their distance to a vantage point, and a
search skips a branch when the triangle inequality, tightened by a factor,
rules it out.  Factor one skips only what cannot hold a result: the search is
exact.  Larger factors skip more.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
#: Queries that meet a shard in one task, about.
QUERY_BLOCK = 20_000


class Shard:
    """Vantage-point tree over distinct vectors, each with its ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int) -> None:
        order = np.argsort(ids, kind="stable")
        self.vectors, of = np.unique(vectors[order], axis=0, return_inverse=True)
        # Equal vectors share a place; of them only the ``keep`` smallest ids can be results.
        by_place = np.argsort(of.ravel(), kind="stable")
        places = of.ravel()[by_place]
        nth = np.arange(len(places)) - np.searchsorted(places, places)
        by_place = by_place[nth < keep]
        self.ids, self.id_starts = ids[order][by_place], np.searchsorted(of.ravel()[by_place], np.arange(len(self.vectors) + 1))
        norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.square = float(norms.max())
        self.points = np.c_[self.vectors, np.sqrt(np.maximum(self.square - norms, 0))]
        self._random = np.random.default_rng(5)
        self.root = self._grow(np.arange(len(self.vectors)))

    def _grow(self, at: np.ndarray):
        if len(at) <= LEAF:
            return at
        vantage = self.points[self._random.choice(at)]
        far = np.sqrt(np.maximum(np.square(self.points[at] - vantage).sum(axis=1), 0))
        order = np.argsort(far, kind="stable")
        at, far, half = at[order], far[order], len(at) // 2
        return vantage, [(float(far[s][0]), float(far[s][-1]), self._grow(at[s])) for s in (slice(0, half), slice(half, None))]

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, factor: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query the ids and inner products of its ``k`` nearest vectors,
        without those of its own id."""
        lifted = np.c_[queries, np.zeros(len(queries))]
        lengths = np.einsum("ij,ij->i", queries, queries)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        scores = np.full((len(queries), k), -np.inf)

        def reach(active: np.ndarray) -> np.ndarray:
            """Distance within which a vector would still be a result."""
            with np.errstate(invalid="ignore"):
                return np.sqrt(np.maximum(lengths[active] + self.square - 2 * scores[active, -1], 0)) + 1e-9

        def visit(node, active: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                self._scan(node, active, own, queries, ids, scores)
                return
            vantage, sides = node
            d = np.sqrt(np.maximum(np.square(lifted[active] - vantage).sum(axis=1), 0))
            gaps = [np.maximum(np.maximum(low - d, d - high), 0) for low, high, _ in sides]
            first = gaps[0] <= gaps[1]
            for near in (True, False):
                for side, mine in ((0, first), (1, ~first)):
                    rows = np.flatnonzero(mine if near else ~mine)
                    rows = rows[gaps[side][rows] * factor <= reach(active[rows])]
                    if len(rows):
                        visit(sides[side][2], active[rows])

        visit(self.root, np.arange(len(queries)))
        return [(i[s > -np.inf], s[s > -np.inf]) for i, s in zip(ids, scores, strict=True)]

    def _scan(self, leaf, active, own, queries, ids, scores) -> None:
        products = np.einsum("ij,kj->ik", queries[active], self.vectors[leaf])
        better = products.max(axis=1) >= scores[active, -1]
        active, products = active[better], products[better]
        if not len(active):
            return
        counts = self.id_starts[leaf + 1] - self.id_starts[leaf]
        found = np.concatenate([self.ids[self.id_starts[p] : self.id_starts[p + 1]] for p in leaf])
        products = np.repeat(products, counts, axis=1)
        products[found[None, :] == own[active][:, None]] = -np.inf
        all_ids = np.concatenate([ids[active], np.broadcast_to(found, products.shape)], axis=1)
        all_scores = np.concatenate([scores[active], products], axis=1)
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, : ids.shape[1]]
        ids[active] = np.take_along_axis(all_ids, best, axis=1)
        scores[active] = np.take_along_axis(all_scores, best, axis=1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each
    row of ``queries`` (both: id and vector), not counting the query's own id:
    ``query_id``, ``rank`` from 1, the id and ``score``; ties go to the
    smaller id.

    Vectors that are null, zero, or hold null or non-finite components take no
    part; a query meets the vectors of its own dimension.  Rows that repeat an
    id count once, with the smallest of their vectors.  With fewer than ``k``
    candidates all are returned."""

    def usable(df: DataFrame) -> DataFrame:
        kept = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        kept = kept.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
        return kept.groupBy("id").agg(F.min("v").alias("v"))

    rows, asked = usable(vectors), usable(queries)
    total, questions = rows.count(), asked.count()
    # Shards grow with the square root of the rows, so neither the copies of the queries nor a shard's size grow as fast as the table.
    shards = max(1, math.ceil(math.sqrt(total / 500)))
    blocks = max(1, math.ceil(questions / QUERY_BLOCK))

    def spread(df: DataFrame, own: str, pieces: int, other: str, copies: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(pieces)).cast("int").alias(own)
        return df.select("id", "v", F.size("v").alias("dim"), mine, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    keys = ["dim", "shard", "block"]
    schema = "query_id long, id long, score double"

    def search(data: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        if not len(data) or not len(questions):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
        tree = Shard(data["id"].to_numpy(), np.stack(data["v"].to_numpy()), k + 1)
        own = questions["id"].to_numpy()
        found = tree.search(own, np.stack(questions["v"].to_numpy()), k, factor)
        return pd.DataFrame({"query_id": np.repeat(own, [len(i) for i, _ in found]), "id": np.concatenate([i for i, _ in found]), "score": np.concatenate([s for _, s in found])})

    met = (
        spread(rows, "shard", shards, "block", blocks)
        .groupBy(*keys)
        .cogroup(spread(asked, "block", blocks, "shard", shards).groupBy(*keys))
        .applyInPandas(search, schema)
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
