"""Resampling a corpus towards a target distribution.

Word features are hashed into buckets.  A bucket gains from being commoner in
the target texts than in the corpus, and a document's weight is the sum over
its features.  Adding Gumbel noise to the weights and keeping the highest
scores draws documents without replacement, in proportion to e to the weight.

The lowest score drawn is found without sorting the corpus: every partition
names the median of its remaining keys, and the median of these, weighted by
how many keys each stands for, splits the rest so that at least a quarter of
it is settled in each pass.  Only the drawn documents are sorted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from leadspark.llm.common import Memo, written

BUCKETS = 10_000
#: Words hold digits, letters a to z and everything outside ASCII.
FEATURE = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
#: Marks a key by score (highest first) and id (smallest first).
KEY = "score long, id long"


def features(text: str | None, lengths: int = 1) -> list[str]:
    """All runs of 1 to ``lengths`` consecutive words of a text."""
    words = FEATURE.findall(text.translate(LOWER)) if text else []
    return words + [" ".join(words[i : i + n]) for n in range(2, lengths + 1) for i in range(len(words) - n + 1)]


class Buckets:
    """Texts to the buckets of their features."""

    def __init__(self, lengths: int, buckets: int) -> None:
        self.lengths = lengths
        self.of = Memo(lambda feature: zlib.crc32(feature.encode("utf-8", "surrogatepass")) % buckets, limit=200_000)

    def __call__(self, text: str | None) -> np.ndarray:
        found = features(text, self.lengths)
        return np.fromiter(map(self.of.__getitem__, found), dtype=np.int64, count=len(found))


def bucket_counts(texts: DataFrame, lengths: int = 1, buckets: int = BUCKETS, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, sums = Buckets(lengths, buckets), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                sums += np.bincount(bucket(text), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(sums), "n": sums[sums > 0]})

    counted = texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, dtype=np.int64)
    total[counted["bucket"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.int64)
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much commoner it is in the
    target than in the corpus, both smoothed by one feature a bucket."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(text: Column, gain: np.ndarray, lengths: int = 1) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight`` of a text, all 0
    for a null text."""

    @pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = bucket(text)
            words = len(found) if lengths == 1 else len(features(text))
            rows.append((words, len(found), int(gain[found].sum())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    bucket = Buckets(lengths, len(gain))
    return weighed(text)


def noise(key: Column, seed: int) -> Column:
    """A thousand times Gumbel noise that depends on ``seed`` and ``key`` only."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _median(scores: np.ndarray, ids: np.ndarray) -> tuple[int, int]:
    at = np.lexsort((ids, -scores))[(len(ids) - 1) // 2]
    return int(scores[at]), int(ids[at])


def cutoff(keys: DataFrame, count: int) -> tuple[int, int] | None:
    """The ``count``-th key (``score``, ``id``) in order of falling score and
    rising id; None if ``count`` is 0.  ``keys`` has at least ``count`` rows
    and is read once a pass, of which there are as many as the logarithm of
    its rows."""
    if count < 1:
        return None
    above = below = pivot = None  # keys strictly between these two are open; all keys up to ``above`` are drawn
    while True:
        sides = _sides(keys, above, pivot, below)
        if pivot is None:
            side = sides["after"]
        else:
            before = int(sides["before"]["n"].sum())
            same = int(sides["same"]["n"].sum())
            if before < count <= before + same:
                return pivot
            if count <= before:
                below, side = pivot, sides["before"]
            else:
                above, count, side = pivot, count - before - same, sides["after"]
        side = side.sort_values(["score", "id"], ascending=[False, True])
        reached = side["n"].cumsum() * 2 >= side["n"].sum()
        pivot = tuple(int(x) for x in side.loc[reached, ["score", "id"]].iloc[0])


def _sides(keys: DataFrame, above: tuple[int, int] | None, pivot: tuple[int, int] | None, below: tuple[int, int] | None) -> dict[str, pd.DataFrame]:
    """For the open keys before, at and after the pivot: per partition, how
    many there are (``n``) and their median."""
    after = lambda key: (F.col("score") < key[0]) | ((F.col("score") == key[0]) & (F.col("id") > key[1]))
    before = lambda key: (F.col("score") > key[0]) | ((F.col("score") == key[0]) & (F.col("id") < key[1]))
    side = F.lit("after") if pivot is None else F.when(before(pivot), "before").when(after(pivot), "after").otherwise("same")

    def medians(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        for name, part in pd.concat(parts).groupby("side") if parts else ():
            score, key = _median(part["score"].to_numpy(), part["id"].to_numpy())
            yield pd.DataFrame({"side": [name], "n": [len(part)], "score": [score], "id": [key]})

    open_keys = keys if above is None else keys.where(after(above))
    open_keys = open_keys if below is None else open_keys.where(before(below))
    found = open_keys.select("score", "id", side.alias("side")).mapInPandas(medians, f"side string, n long, {KEY}").toPandas()
    return {name: found[found["side"] == name] for name in ("before", "same", "after")}


def _ranked(drawn: DataFrame, count: int) -> DataFrame:
    """``drawn`` with ``rank`` from 1 by falling score and rising id.  Score
    ranges are sorted apart; their sizes say where each begins."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = pa.array(np.arange(done, done + len(batch)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(batch), shard), pa.int32()), at], [*batch.schema.names, "shard", "at"])
            done += len(batch)

    order = [F.desc("score"), F.asc("id"), F.asc("n_features"), F.asc("weight")]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in drawn.schema)
    numbered = written(drawn.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(number, f"{kinds}, shard int, at long"), "drawn")
    # One row for each sorting task.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy("shard").count().select("shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("at") + 1
    return numbered.join(F.broadcast(starts), "shard").withColumn("rank", F.when(rank <= count, rank)).drop("shard", "at", "start")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
    lengths: int = 1,
    buckets: int = BUCKETS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_features``, ``weight``, ``score`` and
    ``rank``, the place in the draw of ``percent`` percent of the documents
    with at least ``least_words`` words; null if not drawn.

    A null text has no features.  Equal scores go to the smaller id; rows
    that repeat an id are documents of their own; a null id comes last among
    equal scores.  Without target texts rare features of the corpus gain."""
    gain = gains(bucket_counts(docs, lengths, buckets, text_col), bucket_counts(target, lengths, buckets, text_col))
    weighed = docs.select(F.col(id_col).cast("long").alias("doc_id"), weigh(F.col(text_col), gain, lengths).alias("w")).select("doc_id", "w.*")
    last = F.lit((1 << 63) - 1)
    scored = written(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).withColumn("id", F.coalesce("doc_id", last)), "scored")
    fit = F.col("n_words") >= least_words
    count = scored.where(fit).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    lowest = cutoff(scored.where(fit).select("score", "id"), count)
    if lowest is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = fit & ((F.col("score") > lowest[0]) | ((F.col("score") == lowest[0]) & (F.col("id") <= lowest[1])))
    ranked = _ranked(scored.where(drawn).drop("n_words"), count).select(*columns, "rank")
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
