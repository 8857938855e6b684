"""What the corpus operators share: session settings, written intermediate
tables, training folds and bounded training samples."""

from __future__ import annotations

import re
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.session import configure, work_dir

#: A word is a run of characters other than space, tab, line feed, vertical
#: tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD)

#: Bits that mark which ids a table has (8 MB).
MARKS = 1 << 26


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings for jobs over long texts: Arrow batches of few rows,
    so a batch of very long documents stays small in memory."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
    return spark


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read
    back: later steps neither recompute it nor lose it with an executor."""
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: str, folds: int) -> Column:
    """crc32 of the id's decimal text modulo ``folds`` (null for a null id)."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def hashed_sample(df: DataFrame, key: str, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash
    of ``key``, so that reruns choose the same ones."""
    total = df.count()
    if total <= rows:
        return df
    steps = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(steps)) < int(steps * rows / total))


def likely_in(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is also in ``ids``, and a few others, as
    ids are only told apart by a hash; none without a key.  Every worker gets the
    MARKS bits, however many ids there are, and ``df`` is not shuffled."""
    mark = F.pmod(F.xxhash64(F.col(key)), F.lit(MARKS))
    bucket, bit = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark).cast("int")
    marks = ids.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit.cast("long")).alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return df.where(F.col(key).isNotNull()).join(F.broadcast(marks), (bucket == F.col("_bucket")) & (F.getbit(byte, bit % 8) == 1), "left_semi")


class Memo(dict):
    """Results of ``compute`` by text.  When there are ``limit`` of them the
    older half is forgotten, and those of very long texts are never kept, so
    that a worker's memory stays bounded."""

    def __init__(self, compute, limit: int = 400_000, longest: int = 100):
        super().__init__()
        self._compute, self._limit, self._longest = compute, limit, longest

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= self._longest:
            if len(self) >= self._limit:
                for old in list(islice(self, self._limit // 2)):
                    del self[old]
            self[key] = value
        return value
