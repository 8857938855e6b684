"""Pairs of records whose text fields are nearly equal.

Likeness is a mean over whole fields, and people of one group often share mail
hosts, endings and syllables, so common pieces of text bring together more
records than there are pairs.  Every pair of a group is looked at once instead,
in blocks of equal size that are spread over all tasks.

Few pairs need a distance.  An edit changes few of a text's letters and pairs
of neighbours, so the sets of these, kept as the bits of numbers, show that most
records are too far apart.  No pair is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Records in a block, about.
BLOCK = 5_000
#: Records of a block that are compared with another block at a time.
ROWS = 64


def field_similarity(a: Column, b: Column) -> Column:
    """1 - Levenshtein(lower a, lower b) / max(len a, len b); 0 when both are empty."""
    a2, b2 = F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(""))
    longest = F.greatest(F.length(a2), F.length(b2))
    return F.when(longest == 0, F.lit(0.0)).otherwise(F.lit(1.0) - F.levenshtein(F.lower(a2), F.lower(b2)) / longest)


#: A set's marks fill the bits of two numbers.
MARKS = ("letters0", "letters1", "pairs0", "pairs1")


def _marks(text: Column) -> Column:
    """The sets of a text's letters, each with how often it came before, and
    of its pairs of neighbours."""
    none = F.lit(0).cast("long")
    start = F.struct(*[none.alias(m) for m in MARKS], F.lit("").alias("seen"))

    def add(state: Column, letter: Column) -> Column:
        seen = state["seen"]
        before = F.length(seen) - F.length(F.replace(seen, letter, F.lit("")))
        marks = {"letters": F.xxhash64(letter, before), "pairs": F.xxhash64(F.right(seen, F.lit(1)), letter)}

        def bit(name: str) -> Column:
            at = F.pmod(marks[name[:-1]], F.lit(128)).cast("int") - 64 * int(name[-1])
            return F.when(at.between(0, 63), F.call_function("shiftleft", none + 1, at)).otherwise(none)

        return F.struct(*[state[m].bitwiseOR(bit(m)).alias(m) for m in MARKS], F.concat(seen, letter).alias("seen"))

    return F.aggregate(F.split(text, ""), start, add)


def _may_be_close(a: pa.Table, b: pa.Table, fields: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The places of the records of two blocks that may be as alike as
    ``threshold``.  An edit changes two letters, or one and the length, and
    four pairs of neighbours at most."""
    left, right = ({c: t[c].to_numpy() for c in t.column_names if c not in ("record", "group")} for t in (a, b))
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    for start in range(0, a.num_rows, ROWS):
        unlike = np.float32(0)
        for n in range(fields):
            def apart(name: str, n: int = n, start: int = start) -> np.ndarray:
                x, y = (side[f"{name}_{n}"] for side in (left, right))
                # Signed numbers would have the bits of their absolute values counted.
                return np.bitwise_count((x[start : start + ROWS, None] ^ y[None]).view(np.uint64)).astype(np.int16)

            x, y = left[f"chars_{n}"][start : start + ROWS, None], right[f"chars_{n}"][None]
            letters = apart("letters0") + apart("letters1") + np.abs(x - y)
            edits = np.maximum(2 * letters, apart("pairs0") + apart("pairs1"))
            longest = np.maximum(np.maximum(left[f"size_{n}"][start : start + ROWS, None], right[f"size_{n}"][None]), 1)
            unlike = unlike + edits / (4 * longest).astype(np.float32)
        at, other = np.nonzero(unlike <= fields * (1 - threshold) + 1e-4)
        found.append((at + start, other))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def close_pairs(records: DataFrame, group: str, key: str, fields: list[str], threshold: float, block: int = BLOCK) -> DataFrame:
    """(group, ``a``, ``b``, ``score``) for the pairs of records of one
    ``group`` whose mean field likeness is at least ``threshold``; ``a`` and
    ``b`` are structs of the records' columns, the smaller ``key`` first."""
    shapes = []
    for n, field in enumerate(fields):
        text = F.coalesce(F.col(field), F.lit(""))
        shapes += [F.length(text).alias(f"size_{n}"), F.length(F.lower(text)).alias(f"chars_{n}"), _marks(F.lower(text)).alias(f"marks_{n}")]
    record = F.struct(*[F.col(c) for c in records.columns if c != group]).alias("record")
    blocks = records.groupBy(F.col(group).alias("group")).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    r = records.select(F.col(group).alias("group"), record, *shapes).join(blocks, "group")
    r = r.withColumn("own", F.pmod(F.xxhash64(f"record.{key}"), F.col("blocks")).cast("int"))
    # Aliases make the columns of the two sides different ones.
    kept = [F.col(c).alias(c) for c in ("group", "record", *[f"{c}_{n}" for n in range(len(fields)) for c in ("size", "chars")])]
    kept += [F.col(f"marks_{n}.{m}").alias(f"{m}_{n}") for n in range(len(fields)) for m in MARKS]
    # Each record meets its own block and, on one side or the other, every other block.
    a = r.withColumn("other", F.explode(F.sequence("own", F.col("blocks") - 1))).select(*kept, F.col("own").alias("left"), F.col("other").alias("right"))
    b = r.withColumn("other", F.explode(F.sequence(F.lit(0), "own"))).select(*kept, F.col("other").alias("left"), F.col("own").alias("right"))

    def compare(one: pa.Table, two: pa.Table) -> pa.Table:
        at, other = _may_be_close(one, two, len(fields), threshold)
        return pa.table({"group": one["group"].take(pa.array(at)), "a": one["record"].take(pa.array(at)), "b": two["record"].take(pa.array(other))})

    kind = r.schema["record"].dataType
    shape = StructType([r.schema["group"], StructField("a", kind), StructField("b", kind)])
    both = ("group", "left", "right")
    met = a.groupBy(*both).cogroup(b.groupBy(*both)).applyInArrow(compare, shape)
    # Two records of one block meet twice, once each way.
    first = F.col(f"a.{key}") < F.col(f"b.{key}")
    met = met.where(F.col(f"a.{key}") != F.col(f"b.{key}")).select(F.col("group").alias(group), F.when(first, F.col("a")).otherwise(F.col("b")).alias("a"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("b"))
    score = sum((field_similarity(F.col(f"a.{f}"), F.col(f"b.{f}")) for f in fields), F.lit(0.0)) / len(fields)
    return met.distinct().withColumn("score", score).where(F.col("score") >= threshold)
