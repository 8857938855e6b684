"""Mixing documents of several sources to target weights.

Every source gets a budget of words.  A source smaller than its budget is
taken whole as often as it fits (complete epochs); the rest is a weighted
random selection without replacement: each document gets the key
``1 - u ** (1 / weight)`` from its own random number ``u``, and documents are
taken in key order until the budget is spent.

Key ranges cut each source into slices.  Sums per slice say which slices are
taken; only the order inside a slice needs a sort, so a source that holds most
of the corpus is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.llm.common import WORD

SLICES = 256


def word_count(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A document's weight in the selection, 0.5 to 2: the closer the mean
    length of its words (with the space) is to six characters, the larger."""
    length = F.char_length(text) / F.greatest(word_count(text), F.lit(1))
    return F.greatest(F.lit(0.5), F.coalesce(2 - F.abs(length - 6) / 6, F.lit(0.5)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``share`` times all words; no target exceeds ``most`` times its source,
    and what that frees goes to the others by weight."""
    ranked = sizes.withColumn("nth", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") - 1) % len(weights) + 1).cast("double")
    ranked = ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "nth")
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # While sources reach their caps the level for the others rises, then it falls: the largest is the one that holds.
    level = (F.sum("source_size").over(everything) * float(share) - full) / open_weight
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("cap"), F.col("level") * F.col("weight")).alias("target"))
    )


def mix(
    docs: DataFrame,
    keep: list[str],
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every row of ``docs``: a struct ``doc`` of the columns ``keep``, and
    ``size``, ``source_size``, ``target`` (its source's) and ``taken``, the
    words the mix takes of it with repeats counted.

    The last document of a source may be taken in part, so each source meets
    its target to the word.  A null text has size 0; a null source is a source
    of its own; rows that repeat an id share a key and are taken one after
    another.  The same rows give the same mix again."""
    text = F.col(text_col)
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = 1 - F.pow(u, 1 / text_quality(text))
    sized = docs.select(F.struct(*keep).alias("doc"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text).alias("size"), key.alias("key"))
    sized = sized.withColumn("slice", F.least(F.floor(F.col("key") * SLICES), F.lit(SLICES - 1)).cast("int"))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before_slice"))
    plan = (
        slices.alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select(F.col("s.source").alias("of"), F.col("slice").alias("part"), "before_slice", "source_size", "target")
    )
    order = Window.partitionBy("source", "slice").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    before = F.col("before_slice") + F.coalesce(F.sum("size").over(order), F.lit(0))
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
        .withColumn("taken", epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before)))
        .select("doc", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"))
    )


def first_words(text: Column, words: Column) -> Column:
    """A text up to the end of its ``words``-th word."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), F.greatest(words, F.lit(0)).cast("int")), "")


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns and rows of ``docs``, a row for each time
    its document is taken whole, and one cut after its last taken word for the
    document that ends a source's budget."""
    columns = docs.columns
    text_col = options.get("text_col", "text")
    taken = mix(docs, columns, **options).where("taken > 0")
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    rows = taken.select("doc", "size", "taken", F.explode(copies).alias("copy"))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.when(left < F.col("size"), first_words(F.col("doc")[text_col], left)).otherwise(F.col("doc")[text_col])
    return rows.select(*[text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in columns])
