"""Homomorphic document fingerprints.

A fingerprint is a sum over a document's paragraphs (lines): each paragraph is
hashed to a vector of wide numbers, and the vectors are added modulo powers of
two.  The order of paragraphs does not matter, equal texts have equal
fingerprints, and a paragraph can be added to or taken from a fingerprint
without the rest of the text.

The vector has two parts.  ``digest`` hashes the whole paragraph and decides
equality.  ``lanes`` counts, over the paragraph's word pairs, the set bits of
their hashes; two such counts point the same way as far as the texts share
word pairs, so their cosine tells how alike two texts are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGESTS = 8
DIGEST_MASK = (1 << 62) - 1
#: A long holds three counters of 20 bits, each below a spare bit that takes
#: its overflow and is cleared after every addition.
SHIFTS = 21
LANE = (1 << 20) - 1
ONES = 1 | 1 << 21 | 1 << 42
COUNTERS = LANE | LANE << 21 | LANE << 42


def _paragraphs(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: p != "")


def _pair_hashes(paragraphs: Column) -> Column:
    def pairs(p: Column) -> Column:
        return F.flatten(F.transform(F.array(F.split(p, " ")), lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))))

    return F.flatten(F.transform(paragraphs, pairs))


def _sum(values: Column, term, mask: int) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: (total + term(x)).bitwiseAND(F.lit(mask)))


def with_fingerprint(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` with a struct ``name``: ``digest`` array<long>, ``pairs`` long
    and ``lanes`` array<long>.  A null or empty text has all zeros."""
    spare = f"{name}_parts"
    hashed = df.withColumn(spare, _paragraphs(text))
    hashed = hashed.withColumn(spare, F.struct(F.col(spare).alias("p"), _pair_hashes(F.col(spare)).alias("h")))
    p, h = F.col(spare)["p"], F.col(spare)["h"]
    digest = [_sum(p, lambda x, i=i: F.xxhash64(F.lit(i), x).bitwiseAND(F.lit(DIGEST_MASK)), DIGEST_MASK) for i in range(DIGESTS)]
    lanes = [_sum(h, lambda x, i=i: F.shiftright(x, i).bitwiseAND(F.lit(ONES)), COUNTERS) for i in range(SHIFTS)]
    value = F.struct(F.array(*digest).alias("digest"), F.size(h).cast("long").alias("pairs"), F.array(*lanes).alias("lanes"))
    return hashed.withColumn(name, value).drop(spare)


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of the paragraphs of ``a`` with those of ``b`` added
    (``sign`` 1) or taken away (-1)."""

    def add(mask: int):
        # Borrows go to the spare bits, which are set before a subtraction.
        spare = 0 if sign > 0 else (COUNTERS + ONES) & ~COUNTERS if mask == COUNTERS else 1 << 62
        return lambda x, y: (x + F.lit(spare) + sign * y).bitwiseAND(F.lit(mask))

    return F.struct(
        F.zip_with(a["digest"], b["digest"], add(DIGEST_MASK)).alias("digest"),
        (a["pairs"] + sign * b["pairs"]).alias("pairs"),
        F.zip_with(a["lanes"], b["lanes"], add(COUNTERS)).alias("lanes"),
    )


def as_text(print_: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    numbers = F.concat(print_["digest"], F.array(print_["pairs"]), print_["lanes"])
    return F.lower(F.array_join(F.transform(numbers, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _balance(print_: Column) -> Column:
    """Set minus unset bits per lane."""
    lanes = F.flatten(F.transform(print_["lanes"], lambda x: F.array(*[F.shiftright(x, s).bitwiseAND(F.lit(LANE)) for s in (0, 21, 42)])))
    return F.transform(lanes, lambda c: (F.pmod(2 * c - print_["pairs"] + (1 << 20), F.lit(1 << 21)) - (1 << 20)).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: 1 for equal fingerprints, near 0 for texts that share nothing;
    else about the cosine between their counts of word pairs."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda t, v: t + v)

    x, y = _balance(a), _balance(b)
    cosine = F.try_divide(dot(x, y), F.sqrt(dot(x, x) * dot(y, y)))
    return F.when((a["digest"] == b["digest"]) & (a["pairs"] == b["pairs"]), F.lit(1.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0))))
    )


#: How often runs of neighbouring keys are cut again.
CUTS = 2


def _cut_again(placed: DataFrame, most: int) -> DataFrame:
    """Runs of more than ``most`` rows cut into ranges of equal width between
    their own smallest and largest place."""
    spans = placed.groupBy("_run").agg(F.min("_place").alias("_low"), F.max("_place").alias("_high"), F.count("*").alias("_rows"))
    width = F.floor((F.col("_high") - F.col("_low")) / F.ceil(F.col("_rows") / most)) + 1
    # One row for each run; the new numbers go on from those of the runs before.
    parts = F.floor((F.col("_high") - F.col("_low")) / width) + 1
    before = F.coalesce(F.sum(parts).over(Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = spans.select("_run", "_low", width.alias("_width"), before.alias("_before"))
    place = F.col("_before") + F.floor((F.col("_place") - F.col("_low")) / F.col("_width"))
    return placed.join(F.broadcast(spans), "_run").withColumn("_run", place.cast("long")).drop("_low", "_width", "_before")


def with_next(rows: DataFrame, key: str, tie: str, columns: list[str], derive=lambda df: df) -> DataFrame:
    """Each row of ``rows`` with ``next_<column>`` of the row after it in
    descending ``key`` order (null keys last, equal keys by ``tie``); the last
    row is followed by the first.  ``derive`` may add columns to the rows
    before they are put in order.

    The key range is cut into runs, about as many as the square root of the
    rows, and runs with many rows are cut again within their own range, so
    keys far from the others leave no run with most rows.  Each run is ordered
    by itself, with a copy of the next run's first row at its end."""
    low, high, count = rows.agg(F.min(key), F.max(key), F.count("*")).first()
    low, high = (0, 0) if low is None else (low - 1, high)
    width = (high - low) // max(1, math.isqrt(count)) + 1
    place = F.coalesce(F.col(key), F.lit(low).cast("long"))
    placed = rows.withColumn("_place", place).withColumn("_run", F.floor((place - F.lit(low).cast("long")) / F.lit(width)).cast("long"))
    for _ in range(CUTS):
        placed = _cut_again(placed, math.isqrt(count) + 1)
    tops = placed.groupBy("_run").agg(F.max("_place").alias("_place"))
    after = F.coalesce(F.lag("_run").over(Window.orderBy("_run")), F.max("_run").over(Window.partitionBy()))
    follows = tops.select(F.col("_run").alias("_for"), after.alias("_run"))
    heads = placed.join(F.broadcast(tops), ["_run", "_place"], "left_semi")
    first = F.row_number().over(Window.partitionBy("_run").orderBy(tie))
    heads = heads.withColumn("_first", first).where("_first = 1").drop("_first")
    heads = heads.join(follows, "_run").withColumn("_run", F.col("_for")).drop("_for")
    order = Window.partitionBy("_run").orderBy("_head", F.col("_place").desc(), tie)
    both = placed.withColumn("_head", F.lit(False)).unionByName(heads.withColumn("_head", F.lit(True)))
    followed = derive(both).select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return followed.where(~F.col("_head")).drop("_head", "_run", "_place")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last half is
    replaced by as many characters from the start of the next document (in
    descending id order).

    One row per row of ``docs``: id, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` (likeness to the
    edited copy) and ``near_next`` (likeness to the next document).  A null
    text counts as empty; other columns of ``docs`` play no part."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_next(rows, "id", "text", ["text", "own"], lambda df: with_fingerprint(df, F.col("text"), "own"))
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = rows.select("id", length.cast("long").alias("n_chars"), edited.alias("edited"), "own", "next_own")
    rows = with_fingerprint(rows, F.col("edited"), "changed")
    return rows.select(
        F.col("id").alias(id_col),
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
