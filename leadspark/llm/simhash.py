"""Near-duplicate groups from 64-bit SimHash fingerprints.

Fingerprints that differ in at most three bits are linked.  To find them
without comparing all pairs, a fingerprint is cut into three segments, each
read as a word of the binary Golay code (23 bits, 12 of them data, perfect up
to three errors).  Three differing bits over three segments leave at least
two segments with at most one difference each.  Two words one bit apart
always share a codeword if each lists its nearest codeword and, when that is
three bits away, the five codewords at four bits too.  So the pairs of these
codewords over two segments are join keys that miss no link.

Equal fingerprints are merged first, so exact copies cost one row.  Within a
key, a breadth-first forest links what belongs together; its edges grow with
the rows, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from leadspark.llm.common import written

MAX_BITS = 3
#: Segments as (shift, bits); each is padded with zero bits to 23.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code.
GENERATOR = 0b101011100011
#: Members of one key that one task compares with each other; beyond it the
#: key is split into blocks and each pair of blocks is a task's group.
BLOCK = 4096
SHORT_RUN = 8
#: Keyed fingerprints, 20 bytes each, that are compared in one go.
GATHERED = 1 << 13


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(g, 42) for g in grams], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i : i + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprint_column(text, shingle: int):
    """Column: SimHash of ``text`` as a signed 64-bit integer."""

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return simhash(text)


@lru_cache(maxsize=1)
def error_patterns() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code's decoding table: the remainders of the low 12 and of the
    high 11 bits of a word, whose sum is its syndrome, and for each syndrome
    the error patterns that lead to the nearest codeword and, if that is three
    bits away, to the five at four bits (-1 where there are fewer)."""
    rest = np.zeros(23, dtype=np.int64)
    for bit in range(23):
        value = 1 << bit
        for top in range(bit, 10, -1):
            if value >> top & 1:
                value ^= GENERATOR << (top - 11)
        rest[bit] = value
    bits = lambda n, first: np.array([np.bitwise_xor.reduce(rest[first : first + n][(v >> np.arange(n)) & 1 == 1], initial=0) for v in range(1 << n)])
    patterns = np.full((2048, 6), -1, dtype=np.int64)
    filled = np.zeros(2048, dtype=np.int64)
    for weight in range(5):
        for at in combinations(range(23), weight):
            syndrome = np.bitwise_xor.reduce(rest[list(at)], initial=0)
            patterns[syndrome, filled[syndrome]] = sum(1 << i for i in at)
            filled[syndrome] += 1
    return bits(12, 0), bits(11, 12), patterns


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word six columns with the data bits of its nearby
    codewords, the nearest first, -1 where there are fewer."""
    low, high, patterns = error_patterns()
    errors = patterns[low[words & 0xFFF] ^ high[words >> 12]]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, keys): the join keys of each fingerprint."""
    sides = [codeword_keys(((prints >> np.uint64(s)) & np.uint64((1 << n) - 1)).astype(np.int64)) for s, n in SEGMENTS]
    where, keys = [], []
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        x, y = sides[a][:, :, None], sides[b][:, None, :]
        made = ((pair << 24) | (x << 12) | y).reshape(len(prints), -1)
        row, column = np.nonzero(((x >= 0) & (y >= 0)).reshape(len(prints), -1))
        where.append(row)
        keys.append(made[row, column])
    return np.concatenate(where), np.concatenate(keys)


def forest(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges of a spanning forest of the graph that links fingerprints at
    most ``max_bits`` apart."""
    edges, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = np.bitwise_count(rest ^ at) <= max_bits
            if close.any():
                found = rest[close]
                edges += [(int(at), int(x)) for x in found]
                reached += list(found)
                rest = rest[~close]
    return edges


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pd.DataFrame]:
    """The rows of many small batches, in their order, as frames of at least
    ``rows`` rows; the last one may have fewer."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held).to_pandas()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).to_pandas()


def _edges_of_sorted(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Edges within each run of equal (key, part) over rows that arrive
    sorted by them; the last run of a batch waits for the next batch."""

    def emit(frame: pd.DataFrame) -> pd.DataFrame:
        prints = frame["print"].to_numpy().view(np.uint64)
        key, part = frame["key"].to_numpy(), frame["part"].to_numpy()
        change = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1
        starts, ends = np.r_[0, change], np.r_[change, len(frame)]
        size = ends - starts
        # Short runs, nearly all, are compared row by row with those that follow; long ones give a forest.
        run = np.where(size <= SHORT_RUN, np.arange(len(size)), -1).repeat(size)
        edges = []
        for step in range(1, min(SHORT_RUN, len(frame))):
            same = np.flatnonzero((run[step:] == run[:-step]) & (run[step:] >= 0))
            close = same[np.bitwise_count(prints[same] ^ prints[same + step]) <= max_bits]
            edges.append(np.stack([prints[close], prints[close + step]], axis=1))
        for s, e in zip(starts[size > SHORT_RUN], ends[size > SHORT_RUN], strict=True):
            if found := forest(prints[s:e], max_bits):
                edges.append(np.array(found, dtype=np.uint64))
        out = np.concatenate([np.zeros((0, 2), dtype=np.uint64), *edges]).view(np.int64)
        return pd.DataFrame({"a": out[:, 0], "b": out[:, 1]})

    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if not len(batch):
            continue
        last = (batch["key"] == batch["key"].iloc[-1]) & (batch["part"] == batch["part"].iloc[-1])
        held, ready = batch[last], batch[~last]
        if len(ready):
            yield emit(ready)
    if held is not None and len(held):
        yield emit(held)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``prints`` (column
    ``print``, distinct) that differ in at most ``max_bits`` (<= 3) bits.

    Keys that hold more than ``BLOCK`` fingerprints are split: every pair of
    their blocks forms a part of its own, so no task gets a whole hot key."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the segment keys cover up to {MAX_BITS} differing bits")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy()
            at, keys = segment_keys(values.view(np.uint64))
            yield pd.DataFrame({"print": values[at], "key": keys.astype(np.int32)})

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sessions for long texts pass few rows at a time, far too few for rows as small as these.
        for edges in _edges_of_sorted(gathered(batches, GATHERED), max_bits):
            yield pa.RecordBatch.from_pandas(edges, preserve_index=False)

    keys = written(prints.select("print").mapInPandas(keyed, "print long, key int"), "simhash-keys")
    parts = keys.withColumn("part", F.lit(0).cast("long"))
    hot = written(keys.groupBy("key").count().where(F.col("count") > BLOCK), "simhash-hot-keys")
    if not hot.isEmpty():
        blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("long")
        own = F.pmod(F.xxhash64("print"), F.col("blocks"))
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        part = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
        split = keys.join(hot, "key", "left").select("print", "key", blocks.alias("blocks"))
        parts = split.withColumn("own", own).withColumn("other", other).select("print", "key", part.alias("part"))
    return (
        parts.repartition("key", "part")
        .sortWithinPartitions("key", "part", "print")
        .mapInArrow(linked, "a long, b long")
        .distinct()
    )


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, root) for every row of ``nodes`` (column ``node``, distinct):
    the smallest node reachable over ``links`` (a, b).

    Alternates the two star steps of MapReduce connectivity: neighbours
    larger than a node move to the smallest neighbour, then the smaller ones
    do.  Each step is a grouping; the links never reach the driver."""
    edges = written(links.select("a", "b").where("a <> b"), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        # Now b < a: the neighbours of a, and a itself, move to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(lowest.select("a", F.col("m").alias("b")))
        edges = written(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def print_classes(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(print, first, root) for each fingerprint of ``marked`` (id, print):
    its smallest id, and the fingerprint that stands for its component."""
    prints = written(marked.groupBy("print").agg(F.min("id").alias("first")), "simhash-prints")
    roots = components(prints.select(F.col("print").alias("node")), fingerprint_links(prints, max_bits))
    return prints.join(roots, prints["print"] == roots["node"]).select("print", "first", "root")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over links
    between fingerprints at most ``max_bits`` apart, its own included.

    A null or blank text has fingerprint zero and is linked like any other.
    Rows that repeat an id each get a row; a null id is ignored when the
    smallest is taken, so a group of null ids has a null component.  Other
    columns of ``docs`` play no part."""
    marked = written(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("print")), "simhash")
    groups = print_classes(marked, max_bits)
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = groups.join(smallest, "root").select("print", "component_id")
    return marked.join(classes, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` and one row of each near-duplicate group: the
    one with the smallest id (a null id only where there is no other)."""
    marked = docs.withColumn("_print", fingerprint_column(F.col(text_col), shingle))
    groups = print_classes(written(marked.select(F.col(id_col).alias("id"), F.col("_print").alias("print")), "simhash"), max_bits)
    first = F.struct(F.col("first").isNull().alias("unknown"), "first", "print")
    kept = groups.groupBy("root").agg(F.min(first).alias("kept")).select("kept.first", "kept.print")
    same = (marked["_print"] == kept["print"]) & marked[id_col].eqNullSafe(kept["first"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["_print", id_col]).drop("_print")
