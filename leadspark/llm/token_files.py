"""Token-id files: Parquet with one row per document and its ids as a list.

A folder holds the documents in ascending id order, cut into shards.  Ids are
dictionary- or delta-encoded, row groups and pages are small, and the pages
are indexed, so a reader fetches only the columns and id ranges it asks for.

Columns: ``doc_id``, ``n_tokens``, ``shard`` (number in id order), ``offset``
(ids before the document in its shard), ``ids``.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspark.llm.common import Memo

#: Byte-level BPE never merges across these cuts: before white space that
#: follows something else, and between a letter or digit and punctuation.
#: Encoding the parts one by one therefore gives the ids of the whole text.
PARTS = re.compile(r"\s*[^\W_]++(?=[.,;:!?*$%&#|])|\s*\S+|\s+")
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


#: The characters that stand for the bytes 0 to 255 in a byte-level vocabulary:
#: printable ones for themselves, the others for code points from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SIGNS = {byte: byte for byte in _PRINTABLE} | {byte: 256 + n for n, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))}


class TextEncoder:
    """Texts to ids (little-endian 32-bit integers) by a byte-level BPE file,
    as the tokenizers library gives them without added begin or end tokens."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        names = sorted((token.content for token in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        #: Names of special tokens are tokens of their own wherever they stand.
        self.special = re.compile(f"({'|'.join(map(re.escape, names))})") if names else None
        self.ids = Memo(self._encoded, limit=1_000_000)

    def _encoded(self, part: str) -> bytes:
        if part.removeprefix(" ").isalpha():  # a single word needs merging only
            signs = part.encode().decode("latin-1").translate(BYTE_SIGNS)
            ids = [token.id for token in self.tokenizer.model.tokenize(signs)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if self.special and self.special.search(text):
            found = [part for n, piece in enumerate(self.special.split(text)) for part in ([piece] if n % 2 else PARTS.findall(piece))]
        else:
            found = PARTS.findall(text)
        return b"".join(map(self.ids.__getitem__, found))


@lru_cache(maxsize=1)
def _encoder(name: str) -> TextEncoder:
    return TextEncoder(SparkFiles.get(name))


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``text_col`` of every row with a byte-level BPE tokenizer file
    and write the ids, ``end_id`` after each document, to the new ``folder``.

    A null text counts as empty and has only the end id; null ids come first;
    rows that repeat an id follow each other in text order."""
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rpartition("/")[2]
    end = np.array([end_id], dtype="<i4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = _encoder(name), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = [encoder.encode(t) + end for t in batch["text"].to_pylist()]
            counts = np.array([len(r) // 4 for r in rows], dtype=np.int64)
            ends = np.cumsum(counts)
            ids = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), pa.array(np.frombuffer(b"".join(rows), dtype="<i4")))
            fields = [batch["doc_id"], counts, np.full(len(rows), shard, dtype=np.int32), before + ends - counts, ids]
            yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in fields], ["doc_id", "n_tokens", "shard", "offset", "ids"])
            before += int(ends[-1]) if len(ends) else 0

    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, "doc_id long, n_tokens long, shard int, offset long, ids array<int>")
        .write.options(**LAYOUT)
        .parquet(folder)
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a token folder with ``start``: the ids of all documents
    before each one.  Shard totals come from the metadata columns alone."""
    rows = spark.read.parquet(folder)
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("shard_tokens").over(earlier), F.lit(0)).alias("shard_start"))
    # One row for each write task.
    return rows.join(F.broadcast(starts), "shard").select("doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the crc32 of a
    document's ids as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            at = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
