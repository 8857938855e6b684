"""Token counts without tokenising every word.

A text is cut where no vocabulary piece can span the cut, so its count is the
sum over the parts.  Before any text is read, every vocabulary string is
encoded by itself: those that come back as one token are whole tokens, and a
part that equals one counts 1 without being merged.  Only the other parts go
through the tokenizer.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counts of so many parts are remembered, of at most this length.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 40


class TokenCounter:
    """Counts the tokens that a SentencePiece model file gives for texts."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        skipped = [self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused]
        pieces = [self.model.id_to_piece(i).replace("▁", " ") for i in range(self.model.get_piece_size()) if not any(f(i) for f in skipped)]
        # A piece with a line feed or with a space after something else, or a model that changes white space, leaves no safe place to cut.
        self.cuts = self.model.normalize(" a  b\n") == "▁▁a▁▁b\n" and not any(re.search(r"\n|[^ ] ", piece) for piece in pieces)
        self.parts = re.compile(r" +[^ \n]*|[^ \n]+|\n")
        alone = [piece for piece in pieces if self.cuts and self.parts.fullmatch(piece)]
        self.whole = {piece: 1 for piece, count in zip(alone, self._merged(alone), strict=True) if count == 1}
        self.known = dict(self.whole)

    def _merged(self, parts: list[str]) -> list[int]:
        """Tokens of each part, by merging.  The line feed put before it takes
        the space that the model adds at the beginning of a text."""
        return [len(ids) - 2 for ids in self.model.encode([f"\n{part}" for part in parts], num_threads=1)]

    def count(self, text: str | None) -> int:
        """Tokens of a text; 0 if it is null or empty."""
        if not text:
            return 0
        if not self.cuts:
            return len(self.model.encode(text))
        # The model adds a space before the text and reads its own mark for a space as one.
        parts = self.parts.findall(f" {text}".replace("▁", " "))
        new = list(set(parts).difference(self.known))
        self.known.update(zip(new, self._merged(new), strict=True))
        total = sum(map(self.known.__getitem__, parts))
        for part in new:
            if len(part) > REMEMBERED_LENGTH:
                del self.known[part]
        if len(self.known) > REMEMBERED:
            self.known = dict(self.whole)
        return total


@lru_cache(maxsize=1)
def _counter(name: str) -> TokenCounter:
    return TokenCounter(SparkFiles.get(name))


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` without
    begin, end or other added tokens, and ``over_limit``, whether these are
    more than ``limit``.

    A null text counts as empty and has no tokens.  Rows that repeat an id
    have a row each; other columns of ``docs`` play no part."""
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rpartition("/")[2]

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(name).count).astype("int64")

    text = F.col(text_col)
    counted = docs.select(id_col, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
