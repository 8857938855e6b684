"""Search analysis as Column expressions.

Index side: tokens are maximal runs of Unicode letters and digits; each is
lower-cased and stripped of diacritics, then expanded to its prefixes of
length 2..15 (edge n-grams).  Query side: tokens are only lower-cased.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = r"[\p{L}\p{N}]+"
MIN_GRAM, MAX_GRAM = 2, 15


def _fold_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base character plus
    combining marks, mapped to that base character (derived from the
    Unicode database, for the Latin, Greek and Cyrillic blocks)."""
    src, dst = [], []
    for cp in range(0x00C0, 0x0530):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    for cp in range(0x1E00, 0x1F00):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _fold_table()


def fold(c: Column) -> Column:
    """Strip diacritics: precomposed letters to their base letter, and
    stand-alone combining marks removed."""
    return F.regexp_replace(F.translate(c, _FOLD_FROM, _FOLD_TO), r"\p{M}+", "")


def tokens(c: Column) -> Column:
    """Maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(TOKEN), 0)


def query_tokens(c: Column) -> Column:
    """Tokens lower-cased (query side: no folding, no n-grams)."""
    return F.transform(tokens(c), lambda t: F.lower(t))


def index_terms(token: Column) -> Column:
    """Edge n-grams 2..min(15, length) of a folded, lower-cased token."""
    t = fold(F.lower(token))
    n = F.length(t)
    return F.when(n >= MIN_GRAM, F.transform(F.sequence(F.lit(MIN_GRAM), F.least(F.lit(MAX_GRAM), n)), lambda k: F.substring(t, 1, k))).otherwise(
        F.array().cast("array<string>")
    )
