"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  A trigram's vector is the
product of its letters' vectors, each rotated by its place; a text's vector is
the sum over its trigrams, a language's prototype the sum over its texts.  A
text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from leadspark.llm.common import written

DIMENSIONS = 512
#: 0: no letter; 1-26: a-z; 27-31: all other letters, by code point.
SYMBOLS = 32
UNKNOWN = "und"
#: Texts are compared with those of about their length: up to twice as long.
LENGTHS = 16
#: This share of a language's own texts is less like it than is asked for.
UNLIKE_SHARE = 0.01


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of every code point."""
    table = np.array([27 + i % 5 if chr(i).isalpha() else 0 for i in range(0x110000)], dtype=np.int8)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


@lru_cache(maxsize=1)
def trigram_vectors() -> np.ndarray:
    """One row for each of SYMBOLS ** 3 trigrams, a byte for each dimension."""
    letters = np.random.default_rng(1).choice(np.array([-1, 1], dtype=np.int8), (SYMBOLS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    bound = first[:, None, None, :] * second[None, :, None, :] * letters[None, None, :, :]
    return bound.reshape(-1, DIMENSIONS)


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(trigrams, counts) around the letters of a text, in lower case; empty
    if it has none."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    s = _symbols()[codes].astype(np.int32)
    ids = ((s[:-2] << 10) | (s[1:-1] << 5) | s[2:])[s[1:-1] > 0]
    counts = np.bincount(ids, minlength=1)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(np.float32)


def text_vector(text: str | None) -> np.ndarray | None:
    """A text's vector of length one; None without letters."""
    found, counts = trigrams(text)
    if not len(found):
        return None
    vector = counts @ trigram_vectors()[found].astype(np.float32)
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def _known(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """The rows whose language is known, as lang and text."""
    return docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[float]]:
    """Prototype per language from all rows of ``docs`` whose language is
    known; empty if there are none."""

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if (vector := text_vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(float)
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": lang, "at": np.arange(DIMENSIONS, dtype=np.int32), "value": vector})

    summed = _known(docs, text_col, lang_col).mapInPandas(bundle, "lang string, at int, value double").groupBy("lang", "at").agg(F.sum("value").alias("value"))
    prototypes: dict[str, list[float]] = {}
    for lang, values in summed.orderBy("lang", "at").toPandas().groupby("lang"):
        vector = values["value"].to_numpy()
        prototypes[lang] = (vector / max(float(np.linalg.norm(vector)), 1e-9)).tolist()
    return prototypes


def predict(text: Column, prototypes: dict[str, list[float]]) -> Column:
    """Struct ``lang`` and ``score`` (the cosine, at least 0).  A null text,
    one without letters, or any text without prototypes is ``und`` with score
    0; equal cosines go to the first language by name."""
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), -1)

    @pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            vector = text_vector(text) if names else None
            if vector is None:
                out.append((UNKNOWN, 0.0))
            else:
                cosines = matrix @ vector
                best = int(np.argmax(cosines))
                out.append((names[best], min(1.0, max(0.0, float(cosines[best])))))
        return pd.DataFrame(out, columns=["lang", "score"])

    return identify(text)


def _length(text: Column) -> Column:
    return F.least(F.floor(F.log2(F.greatest(F.char_length(text), F.lit(1)))), F.lit(LENGTHS - 1)).cast("int")


def percentiles(rows: DataFrame, group: list[str], value: str, share: float) -> DataFrame:
    """(group, ``least``): the exact percentile of values from 0 to 1 in each
    group, between two values in proportion.  Values are counted in narrow bins
    first; only those of the bins around the percentile are put in order."""
    binned = rows.withColumn("bin", F.floor(F.col(value) * 10_000))
    counts = binned.groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("n"))
    upto, total = F.sum("n").over(Window.partitionBy(*group).orderBy("bin")), F.sum("n").over(Window.partitionBy(*group))
    bins = counts.select(*group, "bin", "n", (upto - F.col("n")).alias("before"), ((total - 1) * share).alias("at"))
    bins = bins.where((F.col("before") <= F.ceil("at")) & (F.col("before") + F.col("n") > F.floor("at"))).drop("n")
    near = binned.join(bins, [*group, "bin"]).groupBy(*group, "bin", "before", "at", value).agg(F.count(F.lit(1)).alias("n"))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy(*group, "bin").orderBy(value))
    near = near.withColumn("reached", reached)
    ends = near.groupBy(*group, "at").agg(*[F.min(F.when(F.col("reached") > end("at"), F.col(value))).alias(name) for name, end in (("low", F.floor), ("high", F.ceil))])
    part = F.col("at") - F.floor("at")
    least = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise((1 - part) * F.col("low") + part * F.col("high"))
    return ends.select(*group, least.alias("least"))


def least_scores(docs: DataFrame, prototypes: dict[str, list[float]], text_col: str = "text", lang_col: str = "lang") -> dict[str, list[float]]:
    """Per language and length, the score that all but UNLIKE_SHARE of its own
    texts in ``docs`` reach.  Lengths without texts take the score of the next
    shorter ones, or 0."""
    known = _known(docs, text_col, lang_col)
    scored = known.select("lang", _length(F.col("text")).alias("length"), predict(F.col("text"), prototypes).alias("found")).where("found.lang = lang")
    scored = written(scored.select("lang", "length", F.col("found.score").alias("score")), "language-scores")
    # One row for each language and length.
    least = {(r["lang"], r["length"]): r["least"] for r in percentiles(scored, ["lang", "length"], "score", UNLIKE_SHARE).collect()}
    scores: dict[str, list[float]] = {}
    for lang in prototypes:
        scores[lang] = []
        for length in range(LENGTHS):
            scores[lang].append(least.get((lang, length), scores[lang][-1] if length else 0.0))
    return scores


def is_known(text: Column, found: Column, least: dict[str, list[float]]) -> Column:
    """Whether a text is as much like the language ``found`` for it as that
    language's own texts of its length are."""
    by_language = F.create_map(*[F.lit(x) for lang, scores in least.items() for x in (lang, scores)])
    return F.coalesce(found["score"] >= by_language[found["lang"]][_length(text)], F.lit(False))
