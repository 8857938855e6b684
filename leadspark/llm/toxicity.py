"""Toxicity of texts, also of words written to escape a filter.

A disguised word ("1d1ot", "s t u p i d", "looooser") is read as a plain word
that went through a noisy channel: letters became look-alike signs, were
repeated or spread out.  A Viterbi search over the lattice of possible letters
finds the likeliest plain word under a character model of the corpus.  The
restored words are then scored with what the labelled documents say about
words and word beginnings; weak evidence from several of them adds up.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from leadspark.llm.common import WORDS, Memo, hashed_sample, written

#: Letters that a sign stands for in disguised writing.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SEPARATORS = frozenset(".-_*~'`,/\\")
#: Signs beside a word that don't belong to it.
AROUND = "\"'()[]{}<>.,;:?*%&#~-_/\\"
SIGN_COST, SEPARATOR_COST, REPEAT_COST = 1.0, 0.5, 0.5
#: Letters without an accent to take off.
PLAIN_LETTERS = {"ß": "s", "æ": "a", "œ": "o", "ø": "o", "ł": "l", "đ": "d"}
DOUBLED = re.compile(r"(.)\1")
#: Digits with the signs of amounts, dates and phone numbers are numbers.
NUMBER = re.compile(r"[+(€£$]*\d[\d.,:()/+-]*[€£$!]*")
#: Three or more single characters, each followed by one space.
SPREAD = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
#: Letters that are words; beside a spread-out word they may not belong to it.
ONE_LETTER_WORDS = frozenset("aàeioóuyAÀEIOÓUY")
#: Labelled documents per class that word weights are taken from, about.
TRAINING_ROWS = 4_000
PREFIXES = (4, 5, 6)
#: Evidence that a mark must have, alone, to be weighed with the others.
LEAST_EVIDENCE = 8.0
#: Cost of a mark's weight, and the most that one mark may weigh.
WEIGHT_COST, MOST_WEIGHT = 0.1, 6.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """1-26 for every code point whose base letter is a-z, else 0."""
    base = [unicodedata.normalize("NFD", chr(i))[:1].lower() if i < 0x250 else "" for i in range(0x250)]
    table = np.zeros(0x110000, dtype=np.int32)
    table[:0x250] = [ord(c) - 96 if "a" <= c <= "z" else 0 for c in base]
    return table


def character_model(docs: DataFrame, text_col: str = "text") -> bytes:
    """Log-probabilities (float16) of a letter after the three before it,
    from the runs of letters in all texts of ``docs``; smoothed towards
    shorter contexts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(27**4, dtype=np.int64)

        def add(texts: list[str]) -> None:
            codes = np.frombuffer(f"   {'   '.join(texts)} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
            s = _letters()[codes]
            s = np.r_[0, 0, s[np.r_[True, (s[1:] > 0) | (s[:-1] > 0)]]]
            # Letters before the last boundary don't belong to the context.
            c, b = s[2:-1], s[1:-2] * (s[2:-1] > 0)
            a = s[:-3] * (b > 0)
            total[:] += np.bincount(((a * 27 + b) * 27 + c) * 27 + s[3:], minlength=27**4)

        # Many texts at once, but never all of a batch of long ones.
        waiting, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(text or "")
                size += len(waiting[-1])
                if size > 1_000_000:
                    add(waiting)
                    waiting, size = [], 0
        add(waiting)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"gram": at.astype(np.int32), "n": total[at]})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "gram int, n long")
    grams = counted.groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(27**4)
    counts[grams["gram"]] = grams["n"]
    counts = counts.reshape(27, 27, 27, 27)
    p = np.full(27, 1 / 27)
    for c in (counts.sum(axis=(0, 1, 2)), counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        p = (c + 3 * p) / (c.sum(axis=-1, keepdims=True) + 3)
    return np.log(p).astype(np.float16).tobytes()


@lru_cache(maxsize=1)
def _unaccented() -> dict[int, str | None]:
    """For ``str.translate``: accented letters to a-z, combining accents to nothing."""
    table = _letters()
    return {i: chr(96 + table[i]) for i in range(0x80, 0x250) if table[i]} | {i: None for i in range(0x300, 0x370)} | str.maketrans(PLAIN_LETTERS)


def _bare(token: str) -> str:
    """A token in lower case without accents and the signs around it."""
    word = token.lower().lstrip(AROUND).rstrip(AROUND + "!")
    if word.endswith("$$$"):
        word = word.rstrip("$")
    return word if word.isascii() else word.translate(_unaccented())


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest plain word behind a token: the best path through the
    lattice of its characters' readings.  Numbers, single signs and words with
    letters that the model doesn't know stand for themselves."""
    word = _bare(token)
    if word.isalpha() and not DOUBLED.search(word):
        return word
    if len(word) < 2 or NUMBER.fullmatch(word) or any(c.isalpha() and not "a" <= c <= "z" for c in word):
        return word
    # Per context of three letters the cheapest path: (cost, (last letter, path before)).
    paths: dict[tuple[int, int, int], tuple[float, tuple | None]] = {(0, 0, 0): (0.0, None)}
    before = ""
    for char in word:
        readings = [(char, 0.0)] if "a" <= char <= "z" else [(x, SIGN_COST) for x in LOOKALIKES.get(char, "")]
        skip = SEPARATOR_COST if char in SEPARATORS else REPEAT_COST if char == before else None
        if not readings and skip is None:
            skip = 2 * SIGN_COST
        found: dict[tuple[int, int, int], tuple[float, tuple | None]] = {}
        for (a, b, c), (cost, path) in paths.items():
            if skip is not None and (path or char in SEPARATORS or not readings):
                if cost + skip < found.get((a, b, c), (math.inf,))[0]:
                    found[a, b, c] = (cost + skip, path)
            for letter, price in readings:
                d = ord(letter) - 96
                total = cost + price - float(model[a, b, c, d])
                if total < found.get((b, c, d), (math.inf,))[0]:
                    found[b, c, d] = (total, (letter, path))
        paths, before = found, char
    _, path = min(((cost - float(model[(*k, 0)]), path) for k, (cost, path) in paths.items()), key=lambda x: x[0])
    letters = []
    while path:
        letters.append(path[0])
        path = path[1]
    return "".join(reversed(letters))


def _joined(run: str) -> list[str]:
    """A spread-out word, also without what may be words or signs beside it."""
    first, last = 0, len(run)
    starts, ends = [first], [last]
    while len(starts) < 3 and last - first > 5 and (run[first] in ONE_LETTER_WORDS or not run[first].isalpha()):
        first += 2
        starts.append(first)
    while len(ends) < 3 and last - first > 5 and (run[last - 1] in ONE_LETTER_WORDS or not run[last - 1].isalpha()):
        last -= 2
        ends.append(last)
    return [run[i:j].replace(" ", "") for i in starts for j in ends]


def tokens(text: str | None) -> list[str]:
    """The words of a text, and spread-out words joined."""
    text = text or ""
    return WORDS.findall(text) + [word for m in SPREAD.finditer(text) for word in _joined(m[0])]


def _features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings."""
    return [zlib.crc32(x.encode("utf-8", "surrogatepass")) for x in (f"{word} ", *(word[:n] for n in PREFIXES if len(word) >= n))]


def _signature(words: list[str]) -> int:
    """The same for most pairs of near copies: the least hash of three words."""
    return min((zlib.crc32(" ".join(x).encode("utf-8", "surrogatepass")) for x in zip(words, words[1:], words[2:], strict=False)), default=zlib.crc32(" ".join(words).encode("utf-8", "surrogatepass")))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> dict:
    """What :func:`score` needs: the character model of all ``docs`` and the
    weights of words and word beginnings that mark documents labelled 1 in
    ``labels``, from about ``rows`` documents of each label.  Near copies in
    that sample count once.  Without labels every text scores alike."""
    characters = character_model(docs, text_col)
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg((F.avg(label_col) >= 0.5).cast("int").alias("y"))
    sizes = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    sample = F.broadcast(hashed_sample(known.where("y = 1"), "id", rows).unionByName(hashed_sample(known.where("y = 0"), "id", rows)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = _restorer(characters)
        for batch in batches:
            found = [tokens(t) for t in batch["text"]]
            marks = [sorted({f for w in words for f in _features(plain[w])}) for words in found]
            yield pd.DataFrame({"id": batch["id"], "y": batch["y"], "signature": [_signature(w) for w in found], "marks": marks})

    rows_ = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sample, "id")
    single = written(
        rows_.mapInPandas(read, "id long, y int, signature long, marks array<long>")
        .groupBy("signature", "y")
        .agg(F.min(F.struct("id", "marks"))["marks"].alias("marks")),
        "toxicity-marks",
    )
    totals = {r["y"]: r["count"] for r in single.groupBy("y").count().collect()}
    counts = single.select("y", F.explode("marks").alias("mark")).groupBy("mark").agg(F.sum("y").alias("bad"), F.sum(1 - F.col("y")).alias("good"))
    found = [r["mark"] for r in counts.where(F.col("bad") >= 5).toLocalIterator() if _evidence(r["bad"], r["good"], totals) > LEAST_EVIDENCE]
    prior = math.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1))
    if not found:
        return {"characters": characters, "weights": {}, "prior": prior}
    candidates = np.array(sorted(found))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"y": batch["y"], "at": [np.flatnonzero(np.isin(candidates, m, assume_unique=True)).astype(np.int32) for m in batch["marks"]]})

    marked = single.select("y", "marks").mapInPandas(keep, "y int, at array<int>").toPandas()
    weights, base = _weigh(list(marked["at"]), marked["y"].to_numpy(dtype=float), len(candidates))
    base += prior - math.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1))
    return {"characters": characters, "weights": {int(candidates[i]): float(weights[i]) for i in np.flatnonzero(weights)}, "prior": base}


def _evidence(bad: int, good: int, totals: dict[int, int]) -> float:
    """How sure it is that a mark found in so many documents of each label
    points to the bad ones (as in a likelihood-ratio test)."""
    all_bad, all_good = totals.get(1, 0) + 1, totals.get(0, 0) + 1
    return 2 * bad * math.log((bad + 0.5) / all_bad * (all_bad + all_good) / (bad + good + 0.5))


def _weigh(documents: list[np.ndarray], bad: np.ndarray, marks: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights from 0 to MOST_WEIGHT for marks, and the log-odds of a document
    without any: logistic regression over the marks of each document, with a
    cost on weights, so that of marks that stand together few are kept."""
    row = np.repeat(np.arange(len(documents)), [len(d) + 1 for d in documents])
    column = np.concatenate([np.append(d, marks) for d in documents]).astype(np.int64)
    cost, low, high = np.full(marks + 1, WEIGHT_COST), np.zeros(marks + 1), np.full(marks + 1, MOST_WEIGHT)
    cost[marks], low[marks], high[marks] = 0.0, -np.inf, np.inf
    direction = np.ones(marks + 1)
    for _ in range(20):
        direction /= np.linalg.norm(direction)
        direction = np.bincount(column, np.bincount(row, direction[column])[row], minlength=marks + 1)
    step = 3.5 / np.linalg.norm(direction)
    weights = ahead = np.zeros(marks + 1)
    pace = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.bincount(row, ahead[column]))) - bad
        following = np.clip(ahead - step * (np.bincount(column, error[row], minlength=marks + 1) + cost), low, high)
        next_pace = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        ahead = following + (pace - 1) / next_pace * (following - weights)
        weights, pace = following, next_pace
    return weights[:marks], float(weights[marks])


@lru_cache(maxsize=2)
def _restorer(characters: bytes) -> Memo:
    model = np.frombuffer(characters, dtype=np.float16).reshape(27, 27, 27, 27)
    return Memo(lambda token: restore(token, model))


def score(text: Column, model: dict) -> Column:
    """How likely a text is toxic, 0 to 1, from all marks among its restored
    words, each counted once.  A null or empty text has none."""
    weights, prior = model["weights"], model["prior"]
    characters = np.frombuffer(model["characters"], dtype=np.float16).reshape(27, 27, 27, 27)

    def marks(token: str) -> tuple[int, ...]:
        word = _bare(token)
        if word.isalpha() and len(DOUBLED.findall(word)) == 1:
            # Only two readings: the search is needed only if one of them has a mark.
            if not any(f in weights for x in (word, DOUBLED.sub(r"\1", word)) for f in _features(x)):
                return ()
        return tuple(f for f in _features(restore(token, characters)) if f in weights)

    @pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        known = cache.setdefault("marks", Memo(marks))
        sums = [sum(weights[f] for f in {f for found in map(known.__getitem__, tokens(t)) if found for f in found}) for t in texts]
        return pd.Series(1 / (1 + np.exp(-(prior + np.array(sums, dtype=float)))))

    cache: dict[str, Memo] = {}
    return judge(text)
