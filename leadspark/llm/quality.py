"""Text quality by attention-based multiple-instance learning.

Only whole documents are labelled, but a document can be good in one passage
and junk in the next.  Every passage is encoded by the shapes of its words and
by how much it repeats itself; gated attention, learned from the document
labels, weighs the passages, and the weighted mean of their codes is scored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from leadspark.llm.common import WORDS, Memo, hashed_sample, likely_in, written

PASSAGE = 64
SHAPES = 120
FEATURES = SHAPES + 4
HIDDEN = 24
#: Labelled documents that the model's first state is fitted on, about.
FIRST_ROWS = 6_000
#: Times that all labelled documents then improve it.
ROUNDS = 4

_CLASSES = ((re.compile(r"[^\W\d_]"), lambda m: "A" if m[0].isupper() else "a"), (re.compile(r"\d"), lambda m: "0"), (re.compile(r"(.)\1+", re.S), lambda m: m[1] + "+" if not m[1].isalnum() else m[1]))


def _word_code(word: str) -> int:
    """A word's shape, length and identity in one number.  The shape has one
    sign for a run of lower-case letters, capitals or digits and keeps other
    characters."""
    shape = word
    for pattern, to in _CLASSES:
        shape = pattern.sub(to, shape)
    return zlib.crc32(shape.encode("utf-8", "surrogatepass")) % SHAPES | min(len(word), 31) << 7 | (zlib.crc32(word.lower().encode("utf-8", "surrogatepass")) & 0xFFFFFF) << 12


def word_codes() -> Memo:
    """Remembers the codes of words for as long as one task reads texts."""
    return Memo(_word_code, limit=150_000)


def passages(text: str | None, codes_of: Memo) -> np.ndarray:
    """A row of features for each passage of PASSAGE words; one row of zeros
    for a text without words."""
    words = WORDS.findall(text or "")
    if not words:
        return np.zeros((1, FEATURES), dtype=np.float32)
    count = -(-len(words) // PASSAGE)
    codes = np.full(count * PASSAGE, -1, dtype=np.int64)
    codes[: len(words)] = np.fromiter(map(codes_of.__getitem__, words), dtype=np.int64, count=len(words))
    there = codes >= 0
    row = np.repeat(np.arange(count), PASSAGE)
    sizes = there.reshape(count, PASSAGE).sum(axis=1)
    out = np.zeros((count, FEATURES), dtype=np.float32)
    shapes = np.bincount(row[there] * SHAPES + (codes[there] & 127), minlength=count * SHAPES)
    out[:, :SHAPES] = np.sqrt(shapes.reshape(count, SHAPES) / sizes[:, None])
    same = np.r_[False, codes[1:] == codes[:-1]] & there
    out[:, SHAPES] = same.reshape(count, PASSAGE).sum(axis=1) / sizes
    ordered = np.sort(codes.reshape(count, PASSAGE), axis=1)
    new = (ordered[:, 1:] != ordered[:, :-1]) & (ordered[:, 1:] >= 0)
    out[:, SHAPES + 1] = (new.sum(axis=1) + (ordered[:, 0] >= 0)) / sizes
    out[:, SHAPES + 2] = np.where(there, codes >> 7 & 31, 0).reshape(count, PASSAGE).sum(axis=1) / sizes / 8
    out[:, SHAPES + 3] = sizes / PASSAGE
    return out


def _forward(model: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """All layers for the passages ``x`` of documents that begin at ``starts``."""
    of = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(x)]))
    h = np.tanh(x @ model["encode"] + model["encode_bias"])
    value, gate = np.tanh(h @ model["value"]), 1 / (1 + np.exp(-(h @ model["gate"])))
    raw = (value * gate) @ model["attend"]
    a = np.exp(raw - np.maximum.reduceat(raw, starts)[of])
    a /= np.add.reduceat(a, starts)[of]
    z = np.add.reduceat(a[:, None] * h, starts)
    p = 1 / (1 + np.exp(-np.clip(z @ model["out"] + model["out_bias"], -30, 30)))
    return {"of": of, "h": h, "value": value, "gate": gate, "a": a, "z": z, "p": p}


def _random_model() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    shape = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "value": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "out": (HIDDEN,), "out_bias": ()}
    return {k: (rng.normal(0, 0.3, s) if s and "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in shape.items()}


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 250, rate: float = 0.02, start: dict[str, np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """Attention model for bags of passage features, by gradient descent
    (Adam) on the documents' log loss, from ``start`` or random weights."""
    model = dict(start or _random_model())
    moment, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    x, starts = np.concatenate(bags), np.r_[0, np.cumsum([len(b) for b in bags])[:-1]]
    for step in range(1, steps + 1):
        s = _forward(model, x, starts)
        of, h, a = s["of"], s["h"], s["a"]
        error = ((s["p"] - labels) / len(labels)).astype(np.float32)
        to_z = error[:, None] * model["out"]
        through = (h * to_z[of]).sum(axis=1)
        to_raw = a * (through - np.add.reduceat(a * through, starts)[of])
        to_both = to_raw[:, None] * model["attend"]
        to_value = to_both * s["gate"] * (1 - s["value"] ** 2)
        to_gate = to_both * s["value"] * s["gate"] * (1 - s["gate"])
        to_h = a[:, None] * to_z[of] + to_value @ model["value"].T + to_gate @ model["gate"].T
        to_x = to_h * (1 - h**2)
        slope = {
            "encode": x.T @ to_x, "encode_bias": to_x.sum(axis=0), "value": h.T @ to_value, "gate": h.T @ to_gate,
            "attend": (s["value"] * s["gate"]).T @ to_raw, "out": s["z"].T @ error, "out_bias": error.sum(),
        }
        for k in model:
            g = slope[k] + 1e-5 * model[k]
            moment[k] = 0.9 * moment[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            model[k] = (model[k] - rate * moment[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def _bags(column: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(b, dtype=np.float16).reshape(-1, FEATURES).astype(np.float32) for b in column]


def improved(model: dict[str, np.ndarray], data: DataFrame) -> dict[str, np.ndarray]:
    """``model`` after all labelled documents of ``data`` (``y`` and ``bag``)
    took part in its descent: each task goes through its own documents, and
    the tasks' models are averaged by their number of documents."""

    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, documents = model, 0
        for batch in batches:
            if len(batch):
                own = fit(_bags(batch["bag"]), batch["y"].to_numpy(), steps=3, rate=0.001, start=own)
                documents += len(batch)
        if documents:
            weights = np.concatenate([np.ravel(own[k]) for k in model]).astype(float)
            yield pd.DataFrame({"at": np.arange(len(weights), dtype=np.int32), "value": weights * documents, "documents": documents})

    sums = data.select("y", "bag").mapInPandas(descend, "at int, value double, documents long").groupBy("at")
    # One row for each weight of the model.
    mean = sums.agg((F.sum("value") / F.sum("documents")).alias("value")).orderBy("at").toPandas()["value"].to_numpy(dtype=np.float32)
    ends = np.cumsum([np.size(v) for v in model.values()])
    return {k: part.reshape(np.shape(v)) for (k, v), part in zip(model.items(), np.split(mean, ends[:-1]), strict=True)}


def train(docs: DataFrame, labels: DataFrame, first_rows: int = FIRST_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> dict[str, np.ndarray]:
    """The model for ``docs`` with the labels (0 or 1) in ``labels``, fitted
    on all labelled documents: about ``first_rows`` give its first state, and
    if there are more, all of them improve it.  Rows of ``labels`` that repeat
    an id count by majority; without labels every text scores 0.5."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg((F.avg(label_col) >= 0.5).cast("int").alias("y"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = word_codes()
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "bag": [passages(t, codes).astype(np.float16).tobytes() for t in batch["text"]]})

    # Labels are joined to the codes of passages, a tenth of the texts' size.
    texts = likely_in(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), known, "id")
    data = written(texts.mapInPandas(encode, "id long, bag binary").join(known, "id").select("id", "y", "bag"), "quality-passages")
    first = hashed_sample(data, "id", first_rows).toPandas().sort_values(["id", "bag"])
    if not len(first):
        return fit([np.zeros((1, FEATURES), dtype=np.float32)], np.array([0.5]), steps=0)
    model = fit(_bags(first["bag"]), first["y"].to_numpy())
    if data.count() > len(first):
        for _ in range(ROUNDS):
            model = improved(model, data)
    return model


def score(text: Column, model: dict[str, np.ndarray]) -> Column:
    """How likely a text is of good quality, 0 to 1, from all its passages."""

    codes = word_codes()

    @pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype=float)
        bags = [passages(t, codes) for t in texts]
        starts = np.r_[0, np.cumsum([len(b) for b in bags])[:-1]]
        return pd.Series(_forward(model, np.concatenate(bags), starts)["p"].astype(float))

    return judge(text)
