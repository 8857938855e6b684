"""SentencePiece encoding as N-best segmentation, and decoding.

The pieces that match a text form a lattice from its start to its end.  A
forward Viterbi pass gives the best score from the start to every position.
An A* search then runs backwards from the end with these scores as its
heuristic; they are exact, so it finds the best segmentation first, then the
second best, and so on, and follows no other path.

No piece goes on after certain places, such as the end of a word, so every
segmentation is cut there.  The parts between cuts are segmented by
themselves, and most were seen before.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.llm.common import Memo

#: Offset of the Zipf-Mandelbrot law that turns a piece's rank in a BPE
#: vocabulary into a log-probability.
RANK_OFFSET = 2.7
PUNCTUATION = ".,;:!?*$%&#|"


def _packed(piece_id: int) -> bytes:
    return piece_id.to_bytes(4, "little")


class Pieces:
    """Vocabulary of a SentencePiece model file and searches over it."""

    def __init__(self, model_file: str, n_best: int = 1, remembered: int = 250_000) -> None:
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        normal = [i for i, name in enumerate(names) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        raw = {i: model.get_score(i) for i in normal}
        single = [i for i in normal if len(names[i]) == 1]
        if min(raw.values()) < -1000:  # a BPE model: scores are ranks, single characters have none
            ranks = {i: -raw[i] if raw[i] > -len(names) else float(len(names)) for i in normal}
            total = math.log(sum(1 / (r + RANK_OFFSET) for r in ranks.values()))
            raw = {i: -math.log(r + RANK_OFFSET) - total for i, r in ranks.items()}
        # A space stands for the mark of a word's beginning, so a text that has the mark itself comes back as it was.
        self.ids = {names[i].replace("▁", " "): (_packed(i), raw[i]) for i in normal}
        self.matches = ahocorasick.Automaton()
        for name, (packed, score) in self.ids.items():
            self.matches.add_word(name, (len(name), score, packed))
        self.matches.make_automaton()
        self.bytes = {int(names[i][3:5], 16): i for i in range(len(names)) if model.is_byte(i)}
        self.byte_score = min(raw[i] for i in single or normal) - 1
        self.parts_of = [b""] * len(names)
        for i in normal:
            self.parts_of[i] = names[i].replace("▁", " ").encode()
        for value, i in self.bytes.items():
            self.parts_of[i] = bytes([value])
        self.unknown = model.unk_id()
        self.cuts = self._cuts()
        self.n_best = n_best
        self.memo = Memo(self._choices, limit=remembered)

    def _cuts(self) -> re.Pattern:
        """Matches the parts between places that no piece spans."""
        whole = "\n".join(self.ids)
        if re.search(r"[^ \n] ", whole):
            return re.compile(r".+", re.S)
        ends = re.escape(PUNCTUATION)
        joined = "".join(sorted(set(re.findall(rf"([^\W_])(?=[{ends}])", whole))))
        word = rf" *[^\W_]++{f'(?<![{joined}])' if joined else ''}(?=[{ends}])|"
        line = "" if any("\n" in piece for piece in self.ids) else r"\n"
        return re.compile(rf"{word} *[^ {line}]+| +" + (rf"|{line}" if line else ""))

    def search(self, text: str, n_best: int) -> list[tuple[float, bytes]]:
        """The ``n_best`` segmentations of ``text`` (all, if fewer), best
        first, as (score, ids as little-endian 32-bit integers)."""
        into: list[list[tuple[int, float, bytes]]] = [[] for _ in range(len(text) + 1)]  # the pieces that end at each position
        for last, piece in self.matches.iter(text):
            into[last + 1].append(piece)
        best, chosen = [0.0], [None]
        for end in range(1, len(text) + 1):
            if text[end - 1] not in self.ids:
                packed, score = self._spelled(text[end - 1])
                into[end].append((1, score, packed))
            top = -math.inf
            for piece in into[end]:
                score = best[end - piece[0]] + piece[1]
                if score > top:
                    top, through = score, piece
            best.append(top)
            chosen.append(through)
        found, tie = [], 0
        heap = [(-best[-1], 0, len(text), 0.0, None)]
        while heap and len(found) < n_best:
            _, _, at, behind, path = heapq.heappop(heap)
            while at:
                # The best piece costs nothing against the forecast, so it is followed at once; the others wait.
                if len(found) + 1 < n_best:
                    for piece in into[at]:
                        if piece is not chosen[at]:
                            size, score, packed = piece
                            tie -= 1
                            heapq.heappush(heap, (-(best[at - size] + behind + score), tie, at - size, behind + score, (packed, path)))
                size, score, packed = chosen[at]
                at -= size
                behind += score
                path = (packed, path)
            ids = []
            while path:
                packed, path = path
                ids.append(packed)
            found.append((behind, b"".join(ids)))
        return found

    def _spelled(self, char: str) -> tuple[bytes, float]:
        """The byte pieces of a character that is no piece itself."""
        coded = char.encode("utf-8", "surrogatepass")
        return b"".join(_packed(self.bytes.get(b, self.unknown)) for b in coded), self.byte_score * len(coded)

    def _choices(self, part: str) -> tuple[float, bytes, float, tuple[float | bytes, ...]]:
        """The best segmentation of a part (score, ids), what the second
        choice loses against it, and the second's ids, followed by what each
        further choice loses and its ids.  Many parts are remembered, so each
        value is kept once and in few objects."""
        (score, ids), *others = self.search(part, self.n_best)
        further = tuple(value for other, other_ids in others for value in (score - other, other_ids))
        return score, ids, further[0] if further else math.inf, further[1:]

    def encode(self, text: str | None) -> list[tuple[float, np.ndarray]]:
        """The best segmentations of a whole text as (score, ids).  Beside the
        best one, only the parts that lose least by their second choice can
        differ."""
        parts = list(map(self.memo.__getitem__, self.cuts.findall(f" {text}"))) if text else []
        scores, ids, losses, found = zip(*parts, strict=True) if parts else ((), (), (), ())
        score = math.fsum(scores)
        choices: list[tuple[float, dict[int, bytes]]] = [(0.0, {})]
        if self.n_best > 1:
            for i in heapq.nsmallest(self.n_best - 1, range(len(parts)), key=losses.__getitem__):
                each = (losses[i], *found[i]) if found[i] else ()
                more = [(lost + each[n], chosen | {i: each[n + 1]}) for lost, chosen in choices for n in range(0, len(each), 2)]
                choices = sorted(choices + more, key=lambda c: c[0])[: self.n_best]
        results = []
        for lost, chosen in choices:
            changed = list(ids)
            for i, other_ids in chosen.items():
                changed[i] = other_ids
            results.append((score - lost, np.frombuffer(b"".join(changed), dtype="<i4")))
        return results

    def decode(self, ids) -> str:
        """The text of a sequence of ids."""
        return b"".join(map(self.parts_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=4)
def _pieces(name: str, n_best: int, remembered: int) -> Pieces:
    return Pieces(SparkFiles.get(name), n_best, remembered)


def _shared(df: DataFrame, model_file: str) -> str:
    df.sparkSession.sparkContext.addFile(model_file)
    return model_file.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, model_file: str, n_best: int = 1, id_col: str = "doc_id", text_col: str = "text", remembered: int = 250_000) -> DataFrame:
    """Up to ``n_best`` rows per row of ``docs``: id, ``rank`` from 1,
    ``score`` (log-probability) and ``token_ids``.  A null or empty text has
    one row without ids; other columns of ``docs`` play no part.
    Each worker remembers the choices for ``remembered`` parts of texts."""
    name = _shared(docs, model_file)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(name, n_best, remembered)
        for batch in batches:
            found = [pieces.encode(t) for t in batch["text"].to_pylist()]
            flat = [(at, n, score, ids) for at, results in enumerate(found) for n, (score, ids) in enumerate(results, 1)]
            ends = np.cumsum([0, *(len(ids) for _, _, _, ids in flat)])
            ids = pa.array(np.concatenate([np.zeros(0, dtype="<i4"), *(ids for _, _, _, ids in flat)]), pa.int32())
            columns = [
                batch["id"].take(pa.array([at for at, _, _, _ in flat], pa.int32())),
                pa.array([n for _, n, _, _ in flat], pa.int32()),
                pa.array([score for _, _, score, _ in flat], pa.float64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "rank", "score", "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    coded = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(segment, f"id {kind}, rank int, score double, token_ids array<int>")
    return coded.withColumnRenamed("id", id_col)


def decode(coded: DataFrame, model_file: str, ids_col: str = "token_ids", n_best: int = 1, remembered: int = 250_000) -> DataFrame:
    """``coded`` with the ``text`` of its ids.  With the last two arguments as
    for :func:`encode`, both share one copy of the vocabulary."""
    name = _shared(coded, model_file)

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: "" if x is None else _pieces(name, n_best, remembered).decode(x.tolist()))

    return coded.withColumn("text", text(F.col(ids_col)))
