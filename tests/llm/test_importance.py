"""Resampling against a plain computation.  All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from leadspark.llm import importance
from leadspark.llm.common import prepare

BUCKETS = 50


def plain(docs: list[tuple], target: list[str | None], percent: int, least: int, lengths: int) -> list[tuple]:
    """Sorted result rows, computed one document at a time."""

    def buckets(text):
        words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, lengths + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % BUCKETS for run in runs]

    s, t = Counter(b for _, text in docs for b in buckets(text)[1]), Counter(b for text in target for b in buckets(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS)))) for b in range(BUCKETS)]
    rows, fit = [], []
    for doc_id, text in docs:
        words, found = buckets(text)
        h = int(hashlib.sha256(f"9:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        row = [doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        rows.append(row)
        if words >= least:
            fit.append(row)
    fit.sort(key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(fit[: len(fit) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = "Apfel tree über x9 42 Sun sun-flower don't 漢字 end. ELSE".split()
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 12)))) for i in range(300)]
    rows += [(7, rows[7][1]), (7, rows[7][1]), (None, "no id sun sun sun"), (900, None), (901, ""), (902, " \n"), (903, "sun tree " * 9_000)]
    return rows


@pytest.mark.parametrize(("percent", "least", "lengths"), [(10, 3, 1), (100, 0, 1), (37, 5, 2), (0, 0, 1)])
def test_same_draw_as_plain_computation(spark, docs, percent, least, lengths):
    target = ["sun sun Sun-flower", None, "", "tree 42"]
    df = prepare(spark).createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5)
    found = importance.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent, least, 9, lengths, BUCKETS)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, target, percent, least, lengths)


def test_empty_tables(spark, docs):
    df = prepare(spark).createDataFrame(docs, "doc_id long, text string")
    assert importance.resample(df.limit(0), df).count() == 0
    assert importance.resample(df, df.limit(0)).count() == len(docs)


def test_cutoff_is_the_key_at_its_place(spark):
    rng = random.Random(8)
    keys = [(rng.randint(0, 40), rng.randint(0, 30)) for _ in range(500)]
    df = spark.createDataFrame(keys, "score long, id long").repartition(7)
    ordered = sorted(keys, key=lambda k: (-k[0], k[1]))
    for place in (1, 2, 250, 499, 500):
        assert importance.cutoff(df, place) == ordered[place - 1]
