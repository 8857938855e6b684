"""Fuzzy duplicates: every reported pair is exact, and at least 95% of the
qualifying pairs (found by comparing all pairs) are reported."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timezone

import pytest

from leadspark.operators.close_pairs import close_pairs
from leadspark.operators.contacts import dedup_fuzzy
from tests.helpers import sf_dir


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def sim(a, b):
    a, b = a or "", b or ""
    m = max(len(a), len(b))
    return 0.0 if m == 0 else 1 - lev(a.lower(), b.lower()) / m


def brute(rows, fields, threshold):
    out = {}
    by_ws = {}
    for r in rows:
        by_ws.setdefault(r["workspace_id"], []).append(r)
    for ws, group in by_ws.items():
        for p, q in itertools.combinations(group, 2):
            s = sum(sim(p[f], q[f]) for f in fields) / len(fields)
            if s >= threshold:
                newer = p if (p["created_at"], -0) > (q["created_at"], -0) else q
                if p["created_at"] == q["created_at"]:
                    newer = p if p["contact_id"] < q["contact_id"] else q
                older = q if newer is p else p
                out[(newer["contact_id"], older["contact_id"])] = math.floor(s * 100 + 0.5) / 100
    return out


def _check(spark, df, fields=("name", "email"), threshold=0.8):
    rows = [r.asDict() for r in df.collect()]
    want = brute(rows, fields, threshold)
    got = {(r.record_a, r.record_b): r.similarity for r in dedup_fuzzy(df, fields, threshold).collect()}
    assert set(got) <= set(want)
    for k, v in got.items():
        assert abs(v - want[k]) < 1e-9
    assert len(got) >= 0.95 * len(want)
    return got, want


def test_fuzzy_on_contacts(spark):
    df = spark.read.parquet(f"{sf_dir('sf0.01')}/contacts.parquet")
    got, want = _check(spark, df)
    assert len(want) > 10


def test_fuzzy_on_made_up_rows(spark):
    # Made-up contacts: a one-letter edit, a case change, an empty email pair
    # (both empty counts as 0 for that field) and an unrelated row.
    t = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [
        ("c1", "w1", "Ana María Lima", "ana.lima@example.com", t),
        ("c2", "w1", "Ana Maria Lima", "ana.lima@example.com", t),
        ("c3", "w1", "ANA MARÍA LIMA", "Ana.Lima@Example.com", t.replace(day=2)),
        ("c4", "w1", "Bo Chen", "", t),
        ("c5", "w1", "Bo Chen", "", t),
        ("c6", "w2", "Ana María Lima", "ana.lima@example.com", t),
        ("c7", "w1", "Zed Quill", "zq@other.test", t),
    ]
    cols = "contact_id string, workspace_id string, name string, email string, created_at timestamp"
    df = spark.createDataFrame(rows, cols)
    got, want = _check(spark, df)
    assert ("c3", "c1") in got and ("c1", "c2") in got
    assert ("c4", "c5") not in want


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.9])
def test_edits_spread_over_the_text(spark, threshold):
    # Made-up people, each with a copy whose letters were changed, dropped or doubled all over.
    rng = random.Random(4)
    t = datetime(2025, 3, 1, tzinfo=timezone.utc)

    def edited(text, share):
        chars = list(text)
        for at in sorted(rng.sample(range(len(chars)), int(len(chars) * share)), reverse=True):
            chars[at] = rng.choice(["", rng.choice("aeinrst"), chars[at] * 2])
        return "".join(chars)

    rows = []
    for n in range(150):
        first, last = ("".join(rng.choices("aeioubdfgklmnprstvz", k=rng.randint(3, 8))).title() for _ in range(2))
        name, email = f"{first} {last}", f"{first}.{last}@{rng.choice(['mail', 'post', 'inbox'])}.example".lower()
        share = rng.uniform(0, 1 - threshold)
        rows += [(f"a{n:03}", "w", name, email, t), (f"b{n:03}", "w", edited(name, share), edited(email, share), t)]
    df = spark.createDataFrame(rows, "contact_id string, workspace_id string, name string, email string, created_at timestamp")
    _, want = _check(spark, df, threshold=threshold)
    assert len(want) > 100


def test_many_blocks_and_common_endings(spark):
    # Made-up people of one company: all mail addresses end alike, and a block holds a few people only.
    rng = random.Random(5)
    t = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = []
    for n in range(160):
        name = "".join(rng.choices(["mar", "zen", "lo", "vi", "bel", "tri"], k=4))
        rows.append((f"c{n:03}", "w", f"{name[:6]} {name[6:]}", f"{name}@marvoinc.example.com", t))
    df = spark.createDataFrame(rows, "contact_id string, workspace_id string, name string, email string, created_at timestamp")
    found = close_pairs(df, "workspace_id", "contact_id", ["name", "email"], 0.8, block=30).select("a.contact_id", "b.contact_id").collect()
    want = brute([r.asDict() for r in df.collect()], ("name", "email"), 0.8)
    assert len(found) == len(want) > 50
    assert {tuple(r) for r in found} == {tuple(sorted(pair)) for pair in want}
