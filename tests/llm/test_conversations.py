"""Conversation repair against a search over all edits.  All turns are made up
for the tests; faults in them are deliberate."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from leadspark.llm import conversations
from leadspark.llm.common import prepare

ROWS = "conv_id long, turn long, role string, text string, cost string"


def cheapest(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, list[tuple[str, str]]]:
    """(cost, audit, turns) of the best repair of (role, text, fault) rows,
    from the last row to the first."""

    @cache
    def best(at: int, said: str) -> tuple[int, str, tuple]:
        due = "assistant" if said == "u" else "user"
        found = []
        if at == len(rows):
            if said in ("", "a"):
                return 0, "", ()
        else:
            role, text, fault = rows[at]
            cost, audit, turns = best(at + 1, said)
            found.append((cost + 2, f"D{audit}", turns))
            if fault not in ("blank", "duplicate"):
                late = 5 * (fault == "truncated")
                kept = [("R", 1, due[0], due)] + [("K", 0, role[:1], role)] * (role[:1] == due[0] or (role[:1] == "s" and said == ""))
                for edit, price, state, name in kept:
                    cost, audit, turns = best(at + 1, state)
                    found.append((cost + price + late, edit + audit, ((name, text), *turns)))
        if said != "a" or at < len(rows):
            cost, audit, turns = inserted(at, due[0])
            found.append((cost + 5, f"I{audit}", ((due, ""), *turns)))
        return min(found)

    @cache
    def inserted(at: int, said: str) -> tuple[int, str, tuple]:
        """As ``best``, with at most one more turn inserted before the row."""
        due = "assistant" if said == "u" else "user"
        found = []
        if at == len(rows):
            if said == "a":
                return 0, "", ()
            return 5, "I", ((due, ""),)
        role, text, fault = rows[at]
        cost, audit, turns = best(at + 1, said)
        found.append((cost + 2, f"D{audit}", turns))
        if fault not in ("blank", "duplicate"):
            late = 5 * (fault == "truncated")
            for edit, price, name in [("R", 1, due)] + [("K", 0, role)] * (role[:1] == due[0]):
                cost, audit, turns = best(at + 1, due[0])
                found.append((cost + price + late, edit + audit, ((name, text), *turns)))
        return min(found)

    cost, audit, turns = best(0, "")
    return cost, audit, list(turns)


def plain(rows: list[tuple]) -> dict:
    talks: dict = {}
    for conv, turn, role, text, _ in rows:
        talks.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, talk in talks.items():
        talk.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        seen, faults = set(), []
        for _, role, text in talk:
            ink = text.strip(" \t\n\v\f\r")
            faults.append("blank" if not ink else "duplicate" if (role, text) in seen else None if ink[-1] in ".!?" else "truncated")
            seen.add((role, text))
        turns = {t for t, _, _ in talk if t is not None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        cost, audit, fixed = cheapest([(r, x, f) for (_, r, x), f in zip(talk, faults, strict=True)])
        text = "\n".join(f"{r}:{x}" for r, x in fixed)
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        out[conv] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(2)
    rows = []
    for conv in [*range(150), None]:
        for turn in range(rng.randint(1, 14)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = rng.choice(["Yes.", "No!", f"Point {turn}.", f"Point {turn}?\n", f"cut {turn}", "", " \t", None])
            rows += [(conv, rng.choice([turn, turn, turn, turn + 3, None]), role, text, "x")] * rng.choice([1, 1, 1, 1, 3])
    return rows


@pytest.mark.parametrize("stretch", [3, 1024])
def test_cheapest_edits(spark, talks, stretch):
    df = prepare(spark).createDataFrame(talks, ROWS)
    found = {r[0]: tuple(r)[1:] for r in conversations.report(conversations.repair(df, stretch)).collect()}
    assert found == plain(talks)


def test_long_conversation_in_stretches(spark):
    """A sound conversation of 5,000 turns with one missing answer."""
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", "") for t in range(5_000) if t != 2_501]
    (row,) = conversations.report(conversations.repair(prepare(spark).createDataFrame(rows, ROWS))).collect()
    assert (row.gaps, row.cost, row.audit.replace("K", "")) == (1, 2, "D")


def test_no_rows(spark):
    assert conversations.report(conversations.repair(prepare(spark).createDataFrame([], ROWS))).count() == 0
