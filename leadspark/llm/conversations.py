"""Repair of broken conversations with the fewest edits.

A sound conversation is empty or has an optional system turn, then user and
assistant turns in alternation, the assistant last.  Blank turns and turns
said before are deleted.  Of the others each can be kept, given another role
or deleted, and empty turns can be inserted; the cheapest edits win, and of
equally cheap ones those whose initials (D, I, K, R) come first.

Reading a conversation passes through four states.  Hirschberg's method finds
the edits: the costs of reaching each state from the front and of finishing
from it meet in the middle, the best crossing splits the rows in two, and both
halves are solved in the same way, so no table of choices is kept.  Long
conversations are cut into stretches of turns first.  Each stretch is summed
up by what passing it costs between any two states, the same method picks the
crossings between stretches, and the stretches are then repaired apart from
each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from leadspark.llm.common import written

#: States by the role read last.
NONE, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: What an edit costs; a kept or recast turn that is cut short costs more.
RECAST, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: Turns inserted after the last row to end in each state soundly.
ENDING = {NONE: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: Turn numbers in a stretch.
STRETCH = 1024

#: Moves by (state before, state after): cost and audit.  An audit is any
#: value that orders like the initials of the edits.
Moves = dict[tuple[int, int], tuple[int, object]]


def _next(state: int) -> tuple[int, str]:
    """The state and the role of the only turn that can be inserted."""
    return (ASSISTANT, "assistant") if state == USER else (USER, "user")


@cache
def row_moves(initial: str, cut_short: bool) -> Moves:
    """The edits of one row whose role begins with ``initial``, with turns
    inserted before it."""
    moves: Moves = {}
    extra = CUT_SHORT * cut_short
    for start in STATES:
        state = start
        for inserted in range(3):
            after, role = _next(state)
            options = [("D", DELETE, state), ("R", RECAST + extra, after)]
            if initial == role[0]:
                options.append(("K", extra, after))
            if initial == "s" and state == NONE:
                options.append(("K", extra, SYSTEM))
            for edit, cost, end in options:
                move = (cost + inserted * INSERT, "I" * inserted + edit)
                moves[start, end] = min(moves.get((start, end), move), move)
            state = after
    return moves


def _forward(steps: Sequence[Moves], front: Moves) -> Moves:
    """``front`` carried over ``steps``.  Audits become ranks: no audit up to
    a row begins another one, so their order is settled by the part read."""
    for moves in steps:
        reached: Moves = {}
        for (start, state), (cost, rank) in front.items():
            for end in STATES:
                if (state, end) in moves:
                    more, audit = moves[state, end]
                    move = (cost + more, (rank, audit))
                    reached[start, end] = min(reached.get((start, end), move), move)
        ranks = {audit: rank for rank, audit in enumerate(sorted({audit for _, audit in reached.values()}))}
        front = {key: (cost, ranks[audit]) for key, (cost, audit) in reached.items()}
    return front


def _backward(steps: Sequence[Moves], costs: dict[int, int]) -> dict[int, int]:
    """The least cost of finishing from each state before ``steps``."""
    for moves in reversed(steps):
        found: dict[int, int] = {}
        for (start, end), (cost, _) in moves.items():
            if end in costs:
                found[start] = min(found.get(start, cost + costs[end]), cost + costs[end])
        costs = found
    return costs


def summary(steps: Sequence[Moves]) -> Moves:
    """All of ``steps`` as one."""
    return _forward(steps, {(state, state): (0, 0) for state in STATES})


def _best(front: Moves, costs: dict[int, int]) -> int:
    return min((cost + costs[state], rank, state) for (_, state), (cost, rank) in front.items() if state in costs)[2]


def crossings(steps: Sequence[Moves], start: int = NONE, end: int | None = None) -> list[int]:
    """The states before, between and after ``steps`` on the best way from
    ``start`` to ``end`` (None: to a sound end)."""
    if end is None:
        end = _best(_forward(steps, {(start, start): (0, 0)}), {state: count * INSERT for state, count in ENDING.items()})
    if len(steps) < 2:
        return [start, end][: len(steps) + 1]
    half = len(steps) // 2
    middle = _best(_forward(steps[:half], {(start, start): (0, 0)}), _backward(steps[half:], {end: 0}))
    return crossings(steps[:half], start, middle)[:-1] + crossings(steps[half:], middle, end)


@cache
def _edited(initial: str, cut_short: bool, start: int, end: int) -> tuple[str, int, list[str]]:
    """One row's edits from ``start`` to ``end``: their initials, their cost,
    and the roles of the turns that stand in its place ("" for its own)."""
    cost, audit = row_moves(initial, cut_short)[start, end]
    return audit, cost, _roles(audit, start)


def _roles(audit: str, state: int) -> list[str]:
    roles = []
    for edit in audit.replace("D", ""):
        state, role = _next(state)
        roles.append("" if edit == "K" else role)
    return roles


def _summed_up(turns: pd.Series) -> pd.Series:
    """What a stretch costs between any two states."""
    found = (summary([row_moves(t["initial"], t["cut_short"]) for t in stretch]) for stretch in turns)
    return pd.Series([[(start, end, cost, rank) for (start, end), (cost, rank) in moves.items()] for moves in found])


def _crossed(stretches: pd.Series) -> pd.Series:
    """The states around the stretches of a conversation."""
    return pd.Series([crossings([{(m["start"], m["end"]): (m["cost"], m["rank"]) for m in s["moves"]} for s in found]) for found in stretches])


def _repaired(turns: pd.Series, starts: pd.Series, ends: pd.Series, last: pd.Series) -> pd.Series:
    """The edits of each row of a stretch, and those after its last row."""
    out = []
    for stretch, start, end, ending in zip(turns, starts, ends, last, strict=True):
        kinds = [(t["initial"], t["cut_short"]) for t in stretch]
        states = crossings([row_moves(*kind) for kind in kinds], start, end)
        tail = "I" * ENDING[end] if ending else ""
        out.append([*(_edited(*kind, a, b) for kind, a, b in zip(kinds, states[:-1], states[1:], strict=True)), (tail, len(tail) * INSERT, _roles(tail, end))])
    return pd.Series(out)


def _marked(rows: DataFrame) -> DataFrame:
    """Equal rows of a turn as one row with their number (``copies``), its
    ``place`` in the conversation and its ``fault``."""
    place = F.coalesce(F.col("turn"), F.lit(-(1 << 62))).cast("long").alias("place")
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    distinct = rows.select("conv_id", place, *filled).groupBy("conv_id", "place", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    said = distinct.withColumn("said", F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256))
    again = said.groupBy(F.col("conv_id").alias("of"), F.col("said").alias("words")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    marked = said.join(again, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("said") == F.col("words")), "left")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return marked.select("conv_id", "place", "role", "text", "copies", fault.alias("fault"))


def repair(rows: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The edits that repair all conversations in ``rows`` (``conv_id``,
    ``turn``, ``role``, ``text``; other columns play no part).

    Each result row stands for equal rows of one turn: ``conv_id``, ``place``
    (the turn; equal turns are ordered by role, then text), ``role``,
    ``text``, ``copies``, ``fault`` (blank, duplicate, truncated or null) of
    the first copy, ``edits`` (initials for all copies), ``cost`` and
    ``turns``, the (role, text) pairs that stand in their place.  Turns added
    at the end have a row with ``copies`` 0 in the last place.  Rows of
    ``stretch`` consecutive turn numbers are repaired by one task.

    Rows without a turn come first; a null role or text counts as one space;
    rows without a conv_id are one conversation."""
    summed_up = pandas_udf(_summed_up, "array<struct<start: int, end: int, cost: long, rank: int>>")
    crossed = pandas_udf(_crossed, "array<int>")
    repaired = pandas_udf(_repaired, "array<struct<edits: string, cost: long, roles: array<string>>>")
    marked = written(_marked(rows), "marked-turns")
    must_go = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    # A deletion changes no state and comes before inserted turns, so rows that must go don't affect the others.
    gone = marked.where(must_go).select("*", F.expr("repeat('D', int(copies))").alias("edits"), (F.col("copies") * DELETE).alias("cost"), F.expr("cast(array() as array<struct<role: string, text: string>>)").alias("turns"))

    turn = F.struct("place", "role", "text", "copies", "fault", F.substring("role", 1, 1).alias("initial"), F.col("fault").isNotNull().alias("cut_short"))
    stretches = marked.where(~must_go).groupBy("conv_id", F.floor(F.col("place") / stretch).alias("stretch")).agg(F.sort_array(F.collect_list(turn)).alias("rows"))
    stretches = written(stretches, "stretches")
    kinds = F.transform("rows", lambda r: F.struct(r["initial"].alias("initial"), r["cut_short"].alias("cut_short")))
    ways = stretches.select("conv_id", F.struct("stretch", summed_up(kinds).alias("moves")).alias("way")).groupBy("conv_id").agg(F.sort_array(F.collect_list("way")).alias("ways"))
    ways = ways.withColumn("states", crossed("ways")).select(F.col("conv_id").alias("of"), "states", F.posexplode("ways.stretch").alias("nth", "part"))
    ends = ways.select("of", "part", F.get("states", F.col("nth")).alias("start"), F.get("states", F.col("nth") + 1).alias("end"), (F.col("nth") + 2 == F.size("states")).alias("last"))
    solved = stretches.join(ends, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("part")))
    solved = solved.select("conv_id", "rows", repaired(kinds, F.col("start"), F.col("end"), F.col("last")).alias("found"))
    each = solved.select("conv_id", F.explode(F.arrays_zip("rows", "found")).alias("x")).select("conv_id", "x.rows.*", "x.found.*")
    own = F.transform("roles", lambda role, i: F.struct(F.when(role == "", F.col("role")).otherwise(role).alias("role"), F.when((i + 1 == F.size("roles")) & ~F.col("edits").endswith("D") & F.col("role").isNotNull(), F.col("text")).otherwise("").alias("text")))
    copies = F.col("copies") - 1
    kept = each.where("edits != ''").withColumn("turns", own).select(
        "conv_id",
        F.coalesce("place", F.lit((1 << 63) - 1)).alias("place"),
        "role",
        "text",
        F.coalesce("copies", F.lit(0)).alias("copies"),
        "fault",
        F.concat("edits", F.coalesce(F.expr("repeat('D', int(copies - 1))"), F.lit(""))).alias("edits"),
        (F.col("cost") + F.coalesce(copies * DELETE, F.lit(0))).alias("cost"),
        "turns",
    )
    return gone.unionByName(kept)


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`'s result: ``gaps`` (missing
    turn numbers), ``blank``, ``duplicate`` and ``truncated`` rows,
    ``illegal`` (neighbours whose roles can't follow each other), ``cost``,
    ``audit`` (all edits' initials) and ``repaired_sha256``, the hash of the
    repaired ``role:text`` turns, a line feed between them.

    The audit and the hash need a conversation's texts in one row."""
    first, others = F.lit(1), F.col("copies") - 1
    lost = lambda fault: F.sum(F.when(F.col("fault") == fault, first if fault == "truncated" else F.col("copies")).otherwise(0)).alias(fault)
    extra = F.sum(F.when((F.col("fault").isNull() | (F.col("fault") == "truncated")) & (F.col("copies") > 1), others).otherwise(0))
    row = F.struct("place", (F.col("copies") == 0).alias("added"), "role", "text", "copies", "edits", "turns")
    found = edits.groupBy("conv_id").agg(
        lost("blank"),
        (F.sum(F.when(F.col("fault") == "duplicate", F.col("copies")).otherwise(0)) + extra).alias("duplicate"),
        lost("truncated"),
        F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list(row)).alias("rows"),
    )
    initials = F.flatten(F.transform(F.filter("rows", lambda r: r["copies"] > 0), lambda r: F.array_repeat(F.substring(r["role"], 1, 1), r["copies"].cast("int"))))
    pairs = F.zip_with("initials", F.slice("initials", F.lit(2), F.size("initials")), lambda a, b: F.concat(a, b))
    turns = F.array_distinct(F.transform(F.filter("rows", lambda r: (r["copies"] > 0) & (r["place"] > -(1 << 62))), lambda r: r["place"]))
    gaps = F.coalesce(F.array_max("turns") - F.array_min("turns") + 1 - F.size("turns"), F.lit(0))
    lines = F.transform(F.flatten("rows.turns"), lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return found.withColumn("initials", initials).withColumn("turns", turns).select(
        "conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "cost",
        F.array_join("rows.edits", "").alias("audit"),
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )
