"""Conversation repair against a version that keeps the cheapest edits of every prefix whole."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cellscope.llm import turn_repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAME = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """``rows`` are (turn, role, text) in order; returns the report's values."""
    seen, faults = set(), []
    for _, role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    best = {"": (0, "", ())}  # by the last role initial: cost, edits, repaired lines

    def offer(found, state, way):
        found[state] = min(found.get(state, way), way)

    def inserted(states):
        for _ in range(3):
            for state, (cost, edits, lines) in list(states.items()):
                offer(states, NEXT[state], (cost + 2, edits + "I", (*lines, NAME[NEXT[state]] + ":")))
        return states

    for (_, role, text), fault in zip(rows, faults):
        found = {}
        for state, (cost, edits, lines) in inserted(best).items():
            offer(found, state, (cost + 3, edits + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            cost += fault == "truncated"
            due = NEXT[state]
            offer(found, due, (cost + 2, edits + "R", (*lines, f"{NAME[due]}:{text}")))
            if role[:1] == due or (state == "" and role[:1] == "s"):
                offer(found, role[:1], (cost, edits + "K", (*lines, f"{role}:{text}")))
        best = found
    cost, edits, lines = min(way for state, way in inserted(best).items() if state in ("", "a"))
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    turns = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, number, longest):
    """Made-up conversations with all kinds of damage: (conv_id, turn, role, text)."""
    rng = random.Random(seed)
    return [(conv, rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]),
             rng.choice(["", " \t", "Yes.", "No", "Why? ", "so\n", "é", "Fine!"]))
            for conv in range(number) for _ in range(rng.randint(1, longest))]


def by_conversation(rows):
    groups = {}
    for conv, turn, role, text in rows:
        groups.setdefault(conv, []).append((turn, role or "", text or ""))
    order = lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode())
    return {conv: sorted(group, key=order) for conv, group in groups.items()}


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("number,longest", [(400, 9), (3, 700)])
def test_repair_matches_plain_version(spark, number, longest):
    """Long conversations span several tasks."""
    rows = made_up(number, number, longest)
    random.Random(5).shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = turn_repair.report(turn_repair.repair(spark.createDataFrame(rows, SCHEMA))).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r["conv_id"]: tuple(r)[1:] for r in got} == {conv: plain_repair(group) for conv, group in by_conversation(rows).items()}


def test_pieces_of_any_size_give_the_same_repair():
    rng = random.Random(3)
    for _ in range(200):
        codes = bytes(rng.randrange(len(turn_repair.STEPS)) for _ in range(rng.randint(2, 40)))
        whole = turn_repair.edits_of(codes, turn_repair.START, None)
        cuts = sorted({0, len(codes), *(rng.randrange(len(codes)) for _ in range(3))})
        parts = [codes[a:b] for a, b in zip(cuts, cuts[1:])]
        states = turn_repair.crossings([turn_repair.summed(part) for part in parts] + [turn_repair.END], turn_repair.START, turn_repair.START)
        ends = [*states[1:-2], None]
        assert sum((turn_repair.edits_of(part, a, b) for part, a, b in zip(parts, states, ends)), ()) == whole


def test_odd_rows(spark):
    # Made up: nulls in every column, a null conversation, repeated rows, a very long text and an extra column.
    rows = [(1, None, None, None), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "a " * 200_000),
            (None, 3, "user", "Who?"), (None, 9, "assistant", "Me.")]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("edit", F.lit(1))
    got = turn_repair.repair(frame)
    repaired = got.where("edit <> 'D'").orderBy("at", "place").collect()
    assert [(r["conv_id"], r["role"]) for r in repaired] == [(None, "user"), (None, "assistant"), (1, "user"), (1, "assistant")]
    found = {r["conv_id"]: r for r in turn_repair.report(got).collect()}
    assert found[1]["audit"] == "DKDK" and found[1]["cost"] == 7 and found[None]["audit"] == "KK" and found[None]["gaps"] == 5
    assert turn_repair.report(turn_repair.repair(frame.limit(0))).count() == 0
