"""Repair of damaged conversations by Hirschberg's divide and conquer.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, ending with an assistant. Every row is kept (``K``), given the role that is due
(``R``) or deleted (``D``), and empty turns are inserted (``I``), at the least total cost; of
equally cheap repairs the one whose edits spell the alphabetically least word is taken.

Costs are kept for four states: before the first turn, and after a system, user or assistant
turn. Forward costs from the start and backward costs from the end meet in the middle of a
conversation, the best crossing splits it in two, and both halves are solved alike, so memory
grows with the conversation's length and not with its length times the states.

Rows are sorted over the whole cluster, and a conversation may span many tasks. Each task
first sums up the pieces at its two ends in the same four states; the crossings between pieces
are chosen from these sums, and then every task solves its pieces on its own."""

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.steps import written
from cellscope.session import checkpoint_dir

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES, FAULTS = ("s", "u", "a", None), (None, "blank", "duplicate", "truncated")
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after the turn that is due.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
SOUND = {("s", "u"), ("u", "a"), ("a", "u")}
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

#: A step leads from each state to others: ``{state: {next state: (cost, order)}}``. The order tells
#: which of several ways spells the lesser word: the edits themselves, or their rank.
Step = dict[int, dict[int, tuple]]


def row_step(role: str | None, fault: str | None) -> Step:
    """The edits of one row and of the turns inserted before it."""
    step = {}
    for before in range(4):
        step[before], state, edits, cost = {}, before, "", 0
        for _ in range(3):  # a third insertion would lead back to the state after the first
            ways = [("D", state)]
            if fault not in ("blank", "duplicate"):
                ways += [("R", DUE[state])] + ([("K", KEPT[state, role])] if (state, role) in KEPT else [])
            for edit, after in ways:
                way = (cost + COSTS[edit] + (edit != "D" and fault == "truncated"), edits + edit)
                step[before][after] = min(step[before].get(after, way), way)
            state, edits, cost = DUE[state], edits + "I", cost + COSTS["I"]
    return step


STEPS = [row_step(role, fault) for role in ROLES for fault in FAULTS]
#: Behind the last row; the one state after it stands for a finished conversation.
END: Step = {START: {START: (0, "")}, ASSISTANT: {START: (0, "")}, USER: {START: (2, "I")}, SYSTEM: {START: (4, "II")}}


def forward(steps: list[Step], start: int) -> dict[int, tuple[int, int]]:
    """Cost of reaching each state, and the rank of its word among those of the others.

    No word is the start of another, since all edit the same rows, so ranks stay true however
    the words go on."""
    reached = {start: (0, 0)}
    for step in steps:
        ways = {}
        for state, (cost, rank) in reached.items():
            for after, (more, order) in step[state].items():
                way = (cost + more, rank, order)
                ways[after] = min(ways.get(after, way), way)
        ranks = sorted(ways, key=lambda state: ways[state][1:])
        reached = {state: (ways[state][0], ranks.index(state)) for state in ways}
    return reached


def backward(steps: list[Step], end: int) -> dict[int, int]:
    """Cost of reaching ``end`` from each state."""
    costs = {end: 0}
    for step in reversed(steps):
        costs = {state: min(found) for state, ways in step.items()
                 if (found := [cost + costs[after] for after, (cost, _) in ways.items() if after in costs])}
    return costs


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """The states before, between and after the steps on the best way."""
    if len(steps) == 1:
        return [start, end]
    middle = len(steps) // 2
    costs, rest = forward(steps[:middle], start), backward(steps[middle:], end)
    best = min(costs.keys() & rest, key=lambda state: (costs[state][0] + rest[state], costs[state][1]))
    return crossings(steps[:middle], start, best)[:-1] + crossings(steps[middle:], best, end)


def summed(codes: bytes) -> Step:
    """Many rows as one step."""
    return {start: forward([STEPS[code] for code in codes], start) for start in range(4)}


def edits_of(codes: bytes, start: int, end: int | None) -> tuple[str, ...]:
    """Each row's edits, insertions before it included; without an ``end`` the conversation ends
    here, and the last entry holds the insertions behind it."""
    steps = [STEPS[code] for code in codes] + ([END] if end is None else [])
    states = crossings(steps, start, START if end is None else end)
    return tuple(step[a][b][1] for step, a, b in zip(steps, states, states[1:]))


@lru_cache(1 << 16)
def _edits_of_short(codes: bytes, start: int, end: int | None) -> tuple[str, ...]:
    """Most conversations are short, and many have the same roles and faults."""
    return edits_of(codes, start, end)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``conversation, places, codes`` of each run of rows of one conversation."""
    held = None
    for batch in batches:
        conversation, at, code = (batch.column(name).to_numpy() for name in ("conversation", "at", "code"))
        bounds = np.r_[0, np.flatnonzero(conversation[1:] != conversation[:-1]) + 1, len(at)]
        for low, high in zip(bounds[:-1], bounds[1:]):
            piece = (int(conversation[low]), [at[low:high]], [code[low:high]]) if high > low else None
            if held and piece and held[0] == piece[0]:
                held[1].extend(piece[1])
                held[2].extend(piece[2])
            elif piece:
                if held:
                    yield held[0], np.concatenate(held[1]), np.concatenate(held[2])
                held = piece
    if held:
        yield held[0], np.concatenate(held[1]), np.concatenate(held[2])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last piece of a task, summed up."""
    kept = []
    for piece in _pieces(batches):
        kept[1:] = [piece]
    rows = [{"conversation": conversation, "at": int(at[0]), "first_code": int(code[0]), "last_code": int(code[-1]),
             "costs": [cost for way in step.values() for cost in _flat(way)]}
            for conversation, at, code in kept for step in [summed(code.astype(np.uint8).tobytes())]]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _flat(way: dict[int, tuple[int, int]]) -> Iterator[int]:
    for state in range(4):
        yield from way.get(state, (-1, -1))


def _step(costs: list[int]) -> Step:
    pairs = iter(zip(costs[::2], costs[1::2]))
    return {start: {after: way for after in range(4) if (way := next(pairs))[0] >= 0} for start in range(4)}


def _joints(pieces: list) -> dict[int, tuple[int, int | None, str | None]]:
    """By the place of a piece's first row: its start state, end state and the role initial before
    it, for all pieces of conversations that span several tasks."""
    found, groups = {}, {}
    for piece in sorted(pieces, key=lambda p: p["at"]):
        groups.setdefault(piece["conversation"], []).append(piece)
    for group in groups.values():
        if len(group) > 1:
            states = crossings([_step(piece["costs"]) for piece in group] + [END], START, START)
            before = [None, *(piece["last_code"] for piece in group)]
            for i, piece in enumerate(group):
                found[piece["at"]] = states[i], states[i + 1] if i + 1 < len(group) else None, before[i]
    return found


def _solve(joints: dict):
    """Function from rows in order to their edits."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = {"at": [], "place": [], "edit": [], "due": [], "fault": [], "illegal": []}
        for _, places, codes in _pieces(batches):
            start, end, before = joints.get(int(places[0]), (START, None, None))
            packed = codes.astype(np.uint8).tobytes()
            edits = (_edits_of_short if len(packed) <= 64 else edits_of)(packed, start, end)
            state = start
            for i, word in enumerate(edits):
                row = min(i, len(packed) - 1)  # insertions behind the last row belong to it
                role, fault = ROLES[packed[row] // 4], FAULTS[packed[row] % 4]
                for place, edit in enumerate(word, start=8 * (i - row)):
                    out["at"].append(int(places[row]))
                    out["place"].append(place)
                    out["edit"].append(edit)
                    state = state if edit == "D" else KEPT[state, role] if edit == "K" else DUE[state]
                    out["due"].append(NAMES[state] if edit in "RI" else None)
                    out["fault"].append(None if edit == "I" else fault)
                    out["illegal"].append(edit != "I" and before is not None and (ROLES[before // 4], role) not in SOUND)
                before = packed[row]
            if len(out["at"]) >= 1 << 16:
                yield _edit_batch(out)
                out = {name: [] for name in out}
        yield _edit_batch(out)
    return solve


EDITS = "at long, place int, edit string, due string, fault string, illegal boolean"


def _edit_batch(out: dict) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(out.values(), kinds)], list(out))


def _codes(placed: DataFrame) -> DataFrame:
    """``conversation, at, code`` in order; the code holds the role initial and the first fault."""
    blank = ~F.col("text").rlike(WORD_CHARACTER)
    whole = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    first = (placed.where(~blank).groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
             .select("at", F.lit(True).alias("first")))
    fault = F.when(blank, 1).when(F.col("first").isNull(), 2).when(~whole, 3).otherwise(0)
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES[:3])), F.substring("role", 1, 1)), F.lit(0))
    role = F.when(initial == 0, len(ROLES) - 1).otherwise(initial - 1)
    return (placed.join(first, "at", "left")
            .select(F.xxhash64("conv_id").alias("conversation"), "at", (role * len(FAULTS) + fault).cast("int").alias("code")))


def repair(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, edit, fault, illegal, at, place``: one row per edit.

    Rows are taken by ``turn``, nulls first, then role and text. ``edit`` is K, R, D or I; without
    the deleted rows, each conversation in the order of ``at, place`` is the repaired one, with
    ``role`` as corrected. ``fault`` is what is wrong with a row's text: ``blank`` without a visible
    character, ``duplicate`` if an earlier row has the same role and text, or ``truncated`` if its
    last visible character ends no sentence; the first that applies. Blank and duplicate rows
    are always deleted. ``illegal`` tells that a row's role may not follow that of the row before.

    A null role or text counts as empty, rows with a null ``conv_id`` as one conversation, and roles
    go by their first letter. An empty table gives no rows. Other columns are not read."""
    checkpoint_dir(conversations.sparkSession)
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                                F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text", "row"]  # the last parts rows that are repeated very often
    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
                     .withColumn("at", F.monotonically_increasing_id()))
    codes = _codes(placed).repartitionByRange("at").sortWithinPartitions("at").checkpoint()
    ends = "conversation long, at long, first_code long, last_code long, costs array<long>"
    joints = _joints(codes.mapInArrow(_ends, ends).collect())  # two rows for each task
    edits = codes.mapInArrow(_solve(joints), EDITS)
    own = F.col("edit") != "I"
    return edits.join(placed, "at").select(
        "conv_id", F.when(own, F.col("turn")).alias("turn"), F.coalesce("due", "role").alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"), "edit", "fault", "illegal", "at", "place")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from its edits in order; texts are hashed as they pass."""
    now, out, names = None, [], None
    for batch in batches:
        names = batch.schema
        for row in batch.to_pylist():
            if now is None or row["conv_id"] != now["conv_id"]:
                if now:
                    out.append(_finished(now))
                now = {"conv_id": row["conv_id"], "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0,
                       "audit": [], "repaired_sha256": hashlib.sha256(), "last": None, "any": False}
            _add(now, row)
        if len(out) >= 1 << 12:
            yield _report_batch(out, names)
            out = []
    if now:
        yield _report_batch([*out, _finished(now)], names)


def _add(now: dict, row: dict) -> None:
    edit, turn = row["edit"], row["turn"]
    if turn is not None:
        now["gaps"] += max(turn - now["last"] - 1, 0) if now["last"] is not None else 0
        now["last"] = turn
    if row["fault"]:
        now[row["fault"]] += 1
    now["illegal"] += row["illegal"]
    now["cost"] += COSTS[edit] + (edit != "D" and row["fault"] == "truncated")
    now["audit"].append(edit)
    if edit != "D":
        now["repaired_sha256"].update(("\n" * now["any"] + row["role"] + ":" + row["text"]).encode())
        now["any"] = True


def _finished(now: dict) -> dict:
    return {**now, "audit": "".join(now["audit"]), "repaired_sha256": now["repaired_sha256"].hexdigest()}


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _report_batch(rows: list[dict], edits: pa.Schema) -> pa.RecordBatch:
    kinds = [edits.field("conv_id"), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
    return pa.RecordBatch.from_pylist([{k: v for k, v in row.items() if k not in ("last", "any")} for row in rows], pa.schema(kinds))


def report(edits: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256`` of the edits
    that ``repair`` gives, one row per conversation.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``, ``duplicate``
    and ``truncated`` the rows with each fault, ``illegal`` the roles that may not follow the one before;
    ``audit`` is the word of all edits and ``repaired_sha256`` the hash of the repaired lines
    ``role:text``. Rows stream through in order, so a long conversation is never held whole."""
    kind = edits.schema["conv_id"].dataType.simpleString()
    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "at", "place")
            .select("conv_id", "turn", "role", "text", "edit", "fault", "illegal")
            .mapInArrow(_reports, f"conv_id {kind}, " + ", ".join(f"{name} long" for name in COUNTS) + ", audit string, repaired_sha256 string"))


def empty_report() -> dict[str, Column]:
    """What ``report`` says of a conversation without rows, by column."""
    nothing = F.sha2(F.lit(""), 256)
    return {**{name: F.lit(0).cast("long") for name in COUNTS}, "audit": F.lit(""), "repaired_sha256": nothing}
