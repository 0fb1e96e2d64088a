"""Repair conversations so that user and assistant take turns, at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn.  Faulty turns are found first: *blank* (no text), *duplicate* (role and text seen earlier in the
conversation) and *truncated* (text that doesn't end in ``.``, ``!`` or ``?``).  Then the cheapest edits are
searched:

========  =====================================================  ====
edit      meaning                                                cost
========  =====================================================  ====
Delete    leave the turn out; blank and duplicate turns must go     4
Insert    add an empty user or assistant turn                       3
Keep      leave the turn as it is                                   0
Rerole    make it a user or assistant turn                          3
========  =====================================================  ====

A truncated turn that stays costs 3 more.  The search is iterative-deepening A*: depth first, edits in
alphabetical order, under a cost bound that rises until a path fits.  Each state (turn reached, what may
follow) keeps the least cost that it is known to need, raised whenever it fails, so no state is searched twice under one
bound.  The first path that fits is the cheapest, and the alphabetically first among equally cheap ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\x0c\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE, INSERT, REROLE, SHORTENED = 4, 3, 3, 3
#: What the turns so far end in: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL = {"su", "ua", "au"}
ROLES = {USER: "user", ASSISTANT: "assistant"}


def reply(state: int) -> int:
    """The user or assistant turn that may follow."""
    return ASSISTANT if state == USER else USER


def find_faults(roles: list[str], texts: list[str]) -> list[int]:
    """Each turn's first fault."""
    seen, faults = set(), []
    for turn in zip(roles, texts):
        filled = turn[1].rstrip(SPACES)
        faults.append(BLANK if not filled else DUPLICATE if turn in seen else SOUND if filled[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return faults


def _least_costs(initials: str, faults: bytes) -> list[int]:
    """For each turn, a cost that it and those after it need at least.

    Faults cost what they must.  Beyond that, of two neighbouring turns that may not follow each other one is
    edited, or a turn is put between them; neighbours are paired so that no turn counts twice.
    """
    costs, follower, forced = [0], None, 0
    pairs, pairs_after = 0, 0  # from the next turn that may stay, and from the one after it
    for i in range(len(initials) - 1, -1, -1):
        if faults[i] in (BLANK, DUPLICATE):
            forced += DELETE
        else:
            forced += SHORTENED if faults[i] == TRUNCATED else 0
            best = pairs
            if follower is not None and initials[i] + initials[follower] not in LEGAL:
                # Deleting a truncated turn saves the cost of its staying.
                edit = DELETE - SHORTENED if TRUNCATED in (faults[i], faults[follower]) else min(INSERT, REROLE)
                best = max(best, pairs_after + edit)
            pairs, pairs_after, follower = best, pairs, i
        costs.append(forced + pairs)
    return costs[::-1]


@lru_cache(maxsize=100_000)
def cheapest_edits(initials: str, faults: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits for turns with these role initials and faults.

    Roles without a text have a space as initial.
    """
    n = len(initials)
    needs = [[cost] * 4 for cost in _least_costs(initials, faults)]
    needs[n] = [0, 2 * INSERT, INSERT, 0]  # a system turn needs a pair after it, a user turn a reply

    def edits(i: int, state: int) -> list[tuple[str, int, int, int]]:
        """``(initial, cost, next turn, next state)`` in alphabetical order."""
        out = [("I", INSERT, i, reply(state))]
        if i < n:
            out.insert(0, ("D", DELETE, i + 1, state))
            if faults[i] in (SOUND, TRUNCATED):
                more = SHORTENED if faults[i] == TRUNCATED else 0
                if (state, initials[i]) in FOLLOWS:
                    out.append(("K", more, i + 1, FOLLOWS[state, initials[i]]))
                out.append(("R", REROLE + more, i + 1, reply(state)))
        return out

    while True:
        bound = needs[0][START]
        # A frame: turn, state, budget left, edits to try, cost of the edit that led here, least cost seen to fail.
        frames = [[0, START, bound, iter(edits(0, START)), 0, 1 << 60]]
        path: list[str] = []
        while frames:
            i, state, budget, untried, paid, least = frames[-1]
            if i == n and state in (START, ASSISTANT):
                return bound, "".join(path)
            edit = next(untried, None)
            if edit is None:
                needs[i][state] = max(needs[i][state], least)
                frames.pop()
                if frames:
                    path.pop()
                    frames[-1][5] = min(frames[-1][5], paid + needs[i][state])
                continue
            name, cost, j, then = edit
            if needs[j][then] <= budget - cost:
                frames.append([j, then, budget - cost, iter(edits(j, then)), cost, 1 << 60])
                path.append(name)
            else:
                frames[-1][5] = min(least, cost + needs[j][then])


def apply_edits(audit: str, roles: list[str], texts: list[str]) -> tuple[list[str], list[str]]:
    """Roles and texts after these edits."""
    turns = zip(roles, texts)
    state, out = START, []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        state = FOLLOWS[state, role[:1]] if edit == "K" else reply(state)
        out.append((role if edit == "K" else ROLES[state], text))
    return [role for role, _ in out], [text for _, text in out]


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are taken by
    number, those without one first, equal numbers by role and text.  A missing role or text counts as a single space: such
    a role can't be kept, such a text is blank.  Repeated rows are duplicates.  No rows give no rows.

    Columns: ``conv_id``; ``gaps`` (turn numbers missing between the smallest and the largest); ``blank``, ``duplicate``
    and ``truncated`` turns; ``illegal`` (neighbours whose roles may not follow each other); ``cost``; ``audit`` (the
    edits' initials) and ``turns`` (role and text of each repaired turn).  A conversation is repaired by one
    task and has to fit in its memory.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    turn = F.col("turn").cast("long").alias("turn")
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(turn, role, text))).alias("_t"))
    numbers = F.array_compact("_t.turn")
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0))
    whole = whole.select("conv_id", gaps.cast("long").alias("gaps"), F.col("_t.role").alias("roles"), F.col("_t.text").alias("texts"))

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    turns = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
    schema = T.StructType(
        [T.StructField("conv_id", conversations.schema["conv_id"].dataType)]
        + [T.StructField(c, T.LongType()) for c in counts]
        + [T.StructField("audit", T.StringType()), T.StructField("turns", turns)]
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, offsets, new_roles, new_texts = [], [0], [], []
            for roles, texts in zip(batch.column("roles"), batch.column("texts")):
                roles, texts = roles.as_py(), texts.as_py()
                faults = find_faults(roles, texts)
                initials = "".join(r[:1] or " " for r in roles)
                cost, audit = cheapest_edits(initials, bytes(faults))
                illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
                rows.append((*map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit))
                for kept, repaired in zip((new_roles, new_texts), apply_edits(audit, roles, texts)):
                    kept += repaired
                offsets.append(len(new_roles))
            if rows:
                *numbers, audits = zip(*rows)
                repaired = pa.StructArray.from_arrays([pa.array(new_roles, pa.string()), pa.array(new_texts, pa.string())], ["role", "text"])
                columns = [batch.column("conv_id"), batch.column("gaps"), *[pa.array(c, pa.int64()) for c in numbers]]
                columns += [pa.array(audits, pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), repaired)]
                yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return whole.mapInArrow(repair, schema)
