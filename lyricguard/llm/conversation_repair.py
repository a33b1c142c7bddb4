"""Repairing the turn structure of conversations at the least cost.

A sound conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant.  Blank and repeated turns have to go;
others are kept, given another role, deleted, or missing turns are inserted.  The
edits of a conversation form a path through four states (nothing yet, after a
system, user or assistant turn).  Hirschberg's divide and conquer finds it: the
costs of reaching each state from the front and the costs from there to the end
meet in the middle, the best crossing is fixed, and both halves are solved alike.
So a conversation takes one byte per turn while it is solved, and its texts only
pass by in order, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyricguard.llm.common import map_batches, stored

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")
#: State after a turn: 1 system, 2 user, 3 assistant; 0 before the first turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 40
#: A state that costs so much more than another is on no cheapest path, as a few inserts lead from one to the other.
FAR = 64
#: Edits and their cost that end a conversation soundly from each state.
ENDINGS = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))

AUDITS = (
    "conv_id long, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
REPAIRED = "conv_id long, position long, role string, text string"


def _next(state: int) -> int:
    """The state after a user or assistant turn, whichever may follow ``state``."""
    return ASSISTANT if state == USER else USER


@cache
def moves(kind: int) -> tuple:
    """The cheapest edits that deal with one turn, as [state before][state after] -> (cost, letters).

    ``kind`` is four times the fault (0 none, else its place in ``FAULTS`` from 1)
    plus the role (0 other, else its state).  The letters are inserts (I), then
    keep, rerole or delete (K, R, D); of equal costs the first in ASCII order wins.
    """
    fault, role = divmod(kind, 4)
    table = [[(NEVER, "")] * 4 for _ in range(4)]
    for before in range(4):
        state, inserted = before, 0
        while inserted <= 2:
            options = [(DELETE, "D", state)]
            if fault not in (1, 2):
                extra = TRUNCATED if fault == 3 else 0
                options.append((REROLE + extra, "R", _next(state)))
                if role == _next(state) or role == SYSTEM and state == START:
                    options.append((extra, "K", role))
            for cost, letter, after in options:
                found = (cost + inserted * INSERT, "I" * inserted + letter)
                table[before][after] = min(table[before][after], found)
            state, inserted = _next(state), inserted + 1
    return tuple(map(tuple, table))


def _relative(costs: list[int]) -> tuple:
    """Costs less their minimum, so that few different vectors occur and steps are remembered."""
    least = min(costs)
    return tuple(cost - least if cost - least <= FAR else NEVER for cost in costs)


@cache
def forward(costs: tuple, order: tuple, kind: int, states: int = 4) -> tuple[int, tuple, tuple]:
    """The rise of the least cost with one more turn, and the relative costs and ranks of the states.

    Ranks order the states by the edits that lead there, in ASCII order.  No such
    edits start others that deal with the same turns, so ranks are enough to
    compare longer ones.  Only the first ``states`` states are entered.
    """
    table = moves(kind)
    best = [min((costs[a] + table[a][b][0], order[a], table[a][b][1]) for a in range(4)) for b in range(states)]
    best += [(NEVER, 4, "")] * (4 - states)
    ranked = sorted(range(4), key=lambda b: best[b][1:])
    return min(best)[0], _relative([b[0] for b in best]), tuple(map(ranked.index, range(4)))


@cache
def backward(costs: tuple, kind: int) -> tuple:
    """Relative costs from each state to the end with one more turn ahead."""
    return _relative([min(after[0] + cost for after, cost in zip(row, costs)) for row in moves(kind)])


def _only(state: int) -> tuple:
    return tuple(0 if s == state else NEVER for s in range(4))


def _reach(kinds: bytes, start: int, states: int = 4) -> tuple[int, tuple, tuple]:
    total, costs, order = 0, _only(start), (0, 1, 2, 3)
    for kind in kinds:
        least, costs, order = forward(costs, order, kind, states)
        total += least
    return total, costs, order


def _between(kinds: bytes, start: int, end: int) -> str:
    """The edits from state ``start`` to state ``end`` that deal with all turns."""
    if len(kinds) < 2:
        return moves(kinds[0])[start][end][1] if kinds else ""
    middle = len(kinds) // 2
    # No way leads back from user and assistant turns to the first two states.
    _, costs, order = _reach(kinds[:middle], start, 4 if end > SYSTEM else 2)
    rest = _only(end)
    for kind in reversed(kinds[middle:]):
        rest = backward(rest, kind)
    crossing = min(range(4), key=lambda s: (costs[s] + rest[s], order[s]))
    return _between(kinds[:middle], start, crossing) + _between(kinds[middle:], crossing, end)


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Least cost and its edits for the kinds of turns of a conversation; ties go to the first in ASCII order."""
    total, costs, order = _reach(kinds, START)
    end = min(range(4), key=lambda s: (costs[s] + ENDINGS[s][0], order[s]))
    return total + costs[end] + ENDINGS[end][0], _between(kinds, START, end) + ENDINGS[end][1]


def _plain(turns: DataFrame) -> DataFrame:
    """The columns used, with a digest that orders turns of equal number and role."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    return rows.withColumn("digest", F.unhex(F.sha2("text", 256)))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its gaps, faults and illegal neighbours, and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken by number, nulls first, those of equal number by role
    and text digest.  A null role or text is empty, and turns without ``conv_id``
    are one conversation.  A turn counts for its first fault only: blank, the role
    and text of an earlier turn, or an end other than ``.``, ``!`` or ``?``.
    """
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    rows = _plain(turns).select("conv_id", "turn", "role", "digest", last.alias("last"))
    # Copies of a turn are counted before they are sent.
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("last") == "", 1).when(earlier, 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    initial = F.substring("role", 1, 1)
    state = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    kinds = rows.select("conv_id", "turn", "role", "digest", (fault * 4 + state).alias("kind"), "copies")
    ordered = kinds.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    return map_batches(ordered.select("conv_id", "turn", "kind", "copies"), _audits, AUDITS)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, kinds, numbers = None, bytearray(), []

    def row() -> tuple:
        faults = [sum(kinds.count(4 * fault + role) for role in range(4)) for fault in (1, 2, 3)]
        roles = kinds.translate(bytes(kind % 4 for kind in range(256)))
        legal = sum(roles.count(pair) for pair in (b"\1\2", b"\2\3", b"\3\2"))
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        cost, audit = cheapest_edits(bytes(kinds))
        return (conversation, len(kinds), gaps, *faults, max(0, len(kinds) - 1) - legal, cost, audit)

    for batch in batches:
        done = []
        for conv_id, turn, kind, copies in zip(*(column.to_pylist() for column in batch.columns)):
            if kinds and conv_id != conversation:
                done.append(row())
                kinds, numbers = bytearray(), []
            conversation = conv_id
            # A further copy of a turn repeats it, unless it is blank.
            kinds.append(kind)
            kinds += bytes([kind if kind // 4 == 1 else 8 + kind % 4]) * (copies - 1)
            if turn is not None:
                if not numbers:
                    numbers = [turn, turn, 1]
                elif turn != numbers[1]:
                    numbers = [numbers[0], turn, numbers[2] + 1]
        if done:
            yield _batch(done, AUDITS)
    if kinds:
        yield _batch([row()], AUDITS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.record_batch([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names=names)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, numbered from 0.

    ``audits`` comes from :func:`audit_conversations` over the same turns.  All
    turns of a conversation lie in one partition, in order.  Inserted turns have
    an empty text.
    """
    rows = _plain(turns).select("*", F.lit(None).cast("string").alias("audit"))
    none = [F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes[1:-1]]
    rows = audits.select("conv_id", *none, "audit").unionByName(rows)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    return map_batches(ordered.select("conv_id", "role", "text", "audit"), _edited, REPAIRED)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
    audit, at, state, position = "", 0, START, 0
    for batch in batches:
        done = []

        def add(conv_id: int, role: str, text: str) -> None:
            nonlocal position
            done.append((conv_id, position, role, text))
            position += 1

        def insert(conv_id: int) -> None:
            nonlocal at, state
            while audit[at : at + 1] == "I":
                at, state = at + 1, _next(state)
                add(conv_id, names[state], "")

        for conv_id, role, text, edits in zip(*(column.to_pylist() for column in batch.columns)):
            if edits is not None:
                audit, at, state, position = edits, 0, START, 0
                continue
            insert(conv_id)
            letter, at = audit[at], at + 1
            if letter != "D":
                state = SYSTEM if letter == "K" and role[:1] == "s" else _next(state)
                add(conv_id, role if letter == "K" else names[state], text)
            if len(audit) - at <= 2 and not audit[at:].strip("I"):  # no turn follows
                insert(conv_id)
        if done:
            yield _batch(done, REPAIRED)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of ``role:text`` of all turns of a conversation, joined by newlines.

    ``repaired`` comes straight from :func:`repaired_turns`, whose order it uses.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, sha = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if sha:
                        done.append((conversation, sha.hexdigest()))
                    conversation, sha = conv_id, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            if done:
                yield _batch(done, schema)
        if sha:
            yield _batch([(conversation, sha.hexdigest())], schema)

    schema = "conv_id long, repaired_sha256 string"
    return map_batches(repaired, digest, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`audit_conversations` with the digest of each repaired conversation."""
    audits = stored(audit_conversations(turns), "conversation-audits")
    digests = conversation_digests(repaired_turns(turns, audits)).withColumnRenamed("conv_id", "repaired_id")
    empty = hashlib.sha256().hexdigest()
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        *audits.columns, F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256")
    )
