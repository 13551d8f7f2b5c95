"""Conversation structure repair: the cheapest edits that give each conversation its proper form.

A conversation is in form when its roles are an optional system turn followed by
user-assistant pairs, or when it is empty.  A turn is blank (no text), a duplicate (same
role and text as an earlier turn) or truncated (no closing punctuation).  Edits are Keep
(free), Rerole to user or assistant (2), Delete (3, and the only choice for blank and
duplicate turns) and Insert an empty user or assistant turn (2); a truncated turn that
stays costs 1 more.  Among the cheapest lists of edits the alphabetically first is taken.

The edits are found by divide and conquer: costs from the start and costs from the end,
one per state of the form, meet in the middle of the conversation; the best state there is
fixed and both halves are solved alone.  So memory is linear in the number of turns, a
byte each, and texts are never held: they stream past in the order of their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salecast.llm.common import checkpointed

WHITE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_STATE = (USER, USER, ASSISTANT, USER)  # when the next user or assistant turn is added
NEXT_ROLE = ("user", "user", "assistant", "user")
NEVER = 1 << 60
# What remains to be inserted when a conversation ends in each state.
ENDINGS = ("", "II", "I", "")
END_COSTS = tuple(INSERT * len(e) for e in ENDINGS)
# A turn's code: its role's initial, plus 4 if truncated or 8 if it must go.
INITIALS = "uas"
OTHER = 3
# Conversations up to this many turns are remembered by their codes, as many look alike.
REMEMBERED_TURNS = 32


def _keeps(state: int, role: int) -> int | None:
    """State after keeping a turn, or None if its role doesn't fit."""
    if role == 2:
        return SYSTEM if state == START else None
    if role == 0:
        return USER if state != USER else None
    return ASSISTANT if role == 1 and state == USER else None


def _steps(code: int) -> list[list[tuple[str, int, int]]]:
    """For each state the ways to get past a turn: edits, cost and new state."""
    out = []
    for state in range(4):
        ways = []
        for inserted in range(3):  # a third one would only repeat a state
            edits, cost = "I" * inserted, INSERT * inserted
            ways.append((edits + "D", cost + DELETE, state))
            if code < 8:
                stay = cost + (TRUNCATED if code >= 4 else 0)
                kept = _keeps(state, code % 4)
                if kept is not None:
                    ways.append((edits + "K", stay, kept))
                ways.append((edits + "R", stay + REROLE, NEXT_STATE[state]))
            state = NEXT_STATE[state]
        out.append(ways)
    return out


STEPS = [_steps(code) for code in range(12)]


def _forward(codes: bytes, start: int) -> dict[int, tuple[int, int]]:
    """Least cost to reach each state, and the rank of its edits in the alphabet.

    Edits up to a turn end with that turn's own edit, so none is the beginning of another
    and ranks carry over to whatever follows.
    """
    reached = {start: (0, 0)}
    for code in codes:
        best: dict[int, tuple[int, int, str]] = {}
        for state, (cost, rank) in reached.items():
            for edits, more, after in STEPS[code][state]:
                way = (cost + more, rank, edits)
                if after not in best or way < best[after]:
                    best[after] = way
        order = sorted(best, key=lambda s: best[s][1:])
        reached = {s: (best[s][0], rank) for rank, s in enumerate(order)}
    return reached


def _backward(codes: bytes, end: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state to the end, given the costs of ending in each state."""
    for code in reversed(codes):
        end = tuple(min(more + end[after] for _, more, after in ways) for ways in STEPS[code])
    return end


def _edits(codes: bytes, start: int, end: tuple[int, ...]) -> tuple[list[str], int]:
    """The cheapest, alphabetically first edits from a state to the end, and the last state."""
    if not codes:
        return [], start
    if len(codes) == 1:
        edits, _, after = min(STEPS[codes[0]][start], key=lambda way: (way[1] + end[way[2]], way[0]))
        return [edits], after
    middle = len(codes) // 2
    left, right = codes[:middle], codes[middle:]
    after = _backward(right, end)
    reached = _forward(left, start)
    crossing = min(reached, key=lambda s: (reached[s][0] + after[s], reached[s][1]))
    only = tuple(0 if s == crossing else NEVER for s in range(4))
    first, _ = _edits(left, start, only)
    last, state = _edits(right, crossing, end)
    return first + last, state


def cheapest_edits(codes: bytes) -> tuple[str, int]:
    """The edits' initials in order, and their cost."""
    edits, state = _edits(codes, START, END_COSTS)
    return "".join(edits) + ENDINGS[state], _backward(codes, END_COSTS)[START]


_remembered_edits = lru_cache(maxsize=100_000)(cheapest_edits)


def _by_conversation(batches: Iterator[pa.RecordBatch], columns: list[str]):
    """(conversation, iterator of its rows) over rows sorted by conversation."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    return groupby(rows, key=lambda row: row[0])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096,
                max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    waiting, held = [], 0

    def batch():
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*waiting), schema)], schema=schema)

    for row in rows:
        waiting.append(row)
        held += sum(len(v) for v in row if isinstance(v, str))
        if len(waiting) >= size or held >= max_bytes:
            yield batch()
            waiting, held = [], 0
    if waiting:
        yield batch()


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for conversation, turns in _by_conversation(batches, ["id", "code"]):
            codes = bytes(code for _, code in turns)
            audit, cost = (_remembered_edits if len(codes) <= REMEMBERED_TURNS else cheapest_edits)(codes)
            initials = [code % 4 for code in codes]
            legal = {(2, 0), (0, 1), (1, 0)}  # su, ua, au
            illegal = sum(pair not in legal for pair in zip(initials, initials[1:]))
            yield conversation, audit, cost, illegal

    return _in_batches(rows(), pa.schema([("id", pa.int64()), ("audit", pa.string()), ("cost", pa.int64()),
                                          ("illegal", pa.int64())]))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, its first row, to the turns that follow."""
    def rows():
        for conversation, turns in _by_conversation(batches, ["id", "role", "text", "audit"]):
            audit = next(turns)[3]
            state, place = START, 0
            for edit in audit:
                role, text = NEXT_ROLE[state], ""
                if edit != "I":
                    _, old_role, text, _ = next(turns)
                    if edit == "D":
                        continue
                    if edit == "K":
                        role = old_role
                state = SYSTEM if role.startswith("s") else NEXT_STATE[state]
                yield conversation, place, role, text, edit
                place += 1

    return _in_batches(rows(), pa.schema([("id", pa.int64()), ("place", pa.int64()), ("role", pa.string()),
                                          ("text", pa.string()), ("edit", pa.string())]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for conversation, turns in _by_conversation(batches, ["id", "role", "text"]):
            digest = hashlib.sha256()
            for place, (_, role, text) in enumerate(turns):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conversation, digest.hexdigest()

    return _in_batches(rows(), pa.schema([("id", pa.int64()), ("repaired_sha256", pa.string())]))


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, its turns in order; Spark sorts on disk if need be."""
    return turns.repartition("id").sortWithinPartitions("id", *first, "turn", "role", "text", "again")


def coded_turns(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Every turn with its first fault and its code; null roles and texts count as one space."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_column, text_column))
    turns = conversations.select(F.col(id_column).cast("long").alias("id"),
                                 F.col(turn_column).cast("long").alias("turn"),
                                 role.alias("role"), text.alias("text"))
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    last = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    fault = (F.when(last == "", "blank").when(F.col("again"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    initial = F.position(F.substring("role", 1, 1), F.lit(INITIALS)) - 1
    code = (F.when((F.col("role") == "") | (initial < 0), OTHER).otherwise(initial)
            + F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0))
    return (turns.withColumn("again", F.row_number().over(same) > 1)
            .withColumn("fault", fault).withColumn("code", code.cast("int")))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: gaps, faults, illegal neighbours, and the cheapest edits with their cost."""
    def count(fault: str) -> Column:
        return F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)

    by_turn = turns.groupBy("id", "turn").agg(*[count(f) for f in ("blank", "duplicate", "truncated")])
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    counted = by_turn.groupBy("id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *[
        F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    edits = _in_order(turns).select("id", "code").mapInArrow(
        _audits, "id long, audit string, cost long, illegal long")
    return counted.join(edits, "id")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations, turn by turn and in order: place, role, text and the edit made."""
    header = audits.select("id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                           F.lit("").alias("text"), F.lit(False).alias("again"), "audit")
    rows = turns.select("id", "turn", "role", "text", "again", F.lit(None).cast("string").alias("audit"))
    return (_in_order(header.unionByName(rows).withColumn("is_turn", F.col("audit").isNull()), "is_turn")
            .select("id", "role", "text", "audit")
            .mapInArrow(_repaired, "id long, place long, role string, text string, edit string"))


def repair_conversations(conversations: DataFrame, **columns: str) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of every conversation.

    Turns go by number, nulls first, then by role and text.  Repeated rows are duplicates;
    other columns are ignored.  An empty table gives an empty result.  One row each:
    conv_id, gaps in the turn numbers, blank, duplicate, truncated, illegal (neighbours
    whose roles don't follow each other), cost, audit and repaired_sha256, the SHA-256 of
    the repaired ``role:text`` lines.
    """
    turns = checkpointed(coded_turns(conversations, **columns))
    audits = checkpointed(audit_conversations(turns))
    digests = repaired_turns(turns, audits).mapInArrow(_digests, "id long, repaired_sha256 string")
    empty = F.lit(hashlib.sha256().hexdigest())
    return audits.join(digests, "id", "left").select(
        F.col("id").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
