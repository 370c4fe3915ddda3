"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user
and assistant turns that alternate, from the user's first to the assistant's
last.  Turns may be kept, deleted, given another role, or inserted without
text; blank turns and turns that repeat an earlier one must go, and keeping a
turn that breaks off costs extra.

The turns of a conversation are sorted inside one task and streamed through
Python twice.  The first pass runs from the last turn to the first and carries
what the rest of the conversation costs after each possible role.  It notes
the best edit for each of these roles beside every turn, four letters that
lead the second pass from the first turn to the last.  Neither pass holds a
conversation in memory: the notes travel with the rows, so Spark's sort spills
them to disk when a conversation is huge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order in which ties are settled
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
BROKEN_OFF = 3  # added for a turn that stays although it breaks off
ROLES = {"u": "user", "a": "assistant"}
# Initial of the last role so far (none at first) and of the role that comes next.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_PLACE = {initial: place for place, initial in enumerate(NEXT)}
_AT_END = (0, 6, 3, 0)  # a system turn lacks two turns, a user turn one
LARGEST = 2**63 - 1
_SPACE = r"\x20\x09-\x0D"
_SOUND_PAIRS = ["su", "ua", "au"]


@cache
def _step(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[int, tuple[int, ...], str]:
    """What a turn and the rest cost after each role, and the first edit for each.

    ``after`` are the costs once the turn is dealt with.  Costs are returned
    as a common part and the remainders, of which there are only a few, so
    nearly every turn is answered from the cache.
    """
    choices = []
    for last, following in NEXT.items():
        options = {DELETE: COST[DELETE] + after[_PLACE[last]]}
        if fault not in ("blank", "duplicate"):
            extra = BROKEN_OFF if fault == "truncated" else 0
            options[REROLE] = COST[REROLE] + extra + after[_PLACE[following]]
            if initial == following or (initial == "s" and last == ""):
                options[KEEP] = extra + after[_PLACE[initial]]
        choices.append(options)
    for _ in NEXT:  # insertions lead from role to role before the turn
        for last, following in NEXT.items():
            choices[_PLACE[last]][INSERT] = COST[INSERT] + min(choices[_PLACE[following]].values())
    costs = [min(options.values()) for options in choices]
    edits = "".join(min(edit for edit in options if options[edit] == cost) for options, cost in zip(choices, costs))
    return min(costs), tuple(cost - min(costs) for cost in costs), edits


def _rows(batches: Iterator[pd.DataFrame], *names: str) -> Iterator[Iterator[tuple]]:
    """The named columns of each batch row by row, with None for nulls."""
    for batch in batches:
        columns = batch[[*names]].astype(object)
        yield columns.where(columns.notna(), None).itertuples(index=False, name=None)


def _with_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``edits`` to turns that come from last to first."""
    conversation, after = None, _AT_END
    for batch in batches:
        noted = []
        for own, initial, fault in next(_rows([batch], "conversation", "initial", "fault")):
            if own != conversation:
                conversation, after = own, _AT_END
            _, after, edits = _step(after, initial, fault)
            noted.append(edits)
        yield batch.assign(edits=noted)


def judged_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", text_column: str = "text") -> DataFrame:
    """``conversation, turn, role, text, copy, initial, fault, edits`` in order within tasks.

    ``conversation`` and ``turn`` are spelled as strings.

    ``fault`` is the first that applies: ``blank``, ``duplicate`` (role and
    text came earlier), ``truncated`` (ends without ``.``, ``!`` or ``?``).
    Turns without a number come first, and turns of one number are ordered
    by role and text.  A null role or text counts as one space.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = (turns.select(F.col(id_column).cast("long").alias("conversation"), F.col(turn_column).cast("long").alias("turn"),
                         filled(role_column).alias("role"), filled(text_column).alias("text"))
            .repartition("conversation"))
    # partitions already hold whole conversations, so this sorts but doesn't shuffle
    same = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated"))
    order = [F.col("conversation").cast("long"), F.col("turn").cast("long"), *map(F.col, ("role", "text", "copy"))]
    rows = (rows.withColumn("copy", F.row_number().over(same)).withColumn("initial", F.substring("role", 1, 1))
            .withColumn("fault", fault).sortWithinPartitions(*[column.desc() for column in order])
            # pandas would turn whole numbers beside nulls into fractions
            .withColumns({name: F.col(name).cast("string") for name in ("conversation", "turn")}))
    return (rows.mapInPandas(_with_edits, ", ".join(f"{name} {kind}" for name, kind in rows.dtypes) + ", edits string")
            .sortWithinPartitions(*order))


class _Walk:
    """The way through one conversation from its first turn to its last."""

    def __init__(self):
        self.last = ""

    def inserted(self) -> str:
        """Insert the role that comes next."""
        self.last = NEXT[self.last]
        return ROLES[self.last]

    def turn(self, edits: str, role: str) -> Iterator[tuple[str, str]]:
        """The edits at a turn with their roles; the last edit is the turn's own."""
        while (edit := edits[_PLACE[self.last]]) == INSERT:
            yield INSERT, self.inserted()
        if edit == REROLE:
            role = self.inserted()
        elif edit == KEEP:
            self.last = role[0]
        yield edit, role

    def end(self) -> Iterator[tuple[str, str]]:
        while _AT_END[_PLACE[self.last]]:
            yield INSERT, self.inserted()


def repaired_turns(turns: DataFrame, **columns: str) -> DataFrame:
    """The turns of every conversation after repair: ``conversation, position, role, text, edit, turn``.

    Positions count from 0.  ``turn`` is null for inserted turns.  A
    conversation of which nothing stays has no rows.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, way, rows = None, _Walk(), []

        def put(edit: str, role: str, text: str = "", turn: str | None = None) -> None:
            nonlocal position
            if edit != DELETE:
                rows.append((conversation, position, role, text, edit, turn))
                position += 1

        position = 0
        for turns_read in _rows(batches, "conversation", "turn", "role", "text", "edits"):
            for own, turn, role, text, edits in turns_read:
                if own != conversation:
                    for inserted in way.end():
                        put(*inserted)
                    conversation, way, position = own, _Walk(), 0
                *before, (edit, given) = way.turn(edits, role)
                for inserted in before:
                    put(*inserted)
                put(edit, given, text, turn)
            yield pd.DataFrame(rows, columns=_TURNS)
            rows.clear()
        for inserted in way.end():
            put(*inserted)
        yield pd.DataFrame(rows, columns=_TURNS)

    return (judged_turns(turns, **columns)
            .mapInPandas(walk, "conversation string, position long, role string, text string, edit string, turn string")
            .withColumns({name: F.col(name).cast("long") for name in ("conversation", "turn")}))


_TURNS = ["conversation", "position", "role", "text", "edit", "turn"]
_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class _Report:
    """What was wrong with one conversation and how it was repaired."""

    def __init__(self, conversation: str | None):
        self.conversation = conversation
        self.way = _Walk()
        self.first = self.turn = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.before: str | None = None
        self.audit: list[str] = []
        self.digest, self.joint = hashlib.sha256(), b""

    def put(self, edit: str, role: str, text: str = "") -> None:
        self.audit.append(edit)
        self.cost += COST[edit]
        if edit != DELETE:
            self.digest.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"

    def add(self, turn: str | None, role: str, text: str, initial: str, fault: str | None, edits: str) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn = turn
            self.numbers += 1
        self.illegal += self.before is not None and self.before + initial not in _SOUND_PAIRS
        self.before = initial
        if fault:
            self.faults[fault] += 1
        *before, (edit, given) = self.way.turn(edits, role)
        for inserted in before:
            self.put(*inserted)
        self.put(edit, given, text)
        self.cost += BROKEN_OFF * (fault == "truncated" and edit != DELETE)

    def row(self) -> tuple:
        for inserted in self.way.end():
            self.put(*inserted)
        gaps = int(self.turn) - int(self.first) + 1 - self.numbers if self.numbers else 0
        return (self.conversation, min(gaps, LARGEST), *self.faults.values(), self.illegal, self.cost,
                "".join(self.audit), self.digest.hexdigest())


def repair_reports(turns: DataFrame, **columns: str) -> DataFrame:
    """One row per conversation with its faults and its repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, and ``illegal`` neighbouring
    roles that can't follow each other.  ``audit`` spells the cheapest edits
    in order (D, I, K, R; the first in the alphabet among equals), ``cost``
    is their cost, and ``repaired_sha256`` the digest of the repaired
    ``role:text`` lines.  A null id is a conversation of its own.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        report, done = None, []
        for turns_read in _rows(batches, "conversation", "turn", "role", "text", "initial", "fault", "edits"):
            for own, *turn in turns_read:
                if report is None or own != report.conversation:
                    if report:
                        done.append(report.row())
                    report = _Report(own)
                report.add(*turn)
            yield pd.DataFrame(done, columns=names)
            done.clear()
        if report:
            yield pd.DataFrame([report.row()], columns=names)

    names = ["conversation", *_REPORT, "audit", "repaired_sha256"]
    counts = ", ".join(f"{name} long" for name in _REPORT)
    return (judged_turns(turns, **columns)
            .mapInPandas(walk, f"conversation string, {counts}, audit string, repaired_sha256 string")
            .withColumn("conversation", F.col("conversation").cast("long")))
