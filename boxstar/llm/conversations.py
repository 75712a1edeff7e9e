"""Repair of conversations whose turns are missing, damaged or in the wrong order.

A conversation should be an optional system turn followed by pairs of user and
assistant turns. The cheapest edits that make it one are found as a lightest
derivation. An item says which roles are allowed next once some rows are edited;
keeping, deleting or relabelling the next row, or inserting a turn, derives
another item from it. An item weighs ``(cost, audit)``, the audit being the
initials of the edits so far. Every rule only adds to both and keeps their order,
so the lightest item on the agenda is final when it is popped, and the search
ends with the first goal.

Rows reach the search in order and in blocks. A conversation of any length is
repaired in one pass: between blocks only the lightest item for each role stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from os.path import commonprefix
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxstar.session import materialize

#: What may follow nothing, a system, a user and an assistant turn, by initials.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: The turns a conversation may end with.
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Costs of the edits; a truncated row costs more unless it is deleted.
COSTS = {"K": 0, "R": 3, "I": 3, "D": 4}
TRUNCATED = 3
#: Rows repaired together.
BLOCK = 64
#: White space at the ends of a text, and the marks that a whole text ends with.
SPACES, STOPS = " \t\n\x0b\x0c\r", ".!?"

Item = tuple[int, str]  # cost and audit


@lru_cache(maxsize=100_000)
def lightest_repairs(rows: str, entry: str, last: bool) -> dict[str, Item]:
    """The lightest repair of ``rows`` after a turn ``entry``, by the last turn's initial.

    ``rows`` has two characters for each row: its role's initial, and ``x`` if it
    must go, ``t`` if it is truncated, else a space. If the rows are the ``last``
    of a conversation, only its lightest end is returned.
    """
    n, final, found = len(rows) // 2, set(), {}
    agenda = [(0, "", 0, entry)]
    while agenda:
        cost, audit, done, turn = heappop(agenda)
        if (done, turn) in final:
            continue
        final.add((done, turn))
        if done == n and (not last or turn in ENDS):
            found[turn] = cost, audit
            if last:
                break
        expected = NEXT[turn][-1]
        heappush(agenda, (cost + COSTS["I"], audit + "I", done, expected))
        if done < n:
            role, fault = rows[2 * done:2 * done + 2]
            heappush(agenda, (cost + COSTS["D"], audit + "D", done + 1, turn))
            if fault != "x":
                more = TRUNCATED if fault == "t" else 0
                heappush(agenda, (cost + COSTS["R"] + more, audit + "R", done + 1, expected))
                if role in NEXT[turn]:
                    heappush(agenda, (cost + COSTS["K"] + more, audit + "K", done + 1, role))
    return found


class Repair:
    """One conversation, taken up row by row in order."""

    def __init__(self, key: Any):
        self.key = key
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first = self.turn = None
        self.turns = 0
        self.row = self.role = None
        self.signs: list[str] = []
        self.texts: list[tuple[str, str]] = []
        self.settled: list[str] = []
        #: For each last turn: cost, audit since all agreed, digest and text separator.
        self.ends = {"": (0, "", sha256(), "")}

    def add(self, turn: int | None, role: str, text: str, fault: str, again: bool) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn = turn
            self.turns += 1
        again = again or self.row == (turn, role, text)
        self.row = turn, role, text
        fault = "blank" if fault == "blank" else "duplicate" if again else fault
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        initial = role[:1]
        if self.role is not None and self.role + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = initial
        self.signs.append((initial or " ") + {"": " ", "truncated": "t"}.get(fault, "x"))
        self.texts.append((role, text))
        if len(self.signs) == BLOCK:
            self.settle(last=False)

    def settle(self, last: bool) -> None:
        """Extend the lightest repairs by the rows since the last call."""
        rows, best = "".join(self.signs), {}
        for entry, (cost, audit, *_) in self.ends.items():
            for end, (more, edits) in lightest_repairs(rows, entry, last).items():
                whole = cost + more, audit + edits
                if end not in best or whole < best[end][:2]:
                    best[end] = *whole, entry, edits
        if last:  # the goal is the lightest of all ends
            end = min(best, key=lambda e: best[e][:2])
            best = {end: best[end]}
        shared = commonprefix([b[1] for b in best.values()])
        self.settled.append(shared)
        self.ends = {end: (cost, audit[len(shared):], *self.repaired(entry, edits))
                     for end, (cost, audit, entry, edits) in best.items()}
        self.signs, self.texts = [], []

    def repaired(self, entry: str, edits: str):
        """The digest of the repaired rows after ``edits`` to the rows since the last call."""
        digest, separator = self.ends[entry][2].copy(), self.ends[entry][3]
        rows, turn = iter(self.texts), entry
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(rows)
            if edit == "D":
                continue
            turn = role[:1] if edit == "K" else NEXT[turn][-1]
            role = role if edit == "K" else ROLES[turn]
            digest.update(f"{separator}{role}:{text}".encode("utf-8", "surrogatepass"))
            separator = "\n"
        return digest, separator

    def result(self) -> tuple:
        self.settle(last=True)
        (cost, audit, digest, _), = self.ends.values()
        gaps = 0 if self.turn is None else self.turn - self.first + 1 - self.turns
        return (self.key, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost,
                "".join([*self.settled, audit]), digest.hexdigest())


COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _repairs(key_type: pa.DataType):
    def frame(done: list[tuple]) -> pa.RecordBatch:
        types = [key_type, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=COLUMNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for key, turn, role, text, fault, again in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or key != current.key:
                    if current is not None:
                        done.append(current.result())
                    current = Repair(key)
                if fault is not None:
                    current.add(turn, role, text, fault, again)
            if done:
                yield frame(done)
                done = []
        if current is not None:
            yield frame([current.result()])
    return run


def row_fault(text: Column) -> Column:
    """``blank`` (nothing but white space), ``truncated`` (doesn't end with a stop) or an empty string."""
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    return F.when(end == "", "blank").when(F.instr(F.lit(STOPS), end) > 0, "").otherwise("truncated")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its faults and its cheapest repair.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``, and may have a
    boolean ``dropped``: such rows are missing, but their conversation is
    reported. Rows count in the order of their turn (nulls first), role and text.
    A null role or text is taken as a space, null ids are one conversation, and
    other columns are ignored.

    ``blank``, ``duplicate`` (role and text of an earlier row) and ``truncated``
    count the rows by their first fault, ``gaps`` the turns that are missing and
    ``illegal`` the neighbours whose roles don't follow each other. ``audit``
    lists the edits (Delete, Insert, Keep, Relabel), ``cost`` adds them up, and
    ``repaired_sha256`` is the digest of the repaired lines ``role:text``.

    A digest needs its conversation's rows one after the other, so each
    conversation is read by one task, as a sorted stream that is never held.
    """
    dropped = F.coalesce(F.col("dropped"), F.lit(False)) if "dropped" in rows.columns else F.lit(False)
    turns = rows.select(
        "conv_id", F.when(~dropped, F.col("turn").cast("long")).alias("turn"),
        *(F.when(~dropped, F.coalesce(c, F.lit(" "))).alias(c) for c in ("role", "text")))
    turns = turns.withColumn("fault", F.when(F.col("text").isNotNull(), row_fault(F.col("text"))))
    # Equal rows of one turn are neighbours later; only repeats in other turns need a search.
    order = F.coalesce("turn", F.lit(-2**63))
    said = F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256))
    firsts = (turns.where("fault != 'blank'").groupBy(F.col("conv_id").alias("of"), said.alias("said"))
              .agg(F.min(order).alias("first"), F.max(order).alias("latest")).where("first < latest"))
    firsts = materialize(firsts.drop("latest"), "repeated-turns")
    marked = turns.join(firsts, F.col("conv_id").eqNullSafe(F.col("of")) & (said == F.col("said")), "left")
    key = rows.schema["conv_id"].dataType
    return (marked.select("conv_id", "turn", "role", "text", "fault",
                          F.coalesce(order > F.col("first"), F.lit(False)).alias("again"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_repairs(pa.string() if key.simpleString() == "string" else pa.int64()),
                        f"conv_id {key.simpleString()}, gaps long, blank long, duplicate long, truncated long, "
                        "illegal long, cost long, audit string, repaired_sha256 string"))
