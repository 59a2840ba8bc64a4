"""Finding the cheapest repair of each conversation's turns, by lightest derivations.

A sound conversation has an optional system turn and then user and assistant
turns by turns. What is known about a repair is an item: so many turns are
dealt with, and the repaired conversation so far ends in a certain role. Each
edit is a deduction from one item to another that adds to its weight: a cost
and an audit, the initials of the edits in order. Weights only grow, and keep
their order when both grow alike, so an agenda that always finalises the
lightest item first finds the best repair as soon as it finalises an accepted
end; among equally cheap repairs that is the first in alphabetical order.

Conversations of any length stream through a task in short segments. Between
segments only the best repair for each possible ending is carried along, with
a running digest of its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
ENDINGS = ".!?"
#: Initials of roles that may come next, by the initial that came last ("" at the start).
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Last initials of a sound conversation.
ACCEPTED = ("", "a")
LEGAL = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that breaks off adds to the cost unless it is deleted.
BROKEN_OFF = 5
#: Turns that are repaired at once.
SEGMENT = 32

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@lru_cache(maxsize=1 << 17)
def lightest(turns: str, last: str, final: bool) -> dict[str, tuple[int, str]]:
    """The cheapest repairs of some turns after a turn with initial ``last``: their cost and audit by the initial they end in.

    ``turns`` has a letter for each turn: its role's initial, in upper case if
    it breaks off, or "-" if it has to go. If these are the ``final`` turns,
    only the best sound repair is returned.
    """
    agenda = [(0, "", 0, last)]
    done, ends = set(), {}
    while agenda:
        cost, audit, place, last = heappop(agenda)
        if (place, last) in done:
            continue
        done.add((place, last))
        if place == len(turns) and (not final or last in ACCEPTED):
            ends[last] = cost, audit
            if final:
                break

        def deduce(edit: str, last: str, more: int = 0) -> None:
            heappush(agenda, (cost + COST[edit] + more, audit + edit, place + (edit != INSERT), last))

        turn = turns[place : place + 1]
        if turn:
            deduce(DELETE, last)
        for role in FOLLOWS[last]:
            if role in ROLES:
                deduce(INSERT, role)
            if turn and turn != "-":
                more = BROKEN_OFF if turn.isupper() else 0
                if role == turn.lower():
                    deduce(KEEP, role, more)
                elif role in ROLES:
                    deduce(REROLE, role, more)
    return ends


def edited(turns: Iterator[tuple[str, str]], audit: str, last: str) -> Iterator[tuple[str, str]]:
    """The roles and texts that remain when the edits of an audit are made, after a turn with initial ``last``."""
    for edit in audit:
        role, text = next(turns) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES[FOLLOWS[last][-1]]
        last = role[0]
        yield role, text


@dataclass
class Conversation:
    """One conversation while its turns come in."""

    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    turns: list[int] = field(default_factory=list)  # the smallest, the latest, and how many different ones
    before: str | None = None
    seen: set[bytes] = field(default_factory=set)
    waiting: list[tuple[str, str, str]] = field(default_factory=list)
    repairs: dict = field(default_factory=lambda: {"": (0, "", hashlib.sha256())})

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            first, latest, count = self.turns or (turn, None, 0)
            self.turns = [first, turn, count + (turn != latest)]
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in LEGAL
        self.before = initial
        body = text.rstrip(WHITE)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        letter = initial if initial and initial in "sua" else "x"
        if not body:
            self.blank, letter = self.blank + 1, "-"
        elif digest in self.seen:
            self.duplicate, letter = self.duplicate + 1, "-"
        elif body[-1] not in ENDINGS:
            self.truncated, letter = self.truncated + 1, letter.upper()
        self.seen.add(digest)
        self.waiting.append((letter, role, text))
        if len(self.waiting) > SEGMENT:
            self.repair(SEGMENT)

    def repair(self, size: int, final: bool = False) -> None:
        """Carry the best repairs on over the next ``size`` turns."""
        part, self.waiting = self.waiting[:size], self.waiting[size:]
        letters, best = "".join(letter for letter, _, _ in part), {}
        for before, (cost, audit, _) in self.repairs.items():
            for last, (more, edits) in lightest(letters, before, final).items():
                found = cost + more, audit + edits, before, edits
                best[last] = min(best.get(last, found), found)
        repairs = {}
        for last, (cost, audit, before, edits) in best.items():
            _, begun, digest = self.repairs[before]
            digest = digest.copy()
            first = not begun.strip(DELETE)
            for role, text in edited(((role, text) for _, role, text in part), edits, before):
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
            repairs[last] = cost, audit, digest
        self.repairs = repairs

    def report(self) -> tuple:
        self.repair(len(self.waiting), final=True)
        cost, audit, digest = min(self.repairs.values(), key=lambda found: found[:2])
        first, latest, count = self.turns or (0, -1, 0)
        return latest - first + 1 - count, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit, digest.hexdigest()


def in_order(turns: DataFrame, firsts: DataFrame) -> DataFrame:
    """Each conversation's turns in one partition, in order, after its row of ``firsts`` (conv_id, text)."""
    rows = turns.select("conv_id", F.lit(True).alias("said"), F.col("turn").cast("long"), "role", "text")
    heads = firsts.select("conv_id", F.lit(False), F.lit(None).cast("long"), F.lit(None).cast("string"), "text")
    return rows.union(heads).repartition("conv_id").sortWithinPartitions("conv_id", "said", F.asc_nulls_first("turn"), "role", "text")


def review(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults and the cheapest repair of each conversation, from its turns (conv_id, turn, role, text).

    Turns are taken by ``turn``, nulls first, equal ones by role and text. Each
    turn has at most one fault: it is blank, repeats an earlier one's role and
    text, or breaks off without an ending. ``gaps`` counts the numbers missing
    between turns, ``illegal`` the neighbours whose roles don't follow each
    other. A repair keeps turns, gives them the role of a user or assistant,
    deletes them (blank and repeated ones always) or inserts empty ones.
    ``repaired_sha256`` is the digest of its lines ``role:text``. A null text
    is blank; a null role is none of the known ones. A null conv_id is a
    conversation like others. Ids in ``conversations`` without any turns get a
    row of zeros. A task holds 16 bytes for each turn of one conversation, and
    its audit, but never all of its text.
    """
    names = (conversations or turns).select("conv_id", F.lit(None).cast("string").alias("text")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, name = None, None
        for batch in batches:
            names, reports = [], []
            for conv_id, said, turn, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if open_ is None or conv_id != name:
                    if open_:
                        names.append(name)
                        reports.append(open_.report())
                    open_, name = Conversation(), conv_id
                if said:
                    open_.add(turn, role or "", text or "")
            yield table(names, reports)
        if open_:
            yield table([name], [open_.report()])

    def table(names: list, reports: list[tuple]) -> pa.RecordBatch:
        columns = [names, *(zip(*reports, strict=True) if reports else [[]] * len(kinds[1:]))]
        return pa.record_batch([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], schema.split())

    key = turns.schema["conv_id"].dataType.simpleString()
    kinds = [pa.string() if key == "string" else pa.int64(), *[pa.int64()] * 6, pa.string(), pa.string()]
    schema = "conv_id " + " ".join(column.split()[0] for column in REPORT.split(", "))
    return in_order(turns, names).mapInArrow(run, f"conv_id {'string' if key == 'string' else 'long'}, {REPORT}")


def repaired_turns(turns: DataFrame, reviewed: DataFrame) -> DataFrame:
    """The repaired conversations themselves: conv_id, turn (numbered from 0), role, text, from the turns and their review."""
    heads = reviewed.select("conv_id", F.col("audit").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        out = []
        for name, said, _, _, audit in rows:
            if said:
                continue  # a turn whose conversation has no review
            pairs = ((role or "", text or "") for _, _, _, role, text in rows)
            for place, (role, text) in enumerate(edited(pairs, audit, "")):
                out.append((name, place, role, text))
                if len(out) == 1000:
                    yield table(out)
                    out = []
        yield table(out)

    def table(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.record_batch([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], ["conv_id", "turn", "role", "text"])

    key = turns.schema["conv_id"].dataType.simpleString()
    kinds = [pa.string() if key == "string" else pa.int64(), pa.int64(), pa.string(), pa.string()]
    return in_order(turns, heads).mapInArrow(run, f"conv_id {'string' if key == 'string' else 'long'}, turn long, role string, text string")
