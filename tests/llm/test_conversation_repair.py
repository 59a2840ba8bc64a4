"""Cheapest repairs against a search through all edits; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from retail_marts.llm import conversation_repair as repair

COLUMNS = "conv_id long, turn long, role string, text string"


def by_trial(letters):
    """The cheapest edits by trying all of them with at most one insertion, as deleting every turn is cheaper than two."""
    best = None
    choices = [("D",) if x == "-" else ("D", "K", "Ru", "Ra") for x in letters]
    for edits in itertools.product(*choices):
        for inserted in range(2):
            for places in itertools.combinations_with_replacement(range(len(letters) + 1), inserted):
                for kinds in itertools.product("ua", repeat=inserted):
                    cost, audit, roles = 5 * inserted, "", ""
                    for k in range(len(letters) + 1):
                        for place, kind in zip(places, kinds):
                            if place == k:
                                audit, roles = audit + "I", roles + kind
                        if k < len(letters):
                            edit = edits[k]
                            cost += {"D": 2, "K": 0, "R": 1}[edit[0]] + 5 * (edit != "D" and letters[k].isupper())
                            audit += edit[0]
                            roles += "" if edit == "D" else edit[1:] or letters[k].lower()
                    if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                        best = cost, audit
    return best


def test_every_short_conversation_has_its_cheapest_repair():
    for size in range(4):
        for letters in itertools.product("suaxUA-", repeat=size):
            assert min(repair.lightest("".join(letters), "", True).values()) == by_trial("".join(letters))


def plain(turns):
    """The report of one conversation, with its repair over all turns at once."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    counts, letters, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, "", set()
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        letter = role[0] if role[:1] in ("s", "u", "a") else "x"
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        if fault:
            counts[fault] += 1
    numbers = {t for t, _, _ in turns if t is not None}
    cost, audit = min(repair.lightest(letters, "", True).values())
    kept = "\n".join(f"{role}:{text}" for role, text in repair.edited(((r, t) for _, r, t in turns), audit, ""))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256(kept.encode()).hexdigest()


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 9) if conv else 500):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.2 else ("user", "assistant")[turn % 2]
            text = f"{rng.choice('abc')}{turn // 2}{rng.choice(['.', '!', '?', '', ' . '])}"
            rows.append((conv, rng.choice([turn, turn, turn, None, turn + 3]), rng.choice([role] * 9 + ["system", "tool", ""]), rng.choice([text] * 9 + ["", "\n "])))
    return rows


def test_reports_and_repaired_turns(spark, turns):
    frame = spark.createDataFrame(turns, COLUMNS).selectExpr("*", "1 AS said", "2 AS cost").repartition(7)
    names = spark.createDataFrame([(0,), (77,)], "conv_id long")
    reviewed = repair.review(frame, frame.select("conv_id").union(names))
    found = {r.conv_id: tuple(r)[1:] for r in reviewed.collect()}
    expected = {conv: plain([t[1:] for t in turns if t[0] == conv]) for conv in range(60)}
    assert found == expected | {77: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    lines = {}
    for r in repair.repaired_turns(frame, reviewed).orderBy("conv_id", "turn").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
        assert r.turn == len(lines[r.conv_id]) - 1
    assert all(hashlib.sha256("\n".join(lines.get(c, [])).encode()).hexdigest() == r[-1] for c, r in found.items())


def test_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Hi."), (None, 2, None, "Yes.")], COLUMNS)
    (found,) = repair.review(rows).collect()
    assert (found.conv_id, found.gaps, found.blank, found.cost, found.audit) == (None, 0, 1, 3, "DKR")
    assert repair.review(rows.limit(0)).count() == repair.repaired_turns(rows.limit(0), repair.review(rows.limit(0))).count() == 0
