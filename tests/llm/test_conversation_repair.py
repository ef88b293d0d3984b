"""Repaired conversations against a search through all edits. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from retail_spark.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, lang string"
LEGAL = {"su", "ua", "au"}
FILL = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def best_repair(turns):
    """Cheapest (cost, letters, repaired turns) for the (role, text, fault) rows of a conversation, one turn at a time."""
    @lru_cache(None)
    def rest(i, last, filled):
        options = []
        if filled < 3:
            role = FILL[last]
            cost, letters, made = rest(i, role[0], filled + 1)
            options.append((cost + 2, "I" + letters, ((role, ""), *made)))
        if i == len(turns):
            return min(options + [(0, "", ())] if last in ("", "a") else options, default=(999, "", ()))
        role, text, fault = turns[i]
        cost, letters, made = rest(i + 1, last, 0)
        options.append((cost + 3, "D" + letters, made))
        if fault not in ("blank", "duplicate"):
            for new, letter, price in [(role, "K", 0), ("user", "R", 2), ("assistant", "R", 2)]:
                fits = last + new[:1] in LEGAL or last == "" and new[:1] in ("s", "u")
                if fits:
                    cost, letters, made = rest(i + 1, new[0], 0)
                    options.append((cost + price + (fault == "truncated"), letter + letters, ((new, text), *made)))
        return min(options, default=(999, "", ()))

    return rest(0, "", 0)


def expected(rows):
    """The report of one conversation, worked out turn by turn."""
    known = lambda value: " " if value is None else value
    rows = sorted(((t is not None, t or 0), known(role), known(text)) for _, t, role, text, _ in rows)
    seen, turns, faults = set(), [], []
    for _, role, text in rows:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
        faults.append(fault)
    initials = [r[:1] for r, _, _ in turns]
    numbers = [t for (given, t), _, _ in rows if given]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    cost, letters, made = best_repair(tuple(turns))
    return (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), cost, letters,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest())


def random_turns(seed, conversations, longest):
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = rng.choice(["Yes.", "No", "Why?", "", " \t", None, f"It is {turn}.", f"And {turn}", "é!\n"])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 3, None]), role, text, "en"))
    return rows


def compare(spark, rows):
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    for conv in {r[0] for r in rows}:
        assert found.pop(conv) == expected([r for r in rows if r[0] == conv]), conv
    assert not found


def test_short_conversations(spark):
    compare(spark, random_turns(1, 300, 7) + [(None, 1, "user", "Hello.", None), (None, 2, "user", "Hello.", None)])


@pytest.mark.parametrize("piece", [1, 5])
def test_long_conversations_cut_into_pieces(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", piece)
    repeated = [(99, t, "user", "The same.", None) for t in range(60)] + [(99, 5, "assistant", "", None)] * 40
    compare(spark, random_turns(2, 6, 120) + repeated)


def test_repaired_texts_and_missing_conversations(spark):
    turns = spark.createDataFrame([(1, 2, "assistant", "Fine.", None), (1, 1, "assistant", "How are you?", None)], SCHEMA)
    made = conversation_repair.repaired_turns(turns).orderBy("place").collect()
    assert [(r.role, r.text) for r in made] == [("user", "How are you?"), ("assistant", "Fine.")]
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    report = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(turns, ids).collect()}
    assert report[1][5:7] == (2, "RK")
    assert report[2] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert conversation_repair.repair_report(turns.limit(0)).count() == 0
