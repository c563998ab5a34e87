"""Repairs against a plain search over all edits; all turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from wattframe.llm.conversation_repair import repair_conversations, repair_report, summarize_repairs

KINDS = "turn long, conv_id string, role string, text string, step string"
FULL = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """The same figures from a table of the best edits for every last role, turn by turn."""
    turns = sorted(((t, r or " ", x or (" " if x is None else "")) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    seen, faults = set(), []
    for _, role, text in turns:
        faults.append("blank" if not text.strip() else "duplicate" if (role, text) in seen else "" if text.strip()[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = {"": (0, "", ())}

    def add(table, state, label):
        table[state] = min(table.get(state, label), label)

    def answer(state):
        return "a" if state == "u" else "u"

    def with_inserts(table):
        for _ in range(4):
            for state, (cost, edits, out) in list(table.items()):
                add(table, answer(state), (cost + 3, edits + "I", out + ((FULL[answer(state)], ""),)))
        return table

    for (_, role, text), fault in zip(turns, faults):
        after = {}
        for state, (cost, edits, out) in with_inserts(best).items():
            add(after, state, (cost + 4, edits + "D", out))
            if fault in ("", "truncated"):
                more = 3 * (fault == "truncated")
                if state + role[0] in ("s", "u", "su", "ua", "au"):
                    add(after, role[0], (cost + more, edits + "K", out + ((role, text),)))
                add(after, answer(state), (cost + 3 + more, edits + "R", out + ((FULL[answer(state)], text),)))
        best = after
    cost, edits, out = min(label for state, label in with_inserts(best).items() if state in ("", "a"))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    found = defaultdict(list)
    for i in range(250):
        for _ in range(rng.choice([1, 2, 5, 9, 40])):
            turn, role = rng.choice([None, *range(60)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            found[str(i)].append((turn, role, rng.choice(["Yes.", "No", "", None, " \t", "Why? ", f"Number {turn}."])))
    found["long"] = [(i, "user" if i % 3 else "assistant", f"Turn {i}" + "." * (i % 7 > 0)) for i in range(400)] + [(7, "user", "again.")] * 300
    return found


@pytest.mark.parametrize("part_size", [500, 3])
def test_repairs_equal_a_plain_search(spark, conversations, part_size):
    rows = [(turn, i, role, text, "x") for i, turns in conversations.items() for turn, role, text in turns]
    repairs = repair_conversations(spark.createDataFrame(rows, KINDS), part_size)
    got = {r[0]: tuple(r[1:]) for r in summarize_repairs(repairs).collect()}
    assert got == {i: plain_repair(turns) for i, turns in conversations.items()}


def test_repaired_turns_are_listed_in_order(spark):
    rows = [(3, "a", "user", "Go on."), (1, "a", "user", "Hello."), (2, "a", "assistant", " "), (None, "b", "assistant", "Bye")]
    rows = repair_conversations(spark.createDataFrame([(*r, None) for r in rows], KINDS)).collect()
    assert [tuple(r)[1:] for r in rows if r.conv_id == "a"] == [
        (1, "K", None, 1, "user", "user", "Hello."),
        (2, "D", "blank", 2, "assistant", None, None),
        (3, "R", None, 3, "user", "assistant", "Go on."),
    ]
    assert [(r.edit, r.fault) for r in rows if r.conv_id == "b"] == [("D", "truncated")]


def test_conversations_without_turns_are_reported(spark):
    some = spark.createDataFrame([(1, "a", "user", "Hello.", None)], KINDS)
    report = repair_report(some, some.where("false"))
    assert [tuple(r) for r in report.collect()] == [("a", 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
    assert [t for _, t in report.dtypes] == ["string"] + ["bigint"] * 6 + ["string"] * 2
