"""Conversation repair against trying every edit, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from riskline.llm import conversations
from riskline.llm.conversations import conversation_faults, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, part int"
SOUND = re.compile("(s?(ua)+)?")


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA).repartition(7)


def faults_of(turns):
    """Each turn's fault, by looking at all earlier ones."""
    seen, out = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def repairs(turns, faults, inserts=2):
    """Every way to edit the turns: cost, audit, roles, lines."""
    if inserts:
        for role in ("user", "assistant"):
            for cost, audit, roles, lines in repairs(turns, faults, inserts - 1):
                yield cost + 5, "I" + audit, role[0] + roles, [role + ":", *lines]
    if not turns:
        yield 0, "", "", []
        return
    (_, role, text), fault = turns[0], faults[0]
    for cost, audit, roles, lines in repairs(turns[1:], faults[1:], inserts):
        yield cost + 2, "D" + audit, roles, lines
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            yield cost + extra, "K" + audit, (role[:1] or "-") + roles, [f"{role}:{text}", *lines]
            for new in ("user", "assistant"):
                yield cost + extra + 1, "R" + audit, new[0] + roles, [f"{new}:{text}", *lines]


def plain(turns):
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults = faults_of(turns)
    cost, audit, _, lines = min(r for r in repairs(turns, faults) if SOUND.fullmatch(r[2]))
    numbers = [t for t, _, _ in turns if t is not None]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{k: faults.count(k) for k in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns)),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def random_turns(rng, count):
    texts = ["Yes.", "No!", "Why?  ", "And then", " \n", "", None, "Ü. ß", "a.b"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    return [(rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"Turn {rng.random()}.") for _ in range(count)]


@pytest.mark.parametrize("span", [4096, 2])
def test_every_repair_is_the_cheapest(spark, span):
    rng = random.Random(span)
    talks = {i: random_turns(rng, rng.randint(1, 5)) for i in range(150)}
    rows = {r.conv_id: r.asDict() for r in repair_report(table(spark, [(i, *t) for i, own in talks.items() for t in own]), span).collect()}
    assert len(rows) == len(talks)
    for i, own in talks.items():
        assert rows[i] == {"conv_id": i, **plain(own)}, own


def in_one_pass(symbols):
    """The cheapest repair by going through the turns once, for any length."""
    costs = {"": (0, "")}
    follow = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    def spread(now):
        for _ in range(3):
            for (before, role), after in follow.items():
                if role != "s" and before in now:
                    new = now[before][0] + 5, now[before][1] + "I"
                    now[after] = min(now.get(after, new), new)
        return now

    costs = spread(costs)
    for symbol in symbols:
        now = {}
        for before, (cost, audit) in costs.items():
            choices = [(before, cost + 2, "D")]
            if symbol != "-":
                extra = 5 * symbol.isupper()
                choices += [(follow[before, r], cost + extra + (r != symbol.lower()), "K" if r == symbol.lower() else "R")
                            for r in {symbol.lower(), "u", "a"} if (before, r) in follow]
            for after, total, edit in choices:
                new = total, audit + edit
                now[after] = min(now.get(after, new), new)
        costs = spread(now)
    return min(costs[s] for s in ("", "a") if s in costs)


def test_long_conversations_are_parsed_in_parts():
    rng = random.Random(1)
    for size in (1, 2, 9, 100, 3000):
        symbols = "".join(rng.choice("suauauaouSUA-") for _ in range(size))
        assert conversations.best_edits(conversations.span_cells(symbols)) == in_one_pass(symbols)


def test_one_conversation_over_many_partitions(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(20_000)]
    turns[5000] = (1, 5000, "user", "Turn 4998.")
    frame = table(spark, [*turns, (2, 0, "user", "Alone.")])
    faults = {r.conv_id: r for r in conversation_faults(frame).collect()}
    assert tuple(faults[1])[1:7] == (0, 0, 1, 0, 0, 4)
    assert faults[1].audit == "K" * 4999 + "DD" + "K" * 14_999
    assert tuple(faults[2])[1:] == (0, 0, 0, 0, 0, 2, "D")
    kept = repaired_turns(frame, conversation_faults(frame)).orderBy("place").collect()
    assert [r.text for r in kept] == [t for i, (_, _, _, t) in enumerate(turns) if i not in (4999, 5000)]


def test_no_conversations(spark):
    assert repair_report(table(spark, [])).collect() == []
