"""Conversation repair against every possible audit of short conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time

from parkwatch.llm import chat_repair
from parkwatch.llm.chat_repair import Edit, Repair, comes_first, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows, inserts=3):
    """The cheapest audit by trying all, with at most ``inserts`` inserted turns: cost, audit, repaired turns."""
    found, best = faults(rows), []
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(found, edits)):
            continue
        base = sum({"D": 3, "K": 0, "R": 2}[e] + (f == "truncated" and e != "D") for f, e in zip(found, edits))
        for n in range(inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), n):
                steps = [s for i in range(len(rows) + 1) for s in ["I"] * places.count(i) + ([(edits[i], rows[i])] if i < len(rows) else [])]
                free = [s for s in steps if s == "I" or s[0] == "R"]
                for roles in itertools.product("ua", repeat=len(free)):
                    given, out = iter(roles), []
                    for s in steps:
                        if s == "I":
                            out.append((NAMES[next(given)], ""))
                        elif s[0] == "R":
                            out.append((NAMES[next(given)], s[1][1]))
                        elif s[0] == "K":
                            out.append(s[1])
                    if SOUND.fullmatch("".join(r[:1] or "-" for r, _ in out)):
                        best.append((base + 2 * n, "".join(s[0] for s in steps), out))
    return min(best)


def test_repair_is_the_cheapest_audit(monkeypatch):
    rng = random.Random(3)
    # Made-up turns, sound and damaged.
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Hi.", "ok", " ", "", "Well?", "so!  "]
    for prime in (chat_repair.PRIME, 3):  # with so small a prime most hashes collide
        monkeypatch.setattr(chat_repair, "PRIME", prime)
        for _ in range(120):
            rows = [(rng.choice(roles[:3] if rng.random() < 0.8 else roles), rng.choice(texts) + rng.choice(["", "x."])) for _ in range(rng.randrange(4))]
            work = Repair()
            for i, row in enumerate(rows):
                work.add(i, *row)
            got, (cost, audit, out) = work.report(), cheapest(rows)
            assert (got["cost"], got["audit"]) == (cost, audit), rows
            assert got["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_audits_compare_as_their_letters():
    rng = random.Random(5)
    for _ in range(300):
        shared = "".join(rng.choices("DIKR", k=rng.randrange(40)))
        words = [shared + "".join(rng.choices("DIKR", k=rng.randrange(6))) for _ in range(2)]
        ends = []
        for word in words:
            edit = Edit()
            for letter in word:
                edit = Edit(letter, edit)
            assert edit.letters() == word
            ends.append(edit)
        assert comes_first(*ends) == (words[0] < words[1])


def test_reports_nulls_ties_and_lost_conversations(spark):
    # Made-up turns: numbers missing and null, a repeated row, and a conversation of which no turn is left.
    turns = [(1, None, "system", "Be brief."), (1, 4, "user", "Why?"), (1, 9, "assistant", "Because."), (1, 4, "user", "Why?"),
             (2, None, None, None), (None, 1, "user", "Hello.")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in repair_conversations(df, spark.createDataFrame([(1,), (3,)], "conv_id long")).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].illegal, got[1].cost, got[1].audit) == (4, 1, 1, 3, "KKDK")
    assert (got[2].gaps, got[2].blank, got[2].audit) == (0, 1, "D")
    assert got[None].audit == "KI"
    assert (got[3].cost, got[3].audit, got[3].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert repair_conversations(df.limit(0)).count() == 0


def test_long_conversations_take_time_in_proportion():
    start, work = time.perf_counter(), Repair()
    for i in range(30_000):
        work.add(i, "user", f"Made-up turn {i}.")
    assert work.report()["cost"] == 60_000 - 30_000
    assert time.perf_counter() - start < 30
