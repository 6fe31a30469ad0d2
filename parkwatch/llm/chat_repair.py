"""Repairs the turn structure of damaged conversations at the least cost.

A sound conversation is empty or holds an optional system turn and then user and assistant turns
in pairs. An audit names one edit for every turn, in order, and for every inserted turn: ``K`` keeps it,
``R`` gives it the role that is due, ``D`` deletes it and ``I`` inserts an empty turn. Of
the cheapest audits, the first in ASCII order is taken.

One pass over the sorted turns follows the best audit for each role that may come last. Audits share
their beginnings: an edit links to its ancestors 1, 2, 4, ... steps before it and holds a rolling hash of the
letters up to it, so that two audits of equal cost are compared by a search for the end of their
common beginning. Equal hashes of different edits are checked letter by letter. Texts are
hashed as they pass, so memory grows with the number of turns of one conversation, never with its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SOUND_PAIRS = {"su", "ua", "au"}
# What may follow each last role: by a kept turn's initial, and the role that other turns get.
KEPT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
BASE, PRIME = 1_000_003, (1 << 61) - 1

REPORT = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
                    ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


class Edit:
    """The last edit of an audit; ``up`` links to those 1, 2, 4, ... steps before it."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, letter: str = "", before: Edit | None = None):
        self.letter = letter
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * BASE + ord(letter)) % PRIME if before else 0
        up = [before] if before else []
        while up and len(up[-1].up) >= len(up):
            up.append(up[-1].up[len(up) - 1])
        self.up = tuple(up)

    def at(self, depth: int) -> Edit:
        """The edit at ``depth`` of this audit."""
        edit, steps = self, self.depth - depth
        while steps:
            k = steps.bit_length() - 1
            edit, steps = edit.up[k], steps - (1 << k)
        return edit

    def letters(self) -> str:
        out, edit = [], self
        while edit.up:
            out.append(edit.letter)
            edit = edit.up[0]
        return "".join(reversed(out))


def same(a: Edit, b: Edit) -> bool:
    """Whether two audits up to these edits, equally long, have the same letters."""
    return a is b or (a.hash == b.hash and a.letters() == b.letters())


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether audit ``a`` comes before ``b`` in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if same(x, y):
        return a.depth < b.depth
    for k in reversed(range(len(x.up))):
        if k < len(x.up) and not same(x.up[k], y.up[k]):
            x, y = x.up[k], y.up[k]
    return x.letter < y.letter


class Repair:
    """The best audits of one conversation, fed turn by turn in order."""

    def __init__(self):
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.seen: set[bytes] = set()
        self.first = self.last = self.initial = None
        self.turns = 0
        # By last role: cost, last edit, hash of the repaired turns so far, and lines not yet hashed.
        self.paths = self._with_inserts({"": (0, Edit(), sha256(), ())})

    @staticmethod
    def _offer(paths: dict, role: str, cost: int, before: Edit, letter: str, digest, lines: tuple) -> bool:
        best = paths.get(role)
        if best and (best[0] < cost or (best[1].up and best[1].up[0] is before and best[1].letter == letter)):
            return False
        edit = Edit(letter, before)
        if best and best[0] == cost and not comes_first(edit, best[1]):
            return False
        paths[role] = (cost, edit, digest, lines)
        return True

    def _with_inserts(self, paths: dict) -> dict:
        changed = True
        while changed:
            changed = False
            for role, (cost, edit, digest, lines) in list(paths.items()):
                due = DUE[role]
                changed |= self._offer(paths, due, cost + INSERT, edit, "I", digest, (*lines, f"{chr(10) * bool(role)}{ROLES[due]}:"))
        return {role: (cost, edit, self._hashed(digest, lines), ()) for role, (cost, edit, digest, lines) in paths.items()}

    @staticmethod
    def _hashed(digest, lines: tuple):
        if lines:
            digest = digest.copy()
            for line in lines:
                digest.update(line.encode())
        return digest

    def fault(self, role: str, text: str) -> str | None:
        """The turn's first fault."""
        key = blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        repeated = key in self.seen
        self.seen.add(key)
        words = text.rstrip(WHITE)
        return "blank" if not words else "duplicate" if repeated else None if words.endswith(ENDS) else "truncated"

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in SOUND_PAIRS:
            self.counts["illegal"] += 1
        self.initial = initial
        fault = self.fault(role, text)
        if fault:
            self.counts[fault] += 1
        extra = TRUNCATED if fault == "truncated" else 0
        paths: dict = {}
        for last, (cost, edit, digest, _) in self.paths.items():
            self._offer(paths, last, cost + DELETE, edit, "D", digest, ())
            if fault in ("blank", "duplicate"):
                continue
            line = "\n" if last else ""
            if initial in KEPT[last]:
                self._offer(paths, KEPT[last][initial], cost + extra, edit, "K", digest, (f"{line}{role}:{text}",))
            self._offer(paths, DUE[last], cost + REROLE + extra, edit, "R", digest, (f"{line}{ROLES[DUE[last]]}:{text}",))
        self.paths = self._with_inserts(paths)

    def report(self) -> dict:
        (cost, edit, digest, _), *others = [self.paths[role] for role in ("", "a") if role in self.paths]
        for other in others:
            if other[0] < cost or (other[0] == cost and comes_first(other[1], edit)):
                cost, edit, digest, _ = other
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": edit.letters(), "repaired_sha256": digest.hexdigest()}


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text), with its faults and cheapest repair.

    ``gaps`` counts turn numbers missing between the first and the last. ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault: no text, a role and text seen earlier, or no ``.``, ``!`` or ``?`` at the end.
    ``illegal`` counts neighbours whose roles do not follow each other. Blank and duplicate turns must go.

    Turns are taken by number, nulls first, then by role and text. A null text is blank, and a null
    role is no known one. Ids in ``conversations`` (conv_id) are reported even if no turn is left
    of them. An empty table gives no rows. Each conversation is followed by one task.
    """
    rows = turns.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "coalesce(role, '') role", "coalesce(text, '') text", "true there")
    if conversations is not None:
        rows = rows.unionByName(conversations.selectExpr("cast(conv_id as long) conv_id", "cast(null as long) turn", "'' role", "'' text", "false there").distinct())

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, work, done = None, None, []
        for batch in batches:
            for conv_id, turn, role, text, there in zip(*[batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "there")], strict=True):
                if work is None or conv_id != current:
                    if work:
                        done.append({"conv_id": current, **work.report()})
                    current, work = conv_id, Repair()
                if there:
                    work.add(turn, role, text)
            yield pa.RecordBatch.from_pylist(done, schema=REPORT)
            done = []
        if work:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, **work.report()}], schema=REPORT)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(repair, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
