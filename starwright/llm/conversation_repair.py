"""Repair of broken conversations with the cheapest edits.

A repaired conversation may start with a system turn and then alternates
between user and assistant, ending with the assistant. The cheapest edits come
from a dynamic program over the turns in order: for each state (what the
repaired part ends with) it holds the lowest cost, the audit, which is the
string of edits so far, and the hash of the repaired text so far.

Audits are persistent: an edit is a node that points at the edits before it, so
all states share their common past. Of equally cheap audits the first in ASCII
order wins. To compare two, jump pointers find their longest common prefix in
logarithmic time. A node is found again by its rolling hash, checked on letter
and past, so equal audits are one node and no hash collision can matter.

The turns of a conversation stream through one task in order, as the hash of
its repaired text needs them. What stays in memory is one small node and one
digest a turn, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Costs of the edits, and of keeping a turn whose text breaks off.
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3

WHITE_SPACE = " \t\n\v\f\r"

# States: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state that each role's initial leads to.
FOLLOWS = [
    {"s": SYSTEM, "u": USER},
    {"u": USER},
    {"a": ASSISTANT},
    {"u": USER},
]
NAMES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Audit:
    """A string of edits as its last letter and the audit before it."""

    __slots__ = ("before", "letter", "length", "hash", "jump")

    def __init__(self, before: Audit | None = None, letter: str = "", hash_value: int = 0):
        self.before, self.letter, self.hash = before, letter, hash_value
        self.length = before.length + 1 if before else 0
        # Jumps as long as the two before it together, if those are equal:
        # any earlier audit is then a logarithmic number of steps away.
        self.jump = before
        if before and before.jump and before.length - before.jump.length == before.jump.length - _jump(before.jump).length:
            self.jump = _jump(before.jump)

    def text(self) -> str:
        letters, at = [], self
        while at.before:
            letters.append(at.letter)
            at = at.before
        return "".join(reversed(letters))


def _jump(audit: Audit) -> Audit:
    return audit.jump or audit


class Audits:
    """Extends audits so that equal ones are the same object.

    Only audits over the same number of turns can be equal, so the table
    starts anew with each turn.
    """

    def __init__(self):
        self.known: dict[int, list[Audit]] = {}

    def extend(self, before: Audit, letter: str) -> Audit:
        value = (before.hash * _BASE + ord(letter)) % _PRIME
        same_hash = self.known.setdefault(value, [])
        for audit in same_hash:
            if audit.before is before and audit.letter == letter:
                return audit
        same_hash.append(Audit(before, letter, value))
        return same_hash[-1]


def comes_first(a: Audit, b: Audit) -> bool:
    """Whether ``a`` precedes ``b`` in ASCII order."""
    shorter = a.length < b.length
    x, y = a, b
    while x.length != y.length:
        if x.length > y.length:
            x = x.jump if x.jump.length >= y.length else x.before
        else:
            y = y.jump if y.jump.length >= x.length else y.before
    if x is y:
        return shorter
    # Both have the same length and so jump equally far.
    while x.before is not y.before:
        x, y = (x.before, y.before) if x.jump is y.jump else (x.jump, y.jump)
    return x.letter < y.letter


@dataclass
class Way:
    """The best edits that lead to one state."""

    cost: int
    audit: Audit
    digest: object
    empty: bool = True


@dataclass
class Repair:
    """The running repair of one conversation."""

    conv_id: int | None
    ways: dict[int, Way] = field(default_factory=lambda: {START: Way(0, Audit(), hashlib.sha256())})
    audits: Audits = field(default_factory=Audits)
    seen: set[bytes] = field(default_factory=set)
    first_turn: int | None = None
    last_turn: int | None = None
    turns: int = 0
    role: str | None = None
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0

    def _offer(self, ways: dict[int, Way], state: int, way: Way, cost: int, letter: str, turn: str | None) -> None:
        """Let ``way``, with one more edit, compete for a state."""
        cost += way.cost
        rival = ways.get(state)
        if rival and rival.cost < cost:
            return
        audit = self.audits.extend(way.audit, letter)
        if rival and rival.cost == cost and not comes_first(audit, rival.audit):
            return
        digest = way.digest
        if turn is not None:
            digest = digest.copy()
            digest.update((turn if way.empty else "\n" + turn).encode())
        ways[state] = Way(cost, audit, digest, way.empty and turn is None)

    def _with_insertions(self) -> dict[int, Way]:
        """The states after any turns that are put in here; more than a user
        and an assistant turn never pay."""
        ways = dict(self.ways)
        for state in (START, SYSTEM, ASSISTANT):
            if state in self.ways:
                self._offer(ways, USER, self.ways[state], INSERT, "I", "user:")
        if USER in ways:
            self._offer(ways, ASSISTANT, ways[USER], INSERT, "I", "assistant:")
        return ways

    def add(self, turn: int | None, role: str, text: str) -> None:
        """Take the next turn."""
        if turn is not None:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.turns += turn != self.last_turn
            self.last_turn = turn
        if self.role is not None:
            self.illegal += self.role[:1] + role[:1] not in LEGAL_PAIRS
        self.role = role

        said = text.rstrip(WHITE_SPACE)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        blank, duplicate = not said, key in self.seen
        truncated = not blank and not duplicate and said[-1] not in ".!?"
        self.seen.add(key)
        self.blank += blank
        self.duplicate += duplicate and not blank
        self.truncated += truncated

        extra = TRUNCATED if truncated else 0
        before, self.ways = self._with_insertions(), {}
        self.audits = Audits()
        for state, way in before.items():
            self._offer(self.ways, state, way, DELETE, "D", None)
            if blank or duplicate:
                continue
            for initial, following in FOLLOWS[state].items():
                if role[:1] == initial:
                    self._offer(self.ways, following, way, extra, "K", f"{role}:{text}")
                elif initial in NAMES:
                    self._offer(self.ways, following, way, REROLE + extra, "R", f"{NAMES[initial]}:{text}")

    def result(self) -> tuple:
        ends = self._with_insertions()
        best, *others = [ends[s] for s in (START, ASSISTANT) if s in ends]
        for way in others:
            if way.cost < best.cost or way.cost == best.cost and comes_first(way.audit, best.audit):
                best = way
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        faults = (gaps, self.blank, self.duplicate, self.truncated, self.illegal)
        return self.conv_id, *faults, best.cost, best.audit.text(), best.digest.hexdigest()


REPAIRED = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(REPAIRED.names, r)) for r in done], schema=REPAIRED)

    current: Repair | None = None
    for batch in batches:
        done = []
        for conv_id, is_turn, turn, role, text in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if current is None or conv_id != current.conv_id:
                if current:
                    done.append(current.result())
                current = Repair(conv_id)
            if is_turn:
                current.add(turn, role, text)
        if done:
            yield rows(done)
    if current:
        yield rows([current.result()])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the faults of every conversation and the cheapest edits that mend it.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out. ``conversations`` may list more ``conv_id`` values, which are
    reported even if they have no turn. Turns count in order of ``turn``,
    missing numbers first, equal ones by role and text. A missing role or text
    is one space. A turn's first fault counts: blank, a repetition of an
    earlier turn (both have to go), or a text that breaks off.

    Returns one row per conversation: ``gaps`` in the numbering, ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (neighbours whose roles can't
    follow each other), ``cost``, ``audit`` (a letter for each edit: Delete,
    Insert, Keep, Rerole) and ``repaired_sha256``, the digest of the repaired
    ``role:text`` lines. Turns without a ``conv_id`` form one conversation. An
    empty table gives no rows.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"), *columns
    )
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        blank = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))]
        rows = rows.unionByName(known.select("conv_id", F.lit(False).alias("is_turn"), *blank))
    in_order = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "is_turn", F.col("turn").asc_nulls_first(), "role", "text"
    )
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return in_order.mapInArrow(_repaired, f"{schema}, audit string, repaired_sha256 string")
