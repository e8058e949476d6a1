"""The cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Turns are read in order; for each of the four places that
such a conversation can be at, the cheapest edits so far are kept, and of equally
cheap ones those whose letters sort first. Every kept string of edits ends with the
edit of the last turn, so none begins another and the smaller one stays the smaller
however it goes on.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.edit_strings import EditStrings
from enrollkit.llm.shared import GAP_CHARS

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
#: By the initial of an edited turn's role: from which place it leads where, and whether a turn is inserted before it.
#: Longer insertions cost more and lead to the same place; one before a deleted turn sorts after the same one behind it.
MOVES = {
    "s": [(START, SYSTEM, "")],
    "u": [(START, USER, ""), (SYSTEM, USER, ""), (ASSISTANT, USER, ""), (USER, USER, "I")],
    "a": [(USER, ASSISTANT, ""), (START, ASSISTANT, "I"), (SYSTEM, ASSISTANT, "I"), (ASSISTANT, ASSISTANT, "I")],
}
#: Insertions that complete a conversation.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
ROLES = {"u": "user", "a": "assistant"}
RESULT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


@lru_cache(maxsize=None)
def edits(initial: str, fault: str) -> list[tuple[int, int, str, int, str]]:
    """(from, to, letters, cost, new initial) of each edit that a turn allows; a deleted turn has no new initial."""
    out = [(place, place, "D", DELETE, "") for place in range(4)]
    if fault in ("blank", "duplicate"):
        return out
    for new, moves in MOVES.items():
        letter, cost = ("K", KEEP) if new == initial else ("R", REROLE)
        if new == initial or new in ROLES:
            cost += TRUNCATED if fault == "truncated" else 0
            out += [(a, b, before + letter, cost + INSERT * len(before), new) for a, b, before in moves]
    return out


class _Conversation:
    """What is known of a conversation after its turns so far."""

    def __init__(self):
        self.strings = EditStrings()
        #: By place: cost, edits, and the running digest of the repaired turns.
        self.best = {START: (0, 0, hashlib.sha256())}
        self.faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
        self.seen: set[bytes] = set()
        self.illegal, self.last = 0, None
        self.first_turn = self.last_turn = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        initial = role[:1]
        self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        end = text.rstrip(GAP_CHARS)[-1:]
        line = f"{role}:{text}".encode()
        key = hashlib.blake2b(line, digest_size=16).digest() + b"%d" % len(role)
        fault = "blank" if not end else "duplicate" if key in self.seen else "" if end in ".!?" else "truncated"
        self.seen.add(key)
        self.faults[fault] += 1
        self._edit(initial, fault, line, text)

    def _edit(self, initial: str, fault: str, line: bytes, text: str) -> None:
        found: dict[int, tuple] = {}
        for place, to, letters, cost, new in edits(initial if initial in MOVES else "", fault):
            if place not in self.best:
                continue
            total, have = self.best[place][0] + cost, found.get(to)
            if have and total == have[0]:
                mine, other = (self.strings.extend(self.best[p][1], s) for p, s in ((place, letters), have[1:3]))
                if not self.strings.less(mine, other):
                    continue
            elif have and total > have[0]:
                continue
            found[to] = total, place, letters, new
        best = {}
        for to, (total, place, letters, new) in found.items():
            digest = self.best[place][2]
            if new:
                digest = digest.copy()
                if place != START:
                    digest.update(b"\n")
                if letters[0] == "I":
                    digest.update(b"assistant:\n" if place == USER else b"user:\n")
                digest.update(line if letters[-1] == "K" else f"{ROLES[new]}:{text}".encode())
            best[to] = total, self.strings.extend(self.best[place][1], letters), digest
        self.best = best

    def result(self) -> tuple:
        end = None
        for place, (cost, string, digest) in self.best.items():
            cost, string = cost + INSERT * len(ENDINGS[place]), self.strings.extend(string, ENDINGS[place])
            if end is None or cost < end[0] or cost == end[0] and self.strings.less(string, end[1]):
                end = cost, string, place, digest
        cost, string, place, digest = end
        digest.update({SYSTEM: b"\nuser:\nassistant:", USER: b"\nassistant:"}.get(place, b""))
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        faults = self.faults
        return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], self.illegal, cost,
                self.strings.text(string), digest.hexdigest())


def _repaired(batches):
    def results(done, key_type):
        types = [key_type, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=RESULT)

    current = key_type = known = None
    for batch in batches:
        done, key_type = [], batch.schema.field("conv_id").type
        for key, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or key != known:
                if current:
                    done.append((known, *current.result()))
                current, known = _Conversation(), key
            current.add(turn, role, text)
        if done:
            yield results(done, key_type)
    if current:
        yield results([(known, *current.result())], key_type)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and repaired text of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken by their number, those without one first, and by role and text
    where numbers are equal. Returns per conv_id:

    * gaps: numbers missing between the first and the last turn;
    * blank, duplicate, truncated: turns without text, with the role and text of an
      earlier one, or that don't end in ``.``, ``!`` or ``?``; the first that applies;
    * illegal: neighbouring turns that aren't system-user, user-assistant or assistant-user;
    * cost, audit: the cheapest edits, one letter each in order: K keeps a turn, R makes
      it the user's or the assistant's (3), D deletes it (4; always done to blank and
      duplicate ones), I inserts an empty one (3); a truncated turn that stays costs 3 more;
    * repaired_sha256: lower-case SHA-256 of the repaired ``role:text`` lines.

    Roles count by their first letter; a null role or text is empty. Rows without
    conv_id form one conversation. Given ``conversations`` (conv_id), exactly its ids
    are returned, those without turns with zeros, no edits and the hash of nothing.
    One task reads a conversation, since its digest has an order; texts stream by, and
    what stays is a fixed number of bytes a turn.
    """
    types = [turns.schema["conv_id"].dataType.simpleString(), *["long"] * 6, "string", "string"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    found = (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
             .mapInArrow(_repaired, ", ".join(map(" ".join, zip(RESULT, types)))))
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in RESULT[1:]])
