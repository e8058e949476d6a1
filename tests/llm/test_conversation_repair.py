"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import itertools
import random
import re

from enrollkit.llm.conversation_repair import repair_conversations
from enrollkit.llm.edit_strings import EditStrings

WELL_FORMED = re.compile("(s?(ua)+)?")
NOTHING = hashlib.sha256().hexdigest()


def faults(rows):
    seen = set()
    for row in rows:
        end = row[1].strip(" \t\n\v\f\r")[-1:]
        yield "blank" if not end else "duplicate" if row in seen else "" if end in ".!?" else "truncated"
        seen.add(row)


def cheapest(rows):
    """(cost, edits, repaired turns) by trying edits from cheap to dear; equally cheap ones in the order of their letters."""
    found = list(faults(rows))
    heap = [(0, "", 0, ())]
    while heap:
        cost, audit, done, out = heapq.heappop(heap)
        if done == len(rows) and WELL_FORMED.fullmatch("".join(r[0][:1] or "?" for r in out)):
            return cost, audit, out
        if len(out) < len(rows) + 2:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 3, audit + "I", done, (*out, (role, ""))))
        if done < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", done + 1, out))
            if found[done] not in ("blank", "duplicate"):
                extra = 3 * (found[done] == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", done + 1, (*out, rows[done])))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", done + 1, (*out, (role, rows[done][1]))))


def test_repairs_equal_a_search_over_all_edits(spark):
    pick = random.Random(5)
    talks = {}
    for k in range(250):  # turns made up for the test
        talks[k] = [(pick.choice(["user", "assistant", "system", "tool", ""]) if k % 2 else ("user", "assistant")[i % 2],
                     pick.choice(["Yes.", "No!", "cut", "", " \n", f"Is it {i}?"])) for i in range(pick.randint(1, 5))]
    rows = [(k, i, *row, "extra") for k, talk in talks.items() for i, row in enumerate(talk)]
    pick.shuffle(rows)
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string")).collect()}
    assert set(found) == set(talks)
    for k, talk in talks.items():
        r, (cost, audit, out) = found[k], cheapest(talk)
        named = list(faults(talk))
        assert (r.cost, r.audit) == (cost, audit), talk
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [named.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(talk))


def test_odd_turns(spark):
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", None), (1, None, None, None), (1, None, "user", "A."), (2, 7, "user", "B."),
            (2, 7, "user", "B."), (2, 3, "assistant", "C."), (2, None, "system", "D.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: tuple(r)[1:8] for r in repair_conversations(df).collect()}
    assert found == {None: (0, 1, 0, 0, 0, 7, "KDI"), 1: (0, 1, 0, 0, 1, 7, "DKI"), 2: (3, 0, 1, 0, 2, 10, "KIKKDI")}
    ids = spark.createDataFrame([(9,), (9,), (None,), (2,)], "conv_id long")
    with_ids = {r.conv_id: r for r in repair_conversations(df, ids).collect()}
    assert set(with_ids) == {9, None, 2} and tuple(with_ids[9])[1:] == (0, 0, 0, 0, 0, 0, "", NOTHING)
    assert repair_conversations(df.limit(0)).count() == 0


def test_a_long_conversation(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], "Again." if i % 3 else f"Turn {i}.") for i in range(30_000)]
    r, = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert r.duplicate == 19_998 and len(r.audit) - r.audit.count("I") == 30_000 and r.audit.count("D") >= r.duplicate


def test_strings_compare_like_text():
    pick, strings = random.Random(2), EditStrings()
    known = {0: ""}
    for _ in range(3000):
        start, letters = pick.choice(list(known)[-40:]), "".join(pick.choices("DIK", (8, 1, 1), k=pick.randint(1, 3)))
        known[strings.extend(start, letters)] = known[start] + letters
    for a, b in zip(pick.choices(list(known), k=3000), pick.choices(list(known), k=3000)):
        assert strings.less(a, b) == (known[a] < known[b])
        assert strings.text(a) == known[a]


def test_equal_hashes_are_checked(monkeypatch):
    monkeypatch.setattr("enrollkit.llm.edit_strings.PRIME", 1)
    strings = EditStrings()
    a, b = strings.extend(0, "KDKKD"), strings.extend(0, "KIKKD")
    assert strings.less(a, b) and not strings.less(b, a) and not strings.less(a, a)
