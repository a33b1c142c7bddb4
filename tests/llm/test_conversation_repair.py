"""Conversation repair against an exhaustive search, on turns made up for the test."""

import hashlib
import heapq
import random
import re

from lyricguard.llm.conversation_repair import audit_conversations, cheapest_edits, repair_report, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, audit string"


def search(turns):
    """Least (cost, edits) over all edits of (initial, fault) turns, tried in order of cost and letters."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        if not (SOUND.fullmatch(roles) or SOUND.fullmatch(roles + "a") or roles == "s"):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 1, edits + "R", at + 1, roles + role))


def kind(initial, fault):
    return 4 * ("", "blank", "duplicate", "truncated").index(fault) + "?sua".index(initial)


def faults_of(rows):
    """(initial, fault) of ordered (role, text) rows."""
    seen, found = set(), []
    for role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role[:1] if role[:1] in ("s", "u", "a") else "?", fault))
    return found


def apply(rows, edits):
    done, at, legal = [], 0, {"user": "assistant"}
    for letter in edits:
        follower = legal.get(done[-1][0] if done else "", "user")
        if letter == "I":
            done.append((follower, ""))
            continue
        role, text = rows[at]
        at += 1
        if letter != "D":
            done.append((role if letter == "K" else follower, text))
    return done


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    for _ in range(1500):
        turns = [(rng.choice("suuaa?"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 6))]
        assert cheapest_edits(bytes(kind(*turn) for turn in turns)) == search(turns), turns


def test_long_conversations_in_one_piece():
    assert cheapest_edits(bytes([kind("u", ""), kind("a", "")]) * 20000) == (0, "K" * 40000)
    cost, edits = cheapest_edits(bytes([kind("s", "")] + [kind("u", "")] * 9999))
    assert cost == 4999 + 2 and sorted(edits) == sorted("D" + "R" * 4999 + "K" * 5000)
    assert cheapest_edits(bytes([kind("u", "blank")]) * 20000) == (40000, "D" * 20000)


def test_report_on_odd_turns(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "cut off", "", " \n", "é?", "a: b\nuser:c.", None]
    rows = [
        (conv, rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(["system", "user", "assistant", "tool", None]), rng.choice(texts), "x")
        for conv in range(40)
        for _ in range(rng.randint(1, 9))
    ]
    rows += [(99, 0, "user", "long " * 50000 + "end.", "x"), (None, 0, "user", "no id.", "x")]
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, TURNS).repartition(5)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv in got:
        own = [(turn, role or "", text or "") for c, turn, role, text, _ in rows if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), hashlib.sha256(r[2].encode()).digest()))
        plain = [r[1:] for r in own]
        faults = faults_of(plain)
        cost, edits = search(faults) if len(own) < 8 else cheapest_edits(bytes(kind(*f) for f in faults))
        numbers = [r[0] for r in own if r[0] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        pairs = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(faults, faults[1:]))
        counts = [sum(f[1] == name for f in faults) for name in ("blank", "duplicate", "truncated")]
        digest = hashlib.sha256("\n".join(map(":".join, apply(plain, edits))).encode()).hexdigest()
        assert tuple(got[conv]) == (conv, len(own), gaps, *counts, pairs, cost, edits, digest)


def test_repaired_turns_are_numbered_in_order(spark):
    rows = [(1, 0, "assistant", "Hello.", ""), (1, 1, "assistant", "There.", ""), (1, 2, "user", "Bye.", "")]
    turns = spark.createDataFrame(rows, TURNS)
    found = repaired_turns(turns, audit_conversations(turns)).collect()
    assert [r.position for r in found] == list(range(len(found)))
    assert [r.role for r in found] == ["user", "assistant"] * (len(found) // 2)


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
