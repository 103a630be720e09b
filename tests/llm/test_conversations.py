"""Conversation repair against a search over all edits.  All turns are made up."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from tapline.llm import conversations

FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """Dijkstra over (cost, audit) with every edit at every place."""
    turns = sorted(((-1 if t is None else t, r or " ", x or " ") for t, r, x in turns))
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, place, last, out = heapq.heappop(queue)
        if place == len(turns) and last in ("", "a"):
            break
        if (place, last) in done:
            continue
        done.add((place, last))
        for role, name in ROLES.items():
            if role in FOLLOWS[last]:
                heapq.heappush(queue, (cost + 2, audit + "I", place, role, (*out, f"{name}:")))
        if place < len(turns):
            _, role, text = turns[place]
            heapq.heappush(queue, (cost + 3, audit + "D", place + 1, last, out))
            if faults[place] in ("", "truncated"):
                extra = cost + (faults[place] == "truncated")
                if role[0] in FOLLOWS[last]:
                    heapq.heappush(queue, (extra, audit + "K", place + 1, role[0], (*out, f"{role}:{text}")))
                for new, name in ROLES.items():
                    if new in FOLLOWS[last]:
                        heapq.heappush(queue, (extra + 2, audit + "R", place + 1, new, (*out, f"{name}:{text}")))
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, "\n".join(out))


@pytest.mark.parametrize("fragment_turns", [3, 4096])
def test_repair_against_all_edits(spark, fragment_turns):
    rng, rows = random.Random(7), []
    for conv_id in [None, *range(150)]:
        for turn in range(rng.randint(1, 14)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", "Why?\n", "cut of", "", None, " \t", f"é{turn}.", f"b{turn}"])
            rows += [(conv_id, rng.choice([turn, turn, turn, None]), role, text)] * rng.choice([1, 1, 1, 1, 2, 5])
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id bigint, turn bigint, role string, text string, cost int")
    edits = conversations.repair_edits(turns, fragment_turns)
    digests = {r.conv_id: r.sha256 for r in conversations.turn_digests(conversations.repaired_turns(turns, edits)).collect()}
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(edits).collect()}
    groups = defaultdict(list)
    for conv_id, *turn in rows:
        groups[conv_id].append(turn)
    assert found.keys() == groups.keys()
    for conv_id, own in groups.items():
        *report, text = plain_repair(own)
        assert found[conv_id] == tuple(report)
        assert digests.get(conv_id) == (hashlib.sha256(text.encode()).hexdigest() if text else None)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    edits = conversations.repair_edits(turns)
    assert edits.count() == 0 and conversations.repaired_turns(turns, edits).count() == 0
