"""Conversation repair against all possible edits, on made-up conversations."""

import hashlib
import random
import re
from itertools import product

import pytest

from citeflow.llm import conversation_repair
from citeflow.llm.conversation_repair import join_paths, parse

SCHEMA = "conv_id long, turn long, role string, text string, conversation string, at int, cost string"


def faults(turns):
    """The first fault of each (turn, role, text), in order."""
    out, seen = [], set()
    for _, role, text in turns:
        last = text.encode().split()[-1][-1:] if text.encode().split() else b""
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in b".!?" else "truncated")
        seen.add((role, text))
    return out


def all_edits(turns):
    """The least (cost, audit, repaired lines) over every way to edit the turns."""
    inserts = [("", "", 0, []), ("I", "u", 5, ["user:"]), ("I", "a", 5, ["assistant:"])]
    options = [inserts]
    for (_, role, text), fault in zip(turns, faults(turns)):
        ways = [("D", "", 2, [])]
        if fault not in ("blank", "duplicate"):
            more = 5 * (fault == "truncated")
            ways += [("K", role[:1], more, [f"{role}:{text}"]), ("R", "u", 1 + more, [f"user:{text}"]),
                     ("R", "a", 1 + more, [f"assistant:{text}"])]
        options += [ways, inserts]
    found = []
    for edits in product(*options):
        if re.fullmatch("(s?(ua)+)?", "".join(e[1] for e in edits)):
            found.append((sum(e[2] for e in edits), "".join(e[0] for e in edits), [line for e in edits for line in e[3]]))
    return min(found)


def test_least_edits_of_all(spark):
    rng = random.Random(11)
    texts = ["Hello there.", "Why?", "cut off", "", " \n", "Done!  ", "Hello there.\n", "é."]
    conversations = {i: [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(texts))
                         for t in range(rng.randint(1, 4))] for i in range(60)}
    conversations[None] = [(None, " ", "No role."), (3, "user", "Hi."), (5, "assistant", "Ho.")]
    rows = [(c, t, None if r == " " else r, x, "clash", 1, "clash") for c, turns in conversations.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    names = turns.select("conv_id").union(spark.createDataFrame([(99,)], "conv_id long"))
    got = {r.conv_id: r for r in conversation_repair.summarise(spark, names, turns).collect()}
    for c, mine in conversations.items():
        cost, audit, lines = all_edits(mine)
        assert (got[c].cost, got[c].audit) == (cost, audit), mine
        assert got[c].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        found, initials = faults(mine), [r[:1] for _, r, _ in mine]
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert got[None].gaps == 1 and got[0].gaps == 0
    assert tuple(got[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


@pytest.mark.parametrize("length", [1, 7, 100])
def test_stretches_join_to_the_whole(length):
    rng = random.Random(length)
    turns = [(rng.choice("uas"), rng.choice(["", "", "", "blank", "truncated"])) for _ in range(300)]
    whole, joined = {t: parse(turns, t) for t in conversation_repair.RESTING}, None
    for at in range(0, len(turns), length):
        part = {t: parse(turns[at:at + length], t) for t in conversation_repair.RESTING}
        joined = join_paths(joined, part) if joined else part
    assert joined == whole


def test_one_long_conversation(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.", "", 0, "") for t in range(1200)]
    rows[700:701] = [(1, 700, "user", "Turn 3.", "", 0, ""), (1, 701, "user", "", "", 0, "")]
    _, edits, left = conversation_repair.repair_conversations(spark, spark.createDataFrame(rows, SCHEMA))
    only = edits.collect()
    assert len(only) == 1 and len(only[0].edits) == 1201 and only[0].cost == 2
    assert left.count() == 1200


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.summarise(spark, empty, empty).count() == 0
