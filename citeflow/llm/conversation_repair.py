"""Repairs the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  A turn can be kept, given another role or
deleted, and an empty turn can be inserted; each edit has a cost.  Blank turns
and repeats of an earlier turn must go, and keeping a turn that breaks off
costs extra.

The repair is an LR parse of the roles that follows all edits at once.  Its
stacks share what lies below their tops, and stacks with equal tops go on as
one, the one with the least cost and then the first edits by letter.  Four tops
can rest between turns, so a stretch of turns comes down to the best edits from
each top to each other.  Stretches are parsed apart and joined in pairs: even a
conversation that holds a third of all turns is spread over many tasks, and
only the letters of its edits meet in one.

Turns are ordered by turn number, nulls first; those with the same number by
role and text.  A null role or text counts as one space; a null conversation is
one of its own.  A role counts by its first letter, and an empty one fits
nowhere.  Very long texts are only looked at by Spark's own functions.  An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.running_totals import with_total_before
from citeflow.session import stage

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
STRETCH = 256
ROLES = {"u": "user", "a": "assistant"}

# conversation -> (nothing) | opening pairs;  opening -> (nothing) | s;  pairs -> pair | pairs pair;  pair -> u a
START, OPENED, SYSTEM, ASKED, PAIRS, FIRST_PAIR, ANSWERED, NEXT_PAIR = range(8)
SHIFT = {(START, "s"): SYSTEM, (OPENED, "u"): ASKED, (PAIRS, "u"): ASKED, (ASKED, "a"): ANSWERED}
#: States in which a rule is complete: its length and name.
REDUCE = {SYSTEM: (1, "opening"), FIRST_PAIR: (1, "pairs"), ANSWERED: (2, "pair"), NEXT_PAIR: (2, "pairs")}
GOTO = {(START, "opening"): OPENED, (OPENED, "pairs"): PAIRS, (OPENED, "pair"): FIRST_PAIR, (PAIRS, "pair"): NEXT_PAIR}

# A stack is its top state and the stack below.
_EMPTY = (START, None)
_OPEN = (OPENED, _EMPTY)
RESTING = {START: _EMPTY, OPENED: _OPEN, ASKED: (ASKED, _OPEN), PAIRS: (PAIRS, _OPEN)}


@lru_cache(maxsize=1000)
def push(stack: tuple, role: str) -> tuple | None:
    """The stack after one more role, with complete rules reduced; None where the role doesn't fit."""
    if stack[0] == START and role == "u":
        stack = (OPENED, stack)
    if (stack[0], role) not in SHIFT:
        return None
    stack = (SHIFT[stack[0], role], stack)
    while stack[0] in REDUCE:
        length, name = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], name], stack)
    return stack


def _merge(tops: dict, stack: tuple | None, path: tuple[int, str, str]) -> bool:
    """Adds a path, (cost, edits, roles), unless an equal stack top has one as good."""
    if stack is None or stack[0] in tops and tops[stack[0]][1] <= path:
        return False
    tops[stack[0]] = stack, path
    return True


def _with_inserts(tops: dict) -> dict:
    """``tops`` and those that inserted turns lead to."""
    todo = list(tops)
    while todo:
        stack, (cost, edits, roles) = tops[todo.pop()]
        for role in ROLES:
            after = push(stack, role)
            if _merge(tops, after, (cost + INSERT, edits + "I", roles + role)):
                todo.append(after[0])
    return tops


def parse(turns: list[tuple[str, str]], top: int) -> dict[int, tuple[int, str, str]]:
    """The best path from one resting top to each other over ``turns``: (role's first letter, fault)."""
    tops = {top: (RESTING[top], (0, "", ""))}
    for role, fault in turns:
        after: dict = {}
        for stack, (cost, edits, roles) in tops.values():
            _merge(after, stack, (cost + DELETE, edits + "D", roles + "-"))
            if fault in ("blank", "duplicate"):
                continue
            kept = cost + (BROKEN_OFF if fault == "truncated" else 0)
            _merge(after, push(stack, role), (kept, edits + "K", roles + role))
            for other in ROLES:
                _merge(after, push(stack, other), (kept + REROLE, edits + "R", roles + other))
        tops = _with_inserts(after)
    return {end: path for end, (_, path) in tops.items()}


def join_paths(left: dict, right: dict) -> dict:
    """Best paths over two neighbouring stretches, each {top: {top: path}}."""
    out: dict = {}
    for start, ends in left.items():
        out[start] = {}
        for middle, a in ends.items():
            for end, b in right[middle].items():
                path = a[0] + b[0], a[1] + b[1], a[2] + b[2]
                if end not in out[start] or path < out[start][end]:
                    out[start][end] = path
    return out


def _parse_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string()),
                               ("roles", pa.string())]))
    for batch in batches:
        found = []
        for stretch, turns in zip(batch.column("stretch").to_pylist(), batch.column("turns").to_pylist()):
            turns = [(t["role"], t["fault"]) for t in turns]
            found.append([dict(start=start, end=end, cost=path[0], edits=path[1], roles=path[2])
                          for start in (RESTING if stretch else [START]) for end, path in parse(turns, start).items()])
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), batch.column("stretch"), pa.array(found, kind)],
                                         ["conversation", "stretch", "paths"])


def _join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = []
        for stretches in batch.column("stretches"):
            parts = []
            for stretch in stretches.as_py():
                paths: dict = {}
                for p in stretch["paths"]:
                    paths.setdefault(p["start"], {})[p["end"]] = p["cost"], p["edits"], p["roles"]
                parts.append(paths)
            while len(parts) > 1:
                parts = [join_paths(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
            best.append(min(parts[0][START][end] for end in (START, PAIRS) if end in parts[0][START]))
        cost, edits, roles = zip(*best) if best else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conversation"), pa.array(cost, pa.int64()), pa.array(edits, pa.string()), pa.array(roles, pa.string())],
            ["conversation", "cost", "edits", "roles"])


def find_faults(spark: SparkSession, turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """(conversation, turn, role, text, at, fault) of every turn: its place in the conversation,
    and its first fault, if any: blank, duplicate or truncated."""
    space = F.lit(" ")
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(role, space).alias("role"), F.coalesce(text, space).alias("text"))
    rows = rows.withColumns({"head": F.left("text", F.lit(64)), "tail": F.xxhash64("text")})
    placed = with_total_before(spark, rows, "conversation", F.lit(1).cast("long"), ["turn", "role", "head", "tail"], "at")
    placed = placed.drop("head", "tail").withColumn("same", F.md5(F.to_json(F.struct("conversation", "role", "text"))))
    seen = with_total_before(spark, placed, "same", F.lit(1).cast("long"), ["at"], "seen").drop("same")
    return seen.select("conversation", "turn", "role", "text", "at", (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("seen") > 0, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")).alias("fault"))


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """(conversation, cost, edits, roles) from the result of :func:`find_faults`.  ``edits`` has
    a letter for each edit, in order: Keep, Rerole, Delete or Insert; ``roles`` has the first
    letter of the role that it leads to."""
    letters = turns.select("conversation", F.floor(F.col("at") / STRETCH).cast("int").alias("stretch"),
                           F.struct("at", F.left("role", F.lit(1)).alias("role"), F.coalesce("fault", F.lit("")).alias("fault")).alias("t"))
    stretches = letters.groupBy("conversation", "stretch").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    kind = turns.schema["conversation"].dataType.simpleString()
    paths = "array<struct<start:int,end:int,cost:bigint,edits:string,roles:string>>"
    parsed = stretches.mapInArrow(_parse_stretches, f"conversation {kind}, stretch int, paths {paths}")
    whole = parsed.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("stretch", "paths"))).alias("stretches"))
    return whole.mapInArrow(_join_stretches, f"conversation {kind}, cost long, edits string, roles string")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """(conversation, place, edit, role, text) of the turns that the edits leave, in order of ``place``."""
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conversation", "place", "edit", "new_role", "row"]
        for batch in batches:
            for k, (letters, roles) in enumerate(zip(batch.column("edits").to_pylist(), batch.column("roles").to_pylist())):
                row, out = -1, []
                for place, (edit, role) in enumerate(zip(letters, roles)):
                    row += edit != "I"
                    if edit != "D":
                        out.append((place, edit, ROLES.get(role), None if edit == "I" else row))
                if out:
                    place, edit, role, at = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("conversation").take(pa.array([k] * len(out))), pa.array(place, pa.int64()),
                         pa.array(edit), pa.array(role, pa.string()), pa.array(at, pa.int64())], names)

    kind = turns.schema["conversation"].dataType.simpleString()
    steps = edits.mapInArrow(steps, f"conversation {kind}, place long, edit string, new_role string, row long")
    rows = turns.select(F.col("conversation").alias("c"), "at", "role", "text")
    same = F.col("conversation").eqNullSafe(F.col("c")) & (F.col("row") == F.col("at"))
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))
    return steps.join(rows, same, "left").select(
        "conversation", "place", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(spark: SparkSession, turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The turns with their faults, each conversation's cheapest edits, and the turns that these leave."""
    found = stage(spark, find_faults(spark, turns, conversation, turn, role, text), "conversation-turns")
    edits = stage(spark, cheapest_edits(found), "conversation-edits")
    return found, edits, repaired_turns(found, edits)


def summarise(spark: SparkSession, conversations: DataFrame, turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Gaps in the turn numbers, counts of faults and of illegal role changes, cost, edits and a digest
    of what is left, for each of ``conversations``; one without turns has zeros and an empty digest."""
    found, edits, left = repair_conversations(spark, turns, conversation)
    number = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = found.groupBy("conversation").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
                                               *map(number, ("blank", "duplicate", "truncated")))
    initial = F.left("role", F.lit(1))
    following = found.select("conversation", (F.col("at") - 1).alias("at"), initial.alias("next"))
    changes = found.select(F.col("conversation").alias("c"), F.col("at").alias("a"), initial.alias("initial")).join(
        following, F.col("c").eqNullSafe(F.col("conversation")) & (F.col("a") == F.col("at")))
    illegal = changes.where(~F.concat("initial", "next").isin("su", "ua", "au")).groupBy("conversation").agg(
        F.count(F.lit(1)).alias("illegal"))
    # The digest is of one text for each conversation, which takes all its turns together.
    digest = left.groupBy("conversation").agg(F.sha2(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("place", F.concat("role", F.lit(":"), "text").alias("line")))),
        lambda t: t["line"]), "\n"), 256).alias("repaired_sha256"))
    out = conversations.select(F.col(conversation).alias("id")).distinct()
    for more in (faults, illegal, edits.drop("roles").withColumnRenamed("edits", "audit"), digest):
        out = out.join(more, F.col("id").eqNullSafe(F.col("conversation")), "left").drop("conversation")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return out.select(F.col("id").alias(conversation), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
