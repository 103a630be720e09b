"""Repair of conversations whose turns are out of order, missing, repeated or empty.

The grammar of a conversation is ``(system? (user assistant)+)?``.  A
generalised LR parse allows turns to be deleted, given another role, or
inserted, each at a cost.  It keeps a graph-structured stack: a layer of nodes
for each turn read, linked to the node of the layer before that it was reached
from.  This grammar's stacks have four different tops, and whatever lies below
a top can be followed by the same turns, so nodes with equal tops are merged
into the cheapest; of equal costs, the one whose edits read alphabetically first.

A conversation may be longer than a task should hold.  Its turns are therefore
sorted over all tasks and cut into fragments.  Each fragment is parsed from every
top it may begin with, which gives a small table of costs.  Only those tables
meet per conversation, to choose where each fragment begins and ends.  The
fragments are then parsed once more to write their edits down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.stages import stored

EDIT_COST = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1
#: Turns of one conversation parsed together.
FRAGMENT_TURNS = 4096
#: Characters of a text by which turns of the same number and role are ordered; a hash orders the rest.
ORDER_CHARS = 64

START, SYSTEM, USER, ASSISTANT = range(4)
TOPS = range(4)
# The top after a turn with this initial, by the top before it.
_SHIFT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The role that an inserted or changed turn takes after each top, and the top it leads to.
NEXT_ROLE = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: Insertions that complete a conversation after each top.
CLOSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

BLANK, REPEATED, TRUNCATED = 1, 2, 4


def _edits(initial: str, fault: int) -> list[tuple[int, int, int, str]]:
    """Cheapest edits (from, to, cost, letters) that take in one turn; letters end with what happens to the turn itself."""
    found = [(top, top, EDIT_COST["D"], "D") for top in TOPS]
    if fault & (BLANK | REPEATED):
        return found
    extra = TRUNCATED_COST if fault & TRUNCATED else 0
    for first in TOPS:
        top = first
        for inserted in range(3):
            cost = extra + inserted * EDIT_COST["I"]
            if top in _SHIFT.get(initial, {}):
                found.append((first, _SHIFT[initial][top], cost, "I" * inserted + "K"))
            found.append((first, NEXT_ROLE[top][1], cost + EDIT_COST["R"], "I" * inserted + "R"))
            top = NEXT_ROLE[top][1]
    best = {}
    for edit in sorted(found, key=lambda e: e[2:]):
        best.setdefault(edit[:2], edit)
    return list(best.values())


_EDITS = {(initial, fault): _edits(initial, fault) for initial in ("s", "u", "a", "") for fault in range(8)}


def parse(turns: list[tuple[str, int]], start: int) -> list[dict[int, tuple]]:
    """The layers of the graph-structured stack over ``turns`` (initial of the role, faults), from one top on.

    Each layer maps a top to (cost, rank, top before, letters).  Ranks order
    the edits so far alphabetically: all paths of a layer have read the same
    turns, so none is the beginning of another.
    """
    layers = [{start: (0, 0, None, "")}]
    for initial, fault in turns:
        before, best = layers[-1], {}
        for first, top, cost, letters in _EDITS[initial if initial in _SHIFT else "", fault]:
            if first in before:
                node = (before[first][0] + cost, before[first][1], letters, first)
                if top not in best or node < best[top]:
                    best[top] = node
        order = sorted(best, key=lambda top: best[top][1:3])
        layers.append({top: (best[top][0], rank, best[top][3], best[top][2]) for rank, top in enumerate(order)})
    return layers


def edits_between(turns: list[tuple[str, int]], start: int, end: int) -> list[str]:
    """The letters for each turn on the cheapest way from top ``start`` to top ``end``."""
    layers, letters = parse(turns, start), []
    for layer in reversed(layers[1:]):
        letters.append(layer[end][3])
        end = layer[end][2]
    return letters[::-1]


_FRAGMENT = [("part", pa.int32()), ("number", pa.int32()), ("conv_id", pa.int64()), ("at", pa.list_(pa.int64())), ("roles", pa.list_(pa.string())),
             ("keys", pa.list_(pa.int64())), ("faults", pa.list_(pa.int8())), ("costs", pa.list_(pa.int64())), ("ranks", pa.list_(pa.int8()))]
_FRAGMENT_DDL = ("part int, number int, conv_id bigint, at array<bigint>, roles array<string>, keys array<bigint>, faults array<tinyint>, "
                 "costs array<bigint>, ranks array<tinyint>")


def _batch(rows: list[tuple], schema: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, schema)], [name for name, _ in schema])


def _fragments(fragment_turns: int):
    """Cut sorted turns into fragments, each with the cost and rank of every way through it (-1: none)."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, turns, current, whole = TaskContext.get().partitionId(), 0, [], None, False

        def fragment():
            nonlocal number
            costs, ranks = [], []
            steps = [(role[:1], fault) for _, role, _, fault in turns]
            for start in TOPS:
                last = parse(steps, start)[-1] if start == START or not whole else {}
                costs += [last[top][0] if top in last else -1 for top in TOPS]
                ranks += [last[top][1] if top in last else -1 for top in TOPS]
            number += 1
            return (part, number, current[0], *map(list, zip(*turns)), costs, ranks)

        for batch in batches:
            ready = []
            for conv_id, at, role, key, fault, copies, again in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != conv_id or len(turns) >= fragment_turns:
                    if turns:
                        ready.append(fragment())
                    # Only a part's first conversation, or one that was cut, can have begun before.
                    whole = current is not None and current[0] != conv_id
                    current, turns = (conv_id,), []
                turns.append((at, role, key, fault | (REPEATED if again else 0)))
                for _ in range(copies - 1):
                    if len(turns) >= fragment_turns:
                        ready.append(fragment())
                        turns, whole = [], False
                    turns.append((at, role, key, fault | REPEATED))
            yield _batch(ready, _FRAGMENT)
        if turns:
            yield _batch([fragment()], _FRAGMENT)
    return of


_WAY = [("part", pa.int32()), ("number", pa.int32()), ("place", pa.int64()), ("start", pa.int8()), ("end", pa.int8()), ("closing", pa.int8()),
        ("cost", pa.int64()), ("before", pa.string())]
_WAY_DDL = "part int, number int, place bigint, start tinyint, end tinyint, closing tinyint, cost bigint, before string"


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose for each fragment, given in order, the tops it starts and ends with; ``before`` is the initial of the turn before it."""
    current, seen, tops, last = None, [], {}, None

    def chosen():
        end = min(tops, key=lambda top: (tops[top][0] + CLOSING[top] * EDIT_COST["I"], tops[top][1]))
        closing, rows = CLOSING[end], []
        for place in range(len(seen) - 1, -1, -1):
            part, number, origins, before = seen[place]
            start, cost = origins[end]
            rows.append((part, number, place, start, end, closing, cost + closing * EDIT_COST["I"], before))
            end, closing = start, 0
        return rows

    for batch in batches:
        ready = []
        for conv_id, part, number, costs, ranks, first, final in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current[0] != conv_id:
                ready += chosen() if seen else []
                current, seen, tops, last = (conv_id,), [], {START: (0, 0)}, None
            best = {}
            for start, (cost, rank) in tops.items():
                for end in TOPS:
                    own = costs[4 * start + end]
                    if own >= 0:
                        best[end] = min(best.get(end, (cost + own, rank, ranks[4 * start + end], start, own)), (cost + own, rank, ranks[4 * start + end], start, own))
            order = sorted(best, key=lambda end: best[end][1:3])
            tops = {end: (best[end][0], place) for place, end in enumerate(order)}
            seen.append((part, number, {end: best[end][3:] for end in best}, last))
            last = final
        yield _batch(ready, _WAY)
    yield _batch(chosen() if seen else [], _WAY)


_STEP = pa.struct([("role", pa.string()), ("at", pa.int64()), ("old_role", pa.string()), ("key", pa.int64())])
_EDITED = [("conv_id", pa.int64()), ("place", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("blank", pa.int64()), ("duplicate", pa.int64()),
           ("truncated", pa.int64()), ("illegal", pa.int64()), ("steps", pa.list_(_STEP))]
_EDITED_DDL = ("conv_id bigint, place bigint, cost bigint, audit string, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
               "steps array<struct<role: string, at: bigint, old_role: string, key: bigint>>")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write down the edits of each fragment, its faults, and the turns that it then has."""
    for batch in batches:
        ready = []
        for conv_id, ats, roles, keys, faults, place, start, end, closing, cost, before in zip(*(c.to_pylist() for c in batch.columns)):
            initials = [role[:1] for role in roles]
            letters, steps, top = edits_between(list(zip(initials, faults)), start, end), [], start
            for at, role, key, letter in zip(ats, roles, keys, letters):
                for edit in letter:
                    if edit == "K":
                        top = _SHIFT[role[:1]][top]
                        steps.append((role, at, role, key))
                    elif edit != "D":
                        steps.append((NEXT_ROLE[top][0], *((at, role, key) if edit == "R" else (None, None, None))))
                        top = NEXT_ROLE[top][1]
            for _ in range(closing):
                steps.append((NEXT_ROLE[top][0], None, None, None))
                top = NEXT_ROLE[top][1]
            pairs = zip([before, *initials], initials) if before is not None else zip(initials, initials[1:])
            first = lambda fault, others: sum(f & fault > 0 and not f & others for f in faults)
            ready.append((conv_id, place, cost, "".join(letters) + "I" * closing, first(BLANK, 0), first(REPEATED, BLANK), first(TRUNCATED, BLANK | REPEATED),
                          sum(a + b not in ("su", "ua", "au") for a, b in pairs), [dict(zip(("role", "at", "old_role", "key"), s)) for s in steps]))
        yield _batch(ready, _EDITED)


def _turns(turns: DataFrame) -> DataFrame:
    """conv_id, at (the turn, null as the lowest number), role, text and key; nulls count as one space."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    at = F.coalesce(F.col("turn").cast("bigint"), F.lit(-(1 << 63)))
    return turns.select(F.col("conv_id").cast("bigint"), at.alias("at"), role, text).withColumn("key", F.xxhash64("text"))


def _fault(text: str) -> Column:
    said = F.rtrim(F.col(text), F.lit(" \t\n\v\f\r"))
    return F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED).cast("tinyint")


def repair_edits(turns: DataFrame, fragment_turns: int = FRAGMENT_TURNS) -> DataFrame:
    """The cheapest edits of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns go by their number, nulls first; those of one number by role and
    text.  A turn is blank without a character that is no white space, a duplicate
    if the same role said the same earlier, and truncated without ``.``, ``!`` or
    ``?`` at its end; the first fault counts.  Blank and duplicate turns must go.

    Returns a row for each fragment of ``fragment_turns`` turns or fewer: conv_id,
    place (from 0), cost, audit (K keep, R new role, D delete, I insert), the
    number of blank, duplicate and truncated turns and of illegal role changes,
    and steps, which ``repaired_turns`` reads.
    """
    columns = ["conv_id", "at", "role", "key"]
    light = _turns(turns).select(*columns, F.substring("text", 1, ORDER_CHARS).alias("opening"), _fault("text").alias("fault"))
    light = light.groupBy(*columns).agg(F.min("opening").alias("opening"), F.min("fault").alias("fault"), F.count("*").alias("copies"))
    light = stored(light, "turns")
    said = ["conv_id", "role", "key"]
    earlier = light.groupBy(*said).agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    earlier = earlier.toDF("_conv_id", "_role", "_key", "_first")
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("key") == F.col("_key"))
    again = F.coalesce(F.col("at") > F.col("_first"), F.lit(False)).alias("again")
    order = ["conv_id", "at", "role", "opening", "key"]
    placed = light.join(earlier, same, "left").repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.select(*columns, "fault", "copies", again)
    fragments = stored(placed.mapInArrow(_fragments(fragment_turns), _FRAGMENT_DDL), "fragments")

    initial = lambda place: F.substring(F.element_at("roles", place), 1, 1)
    tables = fragments.select("conv_id", "part", "number", "costs", "ranks", initial(1).alias("first"), initial(-1).alias("final"))
    ways = tables.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number").mapInArrow(_ways, _WAY_DDL)
    edited = fragments.drop("costs", "ranks").join(ways, ["part", "number"])
    edited = edited.select("conv_id", "at", "roles", "keys", "faults", "place", "start", "end", "closing", "cost", "before")
    return stored(edited.mapInArrow(_edited, _EDITED_DDL), "edits")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of ``turns`` after ``edits``: conv_id, place and number (their order), role and text; inserted ones have an empty text."""
    steps = edits.select("conv_id", "place", F.posexplode("steps").alias("number", "step")).select("conv_id", "place", "number", "step.*")
    texts = _turns(turns).groupBy("conv_id", "at", "role", "key").agg(F.min("text").alias("text"))
    texts = texts.toDF("_conv_id", "_at", "_role", "_key", "text")
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("at") == F.col("_at")) & (F.col("old_role") == F.col("_role")) & (F.col("key") == F.col("_key"))
    kept = steps.where("at is not null").join(texts, same).select("conv_id", "place", "number", steps.role, "text")
    return kept.union(steps.where("at is null").select("conv_id", "place", "number", "role", F.lit("")))


def repair_report(edits: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost of its repair and the audit of all edits in order."""
    counts = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "audit"))), lambda p: p["audit"]), "")
    return edits.groupBy("conv_id").agg(*counts, audit.alias("audit"))


def turn_digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation's ``role:text`` lines, for ordered ``turns`` as ``repaired_turns`` gives them.

    A hash reads a conversation from its first to its last character, so one task reads each; it holds a batch of turns at a time.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, current, digest = [("conv_id", pa.int64()), ("sha256", pa.string())], None, None
        for batch in batches:
            ready = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != conv_id:
                    ready += [(current[0], digest.hexdigest())] if current else []
                    current, digest = (conv_id,), hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _batch(ready, schema)
        if current:
            yield _batch([(current[0], digest.hexdigest())], schema)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "number")
    return ordered.select("conv_id", "role", "text").mapInArrow(of, "conv_id bigint, sha256 string")
