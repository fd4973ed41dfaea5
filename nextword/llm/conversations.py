"""Conversations brought into order at the least cost.

In a sound conversation an optional system turn is followed by user and assistant turns in alternation, an assistant
having the last word. Turns can be kept, given another role, deleted or inserted, each at a cost. The cheapest repair is
the lightest derivation of a weighted deduction system (Knuth, 1977): an item says that a repair can have
dealt with so many turns and end in such a role; an edit deduces an item from another one; the agenda hands out items in
the order of their weights, until it hands out the goal. A weight is the cost and then the edits' initials, so that
among equally cheap repairs the alphabetically first one wins.

A conversation may be longer than a task can hold. It is cut into blocks, whose repairs are found side by side, for each
role that may come before the block and each it may end in. A second agenda joins one repair of each block to the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.llm.shared import saved

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# What may follow the start (""), a system, a user and an assistant turn, by initials.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
BLOCK_BITS = 10  # a block has at most 1,024 turns
BLANK, DUPLICATE, CUT, SOUND = "bdtk"

Item = tuple
Deduction = tuple[Item, int, str]


def lightest(axioms: Iterable[Item], deduce: Callable[[Item], Iterable[Deduction]]) -> Iterator[tuple[Item, int, str]]:
    """All items that follow from the axioms, each with its least cost and the edits of that derivation, lightest first.

    `deduce` gives what follows from an item: the new item, the cost to add and the edit to append. Costs are never
    negative, so no later derivation of an item can be lighter than the one that comes off the agenda first."""
    agenda = [(0, "", item) for item in axioms]
    final = set()
    while agenda:
        cost, edits, item = heappop(agenda)
        if item in final:
            continue
        final.add(item)
        yield item, cost, edits
        for new, more, edit in deduce(item):
            if new not in final:
                heappush(agenda, (cost + more, edits + edit, new))


@lru_cache(100_000)
def block_repairs(roles: str, faults: str, first: bool) -> list[tuple[str, str, int, str]]:
    """(role before, last role, cost, edits) of the lightest repairs of a block, by edits.

    `roles` and `faults` hold one letter for each turn. In the `first` block nothing comes before. Insertions stand before
    a turn, never after the last one, which keeps edits comparable from block to block."""

    def deduce(item: Item) -> Iterator[Deduction]:
        before, done, last = item
        if done == len(roles):
            return
        yield (before, done + 1, last), DELETE, "D"
        for role in FOLLOWERS[last]:
            if faults[done] in (SOUND, CUT):
                more = TRUNCATED if faults[done] == CUT else 0
                if role == roles[done]:
                    yield (before, done + 1, role), KEEP + more, "K"
                if role in NAMES:
                    yield (before, done + 1, role), REROLE + more, "R"
            if role in NAMES:
                yield (before, done, role), INSERT, "I"

    found = lightest([(before, 0, before) for before in (("",) if first else FOLLOWERS)], deduce)
    whole = [(before, last, cost, edits) for (before, done, last), cost, edits in found if done == len(roles)]
    return sorted(whole, key=lambda repair: (repair[3], repair[:2]))


def join_repairs(blocks: list[list[tuple[str, str, int]]]) -> tuple[int, list[int], int]:
    """The lightest way through the blocks' repairs (role before, last role, cost): its cost, the number of the repair
    taken from each block, and how many turns are inserted at the end.

    Repairs are numbered by their edits, so numbers compare as the edits do: roles and edits before a block settle
    what comes before it, so that two ways that differ only in equal edits don't occur."""

    def deduce(item: Item) -> Iterator[Deduction]:
        done, last = item
        if done < len(blocks):
            for number, (before, end, cost) in enumerate(blocks[done]):
                if before == last:
                    yield (done + 1, end), cost, chr(number)
        else:
            for role in FOLLOWERS[last]:
                if role in NAMES:
                    yield (done, role), INSERT, "I"

    goal = (x for x in lightest([(0, "")], deduce) if x[0][0] == len(blocks) and x[0][1] in COMPLETE)
    _, cost, way = next(goal)
    return cost, [ord(c) for c in way[: len(blocks)]], len(way) - len(blocks)


def repaired(before: str, edits: str, roles: str) -> list[tuple[int | None, str | None]]:
    """The turns that the edits leave: number of the old turn (none if inserted) and its new role (none if kept)."""
    turns, last, old = [], before, 0
    for edit in edits:
        if edit == "K":
            last = roles[old]
            turns.append((old, None))
        elif edit != "D":
            last = "a" if last == "u" else "u"
            turns.append((old if edit == "R" else None, NAMES[last]))
        old += edit != "I"
    return turns


def illegal_pairs(roles: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def numbered_turns(rows: DataFrame, folder: str) -> DataFrame:
    """`rows(conv_id, turn, role, text)` in order, each with its `place` and its `fault`.

    Order is by turn, nulls first, then by role and text. A turn's first fault counts: b (blank: white space alone),
    d (duplicate: role and text came before in the conversation), t (truncated: ends without . ! or ?), else k."""
    white = "[\\x20\\x09-\\x0D]"
    text = F.coalesce("text", F.lit(""))
    rows = rows.where("conv_id IS NOT NULL").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    # The range takes the beginning of a text only: its bounds go through the driver.
    ordered = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 40)).sortWithinPartitions("conv_id", "turn", "role", "text")
    same = [F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(1), "text", "role").alias("h2")]
    fault = F.when(~F.col("text").rlike(f"(?s)[^\\x20\\x09-\\x0D]"), BLANK).when(F.col("text").rlike(f"[.!?]{white}*\\z"), SOUND).otherwise(CUT)
    placed = saved(ordered.select("*", *same, fault.alias("seems"), F.monotonically_increasing_id().alias("place")), f"{folder}/turns")
    first = placed.groupBy("conv_id", "h1", "h2").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("seems") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("seems"))
    return placed.join(first, "place", "left").select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def _repair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.select(["roles", "faults", "first"]).to_pylist()
        found = [[dict(zip(("before", "last", "cost", "edits"), repair)) for repair in block_repairs(r["roles"], r["faults"], r["first"])] for r in rows]
        kind = pa.list_(pa.struct([("before", pa.string()), ("last", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))
        pairs = pa.array([illegal_pairs(r["roles"]) for r in rows], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns, pairs, pa.array(found, kind)], [*batch.schema.names, "illegal", "repairs"])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "cost", "between", "taken"]
    kind = pa.list_(pa.struct([("block", pa.int64()), ("repair", pa.int32()), ("inserted", pa.int32())]))
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            blocks = row["blocks"]
            cost, way, inserted = join_repairs([[(r["before"], r["last"], r["cost"]) for r in b["repairs"]] for b in blocks])
            ends = [0] * (len(blocks) - 1) + [inserted]
            taken = [{"block": b["block"], "repair": n, "inserted": i} for b, n, i in zip(blocks, way, ends)]
            between = sum(illegal_pairs(a["ends"][1] + b["ends"][0]) for a, b in zip(blocks, blocks[1:]))
            out.append((row["conv_id"], cost, between, taken))
        columns = [list(column) for column in zip(*out)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), kind))], names)


def _write_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("old", pa.int64()), ("role", pa.string())]))
    for batch in batches:
        turns = [
            [{"old": None if old is None else r["start"] + old, "role": role} for old, role in repaired(r["before"], r["edits"], r["roles"])]
            for r in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["block"], pa.array(turns, kind)], ["conv_id", "block", "turns"])


def repair_conversations(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Repair `rows(conv_id long, turn long, role, text)` at the least cost; intermediate tables go under `folder`.

    Keeping a turn is free, another role costs 1, deletion 2 and an inserted empty turn 5. Blank and duplicate turns
    have to go; a truncated one that stays costs 5 more. Returns two tables:

    - one row per conversation: conv_id; how many turn numbers are missing (`gaps`); its `blank`, `duplicate` and
      `truncated` turns; `illegal` pairs of neighbouring roles; the `cost` and the `audit` of the repair, the initials of
      its edits Keep, Rerole, Delete and Insert in order;
    - the turns of the repaired conversations: conv_id, `at` (their order), role, text.

    Null roles and texts count as empty. Rows without a conv_id are left out. Roles count by their initials.
    """
    turns = saved(numbered_turns(rows, folder), f"{folder}/faults")
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    light = turns.select("conv_id", "place", F.expr(f"place >> {BLOCK_BITS}").alias("block"), letter.alias("role"), "fault")
    letters = F.array_sort(F.collect_list(F.struct("place", "role", "fault")))
    # A block is bounded, whatever the conversation's length; its places follow one another.
    blocks = light.groupBy("conv_id", "block").agg(F.min("place").alias("start"), letters.alias("x")).select(
        "conv_id", "block", "start", F.array_join("x.role", "").alias("roles"), F.array_join("x.fault", "").alias("faults")
    )
    begins = light.groupBy("conv_id").agg(F.min("block").alias("begin"))
    blocks = blocks.join(begins, "conv_id").select("conv_id", "block", "start", "roles", "faults", (F.col("block") == F.col("begin")).alias("first"))
    kind = "array<struct<before:string,last:string,cost:long,edits:string>>"
    blocks = saved(blocks.mapInArrow(_repair_blocks, f"conv_id long, block long, start long, roles string, faults string, first boolean, illegal long, repairs {kind}"), f"{folder}/blocks")
    costs = F.transform("repairs", lambda r: F.struct(r["before"].alias("before"), r["last"].alias("last"), r["cost"].alias("cost")))
    ends = F.array(F.substring("roles", 1, 1), F.substring("roles", -1, 1))
    joined = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", ends.alias("ends"), costs.alias("repairs")))).alias("blocks"))
    joined = saved(joined.mapInArrow(_join_blocks, "conv_id long, cost long, between long, taken array<struct<block:long,repair:int,inserted:int>>"), f"{folder}/joined")

    taken = joined.select("conv_id", F.inline("taken")).join(blocks, ["conv_id", "block"])
    edits = F.concat(F.col("repairs")[F.col("repair")]["edits"], F.repeat(F.lit("I"), F.col("inserted")))
    taken = saved(taken.select("conv_id", "block", "start", "roles", "faults", "illegal", F.col("repairs")[F.col("repair")]["before"].alias("before"), edits.alias("edits")), f"{folder}/taken")

    count = lambda fault: F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(fault), F.lit(""))))
    audit = F.array_join(F.array_sort(F.collect_list(F.struct("block", "edits")))["edits"], "")
    sums = taken.groupBy("conv_id").agg(count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(CUT).alias("truncated"), F.sum("illegal").alias("inside"), audit.alias("audit"))
    gaps = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    report = sums.join(joined.select("conv_id", "cost", "between"), "conv_id").join(gaps, "conv_id").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", (F.col("inside") + F.col("between")).alias("illegal"), "cost", "audit"
    )

    written = taken.select("conv_id", "block", "start", "roles", "before", "edits").mapInArrow(_write_turns, "conv_id long, block long, turns array<struct<old:long,role:string>>")
    written = written.select("conv_id", "block", F.posexplode("turns").alias("at", "turn")).select(
        "conv_id", F.struct("block", "at").alias("at"), F.col("turn.old").alias("place"), F.col("turn.role").alias("new_role")
    )
    new = written.join(turns.select("place", "role", "text"), "place", "left")
    return report, new.select("conv_id", "at", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of `turns(conv_id, at, role, text)`: its `role:text` lines in order.

    A digest takes its input in order, so one task reads all of a conversation; it holds no more than a batch of it."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = lambda: pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found)], ["conv_id", "repaired_sha256"])
        current, running, ids, found = None, None, [], []
        for batch in batches:
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if conv_id == current:
                    running.update(b"\n")
                else:
                    if running:
                        ids.append(current)
                        found.append(running.hexdigest())
                    current, running = conv_id, hashlib.sha256()
                running.update(line.encode())
            if ids:
                yield result()
                ids, found = [], []
        if running:
            ids, found = [current], [running.hexdigest()]
            yield result()

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def conversation_report(rows: DataFrame, conversations: DataFrame, folder: str) -> DataFrame:
    """The report of `repair_conversations` with a digest of each repaired conversation, for every one of `conversations(
    conv_id)`. Those without rows are in order: zeros and empty texts."""
    report, turns = repair_conversations(rows, folder)
    found = conversations.select("conv_id").distinct().join(report, "conv_id", "left").join(conversation_digests(turns), "conv_id", "left")
    return found.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
