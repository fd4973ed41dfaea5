"""Repairs against trying all edits; all conversations are made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from nextword.llm import conversations
from nextword.llm.conversations import block_repairs, conversation_report, join_repairs, repaired

SOUND_ROLES = re.compile("(s?(ua)+)?")


def all_repairs(roles, faults):
    """(cost, edits) of every repair with at most one turn inserted at a place, the least first."""
    slots = [("", 0, ""), ("u", 5, "I"), ("a", 5, "I")]
    edits = []
    for role, fault in zip(roles, faults):
        more = 5 if fault == "t" else 0
        stay = [(role, more, "K"), ("u", 1 + more, "R"), ("a", 1 + more, "R")] if fault in "tk" else []
        edits.append([("", 2, "D"), *stay])
    ways = product(slots, *(x for e in edits for x in (e, slots)))
    return min((sum(c for _, c, _ in way), "".join(e for *_, e in way)) for way in ways if SOUND_ROLES.fullmatch("".join(r for r, _, _ in way)))


def in_blocks(roles, faults, size):
    """The repair put together from blocks of `size` turns: cost, edits, and the roles it leaves."""
    cuts = range(0, len(roles), size)
    blocks = [block_repairs(roles[i : i + size], faults[i : i + size], i == 0) for i in cuts]
    cost, way, inserted = join_repairs([[(before, last, c) for before, last, c, _ in b] for b in blocks])
    left, edits = "", ""
    for i, b, n in zip(cuts, blocks, way):
        here = b[n][3] + "I" * (inserted if i == cuts[-1] else 0)
        part = roles[i : i + size]
        left += "".join(role[0] if role else part[old] for old, role in repaired(b[n][0], here, part))
        edits += here
    return cost, edits, left


@pytest.mark.parametrize("length", [1, 2, 3])
def test_repairs_equal_trying_all(length):
    for roles in product("sua-", repeat=length):
        for faults in product("btk", repeat=length):
            for size in (1, 2, 9):
                cost, edits, left = in_blocks("".join(roles), "".join(faults), size)
                assert (cost, edits) == all_repairs(roles, faults) and SOUND_ROLES.fullmatch(left)


def test_repairs_do_not_depend_on_blocks():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randint(1, 40)
        roles, faults = "".join(rng.choices("sua-", [1, 9, 9, 1], k=n)), "".join(rng.choices("bdtk", [1, 1, 2, 9], k=n))
        whole = in_blocks(roles, faults, 99)
        assert SOUND_ROLES.fullmatch(whole[2]) and all(in_blocks(roles, faults, size) == whole for size in (1, 3, 7))


def test_insertion_where_it_is_cheap(monkeypatch):
    monkeypatch.setattr(conversations, "INSERT", 1)
    block_repairs.cache_clear()
    assert in_blocks("u", "k", 9) == in_blocks("u", "k", 1) == (1, "KI", "ua")
    assert in_blocks("uaau", "kkkk", 1)[0] == 2
    block_repairs.cache_clear()


def expected_report(rows):
    """From sorted rows (turn, role, text)."""
    seen, faults = set(), ""
    for _, role, text in rows:
        solid = re.sub("[\x20\x09-\x0d]", "", text)
        faults += "b" if not solid else "d" if (role, text) in seen else "k" if solid[-1] in ".!?" else "t"
        seen.add((role, text))
    roles = "".join(r[:1] if r[:1] in ("s", "u", "a") else "-" for _, r, _ in rows)
    cost, edits, _ = in_blocks(roles, faults, 10_000)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    chosen = [b for b in block_repairs(roles, faults, True) if edits.startswith(b[3])]
    lines = []
    for old, role in repaired(chosen[-1][0], edits, roles):
        lines.append(f"{role or rows[old][1]}:{'' if old is None else rows[old][2]}")
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, edits, sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("bits", [1, 10])
def test_report(spark, scratch, monkeypatch, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)
    rng = random.Random(7)
    texts = ["Fine.", "cut off", "", " \n", "Why?\t", "also cut. off", "ü!\x0b", "Fine.", *(f"Number {i}." for i in range(9))]
    rows = [(c, rng.choice([None, 1, 2, 3, 5, 8]), rng.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]), rng.choice(texts), "x")
            for c in range(60) for _ in range(rng.randint(1, 9))]
    rows += [(99, i, ("user", "assistant")[i % 2], f"Turn {i}.", "x") for i in range(3000) if i % 7]
    rows += [(None, 1, "user", "No conversation.", "x"), (61, None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    ids = spark.createDataFrame([(i,) for i in [*range(62), 70, 99, 99]], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in conversation_report(table, ids, scratch).collect()}
    groups = {c: sorted(((t, r or "", x or "") for d, t, r, x, _ in rows if c == d), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:])) for c in {r[0] for r in rows} - {None}}
    empty = (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert found.keys() == {*range(62), 70, 99} and found[70] == empty
    for c, group in groups.items():
        assert found[c] == expected_report(group)


def test_no_conversations(spark, scratch):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_report(table, table, scratch).count() == 0
