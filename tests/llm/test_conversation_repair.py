"""Cheapest repairs against all edit strings tried one by one. All chats are made up."""

import hashlib
import itertools
import random
import re

from cohortspark.llm import conversation_repair as repair

LEGAL = re.compile(r"(s?(ua)+)?\Z")


def _by_trial(codes):
    """Least (cost, letters) over every keep, relabel and delete with every small set of insertions."""
    best = None
    for edits in itertools.product("DKR", repeat=len(codes)):
        for added in itertools.product(range(3), repeat=len(codes) + 1):
            cost, letters, slots = 2 * sum(added), "I" * added[0], ["?"] * added[0]
            for code, edit, more in zip(codes, edits, added[1:]):
                if edit != "D":
                    if code == "x":
                        break
                    cost += code.isupper() + 2 * (edit == "R")
                    slots.append(code.lower() if edit == "K" else "?")
                else:
                    cost += 3
                letters += edit + "I" * more
                slots += ["?"] * more
            else:
                if (best is None or (cost, letters) < best) and any(
                        LEGAL.match("".join(r)) for r in itertools.product(*["ua" if s == "?" else s for s in slots])):
                    best = (cost, letters)
    return best


def test_search_equals_trying_every_edit():
    random.seed(1)
    cases = ["", *("".join(random.choice("suaoSUAxx"[:9]) for _ in range(n)) for n in (1, 1, 1, 2, 2, 2, 3, 3, 3, 3, 4, 4))]
    for codes in cases:
        assert repair.repair_plan([codes]) == _by_trial(codes), codes


def test_long_chats_in_pieces_equal_one_search():
    random.seed(2)
    for _ in range(20):
        codes = "".join(random.choice("uauauasoUAx") for _ in range(40))
        assert repair.repair_plan([codes]) == repair.repair_plan([codes[k:k + 7] for k in range(0, 40, 7)])


def test_faults_repairs_and_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Hello"), (1, 3, "assistant", "Hello"), (1, 4, "user", " \t"),
        (2, None, "user", "One."), (2, 5, "user", "Two."), (2, 9, "tool", "Three!"),
        (None, 0, None, None), (3, 0, "assistant", "Only this.\n")]
    table = spark.createDataFrame([(*t, "kept out") for t in turns], "conv_id long, turn long, role string, text string, audit string").repartition(3)
    found = repair.find_repairs(table)
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (1, 1, 1, 1, 1, 7, "KKKDD"), 2: (3, 0, 0, 0, 2, 4, "KIKR"), None: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 2, "IK")}
    repaired = repair.apply_repairs(table, found)
    rows = {}
    for r in repaired.collect():
        rows.setdefault(r.conv_id, []).append((r.place, r.edit, r.turn, r.role, r.text))
    assert rows[2] == [(1, "K", None, "user", "One."), (2, "I", None, "assistant", ""), (3, "K", 5, "user", "Two."), (4, "R", 9, "assistant", "Three!")]
    assert set(rows) == {1, 2, 3}
    digests = {r.conv_id: r.sha256 for r in repair.chat_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{r[3]}:{r[4]}" for r in v).encode()).hexdigest() for c, v in rows.items()}


def test_a_chat_longer_than_one_piece(spark):
    turns = [(7, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(3 * repair.PIECE)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = repair.find_repairs(table)
    assert found.first().audit == "K" * len(turns)
    assert repair.apply_repairs(table, found).count() == len(turns)
    assert repair.find_repairs(table.limit(0)).count() == 0 and repair.apply_repairs(table.limit(0), found.limit(0)).count() == 0
