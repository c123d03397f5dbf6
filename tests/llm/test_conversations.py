"""Conversation repair against a search over all edit sequences. All turns are made up for the test."""

import random
import re
from itertools import product

import pytest

from tickscope.llm.conversations import cheapest_edits, find_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, key int"


def brute_force(rows):
    """Every sequence of edits with at most three inserts, by trying them all."""
    best = None

    def walk(i, inserts, cost, audit, roles):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        if inserts:
            for r in "ua":
                walk(i, inserts - 1, cost + 2, audit + "I", roles + r)
        if i < len(rows):
            initial, bad, cut = rows[i]
            walk(i + 1, inserts, cost + 3, audit + "D", roles)
            if not bad:
                walk(i + 1, inserts, cost + cut, audit + "K", roles + (initial or "-"))
                for r in "ua":
                    walk(i + 1, inserts, cost + 2 + cut, audit + "R", roles + r)

    walk(0, 3, 0, "", "")
    return best


def test_cheapest_edits_equal_an_exhaustive_search():
    rng = random.Random(3)
    cases = [[(r, False, False) for r in roles] for n in range(4) for roles in product("sua", repeat=n)]
    cases += [[(rng.choice(["u", "u", "a", "a", "s", "", "x"]), rng.random() < .2, rng.random() < .3)
               for _ in range(rng.randint(1, 4))] for _ in range(100)]
    for rows in cases:
        assert cheapest_edits(rows) == brute_force(rows), rows


def test_long_conversation():
    rows = [("ua"[i % 2], i % 17 == 3, i % 5 == 0) for i in range(2000)]
    cost, audit = cheapest_edits(rows)
    assert len(audit) - audit.count("I") == 2000 and cost == sum(
        {"D": 3, "I": 2, "R": 2, "K": 0}[e] for e in audit) + sum(
        cut and e in "KR" for (_, _, cut), e in zip(rows, audit.replace("I", "")))


@pytest.fixture
def repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello"),
        (1, 6, "user", " \t\n"), (1, 7, "user", "Bye."), (1, None, None, None),
        (2, 5, "user", "All well?"), (2, 5, "user", "All well?"), (2, 6, "assistant", "Yes. \n"),
        (3, 0, "user", ""), (None, 1, "assistant", "Who?")]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    repairs = find_repairs(turns)
    return {r.conv_id: r for r in repairs.collect()}, repaired_turns(turns, repairs).collect()


def test_faults_and_repaired_turns(repaired):
    found, turns = repaired
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 2, 1, 1, 3)
    assert (one.audit, one.cost) == ("DKKDKDKI", 12)
    assert (found[2].audit, found[2].duplicate, found[2].truncated, found[2].gaps) == ("KDK", 1, 0, 0)
    assert (found[3].audit, found[3].cost, found[3].blank) == ("D", 3, 1)
    assert found[None].audit == "IK"
    by_conversation = {c: [(t.role, t.text) for t in sorted(turns, key=lambda t: t.position) if t.conv_id == c]
                       for c in found}
    assert by_conversation == {
        1: [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello"), ("user", "Bye."), ("assistant", "")],
        2: [("user", "All well?"), ("assistant", "Yes. \n")], 3: [], None: [("user", ""), ("assistant", "Who?")]}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    repairs = find_repairs(turns)
    assert repairs.count() == 0 and repaired_turns(turns, repairs).count() == 0
