"""Conversation repairs against a search through all edits, on small rows."""

import itertools
import random
import re

import pytest

from logloom.llm.conversations import lightest_repair, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place int, cost string"


def search(turns):
    """The least (cost, audit) over all edits, with at most three turns inserted in one place."""
    best = {"": (0, "")}
    for i in range(0, len(turns) + 2, 2):
        after = {}
        for left, (cost, audit) in [(left, v) for left, found in best.items() for v in [found]]:
            for n in range(4):
                for added in itertools.product("ua", repeat=n):
                    after.setdefault(left + "".join(added), []).append((cost + 3 * n, audit + "I" * n))
        if i == len(turns):
            return min(v for roles, found in after.items() if re.fullmatch("(s?(ua)+)?", roles) for v in found)
        role, fault = turns[i : i + 2]
        best = {}
        for left, found in after.items():
            for cost, audit in found:
                ways = [(left, cost + 4, audit + "D")]
                if fault != "b":
                    extra = 3 * (fault == "t")
                    ways += [(left + role, cost + extra, audit + "K")] + [(left + new, cost + extra + 3, audit + "R") for new in "ua"]
                for roles, *value in ways:
                    if re.fullmatch("s?(ua)*u?", roles):
                        best[roles] = min(best.get(roles, (99, "")), tuple(value))


@pytest.mark.parametrize("n", [0, 1, 2])
def test_repairs_are_the_lightest_of_all(n):
    for turns in itertools.product(["".join(p) for p in itertools.product("sua-", "bt.")], repeat=n):
        code = "".join(turns)
        assert lightest_repair(code)[:2] == search(code), code


def test_repairs_of_longer_conversations_are_the_lightest():
    draw = random.Random(5)
    for _ in range(60):
        code = "".join(draw.choice("sua-") + draw.choice("bt...") for _ in range(4))
        assert lightest_repair(code)[:2] == search(code), code


def test_a_very_long_conversation_is_repaired():
    cost, audit, roles = lightest_repair("u.a." * 50_000 + "s.")
    assert (cost, len(audit), audit[-1], roles[-2:]) == (4, 100_001, "D", "a-")


def test_faults_and_repaired_turns(spark):
    # Made up for the test.
    rows = [
        (1, 0, "system", "Be brief.", 7, "x"), (1, 1, "user", "Hi there!", 7, "x"), (1, 4, "assistant", "Hello and \n", 7, "x"), (1, 4, "assistant", "Hello and \n", 7, "x"),
        (2, None, "user", "What is it?  ", 7, "x"), (2, 5, "user", "It is a tree.", 7, "x"), (2, 6, None, None, 7, "x"),
        (3, None, "assistant", " \t", 7, "x"),
        (4, 2, "assistant", "b" * 500_000 + " " * 500_000 + ".", 7, "x"), (4, 1, "user", "a.", 7, "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    repairs = repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:8] for r in repairs.collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 7, "KKKD"),
        2: (0, 1, 0, 0, 2, 7, "KRD"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 0, 0, "KK"),
    }
    said = sorted((r.conv_id, r.place, r.role, r.text[:9]) for r in repaired_turns(turns, repairs).collect())
    assert said == [
        (1, 1, "system", "Be brief."), (1, 2, "user", "Hi there!"), (1, 3, "assistant", "Hello and"),
        (2, 1, "user", "What is i"), (2, 2, "assistant", "It is a t"),
        (4, 1, "user", "a."), (4, 2, "assistant", "b" * 9),
    ]


def test_inserted_turns_are_empty(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Who?", 7, "x")], SCHEMA)
    repairs = repair_conversations(turns)
    assert repairs.first().audit == "KI"
    assert sorted(map(tuple, repaired_turns(turns, repairs).collect())) == [(1, 1, "user", "Who?"), (1, 2, "assistant", "")]


def test_empty_table_needs_no_repair(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repaired_turns(turns, repair_conversations(turns)).count() == repair_conversations(turns).count() == 0
