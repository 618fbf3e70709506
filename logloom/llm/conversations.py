"""Repair the turn structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user turn and an assistant turn. Turns can be kept, given another
role, deleted, and inserted. The cheapest way is found by Knuth's generalisation
of shortest paths to derivations: an item says that the turns from some place
on can end well after a given role, and a deduction puts one edit in front of
an item's edits. Items are taken from an agenda, cheapest first, and the first
way to reach an item is final; the search ends with the item for the whole
conversation.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VISIBLE = r"[^\x20\x09-\x0D]"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}

#: Added for a turn that stays although it breaks off.
TRUNCATED_COST = 3

#: The roles that may follow each role, by initial; a conversation begins after "" and ends after "" or "a".
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

EDITS = "cost long, audit string, roles string"


@lru_cache(maxsize=10_000)
def lightest_repair(turns: str) -> tuple[int, str, str]:
    """The cost of the cheapest repair, its edits' initials in order, and the initials of the roles they leave.

    ``turns`` has two characters for each turn: its role's initial, and ``b``
    if it has to go, ``t`` if it breaks off or ``.`` otherwise. A deleted turn
    leaves no role, which is written as ``-``.

    An item's value is its cost, then the turns it covers, then its audit.
    Putting an edit in front never lowers a value and never swaps two of them,
    so no item has to be looked at twice. Two ways to an item that begin with
    the same edit go on from the same item; so the first edit alone decides
    between audits of equal cost, and audits needn't be compared in full.
    """
    n = len(turns) // 2
    agenda = [(0, 0, "", after, None, "") for after in ENDS]
    final: dict[tuple[int, str], tuple] = {}
    goal = (n, "")
    while goal not in final:
        cost, covered, edit, after, rest, role = heapq.heappop(agenda)
        if (covered, after) in final:
            continue
        final[covered, after] = (cost, edit, role, rest)
        item = (covered, after)
        ways = [(INSERT, before, after, 0, 0) for before, roles in NEXT.items() if after in ROLES and after in roles]
        if covered < n:
            initial, fault = turns[2 * (n - covered) - 2], turns[2 * (n - covered) - 1]
            ways.append((DELETE, after, "-", 1, 0))
            if fault != "b":
                extra = TRUNCATED_COST if fault == "t" else 0
                for before, roles in NEXT.items():
                    if after and after in roles:
                        ways += [(KEEP, before, after, 1, extra)] if initial == after else []
                        ways += [(REROLE, before, after, 1, extra)] if after in ROLES else []
        for edit, before, role, turn, extra in ways:
            if (covered + turn, before) not in final:
                heapq.heappush(agenda, (cost + COSTS[edit] + extra, covered + turn, edit, before, item, role))
    audit, roles, at = [], [], goal
    while at is not None:
        _, edit, role, at = final[at]
        audit.append(edit)
        roles.append(role)
    return final[goal][0], "".join(audit), "".join(roles)


def order_turns(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns in ``place`` from 1, and name the first fault of each in ``fault``.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn
    with nulls first, and equal ones by role and text.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "said").orderBy("place"))
    fault = F.when(~F.col("text").rlike(VISIBLE), "blank").when(nth > 1, "duplicate").when(~F.col("text").rlike(FINISHED), "truncated")
    return turns.withColumn("place", place).withColumn("said", F.sha2("text", 256)).withColumn("fault", fault).drop("said")


def _count(condition: Column, name: str) -> Column:
    return F.count(F.when(condition, 1)).alias(name)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and its cheapest repair.

    ``gaps`` counts the numbers missing between its least and greatest turn;
    ``blank``, ``duplicate`` and ``truncated`` its turns with that fault,
    of which only the first in this order counts; ``illegal`` the neighbours
    whose roles can't follow each other. Blank turns and repetitions have to
    go. ``audit`` has the initial of each edit: keep, rerole, delete, insert;
    of equally cheap repairs it is the first in ASCII order. ``roles`` has the
    initial of the role that each edit leaves.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Null roles and texts are empty, and a null conv_id is a conversation like
    any other. Null turns come first and leave no gap. Repeated rows are
    duplicates. An empty table gives no rows. A long conversation is held as two
    characters for each turn; its texts are never brought together.
    """
    order = Window.partitionBy("conv_id").orderBy("place")
    initial = F.substring("role", 1, 1)
    follows = F.concat(F.lag(initial).over(order), initial)
    new = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))
    code = F.concat(
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-"),
        F.when(F.col("fault").isin("blank", "duplicate"), "b").when(F.col("fault") == "truncated", "t").otherwise("."),
    )
    listed = order_turns(turns).select("conv_id", "place", "turn", "fault", follows.alias("follows"), new.alias("new"), code.alias("code"))
    codes = F.transform(F.sort_array(F.collect_list(F.struct("place", "code"))), lambda turn: turn["code"])
    found = listed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count(F.when(F.col("new"), 1)), F.lit(0)).alias("gaps"),
        *[_count(F.col("fault") == fault, fault) for fault in ("blank", "duplicate", "truncated")],
        _count(~F.col("follows").isin("su", "ua", "au"), "illegal"),
        F.array_join(codes, "").alias("codes"),
    )

    @F.pandas_udf(EDITS)
    def repair(codes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([lightest_repair(turns) for turns in codes], columns=["cost", "audit", "roles"])

    return found.withColumn("repair", repair("codes")).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.*")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, ``place`` from 1 with gaps, role and text.

    ``repairs`` is what ``repair_conversations`` returned for the same turns.
    Inserted turns have an empty text.
    """
    each = repairs.where("length(audit) > 0").select("conv_id", "audit", "roles", F.explode(F.expr("sequence(1, length(audit))")).alias("at"))
    edits = each.select("conv_id", "at", F.expr("substring(audit, at, 1)").alias("edit"), F.expr("substring(roles, at, 1)").alias("new_role"))
    given = F.count(F.when(F.col("edit") != INSERT, 1)).over(Window.partitionBy("conv_id").orderBy("at"))
    edits = edits.withColumn("given", F.when(F.col("edit") == INSERT, -F.col("at")).otherwise(given))
    role = F.when(F.col("edit") == KEEP, F.col("role"))
    for initial, name in ROLES.items():
        role = role.when(F.col("new_role") == initial, name)
    kept = order_turns(turns).select(F.col("conv_id").alias("conv"), "place", "role", "text")
    joined = edits.where(F.col("edit") != DELETE).join(kept, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("given") == F.col("place")), "left")
    return joined.select("conv_id", F.col("at").alias("place"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
