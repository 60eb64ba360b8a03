"""Repair of conversations whose turns are missing, repeated, cut off or carry the wrong role.

A sound conversation alternates between user and assistant, behind at most one
system turn. A generalised LR parser reads the turns against this grammar and
may keep, rerole or delete each one and insert empty ones, at a cost. It follows
all readings at once on a graph-structured stack: a node is a parser state and
the node below it, so readings share what lies below, and readings that reach
an equal top are merged into the cheapest.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depadopt.llm.tables import stored

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

# Parser of: conversation -> nothing | pairs | system pairs;  pairs -> pair | pairs pair;  pair -> user assistant
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (5, "u"): 2, (2, "a"): 6}
REDUCE = {4: ("pairs", 1), 6: ("pair", 2), 7: ("pairs", 2)}
GOTO = {(0, "pair"): 4, (1, "pair"): 4, (3, "pair"): 7, (5, "pair"): 7, (0, "pairs"): 3, (1, "pairs"): 5}
ACCEPT = {0, 3, 5}
EMPTY = (0, None)

ROLES = {"u": "user", "a": "assistant"}
PLAN = "struct<cost:bigint,audit:string,turns:array<struct<place:int,role:string>>>"
SPACE = r"\x20\x09-\x0D"


@functools.cache
def push(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of ``role``, with all completed rules reduced; None where the grammar forbids it."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        rule, size = REDUCE[stack[0]]
        for _ in range(size):
            stack = stack[1]
        stack = (GOTO[stack[0], rule], stack)
    return stack


def merge(tops: dict, stack: tuple | None, reading: tuple) -> bool:
    """Keep the reading with the least (cost, audit) of those that reach ``stack``; whether this one is it."""
    if stack is None or stack in tops and tops[stack][:2] <= reading[:2]:
        return False
    tops[stack] = reading
    return True


def insert_turns(tops: dict) -> dict:
    """``tops`` and all that inserted turns reach from them."""
    tops, fresh = dict(tops), list(tops)
    while fresh:
        stack = fresh.pop()
        cost, (rank, letters), edits = tops[stack]
        for role, name in ROLES.items():
            after = push(stack, role)
            if merge(tops, after, (cost + INSERT, (rank, letters + "I"), (edits, "I", None, name))):
                fresh.append(after)
    return tops


def plan_repair(turns: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, audit and resulting turns of the cheapest repair.

    ``turns`` has one character a turn: the initial of its role, in upper case
    if the text is cut off, or ``x`` if the turn must go. Other letters than s, u
    and a stand for roles that the grammar lacks. The audit has the
    initial of every edit in order; of equally cheap ones the least wins. A
    resulting turn is (place in the input or None, new role or None).

    Readings are (cost, (rank, letters), edits): ``rank`` orders the audits up
    to the turn before and ``letters`` continue them. None of these is the
    beginning of another, as all end with an edit of the same turn, so ranks
    stand for whole audits and long conversations take linear time.
    """
    tops = {EMPTY: (0, (0, ""), None)}
    for place, turn in enumerate(turns):
        role, extra = turn.lower(), CUT_OFF if turn.isupper() else 0
        after: dict = {}
        for stack, (cost, (rank, letters), edits) in insert_turns(tops).items():
            merge(after, stack, (cost + DELETE, (rank, letters + "D"), (edits, "D", place, None)))
            if turn != "x":
                merge(after, push(stack, role), (cost + KEEP + extra, (rank, letters + "K"), (edits, "K", place, None)))
                for other, name in ROLES.items():
                    merge(after, push(stack, other), (cost + REROLE + extra, (rank, letters + "R"), (edits, "R", place, name)))
        ranks = {audit: i for i, audit in enumerate(sorted({audit for _, audit, _ in after.values()}))}
        tops = {stack: (cost, (ranks[audit], ""), edits) for stack, (cost, audit, edits) in after.items()}
    cost, _, edits = min((r for s, r in insert_turns(tops).items() if s[0] in ACCEPT), key=lambda r: r[:2])
    audit, result = [], []
    while edits:
        edits, edit, place, name = edits
        audit.append(edit)
        if edit != "D":
            result.append((place, name))
    return cost, "".join(reversed(audit)), result[::-1]


def plan_repairs(turns: pa.Array) -> pa.Array:
    """``plan_repair`` of every value; the same sequence of turns is parsed once."""
    known = {t: plan_repair(t) for t in set(turns.to_pylist())}
    plans = [known[t] for t in turns.to_pylist()]
    return pa.array([{"cost": cost, "audit": audit, "turns": [{"place": p, "role": r} for p, r in result]}
                     for cost, audit, result in plans],
                    pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(
                        pa.struct([("place", pa.int32()), ("role", pa.string())])))]))


def find_faults(turns: DataFrame) -> DataFrame:
    """Turns in order, each with its ``place`` in the conversation (from 0) and its ``fault``, if any.

    The first that applies counts: ``blank`` (no text but white space),
    ``duplicate`` (role and text occur earlier in the conversation) or
    ``truncated`` (the text does not end with a full stop, exclamation or
    question mark).
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversation = Window.partitionBy("conv_id")
    rows = rows.withColumn("place", F.row_number().over(conversation.orderBy(F.asc_nulls_first("turn"), "role", "text")) - 1)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    return rows.withColumn("fault", F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(earlier, "duplicate")
                           .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports on the conversations in ``turns`` (conv_id, turn, role, text), and their repaired turns.

    A report has conv_id; ``gaps``, the turn numbers missing between the first
    and the last; the number of ``blank``, ``duplicate`` and ``truncated``
    turns and of ``illegal`` neighbours (roles other than system-user,
    user-assistant and assistant-user); and the ``cost`` and ``audit`` of the
    cheapest repair. Repaired turns are (conv_id, at, role, text), numbered
    from 0; inserted ones have an empty text.

    Turns are taken in the order of ``turn`` (NULL first), then role and text.
    A NULL text counts as empty and a NULL role as one that the grammar lacks;
    rows with a NULL conv_id form one conversation; other columns are dropped.
    An empty table gives two empty ones. A conversation's texts are never held
    together: only one character a turn is, as in the audit.
    """
    rows = stored(find_faults(turns), "turns")
    order = Window.partitionBy("conv_id").orderBy("place")
    initial = F.left("role", F.lit(1))
    neighbours = F.concat(F.lag(initial).over(order), initial)
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(~initial.isin("s", "u", "a"), "o")
            .otherwise(initial))
    reports = rows.select(
        "conv_id", "turn", "place", "fault", (~neighbours.isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn") != F.coalesce(F.lag("turn").over(order), F.col("turn") - 1)).alias("new"),
        F.when(F.col("fault") == "truncated", F.upper(code)).otherwise(code).alias("code"))
    reports = reports.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.expr("listagg(code, '') within group (order by place)").alias("code"))
    reports = stored(reports.withColumn("plan", F.arrow_udf(plan_repairs, PLAN)("code")), "repair-plans")
    results = reports.select("conv_id", F.posexplode("plan.turns").alias("at", "t")).select(
        F.col("conv_id").alias("conv"), "at", F.col("t.place").alias("from"), F.col("t.role").alias("new_role"))
    repaired = (results.join(rows, results["conv"].eqNullSafe(rows["conv_id"]) & (results["from"] == rows["place"]), "left")
                .select(F.col("conv").alias("conv_id"), "at", F.coalesce("new_role", "role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))
    return reports.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit"), repaired
