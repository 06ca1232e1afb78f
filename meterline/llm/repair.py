"""Damaged conversations and their cheapest repair.

A sound conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant. A repair keeps, re-assigns, deletes and inserts
turns. It is the lightest derivation of a weighted deduction system whose items say
"the turns from here on can be repaired if the roles so far ended thus". Items leave
an agenda by weight: cost, then turns covered, then the letter of the first edit.
Every deduction makes that weight grow, so an item is final when it leaves, and the
search ends with the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.frames import cut

#: How the roles so far ended.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn of each role leads from each end.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The other way round: the ends from which a role leads to an end, and those from which a user or assistant turn does.
LEADS = {role: [[end for end, after in follows.items() if after == to] for to in range(4)] for role, follows in FOLLOWS.items()}
NEW_TURN = [LEADS["u"][to] + LEADS["a"][to] for to in range(4)]
#: Edits in the order of their letters; the first one stands for the end of the conversation.
NOTHING, DELETE, INSERT, KEEP, REROLE = range(1, 6)
LETTERS = "  DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
ROLES = {"u": "user", "a": "assistant"}
#: Blank, tab, line feed, vertical tab, form feed and carriage return as an SQL string.
WHITE = r" \t\n\u000B\u000C\r"


def lightest_edits(turns: str) -> tuple[int, list[tuple[int, str, str | None]]]:
    """Cost and edits (number of the turn, letter, new role) of the cheapest repair; of equally cheap ones the first by letters.

    ``turns`` has a letter for each turn: its role's initial, upper-case if the turn
    is cut short, and ``-`` for one that must go.
    """
    n = len(turns)
    edits = bytearray(4 * (n + 1))  # the first edit of every final item
    # a weight is one number: cost, turns covered, edit and end
    agenda = [NOTHING << 2 | START, NOTHING << 2 | ASSISTANT]
    while not edits[4 * n + START]:
        weight = heappop(agenda)
        end, (cost, covered) = weight & 3, divmod(weight >> 5, n + 1)
        if edits[4 * covered + end]:
            continue
        edits[4 * covered + end] = weight >> 2 & 7

        def deduce(edit: int, ends: list[int], more: int = 0, cost: int = cost, covered: int = covered) -> None:
            base = (cost + COSTS[edit] + more) * (n + 1) + covered + (edit != INSERT)
            for before in ends:
                heappush(agenda, (base << 3 | edit) << 2 | before)

        deduce(INSERT, NEW_TURN[end])
        if covered < n:
            turn = turns[n - covered - 1]
            deduce(DELETE, [end])
            if turn != "-":
                short = turn.isupper()
                if turn.lower() in LEADS:
                    deduce(KEEP, LEADS[turn.lower()][end], short)
                deduce(REROLE, NEW_TURN[end], short)
    total, found = cost, []
    covered, end = n, START
    while (edit := edits[4 * covered + end]) != NOTHING:
        at = 0 if edit == INSERT else n - covered + 1
        role = None
        if edit == KEEP:
            end = FOLLOWS[turns[at - 1].lower()][end]
        elif edit != DELETE:
            role = "a" if end == USER else "u"
            end = FOLLOWS[role][end]
        found.append((at, LETTERS[edit], ROLES.get(role)))
        covered -= edit != INSERT
    return total, found


def repairs(turns: DataFrame) -> DataFrame:
    """(conv_id, cost, audit, edits) of each conversation, from rows (conv_id, at, letter)."""
    edit = pa.struct([("at", pa.int32()), ("edit", pa.string()), ("role", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(edit))])

    def repaired(conversation: int, letters: list[str]) -> pa.RecordBatch:
        cost, edits = lightest_edits("".join(letters))
        row = {"conv_id": conversation, "cost": cost, "audit": "".join(e[1] for e in edits), "edits": [dict(zip(("at", "edit", "role"), e, strict=True)) for e in edits]}
        return pa.RecordBatch.from_pylist([row], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, letters = None, []
        for batch in batches:
            for conversation, letter in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if conversation != current and letters:
                    yield repaired(current, letters)
                    letters = []
                current = conversation
                letters.append(letter)
        if letters:
            yield repaired(current, letters)

    ordered = turns.select("conv_id", "letter", "at").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return ordered.select("conv_id", "letter").mapInArrow(run, "conv_id long, cost long, audit string, edits array<struct<at:int,edit:string,role:string>>")


def judged(conversations: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """The turns (conv_id, at, turn, role, text) in order, each with its fault and what it adds to the report."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role_column, text_column))
    rows = conversations.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("conv_id"), F.col(turn_column).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    # One shuffle serves both windows; sorts spill, so a conversation of any length fits.
    rows = rows.repartition("conv_id").withColumn("earlier", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) - 1)
    rows = rows.select(
        "*", F.row_number().over(order).alias("at"), F.lag("turn").over(order).alias("turn_before"), F.lag(F.substring("role", 1, 1)).over(order).alias("initial_before"),
        F.expr(f"substr(trim(TRAILING '{WHITE}' FROM text), -1, 1)").alias("last_letter"), F.substring("role", 1, 1).alias("initial"),
    )
    rows = rows.withColumn("fault", F.expr("CASE WHEN last_letter = '' THEN 'blank' WHEN earlier > 0 THEN 'duplicate' WHEN last_letter NOT IN ('.', '!', '?') THEN 'truncated' END"))
    known = "CASE WHEN initial IN ('s', 'u', 'a') THEN initial ELSE 'x' END"
    return rows.select(
        "conv_id", "at", "turn", "role", "text", "fault",
        F.expr(f"CASE WHEN fault IN ('blank', 'duplicate') THEN '-' WHEN fault = 'truncated' THEN upper({known}) ELSE {known} END AS letter"),
        F.expr("turn IS NOT NULL AND NOT turn <=> turn_before AS new_turn"),
        F.expr("at > 1 AND concat(initial_before, initial) NOT IN ('su', 'ua', 'au') AS illegal"),
    )


def repair_conversations(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the repaired conversations.

    The first table has a row per conversation: ``gaps`` in its turn numbers, turns
    that are ``blank``, ``duplicate`` or ``truncated`` (end without a full stop,
    exclamation or question mark; only a turn's first fault counts), ``illegal``
    neighbours by role, and the ``cost`` and ``audit`` of the cheapest repair: a letter
    for every turn kept (K, free), re-assigned to user or assistant (R, 2), deleted (D,
    3; blank and duplicate turns must go) or inserted (I, 2). Cut-short turns that stay
    cost 1 more. The second table (conv_id, at, role, text) holds the repaired turns.

    Turns come in the order of their number, those without one first, then by role and
    text. A null role or text counts as empty; a role is known by its first letter. Rows
    without a conversation id belong to no conversation and are left out; an empty table
    gives empty ones. Other columns are ignored.
    """
    turns = cut(judged(conversations, id_column, turn_column, role_column, text_column), "turns")
    found = cut(repairs(turns), "repairs")
    faults = (F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated"))
    report = turns.groupBy("conv_id").agg(F.expr("coalesce(max(turn) - min(turn) + 1 - count_if(new_turn), 0) AS gaps"), *faults, F.count_if("illegal").alias("illegal"))
    edits = found.select("conv_id", F.posexplode("edits").alias("place", "edit")).selectExpr("conv_id", "place + 1 AS place", "edit.at", "edit.edit", "edit.role AS new_role").where("edit != 'D'")
    repaired = edits.join(turns.select("conv_id", "at", "role", "text"), ["conv_id", "at"], "left").select(
        "conv_id", F.col("place").alias("at"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report.join(found.drop("edits"), "conv_id"), repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, which stream through the digest in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if conversation == current:
                    digest.update(b"\n" + line.as_py())
                    continue
                if current is not None:
                    done.append({"conv_id": current, "sha256": digest.hexdigest()})
                current, digest = conversation, hashlib.sha256(line.as_py())
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if current is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "sha256": digest.hexdigest()}])

    lines = turns.select("conv_id", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"), "at").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return lines.select("conv_id", "line").mapInArrow(run, "conv_id long, sha256 string")
