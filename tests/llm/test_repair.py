"""Repairs of conversations against all possible ones. All chat turns are made up for the test."""

from __future__ import annotations

from itertools import product

from tests.llm.slow_conversations import cheapest, digest, in_order, report

from meterline.llm import repair
from meterline.llm.frames import table

TURNS = "conv_id long, turn long, role string, text string"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def test_every_short_conversation_gets_its_cheapest_repair():
    kinds = {"s": ("system", "x.", None), "u": ("user", "x.", None), "a": ("assistant", "x.", None), "x": ("tool", "x.", None), "U": ("user", "x", "truncated"), "X": ("", "x", "truncated"), "-": ("user", "", "blank")}
    for n in range(5):
        for letters in product(kinds, repeat=n):
            cost, edits = repair.lightest_edits("".join(letters))
            assert (cost, "".join(e[1] for e in edits)) == cheapest(tuple(kinds[k] for k in letters))[:2], letters


def check(turns, rows):
    found, repaired = repair.repair_conversations(turns)
    expected = {c: report(turns) for c, turns in in_order(rows).items()}
    assert {r.conv_id: tuple(r[name] for name in COUNTS) for r in found.collect()} == {c: r[:-1] for c, r in expected.items()}
    lines = {}
    for r in sorted(repaired.collect()):
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    assert lines == {c: list(r[-1]) for c, r in expected.items() if r[-1]}
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(repaired).collect()}
    assert digests == {c: digest("\n".join(":".join(turn) for turn in turns)) for c, turns in lines.items()}


def test_odd_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes? \n\x0b\x0c"), (1, 4, "assistant", "Yes? \n\x0b\x0c"), (2, None, "system", "Be kind."), (2, 3, None, None), (2, 3, "user", "Why"), (2, 3, "user", "Why"),
        (3, None, "tool", "t" * 50_000), (4, 1, "assistant", "\t"), (5, -2, "user", "é!"), (5, 2, "assistant", "fine. "), (6, 1, "System", "S."), (6, 2, "user", "u."),
    ]
    turns = spark.createDataFrame([(*r, "own", 3) for r in [*rows, (None, 1, "user", "x")]], TURNS + ", fault string, at int")
    check(turns, rows)


def test_empty_table(spark):
    found, repaired = repair.repair_conversations(spark.createDataFrame([], TURNS))
    assert (found.count(), repaired.count(), repair.conversation_digests(repaired).count()) == (0, 0, 0)


def test_a_very_long_conversation():
    cost, edits = repair.lightest_edits("su" + "au" * 20_000 + "u-A")
    assert (cost, len(edits)) == (2 + 3 + 1, 40_006)


def test_whole_table(spark, data_dir):
    turns = table(spark, str(data_dir / "odd"), "conversations")
    check(turns, [tuple(row) for row in turns.collect()])
