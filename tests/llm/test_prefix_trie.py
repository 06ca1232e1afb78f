"""The trie of conversations' beginnings against one built in memory. All chat turns are made up for the test."""

from __future__ import annotations

import random

import pytest
from tests.llm.slow_conversations import in_order, trie

from meterline.llm import prefix_trie
from meterline.llm.frames import table

TURNS = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def nodes(found):
    rows = [tuple(row) for row in found.select(COLUMNS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def expected(rows, ids=()):
    found = {c: [(role, text) for _, role, text in turns] for c, turns in in_order(rows).items()}
    return trie({c: [] for c in ids} | found)


@pytest.mark.parametrize("cells", [1, prefix_trie.SKETCH_CELLS])
def test_random_conversations_whatever_the_sketch(spark, cells):
    chance = random.Random(5)
    rows = [(c, t, chance.choice(["user", "assistant"]), chance.choice(["a", "é", ""])) for c in range(120) for t in range(chance.randrange(1, 7))]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.range(-3, 130).withColumnRenamed("id", "conv_id")
    assert nodes(prefix_trie.prefix_trie(turns, ids, sketch_cells=cells)) == expected(rows, range(-3, 130))


def test_nulls_copies_and_clashing_columns(spark):
    rows = [(1, None, "user", "x"), (1, 2, None, None), (2, 5, "user", "x"), (2, 6, "", ""), (3, 1, "use", "rx"), (3, 1, "use", "rx"), (4, None, None, None), (None, 1, "user", "x")]
    turns = spark.createDataFrame([(*r, "own", 7) for r in rows], TURNS + ", prefix string, depth int")
    assert nodes(prefix_trie.prefix_trie(turns)) == expected([r for r in rows if r[0] is not None])


def test_one_conversation_and_none(spark):
    one = spark.createDataFrame([(7, 0, "user", "x" * 100_000)], TURNS)
    assert nodes(prefix_trie.prefix_trie(one)) == expected([(7, 0, "user", "x" * 100_000)])
    assert prefix_trie.prefix_trie(one.limit(0)).count() == 0
    assert nodes(prefix_trie.prefix_trie(one.limit(0), one)) == trie({7: []})


def test_whole_table(spark, data_dir):
    turns = table(spark, str(data_dir / "sf0.01"), "conversations")
    assert nodes(prefix_trie.prefix_trie(turns)) == expected([tuple(row) for row in turns.collect()])
