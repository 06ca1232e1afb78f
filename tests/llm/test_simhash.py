"""SimHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from meterline.llm import simhash
from meterline.llm.frames import components, table


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=3):
    """Smallest id reachable, by comparing every pair."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= radius and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def as_dict(df):
    return {r.doc_id: (r.bits % 2**64, r.component_id) for r in df.collect()}


def test_groups_equal_plain_comparison(spark, documents):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(12)]
    texts = list(base)
    for text in base:
        for _ in range(4):
            changed = text.split()
            changed[rng.randrange(400)] = "other"
            texts.append(" ".join(changed))
    texts += [None, "", " \t\n", "one", "ONE", "one two", "One\x0btwo", base[0], "é " * 5]
    found = as_dict(simhash.near_duplicates(documents(texts)))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    assert {i: bits for i, (bits, _) in found.items()} == prints
    assert {i: group for i, (_, group) in found.items()} == plain_groups(prints)


def test_hot_buckets_are_sliced_without_losing_links(spark):
    rng = np.random.default_rng(3)
    centre = int(rng.integers(2**63))
    bits = {centre}
    while len(bits) < 150:
        bits.add(centre ^ sum(1 << int(b) for b in rng.choice(60, 2, replace=False)))
    prints = dict(enumerate(sorted(bits), 1))
    classes = spark.createDataFrame([(i, b) for i, b in prints.items()], "representative long, bits long")
    ends = {r.node: r.component for r in components(simhash.links(classes, 3, slice_rows=16)).collect()}
    assert {i: ends.get(i, i) for i in prints} == plain_groups(prints)


def test_near_pairs_over_several_groups():
    rng = np.random.default_rng(1)
    prints = np.concatenate([np.uint64(b) ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)) for b, n in ((7, 150), (2**60, 1), (99, 70))])
    a, b = simhash.near_pairs(prints, np.array([0, 150, 151]), 1)
    group = np.repeat([0, 1, 2], [150, 1, 70])
    expected = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if group[i] == group[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= 1}
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == expected


def test_very_long_text_in_blocks():
    text = (" ".join(str(k % 977) for k in range(400_000))).encode()
    assert len(text) > 1 << 20
    assert simhash.fingerprint(text) == plain_fingerprint(text.decode())


def test_components_of_a_chain_a_star_and_repeats(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(50, 99)] + [(7, 7), (3, 2), (3, 2)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 50 for k in range(50, 99)} | {100: 50}


def test_dropping_keeps_columns_and_one_of_each_group(spark, documents):
    docs = documents(["a b c d", "x y z", "A b c d", None, "x y z"]).withColumn("bits", simhash.F.lit("own"))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


def test_empty_table(spark, documents):
    assert simhash.near_duplicates(documents([])).count() == 0


@pytest.mark.parametrize("name", ["odd"])
def test_whole_table(spark, data_dir, name):
    found = simhash.document_groups(spark, str(data_dir / name)).collect()
    texts = {r.doc_id: r.text for r in table(spark, str(data_dir / name), "documents").collect()}
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{plain_fingerprint(t):016x}" for i, t in texts.items()}
