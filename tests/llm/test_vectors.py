"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np

from meterline.llm import vectors


def plain(rows, threshold=0.95):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    links = {i: [j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= threshold] for i in unit}
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, near in links.items():
            low = min([group[i], *(group[j] for j in near)])
            changed |= low < group[i]
            group[i] = low
    return {i: (len(links.get(i, [])), group[i], group[i] == i) for i, _ in rows}


def found(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("n", vectors.F.lit("own"))
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(df, **options).collect()}


def test_groups_equal_all_cosines(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(120, 24))
    near = np.repeat(base[:20], 8, axis=0) + rng.normal(size=(160, 24)) * 0.15
    hot = base[0] + rng.normal(size=(90, 24)) * 0.05
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate([*base, *near, *hot, *[base[3]] * 7, -base[3], 2 * base[3]])]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    expected = plain(rows)
    assert found(spark, rows) == expected
    assert found(spark, rows, slice_rows=40) == expected


def test_links_across_cells_when_vectors_vary_in_few_directions(spark):
    rng = np.random.default_rng(6)
    flat = rng.normal(size=(900, 3)) @ rng.normal(size=(3, 24))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(flat)]
    assert found(spark, rows) == plain(rows)
    assert found(spark, rows, slice_rows=60) == plain(rows)


def test_rows_without_an_id_stand_alone(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0]), (None, [1.0, 2.0]), (None, [3.0, 1.0]), (4, [1.0, 2.0]), (5, [1.0, 2.0])], "vec_id long, embedding array<float>")
    rows = [tuple(r) for r in vectors.near_duplicates(df).collect()]
    assert sorted(rows, key=str) == sorted([(None, 0, None, True)] * 3 + [(4, 1, 4, True), (5, 1, 4, False)], key=str)


def test_empty_table(spark):
    assert found(spark, []) == {}


def test_recall_on_the_whole_table(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in vectors.table(spark, folder, "embeddings").collect()]
    unit = np.stack([np.array(v) for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    expected = sum(int((unit[k:k + 1000] @ unit.T >= 0.95).sum()) for k in range(0, len(unit), 1000)) - len(unit)
    links = vectors.embedding_groups(spark, folder).agg({"n_links": "sum"}).first()[0]
    assert 0.99 * expected <= links <= expected
