"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.nearest_vectors import distinct_vectors, hilbert_index, measured_reach, nearest, with_blocks


def test_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_recall_ties_and_unusable_vectors(spark):
    random = np.random.default_rng(0)
    vectors = random.normal(size=(6000, 16))
    vectors[1000:1200] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(6000, None), (6100, [0.0] * 16), (6200, [float("nan")] * 16), (6300, [None] * 16), (6400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for row in nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert set(found) == set(range(0, 6000, 100))
    assert found[0] == list(range(1000, 1010)) and found[1100] == [0, *range(1000, 1009)]
    hits = 0
    for query, ids in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(6000), distance))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert nearest(table.limit(0), F.lit(True)).collect() == []
    assert nearest(table.limit(4), F.lit(True)).count() == 12


def test_repeated_rows_and_ids_against_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(60, 4)).round(1)
    rows = [(i % 50, v.tolist(), "x") for i, v in enumerate(vectors)]
    # Many copies of one row, and one vector under many ids.
    rows += [rows[3]] * 40 + [(100 + i, rows[7][1], None) for i in range(30)] + [(None, rows[1][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    found = nearest(table, F.col("vec_id") % 10 == 0, k=5).collect()

    expected = set()
    known = [(i, np.array(v)) for i, v, _ in rows if i is not None]
    for query in {i for i, _ in known if i % 10 == 0}:
        best = {}
        for vector in (v for i, v in known if i == query):
            for i, other in known:
                if i != query:
                    best[i] = min(best.get(i, np.inf), np.sqrt(((other - vector) ** 2).sum()))
        nearest_ids = sorted(best, key=lambda i: (best[i], i))[:5]
        expected |= {(query, rank, i) for rank, i in enumerate(nearest_ids, 1)}
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == expected
    assert len(found) == len(expected)


def test_reach_follows_the_vectors_not_the_size_of_the_table(spark):
    random = np.random.default_rng(2)
    for clusters in (30, 120):
        centres = random.normal(size=(clusters, 32))
        vectors = np.repeat(centres, 50, axis=0) + 0.05 * random.normal(size=(clusters * 50, 32))
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        points = with_blocks(distinct_vectors(table, F.col("vec_id") % 10 == 0, 11), seed=7)
        assert measured_reach(points, 10) == 1
