import numpy as np
import pytest
from pyspark.sql import functions as F

from quotewise.llm import neighbours


@pytest.mark.parametrize("cell_rows", [neighbours.ROWS_PER_CELL, 200])
def test_recall_against_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(neighbours, "ROWS_PER_CELL", cell_rows)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((20, 32))[rng.integers(20, size=1500)] + 0.4 * rng.standard_normal((1500, 32))
    vectors[1400:] = vectors[1400]  # many equal vectors
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(spark, table, F.col("vec_id") % 50 == 0).toPandas()
    hits = 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        far = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(len(far)), far))[:10]
        assert rows["rank"].tolist() == list(range(1, 11))
        assert rows.score.tolist() == pytest.approx(far[rows.vec_id].tolist())
        hits += len(set(best) & set(rows.vec_id))
    assert found.query_id.nunique() == 30
    assert hits >= 0.9 * 300


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    rows += [(6, [1.0, 0.0]), (7, [2.0, 0.0]), (8, [1.0, 2.0, 3.0]), (None, [5.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(spark, table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found][:2] == [(6, 0.0), (7, 1.0)]
    assert neighbours.nearest_neighbours(spark, table.limit(0), F.col("vec_id") == 0).count() == 0


def test_chi_square_distribution():
    assert neighbours.chi_square_cdf(np.array([0.0, 7.344, 15.507]), 8) == pytest.approx([0, 0.5, 0.95], abs=1e-3)
