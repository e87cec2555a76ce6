import numpy as np
import pytest

from clickcredit.llm import neighbours
from clickcredit.sources.tables import read_table


def brute_force(vectors, queries, count=20):
    keys = np.array([k for k, _ in vectors])
    rows = np.array([v for _, v in vectors], dtype=np.float64)
    found = {}
    for key in queries:
        scores = (rows * rows[keys == key][0]).sum(axis=1)
        order = [k for k in np.lexsort((keys, -scores)) if keys[k] != key][:count]
        found[key] = [(int(keys[k]), scores[k]) for k in order]
    return found


def results(frame):
    found = {}
    for r in frame.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_recall_and_exact_scores_on_shared_vectors(spark, data_root):
    folder = f"{data_root}/sf0.1"
    vectors = [(r["vec_id"], r["embedding"]) for r in neighbours.usable(read_table(spark, folder, "embeddings"), "embedding").collect()]
    expected = brute_force(vectors, [k for k, _ in vectors if k % 20 == 0])
    found = results(neighbours.nearest_vectors(spark, folder))
    assert set(found) == set(expected)
    hits = [len({k for k, _ in found[q]} & {k for k, _ in expected[q]}) / 20 for q in expected]
    assert np.mean(hits) >= 0.9
    scores = {(q, k): s for q, best in expected.items() for k, s in best}
    assert all(s == pytest.approx(scores[q, k], abs=1e-14) for q, best in found.items() for k, s in best if (q, k) in scores)


def test_ties_odd_vectors_and_small_tables(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 50)
    same = [(k, [0.6, 0.8, 0.1, 0.3]) for k in range(200)]
    odd = [(900, None), (901, [0.0] * 4), (902, [None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (905, [1.0]), (906, [])]
    frame = spark.createDataFrame([*same, *odd], "vec_id long, embedding array<float>")
    found = results(neighbours.search(frame, frame.where("vec_id in (3, 900, 901, 905)")))
    assert list(found) == [3]
    assert [k for k, _ in found[3]] == [k for k in range(21) if k != 3]
    few = spark.createDataFrame(same[:3], "vec_id long, embedding array<float>")
    assert [k for k, _ in results(neighbours.search(few, few.limit(1)))[0]] == [1, 2]
    assert neighbours.search(few.limit(0), few).count() == 0
    assert neighbours.search(few, few.limit(0)).count() == 0


def test_very_small_vectors_find_their_nearest(spark):
    rng = np.random.default_rng(4)
    vectors = [(k, (rng.normal(size=8) * 1e-7).tolist()) for k in range(300)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = results(neighbours.search(frame, frame.where("vec_id < 10"), seen_share=1.0))
    expected = brute_force(vectors, range(10))
    assert {q: [k for k, _ in best] for q, best in found.items()} == {q: [k for k, _ in best] for q, best in expected.items()}


def test_cells_come_in_order_of_summed_nearness():
    rng = np.random.default_rng(2)
    index = neighbours.MultiIndex((rng.normal(size=(6, 3)), rng.normal(size=(6, 3))), np.ones((6, 6), dtype=int))
    query = rng.normal(size=6)
    near = [index.halves[0][i] @ query[:3] + index.halves[1][j] @ query[3:] for i, j in index.visit(query, 36)]
    assert len(near) == 36 and near == sorted(near, reverse=True)
