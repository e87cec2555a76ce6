import numpy as np
import pytest

from clickcredit.llm import quality
from clickcredit.sources.tables import read_table


def test_pair_sum_equals_plain_loops():
    rng = np.random.default_rng(3)
    n = (1 << quality.WORD_BITS) + len(quality.STATISTICS)
    machine = quality.Machine(0.3, rng.normal(size=n), rng.normal(size=(n, 4)))
    slots, numbers = np.array([5, 9, 700]), rng.random((1, len(quality.STATISTICS)))
    features = {int(s): 3**-0.5 for s in slots} | {(1 << quality.WORD_BITS) + k: v for k, v in enumerate(numbers[0])}
    expected = 0.3 + sum(machine.weights[f] * v for f, v in features.items())
    items = list(features.items())
    expected += sum(machine.factors[f] @ machine.factors[g] * v * w for k, (f, v) in enumerate(items) for g, w in items[:k])
    assert machine.parts(quality.Features(slots, np.array([0, 3]), numbers))[0][0] == pytest.approx(expected)


def test_held_out_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r["quality"] for r in read_table(spark, folder, "labels").collect()}
    rows = [r for r in quality.quality_scores(spark, folder).collect() if r["held_out"] and labels.get(r["doc_id"]) is not None]
    scores, good = np.array([r["score"] for r in rows]), np.array([labels[r["doc_id"]] for r in rows])
    predicted = np.array([r["predicted"] for r in rows])
    assert ((scores >= 0) & (scores <= 1)).all()
    assert (scores[good == 1][:, None] > scores[good == 0]).mean() > 0.98
    assert (predicted == good).mean() > 0.97


def test_odd_rows_get_a_score(spark):
    rows = [(1, None, None, 5), (2, "", 0, 6), (2, "", 0, 6), (None, "word " * 50_000, -4, 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, score int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.score_quality(documents, quality.train_on(documents, labels))
    assert [r["score"] for r in scored.collect()] == [0.5] * 4
    assert quality.good_documents(documents, labels).columns == documents.columns
    assert quality.good_documents(documents.limit(0), labels).count() == 0
