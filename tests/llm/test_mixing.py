import re

import pytest

from clickcredit.llm import mixing
from clickcredit.sources.tables import read_table


def fill_up(sizes, weights=(5, 2, 1), limit=3):
    """Targets by repeated resharing, as a person would do it."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, target = float(sum(sizes.values())), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if weight[s] * level > limit * sizes[s]}
        if not above:
            return target | {s: weight[s] * level for s in open_}
        for s in above:
            target[s] = limit * sizes[s]
            left -= target[s]
        open_ -= above
    return target


def check_mix(documents):
    rows = [r.asDict() for r in mixing.mix_sources(documents).select("document.*", "size", "source_size", "target", "copies").collect()]
    sizes = {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    wanted = fill_up(sizes)
    for source, size in sizes.items():
        own = [r for r in rows if r["source"] == source]
        assert {r["source_size"] for r in own} == {size}
        assert own[0]["target"] == pytest.approx(wanted[source])
        expected = len(own) * (wanted[source] / size if size else 0)
        assert abs(sum(r["copies"] for r in own) - expected) <= 1
        assert all(0 <= r["copies"] <= 3 for r in own)
    return rows


def test_small_sources_stop_at_their_limit(spark):
    rows = [(i, "big", "w " * 50) for i in range(40)] + [(100, "a", "one"), (101, None, "two words"), (102, "a", None), (103, "b", ""), (104, "b", " \t")]
    check_mix(spark.createDataFrame(rows, "doc_id long, source string, text string"))


def test_shared_documents_mix_near_their_targets_and_agree_on_reruns(spark, data_root):
    documents = read_table(spark, f"{data_root}/sf0.01", "documents")
    rows = check_mix(documents)
    again = mixing.mix_sources(documents.repartition(7)).select("document.doc_id", "copies").collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in rows}
    taken = sum(r["copies"] * r["size"] for r in rows)
    assert taken == pytest.approx(sum(r["size"] for r in rows), rel=0.05)


def test_buckets_continue_one_sum(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 10)
    check_mix(spark.createDataFrame([(i, "ab"[i % 7 == 0], "w " * (i % 9)) for i in range(300)], "doc_id long, source string, text string"))


def test_mix_repeats_whole_rows_despite_clashing_names(spark):
    documents = spark.createDataFrame([(1, "a", "x y", 9, 8), (1, "a", "x y", 9, 8), (None, "b", "z", 7, 6)], "doc_id long, source string, text string, size int, copies int")
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in documents.collect()}
    assert mixing.mixed_documents(documents.limit(0)).count() == 0
