"""Exact quantiles against sorting."""

import numpy as np
import pytest

from clickcredit.operators.quantiles import exact_quantiles
from clickcredit.plans import batch


def test_equal_to_sorting_with_one_group_holding_most_rows(spark):
    rng = np.random.default_rng(1)
    groups = {"big": rng.integers(0, 1 << 50, 3000), None: rng.integers(0, 50, 200), "few": np.array([1, 2, 3, 10]), "one": np.array([-7])}
    groups["signed"] = rng.integers(-(1 << 40), 1 << 40, 101)
    rows = [(group, int(v)) for group, values in groups.items() for v in values] + [("few", None), ("none", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", [0.5, 0.9, 0.0, 1.0]).collect()
    assert {r.g for r in found} == set(groups)
    for r in found:
        assert r.n == len(groups[r.g])
        assert r.quantiles == pytest.approx(np.quantile(groups[r.g], [0.5, 0.9, 0, 1]).tolist(), rel=1e-12)
        if r.g == "few":
            assert r.quantiles[:2] == pytest.approx([2.5, 7.9])


def test_null_groups_survive_a_sorted_join(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([(None, "a", v) for v in range(5)] + [(None, None, 9)], "g string, h string, v long")
        found = {r.h: r.quantiles for r in exact_quantiles(rows, ["g", "h"], "v", [0.5]).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert found == {"a": [2.0], None: [9.0]}


def test_session_profile_on_shared_table(spark, data_root):
    folder, lengths = f"{data_root}/sf0.01", {}
    for s in batch.strict_sessions(spark, folder).where("closed").collect():
        lengths.setdefault(s.campaignId, []).append(((s.endTime - s.startTime).total_seconds(), s.events))
    found = {r.campaignId: tuple(r)[1:] for r in batch.session_duration_profile(spark, folder).collect()}
    assert found.keys() == lengths.keys()
    for campaign, values in lengths.items():
        seconds, events = (np.quantile(column, [0.5, 0.9]).tolist() for column in zip(*values))
        assert found[campaign] == pytest.approx((len(values), *seconds, *events)), campaign
