from datetime import datetime

import pytest

from clickcredit.operators import clean as CL
from clickcredit.operators import profiles as P
from fixtures import raw_events, raw_purchases


def test_cleaning_keeps_zero_nan_and_repeated_costs(spark):
    # Made-up costs around the limit.
    day = datetime(2026, 4, 9)
    costs = [-0.01, 0.0, None, float("nan"), 7.25, 7.25]
    kept = CL.clean_purchases(raw_purchases(spark, [("basket", day, c, True) for c in costs])).collect()
    assert sorted(str(r.billingCost) for r in kept) == ["0.0", "7.25", "7.25", "nan"]


@pytest.mark.parametrize("mode", ["compat", "strict"])
def test_only_one_whole_json_object_gives_a_map(spark, mode):
    # Made-up attribute texts; all but the first three are not one valid object.
    texts = ['{"a": 1}', "{}", ' {"a": {"b": [1]}} ', '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', '{"a": NaN}', '{"a": 1', "[]", "[1]", "", "null", None, '{"a": 1}]', '{"a":1},{"end":"1"}]']
    rows = [("u", f"e{k:02d}", "app_open", datetime(2026, 4, 9), t) for k, t in enumerate(texts)]
    got = CL.clean_clickstream(raw_events(spark, rows), mode).orderBy("eventId").collect()
    assert [r.attributes for r in got] == [{"a": "1"}, {}, {"a": '{"b":[1]}'}] + [None] * 12


def test_parse_failures_and_key_profile(spark):
    # Made-up events: trailing text, an apostrophe in a value, and a repeated key.
    day = datetime(2026, 4, 9)
    rows = [
        ("u", "tail", "search_product", day, "{'query': 'tea'} tea"),
        ("u", "mark", "search_product", day, '{"query": "cook\'s knife"}'),
        ("u", "twice", "search_product", day, "{'query': 'tea', 'query': 'pot'}"),
        ("u", "none", "search_product", day, None),
        ("u", "blank", "search_product", day, "{'query': null}"),
    ]
    failures = P.attribute_parse_failures(raw_events(spark, rows)).collect()
    assert {(r.eventId, r.directParses) for r in failures} == {("tail", False), ("mark", True)}
    (profile,) = P.attribute_key_profile(CL.clean_clickstream(raw_events(spark, rows))).collect()
    assert tuple(profile) == ("search_product", "query", 2, 1)


def test_time_floor_is_exclusive_and_types_required(spark):
    rows = [
        ("u", "a", "app_open", datetime(1974, 1, 1, 23, 59, 59), "{}"),
        ("u", "b", "app_open", datetime(1974, 1, 2, 0, 0, 0), "{}"),
        ("u", "c", None, datetime(2026, 1, 1), "{}"),
        ("u", "d", "mystery", datetime(2026, 1, 1), None),
        (None, "e", "App_Open", datetime(2026, 1, 1), "oops"),
    ]
    kept = {r.eventId for r in CL.clean_clickstream(raw_events(spark, rows)).collect()}
    assert kept == {"b", "d", "e"}
    reasons = {r.eventId: r.reason for r in CL.rejected_events(raw_events(spark, rows)).collect()}
    assert reasons == {"a": "early_time", "c": "null_type"}


def test_nan_cost_is_kept_and_rejections_have_reasons(spark):
    rows = [("a", None, float("nan"), True), ("b", None, None, True), ("c", None, -3.5, None), ("d", None, 0.0, None)]
    p = raw_purchases(spark, rows)
    assert {r.purchaseId for r in CL.clean_purchases(p).collect()} == {"a", "d"}
    assert {(r.purchaseId, r.reason) for r in CL.rejected_purchases(p).collect()} == {
        ("b", "null_cost"),
        ("c", "negative_cost"),
    }


def test_rejections_and_clean_rows_partition_the_input(spark, data_root):
    from clickcredit.sources.tables import read_clickstream, read_purchases

    folder = f"{data_root}/sf0.01"
    ev = read_clickstream(spark, folder).drop("shard")
    kept = CL.clean_clickstream(ev).select("eventId")
    gone = CL.rejected_events(ev).select("eventId")
    assert kept.count() + gone.count() == ev.count()
    assert kept.unionAll(gone).exceptAll(ev.select("eventId")).count() == 0
    pu = read_purchases(spark, folder).drop("shard")
    assert CL.clean_purchases(pu).count() + CL.rejected_purchases(pu).count() == pu.count()
