from pyspark.sql import functions as F

from clickcredit.operators import reports as R
from clickcredit.schemas import ATTRIBUTION_COLUMNS

ATTRIBUTION_DDL = (
    "purchaseId string, purchaseTime timestamp, billingCost double, isConfirmed boolean, "
    "campaignId string, channelId string, sessionId string"
)


def _attribution(spark, rows):
    return spark.createDataFrame(rows, ATTRIBUTION_DDL).select(*ATTRIBUTION_COLUMNS)


def test_top_campaigns_counts_only_confirmed_revenue(spark):
    # Made-up revenue: campaign k earns k in two confirmed halves; refused payments
    # would turn the order round.
    rows = []
    for k in range(1, 15):
        rows += [(f"p{k}-{half}", None, k / 2, True, f"c{k}", "ch", "s") for half in "ab"]
        rows += [(f"q{k}", None, 1000.0 / k, False, f"c{k}", "ch", "s")]
    top = R.top_campaigns(_attribution(spark, rows)).collect()
    assert [(r.campaignId, r.totalBilling) for r in top] == [(f"c{k}", float(k)) for k in range(14, 4, -1)]


def test_top_campaigns_ties_nan_and_null(spark):
    rows = [
        ("a", None, 5.0, True, "b", None, None),
        ("b", None, 5.0, True, "a", None, None),
        ("c", None, 5.0, True, None, None, None),
        ("d", None, float("nan"), True, "z", None, None),
        ("e", None, 1.0, True, "z", None, None),
        ("f", None, 9.0, None, "y", None, None),
    ]
    top = R.top_campaigns(_attribution(spark, rows)).collect()
    assert [r.campaignId for r in top] == ["z", "a", "b", None]
    assert top[0].totalBilling != top[0].totalBilling


def test_revenue_is_exact_for_cents(spark):
    rows = [(f"p{i}", None, 0.1, True, "c", None, None) for i in range(1000)]
    (r,) = R.campaign_revenue(_attribution(spark, rows)).collect()
    assert r.totalBilling == 100.0


def test_top_channels_keep_ties(spark):
    # Made-up sessions: radio and post bring two each, mail one that buys three times.
    sessions = {"radio": ["r1", "r2", "r2"], "post": ["o1", "o2"], "mail": ["m1", "m1", "m1"]}
    rows = [("p", None, 1.0, None, "spring", channel, s) for channel, ids in sessions.items() for s in ids]
    got = R.top_channels(_attribution(spark, rows)).collect()
    assert {(r.channelId, r.campaignId) for r in got} == {("radio", "spring"), ("post", "spring")}


def test_rank_channels_dense_and_ordered(spark):
    counts = spark.createDataFrame(
        [("a", "1", 3), ("b", "1", 3), ("c", "1", 1), ("d", None, 2), ("e", "2", 0), (None, "2", 0)],
        "channelId string, campaignId string, totalSessions long",
    )
    got = [(r.rank, r.channelId, r.campaignId) for r in R.rank_channels(counts).collect()]
    assert got[0] == (1, "d", None)
    assert sorted(got[1:3]) == [(1, "a", "1"), (1, "b", "1")]
    assert got[3] == (2, "c", "1")
    assert sorted(got[4:], key=str) == sorted([(1, "e", "2"), (1, None, "2")], key=str)
    winners = R.top_channels_from_counts(counts).collect()
    assert {(r.campaignId, r.channelId) for r in winners} == {("1", "a"), ("1", "b"), ("2", "e"), ("2", None)}


def test_approximate_counts_close_to_exact(spark):
    rows = []
    for pair in range(6):
        for s in range(pair * 700):
            rows.append((f"p{pair}-{s}", None, 1.0, True, f"c{pair}", "ch", f"s{s % (pair * 350 + 1)}"))
    rows.append(("x", None, 1.0, True, "empty", "ch", None))
    att = _attribution(spark, rows)
    exact = {(r.channelId, r.campaignId): r.totalSessions for r in R.channel_session_counts(att).collect()}
    approx = {(r.channelId, r.campaignId): r.totalSessions for r in R.channel_session_counts_approx(att).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
    assert approx[("ch", "empty")] == 0
    assert att.where(F.col("sessionId").isNull()).count() == 1


def test_approximate_counts_on_shared_tables(spark, data_root):
    from clickcredit.plans import batch

    folder = f"{data_root}/sf0.01"
    exact = {(r.channelId, r.campaignId): r.totalSessions for r in batch.channel_session_counts_strict(spark, folder).collect()}
    att = batch.purchase_attribution_strict(spark, folder)
    approx = {(r.channelId, r.campaignId): r.totalSessions for r in R.channel_session_counts_approx(att).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_approximate_counts_use_sketches_for_large_pairs(spark):
    rows = [(f"p{i}", None, 1.0, True, "big", "ch", f"s{i}") for i in range(3000)]
    rows += [(f"q{i}", None, 1.0, True, "small", "ch", f"s{i % 13}") for i in range(50)]
    att = _attribution(spark, rows)
    got = {r.campaignId: r.totalSessions for r in R.channel_session_counts_approx(att).collect()}
    assert got["small"] == 13
    assert abs(got["big"] - 3000) <= 150


def test_revenue_of_unusual_costs(spark):
    # Made-up costs that don't fit a decimal number: none is lost, and none stops the report.
    costs = {"inf": [1.0, float("inf")], "huge": [1e23, 2.0], "tiny": [4e-7, 4e-7], "nan": [float("nan"), float("inf")], "usual": [0.1, 0.2]}
    rows = [("p", None, cost, True, campaign, None, None) for campaign, values in costs.items() for cost in values]
    rows.append(("p", None, None, True, "none", None, None))
    got = {r.campaignId: r.totalBilling for r in R.campaign_revenue(_attribution(spark, rows)).collect()}
    assert got.pop("nan") != 0 and got.pop("none") is None
    assert got == {"inf": float("inf"), "huge": 1e23 + 2.0, "tiny": 8e-7, "usual": 0.3}
