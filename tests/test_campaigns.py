"""Touch paths, cohorts and shared audiences against plain loops over all events."""

import datetime
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from clickcredit.operators import campaigns as CA
from clickcredit.plans import batch

CLEAN = "userId string, eventId string, eventType string, eventTime timestamp, attributes map<string,string>"
BILLING = "purchaseId string, purchaseTime timestamp, billingCost double, isConfirmed boolean"
SUNDAY = datetime.datetime(2026, 3, 8, 23, 59)


def _event(user, minute, kind, **attributes):
    return (user, "e", kind, SUNDAY + datetime.timedelta(minutes=minute), attributes)


def _paths(events, purchases):
    opens, found = defaultdict(dict), Counter()
    for e in events:
        campaign = (e.attributes or {}).get("campaign_id")
        if e.eventType == "app_open" and campaign is not None:
            opens[e.userId][campaign] = min(e.eventTime, opens[e.userId].get(campaign, e.eventTime))
    billed = defaultdict(list)
    for p in purchases:
        billed[p.purchaseId].append(p)
    for e in events:
        purchase = (e.attributes or {}).get("purchase_id")
        if e.eventType == "purchase" and purchase is not None:
            path = tuple(c for t, c in sorted((t, c) for c, t in opens[e.userId].items()) if t <= e.eventTime)
            found.update((*map(str, p), e.userId, path) for p in billed[purchase])
    return found


def _week(time):
    return (time.date() - datetime.date(1969, 12, 29)).days // 7


def _cohorts(events, purchases):
    joined, billed = {}, defaultdict(list)
    for e in events:
        if e.userId is not None and e.eventType == "app_open":
            campaign = (e.attributes or {}).get("campaign_id")
            first = (e.eventTime, campaign is None, campaign or "")
            joined[e.userId] = min(first, joined.get(e.userId, first))
    for p in purchases:
        if p.isConfirmed:
            billed[p.purchaseId].append(p.billingCost)
    users, revenue = defaultdict(set), defaultdict(float)
    for e in events:
        if e.userId in joined and e.eventTime >= joined[e.userId][0]:
            time, none, campaign = joined[e.userId]
            monday = datetime.date(1969, 12, 29) + datetime.timedelta(weeks=_week(time))
            key = (None if none else campaign, monday, _week(e.eventTime) - _week(time))
            users[key].add(e.userId)
            purchase = (e.attributes or {}).get("purchase_id")
            if e.eventType == "purchase" and purchase is not None:
                revenue[key] += sum(billed[purchase])
    return {key: (len(members), revenue[key]) for key, members in users.items()}


def _check_cohorts(found, expected):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert found.keys() == expected.keys()
    for key, (users, revenue) in expected.items():
        assert found[key] == pytest.approx((users, revenue), nan_ok=True), key


def _tables(spark):
    events = [
        # Opens at one instant, and a purchase at the same instant.
        _event("a", 0, "app_open", campaign_id="9"), _event("a", 0, "app_open", campaign_id="10"), _event("a", 0, "app_open"),
        _event("a", 0, "purchase", purchase_id="p"), _event("a", 5, "app_open", campaign_id="9"), _event("a", 6, "app_open", campaign_id="7"),
        _event("a", 7, "purchase", purchase_id="p"), _event("a", 7, "purchase", purchase_id="nan"), _event("a", -9, "purchase", purchase_id="early"),
        # Users without a name, without an open, and with an open from no campaign.
        _event(None, 1, "app_open", campaign_id="1"), _event(None, 2, "purchase", purchase_id="q"),
        _event("b", 1, "purchase", purchase_id="q"), _event("c", 1, "app_open"), _event("c", 20000, "app_close"),
        ("d", "e", "app_open", SUNDAY, None), _event("d", 1, "purchase"),
    ]
    bills = [("p", SUNDAY, 2.5, True), ("p", SUNDAY, 2.5, True), ("p", None, 1.0, False), ("nan", None, math.nan, True), ("early", None, 4.0, True)]
    bills += [("q", None, 8.0, None), (None, None, 3.0, True)]
    return spark.createDataFrame(events, CLEAN), spark.createDataFrame(bills, BILLING)


def test_paths_with_ties_repeats_and_unnamed_users(spark):
    events, bills = _tables(spark)
    found = CA.campaign_touch_paths(bills, events).collect()
    assert Counter((*map(str, r[:4]), r.userId, tuple(r.campaignIds)) for r in found) == _paths(events.collect(), bills.collect())
    assert {tuple(r.campaignIds) for r in found if r.purchaseId == "p"} == {("10", "9"), ("10", "9", "7")}
    assert {r.userId: r.campaignIds for r in found if r.purchaseId == "q"} == {None: ["1"], "b": []}


def test_cohorts_with_ties_repeats_and_unnamed_users(spark):
    events, bills = _tables(spark)
    found = CA.campaign_cohorts(events, bills)
    _check_cohorts(found, _cohorts(events.collect(), bills.collect()))
    first = {r.weeksSince: r for r in found.where("campaignId = '10'").collect()}
    assert (first[0].cohortWeek, first[0].confirmedRevenue) == (datetime.date(2026, 3, 2), 5.0)
    assert math.isnan(first[1].confirmedRevenue)


def _overlaps(events):
    audiences = defaultdict(set)
    for e in events:
        campaign = (e.attributes or {}).get("campaign_id")
        if e.eventType == "app_open" and e.userId is not None and campaign is not None:
            audiences[campaign].add(e.userId)
    pairs = {(a, b): (audiences[a], audiences[b]) for a, b in combinations(sorted(audiences), 2)}
    return {(*key, len(a), len(b), len(a & b), len(a & b) / min(len(a), len(b))) for key, (a, b) in pairs.items() if a & b}


def test_shared_audiences(spark):
    events = _tables(spark)[0]
    found = [tuple(r) for r in CA.campaign_audience_overlap(events).collect()]
    assert set(found) == _overlaps(events.collect()) and len(found) == 3


def test_shared_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    events, bills = batch.clean_clickstream_strict(spark, folder).collect(), batch.clean_purchases(spark, folder).collect()
    found = batch.user_campaign_touch_paths(spark, folder).collect()
    assert Counter((*map(str, r[:4]), r.userId, tuple(r.campaignIds)) for r in found) == _paths(events, bills)
    _check_cohorts(batch.campaign_cohorts(spark, folder), _cohorts(events, bills))
    shared = [tuple(r) for r in batch.campaign_audience_overlap(spark, folder).collect()]
    assert set(shared) == _overlaps(events) and len(shared) == len(set(shared))
