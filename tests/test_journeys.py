"""Channel removal effects against a plain walk over each user's events and one solve per channel."""

import datetime
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickcredit.operators import journeys as J
from clickcredit.plans import batch

CLEAN = "userId string, eventId string, eventType string, eventTime timestamp, attributes map<string,string>"
START = datetime.datetime(2026, 3, 2)


def _event(user, minute, channel=None, kind="app_open"):
    attributes = {} if channel is None else {"channel_id": channel}
    return (user, f"{user}-{minute}", kind, START + datetime.timedelta(minutes=minute), attributes)


def _journeys(rows):
    """(channels, converted) of every journey with an open."""
    users, found = defaultdict(list), []
    for r in rows:
        channel = (r["attributes"] or {}).get("channel_id")
        if r["userId"] is not None and (r["eventType"] == "purchase" or (r["eventType"] == "app_open" and channel is not None)):
            users[r["userId"]].append((r["eventTime"], r["eventType"] == "purchase", "" if r["eventType"] == "purchase" else channel))
    for events in users.values():
        path = []
        for _, bought, channel in sorted(events):
            if bought:
                found.append((path, True))
                path = []
            else:
                path.append(channel)
        found.append((path, False))
    return [j for j in found if j[0]]


def _chance(journeys, channels, removed=None):
    """Chance of a purchase from the start, with every step into ``removed`` leading to loss."""
    at = {c: i + 1 for i, c in enumerate(channels)}
    steps, bought = np.zeros((len(at) + 1, len(at) + 1)), np.zeros(len(at) + 1)
    out = np.zeros(len(at) + 1)
    for path, converted in journeys:
        places = [0, *(at[c] for c in path)]
        for a, b in zip(places, places[1:]):
            out[a] += 1
            if removed is None or b != at[removed]:
                steps[a, b] += 1
        out[places[-1]] += 1
        bought[places[-1]] += converted
    out[out == 0] = 1
    return np.linalg.solve(np.eye(len(out)) - steps / out[:, None], bought / out)[0]


def _expected(rows):
    journeys = _journeys(rows)
    channels = sorted({c for path, _ in journeys for c in path})
    whole = _chance(journeys, channels)
    effects = {c: None if whole == 0 else max(1 - _chance(journeys, channels, c) / whole, 0) for c in channels}
    total = sum(e or 0 for e in effects.values())
    seen = Counter(c for path, _ in journeys for c in set(path))
    bought = Counter(c for path, converted in journeys if converted for c in set(path))
    return {c: (seen[c], bought[c], effects[c], None if whole == 0 else effects[c] / total) for c in channels}


def _check(found, expected):
    found = {r.channelId: tuple(r)[1:] for r in found.collect()}
    assert found.keys() == expected.keys()
    for channel, values in expected.items():
        assert found[channel] == pytest.approx(values, abs=1e-8), channel


def test_one_user_over_many_chunks_and_ties(spark):
    rng = np.random.default_rng(4)
    rows = [_event("busy", int(m), str(c)) for m, c in zip(rng.integers(0, 300, 400), rng.choice(["mail", "radio", "post"], 400))]
    rows += [_event("busy", int(m), kind="purchase") for m in rng.integers(0, 300, 60)]
    rows += [_event(f"u{i}", int(m), str(c)) for i, (m, c) in enumerate(zip(rng.integers(0, 9, 40), rng.choice(["mail", "web"], 40)))]
    rows += [_event(f"u{i}", 5, kind="purchase") for i in range(20)]
    rows += [_event(None, 1, "mail"), _event("u1", 2), _event("u2", 3, "mail", "search_product")]
    events = spark.createDataFrame(rows, CLEAN)
    _check(J.channel_removal_effects(events, num_chunks=9), _expected(events.collect()))


def test_without_purchases_effects_are_null(spark):
    found = J.channel_removal_effects(spark.createDataFrame([_event("a", 1, "mail"), _event("a", 2, "mail")], CLEAN), num_chunks=2)
    assert [tuple(r) for r in found.collect()] == [("mail", 1, 0, None, None)]
    assert J.channel_removal_effects(spark.createDataFrame([], CLEAN), num_chunks=2).collect() == []


def test_shared_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = batch.channel_removal_effects(spark, folder)
    _check(found, _expected(batch.clean_clickstream_strict(spark, folder).collect()))
    assert sum(r.creditShare for r in found.collect()) == pytest.approx(1)
