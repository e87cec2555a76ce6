import os
from collections import Counter

import pytest

import python_sessions as PY
from clickcredit.plans import batch


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    for odd in (os.path.join(data_root, "odd"), os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")):
        if os.path.exists(odd):
            out.append(odd)
            break
    return out


def _dicts(df):
    return [
        {**r.asDict(), "attributes": None if r.attributes is None else dict(r.attributes)}
        for r in df.collect()
    ]


@pytest.mark.parametrize("mode", ["compat", "strict"])
def test_labels_equal_plain_loops_on_whole_tables(spark, data_root, mode):
    for folder in _folders(data_root):
        if mode == "compat":
            expected = PY.compat_labels(_dicts(batch.clean_clickstream(spark, folder)))
            got = batch.session_labels(spark, folder)
        else:
            expected = PY.strict_labels(_dicts(batch.clean_clickstream_strict(spark, folder)))
            got = batch.sessionize_strict(spark, folder)
        assert Counter(tuple(r) for r in got.collect()) == Counter(expected), folder


def test_mode_diff_equals_plain_loops(spark, data_root):
    for folder in _folders(data_root):
        compat_rows = _dicts(batch.clean_clickstream(spark, folder))
        strict = PY.strict_labels(_dicts(batch.clean_clickstream_strict(spark, folder)))
        purchase_ids = {}
        for r in compat_rows:
            if r["attributes"] is not None and r["eventType"] == "purchase":
                purchase_ids.setdefault((r["userId"], r["eventId"], r["eventTime"]), set()).add(
                    r["attributes"].get("purchase_id")
                )
        strict_credit = {}
        for user, event, kind, time, _, _, _, camp, chan in strict:
            if kind == "purchase":
                strict_credit.setdefault((user, event, time), set()).add((camp, chan))
        expected = set()
        for user, event, kind, time, _, _, _, camp, chan in PY.compat_labels(compat_rows):
            if kind != "purchase":
                continue
            for s_camp, s_chan in strict_credit[(user, event, time)]:
                for pid in purchase_ids[(user, event, time)]:
                    if (camp, chan) != (s_camp, s_chan):
                        expected.add((pid, camp, chan, s_camp, s_chan))
        got = [tuple(r) for r in batch.attribution_mode_diff(spark, folder).collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected, folder


def test_strict_sessions_equal_plain_loops(spark, data_root):
    for folder in _folders(data_root):
        labels = PY.strict_labels(_dicts(batch.clean_clickstream_strict(spark, folder)))
        sessions = {}
        for user, _, kind, time, ordinal, _, sid, camp, chan in labels:
            if sid is None:
                continue
            s = sessions.setdefault(sid, [user, ordinal, sid, None, time, False, 0, 0, camp, chan])
            s[4] = max(s[4], time)
            s[6] += 1
            s[7] += kind == "purchase"
            if kind == "app_open":
                s[3] = time
        for _, _, kind, time, _, _, sid, _, _ in labels:
            if sid is not None and kind == "app_close" and time > sessions[sid][3]:
                sessions[sid][5] = True
        got = sorted(tuple(r) for r in batch.strict_sessions(spark, folder).collect())
        assert got == sorted(tuple(s) for s in sessions.values()), folder


def test_rule_violations_equal_plain_loops(spark, data_root):
    for folder in _folders(data_root):
        labels = PY.strict_labels(_dicts(batch.clean_clickstream_strict(spark, folder)))
        opened, closed, users = {}, set(), {}
        for user, _, kind, time, ordinal, in_session, _, _, _ in labels:
            if user is None:
                continue
            u = users.setdefault(user, {"sessions": set(), "stray": 0, "outside": 0})
            if in_session:
                u["sessions"].add(ordinal)
                if kind == "app_open":
                    opened[(user, ordinal)] = time
                elif kind == "app_close" and time > opened[(user, ordinal)]:
                    closed.add((user, ordinal))
            elif kind == "app_close":
                u["stray"] += 1
            elif kind != "app_open":
                u["outside"] += 1
        expected = set()
        for user, u in users.items():
            unclosed = sum((user, o) not in closed for o in u["sessions"])
            if unclosed + u["stray"] + u["outside"] > 0:
                expected.add((user, len(u["sessions"]), unclosed, u["stray"], u["outside"]))
        got = {tuple(r) for r in batch.session_rule_violations(spark, folder).collect()}
        assert got == expected, folder


def test_all_session_engagement_equals_plain_loops(spark, data_root):
    for folder in _folders(data_root):
        labels = PY.strict_labels(_dicts(batch.clean_clickstream_strict(spark, folder)))
        sessions = {}
        for _, _, kind, _, _, _, sid, camp, chan in labels:
            if sid is None:
                continue
            s = sessions.setdefault(sid, [camp, chan, False])
            s[2] = s[2] or kind == "purchase"
        expected = Counter()
        buying = Counter()
        for camp, chan, bought in sessions.values():
            expected[(chan, camp)] += 1
            buying[(chan, camp)] += bought
        got = {(r.channelId, r.campaignId): (r.totalSessions, r.purchasingSessions)
               for r in batch.channel_all_session_counts(spark, folder).collect()}
        assert got == {k: (v, buying[k]) for k, v in expected.items()}, folder
