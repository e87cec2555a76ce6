"""Random event histories: the chunked scans equal plain per-user windows."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_force as BF
from clickcredit.operators import clean as CL
from clickcredit.operators import sessions as S
from fixtures import raw_events

TYPES = ["app_open", "app_close", "purchase", "search_product", "App_Open"]
ATTRS = [
    None,
    "{}",
    "{'campaign_id': 1, 'channel_id': 'a'}",
    "{'campaign_id': 2}",
    "{'channel_id': 'b'}",
    "{'purchase_id': 'p1'}",
    "{'purchase_id': 'p2', 'campaign_id': 3}",
    '{"channel_id": "Bo\'s"}',
    "oops",
]

event = st.tuples(
    st.sampled_from(["u1", "u2", None, "u1"]),
    st.integers(0, 30),
    st.sampled_from(TYPES),
    st.integers(0, 12),
    st.sampled_from(ATTRS),
)


def _rows(events):
    base = datetime(2026, 3, 2)
    # Made-up histories; small time and id ranges force ties and duplicates.
    return [(u, f"e{i}", t, base + timedelta(seconds=s), a) for (u, i, t, s, a) in events]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=60), st.integers(1, 9))
def test_random_histories(spark, events, chunks):
    raw = raw_events(spark, _rows(events))
    for mode, label, brute in (
        ("compat", S.session_labels, BF.compat_labels),
        ("strict", S.sessionize_strict, BF.strict_labels),
    ):
        clean = CL.clean_clickstream(raw, mode)
        got = label(clean, chunks).cache()
        expected = brute(clean).cache()
        assert got.exceptAll(expected).count() == 0
        assert expected.exceptAll(got).count() == 0
        got.unpersist()
        expected.unpersist()
