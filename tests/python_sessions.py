"""Session rules written as plain loops over each user's sorted events.

A third, independent statement of both rule sets (besides the Spark scans and
the per-user window versions), used to check the jobs on whole test tables.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict


def name_uuid3(name: str) -> str:
    return str(uuid.UUID(bytes=hashlib.md5(name.encode("utf-8")).digest(), version=3))


def _nf(v):
    return (v is not None, v if v is not None else "")


def _rank(t):
    return 0 if t == "app_open" else 2 if t == "app_close" else 1


def _key(r):
    a = r["attributes"] or {}
    return (
        r["eventTime"], _rank(r["eventType"]), _nf(r["eventId"]), _nf(r["eventType"]),
        _nf(a.get("campaign_id")), _nf(a.get("channel_id")), _nf(a.get("purchase_id")),
    )


def _by_user(rows):
    users = defaultdict(list)
    for r in rows:
        users[r["userId"]].append(r)
    for u in users:
        users[u].sort(key=_key)
    return users


def compat_labels(rows):
    """rows: dicts of clean events (attributes a dict or None). Returns label tuples."""
    out = []
    for user, events in _by_user([r for r in rows if r["attributes"] is not None]).items():
        ordinal, last_c, last_h, prev = 0, None, None, None
        for r in events:
            a = r["attributes"]
            if r["eventType"] == "app_open":
                ordinal += 1
            if a.get("campaign_id") is not None:
                last_c = a.get("campaign_id")
            if a.get("channel_id") is not None:
                last_h = a.get("channel_id")
            continues = None if prev is None else prev == ordinal
            camp = last_c if continues else a.get("campaign_id")
            chan = last_h if continues else a.get("channel_id")
            out.append((user, r["eventId"], r["eventType"], r["eventTime"], ordinal,
                        name_uuid3(str(ordinal)), continues, camp, chan))
            prev = ordinal
    return out


def strict_labels(rows):
    out = []
    for user, events in _by_user(rows).items():
        ordinal, open_time, open_attrs, closed = 0, None, (None, None), False
        for r in events:
            a = r["attributes"] or {}
            if r["eventType"] == "app_open":
                ordinal += 1
                open_time, open_attrs, closed = r["eventTime"], (a.get("campaign_id"), a.get("channel_id")), False
            in_session = ordinal > 0 and not closed
            sid = name_uuid3(f"{user}:{ordinal}") if in_session and user is not None else None
            camp, chan = open_attrs if in_session else (None, None)
            out.append((user, r["eventId"], r["eventType"], r["eventTime"], ordinal, in_session, sid, camp, chan))
            if in_session and r["eventType"] == "app_close" and r["eventTime"] > open_time:
                closed = True
    return out
