"""The per-user event order shared by both session modes, and the time floor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcredit.schemas import APP_CLOSE, APP_OPEN, TIME_FLOOR_EPOCH_SECONDS


def event_type_rank(event_type: Column) -> Column:
    """0 for opens, 2 for closes, 1 for anything else, so that at one instant an
    open comes first and a close last. Types compare exactly."""
    return (
        F.when(event_type == APP_OPEN, F.lit(0))
        .when(event_type == APP_CLOSE, F.lit(2))
        .otherwise(F.lit(1))
    )


# Within a user: time, then type rank, then event id. Rows still tied are ordered by
# the remaining fields that labels depend on, so that results never depend on
# the order in which tied rows arrive (column names of the narrowed events).
EVENT_ORDER = ["eventTime", "typeRank", "eventId", "eventType", "ownCampaign", "ownChannel", "purchaseId"]


def time_floor() -> Column:
    """1974-01-01 23:59:59 UTC as a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(TIME_FLOOR_EPOCH_SECONDS))

# The primary part of the order; range chunks split only between different values
# of (user, *RANGE_KEYS), so rows tied on it always share a chunk.
RANGE_KEYS = ["eventTime", "typeRank", "eventId"]
