"""Small inputs built by the tests themselves."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from clickcredit.schemas import RAW_CLICKSTREAM, RAW_PURCHASES

T0 = datetime(2024, 1, 1, 10, 0, 0)


def at(minute: float) -> datetime:
    return T0 + timedelta(minutes=minute)


# Session edge cases: (eventId, userId, minute, eventType, attributes).
EDGE_EVENTS = [
    ("e01", "u1", 0, "app_open", "{'campaign_id': 'A', 'channel_id': 'mail'}"),
    ("e02", "u1", 1, "search_product", None),
    ("e03", "u1", 2, "purchase", "{'purchase_id': 'p1'}"),
    ("e04", "u1", 3, "purchase", "{'purchase_id': 'p2'}"),
    ("e05", "u1", 4, "app_close", None),
    ("e06", "u1", 5, "purchase", "{'purchase_id': 'p3'}"),
    ("e07", "u1", 10, "app_open", None),
    ("e08", "u1", 11, "purchase", "{'purchase_id': 'p4'}"),
    ("e09", "u1", 12, "app_close", None),
    ("e10", "u2", 0, "app_open", "{'campaign_id': 'A', 'channel_id': 'mail'}"),
    ("e11", "u2", 1, "purchase", "{'purchase_id': 'p5'}"),
    ("e12", "u2", 2, "app_close", None),
    ("e13", "u2", 10, "app_open", "{'campaign_id': 'B'}"),
    ("e14", "u2", 11, "purchase", "{'purchase_id': 'p6'}"),
    ("e15", "u2", 12, "app_close", None),
    ("e16", "u3", 0, "purchase", "{'purchase_id': 'p7'}"),
    ("e17", "u3", 5, "purchase", "{'purchase_id': 'p8'}"),
    ("e18", "u3", 5, "app_open", "{'campaign_id': 'A', 'channel_id': 'social'}"),
    ("e19", "u4", 0, "app_open", "{'campaign_id': 'B', 'channel_id': 'video'}"),
    ("e20", "u4", 5, "app_close", None),
    ("e21", "u4", 5, "app_open", "{'campaign_id': 'B', 'channel_id': 'video'}"),
    ("e22", "u4", 6, "purchase", "{'purchase_id': 'p9'}"),
    ("e23", "u4", 7, "purchase", "{'purchase_id': 'p10'}"),
    ("e24", "u4", 8, "app_close", None),
]


def edge_clickstream(spark: SparkSession) -> DataFrame:
    rows = [(u, e, t, at(m), a) for e, u, m, t, a in EDGE_EVENTS]
    return spark.createDataFrame(rows, RAW_CLICKSTREAM)


def edge_purchases(spark: SparkSession) -> DataFrame:
    rows = []
    for n in list(range(1, 10)) + [11]:
        confirmed = {2: False, 8: None}.get(n, True)
        rows.append((f"p{n}", at(100 + n), 10.0 * n, confirmed))
    return spark.createDataFrame(rows, RAW_PURCHASES)


def raw_events(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RAW_CLICKSTREAM)


def raw_purchases(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RAW_PURCHASES)
