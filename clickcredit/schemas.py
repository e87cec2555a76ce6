"""Table schemas and the domain constants every job shares."""

from __future__ import annotations

from pyspark.sql import types as T

# Event types the app sends; only opens, purchases and closes drive sessions.
APP_OPEN = "app_open"
APP_CLOSE = "app_close"
PURCHASE = "purchase"

# Attribute keys read from the event attribute map.
CAMPAIGN_KEY = "campaign_id"
CHANNEL_KEY = "channel_id"
PURCHASE_KEY = "purchase_id"

# Events at or before this UTC instant come from reset device clocks and are dropped.
TIME_FLOOR_UTC = "1974-01-01 23:59:59"
TIME_FLOOR_EPOCH_SECONDS = 126316799

# Source table names, as they appear in file names and in the load ledger.
CLICKSTREAM = "app_clickstream"
PURCHASES = "user_purchases"
LEDGER = "ingested_shards"

RAW_CLICKSTREAM = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("eventId", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("eventTime", T.TimestampType()),
        T.StructField("attributes", T.StringType()),
    ]
)

RAW_PURCHASES = T.StructType(
    [
        T.StructField("purchaseId", T.StringType()),
        T.StructField("purchaseTime", T.TimestampType()),
        T.StructField("billingCost", T.DoubleType()),
        T.StructField("isConfirmed", T.BooleanType()),
    ]
)

ATTRIBUTE_MAP = T.MapType(T.StringType(), T.StringType())

CLICKSTREAM_COLUMNS = [f.name for f in RAW_CLICKSTREAM.fields]
PURCHASE_COLUMNS = [f.name for f in RAW_PURCHASES.fields]
ATTRIBUTION_COLUMNS = PURCHASE_COLUMNS + ["campaignId", "channelId", "sessionId"]
TOUCH_COLUMNS = ["campaignId", "channelId", "purchaseId", "sessionId"]
