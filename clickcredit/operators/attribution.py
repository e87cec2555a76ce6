"""Purchase attribution: billing records joined to the sessions that carry their ids.

The join is an inner equi-join on ``purchaseId``: records and touches without a
partner drop out and repeated ids multiply, as the revenue reports expect.
Both sides grow with the data, so no broadcast is forced; Spark picks the
strategy and adaptive execution splits a skewed id on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.attributes import attribute
from clickcredit.schemas import ATTRIBUTION_COLUMNS, PURCHASE, PURCHASE_COLUMNS, PURCHASE_KEY, TOUCH_COLUMNS


def attribute_purchases(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """One row per (clean billing record, touch) pair with equal non-null purchaseId.

    Columns: purchaseId, purchaseTime, billingCost, isConfirmed, campaignId,
    channelId, sessionId.
    """
    p = purchases.select(*PURCHASE_COLUMNS).where(F.col("purchaseId").isNotNull())
    t = touches.select(*TOUCH_COLUMNS).where(F.col("purchaseId").isNotNull())
    return p.join(t, "purchaseId", "inner").select(*ATTRIBUTION_COLUMNS)


def purchase_event_ids(clean_events: DataFrame) -> DataFrame:
    """``purchaseId`` of every purchase event with an attribute map; these are the ids
    of all compat touches, without forming sessions."""
    events = clean_events.where((F.col("eventType") == PURCHASE) & F.col("attributes").isNotNull())
    return events.select(attribute(F.col("attributes"), PURCHASE_KEY).alias("purchaseId"))


def orphan_purchases(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Clean billing records no touch carries the id of (null ids always included).

    An anti-join: records that attribution silently drops.
    """
    ids = touches.select("purchaseId").where(F.col("purchaseId").isNotNull())
    p = purchases.select(*PURCHASE_COLUMNS)
    return p.join(ids, "purchaseId", "left_anti").select(*PURCHASE_COLUMNS)


def orphan_purchase_events(touches: DataFrame, purchases: DataFrame) -> DataFrame:
    """Touches whose id no clean billing record carries (null ids always included)."""
    ids = purchases.select("purchaseId").where(F.col("purchaseId").isNotNull())
    return touches.select(*TOUCH_COLUMNS).join(ids, "purchaseId", "left_anti").select(*TOUCH_COLUMNS)


def attribution_mode_diff(compat_labels: DataFrame, strict_labels: DataFrame) -> DataFrame:
    """Purchase events credited differently by the compat and strict rules.

    Both label tables carry one row per clean event; rows are matched by their
    event identity and order key, so repeated deliveries pair with each other.
    Returns the distinct (purchaseId, compatCampaignId, compatChannelId,
    strictCampaignId, strictChannelId) where campaign or channel differ, null
    equal to null.
    """
    key = ["userId", "eventId", "eventTime"]
    c = (
        compat_labels.where(F.col("eventType") == PURCHASE)
        .select(
            *key,
            F.col("purchaseId"),
            F.col("campaignId").alias("compatCampaignId"),
            F.col("channelId").alias("compatChannelId"),
        )
        .distinct()
    )
    s = (
        strict_labels.where(F.col("eventType") == PURCHASE)
        .select(
            *[F.col(k).alias(f"s_{k}") for k in key],
            F.col("campaignId").alias("strictCampaignId"),
            F.col("channelId").alias("strictChannelId"),
        )
        .distinct()
    )
    cond = None
    for k in key:
        e = c[k].eqNullSafe(s[f"s_{k}"])
        cond = e if cond is None else cond & e
    pairs = c.join(s, cond, "inner")
    differs = ~F.col("compatCampaignId").eqNullSafe(F.col("strictCampaignId")) | ~F.col(
        "compatChannelId"
    ).eqNullSafe(F.col("strictChannelId"))
    return (
        pairs.where(differs)
        .select(
            "purchaseId", "compatCampaignId", "compatChannelId", "strictCampaignId", "strictChannelId"
        )
        .distinct()
    )
