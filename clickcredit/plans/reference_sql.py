"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is one self-contained query over the raw tables registered as
views under their own names (``app_clickstream``, ``user_purchases``). They use
plain per-user windows and no chunking, so they are an independent statement
of the compat rules; the test suite runs them in DuckDB and compares the Spark
jobs of :mod:`clickcredit.plans.batch` against them. Strict-mode jobs have
no entry: DuckDB's JSON reader does not accept single-quoted strings.
"""

from __future__ import annotations


def _uuid3(expr: str) -> str:
    """Version-3 UUID text of ``expr`` (MD5 with version and variant bits set)."""
    h = f"md5(CAST({expr} AS VARCHAR))"
    return (
        f"concat(substr({h}, 1, 8), '-', substr({h}, 9, 4), '-3', substr({h}, 14, 3), '-', "
        f"translate(substr({h}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab'), "
        f"substr({h}, 18, 3), '-', substr({h}, 21, 12))"
    )


_CLEAN_EVENTS = """clean_events AS (
    SELECT userId, eventId, eventType, eventTime, attributes,
           try_cast(replace(attributes, '''', '"') AS JSON) AS j
    FROM app_clickstream
    WHERE eventTime > TIMESTAMPTZ '1974-01-01 23:59:59+00' AND eventType IS NOT NULL
)"""

_CLEAN_PURCHASES = """clean_purchases AS (
    SELECT purchaseId, purchaseTime, billingCost, isConfirmed
    FROM user_purchases
    WHERE billingCost >= 0
)"""

_COMPAT_LABELS = (
    _CLEAN_EVENTS
    + """,
compat_events AS (
    SELECT userId, eventId, eventType, eventTime,
           CASE eventType WHEN 'app_open' THEN 0 WHEN 'app_close' THEN 2 ELSE 1 END AS typeRank,
           CASE WHEN eventType = 'app_open' THEN 1 ELSE 0 END AS isOpen,
           json_extract_string(j, '$.campaign_id') AS ownCampaign,
           json_extract_string(j, '$.channel_id') AS ownChannel,
           json_extract_string(j, '$.purchase_id') AS purchaseId
    FROM clean_events
    WHERE json_type(j) = 'OBJECT'
),
compat_running AS (
    SELECT *,
           SUM(isOpen) OVER w AS ordinal,
           ROW_NUMBER() OVER w AS pos,
           LAST_VALUE(ownCampaign IGNORE NULLS) OVER w AS lastCampaign,
           LAST_VALUE(ownChannel IGNORE NULLS) OVER w AS lastChannel
    FROM compat_events
    WINDOW w AS (
        PARTITION BY userId
        ORDER BY eventTime, typeRank, eventId NULLS FIRST, eventType NULLS FIRST,
                 ownCampaign NULLS FIRST, ownChannel NULLS FIRST, purchaseId NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
compat_labels AS (
    SELECT userId, eventId, eventType, eventTime,
           CAST(ordinal AS BIGINT) AS ordinal,
           """
    + _uuid3("ordinal")
    + """ AS sessionId,
           CASE WHEN pos = 1 THEN NULL ELSE isOpen = 0 END AS continues,
           CASE WHEN pos > 1 AND isOpen = 0 THEN lastCampaign ELSE ownCampaign END AS campaignId,
           CASE WHEN pos > 1 AND isOpen = 0 THEN lastChannel ELSE ownChannel END AS channelId,
           purchaseId
    FROM compat_running
),
touches AS (
    SELECT campaignId, channelId, purchaseId, sessionId
    FROM compat_labels
    WHERE eventType = 'purchase'
)"""
)

_ATTRIBUTION = (
    _COMPAT_LABELS
    + """,
"""
    + _CLEAN_PURCHASES
    + """,
attribution AS (
    SELECT p.purchaseId, p.purchaseTime, p.billingCost, p.isConfirmed,
           t.campaignId, t.channelId, t.sessionId
    FROM clean_purchases p JOIN touches t ON p.purchaseId = t.purchaseId
),
revenue AS (
    -- NaN is tested on its text: DuckDB folds isnan() to false below a "cost >= 0" filter.
    SELECT CASE WHEN bool_or(lower(CAST(billingCost AS VARCHAR)) = 'nan') THEN CAST('NaN' AS DOUBLE)
                ELSE CAST(SUM(TRY_CAST(billingCost AS DECIMAL(28, 6))) AS DOUBLE)
           END AS totalBilling,
           campaignId
    FROM attribution
    WHERE isConfirmed
    GROUP BY campaignId
),
channel_counts AS (
    SELECT channelId, campaignId, COUNT(DISTINCT sessionId) AS totalSessions
    FROM attribution
    GROUP BY channelId, campaignId
)"""
)

CLEAN_PURCHASES_SQL = "WITH " + _CLEAN_PURCHASES + "\nSELECT * FROM clean_purchases"

REJECTED_PURCHASES_SQL = """
SELECT purchaseId, purchaseTime, billingCost, isConfirmed,
       CASE WHEN billingCost IS NULL THEN 'null_cost' ELSE 'negative_cost' END AS reason
FROM user_purchases
WHERE billingCost IS NULL OR billingCost < 0
"""

REJECTED_EVENTS_SQL = """
SELECT userId, eventId, eventType, eventTime, attributes,
       CASE WHEN eventTime IS NULL THEN 'null_time'
            WHEN eventTime <= TIMESTAMPTZ '1974-01-01 23:59:59+00' THEN 'early_time'
            ELSE 'null_type' END AS reason
FROM app_clickstream
WHERE eventTime IS NULL OR eventTime <= TIMESTAMPTZ '1974-01-01 23:59:59+00' OR eventType IS NULL
"""

DUPLICATE_EVENTS_SQL = """
SELECT eventId,
       COUNT(*) AS copies,
       COUNT(DISTINCT struct_pack(u := userId, k := eventType, t := eventTime, a := attributes)) = 1
           AS identical,
       COUNT(DISTINCT shard) AS shards
FROM app_clickstream
WHERE eventId IS NOT NULL
GROUP BY eventId
HAVING COUNT(*) > 1
"""

DUPLICATE_PURCHASE_IDS_SQL = (
    "WITH "
    + _CLEAN_PURCHASES
    + """
SELECT purchaseId,
       COUNT(*) AS records,
       COUNT(DISTINCT billingCost) AS distinctCosts,
       COUNT(*) FILTER (WHERE isConfirmed) AS confirmedRecords
FROM clean_purchases
WHERE purchaseId IS NOT NULL
GROUP BY purchaseId
HAVING COUNT(*) > 1
"""
)

LATE_ARRIVALS_BY_SHARD_SQL = """
WITH all_rows AS (
    SELECT 'app_clickstream' AS tableName, shard, eventTime AS t FROM app_clickstream
    UNION ALL
    SELECT 'user_purchases', shard, purchaseTime FROM user_purchases
),
per_shard AS (
    SELECT tableName, shard, COUNT(*) AS rows, COUNT(*) FILTER (WHERE t IS NULL) AS nullTimes,
           MIN(t) AS minTime, MAX(t) AS maxTime
    FROM all_rows GROUP BY tableName, shard
),
seen AS (
    SELECT *, MAX(maxTime) OVER (PARTITION BY tableName ORDER BY shard
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seenBefore
    FROM per_shard
)
SELECT s.tableName, s.shard, s.rows, s.nullTimes, s.minTime, s.maxTime,
       (SELECT COUNT(*) FROM all_rows r
        WHERE r.tableName = s.tableName AND r.shard = s.shard AND r.t < s.seenBefore) AS lateRows
FROM seen s
"""

SESSION_LABELS_SQL = (
    "WITH "
    + _COMPAT_LABELS
    + """
SELECT userId, eventId, eventType, eventTime, ordinal, sessionId, continues, campaignId, channelId
FROM compat_labels
"""
)

SESSIONIZE_SQL = "WITH " + _COMPAT_LABELS + "\nSELECT * FROM touches"

PURCHASE_ATTRIBUTION_SQL = "WITH " + _ATTRIBUTION + "\nSELECT * FROM attribution"

CAMPAIGN_REVENUE_SQL = "WITH " + _ATTRIBUTION + "\nSELECT * FROM revenue"

TOP_CAMPAIGNS_SQL = (
    "WITH "
    + _ATTRIBUTION
    + """
SELECT * FROM revenue
ORDER BY totalBilling DESC, campaignId ASC NULLS LAST
LIMIT 10
"""
)

CHANNEL_SESSION_COUNTS_SQL = "WITH " + _ATTRIBUTION + "\nSELECT * FROM channel_counts"

RANK_CHANNELS_SQL = (
    "WITH "
    + _ATTRIBUTION
    + """
SELECT CAST(DENSE_RANK() OVER (PARTITION BY campaignId ORDER BY totalSessions DESC) AS INTEGER) AS rank,
       channelId, campaignId, totalSessions
FROM channel_counts
ORDER BY campaignId ASC NULLS FIRST, totalSessions DESC
"""
)

TOP_CHANNELS_SQL = (
    "WITH "
    + _ATTRIBUTION
    + """
SELECT channelId, campaignId
FROM channel_counts c
WHERE campaignId IS NOT NULL
  AND totalSessions = (SELECT MAX(totalSessions) FROM channel_counts m WHERE m.campaignId = c.campaignId)
"""
)

ORPHAN_PURCHASES_SQL = (
    "WITH "
    + _ATTRIBUTION
    + """
SELECT p.* FROM clean_purchases p
WHERE p.purchaseId IS NULL
   OR NOT EXISTS (SELECT 1 FROM touches t WHERE t.purchaseId = p.purchaseId)
"""
)

ORPHAN_PURCHASE_EVENTS_SQL = (
    "WITH "
    + _ATTRIBUTION
    + """
SELECT t.* FROM touches t
WHERE t.purchaseId IS NULL
   OR NOT EXISTS (SELECT 1 FROM clean_purchases p WHERE p.purchaseId = t.purchaseId)
"""
)

ATTRIBUTE_KEY_PROFILE_SQL = (
    "WITH "
    + _CLEAN_EVENTS
    + """,
entries AS (
    SELECT c.eventType, e.key AS attrKey, e.type AS valueType
    FROM clean_events c, json_each(c.j) e
    WHERE json_type(c.j) = 'OBJECT'
)
SELECT eventType, attrKey, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE valueType <> 'NULL') AS nonNullValues
FROM entries
GROUP BY eventType, attrKey
"""
)

DAILY_CAMPAIGN_REVENUE_SQL = (
    "WITH "
    + _ATTRIBUTION
    + """
SELECT CAST(purchaseTime AT TIME ZONE 'UTC' AS DATE) AS purchaseDate, campaignId,
       CASE WHEN bool_or(lower(CAST(billingCost AS VARCHAR)) = 'nan') THEN CAST('NaN' AS DOUBLE)
            ELSE CAST(SUM(TRY_CAST(billingCost AS DECIMAL(28, 6))) AS DOUBLE) END AS totalBilling,
       COUNT(*) AS purchases
FROM attribution
WHERE isConfirmed
GROUP BY ALL
"""
)

# Query name -> reference SQL, for the queries it can state.
REFERENCE_SQL = {
    "clean_purchases": CLEAN_PURCHASES_SQL,
    "rejected_purchases": REJECTED_PURCHASES_SQL,
    "rejected_events": REJECTED_EVENTS_SQL,
    "duplicate_events": DUPLICATE_EVENTS_SQL,
    "duplicate_purchase_ids": DUPLICATE_PURCHASE_IDS_SQL,
    "late_arrivals_by_shard": LATE_ARRIVALS_BY_SHARD_SQL,
    "attribute_key_profile": ATTRIBUTE_KEY_PROFILE_SQL,
    "session_labels": SESSION_LABELS_SQL,
    "sessionize": SESSIONIZE_SQL,
    "purchase_attribution": PURCHASE_ATTRIBUTION_SQL,
    "campaign_revenue": CAMPAIGN_REVENUE_SQL,
    "top_campaigns": TOP_CAMPAIGNS_SQL,
    "channel_session_counts": CHANNEL_SESSION_COUNTS_SQL,
    "rank_channels": RANK_CHANNELS_SQL,
    "top_channels": TOP_CHANNELS_SQL,
    "orphan_purchases": ORPHAN_PURCHASES_SQL,
    "orphan_purchase_events": ORPHAN_PURCHASE_EVENTS_SQL,
    "daily_campaign_revenue": DAILY_CAMPAIGN_REVENUE_SQL,
}
