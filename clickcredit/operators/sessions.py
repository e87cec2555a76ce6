"""Sessionization of the clickstream, under two rule sets.

Both modes order a user's events by time, then opens before other events
before closes, then event id. All null user ids form one user.

``compat`` (the established attribution rules)
    Only events whose attribute map is present take part. A session starts at
    every open and lasts until the next one; its id is the version-3 UUID of the
    bare ordinal, so every user's n-th session shares an id. Campaign and channel
    are carried forward across the user's whole history: a purchase gets the
    latest non-null values seen so far, which may come from different opens.
    Channel rankings over these ids count ordinals, not sessions.

``strict`` (sessions run from an open to its close)
    Every clean event takes part. Session n starts at the user's n-th open and
    ends at the first later close (a close strictly after the open's time),
    failing that at the next open or the user's last event. Events before the
    first open or after a session's close belong to no session. The id is the
    UUID of ``<userId>:<n>``; campaign and channel are those of the session's open.

Both are computed with the chunked scan of :mod:`clickcredit.operators.chunks`,
so a user holding a large share of the rows is split across tasks, with one
range shuffle in all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.functions.attributes import (
    attribute,
    parse_attributes_direct,
    parse_attributes_swapped,
)
from clickcredit.functions.ordering import EVENT_ORDER, RANGE_KEYS, event_type_rank
from clickcredit.functions.uuids import name_uuid3
from clickcredit.operators import chunks as C
from clickcredit.runtime import chunk_count
from clickcredit.schemas import (
    APP_CLOSE,
    APP_OPEN,
    CAMPAIGN_KEY,
    CHANNEL_KEY,
    PURCHASE,
    PURCHASE_KEY,
    TOUCH_COLUMNS,
)

USER = "userId"

SESSION_LABEL_COLUMNS = [
    "userId", "eventId", "eventType", "eventTime", "ordinal", "sessionId", "continues",
    "campaignId", "channelId",
]
STRICT_LABEL_COLUMNS = [
    "userId", "eventId", "eventType", "eventTime", "ordinal", "inSession", "sessionId",
    "campaignId", "channelId",
]


def _order_key():
    return F.struct(*[F.col(c) for c in EVENT_ORDER])


def _last_non_null(column: str):
    """The latest non-null value of ``column`` in event order."""
    return F.max_by(F.col(column), F.when(F.col(column).isNotNull(), _order_key()))


def _keyed(events: DataFrame) -> DataFrame:
    """The columns the scan needs, with the attributes still whole."""
    return events.select(
        USER,
        "eventId",
        "eventType",
        "eventTime",
        event_type_rank(F.col("eventType")).alias("typeRank"),
        F.when(F.col("eventType") == APP_OPEN, 1).otherwise(0).alias("isOpen"),
        "attributes",
    )


def _with_ids(rows: DataFrame, mode: str) -> DataFrame:
    """Reduces the attributes to the three ids, parsing text in the given mode.

    Runs before the range shuffle, so only short ids cross the network, never the
    attribute text.
    """
    a = F.col("attributes")
    if isinstance(rows.schema["attributes"].dataType, T.StringType):
        a = parse_attributes_swapped(a) if mode == "compat" else parse_attributes_direct(a)
    return rows.withColumn("_attrs", a).select(
        *[c for c in rows.columns if c != "attributes"],
        F.col("_attrs").isNotNull().alias("hasAttributes"),
        attribute(F.col("_attrs"), CAMPAIGN_KEY).alias("ownCampaign"),
        attribute(F.col("_attrs"), CHANNEL_KEY).alias("ownChannel"),
        attribute(F.col("_attrs"), PURCHASE_KEY).alias("purchaseId"),
    )


def _purchase_history(events: DataFrame) -> DataFrame:
    """Events with attributes that are purchases or carry something on to them."""
    carried = F.col("ownCampaign").isNotNull() | F.col("ownChannel").isNotNull()
    events = events.where(F.col("hasAttributes")).drop("hasAttributes")
    return events.where(F.col("eventType").isin(APP_OPEN, PURCHASE) | carried)


def _chunks(events: DataFrame, num_chunks: int | None) -> int:
    return num_chunks or chunk_count(events)


# ---------------------------------------------------------------------------
# compat


def session_labels(
    clean_events: DataFrame, num_chunks: int | None = None, purchases_only: bool = False
) -> DataFrame:
    """Every event with a present attribute map, labelled by the compat rules.

    ``clean_events`` holds valid events whose ``attributes`` is either the parsed
    map or the raw text; text is parsed with the quote swap. With
    ``purchases_only`` only purchase events are returned, and events that carry
    nothing on to them are dropped before the shuffle; ``continues`` then tells of
    the events that are left.

    Columns: userId, eventId, eventType, eventTime, ordinal (opens so far, 0 before
    the first), sessionId (UUID of the ordinal), continues (previous event has
    the same ordinal; null on the user's first event), campaignId and channelId
    (carried when continues, else the event's own), and purchaseId from the map.
    """
    events = _with_ids(_keyed(clean_events.where(F.col("attributes").isNotNull())), "compat")
    events = _purchase_history(events) if purchases_only else events.where(F.col("hasAttributes")).drop("hasAttributes")
    n = _chunks(events, num_chunks)
    ranged = C.split_into_chunks(events, USER, RANGE_KEYS, n)
    stored = C.write_chunk_table(ranged, USER, EVENT_ORDER, n)
    w = C.segment_window(USER, EVENT_ORDER)
    local = stored.select(
        "*",
        F.sum("isOpen").over(w).alias("localOpens"),
        F.last("ownCampaign", ignorenulls=True).over(w).alias("localCampaign"),
        F.last("ownChannel", ignorenulls=True).over(w).alias("localChannel"),
        F.row_number().over(C.segment(USER).orderBy(*EVENT_ORDER)).alias("localPos"),
    )
    # A segment's end state is plain aggregates of its rows: no window, no sort,
    # and no shuffle, since the stored table is bucketed by chunk.
    segments = stored.groupBy(C.BUCKET_KEY, C.CHUNK, USER).agg(
        F.sum("isOpen").alias("opens"),
        _last_non_null("ownCampaign").alias("lastCampaign"),
        _last_non_null("ownChannel").alias("lastChannel"),
    )
    end = F.struct(
        F.col("opens").alias("localOpens"),
        F.col("lastCampaign").alias("localCampaign"),
        F.col("lastChannel").alias("localChannel"),
    )
    edges = C.chunk_runs(C.chunk_edges(segments, USER, end))
    rw = C.run_window()
    cumulative = edges.select(
        C.CHUNK,
        "firstKey",
        "lastKey",
        F.sum("state.localOpens").over(rw).alias("carryOpens"),
        F.last("state.localCampaign", ignorenulls=True).over(rw).alias("carryCampaign"),
        F.last("state.localChannel", ignorenulls=True).over(rw).alias("carryChannel"),
    )
    carries = C.carry_forward(cumulative, ["carryOpens", "carryCampaign", "carryChannel"])
    if purchases_only:
        local = local.where(F.col("eventType") == PURCHASE)
    rows = C.attach_carry(local, carries, USER)

    has_prev = (F.col("localPos") > 1) | F.col("carried").isNotNull()
    continues = F.when(has_prev, F.col("isOpen") == 0)
    ordinal = (F.coalesce(F.col("carryOpens"), F.lit(0)) + F.col("localOpens")).cast("bigint")
    return rows.select(
        USER,
        "eventId",
        "eventType",
        "eventTime",
        ordinal.alias("ordinal"),
        name_uuid3(ordinal).alias("sessionId"),
        continues.alias("continues"),
        F.when(continues, F.coalesce("localCampaign", "carryCampaign"))
        .otherwise(F.col("ownCampaign"))
        .alias("campaignId"),
        F.when(continues, F.coalesce("localChannel", "carryChannel"))
        .otherwise(F.col("ownChannel"))
        .alias("channelId"),
        "purchaseId",
    )


def sessionize_by_user(clean_events: DataFrame) -> DataFrame:
    """The purchase events of :func:`session_labels`, found by one window per user.

    Each user's whole history goes to one task. That takes far fewer steps than the
    chunked scan, so it suits histories that are known to be short. Columns: userId,
    campaignId, channelId, purchaseId and sessionId.
    """
    events = _purchase_history(_with_ids(_keyed(clean_events.where(F.col("attributes").isNotNull())), "compat"))
    w = Window.partitionBy(USER).orderBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = events.select(
        USER,
        "eventType",
        F.last("ownCampaign", ignorenulls=True).over(w).alias("campaignId"),
        F.last("ownChannel", ignorenulls=True).over(w).alias("channelId"),
        "purchaseId",
        F.sum("isOpen").over(w).alias("ordinal"),
    ).where(F.col("eventType") == PURCHASE)
    return rows.select(USER, "campaignId", "channelId", "purchaseId", name_uuid3(F.col("ordinal")).alias("sessionId"))


def purchase_touches(labels: DataFrame) -> DataFrame:
    """Purchase events (type exactly ``purchase``) of :func:`session_labels`:
    campaignId, channelId, purchaseId, sessionId."""
    return labels.where(F.col("eventType") == PURCHASE).select(*TOUCH_COLUMNS)


def sessionize(clean_events: DataFrame, num_chunks: int | None = None) -> DataFrame:
    """Compat sessionization: every purchase event with a present map, labelled."""
    return purchase_touches(session_labels(clean_events, num_chunks, purchases_only=True))


# ---------------------------------------------------------------------------
# strict


def sessionize_strict(
    clean_events: DataFrame, num_chunks: int | None = None, purchases_only: bool = False
) -> DataFrame:
    """Every clean event labelled with its strict session.

    Columns: userId, eventId, eventType, eventTime, ordinal (opens so far),
    inSession, sessionId (UUID of ``<userId>:<ordinal>`` in a session of a known
    user, else null), campaignId and channelId of the session's open (null
    outside sessions), and purchaseId from the map.

    ``attributes`` may be the parsed map or the raw text, which is then parsed
    directly. With ``purchases_only`` only purchase events are returned, and all
    but opens, closes and purchases are dropped before the shuffle.
    """
    if purchases_only:
        clean_events = clean_events.where(F.col("eventType").isin(APP_OPEN, APP_CLOSE, PURCHASE))
    events = _with_ids(_keyed(clean_events), "strict").withColumn("isClose", F.col("eventType") == APP_CLOSE)
    n = _chunks(events, num_chunks)
    ranged = C.split_into_chunks(events, USER, RANGE_KEYS, n)
    stored = C.write_chunk_table(ranged, USER, EVENT_ORDER, n)
    w = C.segment_window(USER, EVENT_ORDER)
    open_attrs = F.struct(F.col("ownCampaign").alias("campaign"), F.col("ownChannel").alias("channel"))
    local = stored.select(
        "*",
        F.sum("isOpen").over(w).alias("localOpens"),
        F.last(F.when(F.col("isOpen") == 1, F.col("eventTime")), ignorenulls=True)
        .over(w)
        .alias("localOpenTime"),
        F.last(F.when(F.col("isOpen") == 1, open_attrs), ignorenulls=True).over(w).alias("localOpen"),
    )
    # A close ends the session opened in this segment when it is later than that open.
    local = local.withColumn(
        "localCloses", F.coalesce(F.col("isClose") & (F.col("eventTime") > F.col("localOpenTime")), F.lit(False))
    )
    # Within one group of opens: was the session closed by an earlier row, or by
    # this one; and the latest close time before this row, which decides for rows
    # before the segment's first open once the carried open time is known.
    group = C.segment(USER, "localOpens").orderBy(*EVENT_ORDER)
    before = group.rowsBetween(Window.unboundedPreceding, -1)
    local = local.select(
        "*",
        F.coalesce(F.max("localCloses").over(before), F.lit(False)).alias("closedBefore"),
        F.max(F.when(F.col("isClose"), F.col("eventTime"))).over(before).alias("lastCloseBefore"),
    )
    # Segment end states as plain aggregates (see session_labels). Rows are
    # ordered by time first, so a close later than the last open's time comes
    # after that open: the session it opened is closed exactly when the
    # segment's latest close time is later than the open's time.
    segments = stored.groupBy(C.BUCKET_KEY, C.CHUNK, USER).agg(
        F.sum("isOpen").alias("opens"),
        F.max_by(
            F.struct(F.col("eventTime").alias("time"), open_attrs.alias("attrs")),
            F.when(F.col("isOpen") == 1, _order_key()),
        ).alias("lastOpen"),
        F.max(F.when(F.col("isClose"), F.col("eventTime"))).alias("maxClose"),
    )
    end = F.struct(
        F.col("opens").alias("opens"),
        F.col("lastOpen.time").alias("openTime"),
        F.col("lastOpen.attrs").alias("open"),
        F.col("maxClose").alias("maxClose"),
        F.coalesce(F.col("maxClose") > F.col("lastOpen.time"), F.lit(False)).alias("closedAfterOpen"),
    )
    edges = C.chunk_runs(C.chunk_edges(segments, USER, end))
    rw = C.run_window()
    edges = edges.withColumn(
        "subrun", F.sum(F.when(F.col("state.opens") > 0, 1).otherwise(0)).over(rw)
    )
    sw = Window.partitionBy("run", "subrun").orderBy(C.CHUNK).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    open_time = F.last("state.openTime", ignorenulls=True).over(rw)
    later_close = F.max(F.when(F.col("state.opens") == 0, F.col("state.maxClose"))).over(sw)
    cumulative = edges.select(
        C.CHUNK,
        "firstKey",
        "lastKey",
        F.sum("state.opens").over(rw).alias("carryOpens"),
        open_time.alias("carryOpenTime"),
        F.last("state.open", ignorenulls=True).over(rw).alias("carryOpen"),
        (
            F.coalesce(F.first("state.closedAfterOpen").over(sw), F.lit(False))
            | F.coalesce(later_close > open_time, F.lit(False))
        ).alias("carryClosed"),
    )
    carries = C.carry_forward(
        cumulative, ["carryOpens", "carryOpenTime", "carryOpen", "carryClosed"]
    )
    if purchases_only:
        local = local.where(F.col("eventType") == PURCHASE)
    rows = C.attach_carry(local, carries, USER)

    has_local_open = F.col("localOpens") > 0
    closed_before = F.when(has_local_open, F.col("closedBefore")).otherwise(
        F.coalesce(F.col("carryClosed"), F.lit(False))
        | F.coalesce(F.col("lastCloseBefore") > F.col("carryOpenTime"), F.lit(False))
    )
    ordinal = (F.coalesce(F.col("carryOpens"), F.lit(0)) + F.col("localOpens")).cast("bigint")
    in_session = (ordinal > 0) & ~closed_before
    the_open = F.when(has_local_open, F.col("localOpen")).otherwise(F.col("carryOpen"))
    labelled = rows.select(
        USER,
        "eventId",
        "eventType",
        "eventTime",
        ordinal.alias("ordinal"),
        in_session.alias("inSession"),
        the_open.alias("_open"),
        "purchaseId",
    )
    return labelled.select(
        USER,
        "eventId",
        "eventType",
        "eventTime",
        "ordinal",
        "inSession",
        F.when(
            F.col("inSession") & F.col(USER).isNotNull(),
            name_uuid3(F.concat(F.col(USER), F.lit(":"), F.col("ordinal").cast("string"))),
        ).alias("sessionId"),
        F.when(F.col("inSession"), F.col("_open.campaign")).alias("campaignId"),
        F.when(F.col("inSession"), F.col("_open.channel")).alias("channelId"),
        "purchaseId",
    )


def purchase_touches_strict(strict_labels: DataFrame) -> DataFrame:
    """Purchase events of :func:`sessionize_strict`, including those outside sessions."""
    return strict_labels.where(F.col("eventType") == PURCHASE).select(*TOUCH_COLUMNS)


def strict_sessions(strict_labels: DataFrame) -> DataFrame:
    """One row per strict session of a known user.

    userId, ordinal, sessionId, startTime (the open's time), endTime (latest event
    time), closed (ended by its closing ``app_close``), events, purchases,
    campaignId and channelId of the open. Aggregated with partial aggregation, so
    a session with very many events is combined map-side.
    """
    s = strict_labels.where(F.col("sessionId").isNotNull())
    return s.groupBy(USER, "ordinal", "sessionId").agg(
        F.min(F.when(F.col("eventType") == APP_OPEN, F.col("eventTime"))).alias("_openTime"),
        F.max("eventTime").alias("endTime"),
        F.max(F.when(F.col("eventType") == APP_CLOSE, F.col("eventTime"))).alias("_lastClose"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("eventType") == PURCHASE, 1)).alias("purchases"),
        F.first("campaignId").alias("campaignId"),
        F.first("channelId").alias("channelId"),
    ).select(
        USER,
        "ordinal",
        "sessionId",
        F.col("_openTime").alias("startTime"),
        "endTime",
        # Only the closing event can be a close later than the open.
        F.coalesce(F.col("_lastClose") > F.col("_openTime"), F.lit(False)).alias("closed"),
        "events",
        "purchases",
        "campaignId",
        "channelId",
    )


def session_rule_violations(strict_labels: DataFrame) -> DataFrame:
    """Users breaking the promise that sessions open, close and never overlap.

    Per known user: sessions, unclosed (sessions not ended by a close, which
    includes overlapping ones), strayCloses (closes in no session) and outside
    (other events, opens excepted, in no session). Only users with a violation.
    """
    s = strict_labels.where(F.col(USER).isNotNull())
    per_session = (
        s.where(F.col("inSession"))
        .groupBy(USER, "ordinal")
        .agg(
            F.coalesce(
                F.max(F.when(F.col("eventType") == APP_CLOSE, F.col("eventTime")))
                > F.min(F.when(F.col("eventType") == APP_OPEN, F.col("eventTime"))),
                F.lit(False),
            ).alias("closed")
        )
        .groupBy(USER)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(~F.col("closed"), 1)).alias("unclosed"),
        )
    )
    outside = (
        s.where(~F.col("inSession") & (F.col("eventType") != APP_OPEN))
        .groupBy(USER)
        .agg(
            F.count(F.when(F.col("eventType") == APP_CLOSE, 1)).alias("strayCloses"),
            F.count(F.when(F.col("eventType") != APP_CLOSE, 1)).alias("outside"),
        )
    )
    joined = per_session.join(outside, USER, "full")
    return joined.select(
        USER,
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("unclosed", F.lit(0)).cast("bigint").alias("unclosed"),
        F.coalesce("strayCloses", F.lit(0)).cast("bigint").alias("strayCloses"),
        F.coalesce("outside", F.lit(0)).cast("bigint").alias("outside"),
    ).where((F.col("unclosed") + F.col("strayCloses") + F.col("outside")) > 0)
