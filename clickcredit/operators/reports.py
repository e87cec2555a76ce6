"""Campaign revenue and channel engagement reports over an attribution table.

Revenue is summed exactly (see :func:`clickcredit.functions.money.exact_sum`), so totals
don't depend on the order in which partial sums meet. A NaN cost makes its campaign's total
NaN, which Spark ranks above every number. Both aggregations combine map-side before their
shuffle, so a dominant campaign (the null one usually is) costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.attributes import attribute
from clickcredit.functions.money import exact_sum
from clickcredit.operators.quantiles import exact_quantiles
from clickcredit.schemas import APP_OPEN, CAMPAIGN_KEY, CHANNEL_KEY

TOP_K = 10


def campaign_revenue(attribution: DataFrame) -> DataFrame:
    """Confirmed revenue per campaign (null is one group): totalBilling, campaignId."""
    confirmed = attribution.where(F.col("isConfirmed"))
    total = exact_sum(F.col("billingCost")).alias("totalBilling")
    return confirmed.groupBy("campaignId").agg(total).select("totalBilling", "campaignId")


def top_campaigns(attribution: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` campaigns with the most confirmed revenue, in rank order.

    Ties are broken by campaignId ascending as text, null last. Spark runs this
    as a top-k (``TakeOrderedAndProject``): each task keeps only ``k`` rows.
    """
    return campaign_revenue(attribution).orderBy(
        F.col("totalBilling").desc(), F.col("campaignId").asc_nulls_last()
    ).limit(k)


def channel_session_counts(attribution: DataFrame) -> DataFrame:
    """Distinct non-null sessions per (channelId, campaignId); nulls are values."""
    return attribution.groupBy("channelId", "campaignId").agg(
        F.count_distinct("sessionId").alias("totalSessions")
    ).select("channelId", "campaignId", "totalSessions")


def channel_session_counts_approx(attribution: DataFrame, log_buckets: int = 16) -> DataFrame:
    """:func:`channel_session_counts` from HyperLogLog sketches.

    Each task keeps one sketch of bounded size per pair, so the shuffle does not
    grow with the number of distinct sessions. Sketches of few sessions hold them
    all and count exactly; with ``log_buckets=16`` large counts are within 1%. A
    pair without sessions counts 0.
    """
    sketch = F.hll_sketch_agg("sessionId", F.lit(log_buckets))
    return attribution.groupBy("channelId", "campaignId").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("totalSessions")
    )


def rank_channels(counts: DataFrame) -> DataFrame:
    """Dense rank of each campaign's channels by totalSessions, highest first.

    Columns: rank, channelId, campaignId, totalSessions; ordered by campaignId as
    text, then totalSessions descending. The null campaign is a group of its own.
    """
    w = Window.partitionBy("campaignId").orderBy(F.col("totalSessions").desc())
    return counts.select(
        F.dense_rank().over(w).alias("rank"), "channelId", "campaignId", "totalSessions"
    ).orderBy(F.col("campaignId").asc_nulls_first(), F.col("totalSessions").desc())


def top_channels_from_counts(counts: DataFrame) -> DataFrame:
    """For each non-null campaign, every channel with its largest totalSessions.

    The rank filter sits directly on the window, which Spark turns into a
    per-group limit before the shuffle.
    """
    w = Window.partitionBy("campaignId").orderBy(F.col("totalSessions").desc())
    return (
        counts.where(F.col("campaignId").isNotNull())
        .withColumn("_rank", F.dense_rank().over(w))
        .where(F.col("_rank") == 1)
        .select("channelId", "campaignId")
    )


def top_channels(attribution: DataFrame) -> DataFrame:
    """Winning channel or tied channels per campaign, by distinct purchasing sessions."""
    return top_channels_from_counts(channel_session_counts(attribution))


def channel_all_session_counts(sessions: DataFrame) -> DataFrame:
    """Sessions opened per (channelId, campaignId), with or without a purchase.

    ``sessions`` has one row per session (see ``strict_sessions``). Columns:
    channelId, campaignId, totalSessions, purchasingSessions.
    """
    return sessions.groupBy("channelId", "campaignId").agg(
        F.count(F.lit(1)).alias("totalSessions"),
        F.count(F.when(F.col("purchases") > 0, 1)).alias("purchasingSessions"),
    )


def top_channels_all_sessions(sessions: DataFrame) -> DataFrame:
    """Per non-null campaign, the channels that opened the most sessions."""
    return top_channels_from_counts(channel_all_session_counts(sessions))


def top_channels_by_opens(clean_events: DataFrame) -> DataFrame:
    """:func:`top_channels_all_sessions` straight from clean events.

    Every open of a known user starts one session with the open's campaign and
    channel, so counting opens is enough and no session has to be formed.
    ``attributes`` is the directly parsed map.
    """
    opens = clean_events.where((F.col("eventType") == APP_OPEN) & F.col("userId").isNotNull())
    counts = opens.groupBy(
        attribute(F.col("attributes"), CHANNEL_KEY).alias("channelId"),
        attribute(F.col("attributes"), CAMPAIGN_KEY).alias("campaignId"),
    ).agg(F.count(F.lit(1)).alias("totalSessions"))
    return top_channels_from_counts(counts)


def campaign_funnel(strict_labels: DataFrame, strict_attribution: DataFrame) -> DataFrame:
    """Per (campaignId, channelId) of strict sessions: how far sessions get.

    sessions (opened), browsingSessions (with a search or a product view),
    purchasingSessions (with a purchase event), and confirmedRevenue, the
    confirmed billing of purchases attributed to those sessions. Sessions of
    null users have no id and are not counted. Every step aggregates map-side.
    """
    s = strict_labels.where(F.col("sessionId").isNotNull())
    per_session = s.groupBy("sessionId", "campaignId", "channelId").agg(
        F.max(F.col("eventType").isin("search_product", "view_product_details")).alias("browsed"),
        F.max(F.col("eventType") == "purchase").alias("purchased"),
    )
    counts = per_session.groupBy("campaignId", "channelId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("browsed"), 1)).alias("browsingSessions"),
        F.count(F.when(F.col("purchased"), 1)).alias("purchasingSessions"),
    )
    revenue = campaign_revenue_by(
        strict_attribution.where(F.col("sessionId").isNotNull()), ["campaignId", "channelId"]
    ).withColumnRenamed("totalBilling", "confirmedRevenue")
    cond = counts["campaignId"].eqNullSafe(revenue["campaignId"]) & counts["channelId"].eqNullSafe(
        revenue["channelId"]
    )
    return counts.join(revenue, cond, "left").select(
        counts["campaignId"],
        counts["channelId"],
        "sessions",
        "browsingSessions",
        "purchasingSessions",
        F.coalesce("confirmedRevenue", F.lit(0.0)).alias("confirmedRevenue"),
    )


def campaign_revenue_by(attribution: DataFrame, keys: list) -> DataFrame:
    """Confirmed revenue per ``keys``, summed exactly as in :func:`campaign_revenue`."""
    confirmed = attribution.where(F.col("isConfirmed"))
    return confirmed.groupBy(*keys).agg(
        exact_sum(F.col("billingCost")).alias("totalBilling"), F.count(F.lit(1)).alias("purchases")
    )


def daily_campaign_revenue(attribution: DataFrame) -> DataFrame:
    """Confirmed revenue and purchase rows per UTC billing date and campaign.

    Columns: purchaseDate, campaignId, totalBilling, purchases. Records without a
    billing time form a null date.
    """
    day = F.date_from_unix_date(
        F.floor(F.unix_micros("purchaseTime") / F.lit(86_400_000_000)).cast("int")
    ).alias("purchaseDate")
    dated = attribution.withColumn("purchaseDate", day)
    return campaign_revenue_by(dated, ["purchaseDate", "campaignId"])


def session_measures(sessions: DataFrame) -> DataFrame:
    """Two rows per closed strict session: campaignId, measure and value, the measure being
    ``micros`` (from open to close) or ``events``."""
    length = F.unix_micros("endTime") - F.unix_micros("startTime")
    measures = F.array(
        F.struct(F.lit("micros").alias("measure"), length.alias("value")),
        F.struct(F.lit("events").alias("measure"), F.col("events").alias("value")),
    )
    return sessions.where(F.col("closed")).select("campaignId", F.inline(measures))


def session_duration_profile(measures: DataFrame) -> DataFrame:
    """Per campaign (null is one group) the number of closed sessions, and exact median and
    90th percentile of their seconds and events, from stored :func:`session_measures`."""
    found = exact_quantiles(measures, ["campaignId", "measure"], "value", [0.5, 0.9])

    def of(measure: str, place: int) -> F.Column:
        return F.max(F.when(F.col("measure") == measure, F.col("quantiles")[place]))

    return found.groupBy("campaignId").agg(
        F.max("n").alias("sessions"),
        (of("micros", 0) / 1_000_000).alias("medianSeconds"),
        (of("micros", 1) / 1_000_000).alias("p90Seconds"),
        of("events", 0).alias("medianEvents"),
        of("events", 1).alias("p90Events"),
    )
