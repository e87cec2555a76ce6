"""Batch jobs over a folder holding the raw tables as Parquet.

Each function takes a session and the folder and returns a lazy DataFrame; the
caller decides whether to show, count or write it. Every job reads only the
columns it needs, and its filters reach the Parquet scan.

Raw tables: ``app_clickstream`` (events), ``user_purchases`` (billing records),
``ingested_shards`` (load ledger).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.operators import attribution as A
from clickcredit.operators import campaigns as CA
from clickcredit.operators import clean as CL
from clickcredit.operators import journeys as J
from clickcredit.operators import profiles as P
from clickcredit.operators import reports as R
from clickcredit.operators import sessions as S
from clickcredit.plans.prepare import write_quarantine
from clickcredit.runtime import checkpoint_root, scratch_path
from clickcredit.schemas import CLICKSTREAM, PURCHASES
from clickcredit.sources.parquet import read_partitioned_by_date, write_partitioned_by_date
from clickcredit.sources.tables import read_clickstream, read_purchases


def _events(spark: SparkSession, folder: str, mode: str = "compat") -> DataFrame:
    return CL.clean_clickstream(read_clickstream(spark, folder), mode)


def _valid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events with attribute text still unparsed; the session jobs parse it
    and keep the ids they need."""
    raw = read_clickstream(spark, folder)
    return raw.where(CL.valid_event()).select(
        "userId", "eventId", "eventType", F.col("eventTime").cast("timestamp").alias("eventTime"), "attributes"
    )


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    return CL.clean_purchases(read_purchases(spark, folder))


# cleaning ------------------------------------------------------------------


def clean_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events with attributes parsed after the quote swap (compat mode)."""
    return _events(spark, folder, "compat")


def clean_clickstream_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events with attributes parsed directly (strict mode)."""
    return _events(spark, folder, "strict")


def clean_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Billing records with a non-negative cost."""
    return _purchases(spark, folder)


def _output_path(spark: SparkSession, name: str, folder: str) -> str:
    """Where the table ``name`` made from ``folder`` is kept; one for each folder."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/clickcredit/{name}-{key}"


def _quarantine_root(spark: SparkSession, folder: str) -> str:
    return _output_path(spark, "quarantine", folder)


def rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events cleaning removes, with the reason, written to the quarantine table
    (below the session's checkpoint folder) and read back."""
    rejected = CL.rejected_events(read_clickstream(spark, folder))
    return write_quarantine(rejected, _quarantine_root(spark, folder), CLICKSTREAM)


def rejected_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Billing records cleaning removes, with the reason, written to the quarantine
    table and read back."""
    rejected = CL.rejected_purchases(read_purchases(spark, folder))
    return write_quarantine(rejected, _quarantine_root(spark, folder), PURCHASES)


# profiles ------------------------------------------------------------------


def attribute_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Kept events whose attribute text the quote swap cannot parse."""
    return P.attribute_parse_failures(read_clickstream(spark, folder))


def attribute_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute keys per event type, with value counts."""
    return P.attribute_key_profile(_events(spark, folder, "compat"))


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids delivered more than once."""
    return P.duplicate_events(read_clickstream(spark, folder))


def duplicate_purchase_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase ids with several clean billing records."""
    return P.duplicate_purchase_ids(_purchases(spark, folder))


def late_arrivals_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows per source shard of both tables."""
    return P.late_arrivals_by_shard(read_clickstream(spark, folder), read_purchases(spark, folder))


# compat sessions and attribution ----------------------------------------------


def session_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every event the compat sessionization considers, with its labels."""
    return S.session_labels(_valid_events(spark, folder)).drop("purchaseId")


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Compat purchase touches: campaignId, channelId, purchaseId, sessionId."""
    return S.sessionize(_valid_events(spark, folder))


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Billing records joined to their compat touches."""
    return A.attribute_purchases(_purchases(spark, folder), S.sessionize(_valid_events(spark, folder)))


def top_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Ten campaigns with the most confirmed revenue, compat attribution."""
    return R.top_campaigns(purchase_attribution(spark, folder))


def campaign_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed revenue of every campaign, compat attribution."""
    return R.campaign_revenue(purchase_attribution(spark, folder))


def channel_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchasing sessions per channel and campaign, compat attribution."""
    return R.channel_session_counts(purchase_attribution(spark, folder))


def channel_session_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct purchasing sessions per channel and campaign."""
    return R.channel_session_counts_approx(purchase_attribution(spark, folder))


def rank_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channels of each campaign dense-ranked by purchasing sessions, compat attribution."""
    return R.rank_channels(channel_session_counts(spark, folder))


def top_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Winning channels per campaign, compat attribution."""
    return R.top_channels(purchase_attribution(spark, folder))


def orphan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Clean billing records no compat touch carries."""
    return A.orphan_purchases(_purchases(spark, folder), A.purchase_event_ids(_events(spark, folder)))


def orphan_purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """Compat touches no clean billing record carries."""
    return A.orphan_purchase_events(S.sessionize(_valid_events(spark, folder)), _purchases(spark, folder))


# strict sessions and attribution -----------------------------------------


def sessionize_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean event labelled with its strict session."""
    return S.sessionize_strict(_valid_events(spark, folder)).drop("purchaseId")


def purchase_touches_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase events with their strict session, campaign and channel."""
    return S.purchase_touches_strict(S.sessionize_strict(_valid_events(spark, folder), purchases_only=True))


def purchase_attribution_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Billing records joined to their strict touches."""
    return A.attribute_purchases(_purchases(spark, folder), purchase_touches_strict(spark, folder))


def top_campaigns_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Ten campaigns with the most confirmed revenue, strict attribution."""
    return R.top_campaigns(purchase_attribution_strict(spark, folder))


def campaign_revenue_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed revenue of every campaign, strict attribution."""
    return R.campaign_revenue(purchase_attribution_strict(spark, folder))


def channel_session_counts_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchasing sessions per channel and campaign, strict attribution."""
    return R.channel_session_counts(purchase_attribution_strict(spark, folder))


def rank_channels_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Channels of each campaign dense-ranked by purchasing sessions, strict attribution."""
    return R.rank_channels(channel_session_counts_strict(spark, folder))


def top_channels_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Winning channels per campaign, strict attribution."""
    return R.top_channels(purchase_attribution_strict(spark, folder))


def strict_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per strict session."""
    return S.strict_sessions(S.sessionize_strict(_valid_events(spark, folder)))


def channel_all_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Strict sessions opened per channel and campaign."""
    return R.channel_all_session_counts(strict_sessions(spark, folder))


def top_channels_all_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Channels that opened the most strict sessions per campaign."""
    return R.top_channels_by_opens(_events(spark, folder, "strict"))


def session_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose sessions break the open/close/no-overlap promise."""
    return S.session_rule_violations(S.sessionize_strict(_valid_events(spark, folder)))


def attribution_mode_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase events credited differently by the compat and strict rules."""
    return A.attribution_mode_diff(
        S.session_labels(_valid_events(spark, folder), purchases_only=True),
        S.sessionize_strict(_valid_events(spark, folder), purchases_only=True),
    )


# clean table partitioned by date ------------------------------------------------


def write_clean_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the clean clickstream partitioned by UTC event date below the
    session's checkpoint folder, replacing earlier output of the same input folder,
    and reads it back."""
    path = _output_path(spark, "clean_clickstream_by_date", folder)
    write_partitioned_by_date(_events(spark, folder), path)
    return read_partitioned_by_date(spark, path)


# further reports -------------------------------------------------------------------


def campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Strict sessions per campaign and channel: opened, browsing, purchasing, revenue."""
    labels = S.sessionize_strict(_valid_events(spark, folder))
    attribution = A.attribute_purchases(_purchases(spark, folder), S.purchase_touches_strict(labels))
    return R.campaign_funnel(labels, attribution)


def daily_campaign_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed revenue per UTC billing date and campaign, compat attribution."""
    return R.daily_campaign_revenue(purchase_attribution(spark, folder))


def channel_removal_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How far purchases would fall without each channel, over whole user journeys."""
    return J.channel_removal_effects(_events(spark, folder, "strict"))


def session_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of closed strict sessions' lengths and sizes per campaign."""
    path = scratch_path(spark, "session-measures")
    R.session_measures(strict_sessions(spark, folder)).write.parquet(path)
    return R.session_duration_profile(spark.read.parquet(path))


def user_campaign_touch_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the distinct campaigns that its user had come from by then."""
    return CA.campaign_touch_paths(_purchases(spark, folder), _events(spark, folder, "strict"))


def campaign_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Activity and revenue of each campaign's new users, by weeks since they joined."""
    return CA.campaign_cohorts(_events(spark, folder, "strict"), _purchases(spark, folder))


def campaign_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of campaigns that reach the same users, and how far their audiences overlap."""
    return CA.campaign_audience_overlap(_events(spark, folder, "strict"))
