"""What campaigns bring: users' paths to a purchase, cohorts of new users, shared audiences.

A user's history is reduced before it is joined: to one row per campaign for the paths, and
to one row per week for the cohorts. So a user with very many events costs no more than the
campaigns and weeks that they touched. ``attributes`` is the parsed map throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.attributes import attribute
from clickcredit.functions.money import exact_sum
from clickcredit.schemas import APP_OPEN, CAMPAIGN_KEY, PURCHASE, PURCHASE_COLUMNS, PURCHASE_KEY

USER = "userId"
_MICROS_PER_DAY = 86_400_000_000
# 1970-01-01 was a Thursday, three days after a Monday.
_DAYS_SINCE_MONDAY = 3


def _campaign() -> Column:
    return attribute(F.col("attributes"), CAMPAIGN_KEY)


def _purchase_events(clean_events: DataFrame) -> DataFrame:
    """userId, eventTime and purchaseId of purchase events that carry an id."""
    ids = clean_events.where(F.col("eventType") == PURCHASE).select(
        USER, "eventTime", attribute(F.col("attributes"), PURCHASE_KEY).alias("purchaseId")
    )
    return ids.where(F.col("purchaseId").isNotNull())


def first_touches(clean_events: DataFrame) -> DataFrame:
    """Per user, ``touches``: each campaign that they opened the app from, with the time of
    its earliest open, in order of time and then of campaign as text. All null users are one."""
    opens = clean_events.where((F.col("eventType") == APP_OPEN) & _campaign().isNotNull())
    firsts = opens.groupBy(USER, _campaign().alias("campaignId")).agg(F.min("eventTime").alias("firstTime"))
    return firsts.groupBy(USER).agg(F.array_sort(F.collect_list(F.struct("firstTime", "campaignId"))).alias("touches"))


def campaign_touch_paths(purchases: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Each clean billing record with the campaigns that led to it.

    One row per pair of a record and a purchase event with the same id: the record's columns,
    the event's userId, and campaignIds, the distinct campaigns from which the user had opened
    the app by then, first ones first (an empty list if none)."""
    events = _purchase_events(clean_events).withColumnRenamed(USER, "buyer")
    pairs = purchases.select(*PURCHASE_COLUMNS).join(events, "purchaseId")
    touched = first_touches(clean_events)
    earlier = F.filter("touches", lambda touch: touch["firstTime"] <= F.col("eventTime"))
    none = F.array().cast("array<string>")
    return pairs.join(touched, pairs["buyer"].eqNullSafe(touched[USER]), "left").select(
        *PURCHASE_COLUMNS, F.col("buyer").alias(USER), F.coalesce(F.transform(earlier, lambda touch: touch["campaignId"]), none).alias("campaignIds")
    )


def _week(time: Column) -> Column:
    """Number of the UTC week (from Monday) that a time falls in."""
    days = F.floor(F.unix_micros(time) / F.lit(_MICROS_PER_DAY))
    return F.floor((days + _DAYS_SINCE_MONDAY) / 7).cast("int")


def campaign_cohorts(clean_events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Users by the campaign and week of their first open, and what became of them.

    Per campaignId, cohortWeek (its Monday) and weeksSince: activeUsers with an event in that
    week, and confirmedRevenue of their purchase events in it. If several opens share a user's
    earliest time, the smallest campaign counts. Null users, users who never open the app and
    events before the first open are left out."""
    known = clean_events.where(F.col(USER).isNotNull())
    opens = known.where(F.col("eventType") == APP_OPEN)
    # Of equal times the one with a campaign counts first, then the smallest campaign.
    first = F.min(F.struct("eventTime", _campaign().isNull(), _campaign().alias("campaignId")))
    joined = opens.groupBy(USER).agg(first.alias("first")).select(
        F.col(USER).alias("member"), F.col("first.eventTime").alias("joinTime"), F.col("first.campaignId").alias("campaignId")
    )
    # One row per user and week: the open itself makes the first week active, and no event of
    # a later week can come before it.
    weeks = known.groupBy(USER, _week(F.col("eventTime")).alias("week")).agg(F.lit(1).alias("active"))
    billed = purchases.where(F.col("isConfirmed") & F.col("purchaseId").isNotNull()).select("purchaseId", "billingCost")
    sales = _purchase_events(known).join(billed, "purchaseId").select(USER, _week(F.col("eventTime")).alias("week"), "eventTime", "billingCost")
    rows = weeks.unionByName(sales, allowMissingColumns=True)
    rows = rows.join(joined, rows[USER] == joined["member"])
    rows = rows.where((F.col("week") >= _week(F.col("joinTime"))) & (F.col("eventTime").isNull() | (F.col("eventTime") >= F.col("joinTime"))))
    cohort = _week(F.col("joinTime"))
    return rows.groupBy(
        "campaignId",
        F.date_from_unix_date(cohort * 7 - _DAYS_SINCE_MONDAY).alias("cohortWeek"),
        (F.col("week") - cohort).alias("weeksSince"),
    ).agg(F.count("active").alias("activeUsers"), F.coalesce(exact_sum(F.col("billingCost")), F.lit(0.0)).alias("confirmedRevenue"))


def campaign_audience_overlap(clean_events: DataFrame) -> DataFrame:
    """Pairs of campaigns from which the same known users opened the app.

    campaignA and campaignB (the smaller id first), usersA and usersB (each one's audience),
    sharedUsers, and overlapShare, the part of the smaller audience that both reach. A user
    counts once however often they came, and their pairs are added up before the shuffle, so
    what is shuffled is bounded by the number of campaigns."""
    opens = clean_events.where((F.col("eventType") == APP_OPEN) & F.col(USER).isNotNull() & _campaign().isNotNull())
    reached = opens.groupBy(USER).agg(F.array_sort(F.collect_set(_campaign())).alias("campaigns"))

    def with_later(campaign: Column, place: Column) -> Column:
        later = F.slice("campaigns", place + 2, F.size("campaigns"))
        return F.transform(later, lambda other: F.struct(campaign.alias("campaignA"), other.alias("campaignB")))

    pairs = reached.select(F.inline(F.flatten(F.transform("campaigns", with_later))))
    shared = pairs.groupBy("campaignA", "campaignB").agg(F.count(F.lit(1)).alias("sharedUsers"))
    sizes = reached.select(F.explode("campaigns").alias("campaign")).groupBy("campaign").agg(F.count(F.lit(1)).alias("users"))
    return (
        shared.join(sizes.toDF("campaignA", "usersA"), "campaignA")
        .join(sizes.toDF("campaignB", "usersB"), "campaignB")
        .select("campaignA", "campaignB", "usersA", "usersB", "sharedUsers", (F.col("sharedUsers") / F.least("usersA", "usersB")).alias("overlapShare"))
    )
