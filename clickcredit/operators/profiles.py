"""Data-quality profiles of the raw and clean tables.

They answer the questions that decide whether reports can be trusted: which
attribute texts fail to parse, which keys events really carry, which events and
billing records arrive more than once, and how late rows arrive per shard. All
are aggregations that combine map-side, so hot ids or shards cost no more than
ordinary ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.attributes import parse_attributes_direct, parse_attributes_swapped
from clickcredit.operators.clean import valid_event
from clickcredit.schemas import CLICKSTREAM, PURCHASES


def attribute_parse_failures(raw_events: DataFrame) -> DataFrame:
    """Kept events whose attribute text is present but yields no map after the
    quote swap, with ``directParses`` telling whether a direct parse succeeds."""
    kept = raw_events.where(valid_event() & F.col("attributes").isNotNull())
    return kept.where(parse_attributes_swapped(F.col("attributes")).isNull()).select(
        "eventId",
        "eventType",
        "attributes",
        parse_attributes_direct(F.col("attributes")).isNotNull().alias("directParses"),
    )


def attribute_key_profile(clean_events: DataFrame) -> DataFrame:
    """Per (eventType, attrKey): events whose map holds the key, and how many
    with a non-null value. An event counts once per key, also where its text repeats
    the key. Keys and types compare exactly."""
    keys = F.array_distinct(F.map_keys("attributes"))
    entries = clean_events.select("eventType", "attributes", F.explode(keys).alias("attrKey"))
    entries = entries.withColumn("attrValue", F.col("attributes")[F.col("attrKey")])
    return entries.groupBy("eventType", "attrKey").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("attrValue").alias("nonNullValues"),
    )


def _all_same(c: Column, copies: Column) -> Column:
    """True when every value of ``c`` in the group is equal, null equal to null."""
    nulls = F.count(F.lit(1)) - F.count(c)
    return ((nulls == 0) & (F.min(c) == F.max(c))) | (nulls == copies)


def duplicate_events(raw_events: DataFrame) -> DataFrame:
    """Event ids held by more than one raw row: copies, whether all copies agree
    on user, type, time and attribute text (shard ignored), and the number of
    distinct shards they arrived in."""
    copies = F.count(F.lit(1))
    agg = raw_events.where(F.col("eventId").isNotNull()).groupBy("eventId").agg(
        copies.alias("copies"),
        (
            _all_same(F.col("userId"), copies)
            & _all_same(F.col("eventType"), copies)
            & _all_same(F.col("eventTime"), copies)
            & _all_same(F.col("attributes"), copies)
        ).alias("identical"),
        F.count_distinct("shard").alias("shards"),
    )
    return agg.where(F.col("copies") > 1)


def duplicate_purchase_ids(clean_purchases: DataFrame) -> DataFrame:
    """Purchase ids with more than one clean billing record: records,
    distinctCosts (NaN one value) and confirmedRecords."""
    agg = clean_purchases.where(F.col("purchaseId").isNotNull()).groupBy("purchaseId").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("billingCost").alias("distinctCosts"),
        F.count(F.when(F.col("isConfirmed"), 1)).alias("confirmedRecords"),
    )
    return agg.where(F.col("records") > 1)


def late_arrivals_by_shard(raw_events: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Per (tableName, shard): rows, nullTimes, minTime, maxTime and lateRows,
    the rows earlier than the latest time already seen in lower-numbered shards
    of the same table.

    Shard summaries (one row per shard) are combined with a window and joined
    back to the rows; the rows themselves are only scanned and aggregated.
    """
    rows = raw_events.select(
        F.lit(CLICKSTREAM).alias("tableName"), "shard", F.col("eventTime").alias("t")
    ).unionByName(
        raw_purchases.select(
            F.lit(PURCHASES).alias("tableName"), "shard", F.col("purchaseTime").alias("t")
        )
    )
    per_shard = rows.groupBy("tableName", "shard").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("t").isNull(), 1)).alias("nullTimes"),
        F.min("t").alias("minTime"),
        F.max("t").alias("maxTime"),
    )
    earlier = Window.partitionBy("tableName").orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seen = per_shard.select(
        F.col("tableName").alias("_table"),
        F.col("shard").alias("_shard"),
        F.max("maxTime").over(earlier).alias("seenBefore"),
    )
    late = (
        rows.join(
            seen, (rows["tableName"] == seen["_table"]) & (rows["shard"] == seen["_shard"]), "inner"
        )
        .groupBy("tableName", "shard")
        .agg(F.count(F.when(F.col("t") < F.col("seenBefore"), 1)).alias("lateRows"))
    )
    return per_shard.join(late, ["tableName", "shard"], "left").select(
        "tableName",
        "shard",
        "rows",
        "nullTimes",
        "minTime",
        "maxTime",
        F.coalesce("lateRows", F.lit(0)).cast("bigint").alias("lateRows"),
    )
