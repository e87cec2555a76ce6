"""Plain per-user window versions of both session modes.

They send every user's history to one task, which is exactly what the library
avoids, but they are short enough to be obviously right, so the chunked scans
are checked against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["eventTime", "typeRank", "eventId", "eventType", "ownCampaign", "ownChannel", "purchaseId"]


def _narrow(events: DataFrame) -> DataFrame:
    a = F.col("attributes")
    return events.select(
        "userId", "eventId", "eventType", "eventTime",
        F.when(F.col("eventType") == "app_open", 0).when(F.col("eventType") == "app_close", 2)
        .otherwise(1).alias("typeRank"),
        (F.col("eventType") == "app_open").cast("int").alias("isOpen"),
        a.getItem("campaign_id").alias("ownCampaign"),
        a.getItem("channel_id").alias("ownChannel"),
        a.getItem("purchase_id").alias("purchaseId"),
    )


def _uuid(name):
    import uuid

    return F.udf(lambda s: None if s is None else str(uuid.UUID(bytes=__import__("hashlib").md5(s.encode()).digest(), version=3)))(name)


def compat_labels(clean: DataFrame) -> DataFrame:
    ev = _narrow(clean.where(F.col("attributes").isNotNull()))
    w = Window.partitionBy("userId").orderBy(*ORDER)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordinal = F.sum("isOpen").over(run)
    x = ev.withColumn("ordinal", ordinal.cast("bigint"))
    x = x.withColumn("continues", F.lag("ordinal").over(w) == F.col("ordinal"))
    x = x.withColumn("lastC", F.last("ownCampaign", True).over(run)).withColumn(
        "lastH", F.last("ownChannel", True).over(run)
    )
    return x.select(
        "userId", "eventId", "eventType", "eventTime", "ordinal",
        _uuid(F.col("ordinal").cast("string")).alias("sessionId"),
        "continues",
        F.when(F.col("continues"), F.col("lastC")).otherwise(F.col("ownCampaign")).alias("campaignId"),
        F.when(F.col("continues"), F.col("lastH")).otherwise(F.col("ownChannel")).alias("channelId"),
        "purchaseId",
    )


def strict_labels(clean: DataFrame) -> DataFrame:
    ev = _narrow(clean)
    w = Window.partitionBy("userId").orderBy(*ORDER)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = ev.withColumn("ordinal", F.sum("isOpen").over(run).cast("bigint"))
    x = x.withColumn("openTime", F.last(F.when(F.col("isOpen") == 1, F.col("eventTime")), True).over(run))
    x = x.withColumn(
        "openAttrs",
        F.last(F.when(F.col("isOpen") == 1, F.struct("ownCampaign", "ownChannel")), True).over(run),
    )
    x = x.withColumn(
        "closes",
        F.coalesce((F.col("eventType") == "app_close") & (F.col("eventTime") > F.col("openTime")), F.lit(False)),
    )
    before = Window.partitionBy("userId", "ordinal").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("closedBefore", F.coalesce(F.max("closes").over(before), F.lit(False)))
    x = x.withColumn("inSession", (F.col("ordinal") > 0) & ~F.col("closedBefore"))
    return x.select(
        "userId", "eventId", "eventType", "eventTime", "ordinal", "inSession",
        F.when(F.col("inSession") & F.col("userId").isNotNull(),
               _uuid(F.concat_ws(":", "userId", F.col("ordinal").cast("string")))).alias("sessionId"),
        F.when(F.col("inSession"), F.col("openAttrs.ownCampaign")).alias("campaignId"),
        F.when(F.col("inSession"), F.col("openAttrs.ownChannel")).alias("channelId"),
        "purchaseId",
    )
