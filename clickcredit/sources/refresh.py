"""Keep the clean clickstream, partitioned by date, up to date as shards arrive.

A run reads only the shards that the load ledger lacks and adds their events to the dates
they fall on; files of other dates aren't touched, and a late event doesn't cause its whole
day to be written again. An event that the table holds already is not added, whichever shard
delivered it before. That also makes every step safe to repeat: the ledger is written last,
so after a stop the next run reads the same shards again and adds only what is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.operators.clean import clean_clickstream
from clickcredit.runtime import scratch_path
from clickcredit.schemas import ATTRIBUTE_MAP, CLICKSTREAM, RAW_CLICKSTREAM
from clickcredit.sources.ingest import read_ledger, record_shards
from clickcredit.sources.parquet import utc_date

PARTITION = "eventDate"
CLEAN_BY_DATE = T.StructType(
    [*(f for f in RAW_CLICKSTREAM.fields if f.name != "attributes"), T.StructField("attributes", ATTRIBUTE_MAP), T.StructField(PARTITION, T.DateType())]
)


def _read_dates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_BY_DATE).parquet(path)


def _identity() -> list[Column]:
    """What makes two rows the same event: all columns, whatever the order of the keys."""
    return [F.col(f.name) for f in CLEAN_BY_DATE.fields if f.name != "attributes"] + [
        F.array_sort(F.map_entries("attributes")).alias("entries"),
        F.col("attributes"),
    ]


def missing_events(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Each distinct event of ``events`` that ``stored`` lacks, once.

    One aggregation by whole rows, which combines copies before its shuffle and spreads
    every user and date over all tasks."""
    both = events.select(*_identity(), F.lit(False).alias("known")).unionByName(
        stored.select(*_identity(), F.lit(True).alias("known"))
    )
    keys = [c for c in both.columns if c not in ("known", "attributes")]
    new = both.groupBy(*keys).agg(F.max("known").alias("known"), F.first("attributes").alias("attributes"))
    return new.where(~F.col("known")).select(*CLEAN_BY_DATE.names)


def refresh_clean_partitions(spark: SparkSession, raw_events: DataFrame, table_path: str, ledger_path: str) -> DataFrame:
    """Adds the events of all shards not yet in the ledger to the table at ``table_path``.

    ``raw_events`` holds the raw clickstream with its ``shard``. The table has the columns of
    the clean clickstream and is partitioned by ``eventDate`` (UTC); it is begun if missing.
    Returns one row per date that gained events: eventDate, rowsBefore and rowsAdded. A run
    without new shards returns no rows and writes nothing."""
    done = read_ledger(spark, ledger_path).where(F.col("tableName") == CLICKSTREAM).select("shard")
    # One number per source file, so that the scan can skip the files of recorded shards.
    shards = sorted(r.shard for r in raw_events.select("shard").distinct().join(done, "shard", "left_anti").collect())
    nothing = spark.createDataFrame([], f"{PARTITION} date, rowsBefore bigint, rowsAdded bigint")
    if not shards:
        return nothing
    spark.createDataFrame([], CLEAN_BY_DATE).write.mode("ignore").partitionBy(PARTITION).parquet(table_path)
    fresh = clean_clickstream(raw_events.where(F.col("shard").isin(shards))).withColumn(PARTITION, utc_date(F.col("eventTime")))
    # At most one row per calendar day; only these days' files are read.
    dates = [r[0] for r in fresh.select(PARTITION).distinct().collect()]
    stored = _read_dates(spark, table_path).where(F.col(PARTITION).isin(dates))
    # The new events are fixed in a table of their own before the dates are touched.
    staged = scratch_path(spark, "new-events")
    missing_events(fresh, stored).write.parquet(staged)
    added = spark.read.parquet(staged)
    gains = {r[PARTITION]: r["count"] for r in added.groupBy(PARTITION).count().collect()}
    before = {r[PARTITION]: r["count"] for r in stored.where(F.col(PARTITION).isin([*gains])).groupBy(PARTITION).count().collect()}
    if gains:
        # Each task holds a stretch of time, so it writes into few dates.
        clustered = added.repartitionByRange(PARTITION, "eventTime")
        clustered.write.mode("append").partitionBy(PARTITION).parquet(table_path)
    record_shards(spark, ledger_path, CLICKSTREAM, shards)
    if not gains:
        return nothing
    return spark.createDataFrame([(day, before.get(day, 0), gains[day]) for day in sorted(gains)], nothing.schema)
