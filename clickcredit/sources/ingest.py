"""Incremental ingest of new source shards, tracked by a load ledger.

The ledger (``loadId, tableName, shard, ingestedAt``) lists the shards already
loaded. A run lists the shard files present, keeps those whose
``(table, shard)`` is not recorded, loads them into the table's target and then
records them. Loading a shard overwrites only that shard's partition of the
target, so a run stopped after loading but before recording reloads the same
partition on restart instead of adding rows twice; recording is the commit
point. A run with nothing new changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.schemas import CLICKSTREAM, PURCHASES, RAW_CLICKSTREAM, RAW_PURCHASES
from clickcredit.sources.csv_shards import list_shard_files, read_shards

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("loadId", T.LongType(), False),
        T.StructField("tableName", T.StringType(), False),
        T.StructField("shard", T.LongType(), False),
        T.StructField("ingestedAt", T.TimestampType(), False),
    ]
)

SOURCE_SCHEMAS = {CLICKSTREAM: RAW_CLICKSTREAM, PURCHASES: RAW_PURCHASES}


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def ingest_new_shards(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    ledger_path: str,
    tables: tuple[str, ...] = (CLICKSTREAM, PURCHASES),
) -> DataFrame:
    """Loads every shard file not yet in the ledger and records it.

    Returns one row per newly loaded ``(tableName, shard)`` with ``rowsLoaded``,
    all source rows of the shard, repeats included.
    """
    loaded = []
    for table in tables:
        done = (
            read_ledger(spark, ledger_path)
            .where(F.col("tableName") == table)
            .select("shard")
            .distinct()
        )
        new = list_shard_files(spark, source_root, table).join(done, "shard", "left_anti")
        # Spark's driver plans the read of these files anyway; one row per new file.
        new_files = new.orderBy("shard").collect()
        if not new_files:
            continue
        shards = [r.shard for r in new_files]
        rows = read_shards(spark, [r.path for r in new_files], SOURCE_SCHEMAS[table], table)
        target = f"{target_root.rstrip('/')}/{table}"
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("shard")
            .parquet(target)
        )
        record_shards(spark, ledger_path, table, shards)
        recorded = spark.createDataFrame([(int(s),) for s in shards], "shard bigint")
        # A file without rows leaves no partition; it was loaded all the same.
        stored = spark.read.schema(rows.schema).parquet(target).groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
        loaded.append(
            recorded.join(stored, "shard", "left").select(
                F.lit(table).alias("tableName"), "shard", F.coalesce("n", F.lit(0)).cast("bigint").alias("rowsLoaded")
            )
        )
    if not loaded:
        schema = "tableName string, shard bigint, rowsLoaded bigint"
        return spark.createDataFrame([], schema)
    out = loaded[0]
    for df in loaded[1:]:
        out = out.unionByName(df)
    return out


def record_shards(spark: SparkSession, ledger_path: str, table: str, shards: list[int]) -> None:
    """Appends one ledger row per shard, with load ids after the current maximum."""
    start = read_ledger(spark, ledger_path).agg(F.max("loadId")).first()[0] or 0
    new = spark.createDataFrame([(table, int(s)) for s in shards], "tableName string, shard bigint")
    order = Window.orderBy("shard")
    rows = new.select(
        (F.lit(start) + F.row_number().over(order)).cast("bigint").alias("loadId"),
        "tableName",
        "shard",
        F.current_timestamp().alias("ingestedAt"),
    )
    rows.write.mode("append").parquet(ledger_path)
