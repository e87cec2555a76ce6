"""Read the raw source tables kept as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.schemas import CLICKSTREAM, LEDGER, PURCHASES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; columns and filters are pruned by Catalyst at the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw app events: userId, eventId, eventType, eventTime, attributes (text), shard."""
    return read_table(spark, folder, CLICKSTREAM)


def read_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Raw billing records: purchaseId, purchaseTime, billingCost, isConfirmed, shard."""
    return read_table(spark, folder, PURCHASES)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Load ledger: loadId, tableName, shard, ingestedAt."""
    return read_table(spark, folder, LEDGER)
