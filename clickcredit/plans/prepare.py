"""The convert task: raw source shards to clean Parquet tables.

Reads both tables' gzip CSV shards with their fixed, ordered schemas, cleans
them and replaces the clean Parquet tables. Row counts before and after
cleaning are collected as observed metrics of the write itself, so the source
files are decompressed only once.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickcredit.operators.clean import (
    clean_clickstream,
    clean_purchases,
    rejected_events,
    rejected_purchases,
)
from clickcredit.schemas import CLICKSTREAM, PURCHASES, RAW_CLICKSTREAM, RAW_PURCHASES
from clickcredit.sources.csv_shards import read_shards, shard_glob
from clickcredit.sources.parquet import write_table


def clean_table_path(clean_root: str, name: str) -> str:
    return f"{clean_root.rstrip('/')}/{name}.parquet"


def quarantine_path(quarantine_root: str, name: str) -> str:
    return f"{quarantine_root.rstrip('/')}/{name}_rejected.parquet"


def write_quarantine(df: DataFrame, quarantine_root: str, name: str) -> DataFrame:
    """Replaces the quarantine table of ``name`` with ``df`` (rejected rows and
    their reason) and returns the table as written."""
    path = quarantine_path(quarantine_root, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def prepare_tables(
    spark: SparkSession,
    source_root: str,
    clean_root: str,
    mode: str = "compat",
    quarantine_root: str | None = None,
) -> DataFrame:
    """Converts ``<source_root>/<table>/<table>_<n>.csv.gz`` into clean Parquet tables
    ``<clean_root>/<table>.parquet``, replacing earlier output. With
    ``quarantine_root``, the rows cleaning removes are kept there too, with the
    reason, as ``<table>_rejected.parquet``.

    Returns tableName, rowsRead (all source rows) and rowsWritten (clean rows).
    """
    tables = (
        (CLICKSTREAM, RAW_CLICKSTREAM, lambda df: clean_clickstream(df, mode)),
        (PURCHASES, RAW_PURCHASES, clean_purchases),
    )

    def convert(name, schema, clean):
        raw = read_shards(spark, shard_glob(source_root, name), schema, name).drop("shard")
        read_obs = Observation(f"{name}_read_{uuid.uuid4().hex[:8]}")
        written_obs = Observation(f"{name}_written_{uuid.uuid4().hex[:8]}")
        observed = raw.observe(read_obs, F.count(F.lit(1)).alias("rows"))
        cleaned = clean(observed).observe(written_obs, F.count(F.lit(1)).alias("rows"))
        write_table(cleaned, clean_table_path(clean_root, name))
        if quarantine_root is not None:
            rejected = rejected_events(raw) if name == CLICKSTREAM else rejected_purchases(raw)
            write_quarantine(rejected, quarantine_root, name)
        return name, read_obs.get["rows"], written_obs.get["rows"]

    # The two tables are independent jobs; submitting them together lets the
    # scheduler fill the cluster with both tables' file tasks.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        results = list(pool.map(lambda t: convert(*t), tables))
    return spark.createDataFrame(results, "tableName string, rowsRead bigint, rowsWritten bigint")
