"""Skew-safe ordered scans over per-user event histories.

Session labels are running values over each user's events in time order: a
running count of opens, the latest non-null campaign, the time of the current
session's open. A window partitioned by user sends each user's whole history
to one task, and one user (the logged-out placeholder) may hold a large share
of all rows.

Instead, rows are range-partitioned on ``(user, order...)`` into *chunks*:
contiguous slices of the global order whose bounds Spark samples, so a hot user
is cut into many chunks of ordinary size while small users stay whole. The
chunked rows are stored once as a table bucketed by chunk, so the windows per
``(chunk, user)`` segment read whole chunks without a second shuffle. Only the first user of a chunk can have
history in earlier chunks, and only the last user of a chunk can continue into
later ones, so a table with one row per chunk (its bound is the chunk count)
carries each segment's end state forward. It is combined with a window over
that small table and broadcast back to the rows; no group is ever gathered
whole into one task.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.runtime import checkpoint_root

CHUNK = "chunk"
# Bucket column of the stored chunk table; one value per chunk.
BUCKET_KEY = "bucketKey"


def split_into_chunks(df: DataFrame, key: str, order: list[str], num_chunks: int) -> DataFrame:
    """Range-partition rows on ``(key, *order)`` and number each range in ``chunk``.

    The range bounds are fixed when the exchange is planned, so a recomputed
    task assigns every row to the same chunk again.
    """
    sort_keys = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    return df.repartitionByRange(num_chunks, *sort_keys).withColumn(CHUNK, F.spark_partition_id())


_BUCKET_KEYS: dict[int, list[tuple[int, int]]] = {}


def _bucket_keys(spark, num_chunks: int) -> list[tuple[int, int]]:
    """(chunk, smallest number hashing into the chunk's bucket), at most
    ``num_chunks`` pairs; computed once per chunk count with Spark's own hash."""
    if num_chunks not in _BUCKET_KEYS:
        candidates = spark.range(num_chunks * 20).select(
            F.col("id").alias("bucketKey"),
            F.pmod(F.hash(F.col("id")), F.lit(num_chunks)).cast("int").alias("_for"),
        )
        rows = candidates.groupBy("_for").agg(F.min("bucketKey").alias("bucketKey")).collect()
        _BUCKET_KEYS[num_chunks] = [(r["_for"], r["bucketKey"]) for r in rows]
    return _BUCKET_KEYS[num_chunks]


# Chunk tables that this process stored and hasn't dropped yet.
_STORED: list[str] = []
_SCOPE: ContextVar[list[str]] = ContextVar("chunk_tables", default=_STORED)


def _drop(spark: SparkSession, names: list[str]) -> None:
    while names:
        spark.sql(f"DROP TABLE IF EXISTS {names[-1]}")
        names.pop()


def release_chunks(spark: SparkSession) -> None:
    """Drops the chunk tables of all session results so far, with their files. Call it
    once those results are written or no longer needed; they can't be read afterwards."""
    _drop(spark, _STORED)


@contextmanager
def chunks_for_one_job(spark: SparkSession) -> Iterator[None]:
    """Chunk tables stored inside the block are dropped at its end, so results that read
    them must be written within it."""
    names: list[str] = []
    outer = _SCOPE.set(names)
    try:
        yield
    finally:
        _SCOPE.reset(outer)
        _drop(spark, names)


def _chunk_database(spark: SparkSession) -> str:
    """A database below the checkpoint folder: dropping its tables deletes their files."""
    root = checkpoint_root(spark)
    name = f"clickcredit_{zlib.crc32(root.encode()):08x}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}/clickcredit/chunks'")
    return name


def write_chunk_table(df: DataFrame, key: str, order: list[str], num_chunks: int) -> DataFrame:
    """Stores range-chunked rows as a table bucketed by chunk, and reads it back.

    Reading a bucketed table, Spark knows that each task holds whole chunks, so
    windows over ``(chunk, key)`` run without another shuffle: the range
    exchange is the only one. The table sits below the session's checkpoint
    folder, so it also fixes the chunk assignment (Spark may draw new range
    bounds each time a range exchange is evaluated) and cuts the lineage.

    A bucket is ``pmod(hash(bucketKey), buckets)``. Each chunk gets as bucket
    key the smallest number that hashes into the chunk's own bucket, so every
    chunk fills exactly one bucket; a chunk without such a number (vanishingly
    unlikely among ``20 x num_chunks`` candidates) keeps its own number and
    shares a bucket, which changes only the balance, not the result.
    """
    spark = df.sparkSession
    keys = spark.createDataFrame(_bucket_keys(spark, num_chunks), "_for int, bucketKey bigint")
    tagged = df.join(F.broadcast(keys), df[CHUNK] == keys["_for"], "left").select(
        *df.columns, F.coalesce(F.col("bucketKey"), F.col(CHUNK).cast("bigint")).alias("bucketKey")
    )
    name = f"{_chunk_database(spark)}.chunks_{uuid.uuid4().hex[:12]}"
    _SCOPE.get().append(name)
    tagged.write.bucketBy(num_chunks, "bucketKey").saveAsTable(name)
    return spark.table(name)


def segment(key: str, *more: str) -> Window:
    """Window partitions of one ``(chunk, key)`` segment (and ``more`` columns).

    The bucket key is listed too: it is a function of the chunk, so the groups
    are the same, and it lets the stored table's bucketing satisfy the window
    without a shuffle.
    """
    return Window.partitionBy(BUCKET_KEY, CHUNK, key, *more)


def segment_window(key: str, order: list[str]) -> Window:
    """Rows of one ``(chunk, key)`` segment in order, up to the current row."""
    return segment(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def chunk_edges(segments: DataFrame, key: str, state: Column) -> DataFrame:
    """One row per chunk: ``firstKey`` and ``lastKey`` of the chunk and ``state``,
    the end state (a struct) of its last key's segment.

    ``segments`` has one row per ``(chunk, key)``. Each task combines its rows to
    one row per chunk before the shuffle. Null keys sort first, as in the range
    partitioning.
    """
    k = F.struct(F.col(key))
    edges = segments.groupBy(CHUNK).agg(
        F.min_by(F.col(key), k).alias("firstKey"),
        F.max_by(F.struct(F.col(key).alias("key"), state.alias("state")), k).alias("last"),
    )
    return edges.select(
        CHUNK, "firstKey", F.col("last.key").alias("lastKey"), F.col("last.state").alias("state")
    )


def chunk_runs(edges: DataFrame) -> DataFrame:
    """Adds ``run``: consecutive chunks that continue one key's history share a run.

    A chunk continues the previous non-empty chunk when it holds a single key and
    that key is the previous chunk's last key. The table has one row per chunk,
    so its window runs in a single task by design.
    """
    by_chunk = Window.orderBy(CHUNK)
    single = F.col("firstKey").eqNullSafe(F.col("lastKey"))
    prev_last = F.lag("lastKey").over(by_chunk)
    has_prev = F.lag(F.lit(1)).over(by_chunk).isNotNull()
    continues = single & has_prev & prev_last.eqNullSafe(F.col("lastKey"))
    return edges.withColumn("_brk", F.when(continues, 0).otherwise(1)).withColumn(
        "run", F.sum("_brk").over(by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_brk")


def run_window() -> Window:
    return Window.partitionBy("run").orderBy(CHUNK).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def carry_forward(cumulative: DataFrame, carry_columns: list[str]) -> DataFrame:
    """Turns per-chunk cumulative states into carries for the next chunk.

    Returns one row per chunk whose first key continues the previous non-empty
    chunk's last key: ``chunk``, ``carryKey`` and the previous chunk's
    ``carry_columns``. At most one row per chunk, so it is safe to broadcast.
    """
    by_chunk = Window.orderBy(CHUNK)
    prev = [F.lag(c).over(by_chunk).alias(c) for c in carry_columns]
    return (
        cumulative.select(
            CHUNK,
            F.col("firstKey").alias("carryKey"),
            F.lag("lastKey").over(by_chunk).alias("_prevLast"),
            F.lag(F.lit(1)).over(by_chunk).alias("_hasPrev"),
            *prev,
        )
        .where(F.col("_hasPrev").isNotNull() & F.col("_prevLast").eqNullSafe(F.col("carryKey")))
        .drop("_prevLast", "_hasPrev")
        .withColumnRenamed(CHUNK, "carryChunk")
        .withColumn("carried", F.lit(True))
    )


def attach_carry(rows: DataFrame, carries: DataFrame, key: str) -> DataFrame:
    """Left-joins the carries to the rows of each chunk's first key.

    ``carries`` has at most one row per chunk, a bound set by the chunk count,
    so it is broadcast and the rows keep their partitioning.
    """
    cond = (rows[CHUNK] == carries["carryChunk"]) & rows[key].eqNullSafe(carries["carryKey"])
    return rows.join(F.broadcast(carries), cond, "left").drop("carryChunk", "carryKey")
