"""Session-level helpers: partition counts and shared scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHUNK_FILE_BYTES = 128 << 20
# Spark gives rows that come from no file a size near the largest number it has.
_UNKNOWN_BYTES = 1 << 60


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _file_bytes(rows: DataFrame) -> int:
    """Size of the stored tables that ``rows`` is computed from, as far as it is known."""
    try:
        leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    except AttributeError:  # a remote (Connect) session keeps its plans to itself
        return 0
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def chunk_count(rows: DataFrame) -> int:
    """Number of range chunks for a session scan of ``rows``: the session option
    ``clickcredit.chunks`` when set, else one per 128 MB of source files, but no fewer than
    the shuffle partitions and no more than Spark allows buckets."""
    spark = rows.sparkSession
    value = spark.conf.get("clickcredit.chunks", None)
    if value:
        return int(value)
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets", "100000"))
    return max(shuffle_partitions(spark), min(_file_bytes(rows) // CHUNK_FILE_BYTES, most))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep intermediate tables write below it. Where it
    is not set, a folder in the session's warehouse is used and set, since all
    executors share that one too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/clickcredit-scratch"
        spark.conf.set("spark.checkpoint.dir", root)
    _use_checkpoint_dir(spark, root)
    return root.rstrip("/")


def _use_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """Points the SparkContext at ``root`` for ``checkpoint()``; a remote (Connect)
    session has no local SparkContext and takes the setting server-side."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/clickcredit/{purpose}-{uuid.uuid4().hex[:12]}"
