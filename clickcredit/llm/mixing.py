"""Mix document sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.runtime import scratch_path
from clickcredit.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3.0
BUCKET_ROWS = 50_000
# Expected copies are counted in whole units, so prefix sums are exact.
UNITS = 1 << 24
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """How much the mix takes of each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code
    point order, null last, take the ``weights`` in turn and share the total size
    by them. No target exceeds ``max_copies`` times its source's size: what is
    above is shared out again by weight. In the end every target is
    ``min(weight * level, limit)`` for the one level at which the targets use up
    the total. That level is the highest found when sources are filled up in the
    order of limit per weight, which two running sums give.

    The windows run over one row per source.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    kinds = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.element_at(kinds, ((F.row_number().over(turn) - 1) % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_copies: float = MAX_COPIES,
    seed: int = 7,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
    size: str | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    A document's size is the number of words of its ``text``, or what the column
    named by ``size`` says.

    Returns ``document`` (a struct of all input columns, whatever their names),
    ``size`` in words, ``source_size``, ``target`` and ``copies``.

    Every document of a source is expected ``target / source_size`` times. Its
    expected copies are summed up over the source's documents, one random offset
    per source is added, and a document is taken once for each whole number that
    the sum passes at it. So a source's copies never stray by more than one, and
    no document is taken more than ``max_copies`` times (rounded up). The order of
    the sum is by hash bucket, then size, so each size is sampled evenly.

    A source is never gathered in one task: sums run within buckets of about
    ``BUCKET_ROWS`` documents, and a table with a row per bucket carries them on.
    The same rows and seed give the same copies, however they are partitioned.

    Null and empty texts have size 0 and count as documents; a null source is a
    source of its own. Repeated rows are taken separately. An empty table gives
    no rows.
    """
    spark = documents.sparkSession
    buckets = documents.count() // BUCKET_ROWS + 1
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
        F.col(source).alias("source"),
        F.col(key).alias("key"),
        (F.col(size) if size else word_count(F.col(text))).alias("size"),
    ).withColumn("bucket", F.pmod(F.xxhash64("key", "size", F.lit(seed)), F.lit(buckets)))

    path = scratch_path(spark, "mix-buckets")
    rows.groupBy("source", "bucket").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).write.parquet(path)
    counted = spark.read.parquet(path)
    targets = source_targets(counted.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    expected = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * UNITS)).otherwise(0)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(UNITS))
    plan = (
        counted.alias("c")
        .join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
        .select("c.source", "c.bucket", "c.documents", "t.source_size", "t.target", expected.alias("units"))
        .withColumn("before", F.coalesce(F.sum("documents").over(earlier), F.lit(0)) * F.col("units") + offset)
        .drop("documents")
    )
    place = Window.partitionBy("r.source", "r.bucket").orderBy("size", F.col("key").asc_nulls_last())
    passed = F.col("before") + F.col("place") * F.col("units")
    return (
        rows.alias("r")
        .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.bucket") == F.col("p.bucket")))
        .withColumn("place", F.row_number().over(place).cast("long"))
        .withColumn("copies", F.floor(passed / UNITS) - F.floor((passed - F.col("units")) / UNITS))
        .select("document", "size", "source_size", "target", "copies")
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: the input rows, each as often as ``mix_sources`` takes it."""
    return (
        mix_sources(documents, **options)
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
        .select("document.*")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its size in words and the words that the mix
    takes of it (``taken``, repeats counted), beside its source's size and target."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mix_sources(documents, size="words").select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies"
    )
