"""Keys for documents whose ids aren't unique."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.runtime import scratch_path


def with_text_keys(documents: DataFrame, text: str, key: str) -> tuple[DataFrame, str]:
    """The documents, and the name of a column with one whole number for each text.

    That is ``key`` itself as long as no two rows share an id. Otherwise a column is added,
    in the order of the ids: rows that share an id and a text share its number, and different
    texts of one id follow each other by their hashes. Such documents are stored below the
    checkpoint folder, which fixes their numbers. Rows with a null id have no number."""
    ids = documents.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).count()
    if ids.where("count > 1").isEmpty():
        return documents, key
    name = "text_key"
    while name in documents.columns:
        name += "_"
    order = [F.col(key).cast("long"), F.xxhash64(text)]
    numbered = documents.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())
    number = F.when(F.col(key).isNotNull(), F.min(name).over(Window.partitionBy(key, text)))
    path = scratch_path(documents.sparkSession, "text-keys")
    numbered.withColumn(name, number).write.parquet(path)
    return documents.sparkSession.read.parquet(path), name
