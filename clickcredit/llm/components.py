"""Connected components of a table of links, found by Spark in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.runtime import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``key`` and ``component``, the smallest key that can be reached, for every key in
    ``links`` (columns ``a`` and ``b``).

    Each round gives every key the smallest component among itself and its neighbours,
    then the component of that component, so long chains take few rounds. Links and
    components stay in tables; the driver sees one count per round. Minima are formed
    before the shuffle, so a key with very many links is no burden.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, what: str) -> DataFrame:
        path = scratch_path(spark, what)
        df.write.parquet(path)
        return spark.read.parquet(path)

    both = stored(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct(), "links")
    now = stored(both.groupBy(F.col("a").alias("key")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(now, both["b"] == now["key"]).groupBy("a").agg(F.min("component").alias("near"))
        better = now.join(near, now["key"] == near["a"]).select("key", F.least("component", "near").alias("next"), F.col("component").alias("last"))
        jump = now.select(F.col("key").alias("via"), F.col("component").alias("beyond"))
        after = stored(better.join(jump, F.col("next") == F.col("via"), "left").select("key", F.least("next", "beyond").alias("component"), "last"), "components")
        if after.where("component <> last").isEmpty():
            return after.select("key", "component")
        now = after.select("key", "component")
