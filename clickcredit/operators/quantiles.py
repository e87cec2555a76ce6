"""Exact quantiles per group, however large a group is.

Sorting a group would put all of its rows into one task. Here values are counted by range
instead, with partial sums before each shuffle: first by wide ranges, then only within the
ranges that hold a wanted rank, by ranges of 2^18 values and at last by single values. So no
task sees more than 2^18 counts of one range, and the result is that of sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values are whole numbers; each pass counts them without their lowest bits.
_DROPPED_BITS = (36, 18, 0)


def _ranks(share: float, n: Column) -> tuple[Column, Column, Column]:
    """Position of a quantile among ``n`` sorted values, and the ranks beside it."""
    position = F.lit(float(share)) * (n - 1)
    return position, F.floor(position), F.ceil(position)


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, shares: list[float]) -> DataFrame:
    """The quantiles ``shares`` of the whole numbers in ``value``, per group of ``keys``.

    Returns the keys, ``n`` (non-null values) and ``quantiles``, an array in the order of
    ``shares``. The q-quantile is the value at position ``q * (n - 1)`` of the sorted values,
    counted from 0, interpolated linearly between its neighbours. Null keys form groups of
    their own; groups without values are left out. ``rows`` is read once per pass, so it
    should be a stored table."""
    numbers = rows.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("key"), F.col(value).cast("long").alias("value"))
    found = None
    for dropped in _DROPPED_BITS:
        part = F.shiftright("value", dropped).alias("part")
        if found is None:
            counts = numbers.groupBy("key", part).agg(F.count(F.lit(1)).alias("count"))
            group = Window.partitionBy("key")
            counts = counts.withColumn("n", F.sum("count").over(group))
            ranks = F.array_distinct(F.array(*[r for share in shares for r in _ranks(share, F.col("n"))[1:]]))
            counts = counts.withColumn("ranks", F.transform(ranks, lambda r: F.struct(r.alias("rank"), r.alias("left"))))
        else:
            inside = (numbers["key"] == found["range"]) & (F.shiftright("value", before_dropped) == found["from"])
            counts = numbers.join(found, inside).groupBy("key", "from", "n", "ranks", part).agg(F.count(F.lit(1)).alias("count"))
            group = Window.partitionBy("key", "from")
        upto = group.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        counts = counts.withColumn("before", F.sum("count").over(upto) - F.col("count"))
        here = F.filter("ranks", lambda r: (r["left"] >= F.col("before")) & (r["left"] < F.col("before") + F.col("count")))
        found = counts.withColumn("ranks", here).where(F.size("ranks") > 0).select(
            F.col("key").alias("range"),
            F.col("part").alias("from"),
            "n",
            F.transform("ranks", lambda r: F.struct(r["rank"].alias("rank"), (r["left"] - F.col("before")).alias("left"))).alias("ranks"),
        )
        before_dropped = dropped
    # At most two ranks per quantile and group are left, each with its value.
    picked = found.select("range", "n", F.explode("ranks.rank").alias("rank"), F.col("from").cast("double").alias("value"))
    by_rank = picked.groupBy("range", "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))
    quantiles = []
    for share in shares:
        position, low, high = _ranks(share, F.col("n"))
        below = F.col("at")[low]
        quantiles.append(below + (F.col("at")[high] - below) * (position - low))
    return by_rank.select("range.*", "n", F.array(*quantiles).alias("quantiles"))
