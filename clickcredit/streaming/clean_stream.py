"""Continuous cleaning of the clickstream as shards arrive.

Each micro-batch cleans one new shard exactly as the batch task does and
appends it to a Parquet table. The file sink commits each batch in its own
log, so after a restart every row is present once; late rows are never
dropped, since cleaning has no time limit or watermark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickcredit.operators.clean import clean_clickstream
from clickcredit.schemas import CLICKSTREAM, RAW_CLICKSTREAM
from clickcredit.streaming.sources import shard_stream


def run_clean_stream(
    spark: SparkSession,
    source_root: str,
    target: str,
    checkpoint: str,
    mode: str = "compat",
    until_caught_up: bool = True,
):
    """Starts the stream; with ``until_caught_up`` it processes every available
    shard and stops, else it keeps running. Returns the streaming query."""
    events = shard_stream(spark, source_root, CLICKSTREAM, RAW_CLICKSTREAM)
    writer = (
        clean_clickstream(events.drop("shard"), mode)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query
