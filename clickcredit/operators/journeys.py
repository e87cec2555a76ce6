"""What each marketing channel contributes to purchases across whole user journeys.

A journey is the row of channels through which a user opened the app before a purchase, or
after the last one. All journeys together form a Markov chain: start, one channel after the
other, then purchase or loss. A channel's removal effect is the share of purchases that
would be lost if every step into the channel ended the journey.

Journeys are read in order with the chunked scan of :mod:`clickcredit.operators.chunks`, so
one huge user is split over tasks. Only the counts of steps from channel to channel reach
the solver; how many there are depends on the number of channels, not on the data's size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.attributes import attribute
from clickcredit.operators import chunks as C
from clickcredit.runtime import chunk_count
from clickcredit.schemas import APP_OPEN, CHANNEL_KEY, PURCHASE

USER = "userId"
_ORDER = ["eventTime", "isPurchase", "channel"]
# Smaller effects are rounding errors of the solver.
_LEAST_EFFECT = 1e-9


def journey_steps(clean_events: DataFrame, num_chunks: int | None = None) -> DataFrame:
    """Each step of each known user's journeys: userId, journey (purchases before it),
    ``source`` (the channel before, null at a journey's start) and ``target`` (the channel
    opened from, null for a purchase).

    ``attributes`` is the parsed map. Opens without a channel take no part. At one instant
    opens come before purchases, and channels in ascending order."""
    channel = attribute(F.col("attributes"), CHANNEL_KEY)
    opens = F.col("eventType") == APP_OPEN
    touches = clean_events.where(F.col(USER).isNotNull() & F.col("eventType").isin(APP_OPEN, PURCHASE)).select(
        USER, "eventTime", F.when(opens, 0).otherwise(1).alias("isPurchase"), F.when(opens, channel).alias("channel")
    )
    touches = touches.where((F.col("isPurchase") == 1) | F.col("channel").isNotNull())
    n = num_chunks or chunk_count(touches)
    stored = C.write_chunk_table(C.split_into_chunks(touches, USER, _ORDER, n), USER, _ORDER, n)
    item = F.struct("isPurchase", "channel")
    local = stored.select(
        "*",
        F.lag(item).over(C.segment(USER).orderBy(*_ORDER)).alias("previous"),
        (F.sum("isPurchase").over(C.segment_window(USER, _ORDER)) - F.col("isPurchase")).alias("purchasesBefore"),
    )
    # What the chunks before know of a user whose history they began.
    segments = stored.groupBy(C.BUCKET_KEY, C.CHUNK, USER).agg(
        F.sum("isPurchase").alias("purchases"), F.max_by(item, F.struct(*_ORDER)).alias("last")
    )
    edges = C.chunk_runs(C.chunk_edges(segments, USER, F.struct("purchases", "last")))
    cumulative = edges.select(
        C.CHUNK,
        "firstKey",
        "lastKey",
        F.sum("state.purchases").over(C.run_window()).alias("carryPurchases"),
        F.col("state.last").alias("carryLast"),
    )
    rows = C.attach_carry(local, C.carry_forward(cumulative, ["carryPurchases", "carryLast"]), USER)
    # The channel of a purchase is null, so a step after a purchase starts a journey.
    return rows.select(
        USER,
        (F.coalesce("carryPurchases", F.lit(0)) + F.col("purchasesBefore")).alias("journey"),
        F.coalesce("previous", "carryLast")["channel"].alias("source"),
        F.col("channel").alias("target"),
    )


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Solves the chain of counted steps (source, target, n) for all channels at once.

    Without channel c, the chance of a purchase falls by the chance of ever visiting c times
    the chance of a purchase from c; both follow from the expected number of visits."""
    into = steps[steps["target"].notna()]
    visits = into.groupby("target")["n"].sum().sort_index()
    channels = visits.index
    size = len(channels)
    moves, start, buys = np.zeros((size, size)), np.zeros(size), np.zeros(size)
    source, target = channels.get_indexer(into["source"]), channels.get_indexer(into["target"])
    first = into["source"].isna().to_numpy()
    count = into["n"].to_numpy(dtype=float)
    start[target[first]] = count[first] / count[first].sum()
    moves[source[~first], target[~first]] = count[~first]
    bought = steps[steps["target"].isna() & steps["source"].notna()]
    buys[channels.get_indexer(bought["source"])] = bought["n"]
    # Every visit has one step out of it; those not counted are losses.
    moves, buys = moves / visits.to_numpy()[:, None], buys / visits.to_numpy()
    expected = np.linalg.inv(np.eye(size) - moves)
    visited = start @ expected / np.diag(expected)
    from_channel = expected @ buys
    if buys.any():
        effect = visited * from_channel / (start @ from_channel)
        effect[effect < _LEAST_EFFECT] = 0.0
        share = effect / effect.sum()
    else:
        effect = share = np.full(size, np.nan)
    return pd.DataFrame({"channelId": channels, "removalEffect": effect, "creditShare": share})


def channel_removal_effects(clean_events: DataFrame, num_chunks: int | None = None) -> DataFrame:
    """One row per channel: channelId, journeys that contain it, conversions among them,
    removalEffect (0 to 1) and creditShare, the effect's share of all effects. Both are null
    if no journey ends in a purchase. Journeys without an open from a channel don't count."""
    steps = journey_steps(clean_events, num_chunks)
    counted = (
        steps.where(F.col("source").isNotNull() | F.col("target").isNotNull())
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    effects = counted.groupBy().applyInPandas(removal_effects, "channelId string, removalEffect double, creditShare double")
    # A journey's set holds each channel once, so long journeys stay small.
    journeys = steps.groupBy(USER, "journey").agg(
        F.collect_set("target").alias("channels"), F.max(F.col("target").isNull()).alias("converted")
    )
    counts = (
        journeys.select(F.explode("channels").alias("channelId"), "converted")
        .groupBy("channelId")
        .agg(F.count(F.lit(1)).alias("journeys"), F.count_if("converted").alias("conversions"))
    )
    return counts.join(effects, "channelId").select("channelId", "journeys", "conversions", "removalEffect", "creditShare")
