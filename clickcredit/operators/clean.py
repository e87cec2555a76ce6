"""Cleaning of raw events and billing records, and quarantine of what cleaning removes.

Cleaning keeps:

* events whose time is strictly after 1974-01-01 23:59:59 UTC (earlier times come
  from reset clocks; null times go too) and whose type is present. Unknown types,
  null users and repeated rows stay;
* billing records whose cost is at least 0. Zero stays; negative (refunds) and
  null costs go; NaN stays, since Spark orders NaN above every number.

Both are plain filters that Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.attributes import parse_attributes_direct, parse_attributes_swapped
from clickcredit.functions.ordering import time_floor
from clickcredit.schemas import CLICKSTREAM_COLUMNS, PURCHASE_COLUMNS


def _event_time() -> Column:
    return F.col("eventTime").cast("timestamp")


def valid_event() -> Column:
    """Predicate of events that cleaning keeps."""
    return (_event_time() > time_floor()) & F.col("eventType").isNotNull()


def valid_purchase() -> Column:
    """Predicate of billing records that cleaning keeps (NaN counts as >= 0)."""
    return F.col("billingCost") >= F.lit(0.0)


def clean_clickstream(raw: DataFrame, mode: str = "compat") -> DataFrame:
    """Valid events with the attribute text parsed into a map.

    ``mode="compat"`` swaps quotes before parsing, the established reading;
    ``mode="strict"`` parses directly so values holding quotes survive.
    """
    parse = _parser(mode)
    return raw.where(valid_event()).select(
        "userId",
        "eventId",
        "eventType",
        _event_time().alias("eventTime"),
        parse(F.col("attributes")).alias("attributes"),
    )


def clean_purchases(raw: DataFrame) -> DataFrame:
    """Billing records with a non-negative (or NaN) cost, columns unchanged."""
    return raw.where(valid_purchase()).select(*PURCHASE_COLUMNS)


def rejected_events(raw: DataFrame) -> DataFrame:
    """Events cleaning removes, with the first reason that applies:
    ``null_time``, ``early_time`` (at or before the floor) or ``null_type``.

    Together with :func:`clean_clickstream` it partitions the input rows.
    """
    t = _event_time()
    reason = (
        F.when(t.isNull(), F.lit("null_time"))
        .when(t <= time_floor(), F.lit("early_time"))
        .when(F.col("eventType").isNull(), F.lit("null_type"))
    )
    return (
        raw.select(*[c if c != "eventTime" else t.alias("eventTime") for c in CLICKSTREAM_COLUMNS])
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def rejected_purchases(raw: DataFrame) -> DataFrame:
    """Billing records cleaning removes, with reason ``null_cost`` or ``negative_cost``."""
    reason = (
        F.when(F.col("billingCost").isNull(), F.lit("null_cost"))
        .when(F.col("billingCost") < F.lit(0.0), F.lit("negative_cost"))
    )
    return (
        raw.select(*PURCHASE_COLUMNS)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def _parser(mode: str):
    if mode == "compat":
        return parse_attributes_swapped
    if mode == "strict":
        return parse_attributes_direct
    raise ValueError(f"unknown session mode {mode!r}; use 'compat' or 'strict'")
