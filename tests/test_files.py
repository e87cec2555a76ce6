import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickcredit.operators import clean as CL
from clickcredit.plans.marketing import run as run_reports
from clickcredit.plans.prepare import clean_table_path, prepare_tables
from clickcredit.schemas import CLICKSTREAM, CLICKSTREAM_COLUMNS, PURCHASE_COLUMNS, PURCHASES
from clickcredit.sources.ingest import LEDGER_SCHEMA, ingest_new_shards
from fixtures import raw_events, raw_purchases
from shard_writer import write_shard

# Made-up events with awkward text: quotes, commas, Unicode, line breaks, microseconds.
EVENTS = {
    1: [
        ("u1", "e1", "app_open", datetime(2026, 3, 2, 1, 2, 3, 456789), "{'campaign_id': 7, 'channel_id': 'Mail, Push'}"),
        ("u1", "e2", "purchase", datetime(2026, 3, 2, 1, 5, 0), "{'purchase_id': 'p1'}"),
        ("u2", "e3", "search_product", datetime(2026, 3, 3, 0, 0, 0, 1), '{"query": "Bo\'s café ☕, \\"new\\""}'),
        ("u2", "e4", None, datetime(2026, 3, 3), ""),
    ],
    2: [
        (None, "e5", "app_open", None, None),
        ("u3", "e6", "app_close", datetime(1970, 1, 1), "{}"),
        ("u3", "e7", "view_product_details", datetime(2026, 3, 4, 12), "{'note': 'line one\nline two'}"),
        ("u1", "e2", "purchase", datetime(2026, 3, 2, 1, 5, 0), "{'purchase_id': 'p1'}"),
    ],
    4: [("u4", "e8", "app_open", datetime(2026, 3, 5), "{'campaign_id': '9', 'channel_id': 'Video'}")],
}
PURCHASE_ROWS = {
    1: [("p1", datetime(2026, 3, 2, 1, 6), 12.5, True), ("p2", datetime(2026, 3, 2), -1.0, None)],
    3: [("p1", datetime(2026, 3, 3, 1, 6), 12.5, True), (None, None, float("nan"), False), ("p9", None, None, True)],
}


def _write_sources(root):
    for s, rows in EVENTS.items():
        write_shard(root, CLICKSTREAM, s, CLICKSTREAM_COLUMNS, rows, mtime=1_700_000_000 + s)
    for s, rows in PURCHASE_ROWS.items():
        write_shard(root, PURCHASES, s, PURCHASE_COLUMNS, rows, mtime=1_700_000_000 + s)


def _all_events(spark):
    return raw_events(spark, [r for s in sorted(EVENTS) for r in EVENTS[s]])


def _all_purchases(spark):
    return raw_purchases(spark, [r for s in sorted(PURCHASE_ROWS) for r in PURCHASE_ROWS[s]])


def test_prepare_tables_round_trip_and_rerun(spark, workdir):
    src, out = os.path.join(workdir, "src"), os.path.join(workdir, "clean")
    _write_sources(src)
    for _ in range(2):
        counts = {r.tableName: (r.rowsRead, r.rowsWritten) for r in prepare_tables(spark, src, out).collect()}
        assert counts == {CLICKSTREAM: (9, 6), PURCHASES: (5, 3)}
    written = spark.read.parquet(clean_table_path(out, CLICKSTREAM))
    expected = CL.clean_clickstream(_all_events(spark))
    as_text = F.to_json("attributes")
    assert written.withColumn("attributes", as_text).exceptAll(expected.withColumn("attributes", as_text)).count() == 0
    assert spark.read.parquet(clean_table_path(out, PURCHASES)).exceptAll(CL.clean_purchases(_all_purchases(spark))).count() == 0


def test_ingest_loads_each_new_shard_once(spark, workdir):
    src = os.path.join(workdir, "src")
    _write_sources(src)
    ledger = os.path.join(workdir, "ledger")
    spark.createDataFrame(
        [(1, CLICKSTREAM, 1, datetime(2026, 4, 1)), (2, CLICKSTREAM, 1, datetime(2026, 4, 2)), (3, PURCHASES, 77, datetime(2026, 4, 3))],
        LEDGER_SCHEMA,
    ).write.parquet(ledger)
    target = os.path.join(workdir, "target")
    first = {(r.tableName, r.shard): r.rowsLoaded for r in ingest_new_shards(spark, src, target, ledger).collect()}
    assert first == {(CLICKSTREAM, 2): 4, (CLICKSTREAM, 4): 1, (PURCHASES, 1): 2, (PURCHASES, 3): 3}
    assert ingest_new_shards(spark, src, target, ledger).count() == 0
    assert spark.read.parquet(f"{target}/{CLICKSTREAM}").count() == 5
    ids = [r.loadId for r in spark.read.parquet(ledger).collect()]
    assert len(ids) == len(set(ids)) == 7
    # A new shard, and a run stopped after loading it but before recording it.
    write_shard(src, CLICKSTREAM, 5, CLICKSTREAM_COLUMNS, EVENTS[4])
    half_done = raw_events(spark, EVENTS[4]).withColumn("shard", F.lit(5).cast("bigint"))
    half_done.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("shard").parquet(
        f"{target}/{CLICKSTREAM}"
    )
    again = ingest_new_shards(spark, src, target, ledger).collect()
    assert [(r.tableName, r.shard, r.rowsLoaded) for r in again] == [(CLICKSTREAM, 5, 1)]
    assert spark.read.parquet(f"{target}/{CLICKSTREAM}").count() == 6


def test_reports_job_end_to_end_and_bad_arguments(spark, workdir):
    src = os.path.join(workdir, "src")
    _write_sources(src)
    out = run_reports(spark, src, os.path.join(workdir, "clean"), os.path.join(workdir, "out"))
    rows = {(r.report, r.campaignId, r.channelId, r.totalBilling) for r in out.collect()}
    # Two deliveries of the purchase event times two billing records of p1.
    assert rows == {("top_campaigns", "7", None, 50.0), ("top_channels", "7", "Mail, Push", None)}
    assert spark.read.parquet(os.path.join(workdir, "out", "top_campaigns")).count() == 1
    with pytest.raises(ValueError):
        run_reports(spark, src, os.path.join(workdir, "c2"), "console", task="nope")
    with pytest.raises(ValueError):
        run_reports(spark, src, os.path.join(workdir, "c3"), "console", mode="loose")


def test_convert_task_quarantines_rejected_rows(spark, workdir):
    src, out, quarantine = (os.path.join(workdir, d) for d in ("src", "clean", "quarantine"))
    _write_sources(src)
    prepare_tables(spark, src, out, quarantine_root=quarantine)
    events = spark.read.parquet(os.path.join(quarantine, f"{CLICKSTREAM}_rejected.parquet"))
    assert sorted((r.eventId, r.reason) for r in events.collect()) == [
        ("e4", "null_type"), ("e5", "null_time"), ("e6", "early_time")
    ]
    purchases = spark.read.parquet(os.path.join(quarantine, f"{PURCHASES}_rejected.parquet"))
    assert sorted((r.purchaseId, r.reason) for r in purchases.collect()) == [
        ("p2", "negative_cost"), ("p9", "null_cost")
    ]


def test_a_shard_with_only_a_header_counts_as_loaded(spark, workdir):
    _write_sources(workdir)
    write_shard(workdir, CLICKSTREAM, 7, CLICKSTREAM_COLUMNS, [], mtime=1_700_000_007)
    ledger = f"{workdir}/ledger"
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(ledger)
    loaded = ingest_new_shards(spark, workdir, f"{workdir}/target", ledger, (CLICKSTREAM,)).collect()
    assert {(r.shard, r.rowsLoaded) for r in loaded} == {(1, 4), (2, 4), (4, 1), (7, 0)}
