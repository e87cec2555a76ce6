import glob
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from clickcredit.operators import attribution as A
from clickcredit.operators import clean as CL
from clickcredit.operators import sessions as S
from clickcredit.schemas import CLICKSTREAM, CLICKSTREAM_COLUMNS, PURCHASE_COLUMNS, PURCHASES
from clickcredit.streaming.clean_stream import run_clean_stream
from fixtures import raw_events, raw_purchases
from shard_writer import write_shard

T = datetime(2026, 3, 2)


def _events():
    # Made-up sessions; shard 3 brings a late open that renumbers u1's later session.
    return {
        1: [
            ("u1", "a1", "app_open", T, "{'campaign_id': 1, 'channel_id': 'mail'}"),
            ("u1", "a2", "purchase", T + timedelta(minutes=1), "{'purchase_id': 'p1'}"),
            ("u2", "b1", "app_open", T, "{'campaign_id': 2, 'channel_id': 'video'}"),
            ("u2", "b2", "purchase", T + timedelta(minutes=3), "{'purchase_id': 'p2'}"),
        ],
        2: [
            ("u1", "a3", "app_open", T + timedelta(hours=2), "{'campaign_id': 3, 'channel_id': 'push'}"),
            ("u1", "a4", "purchase", T + timedelta(hours=2, minutes=1), "{'purchase_id': 'p3'}"),
            ("u3", "c1", "purchase", T, "{'purchase_id': 'p4'}"),
            (None, "n1", "app_open", T, "{'campaign_id': 1, 'channel_id': 'mail'}"),
        ],
        3: [
            ("u1", "a5", "app_open", T + timedelta(hours=1), "{'campaign_id': 4}"),
            ("u1", "a6", "purchase", T + timedelta(hours=1, minutes=5), "{'purchase_id': 'p5'}"),
            ("u2", "b3", "app_close", T + timedelta(hours=5), None),
        ],
    }


def _purchases():
    return {
        1: [("p3", T, 30.0, True), ("p9", T, 90.0, True)],
        2: [("p1", T, 10.0, True), ("p2", T, 20.0, False)],
        3: [("p5", T, 50.0, True), ("p4", T, 40.0, None), ("p1", T, 10.0, True)],
        4: [("p2", T, 20.0, True)],
    }


def _write(root, events, purchases):
    for s, rows in events.items():
        write_shard(root, CLICKSTREAM, s, CLICKSTREAM_COLUMNS, rows, mtime=1_700_000_000 + 10 * s)
    for s, rows in purchases.items():
        write_shard(root, PURCHASES, s, PURCHASE_COLUMNS, rows, mtime=1_700_000_000 + 10 * s)


def _batch_attribution(spark, events, purchases):
    ev = CL.clean_clickstream(raw_events(spark, [r for s in sorted(events) for r in events[s]]))
    pu = CL.clean_purchases(raw_purchases(spark, [r for s in sorted(purchases) for r in purchases[s]]))
    return A.attribute_purchases(pu, S.sessionize(ev))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_stream_restarts_without_repeating_rows(spark, workdir):
    src = os.path.join(workdir, "src")
    events = _events()
    _write(src, {1: events[1]}, {})
    target, ckpt = os.path.join(workdir, "clean"), os.path.join(workdir, "ckpt")
    run_clean_stream(spark, src, target, ckpt)
    _write(src, {2: events[2], 3: events[3]}, {})
    run_clean_stream(spark, src, target, ckpt)
    run_clean_stream(spark, src, target, ckpt)
    expected = CL.clean_clickstream(raw_events(spark, [r for s in sorted(events) for r in events[s]]))
    got = spark.read.parquet(target)
    as_text = F.to_json("attributes")
    assert _same(got.withColumn("attributes", as_text), expected.withColumn("attributes", as_text))
