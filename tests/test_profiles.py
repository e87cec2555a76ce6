"""Reports over folders whose tables change between calls, and small profiles."""

import os
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from clickcredit.operators import profiles as P
from clickcredit.plans import batch
from clickcredit.schemas import CLICKSTREAM, PURCHASES
from fixtures import raw_purchases


def _write_events(folder, part, rows):
    """Adds a file of made-up (event id, time, shard) rows without Spark's knowledge."""
    os.makedirs(f"{folder}/{CLICKSTREAM}.parquet", exist_ok=True)
    ids, times, shards = zip(*rows)
    table = pa.table({
        "userId": pa.array(["u"] * len(rows)), "eventId": pa.array(ids), "eventType": pa.array(["app_open"] * len(rows)),
        "eventTime": pa.array(times, pa.timestamp("us", "UTC")), "attributes": pa.array(["{}"] * len(rows)), "shard": pa.array(shards, pa.int64()),
    })
    pq.write_table(table, f"{folder}/{CLICKSTREAM}.parquet/{part}.parquet")


def _folder(workdir, name, data_root):
    os.makedirs(f"{workdir}/{name}")
    shutil.copy(f"{data_root}/sf0.001/{PURCHASES}.parquet", f"{workdir}/{name}/")
    return f"{workdir}/{name}"


def test_late_arrivals_see_files_added_between_calls(spark, workdir, data_root):
    folder = _folder(workdir, "raw", data_root)
    _write_events(folder, "one", [("a", datetime(2026, 3, 5), 1), ("b", datetime(2026, 3, 1), 1)])

    def counts():
        rows = batch.late_arrivals_by_shard(spark, folder).where(f"tableName = '{CLICKSTREAM}'").collect()
        return {r.shard: (r.rows, r.lateRows) for r in rows}

    assert counts() == {1: (2, 0)}
    _write_events(folder, "two", [("c", datetime(2026, 3, 4), 2), ("d", datetime(2026, 3, 6), 2), ("e", datetime(2026, 3, 6), 1)])
    assert counts() == {1: (3, 0), 2: (2, 1)}


def test_two_input_folders_keep_their_own_partitioned_tables(spark, workdir, data_root):
    written = {}
    for name in ("north", "south"):
        folder = _folder(workdir, name, data_root)
        _write_events(folder, "one", [(name, datetime(2026, 3, 5), 1)])
        written[name] = batch.write_clean_partitioned(spark, folder)
    for name, table in written.items():
        assert [r.eventId for r in table.collect()] == [name]


def test_repeated_purchase_ids(spark):
    # Made-up records: a correction, an exact repeat and a single one.
    day = datetime(2026, 3, 5)
    rows = [("fix", day, 5.0, False), ("fix", day, 6.0, True), ("same", day, 1.0, True), ("same", day, 1.0, True), ("one", day, 1.0, True), (None, day, 1.0, True), (None, day, 1.0, True)]
    found = P.duplicate_purchase_ids(raw_purchases(spark, rows)).collect()
    assert {tuple(r) for r in found} == {("fix", 2, 2, 1), ("same", 2, 1, 2)}
