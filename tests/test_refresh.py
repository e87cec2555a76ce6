"""The refreshed table against one load of everything, with stops between any two writes."""

import datetime
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickcredit.operators.clean import clean_clickstream
from clickcredit.sources import refresh as R
from clickcredit.sources.ingest import LEDGER_SCHEMA, read_ledger

RAW = "userId string, eventId string, eventType string, eventTime timestamp, attributes string, shard bigint"
DAY = datetime.datetime(2026, 3, 2, 12)


def _raw(spark):
    def row(n, day, shard, attributes="{'a': 1, 'b': 2}"):
        return (f"u{n}", f"e{n}", "app_open", DAY + datetime.timedelta(days=day), attributes, shard)

    rows = [row(1, 0, 1), row(1, 0, 1), row(2, 1, 1), row(3, 2, 1)]
    # Delivered again with its keys in another order; late events; a new day; a broken text.
    rows += [row(1, 0, 2, "{'b': 2, 'a': 1}"), row(2, 1, 2), row(4, 1, 2), row(4, 1, 3), row(5, 7, 3, None), row(5, 7, 3, "{'a"), row(6, 7, 3, "{}")]
    rows += [(None, None, None, None, None, 4), row(7, 7, 5, "{'a': 1, 'a': 1}"), row(7, 7, 5, "{'a': 1, 'a': 1}")]
    return spark.createDataFrame(rows, RAW)


def _begin(spark, workdir, recorded):
    """A ledger that names the given shards."""
    rows = [(n + 1, "app_clickstream", shard, DAY) for n, shard in enumerate(recorded)] + [(99, "user_purchases", 3, DAY)]
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.parquet(f"{workdir}/ledger")


def _stored(spark, workdir):
    rows = R._read_dates(spark, f"{workdir}/clean").collect()
    return Counter((r.userId, r.eventId, r.eventTime, None if r.attributes is None else tuple(sorted(r.attributes.items())), r.eventDate) for r in rows)


def _expected(raw):
    rows = clean_clickstream(raw).collect()
    return Counter({(r.userId, r.eventId, r.eventTime, None if r.attributes is None else tuple(sorted(r.attributes.items())), r.eventTime.date()) for r in rows})


def _files(workdir):
    """When each file of each date was written."""
    found = {}
    for path in Path(workdir, "clean").glob("eventDate=*/*.parquet"):
        found.setdefault(path.parent.name, {})[path.name] = path.stat().st_mtime_ns
    return found


def test_adds_only_what_is_missing(spark, workdir):
    raw = _raw(spark)
    _begin(spark, workdir, [])
    first = R.refresh_clean_partitions(spark, raw.where("shard = 1"), f"{workdir}/clean", f"{workdir}/ledger")
    assert [tuple(r)[1:] for r in first.orderBy("eventDate").collect()] == [(0, 1), (0, 1), (0, 1)]
    files = _files(workdir)
    second = R.refresh_clean_partitions(spark, raw, f"{workdir}/clean", f"{workdir}/ledger")
    day = DAY.date()
    assert sorted(map(tuple, second.collect())) == [(day + datetime.timedelta(days=1), 1, 1), (day + datetime.timedelta(days=7), 0, 3)]
    assert _stored(spark, workdir) == _expected(raw)
    # Dates that gained nothing keep their files, and a rerun changes nothing at all.
    after = _files(workdir)
    assert {d for d in after if after[d] != files.get(d)} == {"eventDate=2026-03-03", "eventDate=2026-03-09"}
    assert R.refresh_clean_partitions(spark, raw, f"{workdir}/clean", f"{workdir}/ledger").collect() == []
    assert _files(workdir) == after
    recorded = read_ledger(spark, f"{workdir}/ledger").where("tableName = 'app_clickstream'").select("shard").collect()
    assert sorted(r.shard for r in recorded) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("stop", ["scratch_path", "record_shards"])
def test_survives_a_stop_between_writes(spark, workdir, monkeypatch, stop):
    raw = _raw(spark)
    _begin(spark, workdir, [])

    def fail(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(R, stop, fail)
        with pytest.raises(RuntimeError):
            R.refresh_clean_partitions(spark, raw, f"{workdir}/clean", f"{workdir}/ledger")
    R.refresh_clean_partitions(spark, raw, f"{workdir}/clean", f"{workdir}/ledger")
    assert _stored(spark, workdir) == _expected(raw)


def test_completes_a_half_written_load(spark, workdir):
    # The stop fell between the files of one write: only one of the dates is there.
    raw = _raw(spark)
    _begin(spark, workdir, [])
    part = R.refresh_clean_partitions(spark, raw.where(F.col("eventId") == "e2"), f"{workdir}/clean", f"{workdir}/ledger")
    assert part.count() == 1
    _begin(spark, f"{workdir}/again", [])
    R.refresh_clean_partitions(spark, raw, f"{workdir}/clean", f"{workdir}/again/ledger")
    assert _stored(spark, workdir) == _expected(raw)
