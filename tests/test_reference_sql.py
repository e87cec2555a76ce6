"""The batch jobs against their DuckDB reference SQL on the shared tables."""

import datetime
import math
import os
from collections import Counter

import duckdb
import pytest

from clickcredit.plans import batch
from clickcredit.plans.reference_sql import REFERENCE_SQL


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    for odd in (os.path.join(data_root, "odd"), os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")):
        if os.path.exists(odd):
            out.append(odd)
            break
    return out


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in ("app_clickstream", "user_purchases"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, name):
    for folder, con in duck.items():
        expected = Counter(tuple(_norm(v) for v in r) for r in con.execute(REFERENCE_SQL[name]).fetchall())
        df = getattr(batch, name)(spark, folder)
        got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
        assert got == expected, (name, folder)
        assert len(df.columns) == len(con.execute(REFERENCE_SQL[name]).description)
