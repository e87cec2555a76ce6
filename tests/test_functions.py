import hashlib
import uuid

from pyspark.sql import functions as F

from clickcredit.functions.attributes import parse_attributes_direct, parse_attributes_swapped
from clickcredit.functions.uuids import name_uuid3


def _python_uuid3(name: str) -> str:
    return str(uuid.UUID(bytes=hashlib.md5(name.encode("utf-8")).digest(), version=3))


def test_uuid_known_vectors(spark):
    vectors = {
        "0": "cfcd2084-95d5-35ef-a6e7-dff9f98764da",
        "1": "c4ca4238-a0b9-3382-8dcc-509a6f75849b",
        "2": "c81e728d-9d4c-3f63-af06-7f89cc14862c",
        "18": "6f4922f4-5568-361a-8cdf-4ad2299f6d23",
        "u1:1": "69378ea4-2536-30b8-89cf-3db2688cd4ff",
    }
    df = spark.createDataFrame([(k,) for k in vectors], "k string")
    got = {r.k: r.u for r in df.select("k", name_uuid3(F.col("k")).alias("u")).collect()}
    assert got == vectors


def test_uuid_matches_python_on_many_names(spark):
    names = [str(i) for i in range(500)] + [f"user-{i}:{i % 7}" for i in range(300)] + ["ünïcode:3", ""]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "k string")
    rows = df.select("k", name_uuid3(F.col("k")).alias("u")).collect()
    for r in rows:
        assert r.u == (None if r.k is None else _python_uuid3(r.k))


def test_attribute_parsing_both_readings(spark):
    cases = [
        ("{'a': 7, 'b': 'x y'}", {"a": "7", "b": "x y"}, {"a": "7", "b": "x y"}),
        ("{'a': 1.50}", {"a": "1.5"}, {"a": "1.5"}),
        ("{'a': {'b': 1}}", {"a": '{"b":1}'}, {"a": '{"b":1}'}),
        ("{'a': null}", {"a": None}, {"a": None}),
        ("{}", {}, {}),
        ("", None, None),
        ("oops", None, None),
        ("{'a': None}", None, None),
        ("{{'a': 1}}", None, None),
        ('{"a": "Bo\'s"}', None, {"a": "Bo's"}),
        ("{'a': 'say \"hi\"'}", None, {"a": 'say "hi"'}),
        ("{'Campaign_Id': 5}", {"Campaign_Id": "5"}, {"Campaign_Id": "5"}),
        (None, None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, t string")
    rows = df.select(
        "i",
        parse_attributes_swapped(F.col("t")).alias("s"),
        parse_attributes_direct(F.col("t")).alias("d"),
    ).orderBy("i").collect()
    for r, (_, swapped, direct) in zip(rows, cases):
        assert (None if r.s is None else dict(r.s)) == swapped
        assert (None if r.d is None else dict(r.d)) == direct
