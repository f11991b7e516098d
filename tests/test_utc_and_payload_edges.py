"""UTC names in a repeated hour, and payloads that end the wrapping list themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopstream.functions.json_codec import parse_object
from shopstream.functions.naming import utc_stamp


def test_stamp_in_the_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([(1793511000,), (1793514600,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        assert [r[0] for r in times.select(utc_stamp(F.col("t"))).collect()] == ["20261101_053000", "20261101_063000"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_one_whole_object_is_good(spark):
    # Lines made up for the test.
    good = ['{"userid":"u1"}', ' {"a":[1,2]} ']
    bad = ['{"userid":"u1"}] x', '{"a":1} x', '{"a":1},{"b":2}', '{"a":1},5] x', "5", "[]", "", None, '{"a":1', '{"a":1}]']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(parse_object(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True] * len(good) + [False] * len(bad)
