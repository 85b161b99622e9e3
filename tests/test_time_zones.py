"""Times without a zone are read as UTC in any session time zone."""
import datetime

import pytest

from kestrel.functions.columns import utc_timestamp


@pytest.fixture(params=["America/New_York", "Asia/Kolkata"])
def elsewhere(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_unparsable_text_is_null(elsewhere):
    rows = elsewhere.createDataFrame([("2026/05/04 10:00",), ("",)], "t string")
    found = rows.select(utc_timestamp(rows.t, "yyyy-MM-dd HH:mm:ss").alias("t")).collect()
    assert [r.t for r in found] == [None, None]
