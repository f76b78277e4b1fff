"""Days are read from both time forms, and weeks count the calendar, not the rows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from postsieve.operators.trends import daily_trend, utc_day

WRITTEN = [
    ("Sun Jun 01 03:13:48 +0000 2014", date(2014, 6, 1)),
    ("Mon Jun 01 23:30:00 -0130 2014", date(2014, 6, 2)),
    ("2014-06-01T00:41:52Z", date(2014, 6, 1)),
    ("2014-12-31T23:59:59Z", date(2014, 12, 31)),
    ("Sun Feb 30 03:13:48 +0000 2014", None),
    ("Sun anF 01 03:13:48 +0000 2014", None),
    ("Sun Jun 01 25:13:48 +0000 2014", None),
    ("2014-06-01T00:41:52Z\n", None),
    ("2014-06-01", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Auckland"])
def test_day_of_both_forms_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(i, w) for i, (w, _) in enumerate(WRITTEN)], "i int, written string")
        got = rows.select("i", utc_day(F.col("written")).alias("day")).orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["day"] for r in got] == [day for _, day in WRITTEN]


def test_week_spans_seven_calendar_days(spark):
    days = [(date(2014, 6, 1), 1), (date(2014, 6, 1), 0), (date(2014, 6, 7), 1), (date(2014, 6, 8), 0), (None, 1)]
    got = daily_trend(spark.createDataFrame(days, "day date, predicted int")).orderBy("day").collect()
    assert [tuple(r) for r in got] == [
        (None, 1, 1, None, None, None),
        (date(2014, 6, 1), 2, 1, 2, 1, 0.5),
        (date(2014, 6, 7), 1, 1, 3, 2, 2 / 3),
        (date(2014, 6, 8), 1, 0, 2, 1, 0.5),
    ]
