"""Counts over time: the day a post was written, and daily counts with their running week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
# 'Sun Jun 01 03:13:48 +0000 2014': month, day, time, offset hours, offset minutes, year.
NAMED_MONTH_TIME = r"\A[A-Za-z]{3} ([A-Z][a-z]{2}) (\d{2}) (\d{2}:\d{2}:\d{2}) ([+-]\d{2})(\d{2}) (\d{4})\z"
# '2014-06-01T00:41:52Z'
ISO_UTC_TIME = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
SECONDS_PER_DAY = 86_400


def utc_day(written: Column) -> Column:
    """The UTC date of a time in either form; null for other forms and for times that don't exist.

    The weekday's name is not checked. The result does not depend on the session's time zone.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(written, NAMED_MONTH_TIME, i)

    place = F.instr(F.lit(MONTHS), part(1))
    month = F.when(place % 3 == 1, F.lpad(((place + 2) / 3).cast("int").cast("string"), 2, "0"))
    named = F.concat(part(6), F.lit("-"), month, F.lit("-"), part(2), F.lit("T"), part(3), part(4), F.lit(":"), part(5))
    iso = F.when(written.rlike(ISO_UTC_TIME), written).when(written.rlike(NAMED_MONTH_TIME), named)
    return F.date_from_unix_date(F.floor(F.unix_seconds(iso.try_cast("timestamp")) / SECONDS_PER_DAY).cast("int"))


def daily_trend(labeled: DataFrame) -> DataFrame:
    """Per ``day`` of ``(day, predicted)``: posts, relevant posts, and both over the seven days up to it.

    Posts are counted per day first, so the running week sees one row a day.
    """
    days = labeled.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count(F.when(F.col("predicted") == 1, 1)).alias("n_relevant")
    )
    week = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    known = F.col("day").isNotNull()
    return days.select(
        "*",
        F.when(known, F.sum("n_posts").over(week)).alias("week_posts"),
        F.when(known, F.sum("n_relevant").over(week)).alias("week_relevant"),
    ).withColumn("week_share", F.col("week_relevant") / F.col("week_posts"))
