"""Generated calendars: a day spine and the calendar attributes of each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2024, 1, 1)  # exclusive: the calendar covers 2016 through 2023


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One ``date_day`` per day from ``start`` included to ``end`` excluded.

    Built from ``spark.range`` so the days are generated on the executors; the
    row count is the number of days, fixed by the arguments.
    """
    s, e = _as_date(start), _as_date(end)
    days = max((e - s).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias("date_day")
    )


def calendar_columns(day: Column) -> list[Column]:
    """The calendar attributes of a date column, in dimension order.

    Day of week counts 0 = Sunday to 6 = Saturday; weeks start on Monday and are
    numbered by ISO rules; month and day names are three-letter English names.
    """
    dow = (F.dayofweek(day) - 1).cast("int")
    quarter = F.quarter(day).cast("int")
    return [
        day.alias("date_day"),
        dow.alias("day_of_week_number"),
        F.dayname(day).alias("day_of_week_name"),
        F.dayofmonth(day).cast("int").alias("day_of_month"),
        dow.isin(0, 6).alias("is_weekend"),
        F.trunc(day, "week").alias("week_start_date"),
        F.weekofyear(day).cast("int").alias("week_of_year"),
        F.month(day).cast("int").alias("month_number"),
        F.monthname(day).alias("month_name"),
        quarter.alias("quarter_number"),
        F.concat(F.lit("Q"), quarter.cast("string")).alias("quarter_name"),
        F.year(day).cast("int").alias("year"),
    ]


def dim_date(
    spark: SparkSession,
    start: dt.date | str = CALENDAR_START,
    end: dt.date | str = CALENDAR_END,
) -> DataFrame:
    """Calendar dimension: one row per day of [start, end) with its attributes."""
    return date_spine(spark, start, end).select(*calendar_columns(F.col("date_day")))


def dim_date_between(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Calendar covering [lo, hi] inclusive, where the bounds are a one-row DataFrame.

    The bounds come from the data, so the days are generated by exploding a
    sequence on the executors; nothing is collected to the driver.
    """
    return (
        bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull())
        .select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias("date_day"))
        .select(*calendar_columns(F.col("date_day")))
    )
