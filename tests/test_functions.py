"""Golden values of the column helpers, including the edge cases the models rely on."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemart.functions.columns import apply_discount, cents_to_dollars, classify_rating, full_name, safe_divide
from tidemart.functions.dates import date_spine, dim_date
from tidemart.functions.text import loose_key


def test_apply_discount_rounds_each_row_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("10.10"), Decimal("0.0500")), (Decimal("0.05"), Decimal("0.5000")), (Decimal("20.00"), Decimal("1.5000")),
         (None, Decimal("0.1000")), (Decimal("3.00"), None), (Decimal("7.77"), Decimal("1.0000"))],
        "subtotal decimal(16,2), discount decimal(5,4)",
    )
    got = [r[0] for r in df.select(apply_discount("subtotal", "discount")).collect()]
    assert got == [Decimal("9.60"), Decimal("0.03"), Decimal("-10.00"), None, None, Decimal("0.00")]


def test_cents_to_dollars(spark):
    df = spark.createDataFrame([(12345,), (-250,), (None,), (0,)], "amount bigint")
    got = [r[0] for r in df.select(cents_to_dollars("amount")).collect()]
    assert got == [Decimal("123.45"), Decimal("-2.50"), None, Decimal("0.00")]


def test_classify_rating_puts_null_and_out_of_range_values_in_tiers(spark):
    df = spark.createDataFrame(
        [(Decimal("4.0"),), (Decimal("3.5"),), (Decimal("2.5"),), (None,), (Decimal("9.9"),), (Decimal("0.0"),)],
        "r decimal(2,1)",
    )
    got = [r[0] for r in df.select(classify_rating("r")).collect()]
    assert got == ["high", "medium", "low", "low", "high", "low"]


def test_full_name_is_last_then_first_and_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame([("Ana", "Ruiz"), ("  Ana", "Ruiz "), (None, "X"), ("Y", None)], "f string, l string")
    got = [r[0] for r in df.select(full_name("f", "l")).collect()]
    assert got == ["Ruiz Ana", "Ruiz    Ana", None, None]


def test_safe_divide(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 2), (3, None)], "n bigint, d bigint")
    got = [r[0] for r in df.select(safe_divide("n", "d")).collect()]
    assert got == [0.25, None, None, None]


def test_date_spine_excludes_the_end_and_calendar_attributes(spark):
    assert date_spine(spark, "2020-01-01", "2020-01-01").count() == 0
    assert date_spine(spark, "2016-01-01", "2024-01-01").count() == 2922
    cal = {r["date_day"]: r for r in dim_date(spark, "2020-12-31", "2021-01-04").collect()}
    d = cal[dt.date(2021, 1, 3)]  # a Sunday in ISO week 53 of 2020
    assert d["day_of_week_number"] == 0 and d["day_of_week_name"] == "Sun" and d["is_weekend"]
    assert d["week_of_year"] == 53 and d["year"] == 2021 and d["week_start_date"] == dt.date(2020, 12, 28)
    assert d["month_name"] == "Jan" and d["quarter_name"] == "Q1"
    assert not cal[dt.date(2020, 12, 31)]["is_weekend"]


def test_rounded_mean_rating_rounds_ties_up(spark):
    from tidemart.functions.columns import rounded_mean_rating

    rows = [(Decimal("1.0"),)] * 199 + [(Decimal("3.0"),)]  # mean 1.01 exactly
    df = spark.createDataFrame(rows, "r decimal(2,1)")
    assert df.agg(rounded_mean_rating("r")).first()[0] == Decimal("1.01")
    df2 = spark.createDataFrame([(Decimal("1.0"),), (Decimal("1.5"),), (Decimal("1.5"),), (Decimal("1.0"),),
                                 (Decimal("1.0"),), (Decimal("1.0"),), (Decimal("1.0"),), (Decimal("1.0"),)], "r decimal(2,1)")
    # mean 1.125 rounds to 1.13
    assert df2.agg(rounded_mean_rating("r")).first()[0] == Decimal("1.13")
    assert df2.where(F.lit(False)).agg(rounded_mean_rating("r")).first()[0] is None


def test_loose_key_lowers_each_letter_alone(spark):
    df = spark.createDataFrame([(" \u0391\u03a3 ",), ("\u0130X",), (None,)], "t string")
    assert [r[0] for r in df.select(loose_key("t")).collect()] == ["\u03b1\u03c3", "ix", None]
