"""Column expressions: parsing, normalisation and code lists."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dosewise.functions import (area_key_name, area_state, correction_number, ndc_is_valid,
                                norm_county, parse_mmddyyyy, text_to_double, transaction_class,
                                unit_dimension, unit_factor, utc_date)


def _one(spark, expr, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("01152010", dt.date(2010, 1, 15)), ("1152010", dt.date(2010, 1, 15)),
    ("12312012", dt.date(2012, 12, 31)), ("00000000", None), ("02302010", None),
    ("13012010", None), ("123456789", None), ("0115201a", None), (None, None), ("", None),
])
def test_parse_mmddyyyy(spark, text, expected):
    assert _one(spark, parse_mmddyyyy, text) == expected


@pytest.mark.parametrize("text,expected", [
    (" st clair ", "SAINT CLAIR"), ("ST. CLAIR", "SAINT CLAIR"), ("STANTON", "STANTON"),
    ("SAINT CLAIR", "SAINT CLAIR"), (None, None),
])
def test_norm_county(spark, text, expected):
    assert _one(spark, norm_county, text) == expected


@pytest.mark.parametrize("name,key,state", [
    ("St. Helford Parish, LA", "SAINT HELFORD", "LA"),
    ("Marton County, KS", "MARTON", "KS"),
    ("Oakdale Borough, AK", "OAKDALE", "AK"),
    ("Clay county, Aa, BB", "CLAY COUNTY, AA", "BB"),
    ("Nowhere", None, None),
])
def test_area_name_keys(spark, name, key, state):
    assert _one(spark, area_key_name, name) == key
    assert _one(spark, area_state, name) == state


@pytest.mark.parametrize("text,expected", [(" 12 ", 12.0), ("NA", None), ("", None), ("-", None),
                                           ("1e3", 1000.0)])
def test_text_to_double(spark, text, expected):
    assert _one(spark, text_to_double, text) == expected


@pytest.mark.parametrize("text,expected", [("2", 2), (None, 0), ("x", 0), (" 1", 0),
                                           ("99999999999", 0)])
def test_correction_number(spark, text, expected):
    assert _one(spark, correction_number, text) == expected


def test_transaction_classes(spark):
    df = spark.createDataFrame([(c,) for c in ["1", "P", "S", "7", "?", None]], "code string")
    got = [r[0] for r in df.select(transaction_class(F.col("code"))).collect()]
    assert got == ["INVENTORY", "ACQUISITION", "DISPOSITION", "MISCELLANEOUS", "UNKNOWN",
                   "UNKNOWN"]


def test_units_never_mix_dimensions(spark):
    df = spark.createDataFrame([(500.0, "2"), (2.0, "4"), (250.0, "5"), (3.0, "D"), (1.0, "X"),
                                (4.0, None)], "q double, u string")
    out = (df.groupBy(unit_dimension(F.col("u")).alias("d"))
           .agg(F.sum(F.col("q") * unit_factor(F.col("u"))).alias("t")).collect())
    got = {r.d: r.t for r in out}
    assert got == pytest.approx({"mass_g": 2000.5, "volume_l": 0.25, "packages": 36.0,
                                 "unknown": 1.0, "unspecified": 4.0})


@pytest.mark.parametrize("ndc,expected", [("000120034**", True), ("00012003401", True),
                                          ("0001200340", False), ("0036036O96", False),
                                          (None, None)])
def test_ndc_layout(spark, ndc, expected):
    assert _one(spark, ndc_is_valid, ndc) == expected


def test_utc_date_ignores_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT to_timestamp('2012-01-01 03:00:00+00:00') AS ts")
        got = df.select(utc_date("ts", "America/New_York").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.date(2012, 1, 1)
