"""Spark parsing and normalisation against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dosewise.functions import area_key_name, area_state, norm_county, parse_mmddyyyy

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_date(text):
    if text is None:
        return None
    padded = text.rjust(8, "0") if len(text) < 8 else text
    if not re.fullmatch(r"[0-9]{8}", padded):
        return None
    try:
        return dt.datetime.strptime(padded, "%m%d%Y").date()
    except ValueError:
        return None


def python_county(text):
    if text is None:
        return None
    return re.sub(r"^ST\.? ", "SAINT ", text.strip(" ").upper())


def python_area(name):
    if name is None or ", " not in name:
        return None, None
    head, state = name.rsplit(", ", 1)
    bare = re.sub(r" (county|parish|borough)$", "", head.strip(" "), flags=re.IGNORECASE)
    return re.sub(r"^ST\.? ", "SAINT ", bare.upper()), state


date_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789", min_size=0, max_size=9),
    st.builds(lambda d: d.strftime("%m%d%Y").lstrip("0") or "0",
              st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31))),
    st.text(alphabet="0123456789 -/a", min_size=6, max_size=10))


@SETTINGS
@given(st.lists(date_texts, min_size=50, max_size=200))
def test_date_parsing_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_mmddyyyy("t").alias("d")).collect()]
    assert got == [python_date(t) for t in texts]


county_texts = st.one_of(
    st.none(),
    st.builds(lambda pre, name, pad: pad + pre + name + pad,
              st.sampled_from(["", "ST ", "St. ", "st ", "SAINT ", "STE ", "ST."]),
              st.text(alphabet="ABCDEFGH .", min_size=0, max_size=8),
              st.sampled_from(["", " ", "  "])))


@SETTINGS
@given(st.lists(county_texts, min_size=50, max_size=200))
def test_county_normalisation_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.c for r in df.select(norm_county("t").alias("c")).collect()]
    assert got == [python_county(t) for t in texts]


area_names = st.one_of(
    st.none(),
    st.builds(lambda pre, name, suffix, state: f"{pre}{name}{suffix}, {state}",
              st.sampled_from(["", "St. ", "ST ", "Saint "]),
              st.text(alphabet="Abcde, ", min_size=1, max_size=10),
              st.sampled_from(["", " County", " county", " Parish", " Borough", " city"]),
              st.text(alphabet="ABZ", min_size=0, max_size=3)))


@SETTINGS
@given(st.lists(area_names, min_size=50, max_size=200))
def test_area_keys_match_the_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [(r.k, r.s) for r in df.select(area_key_name("n").alias("k"),
                                          area_state("n").alias("s")).collect()]
    assert got == [python_area(n) for n in names]
