"""Labour-force series: parsing, and attaching unemployment to shipments.

A series id is ``LAU`` + 15-character area code + 2-character measure
(``03`` unemployment rate, ``04`` unemployed, ``06`` labour force). Periods
``M01``-``M12`` are months and ``M13`` the annual average.

Attaching rates is an equi-join on (series id, year, period): the county's
area code is resolved first on the small table of distinct counties, and the
series id and period are derived on the shipment side, so no theta join ever
touches the series rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions import text_to_double
from dosewise.operators.enrich import areas_by_name, county_areas

UNEMPLOYMENT_RATE = "03"


def parse_series(series: DataFrame) -> DataFrame:
    """Typed series rows: trimmed id, area code, measure, month and value."""
    sid = F.trim("series_id")
    return series.select(
        sid.alias("series_id"),
        F.substring(sid, 4, 15).alias("area_code"),
        F.substring(sid, 19, 2).alias("measure"),
        "year", "period",
        F.when(F.col("period").rlike(r"^M(0[1-9]|1[0-2])$"),
               F.substring("period", 2, 2).cast("int")).alias("month"),
        text_to_double("value").alias("value"),
        "footnote_codes")


def filter_year_range(df: DataFrame, lo: int, hi: int,
                      inclusive: bool = False, column: str = "year") -> DataFrame:
    """Years between ``lo`` and ``hi``; both ends excluded unless ``inclusive``."""
    y = F.col(column)
    if inclusive:
        return df.where(y.between(lo, hi))
    return df.where((y > lo) & (y < hi))


def county_rate_series(series: DataFrame, areas: DataFrame,
                       measure: str = UNEMPLOYMENT_RATE) -> DataFrame:
    """Series rows of one measure for county (type F) areas."""
    parsed = parse_series(series).where(
        F.col("series_id").startswith("LAU") & (F.length("series_id") == 20)
        & (F.col("measure") == measure))
    codes = county_areas(areas).select("area_code", "area_name")
    return parsed.join(codes, "area_code", "inner")


def annual_unemployment(series: DataFrame, areas: DataFrame) -> DataFrame:
    """Per county area and year: mean of monthly rates and the annual value."""
    rows = county_rate_series(series, areas)
    return (rows.groupBy("area_code", "year")
            .agg(F.first("area_name").alias("area_name"),
                 F.avg(F.when(F.col("month").isNotNull(), F.col("value"))).alias("monthly_mean"),
                 F.count(F.when(F.col("month").isNotNull(), F.col("value"))).cast("int").alias("n_months"),
                 F.max(F.when(F.col("period") == "M13", F.col("value"))).alias("annual_value")))


def attach_unemployment(county_months: DataFrame, series: DataFrame,
                        areas: DataFrame,
                        measure: str = UNEMPLOYMENT_RATE) -> DataFrame:
    """County-months with ``area_code`` and ``unemployment_rate`` (left join).

    The area comes from the normalised-name crosswalk within the state: a
    broadcast of the areas keyed by (state, name), so the facts are joined
    once and never reduced to distinct names first.
    """
    walk = areas_by_name(areas).select("state", "county", "area_code")
    with_area = county_months.join(walk, ["state", "county"], "left")
    rates = (series.select(F.trim("series_id").alias("series_id"), "year", "period",
                           text_to_double("value").alias("unemployment_rate"))
             .where(F.col("series_id").startswith("LAU")
                    & F.col("series_id").endswith(measure)))
    keyed = with_area.withColumn(
        "series_id", F.concat(F.lit("LAU"), F.col("area_code"), F.lit(measure))
    ).withColumn("period", F.format_string("M%02d", F.col("month")))
    return (keyed.join(rates, ["series_id", "year", "period"], "left")
            .drop("series_id", "period"))
