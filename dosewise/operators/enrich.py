"""Joins that attach population, locations, buyer details and labour areas.

No join forces a broadcast: Spark's size threshold and adaptive execution choose
one where a side turns out small. Facts are always aggregated to their join
grain before they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions import area_key_name, area_state, text_to_double

def typed_county_population(pop: DataFrame) -> DataFrame:
    """County population with the population text read as a double."""
    return pop.select("county_name", "state", "state_fips", "county_fips", "year",
                      text_to_double("population").alias("population"))


def join_state_population(facts: DataFrame, state_pop: DataFrame) -> DataFrame:
    """Inner join on (state, year); unmatched or null-state rows vanish."""
    pop = state_pop.select("state", "year", "population")
    return facts.join(pop, ["state", "year"], "inner")


def join_county_population(facts: DataFrame, county_pop: DataFrame,
                           keyed: bool = True) -> DataFrame:
    """Attach county population for the year.

    ``keyed`` joins on (state, county, year), which never adds rows because
    the population table has one row per county and year. ``keyed=False``
    compares only county name and year, so same-named counties of other
    states multiply rows; their state comes back as ``pop_state``.
    """
    pop = typed_county_population(county_pop)
    if keyed:
        right = pop.select("state", F.col("county_name").alias("county"), "year", "population")
        return facts.join(right, ["state", "county", "year"], "inner")
    right = pop.select(F.col("state").alias("pop_state"), F.col("county_name").alias("county"),
                       "year", "population")
    return facts.join(right, ["county", "year"], "inner")


def county_areas(areas: DataFrame, area_type: str = "F") -> DataFrame:
    """Labour areas of one type (exact, case-sensitive) with match keys.

    Adds ``upper_name`` (the whole name upper-cased), ``area_state`` (text
    after the last ``', '``) and ``key_name`` (the normalised county name).
    """
    return (areas.where(F.col("area_type") == area_type)
            .select("area_code", "area_name",
                    F.upper("area_name").alias("upper_name"),
                    area_state("area_name").alias("area_state"),
                    area_key_name("area_name").alias("key_name")))


def distinct_counties(facts: DataFrame) -> DataFrame:
    """Distinct non-null (state, county) of a fact table."""
    return facts.where(F.col("county").isNotNull()).select("state", "county").distinct()


def match_areas_by_substring(facts: DataFrame, areas: DataFrame,
                             within_state: bool = False) -> DataFrame:
    """Every fact row times every type-F area whose upper-cased name contains
    its county as a literal substring (state not compared unless
    ``within_state``, then the area's state must equal the row's state).

    Each area is listed under every substring of its name, the empty one
    included, so the match is a join by equal text. Names are short: the list has
    some hundred rows per area, whatever the size of ``facts``.
    """
    size = F.length("upper_name")
    parts = F.flatten(F.transform(F.sequence(F.lit(1), size + 1), lambda start: F.transform(
        F.sequence(F.lit(0), size + 1 - start),
        lambda length: F.substring(F.col("upper_name"), start, length))))
    cand = (county_areas(areas).where(F.col("upper_name").isNotNull())
            .select("area_code", "area_name", "area_state",
                    F.explode(F.array_distinct(parts)).alias("county")))
    keys = ["county"]
    if within_state:
        cand, keys = cand.withColumnRenamed("area_state", "state"), ["county", "state"]
    joined = facts.join(cand, keys, "inner")
    return joined.select(*facts.columns, "area_code", "area_name")


def areas_by_name(areas: DataFrame) -> DataFrame:
    """County areas keyed by (state, normalised name): the smallest area code
    and the number of areas sharing the key. Bounded by the number of
    counties, so it is broadcast to the facts."""
    return (county_areas(areas)
            .where(F.col("area_state").isNotNull() & F.col("key_name").isNotNull())
            .groupBy(F.col("area_state").alias("state"), F.col("key_name").alias("county"))
            .agg(F.min("area_code").alias("area_code"),
                 F.count("area_code").cast("int").alias("n_candidates")))


def area_crosswalk(counties: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per distinct (state, county): the equal-name area within the
    state (smallest code when several) and the number of candidates."""
    names = distinct_counties(counties.where(F.col("state").isNotNull()))
    keyed = areas_by_name(areas)
    return (names.join(keyed, ["state", "county"], "left")
            .select("state", "county", "area_code",
                    F.coalesce(F.col("n_candidates"), F.lit(0)).alias("n_candidates")))


def join_locations(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join to pharmacy coordinates on buyer id (two points, two rows)."""
    return facts.join(locations.select("buyer_dea_no", "lat", "lon"),
                      "buyer_dea_no", "inner")


def join_buyer_details(facts: DataFrame, buyers: DataFrame) -> DataFrame:
    """Inner join to the buyer registry on buyer id (two listings, two rows)."""
    return facts.join(
        buyers.select("buyer_dea_no", "buyer_bus_act", "buyer_city",
                      "buyer_state", "buyer_zip", "buyer_address1"),
        "buyer_dea_no", "inner")
