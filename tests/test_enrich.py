"""County matching and population joins on hand-built rows."""

from __future__ import annotations

from dosewise.operators import enrich


def _facts(spark):
    return spark.createDataFrame(
        [("AA", "CLAY", 2006, 1.0), ("AA", "SAINT CLAIR", 2006, 2.0), ("AA", None, 2006, 3.0)],
        "state string, county string, year int, dosage_units double")


def _areas(spark):
    # Made-up area codes for the test.
    return spark.createDataFrame(
        [("F", "A1", "Clay County, AA"), ("F", "A2", "Clay County, BB"),
         ("F", "A3", "Clayton County, AA"), ("F", "A4", "St. Clair County, AA"),
         ("G", "A5", "Clay city, AA")],
        "area_type string, area_code string, area_name string")


def test_substring_match_ignores_state_and_word_boundaries(spark):
    out = enrich.match_areas_by_substring(_facts(spark), _areas(spark)).collect()
    assert sorted((r.county, r.area_code) for r in out) == [
        ("CLAY", "A1"), ("CLAY", "A2"), ("CLAY", "A3")]


def test_substring_match_within_state(spark):
    out = enrich.match_areas_by_substring(_facts(spark), _areas(spark), within_state=True)
    assert sorted(r.area_code for r in out.collect()) == ["A1", "A3"]


def test_empty_county_name_is_part_of_every_area_name(spark):
    facts = spark.createDataFrame([("AA", "")], "state string, county string")
    out = enrich.match_areas_by_substring(facts, _areas(spark)).collect()
    assert sorted(r.area_code for r in out) == ["A1", "A2", "A3", "A4"]


def test_normalised_crosswalk_finds_one_area_per_county(spark):
    out = enrich.area_crosswalk(_facts(spark), _areas(spark)).collect()
    assert sorted((r.county, r.area_code, r.n_candidates) for r in out) == [
        ("CLAY", "A1", 1), ("SAINT CLAIR", "A4", 1)]


def test_population_join_by_name_multiplies_same_named_counties(spark):
    facts = spark.createDataFrame([("AA", "CLAY", 2006)], "state string, county string, year int")
    pop = spark.createDataFrame(
        [("CLAY", "AA", 1, 1, 2006, "100"), ("CLAY", "BB", 2, 1, 2006, "NA")],
        "county_name string, state string, state_fips int, county_fips int, year int, "
        "population string")
    by_name = enrich.join_county_population(facts, pop, keyed=False).collect()
    assert sorted((r.pop_state, r.population) for r in by_name) == [("AA", 100.0), ("BB", None)]
    keyed = enrich.join_county_population(facts, pop, keyed=True).collect()
    assert [(r.state, r.population) for r in keyed] == [("AA", 100.0)]
