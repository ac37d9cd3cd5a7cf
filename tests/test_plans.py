"""Physical plans: no Cartesian products or Python UDFs, and pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from dosewise.operators import corrections
from dosewise.plans import buyers, counties, labour, locations, records, states, transactions

LAZY_QUERIES = [
    states.total_dosage_units, states.state_per_capita_ranking, states.state_growth_by_year,
    states.mme_by_state_year, counties.county_area_substring_match,
    counties.faithful_county_feature_rows, counties.county_area_crosswalk,
    counties.county_outlier_months, labour.county_month_unemployment,
    locations.pharmacy_location_grid, locations.pharmacy_location_coverage,
    buyers.top_buyers_by_state, buyers.buyer_state_mismatch, buyers.reporter_market_share,
    transactions.monthly_national_trend, transactions.ndc_labeler_rollup,
    records.duplicate_record_report, records.correction_impact_by_reporter,
    records.late_record_report, buyers.reporter_state_concentration,
    buyers.buyer_growth_outliers, counties.county_rate_ranking, counties.county_buyer_density,
    buyers.reporter_buyer_supply, buyers.buyer_order_intervals,
    labour.county_unemployment_lagged,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda q: q.__name__)
def test_no_cartesian_product_or_python_udf(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    for banned in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text


def test_record_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(states.total_dosage_units(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    widest = max(len(s.split(",")) for s in schemas)
    # The transaction key and the version order columns, not all 43 fields.
    assert widest <= 2 + len(corrections._ORDER_COLUMNS), schemas


@pytest.mark.parametrize("query", [counties.county_area_substring_match,
                                   counties.faithful_county_feature_rows])
def test_substring_match_compares_no_row_with_every_area(spark, sf001, query):
    assert "NestedLoop" not in plan_text(query(spark, sf001))


def test_unmatched_counties_scan_the_records_once(spark, sf001):
    text = plan_text(counties.unmatched_county_names(spark, sf001))
    assert len(re.findall(r"Location: .*shipment_records", text)) == 1


def test_correction_impact_shuffles_versions_once(spark, sf001):
    text = plan_text(records.correction_impact_by_reporter(spark, sf001))
    assert len(re.findall(r"hashpartitioning\(reporter_dea_no#\d+, transaction_id", text)) == 1


def test_versions_collapse_before_the_transaction_shuffle(spark, sf001):
    # A record copied a huge number of times, or a transaction with many
    # versions, must shrink to one row per map task before it is shuffled.
    text = plan_text(states.total_dosage_units(spark, sf001))
    assert "partial_max" in text
    assert re.search(r"hashpartitioning\(reporter_dea_no#\d+, transaction_id#\d+L", text)
