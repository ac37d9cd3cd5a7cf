"""Model and sketch queries on the shared tables: laws and error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from dosewise.plans import buyers, counties, locations
from tests.compare import duckdb_frame
from dosewise.plans.common import EFFECTIVE_SALES_SQL


def test_buyer_detail_regression_matches_numpy(spark, sf001):
    rows = duckdb_frame(sf001, EFFECTIVE_SALES_SQL + """,
        months AS (SELECT buyer_dea_no, year, month, sum(dosage_unit) AS y FROM sales GROUP BY ALL)
        SELECT r.buyer_bus_act AS t, m.month, m.y,
               CASE WHEN regexp_full_match(substr(trim(r.buyer_zip), 1, 5), '[0-9]+')
                    THEN CAST(substr(trim(r.buyer_zip), 1, 5) AS DOUBLE) END AS zip
        FROM months m JOIN buyer_registry r ON r.buyer_dea_no = m.buyer_dea_no
        WHERE r.buyer_bus_act IS NOT NULL AND r.buyer_city IS NOT NULL
          AND r.buyer_state IS NOT NULL""").dropna()
    types = sorted(rows.t.unique())
    x = np.column_stack([np.ones(len(rows))] + [(rows.t == t).astype(float) for t in types[:-1]]
                        + [rows.zip, rows.month])
    b, *_ = np.linalg.lstsq(x, rows.y.to_numpy(), rcond=None)
    got = {r.term: r.value for r in buyers.buyer_detail_regression(spark, sf001).collect()}
    expected = {"intercept": b[0], "zip": b[-2], "month": b[-1]}
    expected.update({f"bus_act={t}": v for t, v in zip(types[:-1], b[1:-2])})
    expected["rmse"] = float(np.sqrt(np.mean((rows.y.to_numpy() - x @ b) ** 2)))
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-6), k


def test_sample_is_a_bernoulli_subset_of_the_points(spark, sf001):
    points = locations.pharmacy_location_points(spark, sf001).toPandas()
    sample = locations.sampled_location_points(spark, sf001, fraction=0.1).toPandas()
    again = locations.sampled_location_points(spark, sf001, fraction=0.1).toPandas()
    n, f = len(points), 0.1
    assert abs(len(sample) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    keys = ["buyer_dea_no", "month", "lat", "lon"]
    assert sample.merge(points, on=keys).shape[0] == len(sample)
    assert sample.sort_values(keys).reset_index(drop=True).equals(
        again.sort_values(keys).reset_index(drop=True))


def test_approx_distinct_buyers_within_bound(spark, sf001):
    got = counties.approx_distinct_buyers_by_county(spark, sf001).toPandas()
    exact = duckdb_frame(sf001, r"""
        SELECT upper(trim(buyer_state)) AS state,
               regexp_replace(upper(trim(buyer_county)), '^ST\.? ', 'SAINT ') AS county,
               count(*) AS n, count(DISTINCT buyer_dea_no) AS e
        FROM shipment_records WHERE upper(trim(transaction_code)) = 'S' GROUP BY ALL""")
    m = got.merge(exact, on=["state", "county"], how="outer")
    assert len(m) == len(got) == len(exact)
    assert (m.n_rows == m.n).all()
    assert ((m.approx_buyers - m.e).abs() <= 0.1 * m.e + 2).all()


def test_approx_quantiles_within_rank_bound(spark, sf001):
    got = buyers.approx_dosage_quantiles_by_bus_act(spark, sf001).toPandas()
    values = duckdb_frame(sf001, EFFECTIVE_SALES_SQL + """
        SELECT upper(trim(buyer_bus_act)) AS bus_act, dosage_unit FROM all_sales
        WHERE dosage_unit IS NOT NULL""")
    for _, row in got.iterrows():
        grp = values[values.bus_act.isna()] if row.bus_act is None else \
            values[values.bus_act == row.bus_act]
        v = grp.dosage_unit.to_numpy()
        assert row.n == len(v)
        for q, ans in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (v < ans).sum() <= (q + 0.01) * len(v)
            assert (v <= ans).sum() >= (q - 0.01) * len(v)
