"""Properties that hold whatever the data: totals, row counts, partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dosewise.operators import rollups
from dosewise.plans import common, counties, records, states
from tests.compare import assert_same_rows


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rollups_preserve_the_sales_total(spark, data_dir):
    sales = common.sales(spark, data_dir)
    total = sales.agg(F.sum("dosage_unit"), F.count(F.lit(1))).first()
    for table in (rollups.buyer_annual(sales), rollups.buyer_monthly(sales),
                  rollups.county_annual(sales), rollups.county_monthly(sales)):
        got = table.agg(F.sum("dosage_unit"), F.sum("n_records" if "n_records" in table.columns
                                                    else "n_shipments")).first()
        assert got[0] == pytest.approx(total[0], rel=1e-12)
        assert got[1] == total[1]


def test_keyed_population_joins_never_add_rows(spark, data_dir):
    months = common.county_months(spark, data_dir).count()
    assert counties.county_month_population_keyed(spark, data_dir).count() <= months
    annual = rollups.buyer_annual(common.sales(spark, data_dir)).count()
    assert states.state_year_population_join(spark, data_dir).count() <= annual


def test_effective_records_have_one_row_per_transaction(spark, data_dir):
    eff = records.apply_record_corrections(spark, data_dir)
    assert eff.count() == eff.select("reporter_dea_no", "transaction_id").distinct().count()


@pytest.mark.parametrize("query", [states.state_per_capita_ranking, counties.county_outlier_months,
                                   records.duplicate_record_report])
def test_results_do_not_depend_on_partition_count(spark, sf001, query):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = query(spark, sf001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = query(spark, sf001)
        assert_same_rows(many, few)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_prebuilt_sales_table_gives_the_same_results(spark, sf001, tmp_dir):
    from dosewise.plans import buyers, rollup_tables, transactions
    queries = [states.state_per_capita_ranking, states.total_dosage_units,
               states.mme_by_state_year, buyers.reporter_market_share,
               transactions.drug_ingredient_stats, counties.county_outlier_months]
    direct = [q(spark, sf001).toPandas() for q in queries]
    rollup_tables.build_sales_table(spark, sf001, f"{tmp_dir}/sales")
    resolved = common.ResolvedFolder(sf001, f"{tmp_dir}/sales")
    for q, expected in zip(queries, direct):
        assert_same_rows(q(spark, resolved), expected)
