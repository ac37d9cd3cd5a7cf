"""National and state totals, growth and per-capita rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.operators import enrich
from dosewise.plans import common
from dosewise.sources import read_summary


def total_dosage_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total of pills sold to buyers, with shipment and buyer counts."""
    df = common.sales(spark, data_dir, dated=False)
    return df.agg(F.sum("dosage_unit").alias("total_dosage_units"),
                  F.count(F.lit(1)).alias("n_shipments"),
                  F.count_distinct("buyer_dea_no").alias("n_buyers"))


def dosage_units_by_year(spark: SparkSession, data_dir: str,
                         years: tuple[int, ...] = (2006, 2012)) -> DataFrame:
    """Pills sold in each requested year, from one scan of the records."""
    df = common.sales(spark, data_dir).where(F.col("year").isin(list(years)))
    return (df.groupBy("year")
            .agg(F.sum("dosage_unit").alias("dosage_units"),
                 F.count(F.lit(1)).alias("n_shipments")))


def national_growth_2006_2012(spark: SparkSession, data_dir: str,
                              base_year: int = 2006, end_year: int = 2012) -> DataFrame:
    """Percent change of pills sold between a base and an end year."""
    df = common.sales(spark, data_dir).where(F.col("year").isin(base_year, end_year))
    totals = df.agg(
        F.sum(F.when(F.col("year") == base_year, F.col("dosage_unit"))).alias("base_units"),
        F.sum(F.when(F.col("year") == end_year, F.col("dosage_unit"))).alias("end_units"))
    growth = F.try_divide(100.0 * (F.col("end_units") - F.col("base_units")), F.col("base_units"))
    return totals.select(F.lit(base_year).alias("base_year"), F.lit(end_year).alias("end_year"),
                         "base_units", "end_units", growth.alias("growth_pct"))


def state_year_population_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer-year of sales with its state's population for the year."""
    return common.buyer_years_with_population(spark, data_dir).select(
        "buyer_dea_no", "state", "year", "dosage_unit", "population")


def _rank_desc(rate: str = "pills_per_capita") -> F.Column:
    # Ordering states by rate needs one global order, but there is one row
    # per state, so the single window partition is bounded by geography.
    w = Window.orderBy(F.col(rate).desc())
    return F.when(F.col(rate).isNotNull(), F.rank().over(w)).cast("int")


def state_per_capita_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by pills per resident over all years (ties share a rank)."""
    rates = common.state_rates(spark, data_dir)
    return rates.select("state", "dosage_units", "avg_population", "pills_per_capita",
                        _rank_desc().alias("rate_rank"))


def state_per_capita_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pills per resident per state over the plain mean of yearly populations."""
    per_year = (common.sales(spark, data_dir)
                .groupBy("state", "year").agg(F.sum("dosage_unit").alias("units")))
    joined = enrich.join_state_population(per_year, common.state_population(spark, data_dir))
    return (joined.groupBy("state")
            .agg(F.sum("units").alias("dosage_units"),
                 F.avg(F.col("population").cast("double")).alias("mean_population"))
            .withColumn("pills_per_capita",
                        F.try_divide(F.col("dosage_units"), F.col("mean_population"))))


def _positions(rates: DataFrame) -> DataFrame:
    w = Window.orderBy(F.col("pills_per_capita").desc_nulls_last(), F.col("state").asc())
    return rates.select(F.row_number().over(w).cast("int").alias("position"),
                        "state", "pills_per_capita")


def per_capita_bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-chart series: every state's rate with its descending position."""
    return _positions(common.state_rates(spark, data_dir))


def top_states_by_rate(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` states with the most pills per resident, in order."""
    return _positions(common.state_rates(spark, data_dir)).where(F.col("position") <= k)


def state_rate_extremes(spark: SparkSession, data_dir: str,
                        named: tuple[str, ...] = ("SC", "KS")) -> DataFrame:
    """Highest and lowest states by rate, and the rank of named states."""
    ranked = (common.state_rates(spark, data_dir)
              .where(F.col("pills_per_capita").isNotNull())
              .select("state", "pills_per_capita", _rank_desc().alias("rate_rank")))
    hi = Window.orderBy(F.col("pills_per_capita").desc(), F.col("state").asc())
    lo = Window.orderBy(F.col("pills_per_capita").asc(), F.col("state").asc())
    marked = (ranked.withColumn("_hi", F.row_number().over(hi))
              .withColumn("_lo", F.row_number().over(lo)))
    roles = F.filter(F.array(
        F.when(F.col("_hi") == 1, F.lit("highest")),
        F.when(F.col("_lo") == 1, F.lit("lowest")),
        F.when(F.col("state").isin(list(named)), F.lit("named"))), lambda r: r.isNotNull())
    return (marked.select(F.explode(roles).alias("role"), "state",
                          "pills_per_capita", "rate_rank"))


def state_year_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pills per resident for each state and year."""
    per_year = (common.sales(spark, data_dir)
                .groupBy("state", "year").agg(F.sum("dosage_unit").alias("dosage_units")))
    joined = enrich.join_state_population(per_year, common.state_population(spark, data_dir))
    return joined.select("state", "year", "dosage_units", "population",
                         F.try_divide(F.col("dosage_units"),
                                      F.col("population").cast("double")).alias("pills_per_capita"))


def state_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year percent change of pills into each state.

    The previous year's total comes from a self equi-join on (state, year - 1)
    of the small state-year table, so a missing year gives null, not the
    year before it.
    """
    per_year = (common.sales(spark, data_dir)
                .groupBy("state", "year").agg(F.sum("dosage_unit").alias("dosage_units")))
    prev = per_year.select(F.col("state").alias("_pstate"),
                           (F.col("year") + 1).alias("_pyear"),
                           F.col("dosage_units").alias("prev_units"))
    joined = per_year.join(prev, F.col("state").eqNullSafe(F.col("_pstate"))
                           & (F.col("year") == F.col("_pyear")), "left")
    return joined.select("state", "year", "dosage_units", "prev_units",
                         F.try_divide(100.0 * (F.col("dosage_units") - F.col("prev_units")),
                                      F.col("prev_units")).alias("growth_pct"))


def mme_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morphine milligram equivalents into each state per year, and per resident."""
    df = common.sales(spark, data_dir, ["dos_str", "mme_conversion_factor"])
    mme = F.col("dosage_unit") * F.col("dos_str") * F.col("mme_conversion_factor")
    per_year = df.groupBy("state", "year").agg(F.sum(mme).alias("mme_mg"))
    joined = enrich.join_state_population(per_year, common.state_population(spark, data_dir))
    return joined.select("state", "year", "mme_mg", "population",
                         F.try_divide(F.col("mme_mg"),
                                      F.col("population").cast("double")).alias("mme_per_capita"))


def state_rates_from_files(spark: SparkSession, buyer_annual: str | list[str],
                           population: str | list[str]) -> DataFrame:
    """Pills per resident per state, from the published buyer-year and population files alone."""
    buyers = read_summary(spark, buyer_annual, "buyer_annual").withColumnRenamed("buyer_state", "state")
    states = read_summary(spark, population, "pop_states_20062012").withColumnRenamed("buyer_state", "state")
    return common.rates_of_states(buyers, states)


def state_month_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pills per resident for each state and calendar month, by the population of the year."""
    monthly = (common.sales(spark, data_dir).groupBy("state", "year", "month")
               .agg(F.sum("dosage_unit").alias("dosage_units")))
    return enrich.join_state_population(monthly, common.state_population(spark, data_dir)).select(
        "state", "year", "month", "dosage_units", "population",
        F.try_divide("dosage_units", F.col("population").cast("double")).alias("pills_per_capita"))


# Check SQL (DuckDB) stating what the queries above return; the tests compare.
TOTAL_DOSAGE_UNITS_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT sum(dosage_unit) AS total_dosage_units, count(*) AS n_shipments,
       count(DISTINCT buyer_dea_no) AS n_buyers
FROM all_sales
"""

STATE_MONTH_PER_CAPITA_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT state, year, month, sum(dosage_unit) AS dosage_units, population,
       CASE WHEN population <> 0 THEN sum(dosage_unit) / population END AS pills_per_capita
FROM sales JOIN state_population USING (state, year) GROUP BY state, year, month, population
"""

DOSAGE_UNITS_BY_YEAR_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT year, sum(dosage_unit) AS dosage_units, count(*) AS n_shipments
FROM sales WHERE year IN (2006, 2012) GROUP BY year
"""

NATIONAL_GROWTH_2006_2012_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT 2006 AS base_year, 2012 AS end_year, b AS base_units, e AS end_units,
       CASE WHEN b <> 0 THEN 100.0 * (e - b) / b END AS growth_pct
FROM (SELECT sum(CASE WHEN year = 2006 THEN dosage_unit END) AS b,
             sum(CASE WHEN year = 2012 THEN dosage_unit END) AS e FROM sales)
"""

STATE_YEAR_POPULATION_JOIN_SQL = common.STATE_RATES_SQL + """
SELECT b.buyer_dea_no, b.state, b.year, b.dosage_unit, p.population
FROM buyer_years b JOIN state_population p ON b.state = p.state AND b.year = p.year
"""

STATE_PER_CAPITA_RANKING_SQL = common.STATE_RATES_SQL + """
SELECT state, dosage_units, avg_population, pills_per_capita,
       CASE WHEN pills_per_capita IS NOT NULL
            THEN CAST(rank() OVER (ORDER BY pills_per_capita DESC NULLS LAST) AS INTEGER) END
            AS rate_rank
FROM state_rates
"""

STATE_PER_CAPITA_YEAR_MEAN_SQL = common.EFFECTIVE_SALES_SQL + """,
per_year AS (
    SELECT s.state, s.year, sum(s.dosage_unit) AS units, any_value(p.population) AS population
    FROM sales s JOIN state_population p ON s.state = p.state AND s.year = p.year
    GROUP BY s.state, s.year
)
SELECT state, sum(units) AS dosage_units, avg(CAST(population AS DOUBLE)) AS mean_population,
       CASE WHEN avg(population) <> 0 THEN sum(units) / avg(CAST(population AS DOUBLE)) END
           AS pills_per_capita
FROM per_year GROUP BY state
"""

PER_CAPITA_BAR_SERIES_SQL = common.STATE_RATES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY pills_per_capita DESC NULLS LAST, state) AS INTEGER)
           AS position, state, pills_per_capita
FROM state_rates
"""

TOP_STATES_BY_RATE_SQL = ("SELECT * FROM (" + PER_CAPITA_BAR_SERIES_SQL
                          + ") WHERE position <= 50")

STATE_RATE_EXTREMES_SQL = common.STATE_RATES_SQL + """,
rate_ranks AS (
    SELECT state, pills_per_capita,
           CAST(rank() OVER (ORDER BY pills_per_capita DESC) AS INTEGER) AS rate_rank,
           row_number() OVER (ORDER BY pills_per_capita DESC, state) AS hi,
           row_number() OVER (ORDER BY pills_per_capita ASC, state) AS lo
    FROM state_rates WHERE pills_per_capita IS NOT NULL
)
SELECT 'highest' AS role, state, pills_per_capita, rate_rank FROM rate_ranks WHERE hi = 1
UNION ALL
SELECT 'lowest', state, pills_per_capita, rate_rank FROM rate_ranks WHERE lo = 1
UNION ALL
SELECT 'named', state, pills_per_capita, rate_rank FROM rate_ranks WHERE state IN ('SC', 'KS')
"""

STATE_YEAR_PER_CAPITA_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT s.state, s.year, sum(s.dosage_unit) AS dosage_units, any_value(p.population) AS population,
       CASE WHEN any_value(p.population) <> 0
            THEN sum(s.dosage_unit) / any_value(p.population) END AS pills_per_capita
FROM sales s JOIN state_population p ON s.state = p.state AND s.year = p.year
GROUP BY s.state, s.year
"""

STATE_GROWTH_BY_YEAR_SQL = common.EFFECTIVE_SALES_SQL + """,
per_year AS (SELECT state, year, sum(dosage_unit) AS dosage_units FROM sales GROUP BY state, year)
SELECT a.state, a.year, a.dosage_units, b.dosage_units AS prev_units,
       CASE WHEN b.dosage_units <> 0
            THEN 100.0 * (a.dosage_units - b.dosage_units) / b.dosage_units END AS growth_pct
FROM per_year a LEFT JOIN per_year b
  ON a.state IS NOT DISTINCT FROM b.state AND b.year = a.year - 1
"""

MME_BY_STATE_YEAR_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT s.state, s.year, sum(s.dosage_unit * s.dos_str * s.mme_conversion_factor) AS mme_mg,
       any_value(p.population) AS population,
       CASE WHEN any_value(p.population) <> 0
            THEN sum(s.dosage_unit * s.dos_str * s.mme_conversion_factor)
                 / any_value(p.population) END AS mme_per_capita
FROM sales s JOIN state_population p ON s.state = p.state AND s.year = p.year
GROUP BY s.state, s.year
"""
