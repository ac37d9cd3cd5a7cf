"""Buyers and reporters: details, registry quality, concentration, regression."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.functions import norm_text
from dosewise.operators import enrich
from dosewise.operators.models import (drop_incomplete, fit_least_squares, fit_with_constants, kmeans_clusters,
                                       scale_columns)
from dosewise.operators.ranking import running_totals
from dosewise.plans import common
from dosewise.session import materialize

_LOG = logging.getLogger(__name__)


def buyer_month_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer-month pills with business type and address from the registry."""
    joined = enrich.join_buyer_details(common.buyer_months(spark, data_dir),
                                       common.buyers(spark, data_dir))
    return joined.select("buyer_dea_no", "year", "month", "dosage_units", "buyer_bus_act",
                         "buyer_city", "buyer_state", "buyer_zip", "buyer_address1")


def _zip_digits() -> Column:
    """The first five characters of the buyer's ZIP, null unless they are digits."""
    zip5 = F.substring(F.trim("buyer_zip"), 1, 5)
    return F.when(zip5.rlike(r"^[0-9]+$"), zip5)


def _regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete buyer-months with business type, ZIP (as text and as a number) and month."""
    months = common.buyer_months(spark, data_dir)
    joined = enrich.join_buyer_details(months, common.buyers(spark, data_dir))
    rows = joined.select("buyer_bus_act", "buyer_city", "buyer_state", "month", "dosage_units",
                         F.lpad(_zip_digits(), 5, "0").alias("zip_code"),
                         _zip_digits().try_cast("double").alias("zip"))
    return drop_incomplete(rows, ["month", "dosage_units", "zip"]).where(
        F.col("buyer_bus_act").isNotNull() & F.col("buyer_city").isNotNull()
        & F.col("buyer_state").isNotNull())


def with_type_indicators(rows: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """``rows`` with a 0/1 column per business type but the last, the features, and those types.

    The set of business types is a short code list, so it is collected.
    """
    types = sorted(r[0] for r in rows.select("buyer_bus_act").distinct().collect())[:-1]
    names = [f"_t{i}" for i in range(len(types))]
    return (rows.select("*", *[(F.col("buyer_bus_act") == t).cast("double").alias(n) for n, t in zip(names, types)]),
            [*names, "zip", "month"], types)


def buyer_regression_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The rows of :func:`buyer_detail_regression`, written once, and its features."""
    rows, features, _ = with_type_indicators(materialize(_regression_rows(spark, data_dir)))
    return rows, features


def buyer_zip_category_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and expected monthly pills per ZIP and business type, each ZIP with its own constant.

    As a number, a ZIP says little about a place; here every ZIP and every business type has a
    constant of its own, beside the month. The fit's error is logged.
    """
    rows = materialize(_regression_rows(spark, data_dir).select("zip_code", "buyer_bus_act", "month", "dosage_units"))
    fitted, rmse = fit_with_constants(rows, "zip_code", "buyer_bus_act", "month", "dosage_units")
    _LOG.info("buyer regression by ZIP: root mean squared error %s", rmse)
    return fitted.select(F.col("zip_code").alias("zip"), "buyer_bus_act", "n_rows",
                         F.col("mean_label").alias("mean_units"), "mean_fitted")


def buyer_volume_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unequally pills are spread over buyers each year.

    ``half_buyers`` is the smallest number of buyers that together received half of all
    pills; ``gini`` is 0 if all received the same and near 1 if one received nearly all.
    """
    totals = (common.sales(spark, data_dir).groupBy("year", "buyer_dea_no")
              .agg(F.sum("dosage_unit").alias("units")).where("units > 0"))
    # Buyers with equal pills are counted together; what is left is ordered within ranges.
    ranked = running_totals(totals.groupBy("year", "units").agg(F.count("*").alias("n")).withColumn(
        "pills", F.col("n") * F.col("units")), "year", "units", ["n", "pills"])
    years = ranked.groupBy("year").agg(F.sum("n").alias("n_buyers"), F.sum("pills").alias("total"))
    # Buyers from the largest down to this row's, and how many of this row's are needed for half.
    above = F.col("total") - F.col("pills_before") - F.col("pills")
    needed = F.ceil((F.col("total") / 2 - above) / F.col("units"))
    half = F.when((above < F.col("total") / 2) & (above + F.col("pills") >= F.col("total") / 2),
                  F.col("n_buyers") - F.col("n_before") - F.col("n") + needed)
    # Twice the mean place of the row's buyers among all, less the middle.
    place = 2 * F.col("n_before") + F.col("n") - F.col("n_buyers")
    return (ranked.join(years, "year").groupBy("year", "n_buyers").agg(
        F.min(half).cast("long").alias("half_buyers"),
        (F.sum(place * F.col("pills")) / F.first("total")).alias("spread"))
        .select("year", "n_buyers", "half_buyers", (F.col("half_buyers") / F.col("n_buyers")).alias("half_share"),
                (F.col("spread") / F.col("n_buyers")).alias("gini")))


def buyer_detail_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of buyer-month pills on business type (one-hot, the
    alphabetically last type as baseline), ZIP and month.

    Rows are the buyer-month totals of every year (one row per buyer, year
    and month) joined to the buyer registry; a buyer listed twice counts
    twice. The design is small (a few business types, ZIP, month), so the
    fit is one aggregation of moments.
    """
    rows = _regression_rows(spark, data_dir).persist()
    try:
        rows, feats, dummies = with_type_indicators(rows)
        fit = fit_least_squares(rows, feats, "dosage_units")
        rmse = rows.agg(F.sqrt(F.avg(F.pow(F.col("dosage_units") - fit.prediction(), 2)))).first()[0]
    finally:
        rows.unpersist()
    terms = [("intercept", fit.intercept)]
    terms += [(f"bus_act={t}", b) for t, b in zip(dummies, fit.coefficients)]
    terms += [("zip", fit.coefficients[len(dummies)] if fit.n_rows else None),
              ("month", fit.coefficients[len(dummies) + 1] if fit.n_rows else None),
              ("rmse", rmse)]
    return spark.createDataFrame([(t, None if v is None else float(v)) for t, v in terms],
                                 "term string, value double")


def buyer_registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers listed more than once, with how their listings differ."""
    reg = common.buyers(spark, data_dir)
    address = F.regexp_replace(norm_text("buyer_address1"), r" +", " ")
    return (reg.groupBy("buyer_dea_no")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 F.count_distinct(address).alias("n_addresses"),
                 F.count_distinct(norm_text("buyer_state")).alias("n_states"),
                 F.count_distinct(F.trim("buyer_zip")).alias("n_zips"))
            .where(F.col("n_listings") > 1))


def buyer_state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers whose records name a state the registry does not list for them,
    or who are missing from the registry."""
    recs = common.records(spark, data_dir).select(
        "buyer_dea_no", norm_text("buyer_state").alias("state"))
    # Reduce records to (buyer, state) counts first; the registry join then
    # sees one row per pair, never the raw records of a hot buyer.
    pairs = recs.groupBy("buyer_dea_no", "state").agg(F.count(F.lit(1)).alias("n"))
    reg = common.buyers(spark, data_dir)
    listed_states = (reg.groupBy("buyer_dea_no")
                     .agg(F.collect_set(norm_text("buyer_state")).alias("_states")))
    joined = pairs.join(listed_states, "buyer_dea_no", "left")
    listed = F.col("_states").isNotNull()
    ok = listed & F.col("state").isNotNull() & F.coalesce(
        F.array_contains(F.col("_states"), F.col("state")), F.lit(False))
    out = (joined.groupBy("buyer_dea_no")
           .agg(F.max(listed).alias("listed"),
                F.sum("n").alias("n_records"),
                F.sum(F.when(~ok, F.col("n")).otherwise(0)).alias("n_mismatch"),
                F.array_sort(F.collect_set("state")).alias("record_states")))
    return out.where(F.col("n_mismatch") > 0).select(
        "buyer_dea_no", "listed", F.col("n_records").cast("bigint"),
        F.col("n_mismatch").cast("bigint"), "record_states")


def reporter_registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporters in the records and whether the reporter registry lists them."""
    recs = common.records(spark, data_dir)
    per = (recs.groupBy(F.trim("reporter_dea_no").alias("reporter_dea_no"))
           .agg(F.count(F.lit(1)).alias("n_records"),
                F.coalesce(F.sum("dosage_unit"), F.lit(0.0)).alias("dosage_units")))
    reg = common.reporters(spark, data_dir).select(
        F.trim("reporter_dea_no").alias("reporter_dea_no"),
        F.col("reporter_bus_act").alias("registry_bus_act"),
        F.lit(True).alias("_listed"))
    joined = per.join(reg, "reporter_dea_no", "left")
    return joined.select("reporter_dea_no",
                         F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
                         "n_records", "dosage_units", "registry_bus_act")


def top_buyers_by_state(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` buyers with the most pills in each state, with their share."""
    totals = (common.sales(spark, data_dir, dated=False)
              .where(F.col("state").isNotNull())
              .groupBy("state", "buyer_dea_no")
              .agg(F.coalesce(F.sum("dosage_unit"), F.lit(0.0)).alias("dosage_units")))
    w = Window.partitionBy("state").orderBy(F.col("dosage_units").desc(), F.col("buyer_dea_no"))
    # Filtered on its own, the rank keeps k buyers per task before they are shuffled.
    top = totals.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    states = totals.groupBy("state").agg(F.sum("dosage_units").alias("_state_total"))
    return top.join(states, "state").withColumn("position", F.col("position").cast("int")).select(
        "state", "position", "buyer_dea_no", "dosage_units",
        F.try_divide(F.col("dosage_units"), F.col("_state_total")).alias("share"))


def largest_buyer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: the largest buyer and its share of the state's pills."""
    per_buyer = (common.sales(spark, data_dir)
                 .where(F.col("state").isNotNull())
                 .groupBy("state", "year", "buyer_dea_no")
                 .agg(F.sum("dosage_unit").alias("_units")))
    # The most pills, then the first buyer id.
    first = F.min(F.struct((-F.coalesce("_units", F.lit(0.0))).alias("minus_units"), "buyer_dea_no"))
    per_state = per_buyer.groupBy("state", "year").agg(
        first.alias("top"), F.sum("_units").alias("state_units"), F.count(F.lit(1)).alias("n_buyers"))
    top_units = -F.col("top.minus_units")
    return per_state.select("state", "year", F.col("top.buyer_dea_no").alias("top_buyer"),
                            top_units.alias("top_units"), "state_units",
                            F.try_divide(top_units, F.col("state_units")).alias("top_share"), "n_buyers")


def reporter_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distributor family's share of pills into each state per year."""
    df = common.sales(spark, data_dir, ["reporter_family"])
    per = (df.groupBy("state", "year", norm_text("reporter_family").alias("family"))
           .agg(F.coalesce(F.sum("dosage_unit"), F.lit(0.0)).alias("dosage_units"),
                F.count_distinct("reporter_dea_no").alias("n_reporters")))
    total = F.sum("dosage_units").over(Window.partitionBy("state", "year"))
    return per.select("state", "year", "family", "dosage_units", "n_reporters",
                      F.try_divide(F.col("dosage_units"), total).alias("share"))


def reporter_state_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration of each state's supply per year: the Herfindahl-Hirschman
    index of distributor families' shares of pills (1.0 when one family ships
    everything), the number of families and the largest family's share."""
    shares = reporter_market_share(spark, data_dir)
    w = Window.partitionBy("state", "year").orderBy(F.col("dosage_units").desc(),
                                                    F.col("family").asc_nulls_last())
    ranked = shares.withColumn("_pos", F.row_number().over(w))
    return (ranked.groupBy("state", "year")
            .agg(F.count(F.lit(1)).alias("n_families"),
                 F.sum(F.pow("share", 2)).alias("hhi"),
                 F.max(F.when(F.col("_pos") == 1, F.col("family"))).alias("top_family"),
                 F.max(F.when(F.col("_pos") == 1, F.col("share"))).alias("top_share")))


def buyer_growth_outliers(spark: SparkSession, data_dir: str, excess_points: float = 100.0,
                          min_prev_units: float = 1000.0) -> DataFrame:
    """Buyer-years whose pills grew far faster than their state's.

    Growth is the percent change from the buyer's previous calendar year
    (which must have at least ``min_prev_units`` pills); a buyer-year is kept
    when it beats the state's own growth that year by more than
    ``excess_points`` percentage points. Exposes single buyers behind a
    state's rise.
    """
    per_buyer = (common.sales(spark, data_dir).where(F.col("state").isNotNull())
                 .groupBy("state", "buyer_dea_no", "year")
                 .agg(F.coalesce(F.sum("dosage_unit"), F.lit(0.0)).alias("units")))
    prev = per_buyer.select("state", "buyer_dea_no", (F.col("year") + 1).alias("year"),
                            F.col("units").alias("prev_units"))
    buyer_growth = per_buyer.join(prev, ["state", "buyer_dea_no", "year"], "inner").where(
        F.col("prev_units") >= min_prev_units)
    per_state = per_buyer.groupBy("state", "year").agg(F.sum("units").alias("state_units"))
    state_prev = per_state.select("state", (F.col("year") + 1).alias("year"),
                                  F.col("state_units").alias("state_prev_units"))
    state_growth = per_state.join(state_prev, ["state", "year"], "inner").select(
        "state", "year", F.try_divide(100.0 * (F.col("state_units") - F.col("state_prev_units")),
                                      F.col("state_prev_units")).alias("state_growth_pct"))
    growth = F.try_divide(100.0 * (F.col("units") - F.col("prev_units")), F.col("prev_units"))
    joined = buyer_growth.withColumn("growth_pct", growth).join(state_growth, ["state", "year"])
    return joined.where(F.col("growth_pct") - F.col("state_growth_pct") > excess_points).select(
        "state", "year", "buyer_dea_no", "prev_units", "units", "growth_pct", "state_growth_pct")


def reporter_buyer_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributor-buyer supply pairs: each reporter's pills to a buyer, its
    share of the buyer's pills from all reporters, the buyer's number of
    reporters and the reporter's position among them (largest first), to find
    buyers fed by a single distributor."""
    pairs = (common.sales(spark, data_dir, dated=False)
             .groupBy("buyer_dea_no", "reporter_dea_no")
             .agg(F.count(F.lit(1)).alias("n_shipments"),
                  F.coalesce(F.sum("dosage_unit"), F.lit(0.0)).alias("dosage_units")))
    per_buyer = Window.partitionBy("buyer_dea_no")
    ordered = per_buyer.orderBy(F.col("dosage_units").desc(), F.col("reporter_dea_no"))
    return pairs.select(
        "buyer_dea_no", "reporter_dea_no", "n_shipments", "dosage_units",
        F.try_divide(F.col("dosage_units"), F.sum("dosage_units").over(per_buyer)).alias("share"),
        F.count(F.lit(1)).over(per_buyer).alias("n_reporters"),
        F.row_number().over(ordered).cast("int").alias("position"))


def buyer_order_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regularly each buyer receives shipments: days between consecutive
    shipment days, their mean, spread and maximum, and active months.

    Shipments are first reduced to distinct (buyer, day) pairs, so the gap
    window holds at most one row per calendar day per buyer, however many
    shipments a large buyer receives.
    """
    days = (common.sales(spark, data_dir).groupBy("buyer_dea_no", "txn_date")
            .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("buyer_dea_no").orderBy("txn_date")
    gaps = days.withColumn("_gap", F.datediff("txn_date", F.lag("txn_date").over(w)))
    return (gaps.groupBy("buyer_dea_no")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.min("txn_date").alias("first_date"),
                 F.max("txn_date").alias("last_date"),
                 F.avg("_gap").alias("mean_gap_days"),
                 F.stddev_pop("_gap").alias("gap_stddev_days"),
                 F.max("_gap").cast("int").alias("max_gap_days"),
                 F.count_distinct(F.trunc("txn_date", "month")).alias("active_months")))


def approx_dosage_quantiles_by_bus_act(spark: SparkSession, data_dir: str,
                                       accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of pills per shipment by
    buyer business type (mergeable quantile sketches, one pass)."""
    df = common.sales(spark, data_dir, ["buyer_bus_act"], dated=False).where(
        F.col("dosage_unit").isNotNull())
    q = F.percentile_approx("dosage_unit", [0.5, 0.9, 0.99], accuracy)
    per = (df.groupBy(norm_text("buyer_bus_act").alias("bus_act"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return per.select("bus_act", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


BUYER_VOLUME_FEATURES = ["mean_monthly_units", "shipments_per_month", "active_months"]


def buyer_volume_clusters(spark: SparkSession, data_dir: str, k: int = 3,
                          seed: int = 11) -> DataFrame:
    """Buyers clustered by monthly volume and order frequency.

    Per buyer: mean pills per active month, shipments per active month and
    the number of active months, each scaled by its sample deviation; then
    k-means with a fixed seed. Clusters are numbered by ascending centre.
    """
    months = (common.sales(spark, data_dir)
              .groupBy("buyer_dea_no", "year", "month")
              .agg(F.coalesce(F.sum("dosage_unit"), F.lit(0.0)).alias("units"),
                   F.count(F.lit(1)).alias("n")))
    per_buyer = (months.groupBy("buyer_dea_no")
                 .agg(F.avg("units").alias("mean_monthly_units"),
                      F.avg("n").alias("shipments_per_month"),
                      F.count(F.lit(1)).cast("double").alias("active_months")))
    scaled = scale_columns(materialize(per_buyer), BUYER_VOLUME_FEATURES)
    result = kmeans_clusters(scaled, ["scaled_" + c for c in BUYER_VOLUME_FEATURES],
                             k=k, seed=seed)
    return result.assignments.select("buyer_dea_no", *BUYER_VOLUME_FEATURES, "cluster")


# Check SQL (DuckDB) stating what the queries above return; the tests compare.
BUYER_MONTH_DETAILS_SQL = common.EFFECTIVE_SALES_SQL + """,
months AS (SELECT buyer_dea_no, year, month, sum(dosage_unit) AS dosage_units FROM sales
           GROUP BY ALL)
SELECT m.buyer_dea_no, m.year, m.month, m.dosage_units, r.buyer_bus_act, r.buyer_city,
       r.buyer_state, r.buyer_zip, r.buyer_address1
FROM months m JOIN buyer_registry r ON r.buyer_dea_no = m.buyer_dea_no
"""

BUYER_REGISTRY_CONFLICTS_SQL = """
SELECT buyer_dea_no, count(*) AS n_listings,
       count(DISTINCT regexp_replace(upper(trim(buyer_address1)), ' +', ' ', 'g')) AS n_addresses,
       count(DISTINCT upper(trim(buyer_state))) AS n_states,
       count(DISTINCT trim(buyer_zip)) AS n_zips
FROM buyer_registry GROUP BY buyer_dea_no HAVING count(*) > 1
"""

BUYER_STATE_MISMATCH_SQL = """
WITH recs AS (SELECT buyer_dea_no, upper(trim(buyer_state)) AS state FROM shipment_records),
reg AS (SELECT buyer_dea_no, list(DISTINCT upper(trim(buyer_state))) AS states
        FROM buyer_registry GROUP BY buyer_dea_no),
flagged AS (
    SELECT r.buyer_dea_no, r.state, g.states IS NOT NULL AS listed,
           NOT (g.states IS NOT NULL AND r.state IS NOT NULL
                AND coalesce(list_contains(g.states, r.state), false)) AS mismatch
    FROM recs r LEFT JOIN reg g ON g.buyer_dea_no = r.buyer_dea_no
)
SELECT buyer_dea_no, bool_or(listed) AS listed, count(*) AS n_records,
       count(*) FILTER (WHERE mismatch) AS n_mismatch,
       list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)) AS record_states
FROM flagged GROUP BY buyer_dea_no HAVING count(*) FILTER (WHERE mismatch) > 0
"""

REPORTER_REGISTRY_COVERAGE_SQL = """
WITH per AS (
    SELECT trim(reporter_dea_no) AS reporter_dea_no, count(*) AS n_records,
           coalesce(sum(dosage_unit), 0.0) AS dosage_units
    FROM shipment_records GROUP BY 1
)
SELECT p.reporter_dea_no, r.reporter_dea_no IS NOT NULL AS listed, p.n_records, p.dosage_units,
       r.reporter_bus_act AS registry_bus_act
FROM per p LEFT JOIN reporter_registry r ON trim(r.reporter_dea_no) = p.reporter_dea_no
"""

TOP_BUYERS_BY_STATE_SQL = common.EFFECTIVE_SALES_SQL + """,
totals AS (
    SELECT state, buyer_dea_no, coalesce(sum(dosage_unit), 0.0) AS dosage_units
    FROM all_sales WHERE state IS NOT NULL GROUP BY ALL
), buyer_ranks AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY dosage_units DESC, buyer_dea_no)
                   AS INTEGER) AS position,
           sum(dosage_units) OVER (PARTITION BY state) AS state_total
    FROM totals
)
SELECT state, position, buyer_dea_no, dosage_units,
       CASE WHEN state_total <> 0 THEN dosage_units / state_total END AS share
FROM buyer_ranks WHERE position <= 10
"""

LARGEST_BUYER_SHARE_SQL = common.EFFECTIVE_SALES_SQL + """,
per AS (
    SELECT state, year, buyer_dea_no, sum(dosage_unit) AS units
    FROM sales WHERE state IS NOT NULL GROUP BY ALL
), buyer_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY state, year
                                 ORDER BY coalesce(units, 0.0) DESC, buyer_dea_no) AS pos,
           sum(units) OVER (PARTITION BY state, year) AS state_units,
           count(*) OVER (PARTITION BY state, year) AS n_buyers
    FROM per
)
SELECT state, year, buyer_dea_no AS top_buyer, coalesce(units, 0.0) AS top_units, state_units,
       CASE WHEN state_units <> 0 THEN coalesce(units, 0.0) / state_units END AS top_share,
       n_buyers
FROM buyer_ranks WHERE pos = 1
"""

REPORTER_MARKET_SHARE_SQL = common.EFFECTIVE_SALES_SQL + """,
per AS (
    SELECT state, year, upper(trim(reporter_family)) AS family,
           coalesce(sum(dosage_unit), 0.0) AS dosage_units,
           count(DISTINCT reporter_dea_no) AS n_reporters
    FROM sales GROUP BY ALL
)
SELECT state, year, family, dosage_units, n_reporters,
       CASE WHEN sum(dosage_units) OVER (PARTITION BY state, year) <> 0
            THEN dosage_units / sum(dosage_units) OVER (PARTITION BY state, year) END AS share
FROM per
"""

REPORTER_STATE_CONCENTRATION_SQL = ("WITH shares AS (" + REPORTER_MARKET_SHARE_SQL.strip() + """
), ranked_shares AS (
    SELECT *, row_number() OVER (PARTITION BY state, year
                                 ORDER BY dosage_units DESC, family ASC NULLS LAST) AS pos
    FROM shares
)
SELECT state, year, count(*) AS n_families, sum(share ^ 2) AS hhi,
       max(family) FILTER (WHERE pos = 1) AS top_family,
       max(share) FILTER (WHERE pos = 1) AS top_share
FROM ranked_shares GROUP BY state, year
""")

BUYER_GROWTH_OUTLIERS_SQL = common.EFFECTIVE_SALES_SQL + """,
pb AS (SELECT state, buyer_dea_no, year, coalesce(sum(dosage_unit), 0.0) AS units
       FROM sales WHERE state IS NOT NULL GROUP BY ALL),
ps AS (SELECT state, year, sum(units) AS su FROM pb GROUP BY ALL),
sg AS (SELECT a.state, a.year, CASE WHEN b.su <> 0 THEN 100.0 * (a.su - b.su) / b.su END AS g
       FROM ps a JOIN ps b ON a.state = b.state AND b.year = a.year - 1)
SELECT a.state, a.year, a.buyer_dea_no, b.units AS prev_units, a.units,
       100.0 * (a.units - b.units) / b.units AS growth_pct, sg.g AS state_growth_pct
FROM pb a JOIN pb b ON a.state = b.state AND a.buyer_dea_no = b.buyer_dea_no
                    AND b.year = a.year - 1
JOIN sg ON sg.state = a.state AND sg.year = a.year
WHERE b.units >= 1000 AND 100.0 * (a.units - b.units) / b.units - sg.g > 100
"""

REPORTER_BUYER_SUPPLY_SQL = common.EFFECTIVE_SALES_SQL + """,
pairs AS (SELECT buyer_dea_no, reporter_dea_no, count(*) AS n_shipments,
                 coalesce(sum(dosage_unit), 0.0) AS dosage_units
          FROM all_sales GROUP BY ALL)
SELECT buyer_dea_no, reporter_dea_no, n_shipments, dosage_units,
       CASE WHEN sum(dosage_units) OVER (PARTITION BY buyer_dea_no) <> 0
            THEN dosage_units / sum(dosage_units) OVER (PARTITION BY buyer_dea_no) END AS share,
       count(*) OVER (PARTITION BY buyer_dea_no) AS n_reporters,
       CAST(row_number() OVER (PARTITION BY buyer_dea_no
                               ORDER BY dosage_units DESC, reporter_dea_no) AS INTEGER) AS position
FROM pairs
"""

BUYER_ORDER_INTERVALS_SQL = common.EFFECTIVE_SALES_SQL + """,
days AS (SELECT DISTINCT buyer_dea_no, txn_date FROM sales),
gaps AS (SELECT *, datediff('day', lag(txn_date) OVER (PARTITION BY buyer_dea_no ORDER BY txn_date),
                            txn_date) AS gap FROM days)
SELECT buyer_dea_no, count(*) AS n_days, min(txn_date) AS first_date, max(txn_date) AS last_date,
       avg(gap) AS mean_gap_days, stddev_pop(gap) AS gap_stddev_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       count(DISTINCT date_trunc('month', txn_date)) AS active_months
FROM gaps GROUP BY buyer_dea_no
"""

BUYER_VOLUME_INEQUALITY_SQL = common.EFFECTIVE_SALES_SQL + """,
totals AS (
    SELECT year, buyer_dea_no, sum(dosage_unit) AS u FROM sales GROUP BY ALL HAVING sum(dosage_unit) > 0
), places AS (
    SELECT year, u, sum(u) OVER (PARTITION BY year) AS total, count(*) OVER (PARTITION BY year) AS n,
           row_number() OVER (PARTITION BY year ORDER BY u, buyer_dea_no) AS place,
           sum(u) OVER (PARTITION BY year ORDER BY u DESC, buyer_dea_no DESC ROWS UNBOUNDED PRECEDING) AS above
    FROM totals
)
SELECT year, any_value(n) AS n_buyers, count(*) FILTER (above - u < total / 2) AS half_buyers,
       count(*) FILTER (above - u < total / 2) / any_value(n) AS half_share,
       sum((2 * place - n - 1) * u) / (any_value(n) * any_value(total)) AS gini
FROM places GROUP BY year
"""
