"""Transaction-level tables decoded with the registry's code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.functions import (ACQUISITION_CODES, DISPOSITION_CODES, INVENTORY_CODES,
                                MISC_CODES, NDC_OPTIONAL_CODES, inventory_sign, ndc_is_valid, norm_text,
                                parse_mmddyyyy,
                                transaction_class, unit_dimension, unit_factor)
from dosewise.functions.columns import utc_date
from dosewise.operators import rollups
from dosewise.operators.corrections import TRANSACTION_KEY, effective_records, is_delete, version
from dosewise.plans import common
from dosewise.session import materialize


def _effective(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return effective_records(common.records(spark, data_dir), columns)


def drug_ingredient_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments, pills, grams of base drug and products per drug and ingredient."""
    df = common.sales(spark, data_dir, ["drug_name", "ingredient_name", "calc_base_wt_in_g",
                                        "ndc_no"], dated=False)
    return (df.groupBy(norm_text("drug_name").alias("drug"),
                       norm_text("ingredient_name").alias("ingredient"))
            .agg(F.count(F.lit(1)).alias("n_shipments"),
                 F.sum("dosage_unit").alias("dosage_units"),
                 F.sum("calc_base_wt_in_g").alias("base_grams"),
                 F.count_distinct(F.trim("ndc_no")).alias("n_products")))


def transaction_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and quantities per transaction class and code."""
    df = _effective(spark, data_dir, ["quantity"]).withColumn(
        "code", norm_text("transaction_code"))
    return (df.groupBy(transaction_class(F.col("code")).alias("class"), "code")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum("quantity").alias("quantity"),
                 F.sum("dosage_unit").alias("dosage_units")))


def reporter_inventory_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporter: quantities acquired and disposed and the net flow."""
    df = _effective(spark, data_dir, ["quantity"]).withColumn(
        "code", norm_text("transaction_code"))
    sign = inventory_sign(F.col("code"))
    unknown = transaction_class(F.col("code")) == "UNKNOWN"
    return (df.groupBy("reporter_dea_no")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(unknown).alias("n_unknown"),
                 F.coalesce(F.sum(F.when(sign == 1, F.col("quantity"))), F.lit(0.0)).alias("acquired"),
                 F.coalesce(F.sum(F.when(sign == -1, F.col("quantity"))), F.lit(0.0)).alias("disposed"))
            .withColumn("net_flow", F.col("acquired") - F.col("disposed")))


def ndc_labeler_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid drug codes split into labeler, product and package, per labeler."""
    df = _effective(spark, data_dir, ["ndc_no"]).withColumn("ndc", F.trim("ndc_no"))
    valid = df.where(F.coalesce(ndc_is_valid(F.col("ndc")), F.lit(False)))
    return (valid.groupBy(F.substring("ndc", 1, 5).alias("labeler"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct(F.substring("ndc", 6, 4)).alias("n_products"),
                 F.count_if(F.substring("ndc", 10, 2) == "**").alias("n_bulk"),
                 F.sum("dosage_unit").alias("dosage_units")))


def ndc_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, allowed-missing and invalid drug codes per transaction code."""
    recs = common.records(spark, data_dir).select(
        norm_text("transaction_code").alias("code"), F.trim("ndc_no").alias("ndc"))
    missing = F.col("ndc").isNull() | (F.col("ndc") == "")
    valid = F.coalesce(ndc_is_valid(F.col("ndc")), F.lit(False))
    missing_ok = missing & F.coalesce(F.col("code").isin(NDC_OPTIONAL_CODES), F.lit(False))
    return (recs.groupBy("code")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(valid).alias("n_valid"),
                 F.count_if(missing_ok).alias("n_missing_ok"),
                 F.count_if(~valid & ~missing_ok).alias("n_invalid"),
                 F.count_if(valid & (F.substring("ndc", 10, 2) == "**")).alias("n_bulk")))


def quantity_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities converted to grams, litres or packages, totalled per dimension."""
    df = _effective(spark, data_dir, ["quantity", "unit"]).withColumn("u", norm_text("unit"))
    return (df.groupBy(unit_dimension(F.col("u")).alias("dimension"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum(F.col("quantity") * unit_factor(F.col("u"))).alias("total")))


def monthly_national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """National monthly pills, shipments, buyers and reporters with a trailing
    twelve-month total (calendar months without sales count as 0)."""
    df = common.sales(spark, data_dir)
    per = (df.groupBy("year", "month")
           .agg(F.count(F.lit(1)).alias("n_shipments"),
                F.coalesce(F.sum("dosage_unit"), F.lit(0.0)).alias("dosage_units"),
                F.count_distinct("buyer_dea_no").alias("n_buyers"),
                F.count_distinct("reporter_dea_no").alias("n_reporters"))
           .withColumn("_m", F.col("year") * 12 + F.col("month") - 1))
    # One row per calendar month: the window is bounded by the calendar.
    w = Window.orderBy("_m").rangeBetween(-11, 0)
    return per.withColumn("trailing_12m_units", F.sum("dosage_units").over(w)).select(
        "year", "month", "n_shipments", "dosage_units", "n_buyers", "n_reporters",
        "trailing_12m_units")


def suspicious_order_months(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Months in which a distributor shipped a buyer more of a drug than in any of the ``months`` before.

    Only calendar months with shipments are compared; a first order has nothing to exceed.
    """
    keys = ["reporter_dea_no", "buyer_dea_no", "drug_code"]
    monthly = (common.sales(spark, data_dir, keys).groupBy(*keys, "year", "month")
               .agg(rollups.sum_or_zero("dosage_unit").alias("units")))
    before = Window.partitionBy(*keys).orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-months, -1)
    return (monthly.withColumn("previous_max", F.max("units").over(before))
            .where(F.col("units") > F.col("previous_max") + 1e-6)
            .select(*keys, "year", "month", "units", "previous_max"))


def yearly_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's pills as they were known at the end of every year in which records arrived.

    A transaction changes the totals only in the years that bring it a new winning version:
    what the old one counted for is taken off and the new one added. All changes come
    from one pass over the records and are then summed up to each year's end.
    """
    arrived = F.year(utc_date("received_at", spark.conf.get("spark.sql.session.timeZone")))
    yearly = (common.records(spark, data_dir).where("received_at IS NOT NULL")
              .groupBy(*TRANSACTION_KEY, arrived.alias("known_year")).agg(F.max(version()).alias("version")))
    history = Window.partitionBy(*TRANSACTION_KEY).orderBy("known_year")
    won = yearly.select(*TRANSACTION_KEY, "known_year", F.max("version").over(history).alias("new"))
    changes = won.select("known_year", "new", F.lag("new").over(history).alias("old")).where(
        "old IS NULL OR old != new")
    counted = changes.select("known_year", F.explode(F.array(
        F.struct("new", F.lit(1).alias("sign")), F.struct(F.col("old").alias("new"), F.lit(-1).alias("sign")))).alias("x"))
    counted = counted.select("known_year", "x.sign", "x.new.*").where(
        ~is_delete() & (norm_text("transaction_code") == rollups.SALE_CODE)).select(
        "known_year", "sign", F.year(parse_mmddyyyy("transaction_date")).alias("transaction_year"), "dosage_unit")
    steps = materialize(counted.where("transaction_year IS NOT NULL").groupBy("transaction_year", "known_year").agg(
        F.sum("sign").alias("n"), F.sum(F.when(F.col("dosage_unit").isNotNull(), F.col("sign"))).alias("filled"),
        F.sum(F.col("sign") * F.col("dosage_unit")).alias("units")))
    last = common.records(spark, data_dir).agg(F.max(arrived)).first()[0] or 0
    until = steps.withColumn("known_year", F.explode(F.sequence("known_year", F.lit(last))))
    return (until.groupBy("transaction_year", "known_year")
            .agg(F.sum("n").alias("n_shipments"), F.sum("filled").alias("filled"), F.sum("units").alias("units"))
            .where("n_shipments > 0")
            .select("transaction_year", "known_year", "n_shipments",
                    F.when(F.col("filled") > 0, F.col("units")).alias("dosage_units")))


# Check SQL (DuckDB) stating what the queries above return; the tests compare.
def _in(codes: list[str]) -> str:
    return ", ".join(f"'{c}'" for c in codes)


_CLASS_SQL = f"""CASE WHEN code IN ({_in(INVENTORY_CODES)}) THEN 'INVENTORY'
     WHEN code IN ({_in(ACQUISITION_CODES)}) THEN 'ACQUISITION'
     WHEN code IN ({_in(DISPOSITION_CODES)}) THEN 'DISPOSITION'
     WHEN code IN ({_in(MISC_CODES)}) THEN 'MISCELLANEOUS' ELSE 'UNKNOWN' END"""

_NDC_VALID_SQL = r"coalesce(regexp_full_match(ndc, '[0-9]{9}([0-9]{2}|\*\*)'), false)"

DRUG_INGREDIENT_STATS_SQL = common.EFFECTIVE_SALES_SQL + """
SELECT upper(trim(drug_name)) AS drug, upper(trim(ingredient_name)) AS ingredient,
       count(*) AS n_shipments, sum(dosage_unit) AS dosage_units,
       sum(calc_base_wt_in_g) AS base_grams, count(DISTINCT trim(ndc_no)) AS n_products
FROM all_sales GROUP BY ALL
"""

TRANSACTION_CLASS_TOTALS_SQL = common.EFFECTIVE_SALES_SQL + f"""
SELECT {_CLASS_SQL} AS class, code, count(*) AS n_records, sum(quantity) AS quantity,
       sum(dosage_unit) AS dosage_units
FROM (SELECT *, upper(trim(transaction_code)) AS code FROM effective) GROUP BY ALL
"""

REPORTER_INVENTORY_FLOW_SQL = common.EFFECTIVE_SALES_SQL + f""",
coded AS (SELECT *, upper(trim(transaction_code)) AS code FROM effective)
SELECT reporter_dea_no, count(*) AS n_records,
       count(*) FILTER (WHERE {_CLASS_SQL} = 'UNKNOWN') AS n_unknown,
       coalesce(sum(quantity) FILTER (WHERE code IN ({_in(ACQUISITION_CODES)})), 0.0) AS acquired,
       coalesce(sum(quantity) FILTER (WHERE code IN ({_in(DISPOSITION_CODES)})), 0.0) AS disposed,
       acquired - disposed AS net_flow
FROM coded GROUP BY reporter_dea_no
"""

NDC_LABELER_ROLLUP_SQL = common.EFFECTIVE_SALES_SQL + f""",
coded AS (SELECT *, trim(ndc_no) AS ndc FROM effective)
SELECT substr(ndc, 1, 5) AS labeler, count(*) AS n_records,
       count(DISTINCT substr(ndc, 6, 4)) AS n_products,
       count(*) FILTER (WHERE substr(ndc, 10, 2) = '**') AS n_bulk, sum(dosage_unit) AS dosage_units
FROM coded WHERE {_NDC_VALID_SQL} GROUP BY labeler
"""

NDC_VALIDITY_REPORT_SQL = f"""
WITH coded AS (
    SELECT upper(trim(transaction_code)) AS code, trim(ndc_no) AS ndc FROM shipment_records
), flags AS (
    SELECT code, ndc, {_NDC_VALID_SQL} AS valid,
           (ndc IS NULL OR ndc = '') AND coalesce(code IN ({_in(NDC_OPTIONAL_CODES)}), false)
               AS missing_ok
    FROM coded
)
SELECT code, count(*) AS n_records, count(*) FILTER (WHERE valid) AS n_valid,
       count(*) FILTER (WHERE missing_ok) AS n_missing_ok,
       count(*) FILTER (WHERE NOT valid AND NOT missing_ok) AS n_invalid,
       count(*) FILTER (WHERE valid AND substr(ndc, 10, 2) = '**') AS n_bulk
FROM flags GROUP BY code
"""

QUANTITY_BY_DIMENSION_SQL = common.EFFECTIVE_SALES_SQL + """,
units AS (SELECT *, upper(trim(unit)) AS u FROM effective)
SELECT CASE WHEN u IS NULL OR u = '' THEN 'unspecified'
            WHEN u IN ('1', '2', '3', '4') THEN 'mass_g'
            WHEN u IN ('5', '6') THEN 'volume_l'
            WHEN u IN ('D', 'K') THEN 'packages' ELSE 'unknown' END AS dimension,
       count(*) AS n_records,
       sum(quantity * CASE u WHEN '1' THEN 1e-6 WHEN '2' THEN 1e-3 WHEN '3' THEN 1.0
                             WHEN '4' THEN 1000.0 WHEN '5' THEN 1e-3 WHEN '6' THEN 1.0
                             WHEN 'D' THEN 12.0 WHEN 'K' THEN 1000.0 ELSE 1.0 END) AS total
FROM units GROUP BY dimension
"""

MONTHLY_NATIONAL_TREND_SQL = common.EFFECTIVE_SALES_SQL + """,
per AS (
    SELECT year, month, count(*) AS n_shipments, coalesce(sum(dosage_unit), 0.0) AS dosage_units,
           count(DISTINCT buyer_dea_no) AS n_buyers, count(DISTINCT reporter_dea_no) AS n_reporters,
           year * 12 + month - 1 AS m
    FROM sales GROUP BY year, month
)
SELECT year, month, n_shipments, dosage_units, n_buyers, n_reporters,
       sum(dosage_units) OVER (ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
           AS trailing_12m_units
FROM per
"""

SUSPICIOUS_ORDER_MONTHS_SQL = common.EFFECTIVE_SALES_SQL + """,
monthly AS (SELECT reporter_dea_no, buyer_dea_no, drug_code, year, month, coalesce(sum(dosage_unit), 0) AS units
            FROM sales GROUP BY ALL)
SELECT a.*, max(b.units) AS previous_max
FROM monthly a JOIN monthly b USING (reporter_dea_no, buyer_dea_no, drug_code)
WHERE (a.year * 12 + a.month) - (b.year * 12 + b.month) BETWEEN 1 AND 6
GROUP BY ALL HAVING a.units > max(b.units) + 1e-6
"""

# The records resolved anew for each year.
YEARLY_TOTAL_REVISIONS_SQL = common.EFFECTIVE_SALES_SQL + f""",
known AS (SELECT unnest(range(min(year(received_at)), max(year(received_at)) + 1)) AS known_year FROM shipment_records),
then_ranked AS (
    SELECT v.*, known_year, row_number() OVER (
        PARTITION BY known_year, reporter_dea_no, transaction_id ORDER BY {common.VERSION_ORDER_SQL}) AS rn
    FROM versions v JOIN known ON year(received_at) <= known_year
), dated AS (
    SELECT known_year, dosage_unit, year(try_strptime(lpad(transaction_date, 8, '0'), '%m%d%Y')) AS transaction_year
    FROM then_ranked
    WHERE rn = 1 AND NOT coalesce(upper(trim(action_indicator)) = 'D', false) AND upper(trim(transaction_code)) = 'S'
)
SELECT CAST(transaction_year AS INTEGER) AS transaction_year, CAST(known_year AS INTEGER) AS known_year,
       count(*) AS n_shipments, sum(dosage_unit) AS dosage_units
FROM dated WHERE transaction_year IS NOT NULL GROUP BY ALL
"""
