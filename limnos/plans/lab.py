"""Physico-chemical lab results: standardisation, yearly percentiles and delivery audits.

A delivery holds exact repeats and re-deliveries of the same analysis with
another quantification limit.  Standardisation keeps one row per analysis (ten
identifying columns, null equal to null): the first received, then the smallest
limit.  The result is written one partition per sample year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnos.functions.censored import impute_loq
from limnos.operators.aggregates import exact_quantiles, histogram
from limnos.operators.quality import describe_columns, load_summary, missing_patterns
from limnos.operators.relational import dedupe_keep_first
from limnos.sources.tables import Tables

# Columns that identify one analysis in a delivery.
ANALYSIS_KEYS = ("sample_date", "sample_code", "result", "remark_code", "param_code",
                 "network_code", "station_code", "support_code", "fraction_code", "unit_code")

STANDARD_COLUMNS = ("source", "year", "sample_date", "sample_code", "result", "remark_code",
                    "loq", "param_code", "param_name", "network_code", "network_name",
                    "station_code", "station_label", "support_code", "support_label",
                    "medium_code", "fraction_code", "unit_code", "import_date")

#: Columns of a delivery's log entry.
HISTORY_COLUMNS = ("delivery_month", "n_delivered", "n_empty", "n_inserted", "n_repeated", "n_stored", "last_sample_date")

NO_NETWORK = "0000000000"

#: Deliveries are dealt out to so many tasks that each compares about this many rows, some 250 MB.
ROWS_OF_TASK = 500_000


def dedupe_analyses(lab: DataFrame) -> DataFrame:
    """Non-null results, one row per analysis: earliest receipt, then smallest limit.

    The window is partitioned by all ten keys, so even the busiest station
    spreads over many partitions.  Each task holds a range of sample dates.
    """
    return dedupe_keep_first(lab.filter(F.col("result").isNotNull()), list(ANALYSIS_KEYS),
                             [F.col("received_at").asc(), F.col("loq").asc_nulls_last()], ranges=True)


def deal_out(lab: DataFrame, *others: str) -> DataFrame:
    """Keys of non-null results and ``others``, with all rows of an analysis in one task.

    Large tables get more tasks, not larger ones: the session's number of shuffle partitions is the least.
    """
    rows = lab.filter(F.col("result").isNotNull()).select(*ANALYSIS_KEYS, *others)
    tasks = lab.count() // ROWS_OF_TASK
    if tasks > int(lab.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(tasks, *ANALYSIS_KEYS)
    return rows.repartition(*ANALYSIS_KEYS)


def distinct_analyses(lab: DataFrame) -> DataFrame:
    """The keys of ``dedupe_analyses``, for jobs that use nothing else; needs no sorting.

    Few analyses repeat, so they are dealt out before repeats are looked for: a task that reads a
    large file would hold nearly all of its rows for nothing.
    """
    return deal_out(lab).distinct()


def delivery_month(received: str = "received_at") -> Column:
    """The delivery that a row came with: its calendar month of receipt, as ``yyyy-MM``."""
    return F.date_format(received, "yyyy-MM")


def delivery_history(lab: DataFrame, inserted: DataFrame, stored_before: int = 0, last_before: date | None = None) -> DataFrame:
    """What each monthly delivery in ``lab`` added, in order.

    ``inserted`` has the ``delivery_month`` and ``sample_date`` of every row that was stored: each analysis
    once, in the first delivery that holds it.  ``stored_before`` and ``last_before`` are the rows and the latest
    sample date of the table before the first of these deliveries.  Running totals are taken over one row a month.
    """
    delivered = lab.groupBy(delivery_month().alias("delivery_month")).agg(
        F.count(F.lit(1)).alias("n_delivered"), F.count_if(F.isnull("result")).alias("n_empty"))
    added = inserted.groupBy("delivery_month").agg(F.count(F.lit(1)).alias("n_inserted"), F.max("sample_date").alias("_last"))
    so_far = Window.orderBy("delivery_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (delivered.join(added, "delivery_month", "left").withColumn("n_inserted", F.coalesce("n_inserted", F.lit(0).cast("long")))
            .withColumns({
                "n_repeated": F.col("n_delivered") - F.col("n_empty") - F.col("n_inserted"),
                "n_stored": F.sum("n_inserted").over(so_far) + F.lit(stored_before).cast("long"),
                "last_sample_date": F.greatest(F.max("_last").over(so_far), F.lit(last_before).cast("date"))})
            .select(*HISTORY_COLUMNS))


def store_comparison(lab: DataFrame, stored_through: str = "2020-12-31") -> DataFrame:
    """Analyses of each sample year that the stored table lacks or holds with another limit.

    The stored table has every analysis received by the end of ``stored_through``, as first received; it is
    compared with each analysis as last received.  Both states of an analysis come out of one aggregation, so
    neither table is built.  Rows are dealt out first, so no task sorts a whole file.  A year is ``up_to_date`` if nothing in it is new or revised.
    """
    limit = F.col("loq").cast("double")
    # the later delivery is the larger one, and of its limits the smallest counts: they are compared negated
    states = deal_out(lab, "received_at", "loq").groupBy(*ANALYSIS_KEYS).agg(
        F.min(F.struct(F.isnull("received_at").alias("undated"), "received_at", F.isnull("loq").alias("none"), limit.alias("loq"))).alias("_first"),
        F.max(F.struct("received_at", F.isnotnull("loq").alias("given"), (-limit).alias("negated"))).alias("_last"))
    filled = states.select(
        F.year("sample_date").alias("year"),
        F.coalesce(F.col("_first.received_at") < F.date_add(F.lit(stored_through).cast("date"), 1), F.lit(False)).alias("_stored"),
        impute_loq(F.col("_first.loq"), F.col("remark_code"), F.col("result")).eqNullSafe(
            impute_loq(-F.col("_last.negated"), F.col("remark_code"), F.col("result"))).alias("_equal"))
    counted = filled.groupBy("year").agg(
        F.count_if("_stored").alias("n_stored"), F.count(F.lit(1)).alias("n_delivered"),
        F.count_if(F.col("_stored") & F.col("_equal")).alias("n_equal"),
        F.count_if(F.col("_stored") & ~F.col("_equal")).alias("n_revised"), F.count_if(~F.col("_stored")).alias("n_new"))
    return counted.withColumn("up_to_date", (F.col("n_revised") == 0) & (F.col("n_new") == 0))


def conform_standard(kept: DataFrame, run_date: str = "2025-01-15",
                     keep_raw: bool = False) -> DataFrame:
    """Fill limits and codes of de-duplicated analyses and conform to the warehouse schema.

    A missing sample code is rebuilt from the date as ``<yyyy><MM>m<dd>d`` followed
    by the station code: that is the key format already stored, so it is kept.
    ``keep_raw`` adds the delivered sample and network codes (``_raw_*``) so
    later loads can compare delivered keys rather than filled ones, and what decides
    between deliveries of one analysis.
    """
    raw = [F.col("sample_code").alias("_raw_sample_code"),
           F.col("network_code").alias("_raw_network_code"),
           F.col("received_at").alias("_received_at"), F.col("loq").alias("_raw_loq")] if keep_raw else []
    sample_key = F.concat(F.date_format("sample_date", "yyyyMM"), F.lit("m"),
                          F.date_format("sample_date", "dd"), F.lit("d"), F.col("station_code"))
    return kept.select(
        F.lit("LAB").alias("source"),
        F.year("sample_date").cast("string").alias("year"),
        "sample_date",
        F.coalesce(F.col("sample_code"), sample_key).alias("sample_code"),
        "result", "remark_code",
        impute_loq("loq", "remark_code", "result").alias("loq"),
        "param_code", "param_name",
        F.coalesce(F.col("network_code"), F.lit(NO_NETWORK)).alias("network_code"),
        "network_name", "station_code", "station_label", "support_code", "support_label",
        "medium_code", "fraction_code", "unit_code",
        F.lit(run_date).cast("date").alias("import_date"), *raw)


def standardize(lab: DataFrame, run_date: str = "2025-01-15") -> DataFrame:
    """Drop empty results, de-duplicate analyses, impute limits and codes, conform."""
    return conform_standard(dedupe_analyses(lab), run_date)


def q90_series(lab: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Yearly 90th percentile of standardised results per station and parameter.

    The exact form interpolates at position ``1 + 0.9 (n - 1)``.  The approximate
    form uses Spark's streaming quantile sketch (relative rank error
    ``1 / accuracy``), one bounded-size sketch per group.
    """
    std = distinct_analyses(lab).select("station_code", "param_code",
                                      F.year("sample_date").alias("year"), "result")
    keys = ["station_code", "param_code", "year"]
    if exact:
        q = exact_quantiles(std, keys, "result", {"p90": 0.9})
        return q.select(*keys, "n", "p90")
    return std.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("result", 0.9, accuracy).alias("p90"))


def delivery_summary(lab: DataFrame, stations: DataFrame) -> DataFrame:
    """One-line summary of a delivery, repeats included (null counts as a value)."""
    return load_summary(lab, {"n_samples": "sample_code", "n_params": "param_code",
                              "n_networks": "network_code", "n_sites": "station_code"},
                        "sample_date", site_col="station_code", sites=stations,
                        site_key="station_code").select(
        "n_rows", "n_samples", "n_params", "n_networks", "n_sites", "n_known_sites",
        "n_unknown_sites", "first_date", "last_date")


NULLABLE_COLUMNS = ("sample_code", "result", "remark_code", "loq", "network_code", "medium_code")


def null_patterns(lab: DataFrame) -> DataFrame:
    """Rows per combination of missing values in the nullable lab columns."""
    return missing_patterns(lab, NULLABLE_COLUMNS)


def column_profile(lab: DataFrame) -> DataFrame:
    """Count, nulls, min, quartiles, mean and max of result, loq and remark_code."""
    return describe_columns(lab, ["result", "loq", "remark_code"])


def value_histogram(lab: DataFrame, bins: int = 30) -> DataFrame:
    """30-bin equal-width histogram of results per parameter and year."""
    v = lab.select("param_code", F.year("sample_date").alias("year"), "result")
    return histogram(v, ["param_code", "year"], "result", bins)


def distinct_samples_approx(lab: DataFrame, rsd: float = 0.01, exact_below: int = 120) -> DataFrame:
    """Distinct samples per network and year: approximate for many, exact for few.

    ``rsd`` is the relative standard deviation of the HyperLogLog++ sketch; 0.01 keeps the error far
    inside 5% while each group's sketch stays a few kilobytes.  Sketches are not exact for small
    groups, so those estimated below ``exact_below`` are counted exactly.
    """
    v = lab.filter(F.col("sample_code").isNotNull()).select(
        "network_code", F.year("sample_date").alias("year"), "sample_code")
    groups = v.groupBy("network_code", "year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("sample_code", rsd).alias("_estimate"))
    few = groups.filter(F.col("_estimate") < exact_below).select(
        F.col("network_code").alias("_network"), F.col("year").alias("_year"))
    same = F.col("network_code").eqNullSafe(F.col("_network")) & F.col("year").eqNullSafe(F.col("_year"))
    counted = v.join(few, same, "left_semi").groupBy(
        F.col("network_code").alias("_network"), F.col("year").alias("_year")).agg(
        F.count_distinct("sample_code").alias("_exact"))
    return groups.join(counted, same, "left").select(
        "network_code", "year", "n_rows", F.coalesce("_exact", "_estimate").alias("n_samples_approx"))


# Jobs over a folder of delivered tables.

def run_standardize(spark: SparkSession, tables_dir: str, run_date: str = "2025-01-15") -> DataFrame:
    return standardize(Tables(spark, tables_dir).lab_results, run_date)


def run_store_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_comparison(Tables(spark, tables_dir).lab_results)


def run_q90_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q90_series(Tables(spark, tables_dir).lab_results)


def run_q90_series_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q90_series(Tables(spark, tables_dir).lab_results, exact=False)


def run_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return delivery_summary(t.lab_results, t.stations)


def run_missing_value_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_patterns(Tables(spark, tables_dir).lab_results)


def run_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(Tables(spark, tables_dir).lab_results)


def run_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_histogram(Tables(spark, tables_dir).lab_results)


def run_distinct_samples_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_samples_approx(Tables(spark, tables_dir).lab_results)


# Reference SQL (DuckDB, over views named after the tables).

# One row per analysis key: first received, then smallest limit; then imputed.
STANDARDIZE_SQL = """
WITH kept AS (
  SELECT * FROM lab_results WHERE result IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY sample_date, sample_code, result, remark_code, param_code, network_code,
                 station_code, support_code, fraction_code, unit_code
    ORDER BY received_at, loq NULLS LAST) = 1)
SELECT 'LAB' AS source, CAST(year(sample_date) AS VARCHAR) AS year, sample_date,
       coalesce(sample_code, strftime(sample_date, '%Y%mm%dd') || station_code) AS sample_code,
       result, remark_code,
       CASE WHEN loq IS NOT NULL THEN loq WHEN remark_code IS NULL THEN NULL
            WHEN remark_code = 1 THEN 0.0 ELSE result END AS loq,
       param_code, param_name, coalesce(network_code, '0000000000') AS network_code,
       network_name, station_code, station_label, support_code, support_label, medium_code,
       fraction_code, unit_code, DATE '2025-01-15' AS import_date
FROM kept
"""

# Yearly 90th percentile (linear interpolation) of standardised results.
Q90_SQL = """
WITH kept AS (
  SELECT * FROM lab_results WHERE result IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY sample_date, sample_code, result, remark_code, param_code, network_code,
                 station_code, support_code, fraction_code, unit_code
    ORDER BY received_at, loq NULLS LAST) = 1)
SELECT station_code, param_code, year(sample_date) AS year, count(*) AS n,
       quantile_cont(result, 0.9) AS p90
FROM kept GROUP BY station_code, param_code, year(sample_date)
"""

# One-line delivery summary; a null counts as one distinct value.
LOAD_SUMMARY_SQL = """
WITH codes AS (SELECT DISTINCT station_code FROM lab_results),
reg AS (SELECT DISTINCT station_code FROM stations)
SELECT (SELECT count(*) FROM lab_results) AS n_rows,
       (SELECT count(DISTINCT coalesce(sample_code, '<null>')) FROM lab_results) AS n_samples,
       (SELECT count(DISTINCT param_code) + max(CASE WHEN param_code IS NULL THEN 1 ELSE 0 END)
          FROM lab_results) AS n_params,
       (SELECT count(DISTINCT network_code) + max(CASE WHEN network_code IS NULL THEN 1 ELSE 0 END)
          FROM lab_results) AS n_networks,
       (SELECT count(*) FROM codes) AS n_sites,
       (SELECT count(*) FROM codes WHERE station_code IN (SELECT station_code FROM reg))
         AS n_known_sites,
       (SELECT count(*) FROM codes WHERE station_code NOT IN (SELECT station_code FROM reg)
          OR station_code IS NULL) AS n_unknown_sites,
       (SELECT min(sample_date) FROM lab_results) AS first_date,
       (SELECT max(sample_date) FROM lab_results) AS last_date
"""

# Rows per combination of null flags.
MISSING_PATTERNS_SQL = """
SELECT sample_code IS NULL AS sample_code_null, result IS NULL AS result_null,
       remark_code IS NULL AS remark_code_null, loq IS NULL AS loq_null,
       network_code IS NULL AS network_code_null, medium_code IS NULL AS medium_code_null,
       count(*) AS n_rows
FROM lab_results GROUP BY ALL
"""

# Count, nulls, min, quartiles, mean and max per numeric column.
COLUMN_PROFILE_SQL = """
WITH v AS (
  SELECT 'result' AS column_name, result AS value FROM lab_results
  UNION ALL SELECT 'loq', loq FROM lab_results
  UNION ALL SELECT 'remark_code', CAST(remark_code AS DOUBLE) FROM lab_results)
SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_null, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, avg(value) AS mean, max(value) AS max
FROM v GROUP BY column_name
"""

# 30-bin equal-width histogram per parameter and year.
HISTOGRAM_SQL = """
WITH v AS (SELECT param_code, year(sample_date) AS year, result FROM lab_results
           WHERE result IS NOT NULL),
b AS (SELECT param_code, year, min(result) AS lo, max(result) AS hi FROM v GROUP BY ALL),
j AS (SELECT v.param_code, v.year, lo, (hi - lo) / 30.0 AS w,
             CASE WHEN hi = lo THEN 1
                  ELSE least(CAST(floor((result - lo) / ((hi - lo) / 30.0)) AS BIGINT) + 1, 30)
             END AS bin
      FROM v JOIN b USING (param_code, year))
SELECT param_code, year, CAST(bin AS INTEGER) AS bin, any_value(lo) + (bin - 1) * any_value(w)
       AS lower, any_value(lo) + bin * any_value(w) AS upper, count(*) AS n
FROM j GROUP BY param_code, year, bin
"""

# Stored and delivered analyses per sample year.
STORE_COMPARISON_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY sample_date, sample_code, result, remark_code, param_code, network_code,
                                 station_code, support_code, fraction_code, unit_code
                               ORDER BY received_at, loq NULLS LAST) AS a,
         row_number() OVER (PARTITION BY sample_date, sample_code, result, remark_code, param_code, network_code,
                              station_code, support_code, fraction_code, unit_code
                            ORDER BY received_at DESC NULLS LAST, loq NULLS LAST) AS z,
         CASE WHEN loq IS NOT NULL THEN loq WHEN remark_code IS NULL THEN NULL
              WHEN remark_code = 1 THEN 0.0 ELSE result END AS filled
  FROM lab_results WHERE result IS NOT NULL),
s AS (SELECT * FROM k WHERE a = 1),
d AS (SELECT * FROM k WHERE z = 1),
j AS (SELECT year(d.sample_date) AS year, s.received_at < TIMESTAMP '2021-01-01' AS stored,
             s.filled IS NOT DISTINCT FROM d.filled AS same
      FROM d JOIN s ON s.sample_date IS NOT DISTINCT FROM d.sample_date AND s.sample_code IS NOT DISTINCT FROM d.sample_code
       AND s.result = d.result AND s.remark_code IS NOT DISTINCT FROM d.remark_code
       AND s.param_code IS NOT DISTINCT FROM d.param_code AND s.network_code IS NOT DISTINCT FROM d.network_code
       AND s.station_code IS NOT DISTINCT FROM d.station_code AND s.support_code IS NOT DISTINCT FROM d.support_code
       AND s.fraction_code IS NOT DISTINCT FROM d.fraction_code AND s.unit_code IS NOT DISTINCT FROM d.unit_code)
SELECT year, count(*) FILTER (stored) AS n_stored, count(*) AS n_delivered, count(*) FILTER (stored AND same) AS n_equal,
       count(*) FILTER (stored AND NOT same) AS n_revised, count(*) FILTER (NOT stored) AS n_new,
       count(*) FILTER (NOT stored OR NOT same) = 0 AS up_to_date
FROM j GROUP BY year
"""
