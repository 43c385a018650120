"""Data-quality audits of a delivery: summaries, null patterns, failed lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.operators.aggregates import count_distinct_with_null, selected_quantiles


def load_summary(df: DataFrame, distinct_cols: Mapping[str, str], date_col: str,
                 site_col: str | None = None, sites: DataFrame | None = None,
                 site_key: str | None = None) -> DataFrame:
    """One-row summary: rows, distinct counts (null counts as a value), date span,
    and known/unknown sites against a register.

    Known and unknown sites are counted on the distinct site codes marked by a
    semi-join flag against the register, so both add up to the distinct count.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [count_distinct_with_null(c).alias(name) for name, c in distinct_cols.items()]
    aggs += [F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")]
    main = df.agg(*aggs)
    if site_col is None or sites is None:
        return main
    codes = df.select(site_col).distinct()
    reg = sites.select(F.col(site_key or site_col).alias("_code")).distinct() \
        .withColumn("_known", F.lit(True))
    flagged = codes.join(reg, codes[site_col] == reg["_code"], "left")
    known = flagged.agg(
        F.count_if(F.col("_known").isNotNull()).alias("n_known_sites"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown_sites"))
    return main.crossJoin(known)


def missing_patterns(df: DataFrame, cols: Sequence[str], suffix: str = "_null") -> DataFrame:
    """Rows per combination of null flags over ``cols``."""
    flags = [F.col(c).isNull().alias(f"{c}{suffix}") for c in cols]
    return df.select(*flags).groupBy(*[f"{c}{suffix}" for c in cols]) \
        .agg(F.count(F.lit(1)).alias("n_rows"))


def unresolved_report(df: DataFrame, dims: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Failed lookups per dimension: failing rows and the sorted distinct codes.

    ``dims`` maps a dimension name to ``(failed_condition, offending_code)``.  The
    code lists hold distinct codes of a dimension, which are bounded by that code
    list, not by the row count.  ``df`` is read once for all dimensions.
    """
    found = df.agg(*(expr for name, (failed, code) in dims.items() for expr in (
        F.count_if(F.coalesce(failed, F.lit(False))).alias(f"{name}_rows"),
        F.array_sort(F.collect_set(F.when(failed, code))).alias(f"{name}_codes"))))
    return found.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("dimension"), F.col(f"{name}_rows").alias("n_rows"), F.col(f"{name}_codes").alias("codes"))
        for name in dims))))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, nulls, min, exact quartiles, mean and max per numeric column.

    Columns are stacked into ``(column_name, value)`` rows so one aggregation and
    one quantile pass serve every column.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("_s")).select("_s.*")
    basic = stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("value").alias("min"), F.avg("value").alias("mean"),
        F.max("value").alias("max"))
    q = selected_quantiles(stacked, ["column_name"], "value",
                           {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    return basic.join(q, "column_name", "left").select(
        "column_name", "n_rows", "n_null", "min", "q1", "median", "q3", "mean", "max")
