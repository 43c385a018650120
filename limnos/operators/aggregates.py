"""Grouped aggregations: counts, exact quantiles, seasonal rollups, histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnos.operators.ranks import with_rank

#: Quantile sketches misplace a value by at most one part in so many.
SKETCH_ACCURACY = 1000


def count_distinct_with_null(c: Column | str) -> Column:
    """Exact distinct count where a null counts as one value (R ``n_distinct``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.count_distinct(F.struct(c))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Mapping[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``1 + p (n - 1)``.

    Values are first reduced to ``(keys, value, count)`` with a map-side combine,
    so a heavily repeated group carries one row per distinct value, not per input
    row.  A running count over the distinct values (window sorted within each
    group, spilling to disk when large) gives each value's rank span; each
    quantile then reads the two bracketing values.  Nulls are ignored.
    Output: ``keys``, ``n`` and one column per entry of ``probs``.  One task sorts the
    distinct values of a group; ``selected_quantiles`` is for few, large groups.
    """
    vc = _value_counts(df, keys, value)
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    ranked = vc.withColumns({"_cum": F.sum("_c").over(w_run), "_n": F.sum("_c").over(w_all)})
    return _read_quantiles(ranked, keys, value, probs)


def _value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows for each distinct value of a group, as ``_c``."""
    return (df.filter(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")))


def _positions(p: float) -> tuple[Column, Column, Column]:
    """Places of the two values around quantile ``p`` of ``_n`` values, and how far it lies between them."""
    h = F.lit(1.0) + F.lit(p) * (F.col("_n") - 1)
    lo = F.floor(h)
    return lo, F.least(lo + 1, F.col("_n")), h - lo


def _read_quantiles(ranked: DataFrame, keys: Sequence[str], value: str,
                    probs: Mapping[str, float]) -> DataFrame:
    """Quantiles from values with ``_cum``, the number of values up to each, and ``_n``, that of all."""
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        lo, hi, between = _positions(p)
        aggs += [F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias(f"_{name}_hi"),
                 F.first(between).alias(f"_{name}_f")]
    out = ranked.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("n").cast("long").alias("n")]
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        cols.append((lo + frac * (hi - lo)).alias(name))
    return out.select(*cols)


def _match(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where null equals null; of the two copies of the keys, the left one stays."""
    right = right.withColumnsRenamed({k: f"_m_{k}" for k in keys})
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_m_{k}")) for k in keys))
    return left.join(right, same, how).drop(*(f"_m_{k}" for k in keys))


def selected_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                       probs: Mapping[str, float]) -> DataFrame:
    """The same as ``exact_quantiles``, for groups that no single task should sort.

    A quantile sketch gives each group a few cut points close around the wanted places.  The
    values between two cut points are counted, which tells exactly between which of them each
    wanted place lies; only the values there are ranked.  They are about ``4 / SKETCH_ACCURACY``
    of a group.  A poor sketch makes that more, never the result wrong.
    """
    near = 2.0 / SKETCH_ACCURACY
    shares = sorted({min(1.0, max(0.0, p + side)) for p in probs.values() for side in (-near, near)})
    cuts = (df.filter(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.percentile_approx(value, shares, SKETCH_ACCURACY).alias("_cuts")))
    placed = _match(_value_counts(df, keys, value), cuts, keys).withColumn(
        "_part", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))).drop("_cuts")
    by_part = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    parts = placed.groupBy(*keys, "_part").agg(F.sum("_c").alias("_in")).withColumns({
        "_upto": F.sum("_in").over(by_part), "_n": F.sum("_in").over(Window.partitionBy(*keys))})
    before = F.col("_upto") - F.col("_in")
    wanted = reduce(or_, ((before < place) & (place <= F.col("_upto"))
                          for p in probs.values() for place in _positions(p)[:2]))
    found = parts.where(wanted).select(*keys, "_part", before.alias("_before"), "_n")
    within = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = _match(placed, found, [*keys, "_part"]).withColumn("_cum", F.col("_before") + F.sum("_c").over(within))
    return _read_quantiles(ranked, keys, value, probs)


def season_rollup(df: DataFrame, keys: Sequence[str], month_col: str, value: str,
                  seasons: Mapping[str, Sequence[int] | None]) -> DataFrame:
    """Count, sum, max and mean per group for overlapping seasons in one pass.

    Each row is tagged with every season containing its month (``None`` means all
    months), exploded, and aggregated once, instead of one scan per season.
    Groups with at least one row appear even when every value is null
    (count 0, total 0, max null, mean null).
    """
    tags = []
    for name, months in seasons.items():
        cond = F.lit(True) if months is None else F.col(month_col).isin(list(months))
        tags.append(F.when(cond, F.lit(name)))
    tagged = df.withColumn("season", F.explode(F.filter(F.array(*tags), lambda s: s.isNotNull())))
    n = F.count(value)
    return (tagged.groupBy(*keys, "season")
            .agg(n.alias("n_months"),
                 F.coalesce(F.sum(value), F.lit(0.0)).alias("total_area"),
                 F.max(value).alias("max_area"))
            .withColumn("mean_area", F.when(F.col("n_months") > 0,
                                            F.col("total_area") / F.col("n_months"))))


def mean_per_year(df: DataFrame, keys: Sequence[str], year: str, value: str) -> DataFrame:
    """Total of non-null values divided by the number of distinct years with a value."""
    v = df.filter(F.col(value).isNotNull())
    return (v.groupBy(*keys)
            .agg(F.sum(value).alias("total_area"),
                 F.count_distinct(year).alias("n_years"))
            .withColumn("mean_per_year", F.col("total_area") / F.col("n_years")))


def key_batches(df: DataFrame, col: str, batch_size: int) -> DataFrame:
    """Sorted distinct codes cut into batches of ``batch_size`` joined by commas.

    Codes are ranked by many tasks; batches are then formed by an ordinary
    aggregation, so no batch is larger than ``batch_size`` codes.
    """
    pos = with_rank(df.select(col).distinct(), "_pos", col)
    batched = pos.withColumn("batch", (F.floor((F.col("_pos") - 1) / batch_size) + 1).cast("int"))
    return (batched.groupBy("batch")
            .agg(F.array_sort(F.collect_list(F.struct("_pos", col))).alias("_codes"))
            .select("batch",
                    F.array_join(F.transform("_codes", lambda s: s[col]), ",").alias("codes"),
                    F.size("_codes").alias("n_codes")))


def histogram(df: DataFrame, keys: Sequence[str], value: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram table per group; the maximum falls in the last bin."""
    v = df.filter(F.col(value).isNotNull())
    bounds = v.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    j = v.join(bounds, list(keys), "inner")
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col(value) - F.col("_lo")) / w) + 1
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)) \
        .otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counted = (j.withColumns({"bin": b, "_w": w})
               .groupBy(*keys, "bin")
               .agg(F.count(F.lit(1)).alias("n"), F.first("_lo").alias("_lo"),
                    F.first("_w").alias("_w")))
    return counted.select(*keys, "bin",
                          (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                          (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
                          "n")


def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group.

    The whisker pass joins the per-group fences (one row per group) back to the
    values and aggregates again; no group is collected.
    """
    q = selected_quantiles(df, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select(*keys, (F.col("q1") - 1.5 * F.col("iqr")).alias("_lf"),
                      (F.col("q3") + 1.5 * F.col("iqr")).alias("_uf"))
    v = df.filter(F.col(value).isNotNull()).join(fences, list(keys), "inner")
    x = F.col(value)
    wh = v.groupBy(*keys).agg(
        F.min(F.when(x >= F.col("_lf"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_uf"), x)).alias("upper_whisker"),
        F.count_if((x < F.col("_lf")) | (x > F.col("_uf"))).alias("n_outliers"))
    return q.join(wh, list(keys), "inner").select(
        *keys, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.col("n_outliers").cast("long").alias("n_outliers"))
