"""Join operators: first registrations, keys found nowhere and class bands.

Broadcast hints are only placed on reference tables whose size is fixed by
definition (class bands, territory layers, species lists, small inline mappings).
Dimensions that grow with the data (the site register) are joined without a hint;
adaptive execution measures them at runtime and broadcasts them only when they
are under ``spark.sql.autoBroadcastJoinThreshold``, else it uses a sort-merge join
and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most places in a bitmap of keys: 4 MB.
KEY_MARKS = 1 << 25
#: Places for each key where their number is known.
PLACES_OF_KEY = 32


def first_registration(stations: DataFrame, code_col: str = "station_code",
                       attrs: Sequence[str] = (), kind: str | None = None,
                       id_col: str = "station_id") -> DataFrame:
    """One row per site code: the registration with the smallest id, with ``attrs``.

    The register holds some codes twice (re-registration under a new id); lookups
    resolve to the oldest registration.  ``min`` over a struct led by the id is a
    partial (map-side) aggregate, so the register is reduced before any shuffle.
    """
    if kind is not None:
        stations = stations.filter(F.col("station_kind") == kind)
    packed = F.min(F.struct(F.col(id_col), *[F.col(a) for a in attrs])).alias("_r")
    return (stations.groupBy(code_col).agg(packed)
            .select(code_col, F.col(f"_r.{id_col}").alias(id_col),
                    *[F.col(f"_r.{a}").alias(a) for a in attrs]))


def unknown_keys(df: DataFrame, dim: DataFrame, on: Sequence[str] | Mapping[str, str],
                 null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key occurs nowhere in ``dim`` (anti-join)."""
    pairs = list(on.items()) if isinstance(on, Mapping) else [(k, k) for k in on]
    d = dim.select(*[F.col(rk).alias(f"_k_{i}") for i, (_, rk) in enumerate(pairs)])
    cond = None
    for i, (lk, _) in enumerate(pairs):
        c = df[lk].eqNullSafe(d[f"_k_{i}"]) if null_safe else df[lk] == d[f"_k_{i}"]
        cond = c if cond is None else cond & c
    return df.join(d, cond, "left_anti")


def band_join_keyed(df: DataFrame, bands: DataFrame, key: str, value: str,
                    band_key: str = "param_code", lo: str = "lower_bound",
                    hi: str = "upper_bound", how: str = "inner",
                    valid_col: str | None = "valid") -> DataFrame:
    """Class band per key where ``lo <= value < hi``, on valid bands only.

    Bands are a fixed-size reference table and are broadcast; the equi-key plus the
    range condition make a broadcast hash join with a post-filter.
    """
    b = bands
    if valid_col:
        b = b.filter(F.col(valid_col) == 1)
    b = F.broadcast(b)
    cond = (df[key] == b[band_key]) & (b[lo] <= df[value]) & (df[value] < b[hi])
    return df.join(b, cond, how)


def _mark_likely(df: DataFrame, rows: DataFrame, key: Sequence[str], n_rows: int | None = None) -> DataFrame:
    """``df`` with ``_likely``: true wherever the key is among ``rows``, and seldom elsewhere.

    The keys of ``rows`` are marked in a bitmap, which every task gets.  It is smaller for few rows, where
    the caller knows their number.
    """
    places = KEY_MARKS if n_rows is None else min(KEY_MARKS, PLACES_OF_KEY * max(1, n_rows))

    def place(frame: DataFrame) -> Column:
        return F.pmod(F.xxhash64(*(frame[k].cast(rows.schema[k].dataType) for k in key)), F.lit(places)) + 1

    bit = F.bitmap_bit_position("_at")
    marks = rows.select(place(rows).alias("_at")).groupBy(F.bitmap_bucket_number("_at").alias("_bucket")).agg(
        F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = df.withColumn("_at", place(df))
    return (placed.join(F.broadcast(marks), F.bitmap_bucket_number("_at") == F.col("_bucket"), "left")
            .withColumn("_likely", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
            .select(*df.columns, "_likely"))


def likely_matches(df: DataFrame, rows: DataFrame, key: Sequence[str], n_rows: int | None = None) -> DataFrame:
    """Rows of ``df`` whose key is among ``rows``, and few others.

    Before a join that keeps few rows of a large table, this leaves out the rest where it is read,
    so it isn't shuffled.  ``n_rows``, the number of ``rows`` where it is known, keeps what is sent around small.
    """
    return _mark_likely(df, rows, key, n_rows).where("_likely").drop("_likely")


def without_keys(df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``rows``; only those that may be are shuffled."""
    marked = _mark_likely(df, rows, [key])
    return marked.where("NOT _likely").union(marked.where("_likely").join(rows, key, "left_anti").select(marked.columns)).drop("_likely")
