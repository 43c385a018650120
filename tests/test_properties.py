"""Jobs without a SQL statement, checked against brute force, laws and round trips."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos.functions.projection import lambert93_to_wgs84, wgs84_to_lambert93, with_lambert93
from limnos.operators.spatial import spatial_join
from limnos.plans import lab, sites
from limnos.sources.tables import Tables


def _kendall_brute(values):
    n = len(values)
    s = sum(np.sign(values[j] - values[i]) for i in range(n) for j in range(i + 1, n))
    _, counts = np.unique(values, return_counts=True)
    t = sum(c * (c - 1) / 2 for c in counts)
    u = sum(c * (c - 1) * (2 * c + 5) for c in counts)
    n0 = n * (n - 1) / 2
    if n < 5:
        return int(s), 0.0, None, "Pas assez de données"
    if len(counts) == 1:
        return int(s), None, None, "NS"
    var = (n * (n - 1) * (2 * n + 5) - u) / 18
    z = max(abs(s) - 1, 0) / math.sqrt(var)
    p = 2 * (1 - 0.5 * (1 + math.erf(z / math.sqrt(2))))
    verdict = "NS" if p > 0.05 else ("+" if s > 0 else "-")
    return int(s), s / math.sqrt(n0 * (n0 - t)), p, verdict


def test_lambert93_round_trip_and_origin(spark):
    df = spark.createDataFrame([(700000.0, 6600000.0), (150000.0, 6800000.0),
                                (1050000.0, 6150000.0)], "x double, y double")
    lon, lat = lambert93_to_wgs84("x", "y")
    geo = df.select("x", "y", lon.alias("lon"), lat.alias("lat"))
    fx, fy = wgs84_to_lambert93("lon", "lat")
    back = geo.select("x", "y", "lon", "lat", fx.alias("fx"), fy.alias("fy")).collect()
    assert abs(back[0].lon - 3.0) < 1e-9 and abs(back[0].lat - 46.5) < 1e-9
    for r in back:
        assert abs(r.fx - r.x) < 1e-3 and abs(r.fy - r.y) < 1e-3


def test_mixed_reprojection(spark):
    base = spark.createDataFrame([(652000.0, 6862000.0)], "x double, y double")
    lon, lat = lambert93_to_wgs84("x", "y")
    geo = base.select(lon.alias("lon"), lat.alias("lat")).collect()[0]
    rows = [(1, 652000.0, 6862000.0, 2154), (2, geo.lon, geo.lat, 4326),
            (3, 600000.0, 2428000.0, 27572), (4, 1.0, 2.0, 3857), (5, 1.0, 2.0, None)]
    df = spark.createDataFrame(rows, "id int, x double, y double, srid int")
    out = {r.id: r for r in with_lambert93(df, "x", "y", "srid").collect()}
    assert out[1].x_l93 == 652000.0 and out[1].y_l93 == 6862000.0
    assert abs(out[2].x_l93 - 652000.0) < 1e-3 and abs(out[2].y_l93 - 6862000.0) < 1e-3
    # a point of the Paris meridian in Lambert II extended lands near Paris in Lambert-93
    assert 640000 < out[3].x_l93 < 660000 and 6850000 < out[3].y_l93 < 6875000
    assert out[4].x_l93 is None and out[5].y_l93 is None


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1},
            {"x": x0, "y": y0}]


def test_spatial_join_holes_edges_and_parts(spark):
    schema = T.StructType([
        T.StructField("territory_id", T.LongType()), T.StructField("territory_type", T.StringType()),
        T.StructField("territory_code", T.StringType()),
        T.StructField("polygons", T.ArrayType(T.ArrayType(T.ArrayType(T.StructType([
            T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])))))])
    terr = spark.createDataFrame([
        (1, "departement", "A", [[_square(0, 0, 100, 100), _square(40, 40, 60, 60)]]),
        (2, "departement", "B", [[_square(100, 0, 200, 100)], [_square(500, 500, 520, 520)]]),
        (3, "sage", "H", [[_square(40, 40, 60, 60)]]),
    ], schema)
    pts = spark.createDataFrame([
        (1, 10.0, 10.0), (2, 50.0, 50.0), (3, 100.0, 50.0), (4, 40.0, 50.0), (5, 510.0, 510.0),
        (6, 300.0, 300.0), (7, None, 5.0), (8, 0.0, 0.0)], "pid int, x double, y double")
    got = sorted((r.pid, r.territory_code) for r in
                 spatial_join(pts, terr, "x", "y", ["pid"], cell=30.0).collect())
    want = sorted([(1, "A"), (2, "H"), (3, "A"), (3, "B"), (4, "A"), (4, "H"), (5, "B"), (8, "A")])
    assert got == want
    brute = spatial_join(pts, terr, "x", "y", ["pid"], cell=1000.0).collect()
    assert sorted((r.pid, r.territory_code) for r in brute) == want


def test_bridge_is_independent_of_cell_size(spark, sf001):
    from limnos.operators.spatial import build_territory_bridge
    t = Tables(spark, sf001)
    located = sites.located(t.stations).select("station_id", "coord_x", "coord_y")
    a = {tuple(r) for r in build_territory_bridge(located, t.territories)
         .select("station_id", "territory_id").collect()}
    from limnos.operators.spatial import spatial_join as sj
    b = {tuple(r) for r in sj(located, t.territories, "coord_x", "coord_y", ["station_id"],
                              cell=1e7).select("station_id", "territory_id").collect()}
    assert a == b and len(a) > 0


def test_q90_approx_within_rank_bounds(spark, sf001):
    exact = {(r.station_code, r.param_code, r.year): r for r in lab.run_q90_series(spark, sf001)
             .collect()}
    approx = lab.run_q90_series_approx(spark, sf001).collect()
    std = lab.dedupe_analyses(spark.read.parquet(f"{sf001}/lab_results.parquet")).select(
        "station_code", "param_code", F.year("sample_date").alias("year"), "result").toPandas()
    groups = {k: np.sort(g["result"].to_numpy())
              for k, g in std.groupby(["station_code", "param_code", "year"])}
    assert len(approx) == len(exact)
    for r in approx:
        vals = groups[(r.station_code, r.param_code, r.year)]
        n = len(vals)
        lo = vals[max(1, math.ceil(0.89 * n)) - 1]
        hi = vals[min(n, math.floor(0.91 * n) + 1) - 1]
        assert r.n == n and lo - 1e-9 <= r.p90 <= hi + 1e-9


def test_distinct_samples_approx_close(spark, sf001):
    approx = lab.run_distinct_samples_approx(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/lab_results.parquet").filter("sample_code IS NOT NULL")
    exact = {(r.network_code, r.year): r.n for r in raw.groupBy(
        "network_code", F.year("sample_date").alias("year")).agg(
        F.count_distinct("sample_code").alias("n")).collect()}
    for r in approx:
        e = exact[(r.network_code, r.year)]
        if e < 100:
            assert r.n_samples_approx == e
        else:
            assert abs(r.n_samples_approx - e) <= 0.05 * e
