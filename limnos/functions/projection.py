"""Map projections as column arithmetic, so reprojection runs in generated code.

Three systems occur in the deliveries:

* EPSG 2154, Lambert-93: conformal conic on GRS80, standard parallels 44 and 49 N,
  origin 46.5 N 3 E, false origin (700000, 6600000).
* EPSG 4326, WGS84 longitude/latitude in degrees (RGF93 and WGS84 agree to well
  under a metre, so no datum shift is applied between them).
* EPSG 27572, NTF Lambert II extended: conformal conic on Clarke 1880 (IGN),
  converted to RGF93 with the standard three-parameter geocentric shift.

Formulas follow Snyder, *Map Projections: A Working Manual* (USGS 1987), and the
IGN geodesy notes for the NTF constants.  Latitude is recovered from the isometric
latitude by a fixed number of fixed-point steps written with ``atanh`` so each step
references the previous one once and the expression tree stays linear.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.functions.scalars import _col

# GRS80 ellipsoid.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
GRS80_E2 = 2 * GRS80_F - GRS80_F ** 2
GRS80_E = math.sqrt(GRS80_E2)

# Lambert-93 defining parameters.
L93_LAT1, L93_LAT2, L93_LAT0, L93_LON0 = 44.0, 49.0, 46.5, 3.0
L93_X0, L93_Y0 = 700000.0, 6600000.0

# NTF Lambert II extended: Clarke 1880 (IGN) ellipsoid and the IGN projection
# constants (exponent n, constant c, pole coordinates xs, ys), central meridian
# of Paris in degrees east of Greenwich.
NTF_A = 6378249.2
NTF_B = 6356515.0
NTF_E2 = (NTF_A ** 2 - NTF_B ** 2) / NTF_A ** 2
NTF_E = math.sqrt(NTF_E2)
LII_N = 0.7289686274
LII_C = 11745793.39
LII_XS = 600000.0
LII_YS = 8199695.768
PARIS_LON = 2.0 + 20.0 / 60.0 + 14.025 / 3600.0
# NTF -> WGS84/RGF93 geocentric translation in metres.
NTF_TO_RGF93 = (-168.0, -60.0, 320.0)

LATITUDE_STEPS = 7


def _iso_t(phi: float, e: float) -> float:
    s = math.sin(phi)
    return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)


def _m(phi: float, e: float) -> float:
    return math.cos(phi) / math.sqrt(1 - e * e * math.sin(phi) ** 2)


def _lcc_constants():
    p1, p2, p0 = (math.radians(v) for v in (L93_LAT1, L93_LAT2, L93_LAT0))
    m1, m2 = _m(p1, GRS80_E), _m(p2, GRS80_E)
    t1, t2, t0 = (_iso_t(p, GRS80_E) for p in (p1, p2, p0))
    n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
    big_f = m1 / (n * t1 ** n)
    rho0 = GRS80_A * big_f * t0 ** n
    return n, big_f, rho0


L93_N, L93_F, L93_RHO0 = _lcc_constants()


def _latitude_from_isometric(iso: Column, e: float) -> Column:
    """Geodetic latitude (radians) from isometric latitude ``iso``."""
    phi = F.lit(2.0) * F.atan(F.exp(iso)) - F.lit(math.pi / 2)
    for _ in range(LATITUDE_STEPS):
        phi = (F.lit(2.0) * F.atan(F.exp(iso + F.lit(e) * F.atanh(F.lit(e) * F.sin(phi))))
               - F.lit(math.pi / 2))
    return phi


def _isometric(phi: Column, e: float) -> Column:
    """Isometric latitude of geodetic latitude ``phi`` (radians)."""
    return (F.ln(F.tan(F.lit(math.pi / 4) + phi / F.lit(2.0)))
            - F.lit(e) * F.atanh(F.lit(e) * F.sin(phi)))


def lambert93_from_radians(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Forward Lambert-93 from GRS80 longitude/latitude in radians."""
    rho = F.lit(GRS80_A * L93_F) * F.exp(F.lit(-L93_N) * _isometric(lat, GRS80_E))
    theta = F.lit(L93_N) * (lon - F.lit(math.radians(L93_LON0)))
    x = F.lit(L93_X0) + rho * F.sin(theta)
    y = F.lit(L93_Y0 + L93_RHO0) - rho * F.cos(theta)
    return x, y


def wgs84_to_lambert93(lon_deg: Column | str, lat_deg: Column | str) -> tuple[Column, Column]:
    """Lambert-93 metres from WGS84 degrees (x = longitude, y = latitude)."""
    return lambert93_from_radians(F.radians(_col(lon_deg)), F.radians(_col(lat_deg)))


def lambert93_to_wgs84(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """WGS84 longitude and latitude in degrees from Lambert-93 metres."""
    dx = _col(x) - F.lit(L93_X0)
    dy = F.lit(L93_RHO0) - (_col(y) - F.lit(L93_Y0))
    rho = F.sqrt(dx * dx + dy * dy)
    theta = F.atan2(dx, dy)
    lon = theta / F.lit(L93_N) + F.lit(math.radians(L93_LON0))
    iso = -F.ln(rho / F.lit(GRS80_A * L93_F)) / F.lit(L93_N)
    lat = _latitude_from_isometric(iso, GRS80_E)
    return F.degrees(lon), F.degrees(lat)


def with_lambert93_from_lambert2e(df: DataFrame, x: str, y: str, out_x: str, out_y: str
                                  ) -> DataFrame:
    """Add Lambert-93 metres converted from NTF Lambert II extended (EPSG 27572).

    Inverse Lambert II on Clarke 1880, geocentric shift to RGF93, forward
    Lambert-93.  Each stage is a named column: the geocentric steps reuse their
    inputs several times, and staging keeps the plan a chain of projections
    instead of a tree that copies every shared sub-expression.
    """
    tx, ty, tz = NTF_TO_RGF93
    b = GRS80_A * math.sqrt(1 - GRS80_E2)
    ep2 = (GRS80_A ** 2 - b ** 2) / b ** 2
    c = F.col
    out = df.withColumns({"_p_dx": c(x) - F.lit(LII_XS), "_p_dy": F.lit(LII_YS) - c(y)})
    out = out.withColumns({
        "_p_lon": F.lit(math.radians(PARIS_LON)) + F.atan2(c("_p_dx"), c("_p_dy")) / F.lit(LII_N),
        "_p_iso": -F.ln(F.sqrt(c("_p_dx") ** 2 + c("_p_dy") ** 2) / F.lit(LII_C)) / F.lit(LII_N)})
    out = out.withColumn("_p_lat", F.lit(2.0) * F.atan(F.exp(c("_p_iso"))) - F.lit(math.pi / 2))
    for _ in range(LATITUDE_STEPS):
        out = out.withColumn("_p_lat", F.lit(2.0) * F.atan(F.exp(
            c("_p_iso") + F.lit(NTF_E) * F.atanh(F.lit(NTF_E) * F.sin(c("_p_lat")))))
            - F.lit(math.pi / 2))
    out = out.withColumn("_p_n", F.lit(NTF_A) / F.sqrt(
        F.lit(1.0) - F.lit(NTF_E2) * F.sin(c("_p_lat")) ** 2))
    out = out.withColumns({
        "_p_gx": c("_p_n") * F.cos(c("_p_lat")) * F.cos(c("_p_lon")) + F.lit(tx),
        "_p_gy": c("_p_n") * F.cos(c("_p_lat")) * F.sin(c("_p_lon")) + F.lit(ty),
        "_p_gz": c("_p_n") * F.lit(1.0 - NTF_E2) * F.sin(c("_p_lat")) + F.lit(tz)})
    out = out.withColumn("_p_p", F.sqrt(c("_p_gx") ** 2 + c("_p_gy") ** 2))
    out = out.withColumn("_p_th", F.atan2(c("_p_gz") * F.lit(GRS80_A), c("_p_p") * F.lit(b)))
    out = out.withColumns({
        "_p_lat2": F.atan2(c("_p_gz") + F.lit(ep2 * b) * F.sin(c("_p_th")) ** 3,
                           c("_p_p") - F.lit(GRS80_E2 * GRS80_A) * F.cos(c("_p_th")) ** 3),
        "_p_lon2": F.atan2(c("_p_gy"), c("_p_gx"))})
    out = out.withColumns({
        "_p_rho": F.lit(GRS80_A * L93_F) * F.exp(F.lit(-L93_N) * _isometric(c("_p_lat2"),
                                                                           GRS80_E)),
        "_p_theta": F.lit(L93_N) * (c("_p_lon2") - F.lit(math.radians(L93_LON0)))})
    out = out.withColumns({out_x: F.lit(L93_X0) + c("_p_rho") * F.sin(c("_p_theta")),
                           out_y: F.lit(L93_Y0 + L93_RHO0) - c("_p_rho") * F.cos(c("_p_theta"))})
    return out.drop(*[n for n in out.columns if n.startswith("_p_")])


def with_lambert93(df: DataFrame, x: str, y: str, srid: str, out_x: str = "x_l93",
                  out_y: str = "y_l93") -> DataFrame:
    """Per-row reprojection to Lambert-93 from the row's own EPSG code.

    2154 is returned unchanged, 4326 is projected, 27572 is datum-shifted; any
    other or null code gives null coordinates.
    """
    x4326, y4326 = wgs84_to_lambert93(x, y)
    out = with_lambert93_from_lambert2e(df, x, y, "_q_x27572", "_q_y27572")
    out = out.withColumns({"_q_x4326": x4326, "_q_y4326": y4326})
    code = F.col(srid)
    out = out.withColumns({
        out_x: F.when(code == 2154, F.col(x)).when(code == 4326, F.col("_q_x4326"))
        .when(code == 27572, F.col("_q_x27572")),
        out_y: F.when(code == 2154, F.col(y)).when(code == 4326, F.col("_q_y4326"))
        .when(code == 27572, F.col("_q_y27572"))})
    return out.drop("_q_x27572", "_q_y27572", "_q_x4326", "_q_y4326")
