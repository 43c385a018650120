"""The stranding dashboard keeps values and sites that have no partner."""

from __future__ import annotations

from limnos.plans import algae, loads

SQUARE = [{"x": x, "y": y} for x, y in ((0.0, 0.0), (9.0, 0.0), (9.0, 9.0), (0.0, 9.0), (0.0, 0.0))]


def test_neither_side_is_lost(spark):
    sheet = spark.createDataFrame(
        [("G1", "Bay ", "Oui", 2.0), (None, "Nowhere", None, 3.0), ("G9", "Unregistered", "non", 4.0)],
        "num_geo string, nom_du_site string, sites_plav string, sf_2020_05 double")
    stations = spark.createDataFrame(
        [(7, "G1", "algae", "BAY", 5.0, 5.0, 2154), (3, "G1", "algae", "Bay", 5.0, 5.0, 2154), (4, "G2", "algae", "Cove", 50.0, 5.0, 2154),
         (5, "G9", "fish", "Not algae", 5.0, 5.0, 2154)],
        "station_id long, station_code string, station_kind string, label string, coord_x double, coord_y double, srid int")
    territories = spark.createDataFrame(
        [(1, "departement", "29", "F", [[SQUARE]]), (2, "sage", "S", "T", [[SQUARE]])],
        "territory_id long, territory_type string, territory_code string, territory_label string, "
        "polygons array<array<array<struct<x:double,y:double>>>>")
    rows = algae.dashboard(sheet, stations, territories).cache()
    cells = {(r["site_code"], r["site_label"], r["plav"], r["territory_code"], r["result"], r["unit"])
             for r in rows.where("series = 'Surface' OR series IS NULL").collect()}
    assert cells == {("G1", "Bay", True, "29", 2.0, "ha"), ("G1", "Bay", True, "S", 2.0, "ha"), (None, None, None, None, 3.0, "ha"),
                     ("G9", None, False, None, 4.0, "ha"), ("G2", "Cove", None, None, None, None)}
    values = algae.green_algae_load(sheet)
    assert rows.count() == values.count() + values.where("num_geo = 'G1'").count() + 1
    latest = algae.latest_interannual(rows)
    assert latest.count() and {r["period"] for r in latest.collect()} == {"2020-2020"}


def test_dashboard_of_delivered_tables(spark, sf0001):
    rows = loads.load_algae_dashboard(spark, sf0001)
    assert rows.columns == ["site_code", "site_label", "plav", "coord_x", "coord_y", "territory_type", "territory_code",
                            "territory_label", "series", "period", "result", "unit"] and rows.count()
