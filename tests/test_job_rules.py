"""Rules of the jobs, on small made-up tables whose results can be worked out by hand."""

import datetime as dt
import os

import pytest

from limnos.operators.aggregates import exact_quantiles, selected_quantiles
from limnos.plans import algae, fish, hydrobiology, nitrate, sites


def square(left, low, right, high):
    corners = [(left, low), (right, low), (right, high), (left, high), (left, low)]
    return [{"x": float(x), "y": float(y)} for x, y in corners]


#: Two departements side by side, the first with a hole, and a region over both.
TERRITORIES = [
    {"territory_id": 1, "territory_type": "departement", "territory_code": "A",
     "polygons": [[square(0, 0, 100_000, 100_000), square(40_000, 40_000, 60_000, 60_000)]]},
    {"territory_id": 2, "territory_type": "departement", "territory_code": "B",
     "polygons": [[square(100_000, 0, 200_000, 100_000)]]},
    {"territory_id": 3, "territory_type": "region", "territory_code": "R",
     "polygons": [[square(-1000, -1000, 201_000, 101_000)]]},
]


def station(number, code, kind, x, y, srid=2154, **others):
    return {"station_id": number, "station_code": code, "station_kind": kind, "coord_x": float(x), "coord_y": float(y),
            "srid": srid, **others}


@pytest.fixture()
def deliver(spark, sf0001, scratch_dir):
    """Writes tables, given as lists of rows, with the columns that deliveries have; returns their folder."""
    def write(**tables):
        for name, rows in tables.items():
            schema = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).schema
            full = [tuple(row.get(field) for field in schema.names) for row in rows]
            spark.createDataFrame(full, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
        return scratch_dir
    return write


def rows(frame):
    """Rows in a fixed order, numbers rounded."""
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in frame.collect()), key=repr)


def expect(frame, *expected):
    assert rows(frame) == sorted(expected, key=repr)


def test_nitrate_reports(spark, deliver):
    day = dt.date
    sample = lambda code, on, value, param="1340": {
        "station_code": code, "sample_date": on, "result": value, "param_code": param, "remark_code": 1}
    folder = deliver(
        territories=TERRITORIES,
        stations=[station(1, "P1", "piezometer", 10_000, 10_000), station(2, "P2", "piezometer", 100_000, 50_000),
                  station(3, "P3", "piezometer", 3, 46, srid=4326), station(4, "P4", "piezometer", 50_000, 50_000),
                  station(5, "H1", "hydrobio", 20_000, 20_000), station(6, "P1", "piezometer", 500_000, 500_000)],
        lab_results=[sample("P1", day(2020, 1, 5), 40.0), sample("P1", day(2020, 1, 5), 70.0),
                     sample("P1", day(2020, 3, 1), 10.0), sample("P1", day(2020, 3, 1), 10.0),
                     sample("P1", day(2021, 2, 1), 8.0), sample("P1", day(2021, 2, 2), None),
                     sample("P1", day(2021, 2, 3), 99.0, "1301"), sample("P2", day(2020, 5, 5), 50.0),
                     *(sample(code, day(2020, 6, 1), 5.0) for code in ("P3", "P4", "H1"))])
    loaded = nitrate.run_nitrate_load(spark, folder)
    expect(loaded, ("P1", 1, day(2020, 1, 5), 40.0, 1, "A"), ("P1", 1, day(2020, 1, 5), 70.0, 1, "A"),
           ("P1", 1, day(2020, 3, 1), 10.0, 1, "A"), ("P1", 1, day(2021, 2, 1), 8.0, 1, "A"),
           ("P2", 2, day(2020, 5, 5), 50.0, 1, "A"), ("P2", 2, day(2020, 5, 5), 50.0, 1, "B"))
    expect(nitrate.run_yearly_sample_counts(spark, folder), (2020, 3, 2), (2021, 1, 1))
    expect(nitrate.run_annual_stats(spark, folder), ("P1", 2020, 10.0, 55.0, 32.5, 2, 1), ("P1", 2021, 8.0, 8.0, 8.0, 1, 0),
           ("P2", 2020, 50.0, 50.0, 50.0, 1, 0))
    expect(nitrate.run_status_counts(spark, folder), (2020, 2, 2, 1), (2021, 1, 1, 1))
    expect(nitrate.run_site_class(spark, folder), ("P1", 70.0, 4, "Médiocre"), ("P2", 50.0, 4, "Médiocre"))
    # reports from the loaded rows, where P2 stands twice, are the same
    for report, job in ((nitrate.yearly_sample_counts, nitrate.run_yearly_sample_counts), (nitrate.annual_stats, nitrate.run_annual_stats),
                        (nitrate.status_counts, nitrate.run_status_counts), (nitrate.site_class, nitrate.run_site_class)):
        assert rows(report(loaded)) == rows(job(spark, folder))
    assert {row[0] for row in rows(sites.run_outside_departements(spark, folder))} == {4, 6}


def test_hydrobiology_rules(spark, deliver):
    def result(site, on, index, value, quality="1", source="api", unit="n", x=1.0, y=1.0):
        return {"code_station_hydrobio": site, "date_prelevement": on, "code_indice": index, "resultat_indice": value,
                "code_qualification": quality, "source": source, "unite_indice": unit, "code_support": "4",
                "libelle_support": f"support {index}", "libelle_indice": f"index {index}", "coordonnee_x": x, "coordonnee_y": y}

    band = lambda number, index, rank, low, high, valid=1: {
        "band_id": number, "param_code": index, "class_id": rank, "lower_bound": low, "upper_bound": high, "valid": valid}
    folder = deliver(
        territories=TERRITORIES, stations=[station(7, "01234567", "hydrobio", 10_000, 10_000)],
        quality_bands=[band(1, "5856", 1, 10.0, 20.0), band(2, "5856", 2, 5.0, 10.0), band(3, "5856", 5, 0.0, 20.0, valid=0),
                       band(4, "7036", 4, 0.0, 100.0)],
        bio_results=[result("1234567", "2019-05-01", "5856", 12.0), result("1234567", "2019-09-01", "5856", 6.0, "2"),
                     result("1234567", "2019-09-01", "7036", 50.0), result("1234567", "2020-05-01", "5856", 15.0),
                     result("1234567", "2020-06-01", "5856", -999.0), result("1234567", "2020-06-02", "5856", 25.0, unit="zz"),
                     result("1234567", "01/05/2019", "5856", 12.0, source="csv"),  # stored already
                     result("1234567", "02/05/2019", "5856", 12.0, "3", source="csv"),
                     result("1234567", "02/05/2019", "5856", 12.0, "1", source="csv"),
                     result("99", "2019-05-01", "9999", 1.0, x=700_001.0, y=0.0),
                     result("99", "2019-05-02", "9999", 1.0, x=700_000.0, y=6_600_000.0)])
    overall = "Classe - Qualité biologique Globale"
    series = {("Classe - support 5856", 2019): 2.0, ("Indice - index 5856 - 5856", 2019): 10.8,
              ("Qualification - index 5856 - 5856", 2019): 3.0, ("Classe - support 7036", 2019): 4.0,
              ("Indice - index 7036 - 7036", 2019): 50.0, ("Qualification - index 7036 - 7036", 2019): 1.0, (overall, 2019): 4.0,
              ("Classe - support 5856", 2020): 1.0, ("Indice - index 5856 - 5856", 2020): 15.0,
              ("Qualification - index 5856 - 5856", 2020): 1.0, (overall, 2020): 1.0}
    expect(hydrobiology.run_territory_series(spark, folder), *(
        (kind, code, "01234567", year, name, value)
        for kind, code in (("departement", "A"), ("region", "R")) for (name, year), value in series.items()))
    wide = {row["series"]: row.asDict() for row in hydrobiology.run_series_export(spark, folder).collect()}
    assert set(wide) == {name for name, _ in series}
    for name, row in wide.items():
        assert {y: round(row[f"y{y}"], 6) for y in range(2005, 2025) if row[f"y{y}"] is not None} == {
            year: value for (own, year), value in series.items() if own == name}
    expect(hydrobiology.run_unresolved_codes(spark, folder), ("site", 2, ["00000099"]), ("unit", 1, ["zz"]), ("class", 1, ["5856"]))
    expect(hydrobiology.run_site_registration(spark, folder), (
        8, "00000099", 700_000.0, 6_600_000.0, 3.0, 46.5, 2154, "bio_results", dt.date(2025, 1, 15)))
    expect(hydrobiology.run_append_new(spark, folder), (7, "01234567", dt.date(2019, 5, 2), "5856", "4", 12.0, 214, 1, 1))


def test_fish_rules(spark, deliver):
    def operation(number, site, year, on, index, x=10_000.0, y=10_000.0, system="2154"):
        return {"ope_id": number, "sta_code": site, "annee": year, "ope_date": on, "ipr": index, "ner": index and index / 10,
                "pop_coordonnees_x": x, "pop_coordonnees_y": y, "typ_code_epsg": system}

    catch = lambda number, species, count, lot: {"ope_id": number, "esp_code_alternatif": species, "lop_effectif": count,
                                                 "pas_numero": lot, "tyl_libelle": "N"}
    epsg = dict(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "fish_operations.parquet")).dtypes)["typ_code_epsg"]
    system = str if epsg == "string" else int
    when = dt.datetime(2020, 6, 1)
    band = lambda rank, low, high, label: {"band_id": rank, "param_code": "IPR", "class_id": rank, "class_label": label,
                                           "lower_bound": low, "upper_bound": high, "valid": 1}
    folder = deliver(
        territories=TERRITORIES,
        stations=[station(1, "F1", "fish", 10_000, 10_000, river_type="B5"), station(2, "F2", "fish", 900_000, 900_000)],
        quality_bands=[band(1, -1.0, 5.0, "Excellent"), band(2, 5.0, 16.0, "Bon")],
        fish_operations=[operation(1, "F1", 2019, when, 5.0, system=system(2154)), operation(2, "F1", None, when, 8.0, system=system(2154)),
                         operation(3, "F2", 2020, when, None, 100_000.0, 50_000.0, system(2154)),
                         operation(4, "F2", 2020, when, None, system=system(9999))],
        fish_species=[{"species_code": "VAR", "latin_name": "Phoxinus", "common_name": "Vairon", "taxref_id": 6, "red_list_regional": "LC",
                       **{f"inf{k}": 10.0 ** (k - 1) for k in range(1, 6)}, "expected": [{"river_type": "B5", "abundance": "0,5"}]}],
        fish_catches=[catch(1, "VAN", 3, 1), catch(1, "VAN", 3, 1), catch(1, "VAR", 2, 1), catch(3, "ABC", None, 1), catch(3, "VAR", 4, 1)])
    expect(fish.run_points_in_region(spark, folder), (1, "F1", "A"), (2, "F1", "A"), (3, "F2", "A"), (3, "F2", "B"))
    around = (("departement", "A"), ("region", "R"))
    values = {2019: {"Note IPR": "5", "ClasseIPR": "Très bon", "valeur_ner": "0.5", "classe_ner": "Très bon"},
              2020: {"Note IPR": "8", "ClasseIPR": "Bon", "valeur_ner": "0.8", "classe_ner": "Bon"}}
    expect(fish.run_indicator_load(spark, folder), *(
        (*where, "F1", year, name, value) for where in around for year, own in values.items() for name, value in own.items()))
    expect(fish.run_biennial_mean(spark, folder), *(
        (*where, "F1", name, "2019-2020", mean) for where in around for name, mean in (("Note IPR", 6.5), ("valeur_ner", 0.65))))
    known = (6, "Phoxinus", "Vairon", "LC")
    expect(fish.run_atlas(spark, folder), *((1, "F1", 2019, "VAR", 5, *known, *where) for where in around),
           (3, "F2", 2020, "VAR", 4, *known, None, None), (3, "F2", 2020, "ABC", None, None, None, None, None, None, None))
    structure = fish.run_population_structure(spark, folder).select(
        "territory_type", "territory_code", "ope_id", "sta_code", "year", "species_code", "effectif", "river_type", "expected_class")
    expect(structure, *((*where, 1, "F1", 2019, *own) for where in around
                        for own in (("VAN", 3, "B5", None), ("VAR", 2, "B5", "P"))))


def test_algae_rules(spark, deliver):
    folder = deliver(
        algae_monthly=[{"nom_du_site": " X ", "num_geo": "G1", "nature_site": "sable", "sites_plav": " Oui", "sf_2019_04": 1.0,
                        "sf_2019_05": 3.0, "sf_2019_08": -999.0, "sf_2020_04": 5.0},
                       {"nom_du_site": "Y", "num_geo": "G2", "nature_site": "sable", "sites_plav": "non", "sf_2019_04": 0.0}],
        stations=[station(5, "G1", "algae", 1, 2), station(6, "G1", "algae", 3, 4), station(7, "G2", "algae", 5, 6),
                  station(8, "G3", "algae", 7, 8)])
    whole, spring, late = "avril-octobre", "avril-mai", "aout-septembre"
    running = [r for r in rows(algae.run_expanding_means(spark, folder)) if r[0] == "G1"]
    assert running == sorted([("G1", "X", season, *own) for season in (whole, spring) for own in (
        (2019, "2019-2019", 4.0, 2.0, 3.0, 2019, 2), (2020, "2019-2020", 4.5, 3.5, 4.0, 2019, 2))]
        + [("G1", "X", late, 2019, "2019-2019", 0.0, 0.0, 0.0, 2019, 0)], key=repr)
    expected = {("Surface", "2019_04"): 1.0, ("Surface", "2019_05"): 3.0, ("Surface", "2020_04"): 5.0}
    for season in ("avril octobre", "avril mai"):
        for name, yearly, overall in (("cumulée", (4.0, 5.0), (4.0, 4.5)), ("moyenne", (2.0, 5.0), (2.0, 3.5)),
                                      ("maximale", (3.0, 5.0), (3.0, 4.0))):
            expected |= {(f"Surface {name} annuelle ({season} - 2_inv)", str(2019 + k)): yearly[k] for k in (0, 1)}
            expected |= {(f"Surface {name} interannuelle ({season} - 2_inv)", f"2019-{2019 + k}"): overall[k] for k in (0, 1)}
    expected[("Surface cumulée annuelle (août septembre - 0_inv)", "2019")] = 0.0
    expected |= {(f"Surface {name} interannuelle (août septembre - 0_inv)", "2019-2019"): 0.0
                 for name in ("cumulée", "moyenne", "maximale")}
    assert {r[2:4]: r[4] for r in rows(algae.run_indicator_series(spark, folder)) if r[0] == "G1"} == expected
    expect(algae.run_site_flags(spark, folder), (5, "G1", True, True), (6, "G1", True, True), (7, "G2", False, False))
    expect(algae.run_year_extract(spark, folder), ("G1", "X", 4.0, 3.0, 1.0, 2.0, 2154))


def test_quantiles_of_large_groups_are_exact(spark):
    # many ties, an outlier, a group of one, a null key and a group without values
    made = [("a", float(k * k % 977)) for k in range(6000)] + [("a", 1e9)] + [("b", 3.0)] * 50 + [("c", 7.0), ("d", None)]
    made += [(None, float(k)) for k in range(2500)]
    frame = spark.createDataFrame(made, "name string, value double")
    shares = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}
    found = rows(selected_quantiles(frame, ["name"], "value", shares))
    assert found == rows(exact_quantiles(frame, ["name"], "value", shares)) and len(found) == 4
