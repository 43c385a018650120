"""Whole loads: each job stores its facts, the tables and exports that go with them, and a load record.

Every job takes the folder of delivered tables and the ``warehouse`` folder that holds the stored
tables.  Run again on the same warehouse, it adds only what is new.  Without a warehouse it starts an
empty one below the session's checkpoint folder.  A job returns what this run stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from limnos.functions.projection import lambert93_to_wgs84
from limnos.operators.joins import unknown_keys
from limnos.plans import algae, bathing, fish, hydrobiology, invertebrates, lab, levels, nitrate, trends
from limnos.session import checkpoint_dir
from limnos.sinks.exports import delimited_records, export_delimited, export_records, read_records
from limnos.sinks.stored import log_load, read_all, read_latest_years, store, stored_maximum
from limnos.sources.tables import Tables

RUN_DATE = "2025-01-15"
#: Latest date already stored when a job starts on an empty warehouse.
LEVELS_THROUGH = "2020-12-31"
SAMPLES_THROUGH = "2019-12-31"


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or f"{checkpoint_dir(spark).rstrip('/')}/warehouse-{uuid.uuid4().hex}"


def _export_folder(warehouse: str, name: str, run_date: str) -> str:
    """A dated folder; the suffix lets a job export twice on one day."""
    return f"{warehouse}/exports/{name}_{run_date}_{uuid.uuid4().hex[:8]}"


def _known_sites(spark: SparkSession, stations: DataFrame, registered: str, id_column: str) -> DataFrame:
    """Ids and codes of the delivered register and of the sites that earlier runs added."""
    known = stations.select("station_id", "station_code")
    added = read_all(spark, registered)
    return known if added is None else known.union(added.select(id_column, "station_code"))


def load_levels(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                stored_through: str = LEVELS_THROUGH, run_date: str = RUN_DATE) -> DataFrame:
    """Append readings after the stored maximum date, list unknown boreholes and refresh the reports."""
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    mark = stored_maximum(spark, f"{home}/levels", "measured_on") or stored_through
    added = store(levels.level_load(t.level_readings, t.stations, mark, run_date), f"{home}/levels")
    log_load(added, f"{home}/load_log", "levels", run_date)
    for name, report in {"unknown_boreholes": levels.unknown_boreholes,
                         "latest_month": levels.latest_month_report,
                         "monthly_means": levels.monthly_means,
                         "recent_vs_normals": levels.recent_vs_normals}.items():
        store(report(t.level_readings, t.stations), f"{home}/{name}")
    return added


def load_lab_results(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                     run_date: str = RUN_DATE) -> DataFrame:
    """Replace the delivered years of the standardised results, check what was stored and report on it.

    The number of rows and the sum of their hashes are taken while writing and compared with the
    stored years, so the check needs no second run of the job.
    """
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    rows = lab.standardize(t.lab_results, run_date)
    content = [F.count(F.lit(1)).alias("n_rows"),
               F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("hashes")]
    written = Observation()
    added = store(rows.observe(written, *content), f"{home}/lab_results", by=["year"])
    years = added.select("year").distinct()
    current = read_latest_years(spark, f"{home}/lab_results", added.schema)
    found = current.join(years, current["year"].eqNullSafe(years["year"]), "left_semi").agg(*content).first()
    if found.asDict() != written.get:
        raise RuntimeError(f"stored lab results differ from those written: {found.asDict()}, {written.get}")
    log_load(added, f"{home}/load_log", "lab_results", run_date)
    store(lab.delivery_summary(t.lab_results, t.stations), f"{home}/lab_summary")
    store(lab.null_patterns(t.lab_results), f"{home}/lab_missing_values")
    return added


def replay_lab_deliveries(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                          run_date: str = RUN_DATE) -> DataFrame:
    """Load all monthly deliveries in order, each adding only analyses that the table doesn't hold; return the log.

    The first delivery that holds an analysis is the one that adds it, so all months are stored in one step, by
    ``delivery_month``.  Run again, no delivery adds anything, and the log says so.  Analyses are compared by the
    codes as delivered, not by those that the table fills in.
    """
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    rows = lab.conform_standard(lab.dedupe_analyses(t.lab_results), run_date, keep_raw=True).withColumn(
        "delivery_month", lab.delivery_month("_received_at"))
    stored, before = read_all(spark, f"{home}/lab_deliveries"), (0, None)
    if stored is not None:
        before = stored.agg(F.count(F.lit(1)), F.max("sample_date")).first()
        keys = [{"sample_code": "_raw_sample_code", "network_code": "_raw_network_code"}.get(k, k) for k in lab.ANALYSIS_KEYS]
        rows = unknown_keys(rows, stored, keys, null_safe=True)
    added = store(rows, f"{home}/lab_deliveries", by=["delivery_month"])
    return store(lab.delivery_history(t.lab_results, added, *before), f"{home}/lab_delivery_log")


def load_trends(spark: SparkSession, tables_dir: str, warehouse: str | None = None, param: str = trends.NITRATE,
                run_date: str = RUN_DATE) -> DataFrame:
    """Replace the trend verdict of each site and what goes with it.

    These are the number of sites by verdict, runs of sampled years, the most sampled sites, and the filled daily
    series with their decomposition.
    """
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    verdicts = store(trends.trend_verdicts(t.lab_results, param), f"{home}/trend_verdicts")
    log_load(verdicts, f"{home}/load_log", "trend_verdicts", run_date)
    store(trends.verdict_counts(verdicts), f"{home}/trend_verdict_counts")
    store(trends.sampling_runs(t.lab_results, param), f"{home}/trend_sampling_runs")
    store(trends.top_sampled(t.lab_results, param), f"{home}/trend_top_sampled")
    series = store(trends.daily_series(t.lab_results, param), f"{home}/trend_daily_series")
    store(trends.decompose_series(series), f"{home}/trend_decomposition")
    return verdicts


def load_bathing_water(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                       stored_through: str = SAMPLES_THROUGH, run_date: str = RUN_DATE) -> DataFrame:
    """Append analyses after the stored maximum date; replace sites, seasons, bans and alerts."""
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    mark = stored_maximum(spark, f"{home}/bathing_analyses", "sample_date") or stored_through
    added = store(bathing.water_load(t.bathing_analyses, t.stations, mark), f"{home}/bathing_analyses")
    log_load(added, f"{home}/load_log", "bathing_analyses", run_date)
    store(bathing.site_list(t.bathing_analyses, t.stations), f"{home}/bathing_sites")
    store(bathing.season_fact(t.bathing_analyses, t.stations), f"{home}/bathing_seasons")
    store(bathing.ban_days(t.bathing_bans, t.stations), f"{home}/bathing_bans")
    store(bathing.alert_summary(t.bathing_analyses), f"{home}/bathing_alerts")
    return added


def export_bathing_bans(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                        run_date: str = RUN_DATE) -> DataFrame:
    """Export the bans for partners, check that the files read back equal to the table, and return the records."""
    bans, home = Tables(spark, tables_dir).bathing_bans, _warehouse(spark, warehouse)
    folder = _export_folder(home, "bathing_bans", run_date)
    export_records(bans, folder)
    # null and empty texts hash alike unless nulls are counted too
    content = [F.count(F.lit(1)), F.sum(F.xxhash64(*bans.columns, *(F.isnull(c) for c in bans.columns)).cast("decimal(38,0)"))]
    written, found = bans.agg(*content).first(), read_records(spark, folder, bans.schema).agg(*content).first()
    if written != found:
        raise RuntimeError(f"exported bans read back differently: {found}, {written}")
    return delimited_records(bans)


def load_hydrobiology(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                      run_date: str = RUN_DATE) -> DataFrame:
    """Append index results whose key isn't stored; register sites, report codes, publish series.

    The delivered results are cleaned, resolved and classed once; all other tables come from those rows.
    """
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    resolved = store(hydrobiology.resolved_rows(t.bio_results, t.stations, t.quality_bands).select(
        *hydrobiology.LOAD_COLUMNS, "unite_indice"), f"{home}/resolved_results")
    rows = resolved.select(*hydrobiology.LOAD_COLUMNS)
    stored = read_all(spark, f"{home}/index_results")
    if stored is not None:
        rows = unknown_keys(rows, stored, hydrobiology.APPEND_KEY, null_safe=True)
    added = store(rows, f"{home}/index_results")
    log_load(added, f"{home}/load_log", "index_results", run_date)
    register_hydrobiology_sites(spark, tables_dir, home, run_date)
    store(hydrobiology.unresolved_codes(resolved), f"{home}/unresolved_codes")
    classed = hydrobiology.only_classed(resolved)
    annual = store(hydrobiology.annual_class(classed), f"{home}/annual_classes")
    overall = store(hydrobiology.overall_class(classed), f"{home}/overall_classes")
    series = hydrobiology.series_rows(annual, overall, t.bio_results)
    store(hydrobiology.territory_series(series, t.stations, t.territories), f"{home}/territory_series")
    _export_series(series, home, run_date)
    return added


def load_file_results(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                      run_date: str = RUN_DATE) -> DataFrame:
    """Store the results of the web service, then append the file results whose key isn't stored."""
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    for source in ("api", "csv"):
        rows = hydrobiology.hydrobiology_load(t.bio_results.filter(F.col("source") == source), t.stations,
                                              t.quality_bands)
        stored = read_all(spark, f"{home}/index_results")
        added = store(rows if stored is None else hydrobiology.append_new(rows, stored), f"{home}/index_results")
        log_load(added, f"{home}/load_log", f"index_results ({source})", run_date)
    return added


def register_hydrobiology_sites(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                                run_date: str = RUN_DATE) -> DataFrame:
    """Append the sites of index results that neither the register nor an earlier run holds."""
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    known = _known_sites(spark, t.stations, f"{home}/hydrobiology_sites", "site_id")
    return store(hydrobiology.site_registration(t.bio_results, known, run_date), f"{home}/hydrobiology_sites")


def export_hydrobiology_series(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                               run_date: str = RUN_DATE) -> DataFrame:
    """Store the yearly series, one column per year, and export each series to a folder of its own."""
    t = Tables(spark, tables_dir)
    return _export_series(hydrobiology.yearly_series(t.bio_results, t.quality_bands), _warehouse(spark, warehouse), run_date)


def _export_series(series: DataFrame, home: str, run_date: str) -> DataFrame:
    wide = store(hydrobiology.series_export(series), f"{home}/series_by_year")
    export_delimited(wide, _export_folder(home, "series", run_date), by=["series"])
    return wide


def load_invertebrate_index(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                            stored_through: str = SAMPLES_THROUGH, run_date: str = RUN_DATE) -> DataFrame:
    """Append index results after the stored maximum date, list unknown sites and write both exports."""
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    mark = stored_maximum(spark, f"{home}/invertebrate_index", "sample_date") or stored_through
    added = store(invertebrates.index_load(t.bio_results, t.stations, mark, run_date), f"{home}/invertebrate_index")
    log_load(added, f"{home}/load_log", "invertebrate_index", run_date)
    store(invertebrates.unknown_sites(t.bio_results, t.stations), f"{home}/invertebrate_unknown_sites")
    export_delimited(added, _export_folder(home, "invertebrate_index", run_date))
    export_invertebrates(spark, tables_dir, home, run_date)
    return added


def export_invertebrates(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                         run_date: str = RUN_DATE) -> DataFrame:
    """Store and export the kept indices, one column each."""
    home = _warehouse(spark, warehouse)
    wide = store(invertebrates.wide_export(Tables(spark, tables_dir).bio_results), f"{home}/invertebrates_wide")
    export_delimited(wide, _export_folder(home, "invertebrates_wide", run_date))
    return wide


def load_nitrate(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                 run_date: str = RUN_DATE) -> DataFrame:
    """Store nitrate results of the region; yearly statistics and site classes come from the stored rows."""
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    saved = store(nitrate.nitrate_load(t.lab_results, t.stations, t.territories), f"{home}/nitrate_results")
    log_load(saved, f"{home}/load_log", "nitrate_results", run_date)
    for name, job in {"nitrate_sample_counts": nitrate.yearly_sample_counts,
                      "nitrate_annual_stats": nitrate.annual_stats,
                      "nitrate_status": nitrate.status_counts,
                      "nitrate_site_classes": nitrate.site_class}.items():
        store(job(saved), f"{home}/{name}")
    register_nitrate_sites(spark, tables_dir, home)
    return saved


def register_nitrate_sites(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append nitrate sites that neither the register nor an earlier run holds."""
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    known = _known_sites(spark, t.stations, f"{home}/nitrate_sites", "station_id")
    return store(nitrate.new_sites(t.lab_results, known), f"{home}/nitrate_sites")


def load_green_algae(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                     run_date: str = RUN_DATE) -> DataFrame:
    """Replace the indicator table and both calendar facts, update site flags and write the map extract."""
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    cells = store(algae.monthly_cells(t.algae_monthly), f"{home}/algae_cells")
    seasons = store(algae.rollup(cells), f"{home}/algae_seasons")
    series = store(algae.indicator_series(cells, seasons, algae.expanding(seasons)), f"{home}/algae_indicators")
    log_load(series, f"{home}/load_log", "algae_indicators", run_date)
    store(algae.monthly_fact(cells), f"{home}/algae_monthly_fact")
    store(algae.annual_fact(seasons), f"{home}/algae_annual_fact")
    update_algae_sites(spark, tables_dir, home)
    export_algae_year(spark, tables_dir, home, run_date=run_date)
    return series


def load_algae_dashboard(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                         run_date: str = RUN_DATE) -> DataFrame:
    """Replace the dashboard table and export the latest interannual series as a map file."""
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    table = store(algae.dashboard(t.algae_monthly, t.stations, t.territories), f"{home}/algae_dashboard")
    log_load(table, f"{home}/load_log", "algae_dashboard", run_date)
    export_delimited(algae.latest_interannual(table), _export_folder(home, "algae_dashboard_map", run_date), decimal_comma=True)
    return table


def update_algae_sites(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write a new version of the site register with the flags of algae sites; no site is added."""
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    flags = store(algae.site_flags(t.algae_monthly, t.stations), f"{home}/algae_site_flags")
    store(t.stations.join(flags.distinct(), ["station_id", "station_code"], "left"), f"{home}/site_register")
    return flags


def export_algae_year(spark: SparkSession, tables_dir: str, warehouse: str | None = None, year: int = 2019,
                      run_date: str = RUN_DATE) -> DataFrame:
    """Store and export the sites with strandings in ``year``, numbers with a decimal comma."""
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    extract = store(algae.year_extract(algae.rollup(algae.monthly_cells(t.algae_monthly)), t.stations, year),
                    f"{home}/algae_map_{year}")
    export_delimited(extract, _export_folder(home, f"algae_map_{year}", run_date), decimal_comma=True)
    return extract


def prepare_fish_surveys(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                         run_date: str = RUN_DATE) -> DataFrame:
    """Store the region's operations with their points, index classes and abundance classes."""
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    inside = store(fish.points_in_region(t.fish_operations, t.territories).select("ope_id").distinct(),
                   f"{home}/fish_region_operations")
    longitude, latitude = lambert93_to_wgs84("x_l93", "y_l93")
    points = fish.operation_points(t.fish_operations).withColumns({"longitude": longitude, "latitude": latitude})
    for name, rows in {"fish_operations": points,
                       "fish_index_classes": fish.index_classes(t.fish_operations, t.quality_bands)}.items():
        store(rows.join(inside, "ope_id", "left_semi"), f"{home}/{name}")
    classes = fish.abundance_classes(t.fish_catches, t.fish_operations, t.fish_species, t.stations)
    saved = store(classes.join(inside, "ope_id", "left_semi"), f"{home}/fish_abundance")
    log_load(saved, f"{home}/load_log", "fish_abundance", run_date)
    return saved


def load_fish_indicators(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                         run_date: str = RUN_DATE) -> DataFrame:
    """Replace and export the published fish tables: indicators, two-year means, atlas and populations."""
    t, home = Tables(spark, tables_dir), _warehouse(spark, warehouse)
    series = store(fish.indicator_load(t.fish_operations, t.stations, t.territories, t.quality_bands),
                   f"{home}/fish_indicators")
    log_load(series, f"{home}/load_log", "fish_indicators", run_date)
    surveys = (t.fish_catches, t.fish_operations, t.fish_species, t.stations, t.territories)
    published = {"fish_indicators": series}
    for name, rows in {"fish_two_year_means": fish.biennial_series(series), "fish_atlas": fish.atlas(*surveys),
                       "fish_populations": fish.population_structure(*surveys)}.items():
        published[name] = store(rows, f"{home}/{name}")
    for name, rows in published.items():
        export_delimited(rows, _export_folder(home, name, run_date))
    return series
