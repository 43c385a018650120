"""Algae, hydrobiology, invertebrate, fish, nitrate and register jobs against SQL."""

import pytest

from limnos.plans import algae, fish, hydrobiology, invertebrates, nitrate, sites
from oracle_check import assert_matches_sql

CASES = [
    (algae.run_monthly_long, algae.MONTHLY_LONG_SQL),
    (algae.run_season_rollup, algae.SEASON_ROLLUP_SQL),
    (algae.run_mean_per_year, algae.MEAN_PER_YEAR_SQL),
    (algae.run_occurrence_years, algae.OCCURRENCE_YEARS_SQL),
    (hydrobiology.run_annual_class, hydrobiology.ANNUAL_CLASS_SQL),
    (hydrobiology.run_overall_class, hydrobiology.OVERALL_CLASS_SQL),
    (hydrobiology.run_hydrobiology_load, hydrobiology.HYDROBIOLOGY_LOAD_SQL),
    (hydrobiology.run_box_stats, hydrobiology.BOX_STATS_SQL),
    (hydrobiology.run_network_flags, hydrobiology.NETWORK_FLAGS_SQL),
    (invertebrates.run_index_load, invertebrates.INDEX_LOAD_SQL),
    (invertebrates.run_unknown_sites, invertebrates.UNKNOWN_SITES_SQL),
    (invertebrates.run_wide_export, invertebrates.WIDE_EXPORT_SQL),
    (fish.run_catch_totals, fish.CATCH_TOTALS_SQL),
    (fish.run_index_classes, fish.INDEX_CLASSES_SQL),
    (fish.run_abundance_classes, fish.ABUNDANCE_CLASSES_SQL),
    (nitrate.run_new_sites, nitrate.NEW_SITES_SQL),
    (sites.run_request_batches, sites.REQUEST_BATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}."
                                                f"{c[0].__name__}" for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)
