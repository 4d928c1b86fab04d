"""Jobs over the sf0.001 tables against the library's reference SQL (DuckDB)."""

from __future__ import annotations

import os

import pytest

from oracle_compare import compare
from daytally import jobs
from daytally.plans import cleaning_sql as c
from daytally.plans import dataset_sql as d
from daytally.plans import loading_sql as b
from daytally.plans import trends_sql as t

CASES = {
    "analysis_dataset": (jobs.analysis_dataset, d.ANALYSIS_DATASET_SQL),
    "trim_outliers": (jobs.trim_outliers, d.TRIM_OUTLIERS_SQL),
    "local_running_total": (jobs.local_running_total, d.LOCAL_RUNNING_TOTAL_SQL),
    "head_tail_rows": (jobs.head_tail_rows, d.HEAD_TAIL_ROWS_SQL),
    "column_profile": (jobs.column_profile, d.COLUMN_PROFILE_SQL),
    "profile_info": (jobs.profile_info, d.PROFILE_INFO_SQL),
    "describe_columns": (jobs.describe_columns, d.DESCRIBE_COLUMNS_SQL),
    "sample_skewness": (jobs.sample_skewness, d.SAMPLE_SKEWNESS_SQL),
    "quartile_fences": (jobs.quartile_fences, d.QUARTILE_FENCES_SQL),
    "histogram": (jobs.histogram, d.HISTOGRAM_SQL),
    "boxplot_stats": (jobs.boxplot_stats, d.BOXPLOT_STATS_SQL),
    "trimmed_histogram": (jobs.trimmed_histogram, d.TRIMMED_HISTOGRAM_SQL),
    "correlation_matrix": (jobs.correlation_matrix, d.CORRELATION_MATRIX_SQL),
    "pairwise_density": (jobs.pairwise_density, d.PAIRWISE_DENSITY_SQL),
    "department_frequency": (jobs.department_frequency, d.DEPARTMENT_FREQUENCY_SQL),
    "top_town_frequencies": (jobs.top_town_frequencies, d.TOP_TOWN_FREQUENCIES_SQL),
    "department_incidence": (jobs.department_incidence, d.DEPARTMENT_INCIDENCE_SQL),
    "town_mean_ranking": (jobs.town_mean_ranking, d.TOWN_MEAN_RANKING_SQL),
    "top_towns_by_cumulative_mean": (jobs.top_towns_by_cumulative_mean,
                                     d.TOP_TOWNS_BY_CUMULATIVE_MEAN_SQL),
    "daily_means": (jobs.daily_means, d.DAILY_MEANS_SQL),
    "read_national_feed": (jobs.read_national_feed, c.READ_NATIONAL_FEED_SQL),
    "clean_national_all_countries": (jobs.clean_national_all_countries,
                                     c.CLEAN_NATIONAL_ALL_COUNTRIES_SQL),
    "national_feed_rejects": (jobs.national_feed_rejects, c.NATIONAL_FEED_REJECTS_SQL),
    "clean_local_feed": (jobs.clean_local_feed, c.clean_local_feed_sql()),
    "local_feed_rejects": (jobs.local_feed_rejects, c.local_feed_rejects_sql()),
    "local_feed_cell_audit": (jobs.local_feed_cell_audit, c.local_feed_cell_audit_sql()),
    "merge_sources": (jobs.merge_sources, c.merge_sources_sql()),
    "warehouse_integrity_check": (jobs.warehouse_integrity_check,
                                  c.WAREHOUSE_INTEGRITY_CHECK_SQL),
    "load_audit": (jobs.load_audit, c.LOAD_AUDIT_SQL),
    "replay_statuses": (jobs.replay_statuses, c.REPLAY_STATUSES_SQL),
    "raw_feed_profile": (jobs.raw_feed_profile, c.RAW_FEED_PROFILE_SQL),
    "local_feed_header_audit": (jobs.local_feed_header_audit, b.LOCAL_FEED_HEADER_AUDIT_SQL),
    "assign_load_batches": (jobs.assign_load_batches, b.ASSIGN_LOAD_BATCHES_SQL),
    "quarantine_invalid_rows": (jobs.quarantine_invalid_rows, b.QUARANTINE_INVALID_ROWS_SQL),
    "quarantine_failed_batches": (jobs.quarantine_failed_batches,
                                  b.QUARANTINE_FAILED_BATCHES_SQL),
    "build_departments": (jobs.build_departments, b.BUILD_DEPARTMENTS_SQL),
    "build_towns": (jobs.build_towns, b.BUILD_TOWNS_SQL),
    "build_local_facts": (jobs.build_local_facts, b.BUILD_LOCAL_FACTS_SQL),
    "build_national_facts": (jobs.build_national_facts, b.BUILD_NATIONAL_FACTS_SQL),
    "compare_sources": (jobs.compare_sources, t.COMPARE_SOURCES_SQL),
    "department_delay": (jobs.department_delay, t.DEPARTMENT_DELAY_SQL),
    "town_peak_weeks": (jobs.town_peak_weeks, t.TOWN_PEAK_WEEKS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    job, sql = CASES[name]
    assert compare(job(spark, folder), sql, folder) == []


@pytest.mark.parametrize("name", ["analysis_dataset", "department_incidence", "clean_local_feed", "merge_sources",
                                  "national_feed_rejects", "warehouse_integrity_check",
                                  "compare_sources", "department_delay", "town_peak_weeks"])
def test_odd_tables(spark, data_dir, name):
    """The copy with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_dir, "odd")
    job, sql = CASES[name]
    assert compare(job(spark, folder), sql, folder) == []
