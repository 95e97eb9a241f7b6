"""Each query against an independent DuckDB statement over the same Parquet tables."""

import pytest

from strata.plans import (analysis, corrections, deliveries, exchange, factors, gold, history, incremental, named, pipeline,
                          quality, release, silver, steps, uploads)
from strata.streaming import jobs as streaming
from strata.streaming import silence
from tests.helpers import assert_same_rows, data_dir

CHECKED = {
    "rate_by_age_gender": (analysis.rate_by_age_gender, analysis.RATE_BY_AGE_GENDER_SQL),
    "rate_by_family_history": (analysis.rate_by_family_history, analysis.RATE_BY_FAMILY_HISTORY_SQL),
    "rate_by_jaundice": (analysis.rate_by_jaundice, analysis.RATE_BY_JAUNDICE_SQL),
    "rate_by_respondent": (analysis.rate_by_respondent, analysis.RATE_BY_RESPONDENT_SQL),
    "top_countries": (analysis.top_countries, analysis.TOP_COUNTRIES_SQL),
    "rate_by_prior_app_use": (analysis.rate_by_prior_app_use, analysis.RATE_BY_PRIOR_APP_USE_SQL),
    "rate_by_age_band": (analysis.rate_by_age_band, analysis.RATE_BY_AGE_BAND_SQL),
    "overall_rate": (analysis.overall_rate, analysis.OVERALL_RATE_SQL),
    "rate_by_country_ethnicity": (analysis.rate_by_country_ethnicity, analysis.RATE_BY_COUNTRY_ETHNICITY_SQL),
    "rate_cube": (analysis.rate_cube, analysis.RATE_CUBE_SQL),
    "top_countries_per_age_band": (analysis.top_countries_per_age_band, analysis.TOP_COUNTRIES_PER_AGE_BAND_SQL),
    "monthly_rate_trend": (analysis.monthly_rate_trend, analysis.MONTHLY_RATE_TREND_SQL),
    "daily_screening_counts": (analysis.daily_screening_counts, analysis.DAILY_SCREENING_COUNTS_SQL),
    "score_histogram": (analysis.score_histogram, analysis.SCORE_HISTOGRAM_SQL),
    "silver_clean": (silver.silver_clean, pipeline.SILVER_CLEAN_SQL),
    "dim_demographics": (gold.dim_demographics, gold.DIM_DEMOGRAPHICS_SQL),
    "dim_health": (gold.dim_health, gold.DIM_HEALTH_SQL),
    "dim_location": (gold.dim_location, gold.DIM_LOCATION_SQL),
    "dim_context": (gold.dim_context, gold.DIM_CONTEXT_SQL),
    "star_denormalize": (pipeline.star_denormalize, pipeline.STAR_DENORMALIZE_SQL),
    "star_integrity_check": (pipeline.star_integrity_check, pipeline.STAR_INTEGRITY_CHECK_SQL),
    "full_refresh": (pipeline.full_refresh, pipeline.FULL_REFRESH_SQL),
    "row_count_audit": (pipeline.row_count_audit, pipeline.ROW_COUNT_AUDIT_SQL),
    "completeness_raw": (quality.completeness_raw, quality.COMPLETENESS_RAW_SQL),
    "completeness_clean": (quality.completeness_clean, quality.COMPLETENESS_CLEAN_SQL),
    "category_values_raw": (quality.category_values_raw, quality.CATEGORY_VALUES_RAW_SQL),
    "category_values_clean": (quality.category_values_clean, quality.CATEGORY_VALUES_CLEAN_SQL),
    "duplicate_groups_raw": (quality.duplicate_groups_raw, quality.DUPLICATE_GROUPS_RAW_SQL),
    "age_profile_raw": (quality.age_profile_raw, quality.AGE_PROFILE_RAW_SQL),
    "age_profile_clean": (quality.age_profile_clean, quality.AGE_PROFILE_CLEAN_SQL),
    "score_mismatch_rows": (quality.score_mismatch_rows, quality.SCORE_MISMATCH_ROWS_SQL),
    "age_boxplot_stats": (quality.age_boxplot_stats, quality.AGE_BOXPLOT_STATS_SQL),
    "age_outliers": (quality.age_outliers, quality.AGE_OUTLIERS_SQL),
    "boolean_token_profile": (quality.boolean_token_profile, quality.BOOLEAN_TOKEN_PROFILE_SQL),
    "quarantine_invalid_rows": (quality.quarantine_invalid_rows, quality.QUARANTINE_INVALID_ROWS_SQL),
    "completeness_by_delivery": (quality.completeness_by_delivery, quality.COMPLETENESS_BY_DELIVERY_SQL),
    "country_spelling_variants": (quality.country_spelling_variants, quality.COUNTRY_SPELLING_VARIANTS_SQL),
    "site_volume_report": (deliveries.site_volume_report, deliveries.SITE_VOLUME_REPORT_SQL),
    "file_reconciliation": (deliveries.file_reconciliation, deliveries.FILE_RECONCILIATION_SQL),
    "duplicate_delivery_report": (deliveries.duplicate_delivery_report, deliveries.DUPLICATE_DELIVERY_REPORT_SQL),
    "late_arrival_report": (deliveries.late_arrival_report, deliveries.LATE_ARRIVAL_REPORT_SQL),
    "rapid_resubmissions": (deliveries.rapid_resubmissions, deliveries.RAPID_RESUBMISSIONS_SQL),
    "mismatch_rate_by_site": (deliveries.mismatch_rate_by_site, deliveries.MISMATCH_RATE_BY_SITE_SQL),
    "upload_header_check": (uploads.upload_header_check, uploads.UPLOAD_HEADER_CHECK_SQL),
    "incremental_ingest": (incremental.incremental_ingest, incremental.INCREMENTAL_INGEST_SQL),
    "correction_upsert": (incremental.correction_upsert, incremental.CORRECTION_UPSERT_SQL),
    "dimension_member_append": (incremental.dimension_member_append, incremental.DIMENSION_MEMBER_APPEND_SQL),
    "streaming_clean": (streaming.streaming_clean, streaming.STREAMING_CLEAN_SQL),
    "stream_landing_dedup": (streaming.stream_landing_dedup, streaming.STREAM_LANDING_DEDUP_SQL),
    "streaming_rate_by_country": (streaming.streaming_rate_by_country, streaming.STREAMING_RATE_BY_COUNTRY_SQL),
    "streaming_hourly_screenings": (streaming.streaming_hourly_screenings,
                                    streaming.STREAMING_HOURLY_SCREENINGS_SQL),
    "daily_quality_monitor": (streaming.daily_quality_monitor, streaming.DAILY_QUALITY_MONITOR_SQL),
    "sentinel_to_null": (steps.sentinel_to_null, steps.SENTINEL_TO_NULL_SQL),
    "strip_quotes": (steps.strip_quotes, steps.STRIP_QUOTES_SQL),
    "band_numeric": (steps.band_numeric, steps.BAND_NUMERIC_SQL),
    "surrogate_keys": (steps.surrogate_keys, steps.SURROGATE_KEYS_SQL),
    "null_safe_key_lookup": (steps.null_safe_key_lookup, steps.NULL_SAFE_KEY_LOOKUP_SQL),
    "resent_file_changes": (corrections.resent_file_changes, corrections.RESENT_FILE_CHANGES_SQL),
    "site_quality_trend": (corrections.site_quality_trend, corrections.SITE_QUALITY_TREND_SQL),
    "tests_counted_once": (corrections.tests_counted_once, corrections.TESTS_COUNTED_ONCE_SQL),
    "missing_answer_patterns": (factors.missing_answer_patterns, factors.MISSING_ANSWER_PATTERNS_SQL),
    "country_case_mix": (factors.country_case_mix, factors.COUNTRY_CASE_MIX_SQL),
    "item_analysis": (factors.item_analysis, factors.ITEM_ANALYSIS_SQL),
    "star_time_dimension": (named.star_time_dimension, named.STAR_TIME_DIMENSION_SQL),
    "csv_ingest": (exchange.csv_ingest, exchange.CSV_INGEST_SQL),
    "canonicalize_category": (steps.canonicalize_category, steps.CANONICALIZE_CATEGORY_SQL),
    "parse_boolean": (steps.parse_boolean, steps.PARSE_BOOLEAN_SQL),
    "stored_star_rates": (named.stored_star_rates, named.STORED_STAR_RATES_SQL),
    "line_history_as_of": (history.line_history_as_of, history.LINE_HISTORY_AS_OF_SQL),
    "rate_restatements": (history.rate_restatements, history.RATE_RESTATEMENTS_SQL),
    "referral_list": (release.referral_list, release.REFERRAL_LIST_SQL),
    "anonymous_release": (release.anonymous_release, release.ANONYMOUS_RELEASE_SQL),
    "silent_sites": (silence.silent_sites, silence.SILENT_SITES_SQL),
}

# Checked on the copy with NULLs, repeated rows and repeated keys as well.
ON_ODD_ROWS = ["silver_clean", "rate_by_age_gender", "rate_by_respondent", "top_countries", "rate_cube",
               "dim_location", "completeness_raw", "duplicate_groups_raw", "age_boxplot_stats",
               "quarantine_invalid_rows", "country_spelling_variants", "rapid_resubmissions",
               "file_reconciliation", "correction_upsert", "streaming_hourly_screenings",
               "resent_file_changes", "site_quality_trend", "tests_counted_once", "missing_answer_patterns",
               "country_case_mix", "item_analysis", "star_time_dimension", "csv_ingest", "canonicalize_category",
               "parse_boolean", "stored_star_rates", "line_history_as_of", "rate_restatements", "referral_list",
               "anonymous_release"]


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_smallest_tables(spark, name):
    query, sql = CHECKED[name]
    base = data_dir("sf0.001")
    assert_same_rows(query(spark, base), sql, base)


@pytest.mark.parametrize("name", ON_ODD_ROWS)
def test_odd_rows(spark, name):
    query, sql = CHECKED[name]
    base = data_dir("odd")
    assert_same_rows(query(spark, base), sql, base)
