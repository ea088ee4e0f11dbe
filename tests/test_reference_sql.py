"""Each job against its reference SQL in DuckDB, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tripflow.jobs import analytics, audits, core, profile, raw
from tripflow.jobs import expected_sql as sql

CASES = [
    ("column_medians", sql.COLUMN_MEDIANS_SQL),
    ("impute_median", sql.IMPUTE_MEDIAN_SQL),
    ("drop_missing_end", sql.DROP_MISSING_END_SQL),
    ("join_state", sql.JOIN_STATE_SQL),
    ("trip_locations", sql.TRIP_LOCATIONS_SQL),
    ("join_vehicle_type", sql.JOIN_VEHICLE_TYPE_SQL),
    ("not_cancelled", sql.NOT_CANCELLED_SQL),
    ("completed_only", sql.COMPLETED_ONLY_SQL),
    ("trip_times", sql.TRIP_TIMES_SQL),
    ("location_points", sql.LOCATION_POINTS_SQL),
    ("route_distances", sql.ROUTE_DISTANCES_SQL),
    ("vehicle_fuel_ratings", sql.VEHICLE_FUEL_RATINGS_SQL),
    ("trip_measures", sql.TRIP_MEASURES_SQL),
    ("driver_full_name", sql.DRIVER_FULL_NAME_SQL),
    ("change_dates", sql.CHANGE_DATES_SQL),
    ("start_calendar_parts", sql.START_CALENDAR_PARTS_SQL),
    ("build_fact_trip", sql.BUILD_FACT_TRIP_SQL),
    ("fact_constraint_violations", sql.FACT_CONSTRAINT_VIOLATIONS_SQL),
    ("full_load", sql.FULL_LOAD_SQL),
    ("trips_by_hour", sql.TRIPS_BY_HOUR_SQL),
    ("high_water_mark", sql.HIGH_WATER_MARK_SQL),
    ("newer_than_mark", sql.NEWER_THAN_MARK_SQL),
    ("insert_new_keys", sql.INSERT_NEW_KEYS_SQL),
    ("update_matched_keys", sql.UPDATE_MATCHED_KEYS_SQL),
    ("incremental_load", sql.INCREMENTAL_LOAD_SQL),
    ("report_after_changes", sql.REPORT_AFTER_CHANGES_SQL),
]
MORE = [
    (analytics, "route_summary", sql.ROUTE_SUMMARY_SQL),
    (analytics, "driver_summary", sql.DRIVER_SUMMARY_SQL),
    (analytics, "vehicle_fuel_summary", sql.VEHICLE_FUEL_SUMMARY_SQL),
    (analytics, "shift_summary", sql.SHIFT_SUMMARY_SQL),
    (analytics, "weekday_hour_matrix", sql.WEEKDAY_HOUR_MATRIX_SQL),
    (analytics, "driver_top_km_monthly", sql.DRIVER_TOP_KM_MONTHLY_SQL),
    (analytics, "driver_daily_hours", sql.DRIVER_DAILY_HOURS_SQL),
    (analytics, "distance_bands", sql.DISTANCE_BANDS_SQL),
    (analytics, "route_vehicle_fuel", sql.ROUTE_VEHICLE_FUEL_SQL),
    (analytics, "trip_anomalies", sql.TRIP_ANOMALIES_SQL),
    (analytics, "driver_overlaps", sql.DRIVER_OVERLAPS_SQL),
    (raw, "depot_departures", sql.DEPOT_DEPARTURES_SQL),
    (raw, "monthly_state_mix", sql.MONTHLY_STATE_MIX_SQL),
    (raw, "cancellation_rate_by_origin", sql.CANCELLATION_RATE_BY_ORIGIN_SQL),
    (raw, "orphan_references", sql.ORPHAN_REFERENCES_SQL),
    (raw, "duplicate_rows_report", sql.DUPLICATE_ROWS_REPORT_SQL),
    (raw, "version_conflicts", sql.VERSION_CONFLICTS_SQL),
    (raw, "dimension_issues", sql.DIMENSION_ISSUES_SQL),
    (raw, "dropped_trips_audit", sql.DROPPED_TRIPS_AUDIT_SQL),
    (audits, "late_rows", sql.LATE_ROWS_SQL),
    (audits, "state_transitions", sql.STATE_TRANSITIONS_SQL),
    (audits, "batch_outcomes", sql.BATCH_OUTCOMES_SQL),
    (profile, "table_shape", sql.TABLE_SHAPE_SQL),
    (profile, "duplicate_key_count", sql.DUPLICATE_KEY_COUNT_SQL),
    (profile, "preview", sql.PREVIEW_SQL),
    (profile, "describe_numeric", sql.DESCRIBE_NUMERIC_SQL),
    (profile, "null_counts", sql.NULL_COUNTS_SQL),
    (profile, "histogram_fixed", sql.HISTOGRAM_FIXED_SQL),
    (profile, "histogram_auto", sql.HISTOGRAM_AUTO_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck_sf001, name, reference):
    result = getattr(core, name)(spark, sf001)
    assert_same_rows(result, reference, duck_sf001)


@pytest.mark.parametrize("module,name,reference", MORE, ids=[c[1] for c in MORE])
def test_more_jobs_match_reference_sql(spark, sf001, duck_sf001, module, name, reference):
    assert_same_rows(getattr(module, name)(spark, sf001), reference, duck_sf001)
