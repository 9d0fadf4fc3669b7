"""Each query with expected-rows SQL must return exactly the rows DuckDB computes from the same tables."""

import pytest

from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from velocast.plans import current, feeder, ingest, quality, streams, upkeep, versions

CASES = [
    ("partition_offset_ranges", ingest.partition_offset_ranges, ingest.PARTITION_OFFSET_RANGES_SQL),
    ("rejects_by_reason_daily", ingest.rejects_by_reason_daily, ingest.REJECTS_BY_REASON_DAILY_SQL),
    ("bike_report", ingest.bike_report, ingest.BIKE_REPORT_SQL),
    ("latest_bike_state", current.latest_bike_state, current.LATEST_BIKE_STATE_SQL),
    ("upsert_current_bikes", streams.upsert_current_bikes, current.LATEST_BIKE_STATE_SQL),
    ("distinct_bikes", current.distinct_bikes, current.DISTINCT_BIKES_SQL),
    ("stolen_by_type_current", current.stolen_by_type_current, current.STOLEN_BY_TYPE_CURRENT_SQL),
    ("thefts_by_month", current.thefts_by_month, current.THEFTS_BY_MONTH_SQL),
    ("top_theft_locations", current.top_theft_locations, current.TOP_THEFT_LOCATIONS_SQL),
    ("recovered_bikes", current.recovered_bikes, current.RECOVERED_BIKES_SQL),
    ("distinct_bike_versions", current.distinct_bike_versions, current.DISTINCT_BIKE_VERSIONS_SQL),
    ("status_transitions", current.status_transitions, current.STATUS_TRANSITIONS_SQL),
    ("search_hit_ids", feeder.search_hit_ids, feeder.SEARCH_HIT_IDS_SQL),
    ("poll_registry", feeder.poll_registry, feeder.POLL_REGISTRY_SQL),
    ("search_presence", feeder.search_presence, feeder.SEARCH_PRESENCE_SQL),
    ("new_bikes_per_poll", feeder.new_bikes_per_poll, feeder.NEW_BIKES_PER_POLL_SQL),
    ("poll_outcomes", feeder.poll_outcomes, feeder.POLL_OUTCOMES_SQL),
    ("fetch_status_hourly", feeder.fetch_status_hourly, feeder.FETCH_STATUS_HOURLY_SQL),
    ("edit_conflicts", feeder.edit_conflicts, feeder.EDIT_CONFLICTS_SQL),
    ("registry_coverage_daily", feeder.registry_coverage_daily, feeder.REGISTRY_COVERAGE_DAILY_SQL),
    ("first_bike_key", versions.first_bike_key, versions.FIRST_BIKE_KEY_SQL),
    ("top_stolen_manufacturers", current.top_stolen_manufacturers, current.TOP_STOLEN_MANUFACTURERS_SQL),
    ("police_report_share", current.police_report_share, current.POLICE_REPORT_SHARE_SQL),
    ("theft_grid_counts", current.theft_grid_counts, current.THEFT_GRID_COUNTS_SQL),
    ("thefts_near_point", current.thefts_near_point, current.THEFTS_NEAR_POINT_SQL),
    ("component_counts_by_type", current.component_counts_by_type, current.COMPONENT_COUNTS_BY_TYPE_SQL),
    ("shared_serials", current.shared_serials, current.SHARED_SERIALS_SQL),
    ("find_by_serial", current.find_by_serial, current.FIND_BY_SERIAL_SQL),
    ("bike_rows_for_id", current.bike_rows_for_id, current.BIKE_ROWS_FOR_ID_SQL),
    ("field_change_log", current.field_change_log, current.FIELD_CHANGE_LOG_SQL),
    ("backfill_bikes", ingest.backfill_bikes, ingest.BACKFILL_BIKES_SQL),
    ("ingest_rejects", ingest.ingest_rejects, ingest.INGEST_REJECTS_SQL),
    ("schema_drift_keys", quality.schema_drift_keys, quality.SCHEMA_DRIFT_KEYS_SQL),
    ("field_null_profile", quality.field_null_profile, quality.FIELD_NULL_PROFILE_SQL),
    ("type_violations", quality.type_violations, quality.TYPE_VIOLATIONS_SQL),
    ("stream_counts_by_type", streams.stream_counts_by_type, streams.STREAM_COUNTS_BY_TYPE_SQL),
    ("stream_counts_by_year", streams.stream_counts_by_year, streams.STREAM_COUNTS_BY_YEAR_SQL),
    ("bikes_by_registry", ingest.bikes_by_registry, ingest.BIKES_BY_REGISTRY_SQL),
    ("refetch_queue", feeder.refetch_queue, feeder.REFETCH_QUEUE_SQL),
    ("ingest_theft_records", ingest.ingest_theft_records, ingest.INGEST_THEFT_RECORDS_SQL),
    ("ingest_images", ingest.ingest_images, ingest.INGEST_IMAGES_SQL),
    ("ingest_components", ingest.ingest_components, ingest.INGEST_COMPONENTS_SQL),
    ("apply_bike_edits", versions.apply_bike_edits, versions.APPLY_BIKE_EDITS_SQL),
    ("bikes_history", versions.bikes_history, versions.BIKES_HISTORY_SQL),
    ("last_commit", versions.last_commit, versions.LAST_COMMIT_SQL),
    ("bikes_as_of", versions.bikes_as_of, versions.BIKES_AS_OF_SQL),
    ("bikes_rows_added", versions.bikes_rows_added, versions.BIKES_ROWS_ADDED_SQL),
    ("bikes_rows_removed", versions.bikes_rows_removed, versions.BIKES_ROWS_REMOVED_SQL),
    ("bikes_change_feed", versions.bikes_change_feed, versions.BIKES_CHANGE_FEED_SQL),
    ("preview_snapshot", versions.preview_snapshot, versions.PREVIEW_SNAPSHOT_SQL),
    ("update_bike_where", versions.update_bike_where, versions.UPDATE_BIKE_WHERE_SQL),
    ("clean_bike_text", versions.clean_bike_text, versions.CLEAN_BIKE_TEXT_SQL),
    ("corrected_bikes", versions.corrected_bikes, versions.CORRECTED_BIKES_SQL),
    ("open_thefts_daily", current.open_thefts_daily, current.OPEN_THEFTS_DAILY_SQL),
    ("recovery_time_curve", current.recovery_time_curve, current.RECOVERY_TIME_CURVE_SQL),
    ("undo_actor_edits", versions.undo_actor_edits, versions.UNDO_ACTOR_EDITS_SQL),
    ("compact_bikes_table", upkeep.compact_bikes_table, upkeep.COMPACT_BIKES_TABLE_SQL),
    ("remove_withdrawn_bikes", upkeep.remove_withdrawn_bikes, upkeep.REMOVE_WITHDRAWN_BIKES_SQL),
    ("replay_rejects", upkeep.replay_rejects, upkeep.REPLAY_REJECTS_SQL),
    ("registry_to_tables", feeder.registry_to_tables, feeder.REGISTRY_TO_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, name, job, sql):
    base = f"{data_dir}/{folder}"
    got = rows_of_spark(job(spark, base))
    want = rows_of_sql(duck(base), sql)
    assert got == want, diff(got, want)
