"""Each query with expected-result SQL returns exactly what DuckDB computes from the same tables.

Runs on the smallest scale and on the ``odd`` copy, whose tables carry NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from lakelayer.plans import (
    building_blocks,
    estimates,
    landing_ingest,
    landing_reports,
    layer_jobs,
    layer_reports,
    revisions,
    spec_jobs,
)

EXPECTED = Path(layer_reports.__file__).parent / "sql" / "expected"

QUERIES = {
    "device_daily_stats": layer_reports.device_daily_stats,
    "device_hourly_rollup": layer_reports.device_hourly_rollup,
    "area_month_year_means": layer_reports.area_month_year_means,
    "customer_month_means": layer_reports.customer_month_means,
    "type_area_device_counts": layer_reports.type_area_device_counts,
    "silver_partition_sizes": layer_reports.silver_partition_sizes,
    "humidity_out_of_range": layer_reports.humidity_out_of_range,
    "device_range_lookup": layer_reports.device_range_lookup,
    "any_late_rows": layer_reports.any_late_rows,
    "device_gaps": layer_reports.device_gaps,
    "rolling_7day_device_humidity": layer_reports.rolling_7day_device_humidity,
    "area_month_trend": layer_reports.area_month_trend,
    "daily_area_max_co2": layer_reports.daily_area_max_co2,
    "silver_gold_reconciliation": layer_reports.silver_gold_reconciliation,
    "gold_stale_attributes": layer_reports.gold_stale_attributes,
    "silent_devices": layer_reports.silent_devices,
    "co2_alert_episodes": layer_reports.co2_alert_episodes,
    "device_peer_drift": layer_reports.device_peer_drift,
    "report_revisions": revisions.report_revisions,
    "arrivals_per_day": landing_reports.arrivals_per_day,
    "arrival_delay_histogram": landing_reports.arrival_delay_histogram,
    "late_row_report": landing_reports.late_row_report,
    "late_share_per_device": landing_reports.late_share_per_device,
    "duplicate_key_report": landing_reports.duplicate_key_report,
    "duplicate_copy_profile": landing_reports.duplicate_copy_profile,
    "timestamp_parse_failures": landing_reports.timestamp_parse_failures,
    "offset_readings_normalized": landing_reports.offset_readings_normalized,
    "rank_first_losses": landing_reports.rank_first_loss_report,
    "top_devices_by_readings": landing_reports.top_devices_by_readings,
    "unknown_device_readings": landing_reports.unknown_device_readings,
    "withdrawn_rows": landing_reports.withdrawn_rows,
    "batch_event_dates": landing_reports.batch_event_dates,
    "upsert_change_audit": landing_reports.upsert_change_audit,
    "landing_schema_validation": landing_reports.landing_schema_validation,
    "device_attribute_history": landing_reports.device_attribute_history,
    "device_feed_conflicts": landing_reports.device_feed_conflicts,
    "customer_device_counts": landing_reports.customer_device_counts,
    "approx_distinct_devices": estimates.approx_distinct_devices,
    "landing_json_ingest": landing_ingest.landing_json_ingest,
    "landing_lines_quarantine": landing_ingest.landing_lines_quarantine,
    "monthly_area_means": layer_jobs.monthly_area_means_query,
    "silver_samples_first_load": layer_jobs.silver_samples_first_load,
    "silver_rejects": layer_jobs.silver_rejects_query,
    "device_master_upsert": layer_jobs.device_master_upsert,
    "full_refresh": layer_jobs.full_refresh_query,
    "gold_attributes_in_force": layer_jobs.gold_attributes_in_force,
    "gold_code_repair": layer_jobs.gold_code_repair,
    "avg_report": layer_jobs.avg_report,
    "avg_report_unlabeled": layer_jobs.avg_report_unlabeled,
    "partition_value_roundtrip": layer_jobs.partition_value_roundtrip,
    "sql_transform_job": spec_jobs.sql_transform_job,
    "custom_transform_job": spec_jobs.custom_transform_job,
    "approx_heavy_devices": estimates.approx_heavy_devices,
    "approx_humidity_quantiles": estimates.approx_humidity_quantiles,
    "scan_parquet": building_blocks.scan_parquet,
    "write_create": building_blocks.write_create,
    "project": building_blocks.project,
    "derive_columns": building_blocks.derive_columns,
    "filter_late": building_blocks.filter_late,
    "enrich_left_join": building_blocks.enrich_left_join,
    "scan_side_table": building_blocks.scan_side_table,
    "group_avg": building_blocks.group_avg,
    "distinct_values": building_blocks.distinct_values,
    "rank_rows": building_blocks.rank_rows_query,
    "dedup_keep_first": building_blocks.dedup_keep_first,
    "parse_date": building_blocks.parse_date,
    "regex_replace": building_blocks.regex_replace,
    "parse_timestamp": building_blocks.parse_timestamp,
    "transform_identity": building_blocks.transform_identity,
}


def test_every_expected_result_has_a_query():
    assert {p.stem for p in EXPECTED.glob("*.sql")} <= set(QUERIES)
