"""Each job against the SQL statement of what it returns, on stored tables.

The SQL runs in DuckDB over the same Parquet files. Two table sets are used:
the smallest generated size and the odd set, which carries nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest
from table_checks import assert_same_rows, duck_over

from eventide.plans import (cells, clicks, customers, documents, history, lateness, payments, profiles, reports,
                            sensors, weblog)
from eventide.sources import ingest

RENDERED_LINES_SQL = "SELECT line FROM (" + clicks.RENDER_CLICK_RECORDS_SQL + ")"

JOBS = [
    (weblog.hot_urls_leaderboard, weblog.HOT_URLS_LEADERBOARD_SQL),
    (clicks.hop_count_every_4s, clicks.HOP_COUNT_EVERY_4S_SQL),
    (clicks.topn_urls_sliding_top3, clicks.TOPN_URLS_SLIDING_TOP3_SQL),
    (clicks.project_and_filter, clicks.PROJECT_AND_FILTER_SQL),
    (clicks.derive_event_time_seconds, clicks.DERIVE_EVENT_TIME_SECONDS_SQL),
    (profiles.aggregate_changelog, profiles.AGGREGATE_CHANGELOG_SQL),
    (clicks.arrival_time_followups, clicks.ARRIVAL_TIME_FOLLOWUPS_SQL),
    (clicks.arrival_time_windows, clicks.ARRIVAL_TIME_WINDOWS_SQL),
    (clicks.avg_timestamp_tumbling, clicks.AVG_TIMESTAMP_TUMBLING_SQL),
    (cells.cells_apply_mutations, cells.CELLS_APPLY_MUTATIONS_SQL),
    (cells.cells_delete_column, cells.CELLS_DELETE_COLUMN_SQL),
    (cells.cells_delete_family, cells.CELLS_DELETE_FAMILY_SQL),
    (cells.cells_get, cells.CELLS_GET_SQL),
    (cells.cells_put, cells.CELLS_PUT_SQL),
    (cells.cells_scan, cells.CELLS_SCAN_SQL),
    (ingest.click_lines_to_topic, ingest.CLICK_LINES_TO_TOPIC_SQL),
    (clicks.click_sql_view_query, clicks.CLICK_SQL_VIEW_QUERY_SQL),
    (clicks.conditional_fanout, clicks.CONDITIONAL_FANOUT_SQL),
    (profiles.count_window_avg, profiles.COUNT_WINDOW_AVG_SQL),
    (profiles.count_window_sliding, profiles.COUNT_WINDOW_SLIDING_SQL),
    (clicks.cumulate_count, clicks.CUMULATE_COUNT_SQL),
    (clicks.event_time_followups, clicks.EVENT_TIME_FOLLOWUPS_SQL),
    (profiles.expiring_last_value, profiles.EXPIRING_LAST_VALUE_SQL),
    (clicks.flatmap_fields, clicks.FLATMAP_FIELDS_SQL),
    (sensors.freezing_alert, sensors.FREEZING_ALERT_SQL),
    (clicks.full_history_join, clicks.FULL_HISTORY_JOIN_SQL),
    (clicks.hop_count, clicks.HOP_COUNT_SQL),
    (weblog.hot_urls, weblog.HOT_URLS_SQL),
    (ingest.ingest_access_log, ingest.INGEST_ACCESS_LOG_SQL),
    (ingest.ingest_click_csv, ingest.INGEST_CLICK_CSV_SQL),
    (clicks.keyword_filter, clicks.KEYWORD_FILTER_SQL),
    (lateness.late_rows_route, lateness.LATE_ROWS_ROUTE_SQL),
    (lateness.late_url_counts, lateness.LATE_URL_COUNTS_SQL),
    (lateness.lateness_audit, lateness.LATENESS_AUDIT_SQL),
    (lateness.marker_lateness_audit, lateness.MARKER_LATENESS_AUDIT_SQL),
    (clicks.merge_sensor_click_feeds, clicks.MERGE_SENSOR_CLICK_FEEDS_SQL),
    (profiles.moving_avg_ts, profiles.MOVING_AVG_TS_SQL),
    (sensors.moving_count_avg_temp, sensors.MOVING_COUNT_AVG_TEMP_SQL),
    (clicks.order_click_interval_join, clicks.ORDER_CLICK_INTERVAL_JOIN_SQL),
    (lateness.periodic_pv, lateness.PERIODIC_PV_SQL),
    (payments.reconcile_payments, payments.RECONCILE_PAYMENTS_SQL),
    (clicks.render_click_records, clicks.RENDER_CLICK_RECORDS_SQL),
    (profiles.rolling_count, profiles.ROLLING_COUNT_SQL),
    (sensors.rolling_min_by_max_by, sensors.ROLLING_MIN_BY_MAX_BY_SQL),
    (sensors.rolling_min_max, sensors.ROLLING_MIN_MAX_SQL),
    (sensors.rolling_reduce_latest, sensors.ROLLING_REDUCE_LATEST_SQL),
    (sensors.rolling_sum, sensors.ROLLING_SUM_SQL),
    (clicks.route_by_user, clicks.ROUTE_BY_USER_SQL),
    (profiles.running_leader, profiles.RUNNING_LEADER_SQL),
    (sensors.sensor_min_sliding, sensors.SENSOR_MIN_SLIDING_SQL),
    (sensors.sensor_min_tumbling, sensors.SENSOR_MIN_TUMBLING_SQL),
    (clicks.session_count, clicks.SESSION_COUNT_SQL),
    (lateness.source_lag_audit, lateness.SOURCE_LAG_AUDIT_SQL),
    (sensors.split_high_low, sensors.SPLIT_HIGH_LOW_SQL),
    (sensors.temperature_jump_alert, sensors.TEMPERATURE_JUMP_ALERT_SQL),
    (clicks.topn_urls_sliding, clicks.TOPN_URLS_SLIDING_SQL),
    (clicks.topn_users_global, clicks.TOPN_USERS_GLOBAL_SQL),
    (clicks.topn_users_tumbling, clicks.TOPN_USERS_TUMBLING_SQL),
    (clicks.udaf_weighted_avg, clicks.UDAF_WEIGHTED_AVG_SQL),
    (clicks.udtagg_top2, clicks.UDTAGG_TOP2_SQL),
    (clicks.url_view_count, clicks.URL_VIEW_COUNT_SQL),
    (clicks.user_click_count, clicks.USER_CLICK_COUNT_SQL),
    (lateness.watermarked_url_counts, lateness.WATERMARKED_URL_COUNTS_SQL),
    (clicks.window_early_results, clicks.WINDOW_EARLY_RESULTS_SQL),
    (clicks.window_join, clicks.WINDOW_JOIN_SQL),
    (clicks.window_pv_per_uv, clicks.WINDOW_PV_PER_UV_SQL),
    (clicks.window_uv, clicks.WINDOW_UV_SQL),
    (documents.word_count, documents.WORD_COUNT_SQL),
    (customers.order_timeout, customers.ORDER_TIMEOUT_SQL),
    (customers.bought_together, customers.BOUGHT_TOGETHER_SQL),
    (customers.category_funnel, customers.CATEGORY_FUNNEL_SQL),
    (customers.daily_retention, customers.DAILY_RETENTION_SQL),
    (customers.page_transitions, customers.PAGE_TRANSITIONS_SQL),
    (reports.shop_report, reports.SHOP_REPORT_SQL),
    (reports.sensor_hourly_series, reports.SENSOR_HOURLY_SERIES_SQL),
    (reports.page_outages, reports.PAGE_OUTAGES_SQL),
    (reports.landing_pages, reports.LANDING_PAGES_SQL),
    (history.click_history, history.CLICK_HISTORY_SQL),
    (documents.word_count_ranked, documents.WORD_COUNT_RANKED_SQL),
    (documents.word_count_running, documents.WORD_COUNT_RUNNING_SQL),
]

TABLE_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no table set {request.param}")
    return folder, duck_over(folder)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    assert_same_rows(job(spark, folder), sql, con)
