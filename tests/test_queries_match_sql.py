"""Check that each built-in query expressible in SQL returns the same rows as its SQL equivalent in DuckDB.

The queries run on a sample fleet combined with an edge-case copy of that fleet.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetvitals.plans import (
    blocking,
    counters,
    cpu,
    exports,
    files,
    gauges,
    inventory,
    memory,
    overview,
    requests,
    snapshots,
    store,
    streams,
    waits,
)
from tests.odd_fleet import land_edge_case_fleet
from tests.support import assert_same_rows, run_sql, sample_data

EQUIVALENT_SQL = {
    snapshots.snapshot_headers: snapshots.SNAPSHOT_HEADERS_SQL,
    snapshots.latest_snapshots: snapshots.LATEST_SNAPSHOTS_SQL,
    snapshots.expired_snapshots: snapshots.EXPIRED_SNAPSHOTS_SQL,
    snapshots.time_intervals: snapshots.TIME_INTERVALS_SQL,
    snapshots.covered_buckets: snapshots.COVERED_BUCKETS_SQL,
    snapshots.collection_gaps: snapshots.COLLECTION_GAPS_SQL,
    snapshots.server_restarts: snapshots.SERVER_RESTARTS_SQL,
    inventory.database_inventory: inventory.DATABASE_INVENTORY_SQL,
    inventory.server_inventory: inventory.SERVER_INVENTORY_SQL,
    inventory.server_versions: inventory.SERVER_VERSIONS_SQL,
    inventory.configuration_history: inventory.CONFIGURATION_HISTORY_SQL,
    cpu.latest_cpu: cpu.LATEST_CPU_SQL,
    cpu.fleet_cpu_outliers: cpu.FLEET_CPU_OUTLIERS_SQL,
    counters.collect_counters: counters.COLLECT_COUNTERS_SQL,
    counters.counter_endpoints: counters.COUNTER_ENDPOINTS_SQL,
    counters.counter_report: counters.COUNTER_REPORT_SQL,
    counters.counter_report_multi_width: counters.COUNTER_REPORT_MULTI_WIDTH_SQL,
    counters.counter_rollup: counters.COUNTER_ROLLUP_SQL,
    counters.counter_names: counters.COUNTER_NAMES_SQL,
    counters.compare_counters: counters.COMPARE_COUNTERS_SQL,
    counters.uncollected_counters: counters.UNCOLLECTED_COUNTERS_SQL,
    counters.response_time_percentiles: counters.RESPONSE_TIME_PERCENTILES_SQL,
    counters.counter_correlations: counters.COUNTER_CORRELATIONS_SQL,
    gauges.gauge_anomalies: gauges.GAUGE_ANOMALIES_SQL,
    gauges.gauge_chart_points: gauges.GAUGE_CHART_POINTS_SQL,
    gauges.gauge_change_points: gauges.GAUGE_CHANGE_POINTS_SQL,
    memory.memory_limits: memory.MEMORY_LIMITS_SQL,
    memory.memory_report: memory.MEMORY_REPORT_SQL,
    memory.memory_report_multi_width: memory.MEMORY_REPORT_MULTI_WIDTH_SQL,
    memory.memory_rollup: memory.MEMORY_ROLLUP_SQL,
    memory.memory_series_filled: memory.MEMORY_SERIES_FILLED_SQL,
    memory.memory_pressure_episodes: memory.MEMORY_PRESSURE_EPISODES_SQL,
    memory.memory_smoothed_forecast: memory.MEMORY_SMOOTHED_FORECAST_SQL,
    memory.clerk_node_totals: memory.CLERK_NODE_TOTALS_SQL,
    memory.collect_memory_clerks: memory.COLLECT_MEMORY_CLERKS_SQL,
    memory.memory_clerk_breakdown: memory.MEMORY_CLERK_BREAKDOWN_SQL,
    files.database_resource_usage: files.DATABASE_RESOURCE_USAGE_SQL,
    files.collect_file_stats: files.COLLECT_FILE_STATS_SQL,
    files.volume_io_latency: files.VOLUME_IO_LATENCY_SQL,
    files.database_growth: files.DATABASE_GROWTH_SQL,
    files.fleet_storage_totals: files.FLEET_STORAGE_TOTALS_SQL,
    files.file_growth_forecast: files.FILE_GROWTH_FORECAST_SQL,
    waits.categorised_waits: waits.CATEGORISED_WAITS_SQL,
    waits.wait_rollup: waits.WAIT_ROLLUP_SQL,
    waits.refresh_wait_rollup: waits.REFRESH_WAIT_ROLLUP_SQL,
    waits.wait_deltas: waits.WAIT_DELTAS_SQL,
    waits.top_waits: waits.TOP_WAITS_SQL,
    waits.wait_period_comparison: waits.WAIT_PERIOD_COMPARISON_SQL,
    requests.request_statements: requests.REQUEST_STATEMENTS_SQL,
    requests.sample_requests: requests.SAMPLE_REQUESTS_SQL,
    requests.long_or_blocked_sessions: requests.LONG_OR_BLOCKED_SESSIONS_SQL,
    requests.request_lifetimes: requests.REQUEST_LIFETIMES_SQL,
    requests.top_statements: requests.TOP_STATEMENTS_SQL,
    requests.statement_fingerprints: requests.STATEMENT_FINGERPRINTS_SQL,
    requests.active_load_by_category: requests.ACTIVE_LOAD_BY_CATEGORY_SQL,
    requests.batches_during_cpu_peaks: requests.BATCHES_DURING_CPU_PEAKS_SQL,
    blocking.blocking_chains: blocking.BLOCKING_CHAINS_SQL,
    blocking.head_blockers: blocking.HEAD_BLOCKERS_SQL,
    overview.report_views_sql: overview.REPORT_VIEWS_SQL,
    overview.server_health_hourly: overview.SERVER_HEALTH_HOURLY_SQL,
    store.setup_store: store.SETUP_STORE_SQL,
    store.collect_snapshots: store.COLLECT_SNAPSHOTS_SQL,
    store.apply_retention: store.APPLY_RETENTION_SQL,
    store.archive_expired_history: store.ARCHIVED_HISTORY_SQL,
    store.constraint_violations: store.CONSTRAINT_VIOLATIONS_SQL,
    exports.export_reports_csv: exports.EXPORT_SUMMARY_SQL,
    exports.export_reports_xml: exports.EXPORT_SUMMARY_SQL,
    exports.run_monitor_cycle: exports.MONITOR_CYCLE_SQL,
    exports.dashboard_counter_series: exports.DASHBOARD_COUNTER_SERIES_SQL,
    exports.dashboard_memory_series: exports.DASHBOARD_MEMORY_SERIES_SQL,
    streams.stream_collect_snapshots: store.COLLECT_SNAPSHOTS_SQL,
    streams.stream_sample_requests: streams.STREAM_SAMPLE_REQUESTS_SQL,
    streams.stream_memory_report: streams.STREAM_MEMORY_REPORT_SQL,
    streams.stream_counter_report: streams.STREAM_COUNTER_REPORT_SQL,
    streams.stream_wait_rollup: streams.STREAM_WAIT_ROLLUP_SQL,
    streams.stream_latest_counters: streams.STREAM_LATEST_COUNTERS_SQL,
    streams.stream_slow_io_alerts: streams.STREAM_SLOW_IO_ALERTS_SQL,
    streams.stream_blocking_episodes: streams.STREAM_BLOCKING_EPISODES_SQL,
    streams.stream_load_by_program: streams.STREAM_LOAD_BY_PROGRAM_SQL,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd_fleet")
    land_edge_case_fleet(sample_data("sf0.001"), folder)
    return str(folder)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because one small query leaves most cores idle."""
    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda query_fn=query: query_fn(spark, data_dir).toArrow())
        for query in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EQUIVALENT_SQL, ids=lambda query: query.__name__)
def test_query_matches_equivalent_sql(results, data_dir, query):
    expected = run_sql(EQUIVALENT_SQL[query], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[query].result(), expected)
