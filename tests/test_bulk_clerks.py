"""Memory clerk reports use no broadcasts and no shuffles with a fixed partition count."""

import re

from fleetvitals.plans import memory
from tests import rows
from tests.bulk import land_fleet, physical_plan, patch_rows_per_task
from tests.support import assert_same_rows, land, run_sql

IMPLICIT_EXCHANGE_PATTERN = "BroadcastExchange|ENSURE_REQUIREMENTS"


def test_memory_limit_and_version_are_joined_without_implicit_exchanges(spark, landing):
    land_fleet(landing)
    limit = [{"setting_name": "max server memory (MB)", "setting_value": "4096"}]
    land(
        landing, "server_snapshots", [rows.header("14:00:12", configurations=limit)] * 2
    )
    land(
        landing,
        "memory_clerks",
        [rows.clerk("14:00:12", "CACHE", 100), rows.clerk("14:00:12", "TINY", 1)],
    )
    with patch_rows_per_task():
        history = memory.collect_memory_clerks(spark, str(landing))
    assert not re.search(IMPLICIT_EXCHANGE_PATTERN, physical_plan(history))
    assert history.filter("memory_available = 4096").count() == 2
    assert_same_rows(history, run_sql(memory.COLLECT_MEMORY_CLERKS_SQL, landing))


def test_hourly_breakdown_is_aggregated_without_implicit_exchanges(spark, landing):
    land_fleet(landing)
    land(landing, "memory_clerks", [rows.clerk("12:00:12", "LARGE", 10**6)])
    with patch_rows_per_task():
        breakdown = memory.memory_clerk_breakdown(spark, str(landing))
    assert not re.search(IMPLICIT_EXCHANGE_PATTERN, physical_plan(breakdown))
    assert_same_rows(breakdown, run_sql(memory.MEMORY_CLERK_BREAKDOWN_SQL, landing))
