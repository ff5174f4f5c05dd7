"""Inventory queries for a new store filter out unneeded rows before the first shuffle."""

import re

import pytest

from fleetvitals.plans import inventory
from tests import rows
from tests.bulk import land_fleet, physical_plan, patch_rows_per_task
from tests.support import land, settings, values


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (
            inventory.database_inventory,
            "database_name",
            ["mssqlsystemresource", "sales"],
        ),
        (inventory.server_inventory, "local_net_address", ["first"]),
    ],
)
def test_inventory_applies_bloom_filter_in_scan_stage(
    spark, landing, query, column, expected
):
    land_fleet(landing)
    land(
        landing, "master_files", [rows.master_file("12:01:12", "later", database_id=2)]
    )
    sessions = [
        ("12:00:12", 51, "user"),
        ("12:01:12", 99, "first"),
        ("12:02:12", 99, "later"),
    ]
    land(
        landing,
        "session_samples",
        [rows.session(time, n, local_net_address=name) for time, n, name in sessions]
        * 2,
    )
    with patch_rows_per_task(2), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result = query(spark, str(landing))
        plan_above_scan = re.split(
            rf"FileScan parquet \[[^\]]*{column}", physical_plan(result)
        )[0]
    assert "sieve_word" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    assert values(result.filter("server_id = 1").select(column)) == [
        (value,) for value in expected
    ]
