"""The request sampler enriches requests in a single shuffle whose partitions scale with the row count."""

import re

from fleetvitals.jobs.sample import read_landed_requests
from tests import rows
from tests.bulk import physical_plan, explicit_shuffle_partitions, patch_rows_per_task
from tests.support import land, settings, values


def test_requests_join_logins_databases_and_collectors_in_one_shuffle(
    spark, landing, feeds
):
    time = "12:00:12"
    requests = [
        rows.request(time, 7),
        rows.request(time, 51, sql_handle="unknown"),
        rows.request(time, 51, request_id=1),
        rows.request(time, 51, request_id=2, database_id=2),
        rows.request(time, 52, connection_id=None),
        rows.request(time, 53),
        rows.request(time, 99),
        rows.request(time, 99, server_id=2),
    ]
    sessions = [rows.session(time, session_id) for session_id in (7, 51, 99)]
    sessions += [
        rows.session(time, 52, connection_id=None),
        rows.session(time, 99, server_id=2),
    ]
    land(landing, "request_samples", requests * 2)
    land(landing, "session_samples", sessions * 2)
    land(landing, "server_snapshots", [rows.header(time)] * 2)
    land(
        landing,
        "master_files",
        [rows.master_file(time), rows.master_file(time, None, file_id=2)],
    )
    land(landing, "sql_texts", [{"sql_handle": "h", "batch_text": "select 1"}] * 2)

    with patch_rows_per_task(2), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        active = read_landed_requests(feeds)
        assert (
            len(re.findall(r"hashpartitioning\([^\n]*server_id", physical_plan(active)))
            == 1
        )
        assert max(explicit_shuffle_partitions(active)) >= 10
    assert values(
        active.select(
            "server_id",
            "session_id",
            "request_id",
            "login_name",
            "db_name",
            "is_sampled",
        )
    ) == [
        (1, 51, 1, "app", "sales", True),
        (1, 51, 2, "app", None, False),
        (2, 99, 0, "app", None, True),
    ]
