"""Factory functions for feed rows. All names, logins and statements in the tests are synthetic."""

from datetime import datetime

from fleetvitals.operators.clerks import ALLOCATION_COLUMNS
from fleetvitals.operators.counter_rules import GAUGE_TYPE
from fleetvitals.operators.counters import CPU_OBJECT
from tests.support import at


def _snapshot(time: str | datetime) -> dict:
    return {"snapshot_time": at(time) if isinstance(time, str) else time}


def header(time, **overrides) -> dict:
    row = _snapshot(time)
    return {
        **row,
        "shipped_at": row["snapshot_time"],
        "collector_session_id": 99,
        **overrides,
    }


def counter(
    time, name, value, kind=GAUGE_TYPE, instance="", obj="Engine:Cache", **overrides
) -> dict:
    counter_key = {"object_name": obj, "instance_name": instance, "counter_name": name}
    return {
        **_snapshot(time),
        **counter_key,
        "cntr_value": value,
        "cntr_type": kind,
        **overrides,
    }


def counter_rule(name, base=None, collected=True, instance="", obj="Cache") -> dict:
    counter_key = {"object_name": obj, "instance_name": instance, "counter_name": name}
    return {**counter_key, "base_counter_name": base, "is_collected": collected}


def wait(time, wait_type, total, **overrides) -> dict:
    metrics = dict.fromkeys(
        [
            "waiting_tasks_count",
            "wait_time_ms",
            "max_wait_time_ms",
            "signal_wait_time_ms",
        ],
        total,
    )
    return {**_snapshot(time), "wait_type": wait_type, **metrics, **overrides}


def wait_rule(pattern, category, ignored=False) -> dict:
    return {"wait_pattern": pattern, "category_name": category, "is_ignored": ignored}


def request(time, session_id, blocker=None, **overrides) -> dict:
    row = _snapshot(time)
    return {
        **row,
        "session_id": session_id,
        "request_id": 0,
        "connection_id": f"c{session_id}",
        "database_id": 1,
        "sql_handle": "h",
        "statement_start_offset": 0,
        "statement_end_offset": -1,
        "request_status": "running",
        "start_time": row["snapshot_time"],
        "blocking_session_id": blocker,
        "cpu_time_ms": 0,
        **overrides,
    }


def session(time, session_id, **overrides) -> dict:
    connection = {"session_id": session_id, "connection_id": f"c{session_id}"}
    return {**_snapshot(time), **connection, "login_name": "app", **overrides}


def file_io(time, reads=0, stall=0, size=0, **overrides) -> dict:
    defaults = dict.fromkeys(
        [
            "num_of_bytes_read",
            "num_of_writes",
            "num_of_bytes_written",
            "io_stall_write_ms",
        ],
        0,
    )
    metrics = {
        **defaults,
        "num_of_reads": reads,
        "io_stall_read_ms": stall,
        "size_on_disk_bytes": size,
    }
    return {**_snapshot(time), "database_id": 1, "file_id": 1, **metrics, **overrides}


def master_file(time, database="sales", **overrides) -> dict:
    metadata = {
        "database_name": database,
        "file_name": "data",
        "type_desc": "ROWS",
        "physical_name": "c:\\data.mdf",
    }
    return {**_snapshot(time), "database_id": 1, "file_id": 1, **metadata, **overrides}


def clerk(time, clerk_type, pages_kb, **overrides) -> dict:
    clerk_key = {
        "clerk_address": clerk_type,
        "clerk_type": clerk_type,
        "memory_node_id": 0,
    }
    return {
        **_snapshot(time),
        **clerk_key,
        **dict.fromkeys(ALLOCATION_COLUMNS, 0),
        "pages_kb": pages_kb,
        **overrides,
    }


def health_xml(process="30", idle="55") -> str:
    return (
        '<Record id="1" type="RING_BUFFER_SCHEDULER_MONITOR" time="5"><SchedulerMonitorEvent><SystemHealth>'
        f"<ProcessUtilization>{process}</ProcessUtilization><SystemIdle>{idle}</SystemIdle>"
        "<RunQueue>2</RunQueue></SystemHealth></SchedulerMonitorEvent></Record>"
    )


def ring_record(
    time, xml, ticks=1, kind="RING_BUFFER_SCHEDULER_MONITOR", **overrides
) -> dict:
    return {
        **_snapshot(time),
        "ring_buffer_type": kind,
        "ms_ticks": ticks,
        "record_xml": xml,
        **overrides,
    }


def cpu(time, process, idle=0, **overrides) -> dict:
    return ring_record(time, health_xml(process, idle), **overrides)


def cpu_rule(instance) -> dict:
    return counter_rule("Processor Time %", instance=instance, obj=CPU_OBJECT)
