"""Table definitions for the monitoring store."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fleetvitals.sources.folders import Folder
from fleetvitals.sources.schemas import FEED_SCHEMAS, SNAPSHOT_KEY, SNAPSHOT_COLUMNS
from fleetvitals.store.table import Table


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, its primary key, and the timestamp column used for date partitioning."""

    schema: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None


def _define_history_table(columns_ddl: str, *key_columns: str) -> TableDefinition:
    return TableDefinition(
        f"{SNAPSHOT_COLUMNS}, {columns_ddl}",
        (*SNAPSHOT_KEY, *key_columns),
        "snapshot_time",
    )


HEADER_TABLE = "snapshot_header"

FACT_TABLES = {
    "perf_counters": _define_history_table(
        """object_name string, instance_name string, counter_name string, cntr_value bigint,
        base_cntr_value bigint, cntr_type bigint, rule_id bigint""",
        "object_name",
        "instance_name",
        "counter_name",
    ),
    "process_memory": _define_history_table(
        """physical_memory_in_use_kb bigint, locked_page_allocations_kb bigint, page_fault_count bigint,
        memory_utilization_percentage int, available_commit_limit_kb bigint,
        process_physical_memory_low boolean"""
    ),
    "memory_clerks": _define_history_table(
        """clerk_name string, total_kb bigint, allocated_kb bigint, total_kb_all_clerks bigint,
        snapshot_total_kb bigint, memory_available int""",
        "clerk_name",
    ),
    "file_stats": _define_history_table(
        """database_id bigint, file_id bigint, database_name string, logical_file_name string,
        type_desc string, logical_disk string, num_of_reads bigint, num_of_bytes_read bigint,
        io_stall_read_ms bigint, num_of_writes bigint, num_of_bytes_written bigint, io_stall_write_ms bigint,
        size_on_disk_bytes bigint""",
        "database_id",
        "file_id",
    ),
    "wait_stats": TableDefinition(
        FEED_SCHEMAS["wait_stats"], (*SNAPSHOT_KEY, "wait_type"), "snapshot_time"
    ),
}

HISTORY_TABLES = {
    HEADER_TABLE: _define_history_table("rules_version bigint"),
    **FACT_TABLES,
    "request_history": TableDefinition(
        """server_id bigint, runtime timestamp_ntz, session_id bigint, login_name string, host_name string,
        db_name string, individual_query string, parent_query string, request_status string,
        start_time timestamp_ntz, wait_type string, program_name string""",
        ("server_id", "runtime", "session_id"),
        "runtime",
    ),
}

SETUP_TABLES = {
    "counter_catalog": TableDefinition(
        FEED_SCHEMAS["counter_rules"], ("object_name", "instance_name", "counter_name")
    ),
    "wait_catalog": TableDefinition(FEED_SCHEMAS["wait_rules"], ("wait_pattern",)),
    "report_widths": TableDefinition("report_time_interval_minutes int"),
    "database_list": TableDefinition(
        "server_id bigint, database_name string", ("server_id", "database_name")
    ),
    "server_list": TableDefinition(
        """server_id bigint, physical_name string, servername string, service_name string,
        local_net_address string, local_tcp_port string"""
    ),
}

_QUARANTINE_DEFINITION = _define_history_table(
    "feed string, reason string, record string", "feed", "reason", "record"
)

QUARANTINE_TABLES = {
    # Rows rejected by the logger and the sampler. Each job has its own table because they run concurrently.
    "snapshot_quarantine": _QUARANTINE_DEFINITION,
    "request_quarantine": _QUARANTINE_DEFINITION,
    # Violations found by the constraint check.
    "violations": _define_history_table(
        "feed string, violation string, record string, row_count bigint",
        "feed",
        "violation",
        "record",
    ),
}

# Tracks each snapshot's total row count across feeds as of its last ingestion by the batch logger.
DELIVERIES_TABLE = "deliveries"

TABLES = {
    **HISTORY_TABLES,
    **SETUP_TABLES,
    **QUARANTINE_TABLES,
    DELIVERIES_TABLE: _define_history_table("landed_rows bigint"),
}


class Store:
    """A directory with one subdirectory per table. Look up tables by name, as in ``store["wait_stats"]``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def __getitem__(self, name: str) -> Table:
        return Table(self.folder / name, TABLES[name].key, TABLES[name].dated_by)

    def ensure(self, name: str) -> Table:
        """Return the table, creating it if needed and adding any declared columns that are missing."""
        declared_schema = StructType.fromDDL(TABLES[name].schema)
        table = self[name].create(declared_schema)
        table.widen(declared_schema)
        return table
