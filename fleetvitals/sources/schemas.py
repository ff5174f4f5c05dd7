"""Declared schemas for the collector feeds and the two rule tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOT_KEY = ["server_id", "snapshot_time"]
SNAPSHOT_COLUMNS = "server_id bigint, snapshot_time timestamp_ntz"

HEADER_FEED = "server_snapshots"

# Feeds with one or more rows per snapshot.
SNAPSHOT_FEEDS = {
    HEADER_FEED: f"""
        {SNAPSHOT_COLUMNS}, shipped_at timestamp_ntz, product_version string, physical_name string,
        servername string, service_name string, collector_session_id bigint,
        configurations array<struct<setting_name string, setting_value string>>,
        physical_memory_in_bytes bigint, physical_memory_kb bigint, physical_memory_in_use_kb bigint,
        locked_page_allocations_kb bigint, page_fault_count bigint, memory_utilization_percentage int,
        available_commit_limit_kb bigint, process_physical_memory_low boolean""",
    "counter_samples": f"""
        {SNAPSHOT_COLUMNS}, object_name string, counter_name string, instance_name string,
        cntr_value bigint, cntr_type bigint""",
    "ring_buffers": f"{SNAPSHOT_COLUMNS}, ring_buffer_type string, ms_ticks bigint, record_xml string",
    "memory_clerks": f"""
        {SNAPSHOT_COLUMNS}, clerk_address string, clerk_type string, memory_node_id bigint,
        single_pages_kb bigint, pages_kb bigint, virtual_memory_reserved_kb bigint,
        virtual_memory_committed_kb bigint, awe_allocated_kb bigint, shared_memory_reserved_kb bigint,
        shared_memory_committed_kb bigint""",
    "master_files": f"""
        {SNAPSHOT_COLUMNS}, database_id bigint, file_id bigint, database_name string, file_name string,
        type_desc string, physical_name string""",
    "file_io": f"""
        {SNAPSHOT_COLUMNS}, database_id bigint, file_id bigint, num_of_reads bigint, num_of_bytes_read bigint,
        io_stall_read_ms bigint, num_of_writes bigint, num_of_bytes_written bigint, io_stall_write_ms bigint,
        size_on_disk_bytes bigint""",
    "wait_stats": f"""
        {SNAPSHOT_COLUMNS}, wait_type string, waiting_tasks_count bigint, wait_time_ms bigint,
        max_wait_time_ms bigint, signal_wait_time_ms bigint""",
    "session_samples": f"""
        {SNAPSHOT_COLUMNS}, session_id bigint, connection_id string, login_name string, host_name string,
        program_name string, local_net_address string, local_tcp_port int""",
    "request_samples": f"""
        {SNAPSHOT_COLUMNS}, session_id bigint, request_id bigint, connection_id string, database_id bigint,
        sql_handle string, statement_start_offset int, statement_end_offset int, request_status string,
        start_time timestamp_ntz, wait_type string, blocking_session_id bigint, cpu_time_ms bigint""",
}

COLLECTED_FEEDS = {
    **SNAPSHOT_FEEDS,
    "sql_texts": "sql_handle string, batch_text string",
}

FEED_SCHEMAS = {
    **COLLECTED_FEEDS,
    "counter_rules": """
        object_name string, instance_name string, counter_name string, base_counter_name string,
        is_collected boolean""",
    "wait_rules": "wait_pattern string, category_name string, is_ignored boolean",
}

# Columns that a collector may leave null. The jobs assume all other columns are non-null.
NULLABLE_COLUMNS = {
    HEADER_FEED: """
        product_version physical_name servername service_name configurations physical_memory_in_bytes
        physical_memory_kb physical_memory_in_use_kb locked_page_allocations_kb page_fault_count
        memory_utilization_percentage available_commit_limit_kb process_physical_memory_low""".split(),
    "counter_samples": ["instance_name"],
    "ring_buffers": ["record_xml"],
    "memory_clerks": ["single_pages_kb", "pages_kb"],
    "master_files": ["database_name"],
    "file_io": [],
    "wait_stats": [],
    "session_samples": [
        "connection_id",
        "host_name",
        "program_name",
        "local_net_address",
        "local_tcp_port",
    ],
    "request_samples": """
        connection_id sql_handle statement_start_offset statement_end_offset wait_type
        blocking_session_id""".split(),
    "sql_texts": ["batch_text"],
}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it are eliminated from the plan."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )
