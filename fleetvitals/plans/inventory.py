"""Fleet inventory queries."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators import inventory
from fleetvitals.plans.inputs import create_temp_folder
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.schemas import HEADER_FEED
from fleetvitals.store.table import Table


def database_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the databases in each server's first snapshot, plus the hidden resource database."""
    return inventory.database_inventory(Feeds(spark, data_dir)["master_files"])


DATABASE_INVENTORY_SQL = """
SELECT server_id, min(database_name) AS database_name
FROM (
    SELECT server_id, database_name FROM master_files
    QUALIFY snapshot_time = min(snapshot_time) OVER (PARTITION BY server_id)
    UNION SELECT server_id, 'mssqlsystemresource' FROM master_files)
WHERE database_name IS NOT NULL
GROUP BY server_id, lower(rtrim(database_name, ' '))
"""


def server_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's machine, server and service names, with its collector connection's address and port."""
    feeds = Feeds(spark, data_dir)
    return inventory.server_inventory(feeds[HEADER_FEED], feeds["session_samples"])


SERVER_INVENTORY_SQL = """
SELECT server_id, physical_name, servername, service_name, local_net_address,
    local_tcp_port::VARCHAR AS local_tcp_port
FROM (SELECT DISTINCT * FROM server_snapshots)
JOIN (SELECT DISTINCT * FROM session_samples) USING (server_id, snapshot_time)
WHERE session_id = collector_session_id AND connection_id IS NOT NULL
QUALIFY snapshot_time = min(snapshot_time) OVER (PARTITION BY server_id)
"""


def server_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each server's product versions, with parsed version numbers and first and last seen times."""
    return inventory.server_versions(Feeds(spark, data_dir)[HEADER_FEED])


SERVER_VERSIONS_SQL = r"""
SELECT server_id, product_version,
    CASE WHEN regexp_matches(product_version, '^[0-9]{1,8}\.[0-9]')
        THEN left(product_version, instr(product_version, '.') + 1)::DECIMAL(10, 2) END AS version_major,
    CASE WHEN regexp_full_match(split(product_version, '.')[-2], '[0-9]{1,8}')
        THEN split(product_version, '.')[-2]::DECIMAL(10, 2) END AS version_minor,
    coalesce(version_major < 11, false) AS is_legacy,
    min(snapshot_time) AS first_seen, max(snapshot_time) AS last_seen, count(DISTINCT snapshot_time) AS snapshots
FROM server_snapshots WHERE product_version IS NOT NULL GROUP BY 1, 2
"""


def configuration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back an SCD Type 2 table of server settings, with each value's validity period."""
    history_df = inventory.configuration_history(Feeds(spark, data_dir)[HEADER_FEED])
    return (
        Table(create_temp_folder(spark, "configuration_history"))
        .create_from(history_df)
        .read()
    )


CONFIGURATION_HISTORY_SQL = """
WITH entries AS (
    SELECT server_id, snapshot_time, unnest(configurations) AS entry, generate_subscripts(configurations, 1) AS place
    FROM server_snapshots),
observed AS (
    SELECT server_id, snapshot_time, lower(rtrim(entry.setting_name, ' ')) AS setting_name, entry.setting_value
    FROM entries WHERE entry.setting_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server_id, snapshot_time, setting_name ORDER BY place) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY server_id, setting_name ORDER BY snapshot_time)
        - row_number() OVER (PARTITION BY server_id, setting_name, setting_value ORDER BY snapshot_time) AS run
    FROM observed)
SELECT server_id, setting_name, min(snapshot_time) AS valid_from,
    lead(min(snapshot_time)) OVER (PARTITION BY server_id, setting_name ORDER BY min(snapshot_time)) AS valid_to,
    setting_value, count(*) AS observations
FROM numbered GROUP BY server_id, setting_name, setting_value, run
"""
