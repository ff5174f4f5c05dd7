"""Attribution of a server's CPU and file I/O to its databases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.clock import date_of
from fleetvitals.operators.files import FILE_READING_KEY, compute_io_deltas
from fleetvitals.operators.joins import union_all
from fleetvitals.operators.requests import deduplicate_requests, is_user_session
from fleetvitals.operators.sequences import with_previous_max

_DATABASE_DAY_KEY = ["server_id", "usage_date", "database_id"]


def database_resource_usage(
    requests: DataFrame, file_io: DataFrame, master_files: DataFrame
) -> DataFrame:
    """Compute each database's daily sampled CPU time and I/O bytes, and its share of the server total for each."""

    def server_share(measure: str) -> Column:
        return F.try_divide(
            measure, F.sum(measure).over(Window.partitionBy("server_id", "usage_date"))
        )

    measures = ["cpu_ms", "io_bytes"]
    return (
        union_all([_cpu_deltas(requests), _io_byte_deltas(file_io)])
        .groupBy(_DATABASE_DAY_KEY)
        .agg(*(F.zeroifnull(F.sum(measure)).alias(measure) for measure in measures))
        .join(_latest_daily_names(master_files), _DATABASE_DAY_KEY, "left")
        .select(*_DATABASE_DAY_KEY, "database_name", *measures)
        .withColumns(
            {"cpu_share": server_share("cpu_ms"), "io_share": server_share("io_bytes")}
        )
    )


def _select_with_usage_date(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.select(
        "server_id",
        date_of("snapshot_time").alias("usage_date"),
        "database_id",
        *columns
    )


def _cpu_deltas(requests: DataFrame) -> DataFrame:
    """Compute each sample's CPU increase over the request's previous maximum, since reported CPU time is cumulative."""
    samples = deduplicate_requests(
        requests.filter(is_user_session()), "start_time", "database_id", "cpu_time_ms"
    )
    with_peak = with_previous_max(
        samples, ["server_id", "session_id", "request_id", "start_time"], "cpu_time_ms"
    )
    return _select_with_usage_date(
        with_peak,
        F.greatest(F.col("cpu_time_ms") - F.zeroifnull("earlier_peak"), F.lit(0)).alias(
            "cpu_ms"
        ),
    )


def _io_byte_deltas(file_io: DataFrame) -> DataFrame:
    io_bytes = F.col("num_of_bytes_read") + F.col("num_of_bytes_written")
    return _select_with_usage_date(
        compute_io_deltas(file_io.dropDuplicates(FILE_READING_KEY)),
        io_bytes.alias("io_bytes"),
    )


def _latest_daily_names(master_files: DataFrame) -> DataFrame:
    """Return the latest name per database and day. Spark applies the rank limit before the shuffle."""
    names = _select_with_usage_date(
        master_files.filter(F.isnotnull("database_name")),
        "snapshot_time",
        "database_name",
    )
    latest_first = Window.partitionBy(_DATABASE_DAY_KEY).orderBy(
        F.desc("snapshot_time"), "database_name"
    )
    return (
        names.withColumn("age", F.row_number().over(latest_first))
        .filter("age = 1")
        .drop("age", "snapshot_time")
    )
