"""Readers for text feeds: JSON Lines for the header feed, and CSV with a header row for the others.

CSV is read line by line so that large files are splittable and a truncated line cannot corrupt other records.
Multiline records are then reassembled; only their lines and neighbouring lines are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.operators.joins import may_broadcast
from fleetvitals.sources.report_files import QUOTING
from fleetvitals.sources.schemas import (
    FEED_SCHEMAS,
    HEADER_FEED,
    NULLABLE_COLUMNS,
    SNAPSHOT_FEEDS,
)

RAW_TEXT = "raw_text"
SOURCE_FILE = "source_file"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": RAW_TEXT,
    "timestampNTZFormat": TIME_FORMAT,
}
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
# Match the lines that open and close a multiline quoted value. Snapshot records start with a server ID and a date.
_MULTILINE_START_PATTERN = rf'\A(?:{_FIELD_PATTERN},)++"{_QUOTED_CONTENT_PATTERN}\z'
_MULTILINE_END_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z'
_SNAPSHOT_START_PATTERN = r'\A"?-?\d+"?,"?\d{4}-'
_BLOCK_KEY = [SOURCE_FILE, "block"]
_BLOCK_LINES = 1024


def read_landed_text(
    spark: SparkSession, feed: str, path: str, multi_line: bool = True
) -> DataFrame:
    """Read a text feed with its declared schema, adding ``source_file`` and, for malformed records, ``raw_text``.

    A record is malformed if it fails to parse, has an unterminated quote, or is missing a required value.
    In the last case, ``raw_text`` holds the parsed values as JSON. If no value contains a line break,
    disable ``multi_line`` to save a pass over the files.
    """
    schema = f"{FEED_SCHEMAS[feed]}, {RAW_TEXT} string"
    if feed == HEADER_FEED:
        df = spark.read.schema(schema).options(**_PARSER_OPTIONS).json(path)
        df = df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
    else:
        lines_df = _read_lines(spark, path)
        df = _parse_records(
            _merge_multiline_records(lines_df, feed) if multi_line else lines_df, schema
        )
    data_columns = df.drop(RAW_TEXT, SOURCE_FILE).columns
    is_missing_required = F.expr(
        " OR ".join(
            f"{column} IS NULL"
            for column in data_columns
            if column not in NULLABLE_COLUMNS[feed]
        )
    )
    return df.withColumn(
        RAW_TEXT,
        F.coalesce(
            RAW_TEXT, F.when(is_missing_required, F.to_json(F.struct(*data_columns)))
        ),
    )


def _has_odd_quotes() -> Column:
    return (F.length("text") - F.length(F.replace("text", F.lit('"')))) % 2 == 1


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its source file, its block of consecutive lines, and an ID that increases within the block."""
    numbered_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").alias("text"),
    )
    return numbered_df.withColumn(
        "block", F.expr(f"struct(split, number DIV {_BLOCK_LINES} AS part)")
    ).drop("split")


def _merge_multiline_records(lines_df: DataFrame, feed: str) -> DataFrame:
    """Reassemble CSV records that span multiple lines.

    A line that opens a quoted value is concatenated with the lines up to and including the next one with
    unbalanced quotes, provided that line closes the value.
    """
    text = F.col("text")
    is_multiline_start = text.rlike(_MULTILINE_START_PATTERN) & (
        text.rlike(_SNAPSHOT_START_PATTERN) if feed in SNAPSHOT_FEEDS else F.lit(True)
    )
    role = (
        F.when(is_multiline_start, "opens")
        .when(text.rlike(_MULTILINE_END_PATTERN), "closes")
        .otherwise("stray")
    )
    classified_df = lines_df.withColumn("role", F.when(_has_odd_quotes(), role))
    multiline_blocks_df = _find_multiline_blocks(classified_df)
    block_count = multiline_blocks_df.count()
    if not block_count:
        return lines_df
    multiline_blocks_df = multiline_blocks_df.hint(
        "broadcast" if may_broadcast(block_count) else "shuffle_hash"
    )

    asc_window, desc_window = (
        Window.partitionBy(_BLOCK_KEY).orderBy(order)
        for order in (F.asc("number"), F.desc("number"))
    )
    quote_marker = F.when(
        F.isnotnull("role"),
        F.struct("role", "block", F.count("role").over(asc_window).alias("place")),
    )
    previous_marker = F.coalesce(
        _last_non_null("mark", asc_window, until=-1), "mark_before"
    )
    next_role = F.coalesce(_last_non_null("role", desc_window, until=0), "role_after")
    is_continuation = (previous_marker["role"] == "opens") & (next_role == "closes")
    record_key = F.when(F.col("role") == "opens", F.col("mark")).when(
        is_continuation, previous_marker
    )
    keyed_df = (
        classified_df.join(multiline_blocks_df, _BLOCK_KEY)
        .withColumn("mark", quote_marker)
        .withColumn("opener", record_key)
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "number", "text")))[
        "text"
    ]
    lines_by_record = keyed_df.filter(F.isnotnull("opener")).groupBy(
        SOURCE_FILE, "opener"
    )
    merged_df = lines_by_record.agg(
        F.array_join(sorted_lines, "\n").alias("text")
    ).drop("opener")
    passthrough_df = lines_df.join(multiline_blocks_df, _BLOCK_KEY, "left_anti").select(
        SOURCE_FILE, "text"
    )
    return (
        keyed_df.filter(F.isnull("opener"))
        .select(SOURCE_FILE, "text")
        .union(merged_df)
        .union(passthrough_df)
    )


def _find_multiline_blocks(classified_df: DataFrame) -> DataFrame:
    """Return the blocks that may contain part of a multiline value.

    ``mark_before`` and ``role_after`` describe the nearest lines with unbalanced quotes in earlier and later blocks.
    """
    unbalanced_line_id = F.when(F.isnotnull("role"), F.col("number"))
    file_window = Window.partitionBy(SOURCE_FILE)
    opening_line_id, closing_line_id = (
        F.when(F.col("role") == role, F.col("number")) for role in ("opens", "closes")
    )

    def get_boundary_role(agg_fn: Callable[[Column], Column]) -> Column:
        # Aggregate only numeric IDs to avoid sorting the lines.
        default_role = F.when(F.count("role") > 0, "stray")
        return (
            F.when(agg_fn(unbalanced_line_id) == agg_fn(opening_line_id), "opens")
            .when(agg_fn(unbalanced_line_id) == agg_fn(closing_line_id), "closes")
            .otherwise(default_role)
        )

    last_marker = F.struct(
        get_boundary_role(F.max).alias("role"), "block", F.count("role").alias("place")
    )
    boundaries_df = classified_df.groupBy(_BLOCK_KEY).agg(
        F.when(F.count("role") > 0, last_marker).alias("last_mark"),
        get_boundary_role(F.min).alias("first_role"),
        F.count(opening_line_id).alias("openings"),
    )
    return (
        boundaries_df.withColumn(
            "mark_before",
            _last_non_null("last_mark", file_window.orderBy("block"), until=-1),
        )
        .withColumn(
            "role_after",
            _last_non_null(
                "first_role", file_window.orderBy(F.desc("block")), until=-1
            ),
        )
        .filter(
            "openings > 0 OR (mark_before.role = 'opens' AND coalesce(first_role, role_after) = 'closes')"
        )
        .select(*_BLOCK_KEY, "mark_before", "role_after")
    )


def _last_non_null(column: str, order: WindowSpec, until: int) -> Column:
    return F.last(column, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, until)
    )


def _parse_records(records_df: DataFrame, schema: str) -> DataFrame:
    """Parse CSV records into columns, skipping blank lines and header rows."""
    text = F.col("text")
    first_column = StructType.fromDDL(schema).names[0]
    parsed_record = F.from_csv(text, F.lit(schema), _PARSER_OPTIONS | QUOTING)
    return (
        records_df.select(SOURCE_FILE, F.rtrim(text, F.lit("\r")).alias("text"))
        .filter(~text.rlike(rf'(?i)\A(\s*\z|\x{{FEFF}}?"?{first_column}"?,)'))
        # A generator blocks predicate pushdown, so each record is parsed only once.
        .select(F.inline(F.array(parsed_record)), SOURCE_FILE, text)
        .withColumn(
            RAW_TEXT, F.when(_has_odd_quotes(), text).otherwise(F.col(RAW_TEXT))
        )
        .drop("text")
    )
