"""Archive web pages as WARC files, deduplicating payloads that meet a size threshold."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.llm.warc_source import read_warc, write_warc
from fleetvitals.operators.joins import is_small
from fleetvitals.workspace import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> None:
    """Append one WARC record per row of ``pages(page_id, url, html)`` to the directory at ``path``.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the smallest id becomes the ``response``, and the others become ``revisit`` records that
    reference it. The page id is stored in the ``Page-ID`` header.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL defaults to ``about:blank``,
    and a page with a null id is always a response. Duplicate rows are written as identical records. Other
    columns are ignored, and empty input produces an empty archive.
    """
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    candidates = payloads.filter(
        (F.length("payload") >= min_revisit_bytes) & F.isnotnull("page_id")
    )
    id_ranges = candidates.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    originals = materialize(
        id_ranges.filter("first_id < last_id").drop("last_id"), "original-pages"
    )

    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = F.col("page_id") > F.col("first_id")
    http_header = F.concat(
        F.lit(_HTTP_HEADER_PREFIX),
        F.length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    ).cast("binary")
    lookup = (
        F.broadcast(originals)
        if is_small(originals)
        else originals.hint("shuffle_hash")
    )
    records = payloads.join(lookup, "digest", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("warc_type"),
        _record_id("page_id", date).alias("warc_record_id"),
        date.alias("warc_date"),
        F.col("url").alias("warc_target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("warc_payload_digest"),
        F.when(is_revisit, _REVISIT_PROFILE).alias("warc_profile"),
        F.when(is_revisit, _record_id("first_id", date)).alias("warc_refers_to"),
        "page_id",
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    write_warc(records, path)


def read_archived_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for each archived page.

    Size and SHA-256 are computed from the stored bytes. A revisit inherits both from the response it references,
    and ``refers_to`` holds that response's page id. The revisit scan does not decode payloads.
    """

    def read_records(warc_type: str, columns: str) -> DataFrame:
        return read_warc(
            spark,
            path,
            f"warc_type string, page_id bigint, {columns}",
            F.col("warc_type") == warc_type,
        )

    payload_stats = read_records(
        "response", "warc_record_id string, payload binary"
    ).select(
        F.col("warc_record_id").alias("response_id"),
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    responses = materialize(payload_stats, "responses")
    revisit_records = read_records("revisit", "warc_refers_to string")
    revisits = materialize(
        revisit_records.select("page_id", F.col("warc_refers_to").alias("response_id")),
        "revisits",
    )
    referenced_responses = responses.join(
        revisits.select("response_id").distinct(), "response_id"
    ).distinct()
    targets = materialize(
        referenced_responses.withColumnRenamed("page_id", "refers_to"), "revisited"
    )
    resolved = revisits.join(targets, "response_id", "left")
    common_columns = ["page_id", "payload_bytes", "payload_digest"]
    return responses.select(
        *common_columns, F.lit("response").alias("record_type")
    ).unionByName(
        resolved.select(
            *common_columns, F.lit("revisit").alias("record_type"), "refers_to"
        ),
        allowMissingColumns=True,
    )


def _record_id(id_column: str, date: Column) -> Column:
    """Build a name-based UUID, so ids are stable across task retries and a revisit can derive its target's id."""
    name = F.concat_ws(
        " ", date, "digest", F.coalesce(F.col(id_column).cast("string"), "url")
    )
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
