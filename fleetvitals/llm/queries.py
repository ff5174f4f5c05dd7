"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``. Large outputs are returned as digests.
Where a query can be expressed in SQL, a ``*_SQL`` constant holds the DuckDB equivalent, and the tests compare the two.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.llm.bpe import decode_documents, encode_documents
from fleetvitals.llm.embedding_dedup import group_duplicate_embeddings
from fleetvitals.llm.html_extraction import extract_main_text
from fleetvitals.llm.licenses import scan_licenses
from fleetvitals.llm.line_dedup import remove_repeated_lines
from fleetvitals.llm.packing import pack_documents
from fleetvitals.llm.page_archive import archive_pages, read_archived_payloads
from fleetvitals.llm.quality import QualityModel, fit_quality_model, score_quality
from fleetvitals.llm.simhash import near_duplicate_groups
from fleetvitals.llm.vector_search import build_approximation_file, search_top_k
from fleetvitals.llm.vectors import is_finite
from fleetvitals.workspace import new_scratch_path, materialize

MIN_QUALITY_SCORE = 0.3
BOILERPLATE_MIN_DOCUMENTS = 10
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_COSINE = 0.9
SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the word-level BPE vocabulary. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th embedding by fixed-point inner product (8 fractional bits)."""
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(is_finite("embedding"))
        .select(
            "vec_id",
            F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias(
                "embedding"
            ),
        )
    )
    index_pages = materialize(build_approximation_file(vectors), "approximation-file")
    return search_top_k(index_pages, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by 10 or more documents and return each document's line counts and cleaned text digest."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents"),
        BOILERPLATE_MIN_DOCUMENTS,
        keep_first=False,
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


BOILERPLATE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), marked AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def is_held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the ``labels`` table, excluding the holdout set."""
    return fit_quality_model(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_quality(documents, train_quality_model(documents, data_dir))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group, using a cosine similarity threshold of 0.9."""
    return group_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group, using a maximum Hamming distance of 4."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared scratch directory, then read back each page's payload summary."""
    archive_path = new_scratch_path(spark, "page-archive")
    # The table has no fetch timestamp, so use the Unix epoch.
    archive_pages(
        read_table(spark, data_dir, "pages"),
        archive_path,
        captured_at=datetime.fromtimestamp(0, UTC),
    )
    return read_archived_payloads(spark, archive_path)


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer_path = word_tokenizer_path(tokenizer_dir)
    decoded = decode_documents(
        encode_documents(read_table(spark, data_dir, "documents"), tokenizer_path),
        tokenizer_path,
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the coverage and span of each match."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("matches").cast("bigint").alias("n_matches"),
        F.array_sort(F.array_distinct("matches.license_id")).alias("licenses"),
        "matches",
    )


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with its token ids and their checksum."""
    chunks = pack_documents(
        documents, word_tokenizer_path(tokenizer_dir), SEQUENCE_LENGTH, SEPARATOR_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def curve_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )
