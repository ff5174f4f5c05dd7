"""Deduplicate lines across documents to remove boilerplate such as menus, disclaimers and signatures."""

import hashlib
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.arrays import get_binary_buffers, list_lengths, spread
from fleetvitals.llm.batches import (
    MEGABYTE,
    batch_column,
    select_document_texts,
    map_batches,
)
from fleetvitals.llm.bloom import BloomFilter, build_duplicate_filter
from fleetvitals.llm.words import WHITE_SPACE
from fleetvitals.workspace import materialize


def remove_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_key_length: int = 1,
    max_filter_bytes: int = 64 * MEGABYTE,
    max_broadcast_keys: int = 250_000,
) -> DataFrame:
    """Return ``(doc_id, text, n_lines, n_dropped, document)`` for each row of ``documents(doc_id, text)``.

    Lines are split on ``\\n``. The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased.
    If a key has at least ``min_key_length`` code points and occurs in at least ``min_documents`` documents, all
    its lines are dropped; ``keep_first`` retains the first occurrence in the document with the smallest id.
    ``text`` is the remaining text and ``n_lines`` is the original line count. ``document`` is a struct of the
    input row without its text, so other columns pass through without name collisions and are read only if used.

    Two Bloom filters first exclude lines that occur only once. Only the remaining candidates are shuffled, as
    the SHA-256 of their key, for an exact count. The broadcast filter is capped at ``max_filter_bytes``. About
    one byte per duplicate key is enough, and a more saturated filter only increases the shuffle size.

    Up to ``max_broadcast_keys`` of the most frequent confirmed keys are broadcast and removed map-side, which
    keeps hot keys out of the joins. The documents are shuffled only if other keys remain, and then only once,
    to join the remaining line numbers to drop. These limits do not affect the result.

    A null or empty text counts as one empty line, and texts are never truncated. Every row counts as a document,
    including duplicate rows and rows with a null id, which sort last. Identical rows produce identical results,
    and empty input returns no rows.
    """
    if min_documents < (1 if keep_first else 2):
        raise ValueError(
            "min_documents must be at least 2, or at least 1 with keep_first"
        )
    texts = select_document_texts(documents)
    prefilter = texts.sparkSession.sparkContext.broadcast(
        _Sieve.fit(texts, min_key_length, max_filter_bytes)
    )
    candidates = materialize(
        _find_candidate_duplicates(texts, prefilter), "suspected-lines"
    )
    key_counts = candidates.groupBy("key").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("first_doc_id")
    )
    duplicate_keys = materialize(
        key_counts.filter(F.col("documents") >= min_documents), "repeated-lines"
    )
    frequent_keys, rare_keys = _split_by_frequency(duplicate_keys, max_broadcast_keys)

    df = documents.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.struct("*").dropFields("text").alias("document"),
    )
    dropped_lines = _dropped_lines_by_broadcast(
        df, prefilter, frequent_keys, keep_first
    )
    if rare_keys is not None:
        remaining_candidates = candidates.join(
            F.broadcast(frequent_keys.select("key")), "key", "left_anti"
        )
        df = _join_dropped_lines(
            df, remaining_candidates.join(rare_keys, "key"), keep_first
        )
        dropped_lines = F.concat(dropped_lines, F.coalesce("joined_losses", F.array()))
    return _remove_dropped_lines(df.withColumn("dropped", dropped_lines))


@dataclass(frozen=True)
class _Lines:
    """A batch's line keys that meet the minimum length, with their row indices and line numbers."""

    rows: np.ndarray
    numbers: np.ndarray
    keys: pa.BinaryArray

    @classmethod
    def of(cls, batch: pa.RecordBatch, min_key_length: int) -> "_Lines":
        lines = pc.split_pattern(batch["text"], "\n")
        keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE_SPACE))
        is_eligible = pc.utf8_length(keys).to_numpy() >= min_key_length
        rows, line_numbers = spread(list_lengths(lines))
        return cls(
            rows[is_eligible],
            line_numbers[is_eligible],
            keys.cast(pa.binary()).filter(is_eligible),
        )

    def hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.keys.to_numpy(zero_copy_only=False)),
            np.uint64,
        )


@dataclass(frozen=True)
class _Sieve:
    """A Bloom prefilter that selects lines whose key may occur more than once in the corpus."""

    min_key_length: int
    twice_seen: BloomFilter

    @classmethod
    def fit(cls, texts: DataFrame, min_key_length: int, max_bytes: int) -> "_Sieve":
        text_only = texts.select("text")
        line_count = (
            map_batches(text_only, _count_lines, "lines bigint")
            .agg(F.sum("lines"))
            .first()[0]
            or 0
        )

        def hash_lines(batch: pa.RecordBatch) -> np.ndarray:
            return _Lines.of(batch, min_key_length).hashes()

        return cls(
            min_key_length,
            build_duplicate_filter(text_only, hash_lines, line_count, max_bytes),
        )

    def suspects(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, list[bytes], list[list[int]]]:
        """Return the row index, key digest and line numbers for each (row, candidate key) pair."""
        lines = _Lines.of(batch, self.min_key_length)
        is_candidate = self.twice_seen.may_contain(lines.hashes())
        occurrences: dict[tuple[int, bytes], list[int]] = {}
        keys = lines.keys.filter(is_candidate).to_numpy(zero_copy_only=False)
        for row, line_number, key in zip(
            lines.rows[is_candidate].tolist(),
            lines.numbers[is_candidate].tolist(),
            keys,
        ):
            occurrences.setdefault((row, key), []).append(line_number)
        rows = np.array([row for row, _ in occurrences], np.int64)
        return (
            rows,
            [hashlib.sha256(key).digest() for _, key in occurrences],
            list(occurrences.values()),
        )


def _count_lines(batch: pa.RecordBatch) -> tuple:
    return (
        [
            batch.num_rows
            + np.count_nonzero(get_binary_buffers(batch["text"])[1] == ord("\n"))
        ],
    )


def _find_candidate_duplicates(texts: DataFrame, prefilter: Broadcast) -> DataFrame:
    """Return one row per document and candidate duplicate key, with the line numbers where the key occurs."""

    def find_candidates(batch: pa.RecordBatch) -> tuple:
        rows, keys, line_numbers = prefilter.value.suspects(batch)
        return (
            batch["doc_id"].take(rows),
            batch["text_hash"].take(rows),
            keys,
            line_numbers,
        )

    schema = "doc_id bigint, text_hash bigint, key binary, line_numbers array<int>"
    return map_batches(
        texts.withColumn("text_hash", F.xxhash64("text")), find_candidates, schema
    )


def _split_by_frequency(
    duplicate_keys: DataFrame, max_keys: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split keys into the most frequent (at most ``max_keys``) and the rest (None if all keys fit).

    The document frequency threshold is a power of two.
    """
    frequency_bucket = F.length(F.bin("documents"))
    bucket_counts = sorted(
        duplicate_keys.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    for (cutoff, _), cumulative_keys in zip(
        bucket_counts, accumulate(count for _, count in bucket_counts)
    ):
        if cumulative_keys > max_keys:
            return duplicate_keys.filter(
                frequency_bucket > cutoff
            ), duplicate_keys.filter(frequency_bucket <= cutoff)
    return duplicate_keys, None


def _dropped_lines_by_broadcast(
    df: DataFrame, prefilter: Broadcast, frequent_keys: DataFrame, keep_first: bool
) -> Column:
    """Return each row's line numbers to drop for ``frequent_keys``, using a broadcast lookup to avoid a shuffle."""
    keys, first_ids = (
        frequent_keys.select("key", "first_doc_id").toArrow().to_pydict().values()
    )
    broadcast_first_ids = df.sparkSession.sparkContext.broadcast(
        dict(zip(keys, first_ids))
    )

    def find_dropped_lines(batch: pa.RecordBatch) -> pa.Array:
        doc_ids = batch["doc_id"].to_pylist()
        first_id_by_key = broadcast_first_ids.value
        dropped_lines = [[] for _ in doc_ids]
        for row, key, line_numbers in zip(*prefilter.value.suspects(batch)):
            if key in first_id_by_key:
                dropped_lines[row] += (
                    line_numbers[1:]
                    if keep_first and doc_ids[row] == first_id_by_key[key]
                    else line_numbers
                )
        return pa.array(dropped_lines, pa.list_(pa.int32()))

    return batch_column(df, ["doc_id", "text"], find_dropped_lines, "array<int>")


def _join_dropped_lines(
    df: DataFrame, duplicates: DataFrame, keep_first: bool
) -> DataFrame:
    """Add ``joined_losses``: the line numbers to drop, or null for rows without a match.

    The join key includes the text hash to distinguish texts that share an id.
    """
    retain_first = F.lit(keep_first) & F.col("doc_id").eqNullSafe(F.col("first_doc_id"))
    dropped_lines = F.when(
        retain_first, F.slice("line_numbers", 2, F.size("line_numbers"))
    ).otherwise(F.col("line_numbers"))
    by_document = duplicates.groupBy(F.col("doc_id").alias("loser_id"), "text_hash")
    dropped_by_document = by_document.agg(
        F.flatten(F.collect_set(dropped_lines)).alias("joined_losses")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("loser_id")) & (
        F.xxhash64("text") == F.col("text_hash")
    )
    return df.join(dropped_by_document.hint("shuffle_hash"), join_condition, "left")


def _remove_dropped_lines(df: DataFrame) -> DataFrame:
    retained_lines = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_lines, lambda line_number: F.col("lines")[line_number]),
        "\n",
    )
    return df.withColumn("lines", F.split("text", "\n")).select(
        "doc_id",
        F.when(F.size("dropped") == 0, F.col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("dropped").cast("bigint").alias("n_dropped"),
        "document",
    )
