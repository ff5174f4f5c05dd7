"""Pack documents into training sequences, grouping similar documents together.

Each document is represented by a feature-hashed token vector, projected onto the top principal components.
Documents are then sorted along a Hilbert curve in that space, concatenated and split into sequences.
Token ids are materialized once and shuffled once; the projection and sort read only a few narrow columns.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    list_lengths,
    lengths_to_offsets,
    splitmix64,
    spread,
)
from fleetvitals.llm.batches import select_document_texts, map_batches
from fleetvitals.llm.bpe import ENCODING_BATCH_BYTES, Tokenizer
from fleetvitals.llm.hilbert import hilbert_keys
from fleetvitals.llm.vectors import normalize_rows
from fleetvitals.workspace import materialize

_HASHED_DIMENSIONS = 64
_CURVE_DIMENSIONS = 4
_CURVE_BITS = 15


def pack_documents(
    documents: DataFrame, tokenizer_path: str, sequence_length: int, separator_id: int
) -> DataFrame:
    """Split ``documents(doc_id, text)`` into pieces that fill sequences; only the last sequence may be partial.

    Each document is encoded as its token ids followed by ``separator_id``, for a total of ``doc_tokens`` tokens.
    A piece contains ``length`` tokens beginning at ``start`` and is placed at ``offset`` in ``sequence_id``;
    these three indices are zero-based. ``token_ids`` stores the ids as little-endian unsigned 32-bit integers.
    The result is independent of partitioning.

    A null or empty text encodes to just the separator, and a long text spans as many sequences as needed.
    Documents with the same Hilbert key are ordered by id, nulls first. Every row is packed, including
    duplicates. Other columns are ignored, and empty input returns no pieces.
    """
    if sequence_length < 1 or not 0 <= separator_id < 1 << 31:
        raise ValueError(
            "sequence_length must be positive, and separator_id a token id"
        )
    tokenizer = Tokenizer(tokenizer_path)
    id_type = np.dtype(
        "<u2" if max(tokenizer.vocabulary_size - 1, separator_id) < 1 << 16 else "<u4"
    )
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    encoded = map_batches(
        select_document_texts(documents),
        lambda batch: _encode_batch(
            batch, broadcast_tokenizer.value, separator_id, id_type
        ),
        "doc_id bigint, doc_tokens bigint, vector binary, ids binary",
        ENCODING_BATCH_BYTES,
    )
    # Materialize so that the generated row ids stay stable across later task retries.
    encoded = materialize(
        encoded.withColumn("row", F.monotonically_increasing_id()), "encoded"
    )
    with_offsets = encoded.join(
        _compute_token_offsets(_compute_curve_keys(encoded)).hint("shuffle_hash"), "row"
    )
    return map_batches(
        with_offsets.select("doc_id", "position", "ids"),
        partial(_split_into_pieces, sequence_length=sequence_length, id_type=id_type),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
        "token_ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, padding_id: int
) -> DataFrame:
    """Concatenate and pad each sequence's pieces, returning ``(sequence_id, n_tokens, doc_ids, token_ids)``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    concatenated = F.aggregate(
        F.col("pieces.token_ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, 4 * sequence_length, F.lit(padding_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            padded.alias("token_ids"),
        )
    )


def _encode_batch(
    batch: pa.RecordBatch, tokenizer: Tokenizer, separator_id: int, id_type: np.dtype
) -> tuple:
    token_lists = tokenizer.encode(batch["text"])
    lengths = list_lengths(token_lists)
    ids = token_lists.flatten().to_numpy()
    # Signed feature hashing: each dimension has one positive and one negative bucket.
    token_buckets = (
        splitmix64(np.arange(tokenizer.vocabulary_size)) % (2 * _HASHED_DIMENSIONS)
    ).astype(np.uint8)
    document_buckets = np.split(token_buckets[ids], np.cumsum(lengths)[:-1])
    counts = np.array(
        [
            np.bincount(buckets, minlength=2 * _HASHED_DIMENSIONS)
            for buckets in document_buckets
        ]
    )
    vectors = np.rint(127 * normalize_rows(counts[:, ::2] - counts[:, 1::2])).astype(
        np.int8
    )
    return (
        batch["doc_id"],
        lengths + 1,
        to_binary_array(np.arange(len(vectors) + 1) * _HASHED_DIMENSIONS, vectors),
        to_binary_array(
            lengths_to_offsets(lengths + 1),
            np.insert(ids.astype(id_type), np.cumsum(lengths), separator_id),
        ),
    )


def _decode_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return (
        get_binary_buffers(batch["vector"])[1]
        .view(np.int8)
        .reshape(-1, _HASHED_DIMENSIONS)
        .astype(np.float64)
    )


def _principal_axes(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and the top principal axes, scaled so that projections have roughly unit variance."""

    def compute_moments(batch: pa.RecordBatch) -> tuple:
        vectors = np.column_stack([np.ones(batch.num_rows), _decode_vectors(batch)])
        gram_matrix = (vectors.T @ vectors).astype(np.int64).ravel()
        return ([gram_matrix],)

    # Integer sums are independent of aggregation order. The driver collects one row per pair of dimensions.
    partial_sums = map_batches(
        encoded.select("vector"), compute_moments, "products array<bigint>"
    )
    sums = (
        partial_sums.select(F.posexplode("products"))
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    moments = np.zeros((_HASHED_DIMENSIONS + 1,) * 2)
    for flat_idx, total in sums:
        moments.flat[flat_idx] = total
    moments /= max(moments[0, 0], 1)
    mean = moments[0, 1:]
    variances, axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    scaled_axes = (axes / np.sqrt(np.maximum(variances, 1)))[:, ::-1][
        :, :_CURVE_DIMENSIONS
    ]
    # Fixed-point rounding makes the projection exact, so identical texts get the same key in any batch.
    return np.rint(mean * 2**8) / 2**8, np.rint(scaled_axes * 2**24) / 2**24


def _compute_curve_keys(encoded: DataFrame) -> DataFrame:
    mean, axes = _principal_axes(encoded)

    def compute_batch_keys(batch: pa.RecordBatch) -> tuple:
        # The scaled tanh approximates the normal CDF, which distributes documents evenly across grid cells.
        unit_coords = (1 + np.tanh(0.85 * ((_decode_vectors(batch) - mean) @ axes))) / 2
        keys = hilbert_keys(unit_coords * (2**_CURVE_BITS - 1), _CURVE_BITS)
        return keys, batch["doc_id"], batch["row"], batch["doc_tokens"]

    return map_batches(
        encoded.drop("ids"),
        compute_batch_keys,
        "curve_key bigint, doc_id bigint, row bigint, doc_tokens bigint",
    )


def _compute_token_offsets(curve_keys: DataFrame) -> DataFrame:
    """Return ``(row, position)``: each document's token offset, from prefix sums within and across partitions."""

    def add_partition_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            offsets = total + lengths_to_offsets(batch["doc_tokens"].to_numpy())
            total = offsets[-1]
            yield batch.append_column("earlier", pa.array(offsets[:-1]))

    sort_columns = ["curve_key", "doc_id", "row"]
    partitioned = materialize(
        curve_keys.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select(F.spark_partition_id().alias("part"), "row", "doc_tokens")
        .mapInArrow(
            add_partition_offsets,
            "part int, row bigint, doc_tokens bigint, earlier bigint",
        ),
        "curve",
    )
    partition_sizes = dict(partitioned.groupBy("part").sum("doc_tokens").collect())
    starts = accumulate(
        (
            partition_sizes.get(part, 0)
            for part in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    partition_starts = F.from_json(F.lit(str(list(starts))), "array<bigint>")
    return partitioned.select(
        "row", (partition_starts[F.col("part")] + F.col("earlier")).alias("position")
    )


def _split_into_pieces(
    batch: pa.RecordBatch, sequence_length: int, id_type: np.dtype
) -> tuple:
    byte_offsets, data = get_binary_buffers(batch["ids"])
    doc_starts = batch["position"].to_numpy()
    doc_ends = doc_starts + np.diff(byte_offsets) // id_type.itemsize
    doc_idx, piece_idx = spread(
        (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    )
    doc_starts = doc_starts[doc_idx]
    doc_ends = doc_ends[doc_idx]
    sequence_ids = doc_starts // sequence_length + piece_idx
    piece_starts = np.maximum(doc_starts, sequence_ids * sequence_length)
    lengths = np.minimum(doc_ends, (sequence_ids + 1) * sequence_length) - piece_starts
    return (
        batch["doc_id"].take(doc_idx),
        piece_starts - doc_starts,
        lengths,
        doc_ends - doc_starts,
        sequence_ids,
        piece_starts % sequence_length,
        to_binary_array(lengths_to_offsets(lengths), data.view(id_type).astype("<u4")),
    )
