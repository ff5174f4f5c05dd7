"""Near-duplicate document detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.batches import select_document_texts, map_batches
from fleetvitals.llm.hamming_join import MAX_PAIR_SIZE, find_hamming_edges
from fleetvitals.operators.components import connected_components
from fleetvitals.workspace import materialize

_SEED = 42
_SHINGLES_PER_STEP = 1 << 15


def fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each row, with the SimHash as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A fingerprint bit is set if it is set in the XXH64
    of more than half the shingles, including duplicates. A text shorter than a shingle is treated as one shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(batch: pa.RecordBatch) -> tuple:
        texts = batch["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
        return batch["doc_id"], np.array(
            [_compute_simhash(text, shingle_words) for text in texts], np.int64
        )

    return map_batches(
        select_document_texts(documents),
        fingerprint_batch,
        "doc_id bigint, fingerprint bigint",
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_pair_size: int = MAX_PAIR_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, n_rows)`` for each id in ``documents(doc_id, text)``.

    Documents are linked if the Hamming distance of their fingerprints is at most ``max_distance``. ``component_id``
    is the smallest id in the connected component. Identical fingerprints are deduplicated before the search.

    Long texts are not truncated. Null, empty and whitespace-only texts get fingerprint 0 and are linked as usual.
    The ``n_rows`` rows that share an id are treated as one document with their minimum fingerprint.
    Rows with a null id are dropped, extra columns are ignored, and empty input gives an empty result.
    """
    row_fingerprints = fingerprint_documents(
        documents.filter(F.isnotnull("doc_id")), shingle_words
    )
    by_id = row_fingerprints.groupBy("doc_id").agg(
        F.min("fingerprint").alias("fingerprint"), F.count("*").alias("n_rows")
    )
    fingerprints = materialize(by_id, "fingerprints")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_hamming_edges(nodes, max_distance, max_pair_size)
    )
    return fingerprints.join(
        nodes.join(components, "node", "left"), "fingerprint"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component", "node").alias("component_id"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping one full row for the smallest id in each of the ``near_duplicate_groups``.

    Rows with a null id are not grouped and are always kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicates = materialize(
        groups.filter(~is_canonical | (F.col("n_rows") > 1)).select(
            "doc_id", is_canonical.alias("kept")
        ),
        "copies",
    )
    unique_docs = documents.join(
        duplicates.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs.to(documents.schema)
    deduplicated_docs = documents.join(
        repeated_ids, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return unique_docs.unionByName(deduplicated_docs).to(documents.schema)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0]
