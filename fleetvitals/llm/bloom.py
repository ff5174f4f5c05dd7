"""Detect possible duplicate hashes with a pair of Bloom filters: seen-once and seen-twice.

Both are blocked Bloom filters: a hash sets one bit in each 16-bit lane of a single 64-bit word. Each batch builds
a partial pair and shuffles only its non-zero words to the tasks that merge the corresponding shards. The
seen-once filter, which grows with the input, is therefore never materialised in one place, and only the sparse
seen-twice filter is collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    positions_in_runs,
    run_starts,
    splitmix64,
)
from fleetvitals.llm.batches import map_batches

_HASHES_PER_WORD = 4
_MAX_SHARD_WORDS = 1 << 19
_LANE_SHIFTS = [np.uint64(shift) for shift in range(0, 64, 16)]


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter whose number of words is a power of two."""

    words: np.ndarray

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        masks = _bit_masks(hashes)
        return self.words[hashes % np.uint64(len(self.words))] & masks == masks


def build_duplicate_filter(
    df: DataFrame,
    hash_batch: Callable[[pa.RecordBatch], np.ndarray],
    expected_hashes: int,
    max_bytes: int,
) -> BloomFilter:
    """Build a Bloom filter containing every hash that ``hash_batch`` produces more than once over ``df``.

    A filter larger than ``max_bytes`` is folded with bitwise OR to fit. This adds false positives but never
    false negatives.
    """
    num_words = 1 << (expected_hashes // _HASHES_PER_WORD).bit_length()
    num_shards = max(
        num_words // _MAX_SHARD_WORDS, df.sparkSession.sparkContext.defaultParallelism
    )
    num_output_words = min(num_words, 1 << max(max_bytes // 8, 1).bit_length() - 1)

    def build_partial_filters(batch: pa.RecordBatch) -> tuple:
        hashes = hash_batch(batch)
        filters = _FilterPair(
            hashes % np.uint64(num_words), _bit_masks(hashes), np.zeros_like(hashes)
        ).merged()
        local_indices, shard_ids = np.divmod(filters.places, np.uint64(num_shards))
        order = np.argsort(shard_ids, kind="stable")
        offsets = np.append(run_starts(shard_ids[order]), len(order))
        blobs = (
            to_binary_array(offsets, values[order])
            for values in (local_indices.astype(np.uint32), filters.once, filters.twice)
        )
        return shard_ids[order][offsets[:-1]], *blobs

    def merge_shard(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(_FilterPair.from_blobs(batch))
            if sum(len(pair.places) for pair in pending) > 2 * _MAX_SHARD_WORDS:
                pending = [_FilterPair.union(pending)]
        merged = _FilterPair.union(pending)
        is_set = merged.twice != 0
        word_indices = (
            merged.places[is_set].astype(np.int64) * num_shards + key[0].as_py()
        ) % num_output_words
        yield pa.record_batch(
            {"place": word_indices, "bits": merged.twice[is_set].view(np.int64)}
        )

    partial_filters_df = map_batches(
        df,
        build_partial_filters,
        "shard bigint, places binary, once binary, twice binary",
    )
    seen_twice_df = partial_filters_df.groupBy("shard").applyInArrow(
        merge_shard, "place bigint, bits bigint"
    )
    folded_words = (
        seen_twice_df.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(num_output_words, np.uint64)
    words[folded_words["place"].to_numpy()] = (
        folded_words["bits"].to_numpy().view(np.uint64)
    )
    return BloomFilter(words)


@dataclass(frozen=True)
class _FilterPair:
    """A sparse representation of both filters. ``places`` holds word indices, which may repeat until merged."""

    places: np.ndarray
    once: np.ndarray
    twice: np.ndarray

    @classmethod
    def from_blobs(cls, batch: pa.RecordBatch) -> "_FilterPair":
        word_indices, once, twice = (
            get_binary_buffers(batch[name])[1] for name in ("places", "once", "twice")
        )
        return cls(
            word_indices.view(np.uint32), once.view(np.uint64), twice.view(np.uint64)
        )

    @classmethod
    def union(cls, pairs: list["_FilterPair"]) -> "_FilterPair":
        return cls(
            *map(
                np.concatenate,
                zip(*((pair.places, pair.once, pair.twice) for pair in pairs)),
            )
        ).merged()

    def merged(self) -> "_FilterPair":
        """Merge words that share an index. Two words can contain the same hash only if they overlap in every lane."""
        order = np.argsort(self.places, kind="stable")
        word_indices, once, twice = (
            self.places[order],
            self.once[order],
            self.twice[order],
        )
        run_positions = positions_in_runs(word_indices)
        prefix_or = once.copy()
        for stride in 1 << np.arange(int(run_positions.max(initial=0)).bit_length()):
            prefix_or[stride:] |= prefix_or[:-stride] * (
                run_positions[stride:] >= stride
            )
        overlap = once & np.roll(prefix_or, 1) * (run_positions > 0)
        twice |= overlap * np.all(
            [overlap >> shift & np.uint64(0xFFFF) != 0 for shift in _LANE_SHIFTS],
            axis=0,
        )
        starts = run_starts(word_indices)
        return _FilterPair(
            word_indices[starts],
            *(np.bitwise_or.reduceat(words, starts) for words in (once, twice)),
        )


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    mixed = splitmix64(hashes)
    return np.bitwise_or.reduce(
        [
            np.uint64(1) << shift + (mixed >> shift & np.uint64(15))
            for shift in _LANE_SHIFTS
        ]
    )
