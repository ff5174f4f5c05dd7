"""Shared NumPy and Arrow helpers for ragged arrays, runs of equal values and integer hashing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    return spread(np.diff(run_starts(values), append=len(values)))[1]


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack slices of a numeric array as binary values, which Spark transfers much faster than arrays."""
    byte_offsets = pa.array(
        np.asarray(offsets, np.int64) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.ravel())],
    )


def get_binary_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of a string or binary array and a zero-copy view of its data buffer."""
    strings = strings.cast(pa.binary())
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with the SplitMix64 output function (Steele et al., 2014)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
