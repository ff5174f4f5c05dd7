"""Tokenise a batch of texts into words, stored as offsets into a single byte array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetvitals.llm.arrays import get_binary_buffers, splitmix64, spread

WHITE_SPACE = " \t\n\v\f\r"

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, from text ``texts[i]``. ``text_starts`` holds each text's offset."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = WHITE_SPACE) -> "Words":
        """Split texts on newlines and the given ASCII separators. ``texts`` must not contain nulls."""
        offsets, data = get_binary_buffers(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        )
        is_word_byte = bytes(chr(byte) not in separators + "\n" for byte in range(256))
        boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(data.tobytes().translate(is_word_byte), bool),
                prepend=False,
            )
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        return cls(data, starts, ends, text_indices, offsets[:-1])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, ignoring ASCII case. Words are hashed in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data.tobytes().lower() + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )
        word_indices, chunk_indices = spread((lengths - 1) // 8)
        chunk_offsets = 8 * (chunk_indices + 1)
        tail_chunks = (
            uint64_view[self.starts[word_indices] + chunk_offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes, word_indices, splitmix64(tail_chunks ^ splitmix64(chunk_offsets))
        )
        return hashes
