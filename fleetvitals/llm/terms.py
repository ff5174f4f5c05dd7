"""Hashed term frequency features computed over full texts.

Besides the words themselves, the terms include word shapes and shape bigrams. These features generalize across
topics and languages, and distinguish prose from all-caps text, symbol-heavy noise, lists and keyword stuffing.
"""

import string

import numpy as np
import pyarrow as pa

from fleetvitals.llm.arrays import splitmix64
from fleetvitals.llm.words import WHITE_SPACE, Words

# Hash bucket counts for words, word forms and word shape bigrams.
_WORD_BUCKETS = 512
_FORM_BUCKETS = 256
_PAIR_BUCKETS = 256
TERM_COUNT = _WORD_BUCKETS + _FORM_BUCKETS + _PAIR_BUCKETS

# One bit flag per character class. Non-ASCII bytes are treated as lowercase letters.
_LOWER, _UPPER, _DIGIT, _MARK = 1, 2, 4, 8
_ASCII_CHAR_CLASSES = {
    string.ascii_lowercase: _LOWER,
    string.ascii_uppercase: _UPPER,
    string.digits: _DIGIT,
    WHITE_SPACE: 0,
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            flag
            for characters, flag in _ASCII_CHAR_CLASSES.items()
            if chr(byte) in characters
        ),
        _MARK,
    )
    for byte in range(128)
) + bytes([_LOWER] * 128)
_SHORT_WORD_BYTES = 4


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return a row of ``TERM_COUNT`` counts for each text. Texts with no words get all zeros."""
    words = Words.of(texts)
    hashes = words.hashes()
    char_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    has_previous_word = np.diff(words.texts, prepend=-1) == 0

    shapes = (
        np.bitwise_or.reduceat(char_classes, words.starts).astype(np.int64) << 4
        | char_classes[words.starts]
    )
    shapes = shapes << 1 | (words.ends - words.starts <= _SHORT_WORD_BYTES)
    shapes = shapes << 1 | has_previous_word & (hashes == np.roll(hashes, 1))
    trailing_punctuation = words.data[words.ends - 1] * (
        char_classes[words.ends - 1] == _MARK
    )
    forms = (shapes << 8 | trailing_punctuation) << 1 | (
        words.data[words.ends] != ord(" ")
    )
    bigrams = np.roll(shapes, 1) * has_previous_word << 16 | shapes

    def count_by_bucket(term_hashes: np.ndarray, n_buckets: int) -> np.ndarray:
        flat_idx = words.texts * n_buckets + (
            term_hashes.view(np.int64) & n_buckets - 1
        )
        return (
            np.bincount(flat_idx, minlength=len(texts) * n_buckets)
            .astype(np.float32)
            .reshape(len(texts), n_buckets)
        )

    feature_groups = (
        (hashes, _WORD_BUCKETS),
        (splitmix64(forms), _FORM_BUCKETS),
        (splitmix64(bigrams), _PAIR_BUCKETS),
    )
    return np.hstack(
        [
            count_by_bucket(term_hashes, n_buckets)
            for term_hashes, n_buckets in feature_groups
        ]
    )
