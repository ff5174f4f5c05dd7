"""Detect license notices in documents, including reworded, reflowed and commented-out notices.

Template word trigrams are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an inverted index. Each document
trigram is looked up in the index, and alignment against a template runs only around a hit.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetvitals.llm.alignment import Alignment, align_around
from fleetvitals.llm.arrays import run_starts, splitmix64, spread
from fleetvitals.llm.batches import MEGABYTE, select_document_texts, map_batches
from fleetvitals.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from fleetvitals.llm.words import Words

# Caps the broadcast index at about 100 MB. The limit is several times the combined length of all SPDX licenses.
MAX_TEMPLATE_CHARS = 16_000_000

_NGRAM_SIZE = 3
_MAX_WINDOW = 4
_SEPARATORS = string.punctuation + "".join(map(chr, range(33)))
# Non-ASCII spaces, quotes, dashes and other punctuation.
_UNICODE_SEPARATOR_PATTERN = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}\x{FF01}-\x{FF0F}]"
)
_MATCHES_SCHEMA = (
    "array<struct<license_id string, coverage double, start bigint, end bigint>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return ``(doc_id, matches)`` for each row of ``documents(doc_id, text)``, without a shuffle.

    Each match has a ``license_id``, a ``coverage`` (the fraction of template words matched in order, at least
    ``min_coverage``) and a span ``[start, end)`` in zero-based code points. Matching ignores ASCII case,
    punctuation and line breaks. Overlapping matches are resolved by highest alignment score, then highest
    coverage, then template order. Matches are sorted by position in the text.

    Texts are never truncated. Null, empty and non-matching texts yield an empty list. Rows are processed
    independently: null and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            "too many templates to broadcast; scan for a part of them at a time"
        )
    index = documents.sparkSession.sparkContext.broadcast(TemplateIndex(templates))
    return map_batches(
        select_document_texts(documents),
        lambda batch: (batch["doc_id"], index.value.scan(batch["text"], min_coverage)),
        f"doc_id bigint, matches {_MATCHES_SCHEMA}",
        2 * MEGABYTE,
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima, so every window contains a selected hash."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(
        np.arange(len(windows)) + window - 1 - windows[:, ::-1].argmin(axis=1)
    )


@dataclass(frozen=True)
class _Template:
    """A parsed template: its word hashes and the positions of its required words."""

    license_id: str
    words: list[int]
    required: list[int]

    @classmethod
    def parse(cls, template: LicenseTemplate) -> "_Template":
        words = _tokenize_words(pa.array(re.split(r"[\[\]]", template.text)))
        if len(words.starts) < _NGRAM_SIZE:
            raise ValueError(
                f"a template for {template.license_id} has fewer than {_NGRAM_SIZE} words"
            )
        return cls(
            template.license_id,
            words.hashes().tolist(),
            np.flatnonzero(words.texts % 2).tolist(),
        )

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the winnowed n-gram hashes and their positions.

        Short templates use a smaller window so that a single changed word cannot prevent a hit.
        """
        ngrams = _hash_ngrams(np.array(self.words, np.uint64))
        positions = winnow(ngrams, min(max(len(ngrams) // 8, 1), _MAX_WINDOW))
        return ngrams[positions], positions

    def align(
        self, text: list[int], template_pos: int, text_pos: int, min_coverage: float
    ) -> Alignment | None:
        """Return the match around a hit, or None. Exit early if too few template words occur nearby."""
        band = min(4 + len(self.words) // 8, 32)
        min_matched = min_coverage * len(self.words)
        nearby_words = set(
            text[
                max(text_pos - template_pos - band, 0) : text_pos
                - template_pos
                + len(self.words)
                + band
            ]
        )
        if any(self.words[pos] not in nearby_words for pos in self.required):
            return None
        if sum(word in nearby_words for word in self.words) < min_matched:
            return None
        alignment = align_around(self.words, text, template_pos, text_pos, band)
        is_match = alignment.matched.bit_count() >= min_matched and all(
            alignment.matched >> pos & 1 for pos in self.required
        )
        return alignment if is_match else None


class TemplateIndex:
    """A sorted inverted index from winnowed fingerprints to their templates and positions."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        if not templates:
            raise ValueError("a scan needs at least one template")
        self._templates = [_Template.parse(template) for template in templates]
        fingerprints, positions = zip(
            *(template.fingerprints() for template in self._templates)
        )
        order = np.argsort(np.concatenate(fingerprints), kind="stable")
        self._prints = np.concatenate(fingerprints)[order]
        self._places = np.concatenate(positions)[order]
        self._owners = spread(np.array([len(hashes) for hashes in fingerprints]))[0][
            order
        ]

    def scan(self, texts: pa.Array, min_coverage: float) -> list[list[tuple]]:
        words = _tokenize_words(texts)
        hashes = words.hashes()
        ngrams = _hash_ngrams(hashes)
        posting_starts = np.searchsorted(self._prints, ngrams)
        hits = np.flatnonzero(self._prints.take(posting_starts, mode="clip") == ngrams)
        hits = hits[words.texts[hits] == words.texts[hits + _NGRAM_SIZE - 1]]
        posting_ends = np.searchsorted(self._prints, ngrams[hits], "right")
        postings = np.column_stack([hits, posting_starts[hits], posting_ends])

        continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
        matches = [[] for _ in range(len(texts))]
        for hit_start, hit_end in pairwise([*run_starts(words.texts[hits]), len(hits)]):
            row = words.texts[hits[hit_start]]
            word_start, word_end = np.searchsorted(words.texts, [row, row + 1])
            row_hits = (postings[hit_start:hit_end] - [word_start, 0, 0]).tolist()
            for license_id, coverage, alignment in self._best_matches(
                hashes[word_start:word_end].tolist(), row_hits, min_coverage
            ):
                byte_offsets = [
                    words.text_starts[row],
                    words.starts[word_start + alignment.start],
                    words.ends[word_start + alignment.end - 1],
                ]
                text_start, start, stop = (
                    byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
                ).tolist()
                matches[row].append(
                    (license_id, coverage, start - text_start, stop - text_start)
                )
        return matches

    def _best_matches(
        self, text: list[int], hits: list, min_coverage: float
    ) -> list[tuple[str, float, Alignment]]:
        ranked = sorted(
            (
                -alignment.score,
                -alignment.matched.bit_count()
                / len(self._templates[template_idx].words),
                template_idx,
                alignment,
            )
            for template_idx, alignment in self._alignments(text, hits, min_coverage)
        )
        is_covered = np.zeros(len(text), bool)
        matches = []
        for _, negated_coverage, template_idx, alignment in ranked:
            if not is_covered[alignment.start : alignment.end].any():
                is_covered[alignment.start : alignment.end] = True
                matches.append(
                    (
                        self._templates[template_idx].license_id,
                        -negated_coverage,
                        alignment,
                    )
                )
        return sorted(matches, key=lambda match: match[2].start)

    def _alignments(
        self, text: list[int], hits: list, min_coverage: float
    ) -> Iterator[tuple[int, Alignment]]:
        """Yield ``(template index, alignment)`` pairs, skipping hits inside an earlier match of the same template."""
        match_ends: dict[int, int] = {}
        for text_pos, start, end in hits:
            for template_idx, template_pos in zip(
                self._owners[start:end].tolist(), self._places[start:end].tolist()
            ):
                if text_pos < match_ends.get(template_idx, 0):
                    continue
                if alignment := self._templates[template_idx].align(
                    text, template_pos, text_pos, min_coverage
                ):
                    match_ends[template_idx] = alignment.end
                    yield template_idx, alignment


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(texts, _UNICODE_SEPARATOR_PATTERN, " "), _SEPARATORS
    )


def _hash_ngrams(word_hashes: np.ndarray) -> np.ndarray:
    ngrams = word_hashes
    for offset in range(1, _NGRAM_SIZE):
        ngrams = splitmix64(ngrams[:-1]) + word_hashes[offset:]
    return ngrams
