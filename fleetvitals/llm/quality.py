"""Score document quality by weighted k-nearest-neighbour voting in a latent semantic space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.arrays import to_binary_array, get_binary_buffers
from fleetvitals.llm.batches import MEGABYTE, select_document_texts, map_batches
from fleetvitals.llm.terms import TERM_COUNT, term_counts
from fleetvitals.llm.vectors import normalize_rows

_BATCH_BYTES = 2 * MEGABYTE
_COSINES_PER_BLOCK = 1 << 20
# Similarities within this tolerance count as tied, so rounding error cannot break ties between identical examples.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LatentSpace:
    """IDF term weights and the top singular vectors of the weighted training examples."""

    term_weights: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, blocks: list[np.ndarray], dimensions: int) -> "LatentSpace":
        """Fit on blocks of term counts. Unseen terms get zero weight."""
        doc_frequencies = sum(
            (np.count_nonzero(block, axis=0) for block in blocks), np.zeros(TERM_COUNT)
        )
        idf = (doc_frequencies > 0) * (
            1 + np.log((1 + sum(map(len, blocks))) / (1 + doc_frequencies))
        )
        gram_matrix = np.zeros((TERM_COUNT, TERM_COUNT))
        for block in blocks:
            tfidf = normalize_rows(np.sqrt(block) * idf)
            gram_matrix += tfidf.T @ tfidf
        eigenvalues, axes = np.linalg.eigh(gram_matrix)
        return cls(idf, (axes * (eigenvalues > _TIE_TOLERANCE))[:, -dimensions:])

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Project each row of term counts to a unit vector. Square-root scaling dampens frequent terms."""
        return normalize_rows((np.sqrt(counts) * self.term_weights) @ self.axes)


@dataclass(frozen=True)
class QualityModel:
    """A k-nearest-neighbour model that stores labelled examples as unit vectors in a latent space."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        counts = term_counts(texts)
        blocks = np.array_split(
            counts,
            1 + len(counts) * max(len(self.labels), TERM_COUNT) // _COSINES_PER_BLOCK,
        )
        predictions = np.concatenate(
            [self._vote(self.space.place(block), neighbours) for block in blocks]
        )
        return np.where(counts.any(axis=1), predictions, 0.0)

    def _vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        kth = -min(neighbours, len(self.labels))
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        row, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(self.labels)
        )
        total_weight = np.bincount(row, similarities[row, neighbour_idx], len(vectors))
        weighted_sum = np.bincount(
            row,
            similarities[row, neighbour_idx] * self.labels[neighbour_idx],
            len(vectors),
        )
        return np.divide(
            weighted_sum,
            total_weight,
            out=np.full(len(vectors), self.labels.mean()),
            where=total_weight > 0,
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 32,
) -> QualityModel:
    """Fit a model on the rows of ``documents(doc_id, text)`` labelled 0 or 1 in ``labels(doc_id, quality)``.

    At most ``max_examples`` documents are sampled by id hash. This bounds both the data collected to the driver
    (4 KB per example) and the broadcast model (``8 * dimensions`` bytes per example). Null ids, other label
    values and texts without words are excluded. Duplicate ids use their mean label and lexicographically
    smallest text. Other columns are ignored.
    """
    texts = select_document_texts(documents)
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = (
        mean_labels.join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )

    def count_terms(batch: pa.RecordBatch) -> tuple:
        counts = term_counts(batch["text"])
        non_empty = batch.filter(counts.any(axis=1))
        counts = counts[counts.any(axis=1)]
        return (
            non_empty["doc_id"],
            non_empty["label"],
            to_binary_array(np.arange(len(counts) + 1) * TERM_COUNT, counts),
        )

    features = map_batches(
        examples,
        count_terms,
        "doc_id bigint, label double, counts binary",
        _BATCH_BYTES,
    )
    sample = features.toArrow().sort_by("doc_id")
    counts = (
        get_binary_buffers(sample["counts"].combine_chunks())[1]
        .view(np.float32)
        .reshape(-1, TERM_COUNT)
    )
    blocks = np.array_split(counts, 1 + len(counts) // TERM_COUNT)
    space = LatentSpace.fit(blocks, dimensions)
    return QualityModel(
        space,
        np.vstack([space.place(block) for block in blocks]),
        sample["label"].to_numpy(),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Return ``(doc_id, score)`` for each row of ``documents(doc_id, text)``, using the full text and no shuffle.

    The score is the mean label of the ``neighbours`` most similar examples, weighted by exact cosine similarity.
    Examples tied with the k-th neighbour are included. Null texts and texts without words score 0. A text with
    no similar examples falls back to the mean of all labels, or 0.5 if the model has none. Rows are processed
    independently: null and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        select_document_texts(documents),
        lambda batch: (
            batch["doc_id"],
            broadcast_model.value.scores(batch["text"], neighbours),
        ),
        "doc_id bigint, score double",
        _BATCH_BYTES,
    )


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, min_score: float, neighbours: int = 15
) -> DataFrame:
    """Return rows whose ``score_quality`` score is at least ``min_score``, with all columns and without a shuffle."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def filter_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return batch.filter(
            broadcast_model.value.scores(batch["text"].fill_null(""), neighbours)
            >= min_score
        ).columns

    return map_batches(documents, filter_batch, documents.schema, _BATCH_BYTES)
