"""Document quality scoring using a byte-level convolutional network over the full text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledger_spark.llm.columns import add_scores
from ledger_spark.llm.texts import Tiles
from ledger_spark.llm.training import (
    Adam,
    Sample,
    SampleLimits,
    sample_balanced_indices,
    draw_sample,
    initial_weights,
    label_candidates,
    sigmoid,
)

# Chunks overlap by the filter width minus one, so each convolution window is seen exactly once.
_CHUNK, _MARGIN, _CHUNKS_AT_ONCE = 128, 2, 32
_FILTER_WIDTH = 2 * _MARGIN + 1
_TEXTS_PER_STEP = 48
_CHUNKS_PER_TEXT = 4
_LEARNING_RATE = 0.02


class QualityModel:
    """A CNN that computes one logit per chunk using a 1D convolution, max pooling and a hidden
    layer. The mean logit over a text's chunks is its log-odds of being high quality.
    """

    def __init__(self, filters: int, rng: np.random.Generator):
        self._filters = initial_weights(rng, 0.1, _FILTER_WIDTH, 256, filters)
        self._hidden = initial_weights(rng, 1 / filters**0.5, filters, filters)
        self._hidden_bias = initial_weights(rng, 0.01, filters)
        self._output = initial_weights(rng, 0.01, filters)
        self._output_bias = np.zeros(1)

    @classmethod
    def train(cls, sample: Sample, filters: int, steps: int, seed: int) -> QualityModel:
        """Train on randomly positioned text chunks, balanced across the two classes."""
        rng = np.random.default_rng(seed)
        model = cls(filters, rng)
        if not len(sample.texts):
            model._output.fill(0)
            return model
        tiles = Tiles(sample.texts, _CHUNK, _MARGIN)
        optimizer = Adam(model.weights, _LEARNING_RATE, steps)
        for rows in sample_balanced_indices(
            sample.labels, (steps, _TEXTS_PER_STEP), rng
        ):
            chunks = tiles.pick(rows.repeat(_CHUNKS_PER_TEXT), rng)
            optimizer.step(model.gradients(chunks, sample.labels[rows]))
        return model

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as ``gradients``."""
        return [
            self._filters,
            self._hidden,
            self._hidden_bias,
            self._output,
            self._output_bias,
        ]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, based on all of its chunks."""
        tiles = Tiles(texts, _CHUNK, _MARGIN)
        logit_sums = np.zeros(len(texts))
        for text_indices, chunks in tiles.groups(_CHUNKS_AT_ONCE):
            np.add.at(logit_sums, text_indices, self.ratings(chunks))
        return sigmoid(logit_sums / tiles.counts)

    def ratings(self, chunks: np.ndarray) -> np.ndarray:
        """Return the logit for each chunk (one row of bytes)."""
        return self._rate(self._responses(chunks).max(axis=0))[1]

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss.

        ``chunks`` must hold the same number of consecutive rows for each entry in ``labels``.
        """
        feature_maps = self._responses(chunks)
        pooled = feature_maps.max(axis=0)
        max_positions = feature_maps.argmax(axis=0)
        hidden, logits = self._rate(pooled)
        errors = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        d_logits = errors.repeat(len(chunks) // len(labels)) / len(chunks)
        d_hidden = np.outer(d_logits, self._output) * (1 - hidden**2)
        d_pooled = d_hidden @ self._hidden.T
        d_filters = np.zeros(self._filters.shape)
        for shift, d_tap in enumerate(d_filters):
            input_bytes = np.take_along_axis(chunks, max_positions + shift, axis=1)
            np.add.at(d_tap, (input_bytes, np.arange(pooled.shape[1])), d_pooled)
        d_layers = [pooled.T @ d_hidden, d_hidden.sum(axis=0), d_logits @ hidden]
        return [d_filters, *d_layers, d_logits.sum(keepdims=True)]

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute feature maps of shape ``[position, chunk, filter]``.

        On one-hot bytes, the convolution reduces to a sum of weight row lookups.
        """
        symbols = chunks.T.astype(np.intp, order="C")
        n_positions = len(symbols) - _FILTER_WIDTH + 1
        feature_maps = self._filters[0].take(symbols[:n_positions], axis=0)
        for shift in range(1, _FILTER_WIDTH):
            feature_maps += self._filters[shift].take(
                symbols[shift : shift + n_positions], axis=0
            )
        return feature_maps

    def _rate(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled.astype(np.float64) @ self._hidden + self._hidden_bias)
        return hidden, hidden @ self._output + self._output_bias


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    filters: int = 48,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample, capped by ``limits``, of documents whose ``labels.quality`` is 0 or 1.

    Null and conflicting labels are skipped. If no labels remain, the model scores every text 0.5.
    """
    sample = draw_sample(docs, label_candidates(docs, labels, "quality"), limits)
    return QualityModel.train(sample, filters, steps, seed)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of high quality) and ``predicted`` (1 if ``score >= 0.5``).

    Null texts are scored as empty strings, and texts are never truncated. All rows are preserved,
    including duplicates, and empty input gives empty output. Existing columns with the same names
    are overwritten.
    """
    return add_scores(docs, model.probabilities)
