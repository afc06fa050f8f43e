"""Shared classifier training utilities: bounded sampling of full texts and an Adam optimiser."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    octet_length,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledger_spark.llm.columns import sanitized_text
from ledger_spark.llm.texts import (
    batch_slices,
    dictionary_encode_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.scratch import checkpoint


class SampleLimits(NamedTuple):
    """Upper limits on the training sample size, regardless of corpus size."""

    n_texts: int = 10_000
    n_bytes: int = 24 << 20


class Sample(NamedTuple):
    """Untruncated training texts and their labels."""

    texts: pa.Array
    labels: np.ndarray


def _text_key() -> Column:
    return xxhash64(sanitized_text()).alias("text_key")


def build_sample_candidates(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus a hash key and byte size, used in place of the text for sampling."""
    return docs.select(
        *columns, _text_key(), octet_length(sanitized_text()).alias("n_bytes")
    )


def label_candidates(
    docs: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Return sample candidates with a binary ``label`` taken from ``labels[label_column]``.

    The label is null if a document has no 0 or 1 value, or has conflicting values.
    """
    value = col(label_column).cast("int")
    unanimous_label = when(F.min(value) == F.max(value), F.min(value)).alias("label")
    doc_labels = labels.filter(value.isin(0, 1)).groupBy("doc_id").agg(unanimous_label)
    return (
        build_sample_candidates(docs, "doc_id")
        .join(doc_labels, "doc_id", "left")
        .drop("doc_id")
    )


def draw_sample(docs: DataFrame, candidates: DataFrame, limits: SampleLimits) -> Sample:
    """Collect a stratified sample of labelled ``candidates``, with an equal quota per label.

    Sampling is by text hash, so it is independent of ids, row order and partitioning, and
    duplicates are sampled once. Only keys are shuffled until the sample is known to fit ``limits``.
    """
    candidates = checkpoint(candidates.filter(col("label").isNotNull()).distinct())
    totals = count("*").alias("all_texts"), F.sum("n_bytes").alias("all_bytes")
    strata = SkewAwareLookup(candidates.groupBy("label").agg(*totals), "label")
    size_ratio = greatest(
        col("all_texts") / limits.n_texts, col("all_bytes") / limits.n_bytes
    )
    quota_used = (col("text_key") / 2.0**64 + 0.5) * size_ratio * strata.table.count()
    sampled = (
        strata.join(candidates.filter(col("n_bytes") <= limits.n_bytes))
        .select(quota_used.alias("room_used"), "text_key", "label", "n_bytes")
        .filter(col("room_used") <= 1)
        .orderBy("room_used", "text_key", "label")
        .limit(limits.n_texts)
        .toArrow()
    )
    sampled = sampled.filter(
        pa.array(np.cumsum(sampled["n_bytes"].to_numpy()) <= limits.n_bytes)
    )
    keys = broadcast(docs.sparkSession.createDataFrame(sampled.select(["text_key"])))
    keyed_texts = docs.select(_text_key(), sanitized_text().alias("text"))
    matched = keyed_texts.join(keys, "text_key", "left_semi").distinct().toArrow()
    texts = matched["text"].take(pc.index_in(sampled["text_key"], matched["text_key"]))
    return Sample(texts.cast(pa.string()).combine_chunks(), sampled["label"].to_numpy())


def near_dedup_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask that is False for near-duplicates of earlier texts (two-band MinHash LSH)."""
    multipliers = np.random.default_rng(0).integers(0, 2**64, 4, np.uint64) | 1
    minhashes = np.full((len(multipliers), len(texts)), 2**64 - 1, np.uint64)
    for batch in batch_slices(texts):
        words = dictionary_encode_words(texts[batch])
        vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh64_intdigest, vocab_bytes), np.uint64)[
            words.ids
        ]
        text_indices = offsets_to_parent_indices(words.offsets) + batch.start
        same_text = text_indices[2:] == text_indices[:-2]
        trigram_hashes = (
            word_hashes[2:] ^ 3 * word_hashes[1:-1] ^ 5 * word_hashes[:-2]
        )[same_text]
        for row, multiplier in zip(minhashes, multipliers):
            np.minimum.at(row, text_indices[2:][same_text], trigram_hashes * multiplier)
    first_seen = [
        np.unique(band, return_index=True)[1]
        for band in minhashes[::2] + minhashes[1::2]
    ]
    return np.isin(np.arange(len(texts)), np.intersect1d(*first_seen)) | (
        minhashes[0] == 2**64 - 1
    )


def sample_balanced_indices(
    classes: np.ndarray, shape: tuple, rng: np.random.Generator
) -> np.ndarray:
    """Sample row indices with replacement, giving each class equal probability."""
    class_sizes = np.unique_counts(classes).counts
    class_ids = rng.integers(len(class_sizes), size=shape)
    positions = lengths_to_offsets(class_sizes)[class_ids] + rng.integers(
        class_sizes[class_ids]
    )
    return np.argsort(classes, kind="stable")[positions]


def initial_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Return normally distributed float32 weights."""
    return rng.normal(0, scale, shape).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba) with linear learning rate decay to zero over ``steps``."""

    def __init__(self, weights: Sequence[np.ndarray], learning_rate: float, steps: int):
        self._weights = weights
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step, updating the weights in place."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        learning_rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for weight, first_moment, second_moment, gradient in zip(
            self._weights, self._means, self._squares, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
