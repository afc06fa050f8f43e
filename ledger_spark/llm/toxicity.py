"""Toxicity scoring trained on confirmed toxic and unlabelled texts, with no negative examples.

The risk estimator follows Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). The classifier is a linear model over word and word-prefix features.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from ledger_spark.llm.columns import add_scores, filter_by_text
from ledger_spark.llm.texts import (
    batch_slices,
    dictionary_encode_words,
    offsets_to_parent_indices,
)
from ledger_spark.llm.training import (
    Adam,
    Sample,
    SampleLimits,
    draw_sample,
    label_candidates,
    near_dedup_mask,
    sigmoid,
)
from ledger_spark.scratch import checkpoint_and_measure

_STEM_LENGTHS = (4, 5, 7)
# A term must occur in this many toxic texts and pass a likelihood-ratio test at the 1% level.
_FEWEST_TEXTS, _LEAST_EVIDENCE = 3, 6.63
# Standard errors added to the prior. By chance the unlabelled sample may contain more toxic texts
# than the prior implies, and the excess would otherwise be learned as clean.
_PRIOR_MARGIN = 2
_LEARNING_RATE, _SPARSITY = 0.3, 3e-4


def _iter_word_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length as ``stem-`` (null for shorter words)."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(vocabulary, length, 2**31, "-")
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


class _SparseFeatures(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], n_rows)


def _iter_feature_batches(
    texts: pa.Array, terms: pa.Array | None
) -> Iterator[tuple[pa.Array, _SparseFeatures]]:
    """Yield features per batch and word form, for ``terms`` or, if None, all observed terms."""
    for batch in batch_slices(texts):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts[batch]), r"[^\pL\pM\pN ]+", " "
        )
        words = dictionary_encode_words(normalized)
        text_indices = offsets_to_parent_indices(words.offsets).astype(np.int64)
        # Keep length normalization weak so that long clean passages cannot dilute a few insults.
        length_norm = (1 + np.diff(words.offsets) / 100) ** -0.25
        for forms in _iter_word_forms(words.vocabulary):
            feature_names = pc.unique(forms).drop_null() if terms is None else terms
            term_ids = (
                pc.index_in(forms, feature_names).fill_null(-1).to_numpy()[words.ids]
            )
            packed_coords, counts = np.unique_counts(
                (text_indices << 32 | term_ids)[term_ids >= 0]
            )
            rows = packed_coords >> 32
            columns = packed_coords & 0xFFFFFFFF
            yield feature_names, _SparseFeatures(
                rows + batch.start, columns, np.log1p(counts) * length_norm[rows]
            )


def _extract_features(texts: pa.Array, terms: pa.Array) -> _SparseFeatures:
    batches = [features for _, features in _iter_feature_batches(texts, terms)]
    return _SparseFeatures(*map(np.concatenate, zip(*batches)))


def _select_discriminative_terms(
    toxic: pa.Array, unlabelled: pa.Array, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms most significantly overrepresented in toxic texts, and their log lift."""
    toxic_counts = Counter()
    for feature_names, features in _iter_feature_batches(toxic, None):
        toxic_counts.update(
            dict(
                zip(
                    feature_names.to_numpy(False),
                    np.bincount(features.columns).tolist(),
                )
            )
        )
    toxic_counts = {
        term: count for term, count in toxic_counts.items() if count >= _FEWEST_TEXTS
    }
    terms = pa.array(list(toxic_counts), pa.string())
    unlabelled_counts = np.zeros(len(toxic_counts))
    for _, features in _iter_feature_batches(unlabelled, terms):
        unlabelled_counts += np.bincount(features.columns, minlength=len(terms))
    toxic_rate = np.array(list(toxic_counts.values())) / (len(toxic) + 0.5)
    base_rate = (unlabelled_counts + 0.5) / (len(unlabelled) + 1)
    log_lift = np.log(toxic_rate / base_rate)
    g_statistic = (
        2
        * len(toxic)
        * (
            toxic_rate * log_lift
            + (1 - toxic_rate) * np.log((1 - toxic_rate) / (1 - base_rate))
        )
    )
    significant = np.flatnonzero((log_lift > 0) & (g_statistic >= _LEAST_EVIDENCE))
    top_indices = significant[
        np.argsort(-g_statistic[significant], kind="stable")[:max_terms]
    ]
    return terms.take(top_indices), log_lift[top_indices]


def risk_gradient(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk (sigmoid loss) with respect to each logit.

    The negative-class risk is estimated as the risk on unlabelled texts minus the contribution of
    the toxic ones. It drops below zero only by chance or overfitting, and is then clamped to 0.
    """
    positive_weights = is_positive * prior / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    probabilities = sigmoid(logits)
    sigmoid_grad = probabilities * (1 - probabilities)
    return sigmoid_grad * (
        negative_weights * (negative_weights @ probabilities > 0) - positive_weights
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose toxicity log-odds are ``bias`` plus the weighted counts of ``terms``."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls, sample: Sample, prior: float, max_terms: int, steps: int
    ) -> ToxicityModel:
        """Train on texts labelled true if confirmed toxic, and false if sampled from all texts."""
        is_positive = sample.labels.astype(bool)
        if is_positive.all() or not is_positive.any():
            return cls(pa.array([], pa.string()), np.zeros(0), -np.inf)
        # Deduplicate so that the words of one heavily copied text are not learned as toxic.
        raw_texts = sample.texts.filter(is_positive), sample.texts.filter(~is_positive)
        toxic, unlabelled = (
            texts.filter(near_dedup_mask(texts)) for texts in raw_texts
        )
        prior *= (len(toxic) / len(raw_texts[0])) / (
            len(unlabelled) / len(raw_texts[1])
        )
        prior = min(1.0, prior + _PRIOR_MARGIN * (prior / len(unlabelled)) ** 0.5)
        is_positive = np.arange(len(toxic) + len(unlabelled)) < len(toxic)
        terms, log_lift = _select_discriminative_terms(toxic, unlabelled, max_terms)
        l1_penalty = _SPARSITY / len(toxic) ** 0.5 / log_lift
        features = _extract_features(pa.concat_arrays([toxic, unlabelled]), terms)
        weights = np.zeros(len(terms))
        bias = np.log([(prior + 1e-6) / (1 - prior + 1e-6)])
        optimiser = Adam([weights, bias], _LEARNING_RATE, steps)
        for _ in range(steps):
            d_logits = risk_gradient(
                features.times(weights, len(is_positive)) + bias, is_positive, prior
            )
            entry_gradients = features.values * d_logits[features.rows]
            d_weights = np.bincount(features.columns, entry_gradients, len(terms))
            optimiser.step([d_weights + l1_penalty, d_logits.sum(keepdims=True)])
            # Keep weights non-negative so that benign words cannot offset toxic ones.
            weights.clip(min=0, out=weights)
        return cls(terms.filter(weights > 0), weights[weights > 0], bias.item())

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            _extract_features(texts, self.terms).times(self.weights, len(texts))
            + self.bias
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    limits: SampleLimits = SampleLimits(),
    max_terms: int = 4096,
    steps: int = 200,
) -> ToxicityModel:
    """Fit a model on a sample, capped by ``limits``, of confirmed toxic and of all documents.

    A document is confirmed toxic if ``labels.toxic`` is 1; null and conflicting labels are ignored.
    ``prior`` is the fraction of distinct texts that are toxic. Labels of 0 are only used to
    estimate it, so it must be provided if there are none, or if the labelled documents are not a
    random sample. With no confirmed toxic documents, every text scores 0.
    """
    label = col("label")
    candidates_df, (n_toxic, n_labelled) = checkpoint_and_measure(
        label_candidates(docs, labels, "toxic").distinct(),
        count_if(label == 1),
        F.count(label),
    )
    pu_labels = when(label == 1, lit([True, False])).otherwise(lit([False]))
    sample = draw_sample(
        docs, candidates_df.withColumn("label", explode(pu_labels)), limits
    )
    if prior is None:
        prior = n_toxic / max(n_labelled, 1)
    return ToxicityModel.train(sample, prior, max_terms, steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability of toxicity) and ``predicted`` (1 if ``score >= 0.5``).

    Null texts are scored as empty, and texts are never truncated. All rows are preserved, including
    duplicates, and empty input gives empty output. Columns with the same names are overwritten.
    """
    return add_scores(docs, model.probabilities)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose toxicity score is below ``threshold``."""
    is_clean = col("score") < threshold
    return filter_by_text(docs, lambda df: score_toxicity(df, model).filter(is_clean))
