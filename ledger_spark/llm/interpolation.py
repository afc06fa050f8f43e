"""N-gram language model scoring with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability mixes a uniform estimate with the maximum-likelihood estimates of each order.
The weights depend on the token's bucket, defined by the length of its longest context seen in
training and the base-2 logarithm of that context's count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ledger_spark.llm.ngram_counts import Block, CountedBlock, CountedCorpus

_FREQUENCY_CLASSES = 48
# Held-out tokens are counted by bucket and by their estimates, quantized in log2 steps of 0.5. This
# bounds the number of histogram cells. A cell packs one byte per order; zero means an estimate of 0.
_LEVELS_PER_DOUBLING, _LEVEL_OF_ONE = 2, 128
_MAX_ORDER = 4
_VOCABULARY_CELL = -1
_MOST_ITERATIONS, _SETTLED = 200, 1e-4

_MODEL_SCHEMA = (
    "train_tokens bigint, vocabulary_size bigint, weights array<array<double>>"
)
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def _compute_ngram_estimates(
    block: Block, counts: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and estimates by order; the unigram estimate is a raw count."""
    n_documents = counts[0][block.offsets[1:] - 1]
    buckets = np.zeros(len(counts[0]), np.int64)
    estimates = [counts[0]]
    for order_index, (lower_order_counts, ngram_counts) in enumerate(
        zip(counts, counts[1:])
    ):
        context_counts = block.previous(lower_order_counts, n_documents)
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        frequency_class = np.minimum(np.frexp(context_counts)[1], _FREQUENCY_CLASSES)
        np.copyto(
            buckets,
            order_index * _FREQUENCY_CLASSES + frequency_class,
            where=context_counts > 0,
        )
    return buckets, estimates


def _compute_leave_one_out_cells(counted: CountedBlock) -> pa.Table:
    """Build a histogram of quantized estimates, holding out each training document in turn."""
    cells, estimates = _compute_ngram_estimates(
        counted.block, counted.counts(without_own=True)
    )
    for estimate in estimates:
        log2_estimate = np.log2(np.maximum(estimate, 1e-30, dtype=np.float32))
        levels = np.rint(_LEVELS_PER_DOUBLING * log2_estimate + _LEVEL_OF_ONE).clip(
            min=0
        )
        cells = cells << 8 | levels.astype(np.uint8)
    cells, token_counts = np.unique_counts(cells[counted.block.counted()])
    cells = np.append(cells, _VOCABULARY_CELL)
    token_counts = np.append(token_counts, counted.vocabulary_share)
    return pa.table({"cell": cells, "tokens": token_counts})


def maximise_likelihood(
    buckets: np.ndarray,
    estimates: np.ndarray,
    token_counts: np.ndarray,
    active_mask: np.ndarray,
) -> np.ndarray:
    """Fit mixture weights ``[order, bucket]`` by expectation-maximisation.

    Each held-out sample has a bucket, a column of ``estimates`` and a token count. Every weight in
    ``active_mask`` gets a pseudocount of one, so that none becomes zero.
    """
    weights = active_mask / active_mask.sum(axis=0)
    for _ in range(_MOST_ITERATIONS):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= token_counts / responsibilities.sum(axis=0)
        expected_counts = active_mask + [
            np.bincount(buckets, row, active_mask.shape[1]) for row in responsibilities
        ]
        previous_weights = weights
        weights = expected_counts / expected_counts.sum(axis=0)
        if np.abs(weights - previous_weights).max() < _SETTLED:
            break
    return weights


def _fit_weights(histogram: pa.Table, order: int) -> pa.Table:
    histogram = histogram.sort_by("cell")
    vocabulary_size = histogram["tokens"][0].as_py()
    cells = histogram["cell"].to_numpy()[1:]
    token_counts = histogram["tokens"].to_numpy()[1:]
    levels = cells >> 8 * np.arange(order)[::-1, None] & 0xFF
    estimates = (levels > 0) * 2.0 ** ((levels - _LEVEL_OF_ONE) / _LEVELS_PER_DOUBLING)
    estimates[0] /= max(1, token_counts.sum())
    estimates = np.vstack([np.full(len(cells), 1 / (vocabulary_size + 1)), estimates])
    context_lengths = -(
        -np.arange((order - 1) * _FREQUENCY_CLASSES + 1) // _FREQUENCY_CLASSES
    )
    active_mask = (np.arange(order + 1)[:, None] <= context_lengths + 1).astype(float)
    weights = maximise_likelihood(
        cells >> 8 * order, estimates, token_counts, active_mask
    )
    corpus_stats = {
        "train_tokens": [token_counts.sum()],
        "vocabulary_size": [vocabulary_size],
    }
    return pa.table(corpus_stats | {"weights": [weights.tolist()]})


def _score_block(counted: CountedBlock, model: dict) -> pa.Table:
    train_tokens = model["train_tokens"]
    n_outcomes = model["vocabulary_size"] + 1
    block, counts = counted.block, counted.counts()
    buckets, estimates = _compute_ngram_estimates(block, counts)
    estimates = [
        1 / n_outcomes,
        counts[0] / train_tokens if train_tokens else 1,
        *estimates[1:],
    ]
    mixture_probs = sum(
        np.take(weight, buckets) * estimate
        for weight, estimate in zip(model["weights"], estimates)
    )
    unigram_probs = (counts[0] + 0.5) / (train_tokens + 0.5 * n_outcomes)
    doc_starts = block.offsets[:-1]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.training,
            "n_tokens": np.diff(block.offsets),
            "n_known": np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), train_tokens),
            "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(np.log10(mixture_probs), doc_starts),
        }
    )


def _fit_model(corpus: CountedCorpus, order: int) -> DataFrame:
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {_MAX_ORDER}")
    cells = corpus.map(_compute_leave_one_out_cells, "cell bigint, tokens bigint")
    histogram = cells.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    return histogram.groupBy().applyInArrow(
        lambda table: _fit_weights(table, order), _MODEL_SCHEMA
    )


def fit_mixture_weights(
    docs: DataFrame, training: Column, order: int = 3, block_bytes: int = 8 << 20
) -> DataFrame:
    """Return one row with ``train_tokens``, ``vocabulary_size`` and ``weights`` by order and bucket."""
    return _fit_model(CountedCorpus(docs, training, order, block_bytes), order)


def score_texts(
    docs: DataFrame, training: Column, order: int = 3, block_bytes: int = 8 << 20
) -> DataFrame:
    """Score every document with a model trained on the rows where ``training`` is true.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity``.
    ``score`` is the text's log10 probability, and ``base_score`` is the same under a unigram model
    with add-0.5 smoothing. All out-of-vocabulary words share one extra outcome. Training documents
    score higher than similar held-out ones, so only compare scores within the same split.

    A null or empty text is just the end token, and texts are never truncated. Duplicate rows are
    each counted and scored. A null ``training`` is treated as false. With no training documents all
    scores are 0, and empty input gives empty output. No other columns are read.
    """
    corpus = CountedCorpus(docs, training, order, block_bytes)
    # Fitting and scoring read the same shuffle output, so the corpus is counted only once.
    model = _fit_model(corpus, order).select(struct("*")).scalar()
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return corpus.map(_score_block, _SCORES_SCHEMA, model=model).withColumn(
        "perplexity", perplexity
    )
