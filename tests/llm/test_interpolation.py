import re
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledger_spark.llm import queries
from ledger_spark.llm.interpolation import (
    maximise_likelihood,
    fit_mixture_weights,
    score_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    prose,
    assign_fold,
    split_words,
)
from tests.support import get_executed_plan


def tokenize(text):
    return [*split_words(ascii_lower(text)), " end"]


def extract_ngrams(text):
    """Return the n-grams of orders 1 to 3 ending at each token."""
    padded = [" start", " start", *tokenize(text)]
    return [
        [tuple(padded[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(padded) + 1)
    ]


class ReferenceModel:
    def __init__(self, texts):
        ngrams = [
            ngram for text in texts for event in extract_ngrams(text) for ngram in event
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.n_outcomes = sum(len(ngram) == 1 for ngram in self.counts) + 1

    def case(self, event):
        """Return the token's weight bucket and its probability estimates for orders 0 to 3."""
        context_counts = [self.contexts[ngram[:-1]] for ngram in event]
        bucket = (
            48 + context_counts[2].bit_length()
            if context_counts[2]
            else context_counts[1].bit_length()
        )
        estimates = [
            self.counts[ngram] / max(total, 1)
            for ngram, total in zip(event, context_counts)
        ]
        return bucket, [1 / self.n_outcomes, *estimates]


def log_likelihood(observations, weights):
    return sum(
        log10(weights[:, bucket] @ estimates) for bucket, estimates in observations
    )


def test_scores_and_weights_match_reference_model(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n % 7, 12) + " " + prose(n, 5 * n) for n in range(40)),
    ]
    docs = make_documents_df(spark, enumerate(texts)).repartition(3)
    is_train = col("doc_id") % 4 != 0
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4]
    weights = np.array(fit_mixture_weights(docs, is_train).first().weights)
    model = ReferenceModel(train_texts)
    rows = score_texts(docs, is_train, block_bytes=2000).collect()
    expected = [
        log_likelihood(map(model.case, extract_ngrams(text)), weights) for text in texts
    ]
    assert [row.score for row in sorted(rows)] == pytest.approx(expected)

    leave_one_out_models = [
        ReferenceModel(train_texts[:n] + train_texts[n + 1 :])
        for n in range(len(train_texts))
    ]
    held_out = [
        lm.case(event)
        for text, lm in zip(train_texts, leave_one_out_models)
        for event in extract_ngrams(text)
    ]
    buckets, estimates = map(np.array, zip(*held_out))
    optimal_weights = maximise_likelihood(
        buckets, estimates.T, np.ones(len(buckets)), 1.0 * (weights > 0)
    )
    assert weights.sum(axis=0) == pytest.approx(1)
    assert log_likelihood(held_out, weights) == pytest.approx(
        log_likelihood(held_out, optimal_weights), 1e-3
    )


@pytest.mark.parametrize("largest_team", [3, 5])
def test_multilevel_count_aggregation_preserves_scores(
    spark, monkeypatch, largest_team
):
    def collect_scores():
        return sorted(
            score_texts(docs, col("doc_id") % 4 != 0, block_bytes=1000).collect()
        )

    docs = make_documents_df(
        spark, [(doc_id, prose(doc_id % 50, doc_id)) for doc_id in range(80)]
    )
    expected = collect_scores()
    monkeypatch.setattr("ledger_spark.llm.ngram_counts.LARGEST_TEAM", largest_team)
    assert collect_scores() == expected


def test_expectation_maximisation_recovers_known_mixture():
    estimates = np.array([[0.9, 0.1], [0.1, 0.9]])
    token_counts = 1e6 * np.array([0.25, 0.75]) @ estimates
    weights = maximise_likelihood(
        np.zeros(2, int), estimates, token_counts, np.ones((2, 1))
    )
    assert weights.ravel() == pytest.approx([0.25, 0.75], abs=1e-3)


def test_held_out_texts_do_not_leak_into_training(spark):
    train_rows = [(doc_id, prose(doc_id, 80)) for doc_id in range(10)]
    is_train = col("doc_id") < 10

    def collect_scores(held_out_rows):
        return sorted(
            score_texts(
                make_documents_df(spark, train_rows + held_out_rows), is_train
            ).collect()
        )

    assert collect_scores([(10, prose(1, 80)), (11, "new words")])[
        :10
    ] == collect_scores([])


def test_handles_null_ids_duplicates_and_empty_training_set(spark):
    docs = make_documents_df(spark, [(None, "a b"), (1, "a b"), (1, "a b")]).withColumn(
        "block", lit("x")
    )
    rows = score_texts(docs, col("doc_id") == 1).collect()
    assert Counter(row[:5] for row in rows) == {
        (None, True, 3, 3, 6): 1,
        (1, False, 3, 3, 6): 2,
    }
    untrained = score_texts(docs, lit(False)).collect()
    assert {(row.base_score, row.score) for row in untrained} == {(0, 0)}


def test_query_counts_every_token(spark, mixed_dir, mixed_texts):
    tokens = {doc_id: tokenize(text) for doc_id, text in mixed_texts.items()}
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens.items()
        if assign_fold(doc_id, 5) != 1
        for token in doc_tokens
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    result = queries.document_likelihoods(spark, mixed_dir)
    rows, total = result.collect(), counts.total()
    assert len(rows) == len(tokens)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            assign_fold(row.doc_id, 5) == 1,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(log10((n + 0.5) / denominator) for n in token_counts)
        )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    plan = get_executed_plan(result)
    assert "ReusedExchange" in plan and not re.search(
        r"hashpartitioning\(block.*ENSURE", plan
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_text_probabilities_sum_to_one(spark, order):
    # "c" represents all out-of-vocabulary words; texts over nine words have negligible probability.
    texts = [
        " ".join(words)
        for length in range(10)
        for words in product("abc", repeat=length)
    ]
    train_rows = [
        (-1, text) for text in ["", "", "", "a", "a b", "b", "b a a"] * 3 + [""] * 30
    ]
    scored = score_texts(
        make_documents_df(spark, [*train_rows, *enumerate(texts)]),
        col("doc_id") < 0,
        order,
    )
    assert 0.999 < sum(10**row.score for row in scored.collect() if row.held_out) <= 1
