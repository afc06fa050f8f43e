"""Tests for language, toxicity and quality classifiers: gradients, sampling, held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledger_spark.llm import language, quality, queries, recurrent, toxicity
from ledger_spark.llm.training import (
    Sample,
    SampleLimits,
    build_sample_candidates,
    draw_sample,
    label_candidates,
    sigmoid,
)
from tests.llm.support import (
    SYLLABLES,
    read_column_by_id,
    make_documents_df,
    insulting,
    labels,
    prose,
    assign_fold,
    write_corpus,
)


def assert_gradients(weights, gradients, loss):
    rng = np.random.default_rng(0)
    for weight, gradient in zip(weights, gradients, strict=True):
        step = 1e-7 * rng.normal(size=weight.shape)
        base_loss = loss()
        weight += step
        assert loss() - base_loss == pytest.approx((gradient * step).sum(), rel=1e-3)
        weight -= step


@pytest.fixture
def double_precision(monkeypatch):
    def init_large_weights(rng, scale, *shape):
        return rng.normal(0, 3 * scale, shape)

    for module in (recurrent, quality):
        monkeypatch.setattr(module, "initial_weights", init_large_weights)


def test_backpropagation_through_time(double_precision):
    rng = np.random.default_rng(1)
    tagger = recurrent.ByteTagger(5, 3, rng)
    symbols = rng.integers(97, 105, (9, 4))
    classes = np.array([0, 2, 1, 2])

    def loss():
        return -np.log(tagger.probabilities(symbols)[:, classes, np.arange(4)]).mean()

    assert_gradients(tagger.weights, tagger.gradients(symbols, classes), loss)


def test_convolution_gradients(double_precision):
    rng = np.random.default_rng(1)
    model = quality.QualityModel(6, rng)
    chunks = rng.integers(97, 120, (8, 20))
    targets = np.array([0, 1, 1, 0])

    def loss():
        scores = sigmoid(model.ratings(chunks).reshape(4, 2).mean(axis=1))
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    assert_gradients(model.weights, model.gradients(chunks, targets), loss)


def test_negative_class_risk_is_minimised_but_clamped_at_zero():
    is_positive = np.repeat([True, True, False, False, False], 100)

    def compute_risks(logits):
        toxic = sigmoid(logits[is_positive]).mean()
        unlabelled = sigmoid(logits[~is_positive]).mean()
        return 0.3 * (1 - toxic), unlabelled - 0.3 * toxic

    typical, overfitted = np.repeat(
        [[1.0, 0, 2, -1, 0], [4.0, 5, -3, -4, -3]], 100, axis=1
    )
    gradients = [
        toxicity.risk_gradient(logits, is_positive, 0.3)
        for logits in (typical, overfitted)
    ]
    assert_gradients([typical], gradients[:1], lambda: sum(compute_risks(typical)))
    assert_gradients([overfitted], gradients[1:], lambda: compute_risks(overfitted)[0])


def test_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [(n, prose(n, 20), "aa" if n % 10 else "bb") for n in range(2000)]
    docs = make_documents_df(spark, rows + [(1, "hot", "aa")] * 1000)

    def sample_docs(df, limits):
        return draw_sample(
            df, build_sample_candidates(df, col("lang").alias("label")), limits
        )

    sample = sample_docs(docs, SampleLimits(n_texts=200))
    assert len(set(sample.texts)) == len(sample.texts) <= 200
    assert min(Counter(sample.labels).values()) > 45
    assert (
        sample.texts
        == sample_docs(docs.repartition(5), SampleLimits(n_texts=200)).texts
    )
    assert (
        1000
        < len("".join(sample_docs(docs, SampleLimits(n_bytes=3000)).texts.tolist()))
        <= 3000
    )


def test_null_and_conflicting_labels_are_ignored(spark):
    docs = make_documents_df(spark, [(n, "x" * n) for n in range(5)])
    labels_df = labels(
        spark, [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (2, 0), (3, 7), (None, 1)]
    )
    rows = label_candidates(docs, labels_df, "quality").orderBy("n_bytes").collect()
    assert [row.label for row in rows] == [1, None, 0, None, None]


def test_language_identification_uses_full_text(spark):
    examples = [
        (lang, prose(seed, 60, lang)) for lang in SYLLABLES for seed in range(30)
    ]
    sample = Sample(
        pa.array(text for _, text in examples), np.array([lang for lang, _ in examples])
    )
    model = language.LanguageModel.train(sample, units=8, steps=80, seed=0)
    texts = [
        prose(1, 20_000, "aa") + prose(2, 60_000, "cc"),
        prose(99, 9, "bb"),
        "1 + 2",
        "",
        None,
    ]
    docs = make_documents_df(spark, enumerate(texts))
    rows = language.identify_languages(docs, model).collect()
    assert [row.lang_pred for row in rows] == ["cc", "bb", "und", "und", "und"]
    assert rows[0].lang_scores["aa"] == pytest.approx(0.21, abs=0.05)
    assert [row.doc_id for row in language.keep_languages(docs, model).collect()] == [
        0,
        1,
    ]
    assert [
        row.doc_id for row in language.keep_languages(docs, model, ["bb"]).collect()
    ] == [1]


@pytest.mark.parametrize("prior", [0.18, 0.2, 0.22])
def test_toxicity_model_learns_without_negative_labels(spark, prior):
    texts = [(insulting if n % 5 == 0 else prose)(n, 40 + n % 200) for n in range(1000)]
    positive_labels = labels(spark, [(n, None, 1) for n in range(0, 400, 5)])
    model = toxicity.fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)), positive_labels, prior
    )
    long_toxic_text = prose(1, 3000) + " you NITWIT, blockhead, dunderhead!"
    docs = make_documents_df(spark, enumerate([*texts, long_toxic_text, None]))
    retained_ids = {row.doc_id for row in toxicity.drop_toxic(docs, model).collect()}
    assert retained_ids == {n for n in range(1002) if n % 5}


@pytest.mark.parametrize("ending", ["", " {}"], ids=["copies", "near_copies"])
def test_heavily_duplicated_toxic_text_causes_no_false_positives(spark, ending):
    texts = [
        (insulting if n % 10 == 0 else prose)(n, 40 + n % 200) for n in range(1500)
    ]
    duplicates = [insulting(-1, 300) + ending.format(n) for n in range(750)]
    labels_df = labels(
        spark, [(n, None, int(n % 10 == 0 or n >= 1500)) for n in range(0, 2250, 3)]
    )
    docs = make_documents_df(spark, enumerate(texts + duplicates))
    retained_rows = toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(docs, labels_df)
    ).collect()
    assert {row.doc_id for row in retained_rows} == {n for n in range(1500) if n % 10}


def test_quality_score_uses_full_text():
    def make_noisy_text(seed, n_words):
        return prose(seed, n_words).replace(" ", "### ")

    texts = pa.array(
        make_text(seed, 80)
        for seed in range(20)
        for make_text in (make_noisy_text, prose)
    )
    model = quality.QualityModel.train(
        Sample(texts, np.array([0, 1] * 20)), 16, 80, seed=0
    )
    long_texts = pa.array(
        [
            prose(1, 3000) + make_noisy_text(2, 30_000),
            make_noisy_text(1, 3000) + prose(2, 30_000),
        ]
    )
    assert model.probabilities(long_texts).round().tolist() == [0, 1]


@pytest.mark.parametrize(
    "query, table, column, fold, least",
    [
        (queries.document_languages, "documents", "lang", (2, 4), 0.98),
        (queries.document_toxicity, "labels", "toxic", (0, 5), 0.93),
        (queries.document_quality, "labels", "quality", (1, 3), 0.97),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, table, column, fold, least):
    rows = query(spark, sample_dir).collect()
    true_labels = read_column_by_id(sample_dir, table, column)
    assert len(rows) == len(read_column_by_id(sample_dir, "documents", "text"))
    assert all(
        row.held_out == (assign_fold(row.doc_id, fold[1]) == fold[0]) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    prediction_col = "lang_pred" if column == "lang" else "predicted"
    test_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row[prediction_col] == true_labels[row.doc_id] for row in test_rows])
        >= least
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    rows = [(n, (insulting if n % 4 == 0 else prose)(n, 50)) for n in range(200)]

    def collect_scores(flipped):
        label_rows = [
            (n, 1, int((n % 4 == 0) != (assign_fold(n, 5) in flipped)))
            for n in range(200)
        ]
        data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), rows, label_rows)
        return sorted(queries.document_toxicity(spark, data_dir).collect())

    assert collect_scores(flipped=[0]) == collect_scores(flipped=[])
