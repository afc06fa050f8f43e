"""End-to-end pipeline tests and edge-case contracts shared by all operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when

import corpus_pipeline
from ledger_spark.llm import (
    corpus,
    encoding,
    interpolation,
    language,
    quality,
    queries,
    repetition,
    secret_scan,
    simhash,
    toxicity,
)
from ledger_spark.llm.training import Sample
from ledger_spark.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    insulting,
    prose,
    word_vocabulary,
    write_corpus,
)

CLASHING_COLUMNS = (
    "SCORE predicted lang_pred secrets kept ids label fingerprint a.b".split()
)
TINY_TEXTS = pa.array(["a", "b"])
OPERATORS = {
    "lang_pred": lambda docs: language.identify_languages(
        docs,
        language.LanguageModel.train(
            Sample(TINY_TEXTS, np.array(["aa", "bb"])), 2, 1, 0
        ),
    ),
    "predicted": lambda docs: quality.score_quality(
        docs, quality.QualityModel.train(Sample(TINY_TEXTS, np.array([0, 1])), 2, 1, 0)
    ),
    "score": lambda docs: toxicity.score_toxicity(
        docs, toxicity.ToxicityModel(TINY_TEXTS, np.ones(2), 0)
    ),
    "secrets": secret_scan.find_secrets,
    "kept": repetition.check_repetition,
    "ids": lambda docs: encoding.encode_texts(docs, word_vocabulary()),
}


def with_clashing_columns(docs):
    return docs.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


@pytest.mark.parametrize("added", OPERATORS)
def test_operators_preserve_rows_and_overwrite_only_output_columns(spark, added):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "z" * 1_200_000),
    ]
    # Inject synthetic bytes that are not valid UTF-8.
    invalid_utf8 = when(col("doc_id") == 3, lit(b"a\xff\xc3").cast("string"))
    docs = make_documents_df(spark, rows).withColumn(
        "text", coalesce(invalid_utf8, "text")
    )
    docs = with_clashing_columns(docs)
    result = OPERATORS[added](docs).select("doc_id", added, "label", "`a.b`").collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    assert all(
        row[1] not in (None, "mine") and row[2:] == ("mine", "mine") for row in result
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.document_secrets,
        queries.document_likelihoods,
        queries.document_repetition,
        queries.document_toxicity,
        queries.near_duplicate_groups,
        queries.packed_documents,
        queries.document_quality,
        queries.document_tokens,
    ],
)
@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "null"])
def test_queries_handle_empty_and_all_null_tables(spark, tmp_path, query, rows):
    assert len(query(spark, write_corpus(tmp_path, rows)).collect()) == len(rows)


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: interpolation.score_texts(
            docs, col("doc_id") % 5 > 0, block_bytes=3000
        ),
        simhash.group_near_duplicates,
        queries.sequence_layout,
    ],
    ids=["scores", "groups", "layout"],
)
def test_task_retries_do_not_change_results(spark, operator):
    @arrow_udf("string")
    def fail_first_attempt(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        return texts

    docs = make_documents_df(
        spark, [(doc_id, prose(doc_id % 70, 40)) for doc_id in range(100)]
    )
    retried = operator(docs.withColumn("text", fail_first_attempt("text")))
    assert sorted(retried.collect()) == sorted(operator(docs).collect())


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean = [(n, prose(n, 60, lang), lang) for n, lang in enumerate(["aa", "bb"] * 100)]
    toxic = [(n, insulting(n, 60), "aa") for n in range(200, 250)]
    non_alphabetic = [(300, None, "aa"), (301, "", None), (302, "1 2 3", "bb")]
    duplicates = [(400, clean[0][1].upper(), None), clean[1], (None, clean[2][1], "aa")]
    # The password is synthetic.
    extra_rows = [
        (500, prose(500, 60) + " password=madeup123", "aa"),
        (501, prose(501, 50_000), None),
    ]
    rows = clean + toxic + non_alphabetic + duplicates + extra_rows
    data_dir = write_corpus(
        tmp_path, rows, [(n, 1, int(n >= 200)) for n in range(0, 250, 2)]
    )
    docs, removed = with_clashing_columns(corpus.documents(spark, data_dir)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == stage_input.dtypes
        removed.append(
            Counter(row[:3] for row in stage_input.exceptAll(docs).collect())
        )
    assert removed == [
        Counter(group) for group in (toxic, non_alphabetic, duplicates, extra_rows[:1])
    ]
    masked = docs.filter("doc_id = 500").first()
    assert masked.text.endswith(" password=[SECRET]") and masked.n_chars == len(
        masked.text
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == [
        *range(200),
        500,
        501,
    ]
