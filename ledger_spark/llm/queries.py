"""Queries that run each operator on a full table and summarize it as counts, scores and digests.

Models are trained on a subset of the document folds. The remaining documents are flagged as
``held_out`` so the output can also be used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ledger_spark.llm import (
    corpus,
    encoding,
    interpolation,
    language,
    packing,
    quality,
    repetition,
    secret_scan,
    simhash,
    toxicity,
    vector_search,
)
from ledger_spark.llm.columns import ensure_min_partitions
from ledger_spark.llm.tokenizer import resolve_vocabulary_path

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = corpus.documents(spark, data_dir)
    held_out = corpus.in_fold(2, folds=4)
    model = language.fit_language_model(docs.filter(~held_out))
    predictions = language.identify_languages(ensure_min_partitions(docs), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(entries, ",")


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span.kind.isin(*kinds))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans in each document, with counts and a digest for the three base kinds."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(corpus.documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(_filter_secrets_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_spans(_filter_secrets_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document likelihood under a trigram model trained on four fifths of the corpus."""
    docs = ensure_min_partitions(corpus.documents(spark, data_dir))
    return interpolation.score_texts(docs, training=~corpus.in_fold(1, folds=5))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the filters."""
    return repetition.check_repetition(
        ensure_min_partitions(corpus.documents(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeated_fraction",
        "longest_repeat",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for each ``vec_id`` divisible by 20.

    Embeddings are quantized in steps of 1/64, and self-matches are excluded.
    """
    vectors = vector_search.quantize(corpus.embeddings(spark, data_dir), scale=64)
    return vector_search.top_inner_products(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on four fifths of the corpus."""
    docs = corpus.documents(spark, data_dir)
    held_out = corpus.in_fold(0, folds=5)
    model = toxicity.fit_toxicity_model(
        docs.filter(~held_out), corpus.labels(spark, data_dir)
    )
    scored = toxicity.score_toxicity(ensure_min_partitions(docs), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group's minimum id."""
    groups = simhash.group_near_duplicates(
        ensure_min_partitions(corpus.documents(spark, data_dir))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the packed sequences and a checksum of its token ids."""
    vocabulary = resolve_vocabulary_path(VOCABULARY_FILE)
    pieces = packing.split_into_pieces(
        docs, vocabulary, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(with_checksums, SEQUENCE_LENGTH)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``sequence_layout`` for the full corpus."""
    return sequence_layout(ensure_min_partitions(corpus.documents(spark, data_dir)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the corpus."""
    docs = corpus.documents(spark, data_dir)
    held_out = corpus.in_fold(1, folds=3)
    model = quality.fit_quality_model(
        docs.filter(~held_out), corpus.labels(spark, data_dir)
    )
    scored = quality.score_quality(ensure_min_partitions(docs), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = ensure_min_partitions(corpus.documents(spark, data_dir))
    return encoding.encode_texts(
        docs, resolve_vocabulary_path(VOCABULARY_FILE), and_decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
