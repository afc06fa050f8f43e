"""Near-duplicate clustering and deduplication with SimHash (Charikar, 2002)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, struct, xxhash64
from xxhash import xxh64_intdigest

from ledger_spark.llm.columns import annotate, temp_column_name
from ledger_spark.llm.hamming_index import link_fingerprints
from ledger_spark.llm.texts import as_bytes, concat_ranges, split_words
from ledger_spark.operators.graphs import connected_components
from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.scratch import materialize

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


class SimHashConfig(NamedTuple):
    """Near-duplicate criteria and the number of fingerprints indexed per task."""

    shingle_words: int = 3
    max_distance: int = 2
    block_size: int = 1 << 16


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(pc.ascii_lower(texts))
    word_bytes, byte_offsets = as_bytes(pc.binary_join_element_wise(words, "", " "))
    n_words = np.diff(offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = concat_ranges(offsets[:-1], n_shingles)
    shingles = zip(
        byte_offsets[starts].data,
        (byte_offsets[starts + widths.repeat(n_shingles)] - 1).data,
    )
    data = word_bytes.tobytes()
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], _SEED) for start, end in shingles), "<u8"
    )
    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + hash_byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for hash_byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the bits set in more than half of the text's XXH64 shingle hashes.

    Shingles are ASCII-lowercased, space-joined word n-grams, and duplicates are counted. A text
    shorter than ``shingle_words`` is a single shingle. Null and blank texts have fingerprint 0.
    """
    return annotate(
        docs,
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "fingerprint bigint",
    )


def _cluster_fingerprints(
    df: DataFrame, member_col: str, similarity: SimHashConfig
) -> DataFrame:
    """Return each fingerprint's min member (``first``), ``members`` count and cluster ``root``."""
    aggregations = F.min(member_col).alias("first"), count("*").alias("members")
    nodes_df = materialize(df.groupBy("fingerprint").agg(*aggregations))
    edges_df = link_fingerprints(
        nodes_df, similarity.max_distance, similarity.block_size
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    clustered_df = nodes_df.join(roots_df, "fingerprint", "left")
    return clustered_df.withColumn("root", coalesce("root", "fingerprint"))


def group_near_duplicates(
    docs: DataFrame, similarity: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the
    minimum id in the connected component, and is null only if all its ids are null. Texts without
    words are linked like any other, and texts are never truncated. Duplicate rows are preserved,
    and empty input gives empty output. Only ``doc_id`` and ``text`` are read.
    """
    fingerprinted_df = add_fingerprints(
        docs.select("doc_id", "text"), similarity.shingle_words
    )
    fingerprinted_df = materialize(fingerprinted_df.drop("text"))
    clustered_df = _cluster_fingerprints(fingerprinted_df, "doc_id", similarity)
    clusters = clustered_df.groupBy("root").agg(
        F.min("first").alias("least"), F.sum("members").alias("n")
    )
    # Singletons fall back to their own doc_id, so exclude them to keep both lookups small.
    clusters = SkewAwareLookup(clusters.filter(col("n") > 1).drop("n"), "root")
    component_lookup = SkewAwareLookup(
        clusters.join(clustered_df).select("fingerprint", "least"), "fingerprint"
    )
    component_id = coalesce("least", "doc_id").alias("component_id")
    return component_lookup.join(fingerprinted_df, "left").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unmodified row from each ``group_near_duplicates`` cluster.

    The row with the minimum id is kept, with ties broken by a hash of the text.
    """
    key_col = temp_column_name()
    keyed_df = docs.withColumn(key_col, concat_ws(":", "doc_id", xxhash64("text")))
    member = struct(col("doc_id").isNull(), "doc_id", key_col).alias("member")
    fingerprinted_df = add_fingerprints(
        keyed_df.select(member, "text"), similarity.shingle_words
    )
    clusters = _cluster_fingerprints(fingerprinted_df, "member", similarity).groupBy(
        "root"
    )
    canonical_keys_df = clusters.agg(F.min("first")[key_col].alias(key_col))
    # Duplicates are dropped before and after the only shuffle of the texts, which the join reuses.
    return (
        keyed_df.dropDuplicates([key_col])
        .join(canonical_keys_df, key_col, "left_semi")
        .drop(key_col)
    )
