"""Byte-pair encoding and decoding of a corpus, with frequent chunks encoded once and cached."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    log2,
    octet_length,
    xxhash64,
)

from ledger_spark.llm.chunks import Chunks
from ledger_spark.llm.columns import annotate
from ledger_spark.llm.tokenizer import (
    ENCODED_SCHEMA,
    ENCODE_BATCH_BYTES,
    encode_with_cache,
    load_codec,
)
from ledger_spark.scratch import materialize
from ledger_spark.session import ship_package

DEFAULT_CHUNK_BYTES = 256
MAX_SHARED_BYTES = 8 << 20
_DECODE_BATCH_SIZE = 256


def encode_frequent_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
    max_bytes: int = MAX_SHARED_BYTES,
) -> DataFrame:
    """Return ``text, ids`` for the most frequent chunks in the corpus, up to ``max_bytes`` of text.

    All chunks are counted by hash; only the text of the selected chunks is shuffled.
    """

    def split_into_chunks(texts: pa.Array) -> list:
        chunks = Chunks(texts, chunk_bytes)
        return [pa.ListArray.from_arrays(chunks.offsets, chunks.texts)]

    key = xxhash64("text").alias("key")
    size = octet_length("text").alias("size")
    chunks = annotate(docs, split_into_chunks, "chunks array<string>").select(
        explode("chunks").alias("text")
    )
    duplicate_counts = chunks.groupBy(key, size).count().filter(col("count") > 1)
    duplicate_counts = materialize(
        duplicate_counts.withColumn("tier", floor(16 * log2("count")))
    )
    tiers = duplicate_counts.groupBy("tier").agg(F.sum("size").alias("size")).toArrow()
    tiers = tiers.sort_by([("tier", "descending")])
    selected_tiers = tiers["tier"].to_numpy()[
        np.cumsum(tiers["size"].to_numpy()) <= max_bytes
    ]
    selected_keys = broadcast(
        duplicate_counts.filter(col("tier").isin(selected_tiers.tolist()))
    )
    texts = chunks.select("text", key, size).join(
        selected_keys, ["key", "size"], "left_semi"
    )
    distinct_texts = texts.select("text").distinct()
    return annotate(
        distinct_texts,
        lambda batch: [load_codec(tokenizer_path).encode(batch)],
        "ids array<int>",
    )


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    and_decode: bool = False,
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
    shared_bytes: int = MAX_SHARED_BYTES,
) -> DataFrame:
    """Add token ``ids`` using the ``tokenizers`` file at ``tokenizer_path``, without added tokens.

    The output of ``encode_frequent_chunks`` is broadcast as a cache. Its size limit,
    ``shared_bytes``, affects only performance, never the ids. ``and_decode`` also adds the output
    of ``decode_ids`` in the same pass.

    Null or empty texts produce no ids, and texts are never truncated. All rows are preserved,
    including duplicates, and empty input gives empty output. New columns overwrite existing columns
    of the same name.
    """
    cache_table = (
        encode_frequent_chunks(docs, tokenizer_path, chunk_bytes, shared_bytes)
        .toArrow()
        .cast(ENCODED_SCHEMA)
    )
    cache = pa.record_batch(
        [column.combine_chunks() for column in cache_table.columns], ENCODED_SCHEMA
    )
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(cache)

    def encode(texts: pa.Array) -> list:
        codec = load_codec(tokenizer_path)
        chunks = Chunks(texts, chunk_bytes)
        ids_by_chunk, _ = encode_with_cache(
            chunks.texts, broadcast_cache.value, codec.encode
        )
        ids = chunks.splice(ids_by_chunk, codec.encode)
        return [ids, codec.decode(ids)] if and_decode else [ids]

    schema = "ids array<int>, decoded string" if and_decode else "ids array<int>"
    return annotate(docs, encode, schema, ENCODE_BATCH_BYTES)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens.

    Null and out-of-vocabulary ids are skipped, and a null array is treated as empty.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for offset in range(0, len(ids), _DECODE_BATCH_SIZE):
                yield load_codec(tokenizer_path).decode(
                    ids.slice(offset, _DECODE_BATCH_SIZE)
                )

    ship_package(encoded.sparkSession)
    ids = coalesce(col("ids").cast("array<int>"), array())
    return encoded.withColumn("decoded", arrow_udf(decode, "string")(ids))
