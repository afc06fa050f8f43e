"""An exact similarity join on character trigrams that avoids an all-pairs comparison.

Trigrams are sorted by ascending frequency. Prefix and positional filtering require two texts to
share a trigram in their prefixes, early enough to reach the required overlap (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). A bitmap filter also prunes pairs
by Hamming distance (Sandes et al., "Bitmap Filter", 2017). Similarity is computed only for the
remaining candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    col,
    desc,
    explode,
    explode_outer,
    least,
    lit,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
)

from ledger_spark.functions.text import trigrams
from ledger_spark.operators.skew import SkewAwareLookup

# Floating-point tolerance, so the filters do not drop pairs exactly at the threshold.
_EPSILON = 1e-9
_BITMAP_WORDS = 4


def _bitmap(grams: Column) -> Column:
    """Build an XOR bitmap of 64-bit words in which each trigram toggles one bit.

    The Hamming distance between two bitmaps is at most the size of the symmetric difference of
    their trigram sets.
    """

    def build_word(word_index: int) -> Column:
        def toggle_bit(acc: Column, gram: Column) -> Column:
            mask = call_function("shiftleft", lit(1).cast("bigint"), F.hash(gram))
            in_word = pmod(xxhash64(gram), lit(_BITMAP_WORDS)) == word_index
            return when(in_word, acc.bitwiseXOR(mask)).otherwise(acc)

        return aggregate(grams, lit(0).cast("bigint"), toggle_bit)

    return array(*map(build_word, range(_BITMAP_WORDS)))


def _get_prefix_trigrams(
    texts: DataFrame,
    gram_counts: SkewAwareLookup,
    threshold: float,
    max_title_size: int,
) -> DataFrame:
    """Return the prefix trigrams of each ``text``, with its total and remaining trigram counts.

    ``size`` is the total, and ``left`` counts from the current trigram onward. A text is dropped if
    it could not reach the threshold even by containing every trigram of the largest title.
    """
    passes_length_filter = size("grams") * threshold <= max_title_size + _EPSILON
    grams = (
        texts.withColumn("grams", trigrams(col("text")))
        .withColumn("grams", when(passes_length_filter, col("grams")))
        .withColumns({"size": size("grams"), "bitmap": _bitmap(col("grams"))})
        .select("text", "size", "bitmap", explode_outer("grams").alias("gram"))
    )
    # Trigrams absent from all titles rank as the rarest, so dropping them does not affect "left".
    frequency_window = Window.partitionBy("text").orderBy(desc("count"), desc("gram"))
    return (
        gram_counts.join(grams)
        .select(*grams.columns, row_number().over(frequency_window).alias("left"))
        .filter(col("left") >= col("size") * threshold - _EPSILON)
    )


def _find_candidate_pairs(
    texts: DataFrame, titles: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``text, title`` pairs that pass all filters, with their combined set ``sizes``."""
    title_grams = titles.select(explode(trigrams(col("text"))).alias("gram"))
    gram_counts = SkewAwareLookup(title_grams.groupBy("gram").count(), "gram")
    max_title_size = titles.agg(F.max(size(trigrams(col("text"))))).first()[0] or 0
    title_prefixes = _get_prefix_trigrams(
        titles, gram_counts, threshold, max_title_size
    )
    inverted_index = title_prefixes.toDF(
        "title", "title_size", "title_bitmap", "gram", "title_left"
    )

    combined_size = col("size") + col("title_size")
    hamming_distance = sum(
        bit_count(col("bitmap")[word_index].bitwiseXOR(col("title_bitmap")[word_index]))
        for word_index in range(_BITMAP_WORDS)
    )
    max_overlap = least("left", "title_left", (combined_size - hamming_distance) / 2)
    is_candidate = max_overlap >= combined_size * threshold / (1 + threshold) - _EPSILON
    return (
        SkewAwareLookup(inverted_index, "gram")
        .join(
            _get_prefix_trigrams(texts, gram_counts, threshold, max_title_size),
            condition=is_candidate,
        )
        .select("text", "title", combined_size.alias("sizes"))
        .distinct()
    )


def find_similar_pairs(
    texts: DataFrame, titles: DataFrame, threshold: float
) -> DataFrame:
    """Return ``text, title, similarity`` for all pairs with Jaccard similarity >= ``threshold``.

    Each input has a single column of distinct strings; ``titles`` is the smaller input.
    """
    # Rows are expensive to process relative to their size, so Spark must not coalesce partitions.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tokenized_titles = titles.toDF("title").withColumn("grams", trigrams(col("title")))
    partitioned_texts = texts.toDF("text").repartitionByRange(num_partitions, "text")
    overlap = col("shared")
    return (
        SkewAwareLookup(tokenized_titles, "title")
        .join(_find_candidate_pairs(partitioned_texts, titles.toDF("text"), threshold))
        .withColumn(
            "shared", size(F.filter("grams", lambda gram: col("text").contains(gram)))
        )
        .select(
            "text", "title", (overlap / (col("sizes") - overlap)).alias("similarity")
        )
        .filter(col("similarity") >= threshold)
    )
