"""Metadata and duplicate detection for landed archives, without extracting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct

from ledger_spark.functions.periods import has_quarter_tag, extract_period_tags
from ledger_spark.operators.ordering import RangePartitions
from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.operators.statements import ARCHIVE_KEY
from ledger_spark.scratch import checkpoint


def list_archives(archives: DataFrame) -> DataFrame:
    """List each archive's size, quarter and load order (by file name within its portal)."""
    file_name = col("file_name")
    size = length("file_bytes").cast("bigint").alias("size_bytes")
    archive_sizes = checkpoint(archives.select(*ARCHIVE_KEY, size))
    return (
        RangePartitions(archive_sizes, ["portal_id"], ["file_name"])
        .numbered("load_order")
        .withColumns(
            extract_period_tags(file_name) | {"dated": has_quarter_tag(file_name)}
        )
        .select(*ARCHIVE_KEY, "size_bytes", "trimestre", "ano", "dated", "load_order")
    )


def find_duplicate_archives(archives: DataFrame) -> DataFrame:
    """Find non-empty archives with identical content, marking the earliest copy as the original.

    Content is compared by SHA-256 to avoid shuffling the file bytes.
    """
    files = checkpoint(
        archives.filter(length("file_bytes") > 0).select(
            *ARCHIVE_KEY, "modified_at", sha2("file_bytes", 256).alias("digest")
        )
    )
    arrival_order = struct("modified_at", *ARCHIVE_KEY)
    digest_groups = files.groupBy("digest").agg(
        count("*").alias("copies"), F.min(arrival_order).alias("first")
    )
    duplicates = SkewAwareLookup(
        digest_groups.filter(col("copies") > 1), "digest"
    ).join(files)
    portal_counts = (
        files.groupBy("digest", "portal_id").count().filter(col("count") > 1)
    )
    with_counts = SkewAwareLookup(portal_counts, "digest", "portal_id").join(
        duplicates, "left"
    )
    return with_counts.select(
        *ARCHIVE_KEY,
        "copies",
        coalesce("count", lit(1)).alias("copies_in_portal"),
        col("first.portal_id").alias("original_portal_id"),
        col("first.file_name").alias("original_file_name"),
        (arrival_order == col("first")).alias("is_original"),
    )
