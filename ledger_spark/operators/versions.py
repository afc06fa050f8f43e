"""Distinguish restated and duplicate archives from additional batches by content overlap.

An archive's *entries* are the distinct (operator, description) pairs in its claims. It is superseded
by a later archive for the same portal and quarter that contains more than half of those entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    max_by,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from ledger_spark.functions.identifiers import operator_number
from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.scratch import checkpoint, materialize

_VERSION_KEY = ["portal_id", "version"]
_PAIR_KEY = [*_VERSION_KEY, "needed", "later"]


def _build_versioned_entries(claims: DataFrame) -> DataFrame:
    """Return distinct ``portal_id, version, entry`` rows; versions sort by landing time, then name."""
    operator_no = operator_number(col("reg_ans")).alias("operator_no")
    entry_json = to_json(
        struct("portal_id", "trimestre", "ano", operator_no, "descricao")
    )
    version = struct("modified_at", "file_name").alias("version")
    entry_hash = unhex(sha2(entry_json, 256)).alias("entry")
    return claims.select("portal_id", version, entry_hash).distinct()


def _find_shared_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that also appear in a later archive.

    ``n`` is the number of archives containing the entry, and ``later`` is the latest of them.
    ``settled_by`` identifies a later archive that is the latest for at least ``needed`` of this
    archive's entries. If there is none, ``unsettled`` flags archives for which the later archives
    combined still reach that threshold.
    """
    entry_stats = entries.groupBy("entry").agg(
        F.max("version").alias("later"), count("*").alias("n")
    )
    archive_window = Window.partitionBy(*_VERSION_KEY)
    pair_window = Window.partitionBy(*_VERSION_KEY, "later")
    has_later_version = col("later") > col("version")
    threshold = col("needed")
    max_overlap = col("most")
    archive_metrics = {
        "needed": floor(count("*").over(archive_window) / 2) + 1,
        "at_stake": count_if(has_later_version).over(archive_window),
        "most": F.max("held_last").over(archive_window),
        "holder_of_most": max_by("later", "held_last").over(archive_window),
    }
    return (
        SkewAwareLookup(entry_stats.filter(col("n") > 1), "entry", fact_count="n")
        .join(entries, "left")
        .repartition(*_VERSION_KEY)
        .withColumn("held_last", count_if(has_later_version).over(pair_window))
        .withColumns(archive_metrics)
        .filter(has_later_version)
        .withColumn(
            "place", row_number().over(archive_window.orderBy(desc("n"), "entry"))
        )
        .withColumn("common", col("place") <= threshold / 2)
        .withColumn("settled_by", when(max_overlap >= threshold, col("holder_of_most")))
        .withColumn(
            "unsettled", (max_overlap < threshold) & (col("at_stake") >= threshold)
        )
        .drop("held_last", "at_stake", "most", "holder_of_most")
    )


def _count_overlaps(
    unresolved_entries: DataFrame, other_entries: DataFrame
) -> DataFrame:
    """Return the ``count`` of shared entries for each archive pair that could reach the threshold.

    Each entry already references the latest archive containing it; intermediate versions come from
    ``other_entries``. Joining on an archive's most frequent entries would pair it with nearly all of
    those versions. These entries are too few to reach the threshold alone, so they are only looked
    up for the candidate pairs generated from the rarer entries.
    """
    entry_versions = other_entries.select("entry", col("version").alias("later"))
    rare_entries = unresolved_entries.filter(~col("common"))
    candidate_pairs = checkpoint(
        rare_entries.drop("later")
        .join(entry_versions, "entry")
        .filter(col("later") > col("version"))
        .unionByName(rare_entries)
        .groupBy(*_PAIR_KEY)
        .count()
        .filter(2 * col("count") >= col("needed"))
    )
    common_entries = unresolved_entries.filter("common").select(
        *_VERSION_KEY, "entry", col("later").alias("last")
    )
    common_matches = (
        candidate_pairs.join(common_entries, _VERSION_KEY)
        .join(entry_versions.withColumn("held", lit(True)), ["entry", "later"], "left")
        .filter(col("held") | (col("later") == col("last")))
        .select(*_PAIR_KEY, lit(1).alias("count"))
    )
    return (
        candidate_pairs.unionByName(common_matches)
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("count").alias("count"))
    )


def find_superseded_archives(claims: DataFrame) -> DataFrame:
    """Return ``portal_id, file_name, superseded_by``; ``claims`` must include ``modified_at``.

    Usually one archive is the latest for enough of the entries, which resolves any number of
    duplicates without pairwise comparison. Only the remaining archives are compared pairwise.
    """
    entries = materialize(_build_versioned_entries(claims))
    is_unresolved = col("unsettled")
    # One row per resolved archive is enough to identify its successor. Its other entries only matter
    # as intermediate versions between an unresolved archive and the latest, which requires n >= 3.
    is_resolved_row = col("settled_by").isNotNull() & (col("place") == 1)
    may_be_intermediate = col("n") > 2
    shared = materialize(
        _find_shared_entries(entries).filter(
            is_resolved_row | is_unresolved | may_be_intermediate
        )
    )
    resolved = shared.filter(is_resolved_row).select(
        *_VERSION_KEY, col("settled_by").alias("later")
    )
    overlaps = _count_overlaps(
        shared.filter(is_unresolved), shared.filter(may_be_intermediate)
    )
    pairwise_matches = overlaps.filter(col("count") >= col("needed")).select(
        *resolved.columns
    )
    return (
        resolved.unionByName(pairwise_matches)
        .groupBy("portal_id", col("version.file_name").alias("file_name"))
        .agg(F.max("later")["file_name"].alias("superseded_by"))
    )
