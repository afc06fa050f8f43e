"""Operator registry history and enrichment of claims with registry attributes.

``snapshots`` has the schema of the ``operator_registry`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lag,
    lead,
    struct,
    trim,
    upper,
    when,
)

from ledger_spark.functions import identifiers
from ledger_spark.functions.amounts import money_sum
from ledger_spark.functions.cells import is_missing, null_if_missing
from ledger_spark.functions.periods import period_of_date, year_and_quarter
from ledger_spark.operators.graphs import connected_components
from ledger_spark.operators.ordering import latest_per_key
from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.scratch import checkpoint

UNKNOWN = "UNKNOWN"
DETAIL_COLUMNS = ["cnpj", "razao_social", "modalidade", "uf"]

_SNAPSHOT_ORDER = ["snapshot_date", "record_id"]
_TRACKED_COLUMNS = ["razao_social", "modalidade", "uf"]


def _with_operator_no(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn(
        "operator_no", identifiers.operator_number(col("reg_ans"))
    )


def _clean_records(snapshots: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows without an operator number and convert missing values in ``columns`` to null."""
    cleaned_columns = [null_if_missing(col(name)).alias(name) for name in columns]
    valid_records = _with_operator_no(snapshots).filter(col("operator_no").isNotNull())
    return valid_records.select("operator_no", *_SNAPSHOT_ORDER, *cleaned_columns)


def to_operator_rows(snapshots: DataFrame) -> DataFrame:
    """Map registry rows to the operator schema, using the snapshot date as first and last seen."""
    seen_dates = [
        col("snapshot_date").alias(name) for name in ("first_seen", "last_seen")
    ]
    return _clean_records(snapshots, DETAIL_COLUMNS).select(
        "operator_no", "record_id", *DETAIL_COLUMNS, *seen_dates
    )


def merge_sightings(rows: DataFrame) -> DataFrame:
    """Deduplicate by operator, keeping the full latest record and the earliest ``first_seen``."""
    latest = F.max(struct("last_seen", "record_id", *DETAIL_COLUMNS)).alias("latest")
    merged = rows.groupBy("operator_no").agg(
        latest, F.min("first_seen").alias("first_seen")
    )
    return merged.select("operator_no", "first_seen", "latest.*").select(*rows.columns)


def with_active_flag(operators: DataFrame) -> DataFrame:
    """Flag operators in the latest snapshot; computed on read so loads avoid a full rewrite."""
    latest_date = operators.agg(F.max("last_seen")).scalar()
    return operators.withColumn("active", col("last_seen") == latest_date)


def current_profiles(snapshots: DataFrame) -> SkewAwareLookup:
    """Build a lookup of each operator's latest ``uf`` (trimmed, uppercased) and ``modalidade``."""
    records = _clean_records(snapshots, ["uf", "modalidade"])
    latest = latest_per_key(records, ["operator_no"], _SNAPSHOT_ORDER)
    profiles = latest.select("operator_no", upper(trim("uf")).alias("uf"), "modalidade")
    return SkewAwareLookup(profiles, "operator_no")


def with_profile(rows: DataFrame, profiles: SkewAwareLookup) -> DataFrame:
    """Add the operator's ``uf`` and ``modalidade``; ``UNKNOWN`` if missing or unregistered."""
    return profiles.join(rows, "left").fillna(UNKNOWN, ["uf", "modalidade"])


def build_operator_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of operator name, type and state; ``valid_to`` is exclusive."""
    date_window = Window.partitionBy("operator_no").orderBy("snapshot_date")
    version_window = Window.partitionBy("operator_no").orderBy("version_no")
    records = _clean_records(snapshots, _TRACKED_COLUMNS)
    attributes = struct(*_TRACKED_COLUMNS)
    return (
        latest_per_key(records, ["operator_no", "snapshot_date"], ["record_id"])
        .withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(date_window))
        )
        .withColumn("version_no", count_if("changed").over(date_window).cast("int"))
        .groupBy("operator_no", "version_no", *_TRACKED_COLUMNS)
        .agg(F.min("snapshot_date").alias("valid_from"), count("*").alias("snapshots"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            "operator_no",
            "version_no",
            *_TRACKED_COLUMNS,
            "valid_from",
            "valid_to",
            "snapshots",
        )
    )


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Check each record for tax ID validity, a missing name and conflicts within its snapshot."""
    records = _with_operator_no(snapshots)
    name = col("razao_social")
    identity = struct("cnpj", "razao_social")
    conflicts = (
        records.filter(col("operator_no").isNotNull())
        .groupBy("operator_no", "snapshot_date")
        .agg((F.min(identity) != F.max(identity)).alias("conflict"))
        .filter("conflict")
    )
    flagged = SkewAwareLookup(conflicts, "operator_no", "snapshot_date").join(
        records, "left"
    )
    return flagged.select(
        "record_id",
        "operator_no",
        identifiers.tax_id_state(col("cnpj")).alias("cnpj_state"),
        (is_missing(name) | (trim(name) == "")).alias("nameless"),
        col("conflict").isNotNull().alias("conflicting"),
    )


def _build_validity_intervals(snapshots: DataFrame) -> DataFrame:
    """Build ``[since, until)`` validity intervals from each operator's quarter-end attributes."""
    quarter = period_of_date(col("snapshot_date"))
    records = _clean_records(snapshots, DETAIL_COLUMNS).withColumn("since", quarter)
    window = Window.partitionBy("operator_no").orderBy("since")
    attributes = struct(*DETAIL_COLUMNS)
    return (
        latest_per_key(records, ["operator_no", "since"], _SNAPSHOT_ORDER)
        .withColumn("before", lag(attributes).over(window))
        .filter(~attributes.eqNullSafe(col("before")))
        .withColumns(
            {"until": lead("since").over(window), "is_first": col("before").isNull()}
        )
        .select("operator_no", "since", "until", "is_first", *DETAIL_COLUMNS)
    )


def enriched(claims: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Enrich each claim with its operator's attributes as of quarter end (point-in-time join).

    Snapshots are first collapsed into non-overlapping intervals to prevent join fan-out. A claim
    that predates all of its operator's snapshots joins to the first interval and is labeled
    ``later_only``.
    """
    period = col("period")
    valid_from = col("since")
    valid_to = col("until")
    in_interval = ((period >= valid_from) | col("is_first")) & (
        valid_to.isNull() | (period < valid_to)
    )
    match_status = (
        when(valid_from.isNull(), "unregistered")
        .when(period < valid_from, "later_only")
        .otherwise("matched")
    )
    facts = claims.select("line_id", "period", "operator_no", "amount")
    intervals = SkewAwareLookup(_build_validity_intervals(snapshots), "operator_no")
    return intervals.join(facts, "left", in_interval, costly=True).select(
        *("line_id", *year_and_quarter(), "operator_no", "amount"),
        *[when(period >= valid_from, col(name)).alias(name) for name in DETAIL_COLUMNS],
        match_status.alias("registry_match"),
    )


def find_unregistered_operators(claims: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find operators that have claims but are not in the latest snapshot."""
    latest_date = snapshots.agg(F.max("snapshot_date")).scalar()
    registered = (
        _clean_records(snapshots, [])
        .groupBy("operator_no")
        .agg(F.max("snapshot_date").alias("last_registered"))
    )
    last_registered = col("last_registered")
    return (
        claims.groupBy("operator_no")
        .agg(
            count("*").alias("claim_lines"),
            count_distinct("period").alias("periods"),
            money_sum(col("amount")).alias("total"),
        )
        .join(registered, "operator_no", "left")
        .filter(last_registered.isNull() | (last_registered < latest_date))
        .select("operator_no", "last_registered", "claim_lines", "periods", "total")
    )


def groups(snapshots: DataFrame) -> DataFrame:
    """Group operators into connected components by shared tax IDs and email addresses.

    Operators that share an identifier are linked to the lowest operator number among them, which
    avoids generating an edge for every pair.
    """
    # Only email addresses contain "@", so the two identifier types cannot collide.
    normalized_ids = array(
        identifiers.normalize_cnpj(col("cnpj")),
        identifiers.normalize_email(col("email")),
    )
    operator_identifiers = checkpoint(
        _clean_records(snapshots, ["cnpj", "email"])
        .select(
            "operator_no",
            explode_outer(array_compact(normalized_ids)).alias("identifier"),
        )
        .distinct()
    )
    shared_ids = (
        operator_identifiers.filter(col("identifier").isNotNull())
        .groupBy("identifier")
        .agg(F.min("operator_no").alias("least"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = (
        SkewAwareLookup(shared_ids, "identifier")
        .join(operator_identifiers)
        .select("operator_no", "least")
    )
    components = connected_components(edges).toDF("operator_no", "group_no")
    group_sizes = components.groupBy("group_no").agg(
        (count("*") + 1).alias("group_size")
    )
    operator_groups = (
        operator_identifiers.select("operator_no", col("operator_no").alias("group_no"))
        .unionByName(components)
        .groupBy("operator_no")
        .agg(F.min("group_no").alias("group_no"))
    )
    with_sizes = (
        SkewAwareLookup(group_sizes, "group_no")
        .join(operator_groups, "left")
        .fillna(1, ["group_size"])
    )
    return with_sizes.select("operator_no", "group_no", "group_size")
