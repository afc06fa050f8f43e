"""Load claims and their operators, excluding archives superseded by restatements or duplicates.

``files`` has the schema of the ``landing_files`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, struct, when

from ledger_spark.functions.amounts import money, money_sum
from ledger_spark.functions.headers import cell_at
from ledger_spark.functions.identifiers import operator_number
from ledger_spark.functions.urls import extract_file_name
from ledger_spark.operators import statements, versions
from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.operators.statements import ARCHIVE_KEY, CLAIM_COLUMNS, STANDARD_RULES
from ledger_spark.scratch import materialize, new_scratch_path
from ledger_spark.sinks.store import Store
from ledger_spark.sources import registry_files, tables
from ledger_spark.sources.archives import filter_archives

_CLAIM_ROW_COLUMNS = [*ARCHIVE_KEY, "row_no", *CLAIM_COLUMNS]
_OPERATOR_KEY = ["portal_id", "operator_no"]


def _latest_claims(store: Store, files: DataFrame) -> DataFrame:
    """Return the current claims with an exact ``amount``, and record skipped and superseded archives."""
    raw_amount = col("valor")
    cells = statements.extract_claim_cells(
        tables.repartition_files(filter_archives(files))
    ).drop("conta")
    amount_columns = {
        "valor": STANDARD_RULES.amount(raw_amount),
        "amount": money(raw_amount),
    }
    findings = materialize(cells.withColumns(amount_columns))
    skipped = statements.summarize_archive_outcomes(findings).filter(
        col("outcome") != "ok"
    )
    reason = col("outcome").alias("reason")
    store.replace("skipped", skipped.select(*ARCHIVE_KEY, reason, "fatal"))
    claims = statements.claim_rows(findings)
    superseded = store.replace("superseded", versions.find_superseded_archives(claims))
    return SkewAwareLookup(superseded.select(*ARCHIVE_KEY), *ARCHIVE_KEY).join(
        claims, "left_anti"
    )


def consolidate_latest(files: DataFrame, output_dir: str) -> Store:
    """Overwrite the ``claims`` table with the claims of loadable archives that are not superseded.

    All other archives are recorded in the ``superseded`` and ``skipped`` tables; none fails the job.
    """
    store = Store(files.sparkSession, output_dir)
    store.replace("claims", _latest_claims(store, files).select(*_CLAIM_ROW_COLUMNS))
    store.commit()
    return store


def _load_registry_records(
    store: Store, registry_lookup: SkewAwareLookup, files: DataFrame
) -> DataFrame:
    """Return each valid ``record`` from the registry files listed in ``registry_lookup``.

    Missing or unreadable files are reported in ``registry_problems``, and malformed records are
    written to ``quarantined_records``.
    """
    matched_files = registry_lookup.join(files, "left_semi").select(
        "portal_id", "file_bytes"
    )
    rows = materialize(registry_files.read_registry_files(matched_files))
    summary_rows = rows.filter(statements.is_summary_row()).select(
        "portal_id", "readable"
    )
    is_readable = col("readable")
    cells = col("cells")
    reason = (
        when(is_readable.isNull(), "absent")
        .when(~is_readable, "unreadable")
        .alias("reason")
    )
    problems = registry_lookup.table.join(summary_rows, "portal_id", "left").select(
        *ARCHIVE_KEY, reason
    )
    store.replace("registry_problems", problems.dropna(subset="reason"))

    registration_no, legal_name, state = (
        cell_at(cells, lit(position)) for position in (1, 2, 3)
    )
    records = rows.filter(~statements.is_summary_row())
    records = records.withColumn("operator_no", operator_number(registration_no))
    is_valid = col("operator_no").isNotNull() & (
        size(cells) == len(registry_files.HEADER)
    )
    store.replace(
        "quarantined_records",
        records.filter(~is_valid).select("portal_id", "row_no", cells),
    )
    record = struct(
        "row_no", legal_name.alias("razao_social"), state.alias("uf")
    ).alias("record")
    return records.filter(is_valid).select(*_OPERATOR_KEY, record)


def load_with_registry(portals: DataFrame, files: DataFrame, output_dir: str) -> Store:
    """Overwrite the ``operators`` and ``claims`` tables; each claim references exactly one operator.

    Claims are selected as in ``consolidate_latest``. An operator's attributes come from its last
    record in its portal's registry file. Claims without an operator go to ``quarantined_claims`` and
    malformed records to ``quarantined_records``. Missing or unreadable registry files are listed in
    ``registry_problems``.
    """
    store = Store(files.sparkSession, output_dir)
    record = col("record")
    registry_name = extract_file_name(col("registry_url")).alias("file_name")
    registry_lookup = SkewAwareLookup(
        portals.select("portal_id", registry_name), *ARCHIVE_KEY
    )
    portal_files = SkewAwareLookup(
        registry_lookup.table.select("portal_id"), "portal_id"
    ).join(files, "left_semi")
    operator_no = operator_number(col("reg_ans")).alias("operator_no")
    claims = _latest_claims(store, portal_files).select(
        *_CLAIM_ROW_COLUMNS, operator_no, "amount"
    )
    columns_by_table = {
        "claims": claims.columns,
        "quarantined_claims": _CLAIM_ROW_COLUMNS,
    }
    target_table = when(col("operator_no").isNull(), "quarantined_claims").otherwise(
        "claims"
    )
    store.clear(*columns_by_table)
    store.distribute(claims, target_table, columns_by_table)
    claims_by_operator = store.read("claims").groupBy(*_OPERATOR_KEY)
    totals = claims_by_operator.agg(
        count("*").alias("claim_rows"), F.sum("amount").alias("total")
    )
    operators = (
        totals.unionByName(
            _load_registry_records(store, registry_lookup, files),
            allowMissingColumns=True,
        )
        .groupBy(*_OPERATOR_KEY)
        .agg(
            F.max(record).isNotNull().alias("registered"),
            *[F.max(record)[field].alias(field) for field in ("razao_social", "uf")],
            coalesce(F.sum("claim_rows"), lit(0)).alias("claim_rows"),
            money_sum(col("total")).alias("total"),
        )
    )
    store.replace("operators", operators)
    store.commit()
    return store


def consolidate_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims from all batches of each quarter, excluding restated and duplicate archives."""
    files = tables.read_updated_landing_files(spark, data_dir)
    return consolidate_latest(files, new_scratch_path(spark, "latest")).read("claims")


def load_claims_and_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operators in each portal's registry file or claims, with their claim totals."""
    portals = tables.portals(spark, data_dir)
    files = tables.read_updated_landing_files(spark, data_dir)
    return load_with_registry(portals, files, new_scratch_path(spark, "loaded")).read(
        "operators"
    )
