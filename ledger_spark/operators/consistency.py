"""Data quality checks across a portal's archives for errors that consolidation silently accepts.

``archives`` has the columns ``portal_id``, ``file_name`` and either ``file_bytes`` or ``path``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    equal_null,
    lit,
    struct,
    try_element_at,
    when,
)

from ledger_spark.functions import headers
from ledger_spark.functions.amounts import MONEY_TYPE, money_sum
from ledger_spark.functions.periods import (
    parse_date,
    period_of_date,
    period_of_name,
    year_and_quarter,
)
from ledger_spark.operators import statements
from ledger_spark.operators.ordering import RangePartitions
from ledger_spark.operators.statements import ARCHIVE_KEY, CLAIM_COLUMNS
from ledger_spark.scratch import checkpoint
from ledger_spark.sources.archives import explode_blocks, read_blocks


def check_content_periods(archives: DataFrame) -> DataFrame:
    """Compare each non-empty archive's file name quarter with the most frequent one in its rows.

    ``verdict`` is ``agrees``, ``conflicts``, ``inferred`` (only the dates give a quarter) or
    ``no_dates``. Ties in frequency go to the later quarter.
    """
    date_position = headers.claim_positions(col("header"))["data_contabil"]
    rows = explode_blocks(read_blocks(archives).withColumn("position", date_position))
    per_period = (
        rows.groupBy(
            *ARCHIVE_KEY, try_element_at("cells", col("position")).alias("cell")
        )
        .count()
        .groupBy(*ARCHIVE_KEY, period_of_date(parse_date(col("cell"))).alias("period"))
        .agg(F.sum("count").alias("rows"))
    )
    most_frequent = F.max(when(col("period").isNotNull(), struct("rows", "period")))
    name_period = period_of_name(col("file_name"))
    content_period = col("commonest.period")
    verdict = (
        when(content_period.isNull(), "no_dates")
        .when(name_period.isNull(), "inferred")
        .when(name_period == content_period, "agrees")
        .otherwise("conflicts")
    )
    return (
        per_period.groupBy(*ARCHIVE_KEY)
        .agg(F.sum("rows").alias("rows_read"), most_frequent.alias("commonest"))
        .select(
            *ARCHIVE_KEY,
            *year_and_quarter(name_period, "name_"),
            *year_and_quarter(content_period, "content_"),
            "rows_read",
            coalesce("commonest.rows", lit(0)).alias("supporting_rows"),
            verdict.alias("verdict"),
        )
    )


def find_double_counted_claims(claims: DataFrame) -> DataFrame:
    """Return the count and amount of claims duplicated across archives, per portal and quarter.

    ``claims`` comes from ``statements.claim_rows``. A row may legitimately repeat within
    an archive, so its surplus is its total count minus its highest count in any single archive.
    """
    quarter_key = ["portal_id", "trimestre", "ano"]
    claim_key = ["portal_id", "conta", *CLAIM_COLUMNS]
    n_duplicates = col("copies") - col("in_one_archive")
    return (
        claims.groupBy(*claim_key, "file_name")
        .count()
        .groupBy(*claim_key)
        .agg(F.sum("count").alias("copies"), F.max("count").alias("in_one_archive"))
        .groupBy(*quarter_key)
        .agg(
            F.sum("copies").alias("claim_rows"),
            F.sum(n_duplicates).alias("surplus_rows"),
            money_sum(col("valor").try_cast(MONEY_TYPE) * n_duplicates).alias(
                "surplus_amount"
            ),
        )
        .filter(col("surplus_rows") > 0)
    )


def detect_schema_drift(archives: DataFrame) -> DataFrame:
    """Return archives whose format or header differs from their portal's previous archive.

    Non-empty archives are ordered by quarter, then file name. ``amount_switched`` flags a change
    of amount column that breaks the series, such as a switch from closing to opening balances.
    """
    header = col("header")
    previous_header = col("previous.header")
    amount_column = try_element_at(header, headers.claim_positions(header)["valor"])
    with_period = archives.withColumn("period", period_of_name(col("file_name")))
    schemas = checkpoint(
        statements.read_table_summaries(with_period.dropna(subset="period"))
        .filter(col("status") == "read")
        .select(
            *ARCHIVE_KEY,
            "period",
            "reader",
            "header",
            amount_column.alias("amount_column"),
        )
    )

    def format_difference(left: Column, right: Column) -> Column:
        return array_join(array_except(left, right), ";")

    return (
        RangePartitions(schemas, ["portal_id"], ["period", "file_name"])
        .with_previous("previous")
        .filter((header != previous_header) | (col("reader") != col("previous.reader")))
        .select(
            *ARCHIVE_KEY,
            col("previous.file_name").alias("previous_file_name"),
            "reader",
            col("previous.reader").alias("previous_reader"),
            format_difference(header, previous_header).alias("added_columns"),
            format_difference(previous_header, header).alias("removed_columns"),
            (~equal_null("amount_column", "previous.amount_column")).alias(
                "amount_switched"
            ),
        )
    )
