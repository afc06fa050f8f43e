"""Map statement lines to the chart of accounts.

``chart`` has the schema of the ``account_chart`` table. Each account maps to a chart code by
longest prefix match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    left,
    length,
    lit,
    sequence,
    struct,
    substring,
    when,
)

from ledger_spark.functions.amounts import MONEY_TOTAL_TYPE, money_sum
from ledger_spark.functions.cells import is_claim, is_missing
from ledger_spark.functions.identifiers import is_valid_account_code
from ledger_spark.functions.periods import year_and_quarter
from ledger_spark.functions.text import normalize
from ledger_spark.operators import ledger
from ledger_spark.operators.graphs import find_reachable
from ledger_spark.operators.similarity import find_similar_pairs
from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.scratch import checkpoint

MATCH_THRESHOLD = 0.6


def _account_prefix(code: Column, chart: DataFrame) -> Column:
    """Truncate ``code`` to the longest chart code's length to reduce cardinality for matching."""
    (max_length,) = chart.agg(F.max(length("account_code"))).first()
    return substring(code, 1, max_length or 1)


def _map_prefixes_to_accounts(df: DataFrame, chart: DataFrame) -> DataFrame:
    """Map each distinct row's ``stem`` to an ``account_code``, dropping unmatched rows."""
    lengths = explode(sequence(lit(1), length("stem")))
    prefixes = df.withColumn("length", lengths).select(
        *df.columns, left(col("stem"), col("length")).alias("account_code")
    )
    matched = SkewAwareLookup(chart.select("account_code"), "account_code").join(
        prefixes, "left_semi"
    )
    return matched.groupBy(*df.columns).agg(F.max("account_code").alias("account_code"))


def build_ancestor_closure(chart: DataFrame) -> DataFrame:
    """Return the chart's ``account_code, ancestor`` closure table, including self-pairs."""
    self_ancestor = col("account_code").alias("ancestor")
    parents = SkewAwareLookup(chart.select(self_ancestor, "parent_code"), "ancestor")

    def expand_to_parents(pairs: DataFrame) -> DataFrame:
        with_parent = parents.join(pairs).filter(col("parent_code").isNotNull())
        return with_parent.select("account_code", col("parent_code").alias("ancestor"))

    reachable = find_reachable(
        chart.select("account_code", self_ancestor), expand_to_parents
    )
    return parents.join(reachable, "left_semi").select("account_code", "ancestor")


def roll_up_balances(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Roll up leaf balances to market-wide totals per period at every level of the chart.

    Leaves are mapped and summed within their branch's partition. Only an operator whose filing
    was split can span several branches, so the others are counted without a distinct count.
    """
    leaves = (
        ledger.balance_tree(lines, "closing")
        .filter("is_leaf")
        .withColumn("stem", _account_prefix(col("conta"), chart))
    )
    is_unsplit = col("whole")
    n_operators = count_if(is_unsplit) + count_distinct(
        when(~is_unsplit, col("operator_no"))
    )
    totals = (
        SkewAwareLookup(build_ancestor_closure(chart), "account_code")
        .join(_map_prefixes_to_accounts(leaves, chart))
        .groupBy(*ledger.BRANCH_KEY, "whole", "ancestor")
        .agg(count("*").alias("leaves"), F.sum("closing").alias("total"))
        .groupBy("period", col("ancestor").alias("account_code"))
        .agg(
            coalesce(F.sum("leaves"), lit(0)).alias("leaves"),
            n_operators.alias("operators"),
            money_sum(col("total")).alias("total"),
        )
    )
    return totals.join(chart, "account_code").select(
        *year_and_quarter(), "account_code", "title", "leaves", "operators", "total"
    )


def compute_keyword_coverage(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Summarize, per chart account, lines whose ``is_claim`` differs from the official title's."""
    code = col("cd_conta_contabil")
    per_prefix = (
        ledger.parse_lines(lines.filter(is_valid_account_code(code)))
        .groupBy(_account_prefix(code, chart).alias("stem"), "is_claim")
        .agg(count("*").alias("lines"), F.sum("closing").alias("amount"))
    )
    is_mismatch = col("is_claim") != col("title_matches")

    def count_lines_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("lines"))), lit(0))

    per_code = (
        _map_prefixes_to_accounts(per_prefix, chart)
        .groupBy("account_code", "is_claim")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
        )
    )
    return (
        chart.select("account_code", is_claim(col("title")).alias("title_matches"))
        .join(per_code, "account_code", "left")
        .groupBy("account_code", "title_matches")
        .agg(
            count_lines_where(lit(True)).alias("line_count"),
            count_lines_where(col("is_claim")).alias("matched_lines"),
            count_lines_where(is_mismatch).alias("disagreeing_lines"),
            money_sum(when(is_mismatch, col("amount"))).alias("disagreeing_amount"),
        )
    )


def fuzzy_match_titles(
    lines: DataFrame, chart: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Match each distinct description to the most similar chart title, or null if none is close."""
    descriptions = (
        lines.filter(~is_missing(col("descricao"))).select("descricao").distinct()
    )
    normalized = checkpoint(
        descriptions.withColumn("text", normalize(col("descricao")))
    )
    by_title = chart.groupBy(normalize(col("title")).alias("title"))
    titles = SkewAwareLookup(
        by_title.agg(F.min("account_code").alias("account_code")), "title"
    )
    texts = normalized.select("text").distinct()
    pairs = find_similar_pairs(texts, titles.table.select("title"), threshold)
    sort_key = struct(-col("similarity"), "account_code", "similarity")
    best_matches = titles.join(pairs).groupBy("text").agg(F.min(sort_key).alias("best"))
    matched = SkewAwareLookup(best_matches, "text").join(normalized, "left")
    return matched.select("descricao", "best.account_code", "best.similarity")
