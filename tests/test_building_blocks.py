"""Test skew-aware joins, ordering and graph algorithms against brute-force results."""

import random
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, explode, lit, spark_partition_id, xxhash64

from ledger_spark.operators import ledger
from ledger_spark.operators.graphs import connected_components, find_reachable
from ledger_spark.operators.ordering import RangePartitions
from ledger_spark.operators.similarity import find_similar_pairs
from ledger_spark.operators.skew import BROADCAST_LIMIT_SETTING, SkewAwareLookup
from tests.builders import make_df, make_statement_line
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    without_broadcasts,
)


@pytest.fixture
def many_partitions(spark):
    with without_broadcasts(spark), settings(
        spark, {"spark.sql.shuffle.partitions": "16"}
    ):
        yield


def table(spark, rows, *names):
    return spark.createDataFrame(pa.table(list(map(pa.array, zip(*rows))), names=names))


def get_largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, many_partitions, how):
    facts_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = table(
        spark, [(7, "a"), (7, "b"), (4, "c"), (None, "d"), (-1, "e")], "key", "value"
    )
    joined_df = SkewAwareLookup(lookup_df, "key", rows_per_slice=50).join(facts_df, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_distributed_across_partitions(spark, many_partitions, hot_key):
    facts_df = spark.range(20_000).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key", "id"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "id AS value")
    assert get_largest_partition_share(facts_df.join(lookup_df, "key", "left")) > 0.5
    assert (
        get_largest_partition_share(
            SkewAwareLookup(lookup_df, "key", rows_per_slice=100).join(facts_df, "left")
        )
        < 0.15
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, many_partitions):
    facts_df = spark.range(20_000, numPartitions=50).selectExpr(
        "IF(id % 2 = 0, 7, id) AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "id AS value")
    assert (
        get_largest_partition_share(
            SkewAwareLookup(lookup_df, "key", rows_per_slice=100).join(facts_df, "left")
        )
        < 0.15
    )


def test_precomputed_counts_avoid_extra_fact_scan(spark, many_partitions):
    facts_df = spark.range(20_000).selectExpr("IF(id % 2 = 0, 7, id) AS key", "id")
    counts_df = facts_df.groupBy("key").count()
    joined_df = SkewAwareLookup(
        counts_df, "key", rows_per_slice=100, fact_count="count"
    ).join(facts_df, "left")
    assert get_executed_plan(joined_df).count("Range") == 1
    assert get_largest_partition_share(joined_df) < 0.15
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(counts_df, "key", "left")
    )


def test_broadcasts_only_below_size_limit(spark):
    facts_df = spark.range(10)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        narrow_lookup = SkewAwareLookup(facts_df.withColumn("value", lit("x")), "id")
        wide_lookup = SkewAwareLookup(
            facts_df.withColumn("value", array(lit("x" * 1000))), "id"
        )
    assert "SortMergeJoin" not in get_executed_plan(narrow_lookup.join(facts_df))
    assert "SortMergeJoin" in get_executed_plan(wide_lookup.join(facts_df))


def test_running_total_and_lag_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = sorted(
        (rng.choice([0, 5, 5, 5, rng.randrange(40)]), n, rng.randrange(9))
        for n in range(2000)
    )
    unsorted_df = table(spark, rng.sample(rows, len(rows)), "key", "place", "weight")
    partitions = RangePartitions(unsorted_df, ["key"], ["place"])
    groups = [list(group) for _, group in groupby(rows, lambda row: row[0])]
    expected_totals = [
        (*row, total)
        for group in groups
        for row, total in zip(group, accumulate(r[2] for r in group))
    ]
    assert_same_rows(partitions.running_total(col("weight"), "total"), expected_totals)
    expected_previous = [
        (row[1], previous_row and previous_row[1])
        for group in groups
        for row, previous_row in zip(group, [None, *group])
    ]
    assert_same_rows(
        partitions.with_previous("before").selectExpr("place", "before.place AS p"),
        expected_previous,
    )


def test_row_numbering_distributes_large_group_across_partitions(
    spark, many_partitions
):
    single_group_df = spark.range(20_000).withColumn("key", lit(1))
    numbered_df = RangePartitions(single_group_df, ["key"], ["id"]).numbered("number")
    assert get_largest_partition_share(numbered_df.filter("number = id + 1")) < 0.35
    assert numbered_df.filter("number <> id + 1").isEmpty()


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, node) for node in range(500, 900)]
        + [(2000, 2000)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert_same_rows(connected_components(table(spark, edges, "a", "b")), expected)


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(100_000).select(xxhash64("id"), xxhash64(col("id") + 1))
    sizes_df = connected_components(chain_df.toDF("a", "b")).groupBy("root").count()
    assert collect_sorted_rows(sizes_df, "count") == [(100_000,)]


def test_find_reachable_returns_shortest_distances_with_cycles(spark):
    def get_neighbors(frontier_df):
        return frontier_df.select(
            explode(array((col("id") + 1) % 20, (col("id") + 3) % 20)).alias("id")
        )

    assert_same_rows(
        find_reachable(spark.range(1), get_neighbors),
        [(n, n // 3 + n % 3) for n in range(20)],
    )


def test_identifies_leaf_accounts_across_branches(spark):
    rng = random.Random(6)
    long_codes = ["".join(rng.choices("01", k=20)) for _ in range(40)]
    codes = {code[: rng.randint(1, 20)] for code in long_codes for _ in range(3)}
    lines_df = make_df(
        spark,
        "statement_lines",
        [make_statement_line(n, account=code) for n, code in enumerate(codes)],
    )
    expected = [
        (code, not any(other.startswith(code) for other in codes - {code}))
        for code in codes
    ]
    assert_same_rows(ledger.balance_tree(lines_df).select("conta", "is_leaf"), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similarity_join_finds_all_matching_pairs(spark, threshold):
    rng = random.Random(8)
    texts = sorted(
        {"".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(400)}
    )
    titles = rng.sample(texts, 60)
    trigrams = {text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts}
    pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / (len(trigrams[a] | trigrams[b]) or 1))
        for a in texts
        for b in titles
    ]
    result_df = find_similar_pairs(
        table(spark, zip(texts), "text"), table(spark, zip(titles), "title"), threshold
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair[2] >= threshold])
