from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledger_spark.llm import queries
from ledger_spark.llm.hamming_index import link_fingerprints
from ledger_spark.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.support import ascii_lower, make_documents_df, prose, split_words
from tests.support import get_executed_plan, without_broadcasts


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_components(fingerprints, max_distance):
    nodes = np.array(list(fingerprints))
    bits = np.array(list(fingerprints.values()), np.uint64)
    close_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return find_connected_components(fingerprints, nodes[close_pairs].tolist())


@pytest.mark.parametrize(
    "max_distance, block_size", [(0, 500), (2, 60), (2, 5000), (3, 500)]
)
def test_connected_components_match_all_pairs_comparison(
    spark, max_distance, block_size
):
    rng = np.random.default_rng(block_size)
    fingerprints = [0, 2**64 - 1, *rng.integers(0, 2**64, 200, np.uint64).tolist()]
    # Half of the mutated fingerprints cluster around a single fingerprint; the rest form chains.
    for source_index in [0, None] * 500:
        flip_mask = sum(
            1 << int(bit) for bit in set(rng.integers(64, size=rng.integers(1, 5)))
        )
        fingerprints.append(
            fingerprints[
                (
                    rng.integers(len(fingerprints))
                    if source_index is None
                    else source_index
                )
            ]
            ^ flip_mask
        )
    bits = np.unique(np.array(fingerprints, np.uint64))
    signed = bits.view(np.int64).tolist()
    df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = link_fingerprints(df, max_distance, block_size).collect()
    assert find_connected_components(signed, edges) == reference_components(
        dict(zip(signed, bits)), max_distance
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text, other_text = prose(1, 5000), prose(2, 50)
    rows = [
        *[(5, text), (3, text + " more"), (3, text + " more"), (None, text.upper())],
        *[
            (None, other_text),
            (None, other_text),
            (9, None),
            (8, " "),
            (3, "same id, other text"),
        ],
    ]
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "1 as fingerprint", "2 as root", "3 as first"
    )
    groups = Counter(
        group_near_duplicates(docs).select("doc_id", "component_id").collect()
    )
    assert groups == {
        (5, 3): 1,
        (3, 3): 3,
        (None, 3): 1,
        (None, None): 2,
        (9, 8): 1,
        (8, 8): 1,
    }
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        rows[n] for n in (1, 4, 7, 8)
    )


def test_query_matches_all_pairs_comparison(spark, mixed_dir, mixed_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in mixed_texts.items()
    }
    components = reference_components(fingerprints, 2)
    expected = [
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert sorted(queries.near_duplicate_groups(spark, mixed_dir).collect()) == sorted(
        expected
    )


def test_deduplication_shuffles_texts_once(spark):
    with without_broadcasts(spark):
        deduplicated = drop_near_duplicates(
            make_documents_df(spark, [(n, prose(n % 9, 20)) for n in range(30)])
        )
        # The other exchange on the temporary column shuffles the keys of the retained rows.
        assert get_executed_plan(deduplicated).count("Exchange hashpartitioning(_") == 2
