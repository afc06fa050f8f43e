import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledger_spark.llm import queries
from ledger_spark.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_by_sum_of_squares,
)
from tests.llm.support import make_documents_df, prose, word_vocabulary


def get_sequence_lengths(rows, capacity):
    """Return each sequence's length, asserting its pieces are contiguous and within capacity."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_bin_assignment_minimises_sum_of_squares(lengths):
    def sum_of_squares(loads):
        return sum(count**2 for load, count in Counter(loads).items() if 0 < load < 12)

    loads = [0] * len(lengths)
    for length, assigned_bin, offset in zip(
        lengths, *pack_by_sum_of_squares(np.array(lengths), 12)
    ):
        costs = {
            bin_id: (
                sum_of_squares([*loads[:bin_id], load + length, *loads[bin_id + 1 :]]),
                -load,
            )
            for bin_id, load in enumerate(loads)
            if load + length <= 12
        }
        assert (
            costs[assigned_bin] == min(costs.values()) and offset == loads[assigned_bin]
        )
        loads[assigned_bin] += length


def test_packing_preserves_tokens_of_duplicate_and_edge_case_rows(spark):
    rows = (
        [(n, prose(n, n % 50)) for n in range(300)]
        + [(7, "again")] * 150
        + [(None, None)]
    )
    docs = make_documents_df(spark, rows).selectExpr("*", "'x' as length", "'x' as ids")
    pieces = split_into_pieces(docs, word_vocabulary(), 64, end_id=1).selectExpr(
        "*", "'x' as offset"
    )
    packed = pack_pieces(pieces, 64, group_size=200)
    packed_rows = packed.collect()
    sequences = assemble_sequences(packed).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        row[:5] for row in pieces.collect()
    )
    assert np.mean(get_sequence_lengths(packed_rows, 64)) > 0.95 * 64
    ids = {row.sequence_id: row.ids for row in sequences}
    assert all(
        ids[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in packed_rows
    )


def test_splits_only_documents_exceeding_capacity(spark):
    docs = make_documents_df(spark, [(n, "a " * n) for n in (3, 4, 7, 8)])
    lengths = [
        row.length
        for row in split_into_pieces(docs, word_vocabulary(), 4, end_id=1).collect()
    ]
    assert lengths == [4, 4, 1, 4, 4, 4, 4, 1]


def test_query_packs_same_ids_as_reference_tokenizer(spark, mixed_dir, mixed_texts):
    tokenizer = Tokenizer.from_file(word_vocabulary())
    expected = []
    for doc_id, text in mixed_texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))
    rows = queries.packed_documents(spark, mixed_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert np.mean(get_sequence_lengths(rows, 4096)) > 0.985 * 4096
