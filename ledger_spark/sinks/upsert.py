"""Upserts into persistent tables, at a cost proportional to the changes rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from ledger_spark.operators.skew import can_broadcast, estimate_row_bytes
from ledger_spark.sinks.store import Store


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: changes are appended to a store and merged on read or compaction.

    key: the non-null columns used to match incoming rows to stored rows.
    merge: reduces each key's rows to those to retain. Pre-merging a subset of the rows must
        not change the result.
    """

    name: str
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]

    def upsert(self, store: Store, changes_df: DataFrame) -> DataFrame:
        """Reduce the changes by key in one pass, append them and return the written rows."""
        return store.append(self.name, self.merge(changes_df), self._compacted)

    def read(self, store: Store) -> DataFrame:
        """Return the table's current rows with all changes merged.

        If the changed keys are small enough to broadcast, rows for all other keys are read
        directly from the base (first) piece without a shuffle.
        """
        base_df, changes_df = (
            store.read_pieces(self.name, piece_slice)
            for piece_slice in (slice(1), slice(1, None))
        )
        if len(store.folders(self.name)) == 1:
            return base_df
        keys_df = changes_df.select(*self.key)
        if not can_broadcast(
            keys_df.sparkSession,
            keys_df.agg(F.sum(estimate_row_bytes(keys_df))).first()[0] or 0,
        ):
            return self.merge(base_df.unionByName(changes_df))
        matched_df = base_df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        unmatched_df = base_df.join(broadcast(keys_df), keys_df.columns, "left_anti")
        return self.merge(changes_df.unionByName(matched_df)).unionByName(unmatched_df)

    def _compacted(self, df: DataFrame) -> DataFrame:
        """Merge the rows and cluster them by key so that key filters can skip most files."""
        return self.merge(df.repartitionByRange(*self.key)).sortWithinPartitions(
            *self.key
        )
