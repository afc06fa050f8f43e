"""Shared types and helpers for archive member readers."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import BinaryIO, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledger_spark.storage import StorageReadError

Opener = Callable[[], BinaryIO]
Row = list[str | None]
# A header, and the data rows in blocks of bounded size.
Table = tuple[Row, Iterator[pa.ListArray]]

_ROWS_PER_BLOCK = 2_000


class TableReader(Protocol):
    """Reader for one member format. Parse errors may be raised by ``read`` or during iteration."""

    name: str

    def read(self, open_member: Opener) -> Table: ...


def block_of(rows: Iterable[Row]) -> pa.ListArray:
    """Convert rows to a single Arrow list array."""
    return pa.array(rows, pa.list_(pa.string()))


def table_from_rows(rows: Iterator[Row]) -> Table:
    """Build a table, using the first row as the header."""
    return next(rows, []), map(block_of, batched(rows, _ROWS_PER_BLOCK))


def max_row_width(block: pa.ListArray) -> int:
    """Return the number of cells in the block's longest row."""
    return pc.max(block.value_lengths()).as_py() or 0


def select_columns(block: pa.ListArray, mask: list[bool]) -> pa.ListArray:
    """Return the block with only the columns for which ``mask`` is true."""
    lengths = block.value_lengths().to_numpy()
    column_indices = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    end_offsets = np.cumsum(np.cumsum([0, *mask])[lengths])
    cells = block.flatten().filter(np.take(mask, column_indices))
    return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), cells)


def plain_name(name: str | None) -> str:
    """Normalize a column name to uppercase, stripping accents and other non-ASCII characters."""
    return (
        unicodedata.normalize("NFKD", (name or "").upper())
        .encode("ascii", "ignore")
        .decode()
    )


def try_decode(decode: Callable, *args):
    """Return ``decode(*args)``, or ``None`` if the data is corrupt.

    Corrupt data can raise almost any exception. Out-of-memory and storage errors do not indicate
    a corrupt file, so they are re-raised to fail the task.
    """
    try:
        return decode(*args)
    except (MemoryError, StorageReadError):
        raise
    except Exception:
        return None
