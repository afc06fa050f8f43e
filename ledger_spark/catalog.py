"""Look up the library's queries and persistent tables by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledger_spark.plans import (
    acquisition,
    archives,
    claims_table,
    consolidation,
    latest,
    lines,
    listings,
    models,
    registry,
    reports,
    steps,
)
from ledger_spark.sinks.store import Store
from ledger_spark.streaming import archives as archive_streams
from ledger_spark.streaming import fetches as fetch_streams
from ledger_spark.streaming import lines as line_streams

_QUERY_MODULES = (
    consolidation,
    acquisition,
    claims_table,
    latest,
    archives,
    listings,
    lines,
    registry,
    reports,
    models,
    steps,
    archive_streams,
    line_streams,
    fetch_streams,
)
KEYED_TABLES = {
    table.name: table
    for table in (
        lines.BALANCE_TABLE,
        registry.OPERATOR_TABLE,
        line_streams.STATE_TOTALS,
        line_streams.FILING_TOTALS,
        line_streams.DELIVERIES,
        fetch_streams.SIGHTINGS,
        fetch_streams.HOURLY_COUNTS,
    )
}


def read_table(store: Store, table_name: str) -> DataFrame:
    """Read the current rows of a stored table, with changes and reloads applied."""
    if store.is_keyed(table_name):
        return KEYED_TABLES[table_name].read(store)
    return (
        claims_table.get_current_claims(store)
        if table_name == "claims"
        else store.read(table_name)
    )


def compact_tables(store: Store) -> None:
    """Compact each multi-folder table into a single folder containing only its current rows."""
    fragmented_tables = [name for name in store.tables if len(store.folders(name)) > 1]
    for name in fragmented_tables:
        current_df = read_table(store, name)
        is_keyed = store.is_keyed(name)
        store.clear(name)
        store.append(name, current_df, KEYED_TABLES[name].merge if is_keyed else None)
    if fragmented_tables:
        store.commit()


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and name[0] != "_"
        and _is_query(function)
    }
