"""Readers and writers: typed parquet tables, raw export lines, reports."""

from campuscard.sources.tables import (
    ACCOUNTS_SCHEMA,
    LANDING_SCHEMA,
    MERCHANTS_SCHEMA,
    TRADES_SCHEMA,
    read_accounts,
    read_landing_lines,
    read_merchants,
    read_table,
    read_trades,
)

__all__ = [
    "ACCOUNTS_SCHEMA", "LANDING_SCHEMA", "MERCHANTS_SCHEMA", "TRADES_SCHEMA",
    "read_accounts", "read_landing_lines", "read_merchants", "read_table", "read_trades",
]
