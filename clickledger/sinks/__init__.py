"""Writers: warehouse tables with staged swaps, staged CSV, JDBC tables."""

from clickledger.sinks.warehouse import EmptyResultError, Warehouse

__all__ = ["EmptyResultError", "Warehouse"]
