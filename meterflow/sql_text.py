"""Helpers that spell the key-text rules as DuckDB SQL for the reference queries.

The reference SQL of a query lives next to its DataFrame code; it states
independently what the query returns, and the tests compare the two.
"""

from __future__ import annotations


def ts_text(column: str) -> str:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]+00`` of a timestamp, in UTC."""
    micros = f"(epoch_us({column}) % 1000000)"
    return (
        f"(strftime(timezone('UTC', {column}), '%Y-%m-%d %H:%M:%S') || "
        f"CASE WHEN {micros} <> 0 THEN '.' || rtrim(lpad(CAST({micros} AS VARCHAR), 6, '0'), '0') ELSE '' END"
        f" || '+00')"
    )


def dec_text(column: str) -> str:
    """Shortest plain text of a decimal."""
    text = f"CAST({column} AS VARCHAR)"
    return f"(CASE WHEN strpos({text}, '.') > 0 THEN rtrim(rtrim({text}, '0'), '.') ELSE {text} END)"


def trip_key(vendor: str, pickup: str, dropoff: str, miles: str, total: str) -> str:
    parts = [
        f"coalesce(CAST({vendor} AS VARCHAR), 'NULL')",
        f"coalesce({ts_text(pickup)}, 'NULL')",
        f"coalesce({ts_text(dropoff)}, 'NULL')",
        f"coalesce({dec_text(miles)}, 'NULL')",
        f"coalesce({dec_text(total)}, 'NULL')",
    ]
    return "md5(" + " || '|' || ".join(parts) + ")"
