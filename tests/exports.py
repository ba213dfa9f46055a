"""Helpers that write small hand-made exports as Parquet, in delivery order."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc

ARROW = {
    "src_customers": pa.schema(
        [
            ("customer_id", pa.int64()),
            ("name", pa.string()),
            ("email", pa.string()),
            ("country", pa.string()),
            ("created_at", pa.timestamp("us", tz="UTC")),
        ]
    ),
    "src_billing_transactions": pa.schema(
        [
            ("transaction_id", pa.int64()),
            ("customer_id", pa.int64()),
            ("amount", pa.decimal128(10, 2)),
            ("currency", pa.string()),
            ("transaction_date", pa.timestamp("us", tz="UTC")),
        ]
    ),
    "src_network_sessions": pa.schema(
        [
            ("session_id", pa.int64()),
            ("customer_id", pa.int64()),
            ("start_time", pa.string()),
            ("end_time", pa.string()),
            ("data_used_mb", pa.decimal128(10, 2)),
        ]
    ),
}
ARROW["src_billing_redelivery"] = ARROW["src_billing_transactions"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def write_exports(tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write each table's rows, in the given order, to ``folder/<table>.parquet``."""
    folder = folder or tempfile.mkdtemp(prefix="run-exports-")
    for name, rows in tables.items():
        schema = ARROW[name]
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, schema)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=schema), f"{folder}/{name}.parquet")
    return folder
