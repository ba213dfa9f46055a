"""Declared landing schemas of the three subscriber exports.

Key values do not fit in 32 bits, so every key is a 64-bit integer from the
moment it is read. Money and megabytes stay exact decimals. Session times are
text in the export and in landing; staging parses them.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = "src_customers"
BILLING = "src_billing_transactions"
BILLING_REDELIVERY = "src_billing_redelivery"
SESSIONS = "src_network_sessions"
SITES = "src_session_sites"
CLOSURES = "src_account_closures"

MONEY = T.DecimalType(10, 2)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

BILLING_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("transaction_date", T.TimestampType()),
    ]
)

# The declared order puts data_used_mb third; the export carries it last.
SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("data_used_mb", MONEY),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
    ]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("region", T.StringType()),
    ]
)

CLOSURES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
    ]
)

#: Landing schema, primary key and required (never null) timestamp per table.
LANDING = {
    CUSTOMERS: (CUSTOMERS_SCHEMA, "customer_id", "created_at"),
    BILLING: (BILLING_SCHEMA, "transaction_id", "transaction_date"),
    BILLING_REDELIVERY: (BILLING_SCHEMA, "transaction_id", "transaction_date"),
    SESSIONS: (SESSIONS_SCHEMA, "session_id", None),
    SITES: (SITES_SCHEMA, "session_id", None),
    CLOSURES: (CLOSURES_SCHEMA, "customer_id", "closed_at"),
}


def schema_of(table: str) -> T.StructType:
    return LANDING[table][0]


def key_of(table: str) -> str:
    return LANDING[table][1]


def required_of(table: str) -> str | None:
    return LANDING[table][2]


def columns_of(table: str) -> list[str]:
    return [f.name for f in schema_of(table).fields]
