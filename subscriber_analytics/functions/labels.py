"""Business labels: value segment, churn risk and session type.

Every threshold is strict, as the reporting rules define them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value segments on total revenue: above 5,000,000 is High, above 1,000,000 Mid.
HIGH_VALUE_REVENUE = 5_000_000
MID_VALUE_REVENUE = 1_000_000

# Churn rule: fewer than 5 sessions and revenue below 1,000.
CHURN_SESSIONS_BELOW = 5
CHURN_REVENUE_BELOW = 1000
# Accounts at most this many days old are never flagged by the grace rule.
GRACE_DAYS = 30

# Session types: under 60 s short, 60 to 299 s medium, anything else long.
SHORT_BELOW_SEC = 60
MEDIUM_UP_TO_SEC = 299

# Revenue and usage mismatch: above 10,000 MB and revenue below 500.
MISMATCH_MB_ABOVE = 10000
MISMATCH_REVENUE_BELOW = 500


def value_segment(revenue: Column) -> Column:
    return (
        F.when(revenue > HIGH_VALUE_REVENUE, "High Value")
        .when(revenue > MID_VALUE_REVENUE, "Mid Value")
        .otherwise("Low Value")
    )


def churn_label(sessions: Column, revenue: Column, extra_condition: Column | None = None) -> Column:
    risky = (sessions < CHURN_SESSIONS_BELOW) & (revenue < CHURN_REVENUE_BELOW)
    if extra_condition is not None:
        risky = risky & extra_condition
    return F.when(risky, "High Risk").otherwise("Active")


def session_type(duration_sec: Column) -> Column:
    """Short, medium or long; a null duration falls through to long."""
    return (
        F.when(duration_sec < SHORT_BELOW_SEC, "short")
        .when(duration_sec.between(SHORT_BELOW_SEC, MEDIUM_UP_TO_SEC), "medium")
        .otherwise("long")
    )
