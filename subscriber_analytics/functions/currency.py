"""Billing currency standardisation as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Currency used when the export leaves the field empty (null).
DEFAULT_CURRENCY = "NGN"

#: Lower-cased, stripped spellings that mean the naira; anything else is upper-cased.
CURRENCY_ALIASES = {
    "ngn": "NGN",
    "naira": "NGN",
    "nigerian naira": "NGN",
}

# Unicode white space plus the ASCII separator controls, the set a text strip removes.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_EDGE_SPACE = rf"^{_SPACE}+|{_SPACE}+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def standardize_currency(col: Column | str) -> Column:
    """Null becomes NGN; known naira spellings become NGN; others upper-cased.

    Case and surrounding white space never change the result, and a blank
    value becomes the empty string.
    """
    col = F.col(col) if isinstance(col, str) else col
    key = F.lower(strip_space(col))
    aliases = F.create_map(*[F.lit(x) for kv in CURRENCY_ALIASES.items() for x in kv])
    return (
        F.when(col.isNull(), F.lit(DEFAULT_CURRENCY))
        .otherwise(F.coalesce(F.try_element_at(aliases, key), F.upper(key)))
    )
