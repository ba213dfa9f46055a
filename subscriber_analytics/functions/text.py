"""Text helpers for customer names and emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII punctuation after which a new word starts; apostrophe, backtick and
#: '=' are left out, so "o'neil" stays one word.
WORD_BREAK_PUNCTUATION = "!\"#$%&()*+,-./:;<>?@[\\]^_{|}~"


def _break_class(punctuation: str) -> str:
    escaped = "".join("\\" + ch for ch in punctuation)
    return rf"[\p{{IsWhite_Space}}{escaped}]"


def title_case(col: Column | str, punctuation: str = WORD_BREAK_PUNCTUATION) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    A word starts at the beginning of the text and after any white space or
    any character of ``punctuation``. Spacing is kept as it is; null stays null.
    Spark's own ``initcap`` only breaks words at spaces, so "mary-jane" would
    become "Mary-jane"; here it becomes "Mary-Jane".
    """
    col = F.col(col) if isinstance(col, str) else col
    pieces = F.split(col, f"(?<={_break_class(punctuation)})")
    cased = F.transform(
        pieces,
        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substr(w, F.lit(2)))),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def email_domain(col: Column | str) -> Column:
    """Lower-cased text after the last '@'; null when there is no '@'."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(
        col.contains("@"), F.lower(F.substring_index(col, "@", -1))
    )
