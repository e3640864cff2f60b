"""Text cleaning helpers for tags and search terms, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the White_Space property, plus the four ASCII
# information separators (U+001C..U+001F) that Python's str.strip() also removes.
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(s: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and NBSP included)."""
    return F.regexp_replace(_c(s), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normalise_term(s: str | Column) -> Column:
    """Trim, collapse inner white-space runs to one space and lower-case (Unicode).

    Empty results become NULL so that callers can drop them with one test.
    """
    collapsed = F.regexp_replace(strip_unicode(s), rf"{WHITESPACE_CLASS}+", " ")
    lowered = F.lower(collapsed)
    return F.when(lowered != "", lowered)


def split_tags(s: str | Column, sep: str = ",") -> Column:
    """Split a delimited tag list: exactly-empty tokens are dropped, the rest
    stripped of Unicode white space, so a blank token becomes ''. NULL stays NULL."""
    pattern = "\\Q" + sep + "\\E"
    tokens = F.split(_c(s), pattern, -1)
    kept = F.filter(tokens, lambda t: t != "")
    return F.transform(kept, lambda t: strip_unicode(t))
