"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a text: Unicode white space plus the four
# information separators U+001C..U+001F, the characters Python's str.strip removes.
_OUTER_WS = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (anchored at both ends; null stays null)."""
    return c.rlike(r"\A(?:" + pattern + r")\z")


def strip_outer_whitespace(c: Column) -> Column:
    """Remove white space (Unicode-aware) at both ends of a text."""
    return F.regexp_replace(c, _OUTER_WS, "")
