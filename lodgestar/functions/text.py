"""Text normalisation for names that must match across files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from the ends of a name: every Unicode separator (\p{Z}, which
# covers the no-break and ideographic spaces), the ASCII controls tab, line feed,
# vertical tab, form feed and carriage return, the file/group/record/unit
# separators 0x1C-0x1F, and next-line 0x85. This is the whitespace set of Python's
# str.strip(), which the source exports were cleaned with.
EDGE_WHITESPACE = "[\\p{Z}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85]"

_EDGES = f"^{EDGE_WHITESPACE}+|{EDGE_WHITESPACE}+$"


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing whitespace of any Unicode kind; null stays null."""
    return F.regexp_replace(c, _EDGES, "")


def normalize_name(c: Column) -> Column:
    """Strip outer whitespace, then lower-case: the key used to match place names."""
    return F.lower(strip_edges(c))


def word_set(c: Column) -> Column:
    """Distinct lower-cased words of a text: runs of Unicode letters or digits.

    Every character that is not a letter or digit separates words and empty
    pieces are dropped. Null text gives null.
    """
    pieces = F.split(F.lower(c), "[^\\p{L}\\p{Nd}]+")
    return F.array_distinct(F.filter(pieces, lambda w: w != F.lit("")))
