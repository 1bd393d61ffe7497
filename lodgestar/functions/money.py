"""Money text such as ``$1,234.50``: strict parsing and a form audit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, at least one digit, optional point with digits.
PLAIN_NUMBER = "^-?[0-9]+(\\.[0-9]+)?\\z"


def strip_money(c: Column) -> Column:
    """Remove every '$' and ',' from money text."""
    return F.translate(c, "$,", "")


def is_plain_money(c: Column) -> Column:
    """True when the text, without '$' and ',', is a plain decimal number; null for null."""
    return strip_money(c).rlike(PLAIN_NUMBER)


def parse_money(c: Column, what: str = "price") -> Column:
    """Money text to double. Null stays null; text that is not a plain number raises.

    A bare cast would accept forms such as ``1d`` or ``nan``; the pattern check
    rejects them so a bad export fails the job instead of loading wrong values.
    """
    cleaned = strip_money(c)
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(cleaned.rlike(PLAIN_NUMBER), cleaned.try_cast("double"))
            .otherwise(F.raise_error(F.concat(F.lit(f"cannot parse {what} text: "), c)).cast("double")))


def money_form(c: Column) -> Column:
    """Classify money text as 'null', 'bad', 'separators' or 'plain'."""
    return (F.when(c.isNull(), F.lit("null"))
            .when(~is_plain_money(c), F.lit("bad"))
            .when(F.instr(c, ",") > 0, F.lit("separators"))
            .otherwise(F.lit("plain")))
