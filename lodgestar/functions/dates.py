"""Calendar dates: strict parsing and the parts of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


def valid_date_text(c: Column) -> Column:
    """True when the text is exactly yyyy-MM-dd and names a real day; null for null."""
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        c.rlike(DATE_SHAPE) & c.try_cast("date").isNotNull())


def parse_date(c: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date. Null stays null; any text that is not a real yyyy-MM-dd day raises.

    The shape is checked first and the text then cast, which is several times
    cheaper per row than pattern-based parsing; other formats use ``to_date``.
    """
    if fmt == "yyyy-MM-dd":
        parsed = F.when(c.rlike(DATE_SHAPE), c.try_cast("date"))
    else:
        parsed = F.try_to_date(c, fmt)
    return (F.when(c.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit("cannot parse date text: "), c)).cast("date")))


def iso_week(d: Column) -> Column:
    """ISO-8601 week number, 1 to 53 (2024-12-30 is week 1 of the next ISO year)."""
    return F.weekofyear(d)


def season(month: Column) -> Column:
    """Meteorological season of a month number; anything else, null included, is Fall."""
    return (F.when(month.isin(12, 1, 2), F.lit("Winter"))
            .when(month.isin(3, 4, 5), F.lit("Spring"))
            .when(month.isin(6, 7, 8), F.lit("Summer"))
            .otherwise(F.lit("Fall")))


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def date_parts(d: Column) -> dict[str, Column]:
    """Day, month, quarter, calendar year, ISO week and season of a date column."""
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "week": iso_week(d),
        "season": season(F.month(d)),
    }
