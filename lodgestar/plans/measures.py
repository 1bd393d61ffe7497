"""Money measures computed exactly: amounts are summed as decimals, then reported as double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,10)"  # wide enough that no price is rounded before it is summed


def money_sum(c: Column) -> Column:
    """Exact decimal sum of a money column (null when there is nothing to sum)."""
    return F.sum(c.cast(MONEY))


def money_total(c: Column) -> Column:
    """Exact sum of a money column as double; 0 when there is nothing to sum."""
    return F.coalesce(money_sum(c), F.lit(0).cast(MONEY)).cast("double")


def exact_mean(c: Column) -> Column:
    """Mean of the non-null values: exact decimal sum divided by their count; null for none."""
    return money_sum(c).cast("double") / F.count(c)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
