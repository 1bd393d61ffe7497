"""Availability flag of a calendar night."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def occupancy_flag(available: Column) -> Column:
    """0 when the night is exactly 't' (free), otherwise 1.

    'T', 'f', 'F', unknown text and null all count as occupied; ``available != 't'``
    would give null for null, so the flag is spelled out.
    """
    return F.when(available == F.lit("t"), F.lit(0)).otherwise(F.lit(1)).cast("int")
