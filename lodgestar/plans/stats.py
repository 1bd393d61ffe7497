"""Sketches, the skew report and reproducible sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions import month_start, parse_date
from lodgestar.operators import attach_scalars

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% bound is five sigma.
DISTINCT_RSD = 0.01
# Sampling draws a 31-bit uniform value per row from a hash of (seed, stratum, row key).
_DRAW_SPACE = 1 << 31


def approx_distinct_listings_by_month(calendar: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: a HyperLogLog++ estimate of distinct listings with calendar rows.

    Sketches merge across tasks, so the state per month stays a few kilobytes
    whatever the number of listings.
    """
    rows = calendar.where(F.col("date").isNotNull()).select(
        "listing_id", month_start(parse_date(F.col("date"))).alias("month"))
    return rows.groupBy("month").agg(F.approx_count_distinct("listing_id", rsd).cast("bigint")
                                     .alias("distinct_listings"))


def heavy_hitter_listings(calendar: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Listings holding at least ``min_share`` of all calendar rows, with count and share.

    At most ``1 / min_share`` listings qualify, so this list is a size-bounded
    input for planning salted or broadcast handling of hot keys.
    """
    per = calendar.groupBy("listing_id").agg(F.count(F.lit(1)).alias("row_count"))
    total = calendar.agg(F.count(F.lit(1)).alias("total"))
    return (attach_scalars(per, total).where(F.col("row_count") >= F.lit(min_share) * F.col("total"))
            .select("listing_id", F.col("row_count").cast("bigint"),
                    (F.col("row_count") / F.col("total")).alias("share")))


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction`` within its stratum.

    The draw is a hash of (seed, stratum, key), not a per-partition random
    stream, so the same seed and rows give the same sample however the data is
    split, and no stratum is ever gathered in one place.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(stratum), F.col(key)), F.lit(_DRAW_SPACE))
    return df.where(draw < F.lit(int(fraction * _DRAW_SPACE)))


def stratified_listing_sample(listings: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible ``fraction`` sample of listings rows drawn within each room type."""
    return stratified_sample(listings, "room_type", "line_no", fraction, seed)


HEAVY_HITTER_LISTINGS_SQL = """
SELECT listing_id, count(*) AS row_count, count(*) / (SELECT count(*) FROM calendar) AS share
FROM calendar GROUP BY listing_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM calendar)"""
