"""Joins of a large table to a per-key lookup when one key may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.operators.relational import attach_scalars

# Lookups up to this many rows are broadcast (after counting at most this many + 1 rows).
BROADCAST_ROWS = 2_000_000
# A key holding at least this share of the large side is hot; at most 1 / share keys qualify.
HOT_SHARE = 0.001
# Hot keys are spread over this many salted sub-keys.
SALTS = 64


def hot_keys(big: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys holding at least ``share`` of the rows: a list of at most ``1 / share`` values.

    Counted with a map-side combined aggregate; only the qualifying keys reach the driver.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = big.agg(F.count(F.lit(1)).alias("__t"))
    rows = attach_scalars(counts, total).where(F.col("__n") >= F.lit(share) * F.col("__t")).select(key) \
        .limit(int(1 / share) + 1).collect()
    return [r[0] for r in rows]


def skew_safe_left_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                        broadcast_rows: int = BROADCAST_ROWS, share: float = HOT_SHARE,
                        salts: int = SALTS, keep: Sequence[str] | None = None,
                        small_rows: int | None = None) -> DataFrame:
    """``big LEFT JOIN small ON big_key <=> small_key`` that no hot key can stall.

    * ``small`` with at most ``broadcast_rows`` rows is broadcast: no shuffle of
      ``big`` at all. The size is ``small_rows`` when the caller knows a bound
      (such as the row count of the table it was built from), else counted
      (at most ``broadcast_rows`` + 1 rows are read).
    * Otherwise the hot keys of ``big`` are found; their rows get a random salt
      in ``[0, salts)`` and their lookup rows are replicated once per salt, so
      each hot key is spread over ``salts`` tasks. Other keys join as usual.
    """
    cond_cols = keep or [c for c in small.columns if c != small_key]
    size = small_rows if small_rows is not None else small.limit(broadcast_rows + 1).count()
    if size <= broadcast_rows:
        return big.join(F.broadcast(small), big[big_key].eqNullSafe(small[small_key]), "left")
    hot = hot_keys(big, big_key, share)
    if not hot:
        return big.join(small, big[big_key].eqNullSafe(small[small_key]), "left")
    is_hot_big = F.col(big_key).isin(hot)
    is_hot_small = F.col(small_key).isin(hot)
    b = big.withColumn("__salt", F.when(is_hot_big, F.floor(F.rand(17) * salts).cast("int")).otherwise(F.lit(0)))
    s = small.withColumn("__salt", F.explode(
        F.when(is_hot_small, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    j = b.join(s, b[big_key].eqNullSafe(s[small_key]) & (b["__salt"] == s["__salt"]), "left")
    return j.select(*[b[c] for c in big.columns], *[s[c] for c in [small_key, *cond_cols] if c != small_key],
                    s[small_key])
