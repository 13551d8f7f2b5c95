"""Size-checked broadcasts.

A side is broadcast only after its row count is measured against a bound;
beyond the bound the join falls back to a shuffle that spreads the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows of a side that is broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (one counting job)."""
    return df.limit(max_rows + 1).count() <= max_rows


def expand_by_key(small: DataFrame, big: DataFrame, on: Sequence[str],
                  max_rows: int = MAX_BROADCAST_ROWS, salt_buckets: int = 64) -> DataFrame:
    """Inner join of two key lists that share only a few join-key values.

    Used to pair every active shop with every active item of a month: the join
    key (the month) has few values, so a plain shuffle join would put a whole
    month in one task.  When the smaller side passes the size check it is
    broadcast and the product is produced where the bigger side lives.
    Otherwise the bigger side is spread over ``salt_buckets`` salt values and the
    smaller side is replicated once per salt, so each (key, salt) task builds
    only a slice of that key's product.
    """
    on = list(on)
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on, "inner")
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets)))
    salted_small = small.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
    return salted_big.join(salted_small, on + ["_salt"], "inner").drop("_salt")
