"""A set of 64-bit keys as a bitmap of fixed size, to leave out rows that cannot find a partner.

The bitmap goes to every task, so its size doesn't depend on the data. A key of
the set always passes; others pass by chance, the more the fuller the bitmap is. So
it only saves work: what passes still has to be compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 16 MB: few keys of other sets pass with up to some ten million keys.
BITS = 1 << 27
# Bits in one value of Spark's bitmap aggregate.
BUCKET = 1 << 15


def key_bitmap(keys: DataFrame, column: str = "key") -> np.ndarray:
    """The bigint ``column`` of ``keys`` as bytes of a bitmap; NULL is in no set."""
    place = F.pmod(F.col(column), F.lit(BITS)).alias("place")
    rows = keys.filter(F.col(column).isNotNull()).select(place).groupBy(F.floor(F.col("place") / BUCKET).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("place") % BUCKET).alias("bits")
    )
    bitmap = np.zeros((BITS // BUCKET, BUCKET // 8), np.uint8)
    for row in rows.toLocalIterator():  # at most BITS / BUCKET rows
        bitmap[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def in_bitmap(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether each of the 64-bit ``keys`` may be in the set."""
    place = keys.astype(np.uint64) & np.uint64(BITS - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
