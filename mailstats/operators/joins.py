"""Join helpers that broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a key-only side may have and still be broadcast.  A
# bigint key costs 8 bytes, so this bound keeps a broadcast under ~100 MB.
BROADCAST_ROW_LIMIT = 5_000_000


def join_checked(big: DataFrame, small: DataFrame, on, how: str,
                 row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when a count
    shows it has at most ``row_limit`` rows.  Otherwise both sides shuffle on
    the key (sort-merge join, with AQE skew splitting).  ``small`` is kept in
    memory/disk for the count and the join so it is computed once."""
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    n = small.count()
    if n <= row_limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
