"""Last-write-wins selection per key, skew-safe.

``latest_per_key`` keeps, for every key, the row whose ordering columns are
greatest.  It is an aggregation (the ``max`` of a struct), not a
``row_number`` window, so Spark combines partial results on the map side:
a key holding a third of all rows is reduced inside each input partition
before the shuffle, and no task ever holds a whole key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    NULLs in an ordering column rank lowest.  Rows tying on the whole tuple
    are equal in every ordering column; among those the winner is the greatest
    remaining values, which is deterministic.
    """
    values = [*order_by, *[c for c in df.columns if c not in keys and c not in order_by]]
    return (df.groupBy(*keys).agg(F.max(F.struct(*values)).alias("_winner"))
            .select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in values])
            .select(*df.columns))
