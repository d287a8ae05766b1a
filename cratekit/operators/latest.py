"""Latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` tuple.

    Planned as a hash aggregate of ``max(struct(...))``, so each task keeps
    one candidate per key before the shuffle (map-side combine): a key
    holding a large share of the rows costs no more than any other, unlike a
    window, which would sort all of that key's rows in one task.
    Nulls sort first, so a null ordering value never wins over a value.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    winner = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order_by + list(rest)])
