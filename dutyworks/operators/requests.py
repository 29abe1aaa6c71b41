"""Batch request handling: first-come acceptance per key.

Requests carry a unique, positive ``seq`` in arrival order.  When several
valid requests target one key (a declaration, an email), the lowest ``seq``
wins and the others are rejected, exactly as if they had been handled one
at a time.  The winner per key is found with an aggregate (partially
combined before its shuffle, so a key holding many requests costs one row
per task) and joined back, instead of sorting all requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_seq_per_key(df: DataFrame, key: str | list[str], candidate: Column,
                      out: str = "_first_seq") -> DataFrame:
    """Add ``out``: the lowest ``seq`` among the key's candidate rows (NULL
    when the key has none)."""
    keys = [key] if isinstance(key, str) else list(key)
    firsts = (df.where(F.coalesce(candidate, F.lit(False))).groupBy(*keys)
              .agg(F.min("seq").alias(out)))
    return df.join(firsts, keys, "left")


def first_failing(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule whose condition holds, else NULL."""
    reason = F.lit(None).cast("string")
    for cond, why in reversed(rules):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(why)).otherwise(reason)
    return reason


def keep_when_accepted(reason: Column, value: Column) -> Column:
    """``value`` for accepted rows (reason NULL), NULL for rejected ones."""
    return F.when(reason.isNull(), value)
