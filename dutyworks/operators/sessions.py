"""Gap-based sessions ("bursts") per key that stay balanced under skew.

A window over all rows of a key puts a hot key in one task.  Here rows are
windowed per (key, time bucket) instead, and the buckets of a key are
stitched through a small table holding one row per (key, bucket): its first
and last time and its number of session starts.  A row starts a session
when it follows the previous row of its key by at least ``gap``; for the
first row of a bucket the previous row is the last row of the key's
previous non-empty bucket.  Session numbers are then the running count of
starts, computed per bucket and offset by the starts of earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutyworks.functions.dates import clock_start


def sessionize(df: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int,
               bucket: str = "minute", out: str = "_session") -> DataFrame:
    """Add ``out``: the 1-based session number of each row within its key.

    Rows are ordered by (``ts``, ``tiebreak``); a gap of ``gap_seconds`` or
    more from the previous row of the key starts a new session."""
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    b = df.withColumn("_bucket", clock_start(ts, bucket))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    prev = F.lag(ts).over(in_bucket)
    b = b.withColumn("_starts_here", F.when(prev.isNotNull() & (F.col(ts) >= prev + gap), 1).otherwise(0)) \
         .withColumn("_first_in_bucket", prev.isNull())
    edges = b.groupBy(key, "_bucket").agg(
        F.min(ts).alias("_first_ts"), F.max(ts).alias("_last_ts"),
        F.sum("_starts_here").alias("_inner_starts"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last_ts").over(by_bucket)
    edges = edges.withColumn(
        "_opens", F.when(prev_last.isNull() | (F.col("_first_ts") >= prev_last + gap), 1).otherwise(0))
    edges = edges.withColumn("_starts_before", F.coalesce(F.sum(F.col("_opens") + F.col("_inner_starts")).over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    b = b.join(edges.select(key, "_bucket", "_opens", "_starts_before"), [key, "_bucket"])
    start = F.when(F.col("_first_in_bucket"), F.col("_opens")).otherwise(F.col("_starts_here"))
    running = F.sum(start).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (b.withColumn(out, F.col("_starts_before") + running)
            .drop("_bucket", "_starts_here", "_first_in_bucket", "_opens", "_starts_before"))
