"""Exact medians per group, with no group gathered in one task.

Values are counted first, then the median is found digit by digit: counts per
leading digits tell which digits the middle value starts with, and the next
round looks only at values that start so.  A group is never more rows than there
are values of one digit, however many rows it had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each round settles four decimal digits of a number below 10**12.
DIGITS = (10 ** 8, 10 ** 4, 1)


def lower_medians(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Rows (keys, out): the middle one of the whole numbers in ``value``, or the
    lower of the two middle ones.  Null values and keys don't count."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("long").alias("_v")).agg(F.count("*").alias("_n"))
    found = counts.groupBy(*keys).agg(F.ceil(F.sum("_n") / 2).alias("_rank"))
    rest = counts
    for unit in DIGITS:
        rest = rest.withColumn("_digit", F.floor(F.col("_v") / unit))
        per_digit = rest.groupBy(*keys, "_digit").agg(F.sum("_n").alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_digit"))
        reached = per_digit.withColumn("_upto", upto).join(found.select(*keys, "_rank"), keys)
        found = reached.where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank"))).select(
            *keys, "_digit", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"))
        if unit > 1:
            rest = rest.join(found.select(*keys, "_digit"), [*keys, "_digit"]).drop("_digit")
    return found.select(*keys, F.col("_digit").alias(out))
