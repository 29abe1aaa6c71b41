"""Monthly books: any way of closing gives the same, and reads no older months."""

import datetime as dt
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from dutyworks.plans.books import CLOSE_COLUMNS, close_months, close_stored_months, read_closes
from dutyworks.schemas import PAYMENTS
from dutyworks.sources.tables import Tables
from tests.fixture import write_tables


def closes(spark, root):
    return [tuple(r) for r in read_closes(spark, root).select(*CLOSE_COLUMNS).orderBy("month").collect()]


def test_new_rows_change_only_the_closes_from_their_month_on(spark):
    t = Tables(spark, write_tables(spark))
    root = tempfile.mkdtemp() + "/a"
    close_months(spark, t, root)
    before = closes(spark, root)
    late = spark.createDataFrame([(99, 2, D("10.00"), "completed", dt.datetime(2024, 2, 5))], PAYMENTS)
    late.withColumn("paid_month", F.lit("2024-02-01").cast("date")).write.mode("append").partitionBy("paid_month").parquet(f"{root}/payments.parquet")
    assert close_stored_months(t, root, dt.date(2024, 2, 1)) == 2
    after = closes(spark, root)
    assert after[0] == before[0] and [b[4] - a[4] for a, b in zip(before, after)] == [0, -10, -10]
