"""Monthly books: duty assessed, duty collected and the balance carried forward.

Declarations and payments are stored by month.  A month is closed from its own
folders and the close before it; nothing older is read again.  Closes are only
ever added: if new rows change one, its newer version counts from then on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyworks.functions.money import TOTAL_TYPE, total
from dutyworks.operators.ledger import priced
from dutyworks.plans import sql
from dutyworks.plans.common import tables
from dutyworks.plans.storage import read_store, store_partitioned_tables
from dutyworks.schemas import IMPORT_DECLARATIONS, PAYMENTS
from dutyworks.session import new_run_dir
from dutyworks.sources.store import OutputStore
from dutyworks.sources.tables import Tables
from dutyworks.streaming.io import is_missing

CLOSE_COLUMNS = ["month", "opening", "assessed", "collected", "closing"]
CLOSES = T.StructType([T.StructField("month", T.DateType()), *(T.StructField(c, TOTAL_TYPE) for c in CLOSE_COLUMNS[1:]),
                       T.StructField("version", T.IntegerType())])


def month_movements(t: Tables, declarations: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows (month, assessed, collected) of stored declarations and payments."""
    filed = declarations.where(F.col("status") != "draft").distinct()
    assessed = priced(t, filed).groupBy(F.col("declaration_month").alias("month")).agg(total("due").alias("assessed"))
    paid = payments.where((F.col("status") == "completed") & F.col("paid_month").isNotNull()).distinct()
    collected = paid.groupBy(F.col("paid_month").alias("month")).agg(total("amount").alias("collected"))
    zero = F.lit(0).cast(TOTAL_TYPE)
    return assessed.join(collected, "month", "full_outer").select(
        "month", F.coalesce("assessed", zero).alias("assessed"), F.coalesce("collected", zero).alias("collected"))


def read_closes(spark: SparkSession, root: str) -> DataFrame:
    """The newest close of each month (none before the first)."""
    try:
        stored = spark.read.schema(CLOSES).parquet(OutputStore(spark, root).path("closes"))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        stored = spark.createDataFrame([], CLOSES)
    newest = F.max_by(F.struct(*CLOSE_COLUMNS, "version"), "version").alias("_close")
    return stored.groupBy("month").agg(newest).select("_close.*")


def close_stored_months(t: Tables, root: str, first: dt.date | None = None, last: dt.date | None = None) -> int:
    """Close the months from ``first`` to ``last`` (all without them) of the store
    at ``root``; return how many closes are new or changed.

    Months are closed in order.  After new rows in an old month, close it and all
    later ones again, as their balances follow from it."""
    spark, store = t.spark, OutputStore(t.spark, root)

    def months(name: str, schema: T.StructType, column: str) -> DataFrame:
        rows = read_store(spark, store.path(name), schema, column)
        rows = rows.where(F.col(column) >= F.lit(first)) if first else rows
        return rows.where(F.col(column) <= F.lit(last)) if last else rows

    moved = month_movements(t, months("import_declarations", IMPORT_DECLARATIONS, "declaration_month"),
                            months("payments", PAYMENTS, "paid_month"))
    known = read_closes(spark, root)
    before = known.where(F.col("month") < F.lit(first)).agg(F.max_by("closing", "month")).first()[0] if first else None
    # One row per calendar month, so a single task can carry the balance.
    upto = F.sum(F.col("assessed") - F.col("collected")).over(Window.orderBy("month"))
    closing = (F.lit(before or 0).cast(TOTAL_TYPE) + upto).cast(TOTAL_TYPE)
    closes = moved.withColumn("closing", closing).withColumn(
        "opening", (F.col("closing") - F.col("assessed") + F.col("collected")).cast(TOTAL_TYPE)).select(*CLOSE_COLUMNS)
    old = known.select(F.col("month").alias("_month"), F.struct(*CLOSE_COLUMNS).alias("_old"), F.col("version").alias("_version"))
    changed = closes.join(old, closes.month == old._month, "left").where(~F.struct(*CLOSE_COLUMNS).eqNullSafe(F.col("_old")))
    rows = changed.select(*CLOSE_COLUMNS, (F.coalesce("_version", F.lit(0)) + 1).alias("version")).collect()  # a row per month
    if rows:
        store.append("closes", spark.createDataFrame(rows, CLOSES).coalesce(1))
    return len(rows)


def close_months(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store declarations and payments by month, close every month and return
    the closes.  Later runs add rows to that store and call
    :func:`close_stored_months`."""
    t = tables(spark, tables_dir)
    root = out_dir or new_run_dir(spark, "close_months")
    store_partitioned_tables(spark, t, root)
    close_stored_months(t, root)
    return read_closes(spark, root).select(*CLOSE_COLUMNS)


CLOSE_MONTHS_SQL = "WITH " + sql.DECL + "," + sql.DECL_RATE + "," + sql.PAY + """,
moved AS (
  SELECT CAST(date_trunc('month', d.declaration_date) AS DATE) AS month,
         """ + sql.due_sql("d.quantity", "d.unit_cost", "r.rate_value") + """ AS assessed, 0.00 AS collected
  FROM decl d JOIN decl_rate r ON r.decl_id = d.id WHERE d.status <> 'draft'
  UNION ALL
  SELECT CAST(date_trunc('month', paid_at) AS DATE), 0.00, amount FROM pay WHERE status = 'completed' AND paid_at IS NOT NULL),
s AS (SELECT month, CAST(sum(assessed) AS DECIMAL(38,2)) AS assessed, CAST(sum(collected) AS DECIMAL(38,2)) AS collected
      FROM moved GROUP BY 1),
b AS (SELECT *, CAST(sum(assessed - collected) OVER (ORDER BY month) AS DECIMAL(38,2)) AS closing FROM s)
SELECT month, CAST(closing - assessed + collected AS DECIMAL(38,2)) AS opening, assessed, collected, closing FROM b"""
