"""Provider callbacks as a stream.

Redeliveries (rows sharing a ``seq``) count once.  Within a micro-batch the
earliest copy is kept whole; callbacks that an earlier batch already had are
left out by comparing with those received within the last ``REDELIVERY``, so the
work of a batch does not grow with the age of the stream.  What a batch accepts,
and which batches are still recent, is written beside its output: a restart
repeats a batch from the same state.  The raw feed is also kept in full by a
second query, so a batch callback job can apply late callbacks.

The live collections view needs an exact rule for lateness: a callback is
late when its outcome time is more than an hour older than the latest
outcome time among callbacks received strictly before it.  The running
maximum is computed per micro-batch in blocks (per-minute prefix maxima and
a scan over the block maxima), so no single task orders a whole batch.  Each
batch leaves two rows for the next: the latest outcome time at the newest
arrival time so far, and the latest before that.  Callbacks received at one moment
are thus never late by each other, however a feed is cut into batches, as long
as batches arrive in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyworks.functions.dates import clock_start, ntz_literal
from dutyworks.functions.text import trimmed
from dutyworks.plans import sql
from dutyworks.plans.audits import COLLECTED_TYPE, distinct_callbacks
from dutyworks.schemas import PAYMENT_CALLBACKS
from dutyworks.session import new_run_dir
from dutyworks.sources.tables import Tables, rows_with_keys
from dutyworks.streaming.io import BatchSink, fixed_table, read_feed_stream, run_available, sum_partials

LOG_COLUMNS = ["seq", "payment_id", "declaration_id", "outcome", "ts"]

#: How long after its first delivery a callback may be delivered again.
REDELIVERY = dt.timedelta(days=2)

RECENT_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("newest", T.TimestampNTZType())])
ARRIVAL_SCHEMA = T.StructType([T.StructField("received_at", T.TimestampNTZType()),
                               T.StructField("ts", T.TimestampNTZType())])


def payments_at_start(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Distinct payments (id, declaration_id, amount) as at the first start."""
    return fixed_table(spark, root, "payments-at-start", lambda: t.payments_once().select("id", "declaration_id", "amount"))


def new_callbacks(batch: DataFrame, batch_id: int, sink: BatchSink,
                  redelivery: dt.timedelta = REDELIVERY) -> DataFrame:
    """The first copy of each callback of a micro-batch that no earlier batch
    had.  Also written to ``sink``, as later batches compare with it."""
    fresh = distinct_callbacks(batch)
    recent = sink.read_batches("recent_batches", RECENT_SCHEMA, [batch_id - 1]).collect() if batch_id else []
    if recent:
        seen = sink.read_batches("new_callbacks", PAYMENT_CALLBACKS, [r.batch for r in recent])
        fresh = fresh.join(seen.select("seq"), "seq", "left_anti")
    sink.write("new_callbacks", fresh.select(*PAYMENT_CALLBACKS.names), batch_id)
    fresh = sink.read_batches("new_callbacks", PAYMENT_CALLBACKS, [batch_id])
    newest = fresh.agg(F.max("received_at")).first()[0]
    if newest is not None:
        recent = [(r.batch, r.newest) for r in recent if r.newest >= newest - redelivery] + [(batch_id, newest)]
    sink.write("recent_batches", sink.spark.createDataFrame(recent, RECENT_SCHEMA).coalesce(1), batch_id)
    return fresh


def stream_payment_callbacks(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             feed_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log callbacks once per ``seq`` with their payment's declaration; keep
    the raw feed alongside.  Returns the log."""
    out = (out_dir or new_run_dir(spark, "stream_payment_callbacks")).rstrip("/")
    t = Tables(spark, tables_dir)
    payments = payments_at_start(spark, t, out).select(
        F.col("id").alias("_pay_id"), "declaration_id")
    sink = BatchSink(spark, f"{out}/sinks")
    raw = read_feed_stream(spark, "payment_callbacks", tables_dir, feed_dir, max_files_per_trigger)
    keep_raw = (raw.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint_raw")
                .trigger(availableNow=True).start(f"{out}/raw_callbacks.parquet"))

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_callbacks(batch, batch_id, sink)
        named = rows_with_keys(payments, "_pay_id", fresh.select("payment_id"))
        logged = fresh.join(named, fresh.payment_id == named._pay_id, "left").select(*LOG_COLUMNS)
        sink.write("callback_log", logged, batch_id)

    log = (raw.writeStream.foreachBatch(log_batch)
           .option("checkpointLocation", f"{out}/checkpoint_log").trigger(availableNow=True).start())
    run_available(keep_raw)
    run_available(log)
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("payment_id", T.LongType()),
                           T.StructField("declaration_id", T.LongType()),
                           T.StructField("outcome", T.StringType()), T.StructField("ts", T.TimestampNTZType())])
    return sink.read("callback_log", schema)


def exact_lateness(batch: DataFrame, earlier_batches: DataFrame) -> DataFrame:
    """Add ``_latest_before``: the latest ``ts`` among callbacks received
    strictly before each row, in this batch or in ``earlier_batches``
    (received_at, ts)."""
    known = batch.select("received_at", "ts").unionByName(earlier_batches)
    per_time = known.groupBy("received_at").agg(F.max("ts").alias("_tmax")).withColumn(
        "_block", clock_start("received_at", "minute"))
    in_block = Window.partitionBy("_block").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    per_time = per_time.withColumn("_prev_in_block", F.max("_tmax").over(in_block))
    blocks = per_time.groupBy("_block").agg(F.max("_tmax").alias("_bmax"))
    # One row per minute block of the micro-batch.
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prev_blocks", F.max("_bmax").over(earlier))
    latest = per_time.join(blocks.select("_block", "_prev_blocks"), "_block").select(
        "received_at", F.greatest("_prev_in_block", "_prev_blocks").alias("_latest_before"))
    return batch.join(latest, "received_at")


class CollectionsStream:
    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str, feed_dir: str | None = None,
                 max_files_per_trigger: int | None = None, limit: str = "1 hour"):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.out_dir = out_dir.rstrip("/")
        self.feed_dir = feed_dir
        self.max_files = max_files_per_trigger
        self.limit = limit
        self.sink = BatchSink(spark, f"{self.out_dir}/sinks")
        self.payments = payments_at_start(spark, self.t, self.out_dir)

    def _process(self, raw: DataFrame, batch_id: int) -> None:
        batch = new_callbacks(raw, batch_id, self.sink)
        earlier = (self.sink.read_batches("newest_arrivals", ARRIVAL_SCHEMA, [batch_id - 1]) if batch_id
                   else self.spark.createDataFrame([], ARRIVAL_SCHEMA))
        marked = exact_lateness(batch, earlier).withColumn(
            "_late", F.coalesce(F.col("ts") < F.col("_latest_before") - F.expr(f"INTERVAL {self.limit}"), F.lit(False)))
        self.sink.write("late_callbacks", marked.where("_late").select(*PAYMENT_CALLBACKS.names), batch_id)
        counted = marked.where(~F.col("_late") & (F.lower(trimmed("outcome")) == "completed"))
        named = rows_with_keys(self.payments.select(F.col("id").alias("_pid"), "amount"), "_pid",
                               batch.select("payment_id"))
        hits = counted.join(named, counted.payment_id == named._pid)
        self.sink.write("collections_by_hour", hits.groupBy(clock_start("ts").alias("hour")).agg(
            F.count("*").alias("callbacks"), F.sum("amount").alias("collected")), batch_id)

        known = batch.select("received_at", "ts").unionByName(earlier).where("received_at is not null")
        newest = known.agg(F.max("received_at")).first()[0]
        if newest is not None:
            known = known.groupBy(F.col("received_at") == ntz_literal(newest)).agg(
                F.max("received_at").alias("received_at"), F.max("ts").alias("ts")).select("received_at", "ts")
        self.sink.write("newest_arrivals", known, batch_id)

    def run(self) -> "CollectionsStream":
        raw = read_feed_stream(self.spark, "payment_callbacks", self.t.root, self.feed_dir, self.max_files)
        query = (raw.writeStream.foreachBatch(self._process)
                 .option("checkpointLocation", f"{self.out_dir}/checkpoint")
                 .trigger(availableNow=True).start())
        run_available(query)
        return self

    def collections_by_hour(self) -> DataFrame:
        schema = T.StructType([T.StructField("hour", T.TimestampNTZType()),
                               T.StructField("callbacks", T.LongType()),
                               T.StructField("collected", COLLECTED_TYPE)])
        return sum_partials(self.sink.read("collections_by_hour", schema), ["hour"],
                            {"callbacks": T.LongType(), "collected": COLLECTED_TYPE})

    def late(self) -> DataFrame:
        return self.sink.read("late_callbacks", PAYMENT_CALLBACKS)


def stream_collections_by_hour(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               feed_dir: str | None = None) -> DataFrame:
    """Duty confirmed by provider callbacks per hour, late callbacks
    excluded (and written to a side table)."""
    job = CollectionsStream(spark, tables_dir, out_dir or new_run_dir(spark, "stream_collections_by_hour"),
                            feed_dir)
    return job.run().collections_by_hour()


# Reference SQL for a run in which no callback is dropped as late by the
# watermark (e.g. the whole feed in one micro-batch).
STREAM_PAYMENT_CALLBACKS_SQL = "WITH " + sql.CALLBACKS_ONCE + """,
p AS (SELECT DISTINCT id, declaration_id FROM payments)
SELECT c.seq, c.payment_id, p.declaration_id, c.outcome, c.ts FROM c LEFT JOIN p ON p.id = c.payment_id"""

STREAM_COLLECTIONS_BY_HOUR_SQL = "WITH " + sql.CALLBACKS_ONCE + r""",
t AS (SELECT received_at, max(ts) AS tmax FROM c GROUP BY 1),
m AS (SELECT received_at, max(tmax) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS latest_before FROM t),
k AS (SELECT c.* FROM c JOIN m USING (received_at)
      WHERE NOT coalesce(c.ts < m.latest_before - INTERVAL 1 HOUR, false)
        AND lower(regexp_replace(c.outcome, '^\s+|\s+$', '', 'g')) = 'completed'),
p AS (SELECT DISTINCT id, amount FROM payments)
SELECT CAST(date_trunc('hour', k.ts) AS TIMESTAMP) AS hour, count(*) AS callbacks,
       CAST(sum(p.amount) AS DECIMAL(22,2)) AS collected
FROM k JOIN p ON p.id = k.payment_id GROUP BY 1"""
