"""Payment requests settled as a stream.

Each request is checked against the declarations as they stood when the
stream started (a snapshot written once at the first start, so restarts
see the same state) and priced from that snapshot.  A micro-batch looks up
only the declarations that it names: in the snapshot, and among those paid by
earlier batches, which the stream's own output lists.  The rest is the batch
job's decision, so stream and batch cannot drift apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyworks.functions.money import MONEY_TYPE
from dutyworks.operators.ids import id_base
from dutyworks.plans.common import DEFAULT_NOW
from dutyworks.plans.payments import PAYMENT_RESULT_COLUMNS, decide_payment_requests, priced_targets
from dutyworks.session import new_run_dir
from dutyworks.sources.tables import Tables, rows_with_keys
from dutyworks.streaming.io import BATCH_COL, BatchSink, fixed_table, params_table, read_feed_stream, run_available

PAID_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("status", T.StringType())])

RESULT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("declaration_id", T.LongType()),
    T.StructField("payment_id", T.LongType()), T.StructField("amount", MONEY_TYPE),
    T.StructField("status", T.StringType()), T.StructField("paid_at", T.TimestampNTZType()),
    T.StructField("rate_missing", T.BooleanType()), T.StructField("reason", T.StringType()),
])


class PaymentStream:
    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str, now: dt.datetime = DEFAULT_NOW,
                 feed_dir: str | None = None, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.out_dir = out_dir.rstrip("/")
        self.now = now
        self.feed_dir = feed_dir
        self.max_files = max_files_per_trigger
        self.sink = BatchSink(spark, f"{self.out_dir}/sinks")
        self.params = params_table(spark, self.out_dir, {
            "payment_id_base": lambda: id_base(self.t.raw("payments"))})
        self.targets = fixed_table(spark, self.out_dir, "declarations-at-start", lambda: priced_targets(self.t)
                                   .repartitionByRange("_decl_id").sortWithinPartitions("_decl_id"))

    def _process(self, requests: DataFrame, batch_id: int) -> None:
        asked = requests.select("declaration_id")
        paid = self.sink.read("paid_declarations", PAID_SCHEMA, keep_batch=True).where(F.col(BATCH_COL) < batch_id)
        decided = decide_payment_requests(
            requests, rows_with_keys(self.targets, "_decl_id", asked),
            rows_with_keys(paid, "id", asked).select(F.col("id").alias("declaration_id")),
            int(self.params["payment_id_base"]), self.now)
        self.sink.write("results", decided.select(*PAYMENT_RESULT_COLUMNS), batch_id)
        result = self.sink.read_batches("results", RESULT_SCHEMA, [batch_id])
        accepted = result.where(F.col("reason").isNull())
        self.sink.write("payments", accepted.select(
            F.col("payment_id").alias("id"), "declaration_id", "amount", "status", "paid_at"), batch_id)
        self.sink.write("paid_declarations", accepted.select(
            F.col("declaration_id").alias("id"), F.lit("paid").alias("status")), batch_id)
        self.sink.write("quarantine", result.where(F.col("reason").isNotNull())
                        .select("seq", "declaration_id", "reason"), batch_id)

    def run(self) -> "PaymentStream":
        requests = read_feed_stream(self.spark, "payment_requests", self.t.root, self.feed_dir, self.max_files)
        query = (requests.writeStream.foreachBatch(self._process)
                 .option("checkpointLocation", f"{self.out_dir}/checkpoint")
                 .trigger(availableNow=True).start())
        run_available(query)
        return self

    def results(self) -> DataFrame:
        return self.sink.read("results", RESULT_SCHEMA)


def stream_pay_declarations(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW,
                            out_dir: str | None = None, feed_dir: str | None = None) -> DataFrame:
    """Settle payment requests as they arrive, refusing a second payment
    for a declaration already paid in the stream."""
    job = PaymentStream(spark, tables_dir, out_dir or new_run_dir(spark, "stream_pay_declarations"), now,
                        feed_dir)
    return job.run().results()
