"""Payment requests followed until the provider answers.

Requests and callbacks are two streams that meet per declaration.  Open requests
and recent callbacks are kept as state, in groups of declarations, as a call of
the state function costs far more than a row; whichever side arrives first waits
for the other.  Once both streams have moved on, what no
later row can alter is forgotten, and requests left unanswered for the whole
window are written to an alert table.

A first query removes repeated deliveries and looks up each callback's
declaration, since copies of one callback may name different payments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from dutyworks.functions.dates import ntz_literal, seconds_between
from dutyworks.functions.text import trimmed
from dutyworks.plans import sql
from dutyworks.session import new_run_dir
from dutyworks.sources.tables import Tables, rows_with_keys
from dutyworks.streaming.callbacks import new_callbacks, payments_at_start
from dutyworks.streaming.io import BatchSink, is_missing, read_feed_stream, run_available

ANSWER_WINDOW = dt.timedelta(days=7)

#: Groups that declarations are dealt to; a started stream must keep their number.
GROUPS = 1024

CALLBACKS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("declaration_id", T.LongType()),
                          T.StructField("at", T.TimestampNTZType()), T.StructField("outcome", T.StringType())])
MATCHES = T.StructType([T.StructField("seq", T.LongType()), T.StructField("declaration_id", T.LongType()),
                        T.StructField("requested_at", T.TimestampNTZType()), T.StructField("callback_seq", T.LongType()),
                        T.StructField("answered_at", T.TimestampNTZType()), T.StructField("outcome", T.StringType()),
                        T.StructField("overdue", T.BooleanType())])


def event_clock(c: str) -> Column:
    """``clock``: the second of a time without zone, as watermarks need a zoned one."""
    return F.timestamp_seconds(seconds_between(ntz_literal(dt.datetime(1970, 1, 1)), c)).alias("clock")


def answer_matcher(window: dt.timedelta) -> Callable:
    """State function of one group of declarations; self-contained, as workers get it by value.

    Times are microseconds.  Yields a request when it is new, when its answer
    changes and, with ``overdue``, when its time is up without one."""
    span = window // dt.timedelta(microseconds=1)

    def match(key, frames, state):
        import json
        from bisect import bisect_left

        import pandas as pd

        held = json.loads(state.get[0]) if state.exists else {}  # requests and callbacks by declaration
        told, touched = [], set()
        for frame in frames:
            times = frame["at"].astype("datetime64[us]").astype("int64")
            for declaration, asked, seq, at, outcome in zip(frame["declaration"], frame["asked"], frame["seq"], times, frame["outcome"]):
                requests, callbacks = held.setdefault(declaration, [{}, {}])
                touched.add(declaration)
                if asked:
                    requests.setdefault(str(seq), [int(at), False])
                else:
                    callbacks[str(seq)] = [int(at), int(seq), outcome if isinstance(outcome, str) else None]
        for declaration in touched:
            requests, callbacks = held[declaration]
            ordered = sorted(callbacks.values(), key=lambda c: c[:2])
            for seq, known in requests.items():
                first = bisect_left(ordered, [known[0]], key=lambda c: c[:1])
                answer = ordered[first] if first < len(ordered) and ordered[first][0] < known[0] + span else None
                if known[1] is False or answer != known[1]:
                    known[1] = answer
                    told.append((int(seq), declaration, known[0], *((answer[1], answer[0], answer[2]) if answer else (None, None, None)), False))

        now, kept, waits = state.getCurrentWatermarkMs() * 1000, {}, []
        for declaration, (requests, callbacks) in held.items():
            for seq, (at, answer) in list(requests.items()):
                if now >= (answer[0] if answer else at + span):
                    del requests[seq]
                    if not answer:
                        told.append((int(seq), declaration, at, None, None, None, True))
            callbacks = {seq: c for seq, c in callbacks.items() if c[0] > now}
            if requests or callbacks:
                kept[declaration] = [requests, callbacks]
                waits += [answer[0] if answer else at + span for at, answer in requests.values()] + [c[0] for c in callbacks.values()]
        if kept:
            state.update((json.dumps(kept),))
            state.setTimeoutTimestamp(max(min(waits), now) // 1000 + 1)
        elif state.exists:
            state.remove()
        if told:
            seq, declaration, at, answered_by, answered, outcome, overdue = zip(*told)
            yield pd.DataFrame({
                "seq": seq, "declaration_id": pd.array([int(d) if d else None for d in declaration], "Int64"),
                "requested_at": pd.to_datetime(pd.Series(at), unit="us"),
                "callback_seq": pd.array(answered_by, "Int64"), "answered_at": pd.to_datetime(pd.Series(answered, dtype="Int64"), unit="us"),
                "outcome": pd.Series(outcome, dtype="object"), "overdue": overdue})

    return match


class AnswerStream:
    """Both queries and their tables under ``out_dir``; a new object on the same
    folder goes on where the last one stopped.

    Files of a feed must arrive in the order of their times, up to ``delay``.
    Alerts follow the slower feed; after a restart they wait until both feeds have
    brought something new."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str, requests_dir: str | None = None, callbacks_dir: str | None = None,
                 max_files_per_trigger: int | None = None, window: dt.timedelta = ANSWER_WINDOW, delay: str = "1 hour"):
        self.spark, self.t, self.out_dir = spark, Tables(spark, tables_dir), out_dir.rstrip("/")
        self.requests_dir, self.callbacks_dir, self.max_files = requests_dir, callbacks_dir, max_files_per_trigger
        self.window, self.delay = window, delay
        self.sink = BatchSink(spark, f"{self.out_dir}/sinks")

    def _name_callbacks(self) -> None:
        """Write each callback once, with the declaration of its payment."""
        paid = payments_at_start(self.spark, self.t, self.out_dir).select(F.col("id").alias("_pid"), "declaration_id")

        def name_batch(batch: DataFrame, batch_id: int) -> None:
            fresh = new_callbacks(batch, batch_id, self.sink)
            named = fresh.join(rows_with_keys(paid, "_pid", fresh.select("payment_id")), F.col("payment_id") == F.col("_pid"))
            self.sink.write("named_callbacks", named.select(
                "seq", "declaration_id", F.col("received_at").alias("at"), F.lower(trimmed("outcome")).alias("outcome")), batch_id)

        try:
            self.spark.read.schema(CALLBACKS).parquet(self.sink.path("named_callbacks"))
        except AnalysisException as error:
            if not is_missing(error):
                raise
            self.sink.write("named_callbacks", self.spark.createDataFrame([], CALLBACKS), -1)  # the next query needs the folder
        feed = read_feed_stream(self.spark, "payment_callbacks", self.t.root, self.callbacks_dir, self.max_files)
        run_available(feed.writeStream.foreachBatch(name_batch).option("checkpointLocation", f"{self.out_dir}/checkpoint_callbacks")
                      .trigger(availableNow=True).start())

    def _match(self) -> None:
        feed = read_feed_stream(self.spark, "payment_requests", self.t.root, self.requests_dir, self.max_files)
        requests = feed.select(F.lit(True).alias("asked"), "declaration_id", "seq", F.col("requested_at").alias("at"),
                               F.lit(None).cast("string").alias("outcome"), event_clock("requested_at")).withWatermark("clock", self.delay)
        reader = self.spark.readStream.schema(CALLBACKS)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files))
        callbacks = reader.parquet(f"{self.sink.path('named_callbacks')}/*").select(
            F.lit(False).alias("asked"), "declaration_id", "seq", "at", "outcome", event_clock("at")).withWatermark("clock", self.delay)
        rows = requests.unionByName(callbacks).select(
            "asked", "seq", "at", "outcome", "clock", F.coalesce(F.col("declaration_id").cast("string"), F.lit("")).alias("declaration"),
            F.pmod(F.hash("declaration_id"), F.lit(GROUPS)).alias("dealt_to"))
        matched = rows.groupBy("dealt_to").applyInPandasWithState(
            answer_matcher(self.window), MATCHES, "held string", "update", GroupStateTimeout.EventTimeTimeout)

        def save(batch: DataFrame, batch_id: int) -> None:
            self.sink.write("matches", batch, batch_id)  # read back, as a second pass would run the state again
            overdue = self.sink.read_batches("matches", MATCHES, [batch_id]).where("overdue")
            self.sink.write("unanswered_requests", overdue.select("seq", "declaration_id", "requested_at"), batch_id)

        run_available(matched.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{self.out_dir}/checkpoint_matches")
                      .trigger(availableNow=True).start())

    def run(self) -> "AnswerStream":
        """Work off what has arrived."""
        self._name_callbacks()
        self._match()
        return self

    def answers(self) -> DataFrame:
        """One row per request, with the answer known so far."""
        told = self.sink.read("matches", MATCHES, keep_batch=True).where("NOT overdue")
        columns = MATCHES.names[:-1]
        return told.groupBy("seq").agg(F.max_by(F.struct(*columns), "batch_id").alias("_last")).select("_last.*")

    def unanswered(self) -> DataFrame:
        """Requests whose window passed without an answer, each once."""
        return self.sink.read("unanswered_requests", T.StructType(MATCHES.fields[:3]))


def stream_payment_answers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The provider's first answer to each payment request within seven days."""
    return AnswerStream(spark, tables_dir, out_dir or new_run_dir(spark, "stream_payment_answers")).run().answers()


STREAM_PAYMENT_ANSWERS_SQL = "WITH " + sql.CALLBACKS_ONCE + r""",
a AS (SELECT c.*, p.declaration_id FROM c JOIN (SELECT DISTINCT id, declaration_id FROM payments) p ON p.id = c.payment_id),
m AS (SELECT r.seq, r.declaration_id, r.requested_at, a.seq AS callback_seq, a.received_at AS answered_at,
             lower(regexp_replace(a.outcome, '^\s+|\s+$', '', 'g')) AS outcome,
             row_number() OVER (PARTITION BY r.seq ORDER BY a.received_at, a.seq) AS rn
      FROM payment_requests r LEFT JOIN a ON a.declaration_id = r.declaration_id AND a.received_at >= r.requested_at
                                         AND a.received_at < r.requested_at + INTERVAL 7 DAY)
SELECT seq, declaration_id, requested_at, callback_seq, answered_at, outcome FROM m WHERE rn = 1"""
