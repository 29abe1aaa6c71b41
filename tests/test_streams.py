"""Streams: a feed split into files is processed over two runs (the second
a restart from the checkpoint after more files arrived); the final result
equals the batch job on the whole feed, with no row lost or repeated."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dutyworks.plans import payments
from dutyworks.streaming.answers import GROUPS, STREAM_PAYMENT_ANSWERS_SQL, AnswerStream
from dutyworks.streaming.callbacks import (STREAM_COLLECTIONS_BY_HOUR_SQL, STREAM_PAYMENT_CALLBACKS_SQL,
                                          CollectionsStream, stream_payment_callbacks)
from dutyworks.streaming.payments import PaymentStream
from tests.compare import duck, same_rows
from tests.conftest import data_path
from tests.fixture import write_tables

SF = data_path("sf0.001")


def split_feed(spark, name, order, parts=3):
    """Write feed ``name`` as ``parts`` files in arrival order; return the
    folder and the file frames."""
    df = spark.read.parquet(f"{SF}/{name}.parquet")
    n = df.count()
    ranked = df.withColumn("_r", F.row_number().over(Window.orderBy(*order)))
    bounds = [n * i // parts for i in range(parts + 1)]
    return [ranked.where((F.col("_r") > lo) & (F.col("_r") <= hi)).drop("_r")
            for lo, hi in zip(bounds, bounds[1:])]


def run_twice(make_job, frames, feed):
    for i, frame in enumerate(frames[:2]):
        frame.coalesce(1).write.parquet(os.path.join(feed, f"part{i}"))
    make_job().run()
    frames[2].coalesce(1).write.parquet(os.path.join(feed, "part2"))
    return make_job().run()


def test_payment_stream_restart(spark):
    feed, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    frames = split_feed(spark, "payment_requests", ["seq"])
    job = run_twice(lambda: PaymentStream(spark, SF, out, feed_dir=f"{feed}/*", max_files_per_trigger=1),
                    frames, feed)
    ok, detail = same_rows(job.results().collect(), duck(SF).execute(payments.PAY_DECLARATIONS_SQL).fetchall())
    assert ok, detail


def test_collections_stream_restart(spark):
    feed, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    frames = split_feed(spark, "payment_callbacks", ["received_at", "seq"])
    job = run_twice(lambda: CollectionsStream(spark, SF, out, feed_dir=f"{feed}/*", max_files_per_trigger=1),
                    frames, feed)
    ok, detail = same_rows(job.collections_by_hour().collect(),
                           duck(SF).execute(STREAM_COLLECTIONS_BY_HOUR_SQL).fetchall())
    assert ok, detail


def test_callback_log_restart(spark):
    feed, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    frames = split_feed(spark, "payment_callbacks", ["received_at", "seq"])
    for i, frame in enumerate(frames[:2]):
        frame.coalesce(1).write.parquet(os.path.join(feed, f"part{i}"))
    stream_payment_callbacks(spark, SF, out_dir=out, feed_dir=f"{feed}/*", max_files_per_trigger=1)
    frames[2].coalesce(1).write.parquet(os.path.join(feed, "part2"))
    log = stream_payment_callbacks(spark, SF, out_dir=out, feed_dir=f"{feed}/*", max_files_per_trigger=1)
    ok, detail = same_rows(log.collect(), duck(SF).execute(STREAM_PAYMENT_CALLBACKS_SQL).fetchall())
    assert ok, detail


def test_callbacks_of_one_moment_are_not_late_by_each_other(spark, tmp_path):
    from dutyworks.schemas import PAYMENT_CALLBACKS
    at = dt.datetime(2025, 3, 9, 12)
    paid = spark.read.parquet(f"{SF}/payments.parquet").first().id
    rows = [(1, at - dt.timedelta(minutes=5), at - dt.timedelta(hours=3)),
            (2, at, at), (3, at, at - dt.timedelta(hours=2)),
            (4, at + dt.timedelta(seconds=1), at - dt.timedelta(hours=2))]
    made = [{"seq": seq, "payment_id": paid, "outcome": "completed", "ts": ts, "received_at": received}
            for seq, received, ts in rows]
    for name, cuts in {"one": [4], "two": [2, 4], "four": [1, 2, 3, 4]}.items():
        feed, start = tmp_path / f"feed-{name}", 0
        for cut in cuts:
            (spark.createDataFrame([tuple(row[f] for f in PAYMENT_CALLBACKS.names) for row in made[start:cut]], PAYMENT_CALLBACKS)
             .coalesce(1).write.parquet(f"{feed}/part{start}"))
            start = cut
            job = CollectionsStream(spark, SF, str(tmp_path / f"out-{name}"), feed_dir=f"{feed}/*").run()
        assert [row.seq for row in job.late().collect()] == [4]
        assert sum(row.callbacks for row in job.collections_by_hour().collect()) == 3


def _answers_in_order(spark, callbacks_first):
    """Feeds that arrive file by file over five runs, one side ahead of the other."""
    feeds, out = {name: tempfile.mkdtemp() for name in ("payment_requests", "payment_callbacks")}, tempfile.mkdtemp()
    parts = {"payment_requests": split_feed(spark, "payment_requests", ["requested_at", "seq"]),
             "payment_callbacks": split_feed(spark, "payment_callbacks", ["received_at", "seq"])}
    ahead, behind = sorted(feeds, reverse=not callbacks_first)
    for name in feeds:  # an empty file, so that both folders exist
        parts[name][0].limit(0).coalesce(1).write.parquet(os.path.join(feeds[name], "start"))
    alerts = []
    for step in range(5):
        for name, steps in ((ahead, (0, 1, 4)), (behind, (2, 3, 4))):
            if step in steps:
                parts[name][steps.index(step)].coalesce(1).write.parquet(os.path.join(feeds[name], f"part{step}"))
        job = AnswerStream(spark, SF, out, f"{feeds['payment_requests']}/*", f"{feeds['payment_callbacks']}/*", max_files_per_trigger=1)
        job.run()
        alerts.append(job.unanswered().count())
    return job, alerts


@pytest.mark.parametrize("callbacks_first", [True, False])
def test_answers_do_not_depend_on_the_reading_order(spark, callbacks_first):
    job, alerts = _answers_in_order(spark, callbacks_first)
    want = duck(SF).execute(STREAM_PAYMENT_ANSWERS_SQL).fetchall()
    ok, detail = same_rows(job.answers().collect(), want)
    assert ok, detail
    # Alerts: every request unanswered for seven days when the slower feed ended, less its delay, once each.
    ends = [duck(SF).execute(f"SELECT max({c}) FROM {t}").fetchone()[0] for t, c in
            (("payment_requests", "requested_at"), ("payment_callbacks", "received_at"))]
    clock = min(ends).replace(microsecond=0) - dt.timedelta(hours=1)
    due = sorted(r[0] for r in want if r[3] is None and r[2] + dt.timedelta(days=7) <= clock)
    assert sorted(r.seq for r in job.unanswered().collect()) == due and due
    assert alerts == sorted(alerts) and alerts[1] == 0  # nothing is overdue while one feed has not begun


def test_declarations_share_state(spark, tmp_path):
    day, n = dt.datetime(2025, 1, 1), 3 * GROUPS  # made-up requests, each for another declaration
    root = write_tables(spark, {"payment_requests": [(i, day, i) for i in range(1, n + 1)], "payment_callbacks": [(1, 2, "completed", day, day)]})
    job = AnswerStream(spark, root, str(tmp_path)).run()
    assert {r.seq: r.callback_seq for r in job.answers().collect()} == {i: 1 if i == 2 else None for i in range(1, n + 1)}
    held = spark.read.format("statestore").load(f"{tmp_path}/checkpoint_matches")
    assert 0 < held.count() <= GROUPS
