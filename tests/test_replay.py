"""The set-based replay against a literal day-by-day walk.

The walk takes each day in turn: that day's accepted submissions become
payable, then its payment requests are decided in ``seq`` order against the
current statuses, then its applied 'completed' callbacks mark their
declarations paid.  Submission and callback outcomes come from the batch
jobs (tested on their own); the walk checks how the days interact."""

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from dutyworks.plans import replay
from dutyworks.plans.common import tables
from dutyworks.plans.payments import priced_targets
from tests.conftest import data_path


def walk(folder, created, callbacks, targets):
    reqs = duckdb.sql(f"SELECT seq, requested_at, declaration_id FROM '{folder}/payment_requests.parquet'").fetchall()
    status = {k: v[0] for k, v in targets.items() if k not in created}
    requests_on, callbacks_on = defaultdict(list), defaultdict(list)
    for seq, at, did in reqs:
        requests_on[at.date()].append((seq, did))
    for seq, day, did, why, outcome in callbacks:
        callbacks_on[day].append((seq, did, why, outcome))
    days = set(requests_on) | set(callbacks_on) | set(created.values())
    reasons = {}
    for day in sorted(days):
        for did, since in created.items():
            if since == day:
                status[did] = "submitted"
        for seq, did in sorted(requests_on[day]):
            if did not in status:
                reasons[seq] = "not_found"
            elif status[did] != "submitted":
                reasons[seq] = "not_submitted"
            elif targets[did][1] is None:
                reasons[seq] = "amount_overflow"
            else:
                reasons[seq] = None
                status[did] = "paid"
        for seq, did, why, outcome in sorted(callbacks_on[day]):
            if why is None and outcome == "completed":
                status[did] = "paid"
    return reasons


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_day_by_day_walk(spark, folder):
    t = tables(spark, data_path(folder))
    out = replay.replay_outcomes(t, dt.datetime(2026, 1, 1))
    accepted = out["submissions"].where("reason IS NULL").collect()
    created = {r.id: r.day for r in accepted}
    targets = {r._decl_id: (r._decl_status, r._amount) for r in priced_targets(t).collect()}
    for r in accepted:
        targets[r.id] = ("submitted", r.due)
    callbacks = [(r.seq, r.day, r.declaration_id, r.reason, r.outcome) for r in out["callbacks"].collect()]
    want = walk(data_path(folder), created, callbacks, targets)
    got = {r.seq: r.reason for r in out["payments"].collect()}
    assert got == want


def test_summary_adds_up(spark):
    folder = data_path("sf0.001")
    summary = replay.daily_settlement_replay(spark, folder).collect()
    n_req = duckdb.sql(f"SELECT count(*) FROM '{folder}/payment_requests.parquet'").fetchall()[0][0]
    n_sub = duckdb.sql(f"SELECT count(*) FROM '{folder}/declaration_requests.parquet'").fetchall()[0][0]
    assert sum(r.payments_accepted + r.payments_rejected for r in summary) == n_req
    assert sum(r.declarations_accepted + r.declarations_rejected for r in summary) == n_sub
    assert len({r.day for r in summary}) == len(summary)
