"""Transfers between overpaid and open declarations, on made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from dutyworks.plans import transfers
from dutyworks.plans.common import tables
from dutyworks.sources.store import OutputStore
from tests.conftest import data_path
from tests.test_plans import plan_of

BALANCE = "id long, user_id long, status string, declaration_date date, balance decimal(38,2)"


def in_turn(rows):
    """Each excess fills the open amounts one after the other."""
    sides = defaultdict(lambda: ([], []))
    for i, user, _, day, balance in rows:
        if balance and user is not None:
            sides[user][balance < 0].append([day, i, abs(balance)])
    found = set()
    for user, (excess, owed) in sides.items():
        excess, owed = sorted(excess), sorted(owed)
        while excess and owed:
            amount = min(excess[0][2], owed[0][2])
            found.add((user, excess[0][1], owed[0][1], amount))
            for side in (excess, owed):
                side[0][2] -= amount
                if not side[0][2]:
                    side.pop(0)
    return found


def test_transfers_match_settling_in_turn(spark):
    rng, day = random.Random(5), dt.date(2025, 1, 1)
    # User 1 has most rows; others have one side only, equal amounts, or nothing to move.
    rows = [(i, 1, "submitted", day + dt.timedelta(days=rng.randint(0, 3)), D(rng.choice([-1, 1]) * rng.randint(1, 10 ** rng.randint(1, 7))) / 100)
            for i in range(1, 4001)]
    rows += [(5001, 2, "paid", day, D(5)), (5002, 2, "paid", day, D(7)), (5003, 3, "submitted", day, D(-5)), (5004, 4, "paid", day, D(0)),
             (5005, 5, "paid", day, D("0.01")), (5006, 5, "submitted", day, D("-0.01")), (5007, None, "paid", day, D(3)), (5008, None, "paid", day, D(-3))]
    got = transfers.find_transfers(spark.createDataFrame(rows, BALANCE)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == in_turn(rows)


def test_recorded_transfers_leave_nothing_to_move(spark, tmp_path):
    source, first = tables(spark, data_path("sf0.001")), f"{tmp_path}/first"
    moves = transfers.transfer_overpayments(spark, source, out_dir=first)
    assert not moves.isEmpty()
    after = source
    for name in ("payments", "import_declarations"):
        after = after.with_table(name, spark.read.parquet(f"{first}/{name}.parquet"))
    assert transfers.transfer_overpayments(spark, after, out_dir=f"{tmp_path}/second").isEmpty()
    before, now = ({r.id: r.status for r in t.declarations("status").collect()} for t in (source, after))
    settled = {r.id for r in spark.read.parquet(f"{first}/balances.parquet").where("balance < 0 and status = 'submitted'").collect()}
    settled &= {r.id for r in transfers.balances(after).where("balance = 0").collect()}
    assert settled and {i for i in before if before[i] != now[i]} == settled and {now[i] for i in settled} == {"paid"}


def test_stored_payments_are_written_without_a_shuffle(spark, tmp_path, monkeypatch):
    plans, write = {}, OutputStore.write

    def watched(store, name, df, **options):
        plans[name] = plan_of(df)
        return write(store, name, df, **options)

    monkeypatch.setattr(OutputStore, "write", watched)
    transfers.transfer_overpayments(spark, data_path("sf0.001"), out_dir=str(tmp_path))
    stored = plans["payments"].partition("Union")[2].partition("Scan parquet")[0]
    assert "LeftAnti" in stored and "Exchange" not in stored
