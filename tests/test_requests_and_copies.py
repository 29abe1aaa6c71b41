"""Payment requests and repeated rows, on small made-up rows."""

import datetime as dt
from decimal import Decimal as D

from dutyworks.plans import audits, payments
from tests.fixture import ROWS, write_tables


def test_each_requested_declaration_is_looked_up_once(spark):
    asked = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, 9), (5, 10), (6, None), (7, 11), (8, 11)], "seq long, declaration_id long")
    targets = spark.createDataFrame([(7, "submitted", D(1), False), (8, "paid", D(1), False), (9, "submitted", D(1), False), (11, "submitted", None, False)],
                                    "_decl_id long, _decl_status string, _amount decimal(12,2), _rate_missing boolean")
    taken = spark.createDataFrame([(9,)], "declaration_id long")
    decided = payments.decide_payment_requests(asked, targets, taken, 100, dt.datetime(2026, 1, 1), pending=True)
    assert {r.seq: r.reason or r.payment_id for r in decided.collect()} == {
        1: 101, 2: "already_pending", 3: "not_submitted", 4: "already_pending", 5: "not_found", 6: "not_found", 7: "amount_overflow", 8: "amount_overflow"}
    assert decided._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 3


def test_requests_are_settled_from_priced_declarations(spark, tmp_path):
    now = dt.datetime(2024, 3, 1)
    root = write_tables(spark, {"payment_requests": [(1, now, 2), (2, now, 2), (3, now, 1), (4, now, 99)]})
    settled = payments.pay_declarations(spark, root, now, str(tmp_path)).collect()
    assert {r.seq: r.reason or r.amount for r in settled} == {1: D("100.00"), 2: "not_submitted", 3: "not_submitted", 4: "not_found"}
    priced = spark.read.parquet(f"{tmp_path}/priced_declarations.parquet")
    assert sorted(r._decl_id for r in priced.collect()) == [1, 2]


def test_only_rows_with_repeated_ids_are_compared(spark, tmp_path):
    first, second = ROWS["import_declarations"][:2]
    rows = [*ROWS["import_declarations"], first, (second[0], 9, *second[2:])]
    root = write_tables(spark, {"import_declarations": rows})
    found = audits.duplicate_rows_report(spark, root, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [("import_declarations", 1, 2, True), ("import_declarations", 2, 2, False)]
    assert sorted(r._id for r in spark.read.parquet(f"{tmp_path}/import_declarations_repeated.parquet").collect()) == [1, 2]
