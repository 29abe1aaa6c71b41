"""Golden results on the hand-sized fixture, row order included."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dutyworks.plans import audits, ledger, listings, payments, registry, reports, tariffs
from tests.fixture import write_tables

AS_OF = dt.date(2024, 3, 15)
NOW = dt.datetime(2024, 3, 15, 12, 0)


@pytest.fixture(scope="module")
def fx(spark):
    return write_tables(spark)


def test_ledger_order_and_due(spark, fx):
    got = [(r.id, r.due) for r in ledger.declaration_ledger(spark, fx).collect()]
    assert got == [(8, D("3.00")), (7, D("8.00")), (6, D("0.00")), (3, D("0.13")), (2, D("100.00")),
                   (1, D("50.00"))]


def test_unrated_declarations(spark, fx):
    got = {(r.id, r.reason) for r in ledger.unrated_declarations(spark, fx).collect()}
    assert got == {(4, "before_first_rate"), (5, "no_rate_for_pair")}


def test_payable_are_rated_submissions(spark, fx):
    assert [r.id for r in ledger.payable_declarations(spark, fx).collect()] == [7, 2]


def test_rate_intervals_highest_id_wins_ties(spark, fx):
    got = ledger.rate_intervals(spark, fx).collect()
    assert len(got) == 5
    assert 2 not in {r.rate_id for r in got}
    pair11 = sorted((r.effective_from, r.effective_to, r.rate_id) for r in got
                    if (r.country_id, r.category_id) == (1, 1))
    assert pair11 == [(dt.date(2024, 1, 1), dt.date(2024, 2, 1), 1),
                      (dt.date(2024, 2, 1), dt.date(2025, 1, 1), 3),
                      (dt.date(2025, 1, 1), None, 6)]


def test_current_rates_exclude_future(spark, fx):
    got = {(r.country_id, r.category_id): r.rate_value for r in ledger.current_rates(spark, fx, AS_OF).collect()}
    assert got == {(1, 1): D("10.00"), (2, 2): D("12.50"), (3, 3): D("0.00")}


def test_listings(spark, fx):
    assert [r.id for r in listings.list_countries(spark, fx).collect()] == [1, 3, 2, 4]
    assert [r.id for r in listings.list_importers(spark, fx).collect()] == [1, 2]
    assert [r.hs_code for r in listings.list_products(spark, fx).collect()] == ["010203", None, "820210", "999000"]


def test_collected_last_month_edges(spark, fx):
    assert reports.collected_last_month(spark, fx, AS_OF).collect()[0][0] == D("50.12")
    empty = reports.collected_last_month(spark, fx, dt.date(2024, 1, 15)).collect()
    assert len(empty) == 1 and empty[0][0] is None


def test_top_countries_merge_names(spark, fx):
    got = [(r.country, r.declarations_count) for r in reports.top_countries(spark, fx).collect()]
    assert got == [("Northland", 5), ("Southland", 3)]


def test_avg_rate_by_category(spark, fx):
    got = [(r.category, r.avg_rate_percent) for r in reports.avg_rate_by_category(spark, fx).collect()]
    assert got == [("Cloth", D("12.50")), ("Tools", D("8.50"))]


def test_avg_rate_rounds_once(spark, tmp_path):
    # 5,000 rates of 1.01 and 5,001 of 1.00 in one category: the mean is
    # 1.004999..., so 1.00, although rounding to six places first gives 1.01.
    rates = [(i, 1, 1, D("1.01"), dt.date(2024, 1, 1)) for i in range(1, 5001)]
    rates += [(i, 1, 1, D("1.00"), dt.date(2024, 1, 1)) for i in range(5001, 10002)]
    root = write_tables(spark, {"tariff_rates": rates}, str(tmp_path / "t"))
    got = reports.avg_rate_by_category(spark, root).where(F.col("category") == "Tools").collect()
    assert got[0].avg_rate_percent == D("1.00")


def test_collections_cells_and_top(spark, fx):
    cells = {(r.month, r.category): r.collected for r in reports.collections_by_month_category(spark, fx).collect()}
    assert cells == {(dt.date(2024, 2, 1), "Tools"): D("50.00"), (dt.date(2024, 2, 1), "Cloth"): D("0.12"),
                     (dt.date(2024, 3, 1), "Tools"): D("3.00")}
    top = [(r.rank, r.category, r.collected) for r in reports.top_categories(spark, fx).collect()]
    assert top == [(1, "Tools", D("53.00")), (2, "Cloth", D("0.12"))]
    totals = reports.collections_totals(spark, fx).collect()
    assert {r.collected for r in totals if r.level == "all"} == {D("53.12")}


def test_reconcile_finds_float_drift(spark, fx):
    got = [(r.declaration_id, r.due, r.paid, r.finding) for r in audits.reconcile_payments(spark, fx).collect()]
    assert got == [(3, D("0.13"), D("0.12"), "underpaid")]


def test_register_importers_case_sensitive(spark, tmp_path):
    # Made-up signups: an existing email, then a case variant twice.
    reqs = [(1, NOW, "ana@example.com", "A"), (2, NOW, "Ana@example.com", "B"), (3, NOW, "Ana@example.com", "C")]
    root = write_tables(spark, {"signup_requests": reqs}, str(tmp_path / "t"))
    got = {r.seq: (r.id, r.reason) for r in registry.register_importers(spark, root).collect()}
    assert got == {1: (None, "email_taken"), 2: (5, None), 3: (None, "email_taken")}


def test_pay_declarations(spark, tmp_path):
    reqs = [(i + 1, NOW, d) for i, d in enumerate([2, 2, 5, 7, 4, 99])]
    root = write_tables(spark, {"payment_requests": reqs}, str(tmp_path / "t"))
    got = {r.seq: (r.amount, r.rate_missing, r.reason)
           for r in payments.pay_declarations(spark, root, NOW).collect()}
    assert got == {1: (D("100.00"), False, None), 2: (None, None, "not_submitted"),
                   3: (None, None, "not_submitted"), 4: (D("8.00"), False, None),
                   5: (D("0.00"), True, None), 6: (None, None, "not_found")}


def test_open_payments(spark, tmp_path):
    reqs = [(1, NOW, 2), (2, NOW, 7)]
    root = write_tables(spark, {"payment_requests": reqs}, str(tmp_path / "t"))
    got = {r.seq: (r.amount, r.status, r.reason) for r in payments.open_payments(spark, root).collect()}
    assert got == {1: (None, None, "already_pending"), 2: (D("8.00"), "pending", None)}


def test_apply_callbacks_and_idempotence(spark, tmp_path):
    cbs = [(1, 2, "completed", dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 2)),
           (2, 2, "failed", dt.datetime(2024, 3, 2, 1), dt.datetime(2024, 3, 2, 1)),
           (3, 5, " Completed", dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 2))]
    root = write_tables(spark, {"payment_callbacks": cbs}, str(tmp_path / "t"))
    out = str(tmp_path / "out")
    got = {r.seq: r.reason for r in payments.apply_payment_callbacks(spark, root, out_dir=out).collect()}
    assert got == {1: None, 2: "superseded", 3: "not_pending"}
    decl = {r.id: r.status for r in spark.read.parquet(f"{out}/import_declarations.parquet").collect()}
    assert decl[2] == "paid"
    pays = {r.id: (r.status, r.paid_at) for r in spark.read.parquet(f"{out}/payments.parquet").collect()}
    assert pays[2] == ("completed", dt.datetime(2024, 3, 2))
    # Applying the same callbacks to the updated tables changes nothing more.
    again = write_tables(spark, {"payment_callbacks": cbs,
                                 "payments": [tuple(r) for r in spark.read.parquet(f"{out}/payments.parquet").collect()],
                                 "import_declarations": [tuple(r) for r in spark.read.parquet(
                                     f"{out}/import_declarations.parquet").select(
                                     "id", "user_id", "product_id", "quantity", "unit_cost", "status",
                                     "declaration_date").collect()]},
                         str(tmp_path / "again"))
    second = {r.seq: r.reason for r in payments.apply_payment_callbacks(spark, again).collect()}
    assert second[1] == "not_pending"


def test_backfill_payments(spark, fx):
    got = {r.declaration_id: r.reason for r in payments.backfill_payments(spark, fx).collect()}
    assert got == {4: "no_rate"}


def test_backdated_rate_reprices_paid(spark, fx):
    got = {r.id: (r.due_before, r.due_after)
           for r in ledger.backdated_rate_impact(spark, fx, 1, 1, D("6.00"), dt.date(2024, 1, 20)).collect()}
    assert got[1] == (D("50.00"), D("60.00"))


def test_merge_feed(spark, tmp_path):
    measures = [(1, "Newland", "XA", "Tools", "Crate", "1", D("40.00"), 10, D("100.00")),
                (2, "Eland", "XE", "Toys", "Kite", "2", D("40.00"), 10, D("100.00")),
                (3, "Eland2", "XE", "Toys", "Kite", "2", D("40.00"), 10, D("100.00"))]
    root = write_tables(spark, {"tariff_measures": measures}, str(tmp_path / "t"))
    assert [(r.name, r.iso_code) for r in registry.merge_countries(spark, root).collect()] == [("Eland", "XE")]
    assert [r.name for r in registry.merge_categories(spark, root).collect()] == ["Toys"]


def test_load_tariff_measures_example(spark, tmp_path):
    # A new origin and category at 40.00%, 10 x 100.00: a payment of 400.00.
    measures = [(1, "Farland", "QF", "Frozen goods", "Ice crate", "0106", D("40.00"), 10, D("100.00"))]
    root = write_tables(spark, {"tariff_measures": measures}, str(tmp_path / "t"))
    out = str(tmp_path / "out")
    got = registry.load_tariff_measures(spark, root, dt.datetime(2026, 1, 1), out_dir=out).collect()
    assert len(got) == 1 and got[0].amount == D("400.00") and got[0].reason is None
    for name in ("countries", "product_categories", "products", "tariff_rates", "import_declarations", "payments"):
        assert spark.read.parquet(f"{out}/{name}.parquet").count() == 1


def test_measure_with_a_duty_too_large_to_pay(spark, tmp_path):
    measures = [(1, "Farland", "QF", "Frozen goods", "Ice crate", "0106", D("40.00"), 100, D("9999999999.99")),
                (2, "Farland", "QFX", "Frozen goods", "Ice crate", "0106", D("40.00"), 100, D("9999999999.99"))]
    root, out = write_tables(spark, {"tariff_measures": measures}, str(tmp_path / "t")), str(tmp_path / "out")
    large, bad = sorted(registry.load_tariff_measures(spark, root, dt.datetime(2026, 1, 1), out_dir=out).collect())
    assert large.country_id and large.category_id and tuple(large)[3:] == (None,) * 5 + ("amount_overflow",)
    assert tuple(bad)[1:] == (None,) * 7 + ("bad_iso_code",)
    count = lambda name: spark.read.parquet(f"{out}/{name}.parquet").count()
    assert [count(n) for n in ("countries", "product_categories", "quarantine")] == [1, 1, 2]
    assert [count(n) for n in ("products", "tariff_rates", "import_declarations", "payments")] == [0] * 4


def test_rate_schedule_grid(spark, fx):
    grid = {(r.country_id, r.category_id, r.month): r.rate_id
            for r in tariffs.rate_schedule_by_month(spark, fx).collect()}
    assert grid[(1, 1, dt.date(2024, 2, 1))] == 3
    assert grid[(1, 1, dt.date(2024, 1, 1))] == 1
    assert (2, 2, dt.date(2024, 1, 1)) not in grid
    assert grid[(2, 2, dt.date(2024, 2, 1))] == 4


def test_pay_with_legacy_rate_key(spark, tmp_path):
    # Declaration 2 priced with product 2's pair (12.50%), declaration 7
    # with no product 7 (0.00, rate missing).
    reqs = [(1, NOW, 2), (2, NOW, 7)]
    root = write_tables(spark, {"payment_requests": reqs}, str(tmp_path / "t"))
    got = {r.seq: (r.amount, r.rate_missing)
           for r in payments.pay_declarations(spark, root, NOW, rate_key="declaration_id").collect()}
    assert got == {1: (D("125.00"), False), 2: (D("0.00"), True)}
