"""Plan shapes and laws: pushdown, pruning, no nested loops or Python in
the hot paths, the shuffled fallback of the as-of join, and invariants
that tie jobs together."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from dutyworks.plans import ledger, payments, reports
from tests.compare import rows, same_rows
from tests.conftest import data_path

SF = data_path("sf0.001")
ODD = data_path("odd")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_ledger_plan_has_no_nested_loops_or_python(spark):
    plan = plan_of(ledger.declaration_ledger(spark, SF))
    for bad in ("NestedLoopJoin", "CartesianProduct", "PythonUDF", "ArrowEvalPython", "BatchEvalPython"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan


def test_month_filter_reaches_the_scan(spark):
    plan = plan_of(reports.collected_last_month(spark, SF))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(paid_at), EqualTo(status,completed)" in plan
    assert "GreaterThanOrEqual(paid_at" in plan


def test_report_scans_only_needed_columns(spark):
    plan = plan_of(reports.top_countries(spark, SF))
    assert "ReadSchema: struct<id:bigint,product_id:bigint>" in plan


def test_shuffled_as_of_join_matches_broadcast(spark):
    want = rows(ledger.declaration_ledger(spark, ODD).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = ledger.declaration_ledger(spark, ODD)
        plan = plan_of(df)
        got = rows(df.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert got == want


def test_ledger_and_unrated_partition_the_declarations(spark):
    led = {r.id for r in ledger.declaration_ledger(spark, ODD).collect()}
    unrated = {r.id for r in ledger.unrated_declarations(spark, ODD).collect()}
    every = {r.id for r in spark.read.parquet(f"{ODD}/import_declarations.parquet").select("id").collect()}
    assert not led & unrated
    assert led | unrated == every


def test_rate_periods_never_overlap(spark):
    periods = ledger.rate_intervals(spark, ODD).collect()
    by_pair = {}
    for p in periods:
        by_pair.setdefault((p.country_id, p.category_id), []).append((p.effective_from, p.effective_to))
    for spans in by_pair.values():
        spans.sort()
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to == b_from
        assert spans[-1][1] is None


def test_mark_paid_is_idempotent(spark, tmp_path):
    first = payments.mark_paid_declarations(spark, ODD, out_dir=str(tmp_path / "a"))
    again = payments.mark_paid(first, spark.read.parquet(f"{ODD}/payments.parquet")
                               .where(F.col("status") == "completed").select("declaration_id"))
    ok, detail = same_rows(first.collect(), again.collect())
    assert ok, detail


def test_copies_collapse_before_any_shuffle(spark):
    plan = plan_of(ledger.declaration_ledger(spark, SF)).split("\n\n")[0].splitlines()
    shuffles = [i for i, line in enumerate(plan) if "Exchange" in line and "BroadcastExchange" not in line]
    # Under the shuffle nearest the fact scan (the first one listed) sits the map-side partial distinct.
    scan = next(i for i, line in enumerate(plan) if "Scan parquet" in line)
    nearest = max(i for i in shuffles if i < scan)
    assert "HashAggregate" in plan[nearest + 1] and nearest + 3 == scan


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_timestamp_literals_do_not_depend_on_the_session_zone(spark, zone):
    from dutyworks.plans import registry
    want = reports.collected_last_month(spark, ODD).collect()
    want_users = sorted(rows(registry.register_importers(spark, ODD).collect()), key=repr)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = reports.collected_last_month(spark, ODD).collect()
        got_users = sorted(rows(registry.register_importers(spark, ODD).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == want
    assert got_users == want_users
