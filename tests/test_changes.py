"""Changes between two extracts, on small made-up rows."""

import pytest

from dutyworks.plans import changes as plan
from dutyworks.plans.changes import EXTRACT_TABLES, apply_changes, pass_on_changes, table_changes
from dutyworks.sources.tables import Tables, repeated_ids, rows_once
from tests.fixture import write_tables
from tests.test_plans import plan_of

SCHEMA = "id long, name string, hs_code string"


def test_changes_are_found_and_applied(spark):
    before = spark.createDataFrame([(1, "Hammer", None), (2, "Saw", "8202"), (3, "Café", "1"), (4, "Gone", None), (5, None, None), (5, None, None)], SCHEMA)
    after = spark.createDataFrame([(1, "Hammer", None), (2, "saw ", None), (3, "Cafe", "1"), (5, None, None), (6, None, "2"), (6, None, "2")], SCHEMA)
    changes = table_changes(before, after)
    assert {(r.id, r.change, tuple(r.changed_columns or ())) for r in changes.collect()} == {
        (2, "updated", ("hs_code", "name")), (3, "updated", ("name",)), (4, "deleted", ()), (6, "inserted", ())}
    assert changes.count() == 4
    once = apply_changes(before.distinct(), changes)
    for applied in (once, apply_changes(once, changes)):
        assert sorted(applied.collect(), key=str) == sorted(after.distinct().collect(), key=str)
    assert table_changes(after, after).isEmpty()


def test_every_table_is_brought_up_to_date(spark, tmp_path):
    before = Tables(spark, write_tables(spark))
    after = before.with_table("users", before.raw("users").where("id <> 3"))
    listed = pass_on_changes(before, after, str(tmp_path)).collect()
    assert [tuple(row) for row in listed] == [("users", 3, "deleted", None)]
    for name in EXTRACT_TABLES:
        assert table_changes(spark.read.parquet(f"{tmp_path}/{name}.parquet"), after.raw(name)).isEmpty()


def test_repeated_rows_count_once(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", "1"), (None, "c", None), (None, "c", None), (None, "d", None), (0, "e", None)], SCHEMA)
    assert sorted(rows_once(rows, repeated_ids(rows)).collect(), key=str) == sorted(rows.distinct().collect(), key=str)


@pytest.fixture
def large_tables(spark):
    """Joins as they are planned for tables too large to broadcast."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


def test_stored_rows_are_not_shuffled_again_to_update_them(spark, tmp_path, monkeypatch, large_tables):
    plans = []

    def watched(stored, changes):
        updated = apply_changes(stored, changes)
        plans.append(plan_of(updated))
        return updated

    monkeypatch.setattr(plan, "apply_changes", watched)
    before = Tables(spark, write_tables(spark))
    pass_on_changes(before, before.with_table("users", before.raw("users").where("id <> 3")), str(tmp_path))
    assert len(plans) == len(EXTRACT_TABLES)
    for text in plans:
        join, found, _ = text.partition("SortMergeJoin")[2].partition("InMemoryTableScan")
        assert found and "Exchange" not in join
