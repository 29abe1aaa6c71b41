"""Loading an extract: what is refused, what is kept, and loading it again."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from dutyworks.plans.extracts import load_database_extract
from dutyworks.schemas import DOMAIN_TABLES
from tests.conftest import data_path
from tests.fixture import ROWS, T0, write_tables


def test_refusals_spread_along_references(spark):
    day = dt.date(2024, 2, 1)
    root = write_tables(spark, {
        "users": ROWS["users"] + [(10, "ana@example.com", "Again", "importer", T0), (11, "x" * 256, "Long", "importer", T0), (12, "x" * 256, None, "boss", T0),
                                  (4, "new@example.com", "Ash", "clerk", T0), (13, "new@example.com", "Ash", "importer", T0), (13, "new@example.com", "Ash", "importer", T0)],
        "countries": ROWS["countries"] + [(9, "Twin", "XA")],
        "products": ROWS["products"] + [(20, "From twin", None, 1, 9), (21, "Nowhere", None, 1, 77)],
        "import_declarations": ROWS["import_declarations"] + [
            (30, 1, 20, 1, D("1.00"), "paid", day), (31, 1, 999, 1, D("1.00"), "paid", day), (32, 10, 999, 1, D("1.00"), "paid", day),
            (33, 13, 1, 1, D("1.00"), "open", day)],
        "payments": ROWS["payments"] + [(40, 30, D("1.00"), "completed", None), (41, 33, D("1.00"), "completed", None), (42, 5, D("1.00"), "failed", None)],
    })
    out = tempfile.mkdtemp() + "/run"
    got = {tuple(r) for r in load_database_extract(spark, root, out).collect()}
    assert got == {
        ("users", 10, "not_unique"), ("users", 11, "too_long"), ("users", 12, "not_null"), ("users", 4, "not_in_enum"),
        ("countries", 9, "not_unique"), ("products", 20, "refused_reference"), ("products", 21, "unknown_reference"),
        ("import_declarations", 30, "refused_reference"), ("import_declarations", 31, "unknown_reference"),
        ("import_declarations", 32, "unknown_reference"), ("import_declarations", 33, "not_in_enum"),
        ("payments", 40, "refused_reference"), ("payments", 41, "refused_reference")}
    kept = spark.read.parquet(os.path.join(out, "users.parquet"))
    assert sorted(r.id for r in kept.collect()) == [1, 2, 3, 13]
    held = spark.read.parquet(os.path.join(out, "quarantine/users.parquet")).where("id = 12").first()
    assert held.role == "boss" and held.rule == "not_null"


def test_accepted_tables_load_again_without_refusals(spark):
    out = tempfile.mkdtemp() + "/run"
    first = load_database_extract(spark, data_path("odd"), out)
    assert first.count() > 0
    assert load_database_extract(spark, out).collect() == []
    for name in DOMAIN_TABLES:
        stored = spark.read.parquet(data_path(f"odd/{name}.parquet")).distinct().count()
        assert spark.read.parquet(f"{out}/{name}.parquet").count() + first.where(f"table_name = '{name}'").count() == stored
