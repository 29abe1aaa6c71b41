"""Medians and undervalued declarations, and merging repeated products."""

import random
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from dutyworks.operators.medians import lower_medians
from dutyworks.plans.ledger import declaration_ledger
from dutyworks.plans.merging import merge_duplicate_products
from dutyworks.sources.tables import Tables
from tests.conftest import data_path
from tests.fixture import ROWS, write_tables


def test_lower_medians(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice([1, 1, 1, 2, 3, 4]), rnd.choice([rnd.randrange(10 ** 12), rnd.randrange(100), 5 * 10 ** 7, -rnd.randrange(10 ** 9)])) for _ in range(6000)]
    rows += [(7, 3), (8, 1), (8, 2), (9, None), (None, 4)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None and key is not None:
            groups[key].append(value)
    got = lower_medians(spark.createDataFrame(rows, "k long, v long"), ["k"], "v").collect()
    assert {r.k: r.median for r in got} == {k: sorted(v)[(len(v) - 1) // 2] for k, v in groups.items()} and len(got) == len(groups)


def test_no_group_is_gathered(spark):
    """Windows only see counts per digit, which partial sums came before."""
    df = spark.range(1000).select(F.lit(1).alias("k"), F.col("id").alias("v"))
    plan = lower_medians(df, ["k"], "v")._jdf.queryExecution().optimizedPlan().toString()
    before_windows = [part.strip().splitlines()[1] for part in plan.split("Window [")[1:]]
    assert before_windows and all("Aggregate" in line for line in before_windows)


def test_merged_products(spark):
    root = write_tables(spark, {"products": ROWS["products"] + [
        (10, "\tHammer ", " 010203", 1, 1), (11, "hammer", "010203", 1, 1), (12, "Hammer", None, 1, 1), (13, "Scarf ", None, 2, 2), (14, "Scarf", "", 2, 2),
        (15, " ", None, 1, 1), (16, " ", None, 1, 1)],
        "import_declarations": ROWS["import_declarations"] + [(50, 1, 10, *ROWS["import_declarations"][0][3:])] * 2})
    out = tempfile.mkdtemp() + "/run"
    assert {tuple(r) for r in merge_duplicate_products(spark, root, out).collect()} == {(10, 1, 1), (13, 2, 0)}
    moved = {r.id: r.product_id for r in spark.read.parquet(f"{out}/import_declarations.parquet").collect()}
    assert moved == {r[0]: r[2] for r in ROWS["import_declarations"]} | {50: 1}


def test_merging_keeps_the_ledger_and_runs_once(spark):
    t, out = Tables(spark, data_path("sf0.01")), tempfile.mkdtemp() + "/run"
    assert merge_duplicate_products(spark, t, out).count() > 0
    after = t
    for name in ("products", "import_declarations"):
        after = after.with_table(name, spark.read.parquet(f"{out}/{name}.parquet"))
    before, now = ({(r.id, r.due) for r in declaration_ledger(spark, x).select("id", "due").collect()} for x in (t, after))
    assert before == now
    assert merge_duplicate_products(spark, after).collect() == []
