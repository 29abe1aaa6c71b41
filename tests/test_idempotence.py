"""Jobs that must change nothing when run again on their own output."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from dutyworks.plans import payments, registry
from tests.conftest import data_path

ODD = data_path("odd")


def tables_with(spark, replaced: dict) -> str:
    """A folder with the odd tables, some replaced by ``replaced`` frames."""
    root = tempfile.mkdtemp()
    for f in os.listdir(ODD):
        name = f[:-8]
        if f.endswith(".parquet") and name not in replaced:
            shutil.copy(os.path.join(ODD, f), os.path.join(root, f))
    for name, df in replaced.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_backfill_twice_creates_nothing(spark):
    out = tempfile.mkdtemp()
    payments.backfill_payments(spark, ODD, out_dir=out)
    both = spark.read.parquet(f"{ODD}/payments.parquet").unionByName(
        spark.read.parquet(f"{out}/payments.parquet"))
    again = payments.backfill_payments(spark, tables_with(spark, {"payments": both}))
    assert again.where(F.col("reason").isNull()).count() == 0


def test_merges_twice_insert_nothing(spark):
    countries = registry.merge_countries(spark, ODD)
    categories = registry.merge_categories(spark, ODD)
    root = tables_with(spark, {
        "countries": spark.read.parquet(f"{ODD}/countries.parquet").unionByName(countries),
        "product_categories": spark.read.parquet(f"{ODD}/product_categories.parquet").unionByName(categories)})
    assert registry.merge_countries(spark, root).count() == 0
    assert registry.merge_categories(spark, root).count() == 0


def test_callbacks_twice_apply_nothing(spark):
    out = tempfile.mkdtemp()
    payments.apply_payment_callbacks(spark, ODD, out_dir=out)
    root = tables_with(spark, {"payments": spark.read.parquet(f"{out}/payments.parquet"),
                               "import_declarations": spark.read.parquet(f"{out}/import_declarations.parquet")})
    again = payments.apply_payment_callbacks(spark, root)
    assert again.where(F.col("reason").isNull()).count() == 0
