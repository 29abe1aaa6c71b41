"""A hand-sized set of tables with the edge cases the jobs must get right.

All names, emails and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import SparkSession

from dutyworks.schemas import ALL_TABLES

T0 = dt.datetime(2024, 1, 1)

ROWS = {
    "users": [
        (1, "ana@example.com", "Alder", "importer", T0),
        (2, "ben@example.com", "Birch", "importer", T0),
        (3, "ops@example.com", "Office", "admin", T0),
    ],
    "countries": [(1, "Northland", "XA"), (2, "Southland", "XB"), (3, "Northland", "XC"), (4, "eastmark", "XD")],
    "product_categories": [(1, "Tools"), (2, "Cloth"), (3, "Tools"), (4, "Unrated")],
    "products": [(1, "Hammer", "010203", 1, 1), (2, "Scarf", None, 2, 2), (3, "Saw", "820210", 3, 3),
                 (4, "Oddity", "999000", 4, 2)],
    "tariff_rates": [
        (1, 1, 1, D("5.00"), dt.date(2024, 1, 1)),
        (2, 1, 1, D("7.50"), dt.date(2024, 2, 1)),
        (3, 1, 1, D("10.00"), dt.date(2024, 2, 1)),
        (4, 2, 2, D("12.50"), dt.date(2024, 1, 15)),
        (5, 3, 3, D("0.00"), dt.date(2024, 1, 1)),
        (6, 1, 1, D("20.00"), dt.date(2025, 1, 1)),
    ],
    "import_declarations": [
        (1, 1, 1, 10, D("100.00"), "paid", dt.date(2024, 1, 31)),
        (2, 1, 1, 10, D("100.00"), "submitted", dt.date(2024, 2, 1)),
        (3, 2, 2, 1, D("1.00"), "paid", dt.date(2024, 2, 10)),
        (4, 2, 2, 2, D("50.00"), "submitted", dt.date(2024, 1, 14)),
        (5, 1, 4, 3, D("10.00"), "draft", dt.date(2024, 2, 10)),
        (6, 2, 3, 4, D("25.00"), "paid", dt.date(2024, 2, 10)),
        (7, 1, 1, 2, D("40.00"), "submitted", dt.date(2024, 2, 20)),
        (8, 2, 1, 1, D("30.00"), "paid", dt.date(2024, 2, 25)),
    ],
    "payments": [
        (1, 1, D("50.00"), "completed", dt.datetime(2024, 2, 1)),
        (2, 2, D("100.00"), "pending", None),
        (3, 3, D("0.12"), "completed", dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
        (4, 6, D("0.00"), "completed", None),
        (5, 7, D("8.00"), "failed", dt.datetime(2024, 2, 21, 9)),
        (6, 8, D("3.00"), "completed", dt.datetime(2024, 3, 1)),
    ],
    "payment_callbacks": [],
    "declaration_requests": [],
    "payment_requests": [],
    "signup_requests": [],
    "tariff_measures": [],
}


def write_tables(spark: SparkSession, extra: dict | None = None, root: str | None = None) -> str:
    """Write the fixture (with ``extra`` tables replacing or adding rows) as
    ``<root>/<name>.parquet`` files and return the folder."""
    root = root or tempfile.mkdtemp(prefix="dutyworks-fixture-")
    tables = {**ROWS, **(extra or {})}
    for name, rows in tables.items():
        spark.createDataFrame(rows, ALL_TABLES[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
