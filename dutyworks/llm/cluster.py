"""Running this package's Python functions and interim tables on a cluster."""

from __future__ import annotations

import ctypes
import tempfile
import zipfile
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dutyworks.session import new_run_dir

PACKAGE = Path(__file__).resolve().parent.parent
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give every Python worker this package, once per application.

    Workers then import it by name, so what a module caches (token ids of
    common words, loaded models) outlives a task.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped or not PACKAGE.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="dutyworks-package-")) / f"{PACKAGE.name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for file in sorted(PACKAGE.rglob("*.py")):
            out.write(file, file.relative_to(PACKAGE.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


class Workspace:
    """Interim tables of one run, in the cluster's shared checkpoint folder.

    Reading a table back instead of going on with its plan cuts the lineage:
    a lost executor costs its running tasks, never the steps before.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._next = 0

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str = "step") -> DataFrame:
        """Write ``df`` to a fresh table and return it read back."""
        self._next += 1
        path = self.path(f"{name}-{self._next}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def return_memory() -> None:
    """Give freed memory back to the system.

    Python workers live on after a task, beside those of later stages; what their
    allocators keep for reuse would count against the executor all the while."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes, one row at least.

    Returns freed memory behind the last one."""
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    batch = None
    return_memory()


class Remembered(dict):
    """Results of ``make`` by argument, with those not used lately forgotten.

    Holds the results made or used since it last filled up, and those of the
    time before, ``most`` each.
    """

    def __init__(self, make: Callable[[Hashable], object], most: int = 300_000):
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
