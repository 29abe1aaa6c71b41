"""Catalogue of the runnable jobs, by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dutyworks.plans import (audits, books, extracts, importers, ledger, listings, merging, payments, quality, registry, replay,
                             reports, settlement, storage, submissions, tariffs, valuation)
from dutyworks.plans.common import tables
from dutyworks.session import new_run_dir
from dutyworks.streaming import answers as stream_answers
from dutyworks.streaming import callbacks as stream_callbacks
from dutyworks.streaming import declarations as stream_declarations
from dutyworks.streaming import payments as stream_payments
from dutyworks.streaming.io import is_missing

Job = Callable[[SparkSession, str], DataFrame]
InputJob = Callable[[SparkSession, str, str], DataFrame]

_MODULES = [ledger, reports, listings, importers, audits, tariffs, quality, submissions, payments, registry,
            replay, storage, books, extracts, merging, settlement, valuation, stream_answers, stream_declarations, stream_payments, stream_callbacks]

# Helpers with the (spark, tables_dir) shape that are not jobs themselves.
_NOT_JOBS = {"tables", "current_ledger"}


def catalogue() -> dict[str, Job]:
    """Every public function of the job modules taking (spark, tables_dir)."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _NOT_JOBS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def register_products(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Register the products requested in a feed."""
    return registry.register_products(tables(spark, tables_dir), spark.read.parquet(path),
                                      new_run_dir(spark, "register_products"))


def load_master_data(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Load users, countries and categories from a feed."""
    return registry.load_master_data(tables(spark, tables_dir), spark.read.parquet(path),
                                     new_run_dir(spark, "load_master_data"))


def publish_rates(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Publish the rate changes of a feed."""
    return registry.publish_rates(tables(spark, tables_dir), spark.read.parquet(path),
                                  new_run_dir(spark, "publish_rates"))


def upsert_ledger(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Bring a stored ledger up to date; a new one is made at a free path."""
    current = storage.current_ledger(spark, tables_dir)
    try:
        changes = storage.upsert_ledger(spark, path, current)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        storage.store_ledger(spark, path, current)
        changes = {"inserted": storage.read_ledger(spark, path).count()}
    return spark.createDataFrame(list(changes.items()), "change string, rows long")


#: Jobs that also take a path: a feed of requests, or a stored ledger.
INPUT_JOBS: dict[str, InputJob] = {
    job.__name__: job for job in (register_products, load_master_data, publish_rates, upsert_ledger)}
