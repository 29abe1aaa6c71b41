"""Loading an extract of the seven stored tables under the schema's constraints.

Tables are taken in the order of their references.  A refused row takes the rows
that depend on it along: what a table refused is looked up when the next one is
checked.  Every row ends up in the accepted table or, whole and with the rule it
broke, in a quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.operators.requests import first_failing
from dutyworks.plans.common import tables
from dutyworks.plans.quality import ENUMS, MAX_LENGTHS, REFERENCES
from dutyworks.schemas import DOMAIN_TABLES, OPTIONAL_COLUMNS
from dutyworks.session import new_run_dir
from dutyworks.sources.store import OutputStore

#: Columns, besides id, whose values may occur once only.
UNIQUE_COLUMNS = {"users": "email", "countries": "iso_code"}


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def own_rule(name: str) -> Column:
    """The first rule that a row of table ``name`` breaks by itself, else NULL."""
    columns = [f.name for f in DOMAIN_TABLES[name].fields]
    return first_failing(
        (_any([F.col(c).isNull() for c in columns if (name, c) not in OPTIONAL_COLUMNS]), "not_null"),
        (_any([F.coalesce(F.length(c) > limit, F.lit(False)) for (of, c), limit in MAX_LENGTHS.items() if of == name]), "too_long"),
        (_any([~F.col(c).isin(*values) for (of, c), values in ENUMS.items() if of == name]), "not_in_enum"))


def check_extract_table(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows``, each once, with ``rule``: the first that refuses it, else NULL.

    ``parents`` holds the tables checked before.  A value that may occur once
    belongs to the lowest id among the rows that broke no rule so far."""
    checked = rows.distinct().withColumn("rule", own_rule(name))
    unique = UNIQUE_COLUMNS.get(name)
    if unique:
        owners = checked.where("rule IS NULL").groupBy(F.col(unique).alias("_value")).agg(F.min("id").alias("_owner"))
        checked = checked.join(owners, F.col(unique) == F.col("_value"), "left")
        taken = F.when(F.col("id") > F.col("_owner"), "not_unique")
        checked = checked.withColumn("rule", F.coalesce("rule", taken)).drop("_value", "_owner")
    unknown, refused = [], []
    for i, (_, column, target) in enumerate(r for r in REFERENCES if r[0] == name):
        ids = parents[target].groupBy(F.col("id").alias(f"_id{i}")).agg(F.bool_and(F.col("rule").isNotNull()).alias(f"_refused{i}"))
        checked = checked.join(ids, F.col(column) == F.col(f"_id{i}"), "left")
        unknown.append(F.col(f"_id{i}").isNull())
        refused.append(F.coalesce(F.col(f"_refused{i}"), F.lit(False)))
    rule = F.coalesce("rule", first_failing((_any(unknown), "unknown_reference"), (_any(refused), "refused_reference")))
    return checked.select(*rows.columns, rule.alias("rule"))


def load_database_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the accepted rows of all seven tables to the run folder, and the
    refused ones to ``quarantine/<table>``; return one row per refused row."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "load_database_extract"))
    checked: dict[str, DataFrame] = {}
    refusals = []
    for name in DOMAIN_TABLES:
        checked[name] = store.write(f"checked/{name}", check_extract_table(name, t.raw(name), checked))
        store.write(name, checked[name].where("rule IS NULL").drop("rule"))
        refused = store.write(f"quarantine/{name}", checked[name].where("rule IS NOT NULL"))
        refusals.append(refused.select(F.lit(name).alias("table_name"), F.col("id").alias("row_key"), "rule"))
    return reduce(DataFrame.unionByName, refusals)


def _load_database_extract_sql() -> str:
    steps, parts = [], []
    for name, schema in DOMAIN_TABLES.items():
        columns = [f.name for f in schema.fields]
        missing = " OR ".join(f"{c} IS NULL" for c in columns if (name, c) not in OPTIONAL_COLUMNS)
        long = " OR ".join(f"length({c}) > {limit}" for (of, c), limit in MAX_LENGTHS.items() if of == name) or "false"
        other = " OR ".join(f"{c} NOT IN {values}" for (of, c), values in ENUMS.items() if of == name) or "false"
        steps.append(f"{name}_0 AS (SELECT *, CASE WHEN {missing} THEN 'not_null' WHEN {long} THEN 'too_long'"
                     f" WHEN {other} THEN 'not_in_enum' END AS r FROM (SELECT DISTINCT * FROM {name}))")
        key = UNIQUE_COLUMNS.get(name)
        twice = (f"EXISTS (SELECT 1 FROM {name}_0 o WHERE o.{key} = x.{key} AND o.id < x.id AND o.r IS NULL)" if key else "false")
        links = [(c, target) for of, c, target in REFERENCES if of == name]
        unknown = " OR ".join(f"{c} NOT IN (SELECT id FROM {target})" for c, target in links) or "false"
        refused = " OR ".join(f"{c} IN (SELECT id FROM {target}_1 WHERE rule IS NOT NULL)" for c, target in links) or "false"
        steps.append(f"{name}_1 AS (SELECT id, CASE WHEN r IS NOT NULL THEN r WHEN {twice} THEN 'not_unique'"
                     f" WHEN {unknown} THEN 'unknown_reference' WHEN {refused} THEN 'refused_reference' END AS rule FROM {name}_0 x)")
        parts.append(f"SELECT '{name}' AS table_name, id AS row_key, rule FROM {name}_1 WHERE rule IS NOT NULL")
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL\n".join(parts)


LOAD_DATABASE_EXTRACT_SQL = _load_database_extract_sql()
