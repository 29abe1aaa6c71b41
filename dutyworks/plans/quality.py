"""Data-quality jobs: the schema's constraints, checked as Spark jobs.

Parquet enforces no NOT NULL, enumeration, length, key or reference
constraint, so each becomes a job reporting violations as (table_name,
row_key, column_name, rule).  Each table is scanned once per job: all of its
column rules are evaluated in one projection and the violations exploded,
and only violating rows reach a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.functions.text import (EMAIL_SHAPE, PLAIN_NUMBER, is_blank, is_positive, is_whole, matches,
                                      parse_iso_date, trimmed, whole_cents)
from dutyworks.operators.intake import conform_declarations
from dutyworks.plans import sql
from dutyworks.plans.common import tables
from dutyworks.schemas import (DECLARATION_STATUSES, DOMAIN_TABLES, OPTIONAL_COLUMNS,
                               PAYMENT_STATUSES, USER_ROLES)
from dutyworks.session import new_run_dir
from dutyworks.sources.store import OutputStore


def violations(df: DataFrame, table: str, key: str,
               checks: list[tuple[str, Column, str]]) -> DataFrame:
    """Rows (table_name, row_key, column_name, rule), one per failed check.

    ``checks`` holds (column name, failure condition, rule); conditions are
    treated as false when NULL."""
    conds = [F.coalesce(c, F.lit(False)) for _, c, _ in checks]
    hits = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for (col, _, rule), cond in zip(checks, conds)]))
    failing = df.where(reduce(lambda a, b: a | b, conds))
    return failing.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                          F.explode(hits).alias("_v")).select(
        "table_name", "row_key", "_v.column_name", "_v.rule")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in required columns of the seven stored tables."""
    t = tables(spark, tables_dir)
    parts = []
    for name, schema in DOMAIN_TABLES.items():
        checks = [(f.name, F.col(f.name).isNull(), "not_null") for f in schema.fields
                  if (name, f.name) not in OPTIONAL_COLUMNS]
        parts.append(violations(t.raw(name), name, "id", checks))
    return _union(parts).distinct()


def _check_required_sql() -> str:
    parts = []
    for name, schema in DOMAIN_TABLES.items():
        for f in schema.fields:
            if (name, f.name) in OPTIONAL_COLUMNS:
                continue
            parts.append(f"SELECT DISTINCT '{name}' AS table_name, id AS row_key, '{f.name}' AS column_name,"
                         f" 'not_null' AS rule FROM {name} WHERE {f.name} IS NULL")
    return "\nUNION ALL\n".join(parts)


CHECK_REQUIRED_SQL = _check_required_sql()

# Longest allowed text per (table, column), in characters.
MAX_LENGTHS = {
    ("users", "email"): 255,
    ("users", "company"): 255,
    ("countries", "name"): 255,
    ("countries", "iso_code"): 2,
    ("product_categories", "name"): 255,
    ("products", "name"): 255,
    ("products", "hs_code"): 10,
}

ENUMS = {
    ("users", "role"): USER_ROLES,
    ("import_declarations", "status"): DECLARATION_STATUSES,
    ("payments", "status"): PAYMENT_STATUSES,
}


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside enumerations, and texts longer than declared."""
    t = tables(spark, tables_dir)
    by_table: dict[str, list] = {}
    for (name, col), values in ENUMS.items():
        by_table.setdefault(name, []).append(
            (col, F.col(col).isNotNull() & ~F.col(col).isin(*values), "not_in_enum"))
    for (name, col), limit in MAX_LENGTHS.items():
        by_table.setdefault(name, []).append((col, F.length(col) > limit, "too_long"))
    parts = [violations(t.raw(name), name, "id", checks) for name, checks in by_table.items()]
    return _union(parts).distinct()


def _check_domains_sql() -> str:
    parts = []
    for (name, col), values in ENUMS.items():
        vals = ", ".join(f"'{v}'" for v in values)
        parts.append(f"SELECT DISTINCT '{name}' AS table_name, id AS row_key, '{col}' AS column_name,"
                     f" 'not_in_enum' AS rule FROM {name} WHERE {col} NOT IN ({vals})")
    for (name, col), limit in MAX_LENGTHS.items():
        parts.append(f"SELECT DISTINCT '{name}', id, '{col}', 'too_long' FROM {name}"
                     f" WHERE length({col}) > {limit}")
    return "\nUNION ALL\n".join(parts)


CHECK_DOMAINS_SQL = _check_domains_sql()

UNIQUE_KEYS = [(name, "id") for name in DOMAIN_TABLES] + [("users", "email"), ("countries", "iso_code")]


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values carried by more than one row (copies each count)."""
    t = tables(spark, tables_dir)
    parts = []
    for name, col in UNIQUE_KEYS:
        per = (t.raw(name).where(F.col(col).isNotNull()).groupBy(col)
               .agg(F.count("*").alias("occurrences")).where(F.col("occurrences") > 1))
        parts.append(per.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                                F.col(col).cast("string").alias("key_value"), "occurrences"))
    return _union(parts)


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS key_value,"
    f" count(*) AS occurrences FROM {name} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    for name, col in UNIQUE_KEYS)

# Declared foreign keys: (table, column, referenced table).
REFERENCES = [
    ("products", "category_id", "product_categories"),
    ("products", "country_id", "countries"),
    ("tariff_rates", "category_id", "product_categories"),
    ("tariff_rates", "country_id", "countries"),
    ("import_declarations", "user_id", "users"),
    ("import_declarations", "product_id", "products"),
    ("payments", "declaration_id", "import_declarations"),
]


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose foreign key matches no row of the referenced table."""
    t = tables(spark, tables_dir)
    parts = []
    for name, col, target in REFERENCES:
        keys = t.raw(target).select(F.col("id").alias("_target_id")).where(
            F.col("_target_id").isNotNull()).distinct()
        rows = t.raw(name).select("id", col).where(F.col(col).isNotNull())
        orphans = rows.join(keys, rows[col] == keys._target_id, "left_anti")
        parts.append(orphans.select(F.lit(name).alias("table_name"), F.col("id").alias("row_key"),
                                    F.lit(col).alias("column_name"), F.col(col).alias("missing_value")))
    return _union(parts).distinct()


CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{name}' AS table_name, id AS row_key, '{col}' AS column_name, {col} AS missing_value"
    f" FROM {name} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL)"
    for name, col, target in REFERENCES)


def intake_violations(declaration_requests: DataFrame, signup_requests: DataFrame) -> DataFrame:
    """The entry form's rules over raw requests, after trimming each field."""

    def blank_or(col: str, rules: list[tuple[Column, str]]) -> tuple[str, Column, str]:
        v = trimmed(col)
        rule = F.when(is_blank(v), F.lit("blank"))
        for cond, name in rules:
            rule = rule.when(cond(v) if callable(cond) else cond, F.lit(name))
        return col, rule

    def id_rule(col):
        return blank_or(col, [(lambda v: ~is_whole(v), "not_integer")])

    decl_rules = [
        id_rule("user_id"),
        id_rule("product_id"),
        blank_or("quantity", [(lambda v: ~is_whole(v), "not_integer"),
                              (lambda v: ~is_positive(v), "below_minimum")]),
        blank_or("unit_cost", [(lambda v: ~matches(v, PLAIN_NUMBER), "not_number"),
                               (lambda v: ~whole_cents(v), "not_cents")]),
        blank_or("declaration_date", [(lambda v: parse_iso_date(v).isNull(), "bad_date")]),
    ]
    signup_rules = [
        blank_or("email", [(lambda v: ~matches(v, EMAIL_SHAPE), "bad_email")]),
        blank_or("company", []),
    ]

    def run(df: DataFrame, table: str, rules) -> DataFrame:
        checks = [(col, rule.isNotNull(), rule) for col, rule in rules]
        arr = F.array_compact(F.array(*[
            F.when(cond, F.struct(F.lit(col).alias("column_name"), rule.alias("rule")))
            for col, cond, rule in checks]))
        return df.select(F.lit(table).alias("table_name"), F.col("seq").alias("row_key"),
                         F.explode(arr).alias("_v")).select("table_name", "row_key", "_v.*")

    return run(declaration_requests, "declaration_requests", decl_rules).unionByName(
        run(signup_requests, "signup_requests", signup_rules))


def check_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry-form rule violations in raw declaration and signup requests."""
    t = tables(spark, tables_dir)
    return intake_violations(t.declaration_requests, t.signup_requests)


def conform_declaration_requests(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Type raw declaration submissions; rows that do not parse carry a
    reason and are also written to a quarantine table."""
    t = tables(spark, tables_dir)
    store = OutputStore(spark, out_dir or new_run_dir(spark, "conform_declaration_requests"))
    typed = store.write("conformed_declaration_requests", conform_declarations(t.declaration_requests))
    store.write("quarantine", typed.where(F.col("reason").isNotNull()))
    return typed


CONFORM_DECLARATION_REQUESTS_SQL = "WITH " + sql.CONFORMED + """
SELECT seq, received_at, user_id, product_id, quantity, unit_cost, declaration_date, reason
FROM conf_reason"""
