"""Shared pieces of the reference SQL (DuckDB dialect) the tests run.

The rate in force is written here as a join plus ``row_number`` over all
candidate rates, independently of the period table the jobs use.
"""

from __future__ import annotations


def due_sql(q: str = "quantity", c: str = "unit_cost", r: str = "rate_value") -> str:
    """quantity x unit_cost x rate / 100 in exact decimals, rounded to cents."""
    return (f"CAST(round(CAST({q} AS DECIMAL(38,0)) * {c} * {r} * CAST(0.01 AS DECIMAL(3,2)), 2)"
            f" AS DECIMAL(29,2))")


# Declarations once each (rows sharing an id are identical copies).
DECL = "decl AS (SELECT DISTINCT * FROM import_declarations)"

# Payments once each.
PAY = "pay AS (SELECT DISTINCT * FROM payments)"

# Rate in force for each declaration of a known product with a rate.
DECL_RATE = """
cand AS (
  SELECT d.id AS decl_id, p.country_id, p.category_id, r.id AS rate_id, r.rate_value,
         r.effective_from,
         row_number() OVER (PARTITION BY d.id ORDER BY r.effective_from DESC, r.id DESC) AS rn
  FROM decl d
  JOIN products p ON p.id = d.product_id
  JOIN tariff_rates r ON r.country_id = p.country_id AND r.category_id = p.category_id
                     AND r.effective_from <= d.declaration_date),
decl_rate AS (SELECT decl_id, rate_id, rate_value FROM cand WHERE rn = 1)"""

LEDGER = DECL + "," + DECL_RATE + f""",
ledger AS (
  SELECT d.id, d.user_id, d.product_id, d.quantity, d.unit_cost, d.declaration_date, d.status,
         {due_sql('d.quantity', 'd.unit_cost', 'dr.rate_value')} AS due
  FROM decl d JOIN decl_rate dr ON dr.decl_id = d.id)"""


def rate_on(date_sql: str, pair_table: str = "tariff_rates") -> str:
    """Correlated subquery: rate row id in force for (country_id, category_id)
    of the enclosing row on ``date_sql``."""
    return (f"(SELECT r.id FROM {pair_table} r WHERE r.country_id = x.country_id"
            f" AND r.category_id = x.category_id AND r.effective_from <= {date_sql}"
            f" ORDER BY r.effective_from DESC, r.id DESC LIMIT 1)")


def trim_sql(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


# Declaration requests typed by the intake rules, with the first failing field.
CONFORMED = rf"""
raw AS (SELECT seq, received_at, {trim_sql('user_id')} AS u, {trim_sql('product_id')} AS p,
               {trim_sql('quantity')} AS q, {trim_sql('unit_cost')} AS c,
               {trim_sql('declaration_date')} AS dd FROM declaration_requests),
conf AS (
  SELECT seq, received_at,
    CASE WHEN regexp_full_match(u, '[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(p, '[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match(q, '-?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(c, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')
         THEN TRY_CAST(c AS DECIMAL(12,2)) END AS unit_cost,
    CASE WHEN regexp_full_match(dd, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(dd, '%Y-%m-%d') AS DATE) END AS declaration_date
  FROM raw),
conf_reason AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'bad_user_id' WHEN product_id IS NULL THEN 'bad_product_id'
                 WHEN quantity IS NULL THEN 'bad_quantity' WHEN unit_cost IS NULL THEN 'bad_unit_cost'
                 WHEN declaration_date IS NULL THEN 'bad_declaration_date' END AS reason
  FROM conf)"""

# Declarations once, with the amount a payment would carry and whether the
# rate was missing.
PAYABLE_TARGETS = DECL + "," + DECL_RATE + f""",
targets AS (
  SELECT d.id, d.status, TRY_CAST(coalesce({due_sql('d.quantity', 'd.unit_cost', 'dr.rate_value')}, 0)
                                  AS DECIMAL(12,2)) AS amount,
         dr.rate_value IS NULL AS rate_missing
  FROM decl d LEFT JOIN decl_rate dr ON dr.decl_id = d.id)"""

# One row per callback seq: its earliest copy, taken whole.
CALLBACKS_ONCE = """
c AS (SELECT seq, payment_id, outcome, ts, received_at FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at, ts NULLS FIRST,
                                     payment_id NULLS FIRST, outcome NULLS FIRST) AS rn
        FROM payment_callbacks) WHERE rn = 1)"""
