"""Declared values that look too low for their product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.functions.money import MONEY_TYPE, duty
from dutyworks.operators.ledger import with_pair, with_rate
from dutyworks.operators.medians import lower_medians
from dutyworks.plans import sql
from dutyworks.plans.common import tables


def undervalued_declarations(spark: SparkSession, tables_dir: str, share: int = 10) -> DataFrame:
    """Declarations whose unit cost is below a ``share``-th of what is usual for
    the product in that year, and the duty this may have cost.

    The usual cost is the exact median over the year's declarations, drafts left
    out.  Only the few declarations found are priced; the missing duty is NULL
    where no rate was in force."""
    t = tables(spark, tables_dir)
    filed = t.declarations(where=F.col("status") != "draft").withColumns({
        "_year": F.year("declaration_date"), "_cents": (F.col("unit_cost") * 100).cast("bigint")})
    usual = lower_medians(filed, ["product_id", "_year"], "_cents", "_usual")
    low = filed.join(usual, ["product_id", "_year"]).where(F.col("_cents") * share < F.col("_usual"))
    low = low.withColumn("usual_cost", (F.col("_usual").cast("decimal(14,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(MONEY_TYPE))
    rated = with_rate(t, with_pair(t, low), rate_id=None)
    missing = duty("quantity", F.col("usual_cost") - F.col("unit_cost"), "rate_value")
    return rated.select("id", "user_id", "product_id", "declaration_date", "unit_cost", "usual_cost", missing.alias("missing_due"))


UNDERVALUED_DECLARATIONS_SQL = "WITH " + sql.DECL + "," + sql.DECL_RATE + """,
o AS (SELECT *, year(declaration_date) AS y, row_number() OVER w AS rn,
             count(*) OVER (PARTITION BY product_id, year(declaration_date)) AS n
      FROM decl WHERE status <> 'draft' WINDOW w AS (PARTITION BY product_id, year(declaration_date) ORDER BY unit_cost, id)),
m AS (SELECT product_id, y, unit_cost AS usual_cost FROM o WHERE rn = (n + 1) // 2)
SELECT o.id, o.user_id, o.product_id, o.declaration_date, o.unit_cost, m.usual_cost,
       """ + sql.due_sql("o.quantity", "(m.usual_cost - o.unit_cost)", "r.rate_value") + """ AS missing_due
FROM o JOIN m USING (product_id, y) LEFT JOIN decl_rate r ON r.decl_id = o.id WHERE o.unit_cost * 10 < m.usual_cost"""
