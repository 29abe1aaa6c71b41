"""Fill-in-middle training texts: a text cut in three and put together again
with its middle last, so that a model learns to fill gaps.

Cuts lie between units, lines by default.  One pattern with counted quantifiers
finds prefix, middle and suffix in a single match.  Its groups are possessive:
the match never steps back, and needs no stack however many units a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def draws(key: Column, seed: str) -> list[Column]:
    """Four numbers below 2**32 for each key, always the same."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == PREFIX_FIRST, F.concat(first, middle, second))
            .when(form == SUFFIX_FIRST, F.concat(second, middle, first)).otherwise(output))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = LINE, seed: str = "7",
                   percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Rows (id_col, n, form, output, prefix_chars, middle_chars), one for each text.

    ``unit`` is a pattern that matches all of a text piece by piece; ``n`` counts
    its pieces.  ``percent`` of the texts are cut, ``suffix_first_percent`` of
    these start with the suffix.  The cuts depend on the id and ``seed`` alone.
    Empty and null texts, and those that hold one of the marks, stay as they are
    (``plain``, without lengths).  Repeated rows and ids are cut alike, a null id
    counts as an empty one, and other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), *(h.alias(f"h{i}") for i, h in enumerate(draws(F.col(id_col), seed))))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(unit)).cast("long"))
    cuts = [F.pmod(F.col(h), F.col("n") + 1) for h in ("h0", "h1")]
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.col("h2") % 100 >= percent)
    form = F.when(plain, PLAIN).when(F.col("h3") % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    rows = rows.withColumns({"form": form, "low": F.least(*cuts), "high": F.greatest(*cuts)})

    pattern = F.format_string(f"(?s)\\A((?:{unit.replace('%', '%%')}){{%d}}+)((?:{unit.replace('%', '%%')}){{%d}}+)(.*)", F.col("low"), F.col("high") - F.col("low"))
    order = F.when(F.col("form") == PREFIX_FIRST, f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    rows = rows.withColumn("output", F.when(F.col("form") == PLAIN, F.col("text")).otherwise(F.regexp_replace("text", pattern, order)))
    parts = F.split("output", f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix = F.when(F.col("form") == PREFIX_FIRST, F.get(parts, F.lit(1))).when(F.col("form") == SUFFIX_FIRST, F.get(parts, F.lit(2)))
    middle = F.when(F.col("form") != PLAIN, F.get(parts, F.lit(3)))
    return rows.select(F.col("id").alias(id_col), "n", "form", "output", F.length(prefix).cast("long").alias("prefix_chars"), F.length(middle).cast("long").alias("middle_chars"))


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's training text, and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(restore_text(F.col("output"), F.col("form"))).alias("restored_sha256"))
