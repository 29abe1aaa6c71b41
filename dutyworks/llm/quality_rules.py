"""Quality rules for documents, in DataFrame expressions only.

Two base rules reject very short and very repetitive texts.  The others are
judged by how their character classes and common words are distributed: each
histogram is compared with the average of the document's language by
Jensen-Shannon distance.  Texts too short for a stable histogram pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.llm.cluster import Workspace

#: Frequent words of English, French, German and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "on", "are", "with", "be",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "qui", "en", "dans", "du", "pour",
    "der", "die", "und", "den", "das", "dem", "ein", "eine", "ist", "von", "zu", "mit", "sich", "nicht", "auf",
    "el", "los", "las", "del", "y", "se", "por", "con", "una", "para",
)
#: Patterns of the character classes counted apart; blanks and all others are two more.
CHARACTER_CLASSES = ("[#*$%&|<>]", "[A-ZÀ-ÖØ-Þ]", "[0-9]", "[!-\"'-)+-/:;=?@\\[-`{}~]")
WINDOW = 5


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def text_signals(docs: DataFrame, text_col: str, lang_col: str, carry: Column) -> DataFrame:
    """Counts of each text, beside ``carry`` and the language."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = docs.select(carry.alias("row"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), text.alias("text"))
    df = df.withColumns({
        "words": F.array_remove(F.split("text", "[ \\t-\\r]+"), ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]")),
    })
    df = df.withColumn("codes", F.transform("words", lambda word: F.xxhash64(word)))
    places = F.when(F.size("codes") >= WINDOW, F.sequence(F.lit(0), F.size("codes") - WINDOW)).otherwise(F.array().cast("array<int>"))
    df = df.withColumn("windows", F.transform(places, lambda i: F.xxhash64(*(F.get("codes", i + k) for k in range(WINDOW)))))
    # Equal windows are side by side once sorted; most texts have none.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda code, i: F.struct(code.alias("code"), i.alias("at"))))))
    same = lambda item, i: item["code"].eqNullSafe(F.get("sorted", i)["code"])
    df = df.withColumn("found", F.sort_array(F.transform(
        F.filter("sorted", lambda item, i: same(item, i - 1) | same(item, i + 1)), lambda item: item["at"])))
    covered = F.transform("found", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("found", i + 1) - at, F.lit(WINDOW))).cast("long"))
    df = df.withColumn("common", F.filter(F.transform("words", lambda word: F.lower(word)), lambda word: word.isin(*COMMON_WORDS)))
    letters = F.length(F.array_join("words", "")).cast("long")
    classes = [F.regexp_count("text", F.lit(pattern)).cast("long") for pattern in CHARACTER_CLASSES]
    return df.select(
        "row", "lang", F.size("words").cast("long").alias("n_words"), letters.alias("word_chars"),
        F.length("text").cast("long").alias("n_chars"), F.array(*classes).alias("classes"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_sum(covered), F.lit(0)).alias("n_repeat_words"),
        F.array(*((F.size("common") - F.size(F.array_remove("common", word))).cast("long") for word in COMMON_WORDS)).alias("common"))


def _shares(counts: Column, total: Column) -> Column:
    """Counts and what they leave of ``total``, as shares."""
    every = F.concat(counts, F.array(total - _sum(counts)))
    return F.transform(every, lambda n: n / F.greatest(total, F.lit(1)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms, 0 to 1."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def sampling_noise(usual: Column, n: Column) -> Column:
    """Distance from ``usual`` that ``n`` values drawn from it have by chance.

    A value expected k times adds at most min(k, 1/4) / n to the squared
    distance, on average.
    """
    return F.sqrt(F.aggregate(usual, F.lit(0.0), lambda total, share: total + F.least(share, 0.25 / n)))


def judge_documents(docs: DataFrame, carry: Column, text_col: str = "text", lang_col: str = "lang",
                    min_words: int = 10, max_repeated: int = 20, enough_words: int = 40, usual_distance: float = 0.1,
                    class_noise: float = 1.2, topic_distance: float = 0.06) -> DataFrame:
    """``carry`` (as ``row``) with counts, distances and the verdict of each row.

    Fails the base rules: fewer than ``min_words`` words, or more than
    ``max_repeated`` percent of them in five-word windows found twice or more
    (windows are told apart by 64-bit hashes).  From ``enough_words`` on, a text
    is also rejected if a histogram lies further from its language's average
    than noise in a text of its length explains.  For character classes the
    limit is ``usual_distance`` and a noise that falls with the square root of
    the words; for common words it is the sampling noise of the average and
    ``topic_distance``.  Averages are taken over all long enough texts that pass
    the base rules.  A null text has no words; a null language is one of its
    own; repeated rows are judged each; an empty table gives no rows.
    """
    space = Workspace(docs.sparkSession, "quality-rules")
    signals = space.keep(text_signals(docs, text_col, lang_col, carry), "signals")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    chars = F.concat("classes", F.array(F.col("n_chars") - F.col("word_chars")))
    signals = signals.withColumns({
        "base_failed": failed, "class_shares": _shares(chars, F.col("n_chars")), "word_shares": _shares(F.col("common"), F.col("n_words"))})
    n = {"class_shares": len(CHARACTER_CLASSES) + 2, "word_shares": len(COMMON_WORDS) + 1}
    usual = signals.where(~F.col("base_failed") & (F.col("n_words") >= enough_words)).groupBy("lang").agg(
        *(F.array(*(F.avg(F.get(name, F.lit(i))) for i in range(size))).alias(f"usual_{name}") for name, size in n.items()))
    judged = signals.join(usual, "lang", "left").withColumns({
        "class_distance": jensen_shannon(F.col("class_shares"), F.col("usual_class_shares")),
        "word_distance": jensen_shannon(F.col("word_shares"), F.col("usual_word_shares"))})
    far_classes = F.col("class_distance") > usual_distance + class_noise / F.sqrt("n_words")
    far_words = F.col("word_distance") > topic_distance + sampling_noise(F.col("usual_word_shares"), F.col("n_words"))
    odd = (F.col("n_words") >= enough_words) & (far_classes | far_words)
    return judged.select("row", "n_words", "word_chars", F.get("classes", F.lit(0)).alias("n_symbols"), "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).alias("kept"), "class_distance", "word_distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with text and lang) that the rules keep."""
    return judge_documents(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns))).where("kept").select("row.*")


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.col("doc_id"))
    return judged.withColumnRenamed("row", "doc_id")
