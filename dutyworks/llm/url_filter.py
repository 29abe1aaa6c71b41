"""Allowing and blocking URLs by a rule list and a model of their spelling.

A rule names a host, with all its subdomains, and the start of a path; the
longest fitting rule decides.  URLs that no rule names are judged by
gradient-boosted trees, trained on labelled URLs, over what can be read off a
URL: lengths, depth, digits, entropy, parameters, and how often labelled URLs
with the same domain suffix, or the same suffix and section, are blocked.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.llm.cluster import Workspace

ALLOW, BLOCK = "allow", "block"
#: Rules of the crawl: host and path start, and what they do.
CRAWL_RULES = {
    "org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK,
}
MEASURES = ("length", "host_length", "labels", "hyphens", "depth", "digit_ratio", "entropy", "parameters", "suffix_share", "section_share")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for a URL, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _section(host: Column, path: Column) -> Column:
    return F.concat(_suffix(host), F.lit("/"), F.coalesce(F.get(F.split(path, "/"), F.lit(1)), F.lit("")))


def _measured(urls: DataFrame, shares: DataFrame, usual: float) -> DataFrame:
    """``urls`` (url, host, path, ...) with the model's input in ``features``.

    ``shares`` has the share of blocked URLs for each known (kind, value)."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    size = F.greatest(F.length(url), F.lit(1))
    chars = F.split(url, "")
    counts = F.transform(F.array_distinct(chars), lambda c: (F.size(chars) - F.size(F.array_remove(chars, c))) / size)
    entropy = F.aggregate(counts, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    rows = urls.withColumns({"_suffix": _suffix(host), "_section": _section(host, path)})
    for kind in ("suffix", "section"):
        known = shares.where(F.col("kind") == kind).select(F.col("value").alias(f"_{kind}"), F.col("share").alias(f"_{kind}_known"))
        rows = rows.join(known, f"_{kind}", "left")

    values = (F.length(url), F.length(host), F.size(F.split(host, "\\.")), F.regexp_count(host, F.lit("-")), F.regexp_count(path, F.lit("/")),
              F.regexp_count(url, F.lit("[0-9]")) / size, entropy, F.regexp_count(url, F.lit("[?&][^&#]+")),
              F.coalesce("_suffix_known", F.lit(usual)), F.coalesce("_section_known", F.lit(usual)))
    rows = rows.withColumns({f"_{name}": value.cast("double") for name, value in zip(MEASURES, values)})
    rows = VectorAssembler(inputCols=[f"_{name}" for name in MEASURES], outputCol="features").transform(rows)
    return rows.select(*urls.columns, "features")


class UrlModel:
    """Trees and the statistics of suffixes that they were trained with."""

    def __init__(self, trees: GBTClassificationModel | None, shares: DataFrame | None, usual: float):
        self.trees, self.shares, self.usual = trees, shares, usual

    def score(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path, ...) with ``blocked``: likelihood, 0 to 1."""
        if self.trees is None:
            return urls.withColumn("blocked", F.lit(self.usual))
        scored = self.trees.transform(_measured(urls, self.shares, self.usual))
        return scored.withColumn("blocked", vector_to_array("probability")[1]).select(*urls.columns, "blocked")


def train_url_model(labelled: DataFrame, sample: int = 20_000, trees: int = 12, depth: int = 4, seed: int = 7) -> UrlModel:
    """Fit the model to ``labelled`` (url, host, path, label: 1 if blocked).

    About ``sample`` URLs, half of all at most, teach the trees, with statistics
    of suffixes and sections from the others: a URL's own label never counts
    towards it.  URLs are then judged with the statistics of all labelled ones,
    kept as a table however many there are.  With URLs of one label only, or none,
    the model answers with the share of blocked ones, 0 if there are none.
    """
    n, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    usual = blocked / n if n else 0.0
    if usual in (0.0, 1.0):
        return UrlModel(None, None, usual)
    taught = F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1_000_000)) < int(1_000_000 * min(0.5, sample / n))
    kinds = F.explode(F.array(F.struct(F.lit("suffix").alias("kind"), _suffix(F.col("host")).alias("value")),
                              F.struct(F.lit("section").alias("kind"), _section(F.col("host"), F.col("path")).alias("value"))))
    counts = labelled.select(kinds.alias("of"), "label", taught.alias("taught")).groupBy("of").agg(
        *(((F.coalesce(F.sum(F.when(counted, F.col("label"))), F.lit(0)) + 5 * usual) / (F.count_if(counted) + 5)).alias(name)
          for name, counted in (("share", F.lit(True)), ("others", ~F.col("taught")))))
    counts = Workspace(labelled.sparkSession, "url-statistics").keep(counts.select("of.kind", "of.value", "share", "others"))
    rows = _measured(labelled.where(taught), counts.select("kind", "value", F.col("others").alias("share")), usual)
    rows = rows.select("features", F.col("label").cast("double").alias("label")).limit(2 * sample)
    if rows.agg(F.countDistinct("label")).first()[0] < 2:
        return UrlModel(None, None, usual)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed, checkpointInterval=-1, maxBins=32).fit(rows)
    return UrlModel(model, counts.select("kind", "value", "share"), usual)


def filter_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", labelled: DataFrame | None = None) -> DataFrame:
    """Rows (id_col, host, path, rule, verdict, blocked), one for each page.

    ``labelled`` (url, label: 1 if blocked) trains the model; without it, the
    URLs that rules decide do.  A null URL, or one without ``://``, has an
    empty host and path, fits no rule and is judged by the model.  Repeated
    rows are judged each; other columns of ``pages`` are not read.
    """
    host, path = url_parts(F.col("url"))
    parted = lambda df: df.withColumns({"host": host, "path": path})
    rows = parted(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for rule, what in rules.items() if what == BLOCK]
    by_rule = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*blocking))
    if labelled is None:
        known = rows.where("rule is not null").select("url", "host", "path", by_rule.cast("int").alias("label"))
    else:
        known = parted(labelled.select("url", "label"))
    scored = train_url_model(known).score(rows)
    verdict = F.when(F.coalesce(by_rule, F.col("blocked") >= 0.5), BLOCK).otherwise(ALLOW)
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "blocked")


def filtered_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), CRAWL_RULES)
