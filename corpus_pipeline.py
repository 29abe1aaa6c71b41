"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept; the last returns
the pieces of the packed sequences with their token ids.

An empty table stays empty through every stage.  Repeated rows are judged alike
and count as near-duplicates, so one of them stays.  What null texts and other
columns do is said at each stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dutyworks.llm import packing, quality_model, quality_rules, repeats, simhash
from dutyworks.llm.cluster import Workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject.

    Null and very short texts go; a null language counts as one of its own."""
    return quality_rules.keep_good(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects.

    A null text is judged as an empty one."""
    return quality_model.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of several rows with that id, one stays; empty texts are one group."""
    return simhash.keep_first(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that a document with a smaller id also has.

    Documents stay, even if nothing is left of their text."""
    return repeats.keep_first(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 4096 tokens.

    An empty text is its end mark alone."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the last."""
    space = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = space.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
