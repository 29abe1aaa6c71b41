"""The whole chain from documents to packed sequences."""

import os
from collections import defaultdict

import corpus_pipeline
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_path
from tests.llm.rows import documents

CLASHES = ("row", "votes", "score", "kept", "id", "length", "component_id")


def test_stages_hand_on_whole_documents(spark, tmp_path):
    stored = spark.read.parquet(data_path("sf0.001/documents.parquet"))
    odd = spark.createDataFrame([(10_000 + r[0], *r[1:]) for r in documents()], stored.schema)
    docs = stored.unionAll(odd).unionAll(stored.where("doc_id % 10 = 0")).withColumns({c: F.lit("clash") for c in CLASHES})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    before = {r.doc_id: r.text for r in docs.collect()}

    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{i}"))
        kept = spark.read.parquet(str(tmp_path / f"stage{i}"))
        assert kept.schema == docs.schema, name
        rows = kept.collect()
        assert 0.5 * docs.count() < len(rows) <= docs.count(), name
        if name != "suffix-array dedup":
            assert all(r.text == before[r.doc_id] and r.row == "clash" for r in rows), name
        if name == "SimHash near-dedup":
            assert len({r.doc_id for r in rows}) == len({r.text for r in rows}) == len(rows)
        docs = kept

    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[r.doc_id].append((r.start, r.ids))
        places[r.sequence_id].append((r.offset, r.length))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert {i: [t for _, ids in sorted(p) for t in ids] for i, p in pieces.items()} == {
        i: [*library.encode(text or "", add_special_tokens=False).ids, 2] for i, text in texts.items()}
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 4096


def test_empty_table(spark, tmp_path):
    spark.read.parquet(data_path("sf0.001/documents.parquet")).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
