"""Tokens, packing, archives, chat, URLs and quality, on small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dutyworks.llm import chat, quality_model, quality_rules, url_filter, warc
from dutyworks.llm.cluster import Workspace
from dutyworks.llm.packing import fill_pattern, pack_documents
from dutyworks.llm.piece_codec import encode_texts
from tests.conftest import data_path
from tests.llm.rows import SCHEMA, documents

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).withColumns({"length": F.lit("clash"), "row": F.lit(1), "votes": F.lit(1)})


def test_pieces_equal_the_library(spark, docs):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    odd = ["  a  b ", " ", "\u2581x \u2581\u2581 y", "<s> </s> <0x0A>", "日本 語\u3000x", "².", "a².b"]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    found = encode_texts(docs.select("doc_id", "text").unionAll(more), f"{TOKENIZERS}/piece_bpe_32k.model").collect()
    texts = {r[0]: r[1] or "" for r in documents()} | {100 + i: t for i, t in enumerate(odd)}
    assert {r.doc_id: r.ids for r in found} == {i: library.encode(t) for i, t in texts.items()}
    assert all(r.decoded == library.decode(r.ids) for r in found)


def test_packing(spark, docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    found = pack_documents(docs, f"{TOKENIZERS}/word_bpe_49k.json", capacity=512, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in documents():
        ids = [i for _, part, _ in sorted(pieces[doc_id]) for i in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert {n for _, _, n in pieces[doc_id]} == {len(ids)}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert pack_documents(docs.limit(0), f"{TOKENIZERS}/word_bpe_49k.json").count() == 0


def test_fill_pattern_is_closest_to_capacity():
    rnd = np.random.default_rng(2)
    for _ in range(200):
        counts = {int(k): int(v) for k, v in zip(rnd.integers(1, 40, 5), rnd.integers(1, 5, 5))}
        longest, sums = max(counts), {0}
        for length, n in (Counter(counts) - Counter({longest: 1})).items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        pattern = fill_pattern(counts, 60)
        assert all(n <= counts[length] for length, n in pattern.items()) and pattern[longest] >= 1
        assert sum(k * n for k, n in pattern.items()) == longest + max(s for s in sums if s <= 60 - longest)


def test_archives(spark):
    same = "<p>é</p>" * 200
    pages = [(1, "https://a.example/\r\n%41", same), (2, None, same), (3, "", "short"), (4, "x", "short"), (5, "x", None), (6, "y", same), (7, "z", "\r\n\r\nWARC/1.1" * 90)]
    space = Workspace(spark, "test")
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    warc.write_crawl(df, space.path("raw"), "2025-01-01T00:00:00Z")
    warc.normalise_archives(spark, space.path("raw"), space.path("warc"))
    found = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(spark, space.path("warc")).collect()}
    for page_id, url, html in pages:
        r, payload = found[page_id], (html or "").encode()
        assert (r.url, r.payload_bytes, r.payload_digest) == (url or "", len(payload), hashlib.sha1(payload).hexdigest())
        revisits = page_id in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:6") if revisits else ("response", None))
        assert revisits or bytes(r.payload) == payload
    wanted = spark.createDataFrame([("urn:page:7",), ("urn:page:3",), ("absent",)], "record_id string")
    assert {r.record_id: r for r in warc.fetch_records(spark, space.path("warc"), wanted).collect()} == {f"urn:page:{i}": found[i] for i in (3, 7)}
    warc.write_crawl(df.limit(0), space.path("none"), "2025-01-01T00:00:00Z")
    warc.normalise_archives(spark, space.path("none"), space.path("none-warc"))
    assert warc.read_archives(spark, space.path("none-warc")).count() == 0


def test_chat_layouts(spark):
    # Chats made up for the test, with the template's own marks in their texts.
    nasty = "\\### assistant: </turn>\n\\\\ <b> # \\"
    records = [
        {"id": 1, "messages": [{"role": "user", "content": nasty}, {"role": "assistant", "content": nasty}]},
        {"id": 2, "conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": nasty}, {"from": "gpt", "value": None}]},
        {"id": 3, "instruction": "add", "input": "1 2", "output": "3"}, {"id": 4, "prompt": "p", "response": "r"},
        {"id": 5, "prompt": "p", "completion": "c", "system": "s"}, {"id": 6, "other": "x"}, {"id": 7, "prompt": "p"},
    ]
    pair, said = "array<struct<role:string,content:string>>", "array<struct<`from`:string,value:string>>"
    names = ("instruction", "input", "output", "prompt", "response", "completion", "system", "other")
    df = spark.createDataFrame(records, f"id long, messages {pair}, conversations {said}, " + ", ".join(f"{n} string" for n in names))
    back = {r.id: r for r in chat.read_conversations(chat.format_conversations(df, "id")).collect()}
    turns = {i: r.turns and [tuple(t) for t in r.turns] for i, r in back.items()}
    assert turns == {
        1: [("user", nasty), ("assistant", nasty)], 2: [("user", "hi"), ("assistant", nasty), ("assistant", "")], 3: [("user", "add"), ("user", "1 2"), ("assistant", "3")],
        4: [("user", "p"), ("assistant", "r")], 5: [("system", "s"), ("user", "p"), ("assistant", "c")], 6: None, 7: None}
    assert {i: r.learned for i, r in back.items()} == {1: nasty, 2: nasty, 3: "3", 4: "r", 5: "c", 6: None, 7: None}


def test_url_rules_and_model(spark):
    urls = ["https://A.Example.ORG/es/x?q", "http://example.org/en/12", "http://notexample.org/es/1", "x://b.com/de/#f", "//org/x", None, "", "http://org?x=://c.com/fr/", "s://fr.com/fr/1"]
    want = [("a.example.org", "/es/x", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("notexample.org", "/es/1", "org/"), ("b.com", "/de/", "com/de/"),
            ("", "", None), ("", "", None), ("", "", None), ("org", "", None), ("fr.com", "/fr/1", "com/fr/")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    found = url_filter.filter_urls(df, url_filter.CRAWL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == want
    assert [r.verdict for r in found if r.rule] == ["block", "block", "allow", "block", "allow"]
    # Held-out accuracy on URLs that rules label.
    pages = spark.read.parquet(data_path("sf0.1/pages.parquet")).select("page_id", "url")
    host, path = url_filter.url_parts(F.col("url"))
    rows = pages.withColumns({"host": host, "path": path}).withColumn("rule", url_filter.fitting_rule(F.col("host"), F.col("path"), url_filter.CRAWL_RULES)).where("rule is not null")
    rows = rows.withColumn("label", F.col("rule").isin("example.org/es/", "example.org/en/1", "com/de/").cast("int"))
    model = url_filter.train_url_model(rows.where("page_id % 4 > 0").select("url", "host", "path", "label"))
    right = model.score(rows.where("page_id % 4 = 0").select("url", "host", "path", "label")).agg(F.avg(((F.col("blocked") >= 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.9


def test_quality_counts(spark, docs):
    found = {r["row"]: r for r in quality_rules.judge_documents(docs, F.col("doc_id")).collect()}
    for doc_id, text, *_ in documents():
        text, r = text or "", found[doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.judge_documents(docs.limit(0), F.col("doc_id")).count() == 0


def test_quality_verdicts_match_labels(spark):
    folder = data_path("sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    by_model = quality_model.classify_documents(docs).select("row.doc_id", "kept")
    by_rules = quality_rules.judge_documents(docs, F.col("doc_id")).where("not base_failed").select(F.col("row").alias("doc_id"), "kept")
    for judged, clean, junk in ((by_model, 0.99, 0.3), (by_rules, 0.995, 0.05)):
        kept = {r.quality: r.kept for r in judged.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
        assert kept[1] > clean and kept[0] < junk


def test_short_texts_without_common_words_are_rejected(spark):
    # Sentences and keyword lists made up for the test, all of ordinary letters.
    rnd = np.random.default_rng(1)
    names = ["".join(rnd.choice(list("bdfgklmnprst")) + rnd.choice(list("aeiou")) for _ in range(3)) for _ in range(900)]
    def text(n, common):
        return " ".join(rnd.choice(quality_rules.COMMON_WORDS[:15] if rnd.random() < common else names) for _ in range(n))
    rows = [(i, text(40 + i % 80, 0.35), "en") for i in range(200)] + [(1000 + n, text(n, 0), "en") for n in (45, 60, 80, 100, 120)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id")).collect()
    assert not any(r.kept for r in judged if r.row >= 1000)
    assert sum(r.kept for r in judged if r.row < 1000) >= 190


def test_classifier_bears_odd_rows(docs):
    assert quality_model.classify_documents(docs).where("score between 0 and 1").count() == docs.count()
    assert quality_model.classify_documents(docs.limit(0)).count() == 0
