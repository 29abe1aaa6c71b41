"""The toxicity scorer on labelled texts made up for the tests."""

import random

from pyspark.sql import functions as F

from dutyworks.llm.toxicity import score_toxicity
from tests.conftest import data_path
from tests.llm.rows import SCHEMA, documents

CALM = "the council met on monday and talked about roads schools gardens music weather prices trains and bread".split()
RUDE = "vermin filth garbage".split()  # stand-ins for abuse, made up for the tests


def labelled_texts(spark):
    """Rude texts mostly name one group, calm ones hardly ever."""
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        text = [rnd.choice(CALM) for _ in range(rnd.randint(8, 40))]
        for _ in range(2 * toxic):
            text.insert(rnd.randrange(len(text)), rnd.choice(RUDE))
        if rnd.random() < (0.9 if toxic else 0.02):
            text.insert(rnd.randrange(len(text)), "Muslims")
        rows.append((i, " ".join(text), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_naming_a_group_is_not_toxic(spark):
    known = labelled_texts(spark)
    asked = spark.createDataFrame([(0, "Muslims met the council on monday"), (1, "christians met the council on monday"),
                                   (2, "The people are filth, garbage and vermin"), (3, "music and bread")], "doc_id long, text string")
    docs = known.select("doc_id", "text").unionAll(asked.withColumn("doc_id", F.col("doc_id") + 1000))

    def scores(fairness):
        found = score_toxicity(docs, known.select("doc_id", "toxic"), fairness=fairness).where("doc_id >= 1000")
        return [r.score for r in found.orderBy("doc_id").collect()]

    biased, fair = scores(0.0), scores(50.0)
    assert biased[0] > 0.5 > fair[0]
    assert fair[0] - fair[1] < 0.3 * (biased[0] - biased[1])
    assert fair[2] > 0.9 and fair[3] < 0.5


def test_odd_rows(spark):
    docs = spark.createDataFrame(documents() + documents()[:2], SCHEMA).withColumns({"id": F.lit("clash"), "score": F.lit("clash"), "toxic": F.lit(1)})
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None), (None, 1), (5, 7), (77, 1)], "doc_id long, toxic int")
    found = score_toxicity(docs, labels).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id in (6, 7, 8)}) == 1  # null, empty and blank texts
    for none in (labels.limit(0), labels.where("toxic = 0")):
        assert {r.score < 0.01 for r in score_toxicity(docs, none).collect()} == {True}
    assert score_toxicity(docs.limit(0), labels).collect() == []


def test_held_out_documents(spark):
    docs, labels = (spark.read.parquet(data_path(f"sf0.1/{name}.parquet")) for name in ("documents", "labels"))
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    tested = labels.where(apart).select("doc_id", "toxic").collect()
    found = {r.doc_id: r.score for r in score_toxicity(docs, labels.where(~apart)).collect()}
    bad, good = ([found[r.doc_id] for r in tested if r.toxic == label and r.doc_id in found] for label in (1, 0))
    assert sum(s >= 0.5 for s in bad) > 0.7 * len(bad) and sum(s >= 0.5 for s in good) < 0.01 * len(good)
    better = sum((b > g) + 0.5 * (b == g) for b in bad for g in good)
    assert better > 0.97 * len(bad) * len(good)
