"""Fill-in-middle texts against a plain version that cuts lists of units."""

import hashlib
import re

from pyspark.sql import functions as F

from dutyworks.llm.infill import fill_in_middle, restore_text
from tests.llm.rows import SCHEMA, documents


def plainly(doc_id, text, unit, seed="7", percent=100, suffix_first=50):
    text = text or ""
    units = re.findall(unit, text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or c % 100 >= percent:
        return len(units), "plain", text, None, None
    if d % 100 < suffix_first:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_lines_are_cut_as_lists_are(spark):
    odd = ["\n", "\n\n\na", "a<", "x <P> y\nz", "<S\n>\n<M", "S>\nP>\n<", "$1\\2\n%d{3}\n", "\r\n a\u0085\n", "😀\n😀é\n", "end\n" * 30_000, "y" * 2_000_000]
    rows = [*documents(), *((100 + i, t, None, None, 0) for i, t in enumerate(odd)), (None, "a\nb\nc\n", None, None, 0)]
    docs = spark.createDataFrame(rows + rows[:3], SCHEMA).withColumns({c: F.lit("clash") for c in ("n", "form", "output", "id", "h0", "low")})
    found = fill_in_middle(docs).withColumn("back", restore_text(F.col("output"), F.col("form"))).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert len(found) == len(rows) + 3
    for r in found:
        assert tuple(r)[1:6] == plainly(r.doc_id, texts[r.doc_id], r"[^\n]*\n|[^\n]+") and r.back == texts[r.doc_id]
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_other_units_and_shares(spark):
    docs = spark.createDataFrame([(i, " ".join("word%d" % k for k in range(i))) for i in range(200)], "doc_id long, text string")
    found = fill_in_middle(docs, unit=r"\s*\S+", seed="a", percent=60, suffix_first_percent=20).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(tuple(r)[1:] == plainly(r.doc_id, texts[r.doc_id], r"\s*\S+", "a", 60, 20) for r in found)
    assert fill_in_middle(docs.limit(0)).collect() == []
