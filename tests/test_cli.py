"""The command line lists and runs jobs."""

import contextlib
import io

from dutyworks.__main__ import main
from tests.conftest import data_path


def test_list_and_run(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["list"]) == 0
        assert main(["run", "top_countries", "--tables", data_path("sf0.001"), "--show", "5"]) == 0
    text = out.getvalue()
    assert "declaration_ledger" in text and "declarations_count" in text
    assert main(["run", "no_such_job", "--tables", data_path("sf0.001")]) == 2


def test_jobs_with_an_input(spark, tmp_path, capsys):
    tables = data_path("sf0.001")
    known = spark.read.parquet(f"{tables}/products.parquet").limit(1)
    known.selectExpr("1L seq", "'Lamp' name", "'940510' hs_code", "category_id", "country_id").write.parquet(f"{tmp_path}/products")
    assert main(["run", "register_products", "--tables", tables]) == 2
    assert main(["run", "register_products", "--tables", tables, "--input", f"{tmp_path}/products", "--show", "5"]) == 0
    assert "Lamp" in capsys.readouterr().out
    for changed in (True, False):  # the first run stores the ledger, the second finds no change
        out = f"{tmp_path}/changes-{changed}"
        assert main(["run", "upsert_ledger", "--tables", tables, "--input", f"{tmp_path}/ledger", "--out", out]) == 0
        assert any(r.rows for r in spark.read.parquet(out).collect()) == changed
