"""Typed reads in several formats, and JDBC read options."""

import pytest

from dutyworks.schemas import IMPORT_DECLARATIONS
from dutyworks.sources.jdbc import jdbc_read_options
from dutyworks.sources.tables import Tables, read_table
from tests.compare import rows
from tests.conftest import data_path


@pytest.mark.parametrize("fmt", ["csv", "json", "orc", "parquet"])
def test_round_trip_formats(spark, tmp_path, fmt):
    src = read_table(spark, "import_declarations", data_path("odd") + "/import_declarations.parquet")
    path = str(tmp_path / f"import_declarations.{fmt}")
    writer = src.write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    back = Tables(spark, str(tmp_path), fmt=fmt).raw("import_declarations")
    assert back.schema == IMPORT_DECLARATIONS
    assert sorted(rows(back.collect()), key=repr) == sorted(rows(src.collect()), key=repr)


def test_declared_schema_is_applied(spark):
    df = Tables(spark, data_path("sf0.001")).raw("payments")
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "bigint", "bigint", "decimal(12,2)", "string", "timestamp_ntz"]


def test_jdbc_read_is_split_on_id():
    opts = jdbc_read_options("jdbc:example://db/duty", "payments", 1, 1_000_000, 16, {"user": "reader"})
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "16"
    assert opts["lowerBound"] == "1" and opts["upperBound"] == "1000000" and opts["user"] == "reader"
    with pytest.raises(ValueError):
        jdbc_read_options("jdbc:example://db/duty", "payments", 10, 1, 4)
