"""Times without a zone keep their clock reading in any session zone."""

from dutyworks.functions.dates import clock_start, seconds_between
from dutyworks.plans.quality import intake_violations


def test_clock_arithmetic_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:15 does not exist in New York on this day.
        df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:15:30.25' AS a, TIMESTAMP_NTZ '2025-03-10 03:30:31' AS b")
        row = df.select(clock_start("a").cast("string"), clock_start("a", "minute").cast("string"),
                        seconds_between("a", "b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2025-03-09 02:00:00", "2025-03-09 02:15:00", 25 * 3600 + 15 * 60)


def test_quantities_below_one_of_any_length(spark):
    values = ["-" + "9" * 60, "9" * 60, "0", "00", "-0", "1", "01"]
    requests = spark.createDataFrame(
        [(i, "1", "1", v, "1.00", "2025-01-01") for i, v in enumerate(values)],
        "seq bigint, user_id string, product_id string, quantity string, unit_cost string, declaration_date string")
    none = spark.createDataFrame([], "seq bigint, email string, company string")
    found = {r.row_key: r.rule for r in intake_violations(requests, none).collect()}
    assert found == dict.fromkeys((0, 2, 3, 4), "below_minimum")
