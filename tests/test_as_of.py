"""The as-of rate join on small made-up rows, against a brute-force lookup."""

import datetime as dt
import random
from decimal import Decimal

from dutyworks.operators.rates import attach_rate, rate_periods
from dutyworks.schemas import TARIFF_RATES

D = dt.date


def brute(rates, country, category, on):
    if country is None or category is None or on is None:
        return None
    live = [r for r in rates if r[1] == country and r[2] == category and r[4] <= on]
    if not live:
        return None
    return max(live, key=lambda r: (r[4], r[0]))[0]


def test_as_of_matches_brute_force(spark):
    rng = random.Random(11)
    rates = []
    for i in range(1, 120):
        day = D(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 400))
        rates.append((i, rng.randint(1, 4), rng.randint(1, 3), Decimal(rng.randint(0, 9999)) / 100, day))
    # Ties on one date, a rate far in the future, and a pair with one rate.
    rates += [(500, 1, 1, Decimal("1.00"), D(2024, 3, 1)), (501, 1, 1, Decimal("2.00"), D(2024, 3, 1)),
              (502, 2, 2, Decimal("3.00"), D(2030, 1, 1)), (503, 9, 9, Decimal("0.00"), D(2024, 1, 1))]
    probes = [(k, rng.randint(1, 4), rng.randint(1, 3), D(2023, 12, 1) + dt.timedelta(days=rng.randint(0, 600)))
              for k in range(1, 400)]
    # Odd probes: NULL pair or date, exact period starts, before every rate.
    probes += [(1000, None, 1, D(2024, 5, 1)), (1001, 1, None, D(2024, 5, 1)), (1002, 1, 1, None),
               (1003, 1, 1, D(2024, 3, 1)), (1004, 9, 9, D(2024, 1, 1)), (1005, 9, 9, D(2023, 12, 31)),
               (1006, 2, 2, D(2031, 1, 1)), (1007, 7, 7, D(2024, 6, 1)), (1008, 1, 1, D(9999, 12, 1))]
    r = spark.createDataFrame(rates, TARIFF_RATES)
    p = spark.createDataFrame(probes, "k bigint, country_id bigint, category_id bigint, on_date date")
    got = {row.k: row.rate_id for row in
           attach_rate(p, rate_periods(r), "on_date", how="left").collect()}
    want = {k: brute(rates, c, g, d) for k, c, g, d in probes}
    assert got == want
    assert got[1003] == 501
