"""Jobs without reference SQL, checked against brute-force Python over the
same tables: exact where the job is exact, within the stated tolerance
where it approximates."""

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import duckdb
import pytest

from dutyworks.plans import ledger, quality, reports
from dutyworks.schemas import FEEDS
from tests.conftest import data_path

FOLDERS = ["sf0.001", "odd"]


def table(folder, name):
    return duckdb.sql(f"SELECT * FROM '{data_path(folder)}/{name}.parquet'").fetchall()


def rank_ok(values, got, q, slack=0.01):
    """``got`` is a value whose ascending rank lies within ``slack`` x n of
    the exact rank of quantile ``q``."""
    vs = sorted(values)
    n = len(vs)
    target = q * n
    lo = sum(1 for v in vs if v < got)
    hi = sum(1 for v in vs if v <= got)
    return lo - slack * n <= target <= hi + slack * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_heavy_products(spark, folder):
    rows = table(folder, "import_declarations")
    n = len(rows)
    exact = Counter(r[2] for r in rows)
    got = {r.product_id: r.declarations for r in reports.approx_heavy_products(spark, data_path(folder)).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_importers_per_country(spark, folder):
    decl = set(table(folder, "import_declarations"))
    products = {r[0]: r for r in table(folder, "products")}
    countries = {r[0]: r[1] for r in table(folder, "countries")}
    users, ids = defaultdict(set), defaultdict(set)
    for d in decl:
        p = products.get(d[2])
        if p is None or p[4] not in countries:
            continue
        users[countries[p[4]]].add(d[1])
        ids[countries[p[4]]].add(d[0])
    got = {r.country: (r.importers, r.declarations)
           for r in reports.approx_importers_per_country(spark, data_path(folder)).collect()}
    assert set(got) == set(users)
    for name, (importers, declarations) in got.items():
        assert declarations == len(ids[name])
        assert abs(importers - len(users[name])) <= 0.05 * len(users[name])


@pytest.mark.parametrize("folder", FOLDERS)
def test_declared_value_quantiles(spark, folder):
    decl = set(table(folder, "import_declarations"))
    products = {r[0]: r for r in table(folder, "products")}
    cats = {r[0]: r[1] for r in table(folder, "product_categories")}
    values = defaultdict(list)
    for d in decl:
        p = products.get(d[2])
        if p is None or p[3] not in cats:
            continue
        values[cats[p[3]]].append(Decimal(d[3]) * d[4])
    got = reports.declared_value_quantiles(spark, data_path(folder)).collect()
    assert {r.category for r in got} == set(values)
    for r in got:
        assert r.declarations == len(values[r.category])
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert rank_ok(values[r.category], v, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payment_latency_percentiles(spark, folder):
    decl = {r[0]: r for r in set(table(folder, "import_declarations"))}
    first = {}
    for p in set(table(folder, "payments")):
        if p[3] == "completed" and p[4] is not None and p[1] in decl:
            first[p[1]] = min(first.get(p[1], p[4]), p[4])
    by_month = defaultdict(list)
    for did, paid in first.items():
        d = decl[did][6]
        by_month[d.replace(day=1)].append((paid.date() - d).days)
    got = reports.payment_latency_percentiles(spark, data_path(folder)).collect()
    assert {r.month for r in got} == set(by_month)
    for r in got:
        assert r.payments == len(by_month[r.month])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(by_month[r.month], v, q)


def _quote(q, c, r):
    x = (float(q) * float(c)) * (float(r) / 100)
    return Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_EVEN)


@pytest.mark.parametrize("folder", FOLDERS)
def test_float_vs_decimal_drift(spark, folder):
    rows = {r.id: r for r in ledger.declaration_ledger(spark, data_path(folder)).collect()}
    rates = {r.id: r.rate_value for r in ledger.declaration_rates(spark, data_path(folder)).collect()}
    expect = {}
    for did, r in rows.items():
        due = (Decimal(r.quantity) * r.unit_cost * rates[did] / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert due == r.due
        quoted = _quote(r.quantity, r.unit_cost, rates[did])
        if quoted != due:
            expect[did] = (due, quoted, quoted - due)
    got = {r.id: (r.due, r.quoted, r.difference)
           for r in ledger.float_vs_decimal_drift(spark, data_path(folder)).collect()}
    assert got == expect


DEC = re.compile(r"-?([0-9]+|[0-9]*\.[0-9]+)([eE][-+]?[0-9]+)?")
EMAIL = re.compile(r"[^@\s]+@[^@\s]*\.[^@\s]*")


def _strip(v):
    return None if v is None else re.sub(r"^\s+|\s+$", "", v)


def _date_ok(v):
    import datetime as dt
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def _whole(v):
    return DEC.fullmatch(v) and Decimal(v) == Decimal(v).to_integral_value()


def expected_intake(folder):
    out = set()
    for seq, _, u, p, q, c, d in table(folder, "declaration_requests"):
        for col, v in (("user_id", u), ("product_id", p)):
            v = _strip(v)
            if not v:
                out.add(("declaration_requests", seq, col, "blank"))
            elif not _whole(v):
                out.add(("declaration_requests", seq, col, "not_integer"))
        v = _strip(q)
        if not v:
            out.add(("declaration_requests", seq, "quantity", "blank"))
        elif not _whole(v):
            out.add(("declaration_requests", seq, "quantity", "not_integer"))
        elif Decimal(v) < 1:
            out.add(("declaration_requests", seq, "quantity", "below_minimum"))
        v = _strip(c)
        if not v:
            out.add(("declaration_requests", seq, "unit_cost", "blank"))
        elif not DEC.fullmatch(v):
            out.add(("declaration_requests", seq, "unit_cost", "not_number"))
        elif Decimal(v) * 100 != (Decimal(v) * 100).to_integral_value():
            out.add(("declaration_requests", seq, "unit_cost", "not_cents"))
        v = _strip(d)
        if not v:
            out.add(("declaration_requests", seq, "declaration_date", "blank"))
        elif not _date_ok(v):
            out.add(("declaration_requests", seq, "declaration_date", "bad_date"))
    for seq, _, email, company in table(folder, "signup_requests"):
        v = _strip(email)
        if not v:
            out.add(("signup_requests", seq, "email", "blank"))
        elif not EMAIL.fullmatch(v):
            out.add(("signup_requests", seq, "email", "bad_email"))
        if not _strip(company):
            out.add(("signup_requests", seq, "company", "blank"))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_check_intake(spark, folder):
    got = [tuple(r) for r in quality.check_intake(spark, data_path(folder)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_intake(folder)


def test_numbers_in_forms(spark):
    """The value decides, not the spelling; costs made up for the test."""
    quantities = {"173.0": None, "1e2": None, "+5": "not_integer", "5.": "not_integer", ".5e1": None, "1.5": "not_integer", "-0": "below_minimum",
                  "0.0": "below_minimum", "0.000e-99999999999": "below_minimum", "-3e0": "below_minimum", "10e-1": None, "1e-1": "not_integer", "\uff15": "not_integer"}
    costs = {"5.": "not_number", "+5": "not_number", ".50": None, "1.505": "not_cents", "": "blank", "1e": "not_number"}
    cases = [(q, "1", r) for q, r in quantities.items()] + [("1", c, r) for c, r in costs.items()]
    requests = spark.createDataFrame([(i, None, "1", "2.0", q, c, "2024-02-29") for i, (q, c, _) in enumerate(cases)], FEEDS["declaration_requests"])
    found = quality.intake_violations(requests, spark.createDataFrame([], FEEDS["signup_requests"])).collect()
    assert {r.row_key: r.rule for r in found} == {i: rule for i, (*_, rule) in enumerate(cases) if rule}
