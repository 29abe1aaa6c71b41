"""Declared schemas of the stored tables and of the request feeds.

Parquet does not enforce NOT NULL, so every field is nullable here; the data
quality jobs in :mod:`dutyworks.plans.quality` check the required columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 2)
DUE = T.DecimalType(29, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _struct(
    ("id", ID),
    ("email", T.StringType()),
    ("company", T.StringType()),
    ("role", T.StringType()),
    ("created_at", T.TimestampNTZType()),
)

COUNTRIES = _struct(("id", ID), ("name", T.StringType()), ("iso_code", T.StringType()))

PRODUCT_CATEGORIES = _struct(("id", ID), ("name", T.StringType()))

PRODUCTS = _struct(
    ("id", ID),
    ("name", T.StringType()),
    ("hs_code", T.StringType()),
    ("category_id", ID),
    ("country_id", ID),
)

TARIFF_RATES = _struct(
    ("id", ID),
    ("country_id", ID),
    ("category_id", ID),
    ("rate_value", RATE),
    ("effective_from", T.DateType()),
)

IMPORT_DECLARATIONS = _struct(
    ("id", ID),
    ("user_id", ID),
    ("product_id", ID),
    ("quantity", T.IntegerType()),
    ("unit_cost", MONEY),
    ("status", T.StringType()),
    ("declaration_date", T.DateType()),
)

PAYMENTS = _struct(
    ("id", ID),
    ("declaration_id", ID),
    ("amount", MONEY),
    ("status", T.StringType()),
    ("paid_at", T.TimestampNTZType()),
)

PAYMENT_CALLBACKS = _struct(
    ("seq", ID),
    ("payment_id", ID),
    ("outcome", T.StringType()),
    ("ts", T.TimestampNTZType()),
    ("received_at", T.TimestampNTZType()),
)

DECLARATION_REQUESTS = _struct(
    ("seq", ID),
    ("received_at", T.TimestampNTZType()),
    ("user_id", T.StringType()),
    ("product_id", T.StringType()),
    ("quantity", T.StringType()),
    ("unit_cost", T.StringType()),
    ("declaration_date", T.StringType()),
)

PAYMENT_REQUESTS = _struct(
    ("seq", ID),
    ("requested_at", T.TimestampNTZType()),
    ("declaration_id", ID),
)

SIGNUP_REQUESTS = _struct(
    ("seq", ID),
    ("received_at", T.TimestampNTZType()),
    ("email", T.StringType()),
    ("company", T.StringType()),
)

TARIFF_MEASURES = _struct(
    ("seq", ID),
    ("country", T.StringType()),
    ("iso_code", T.StringType()),
    ("category", T.StringType()),
    ("product", T.StringType()),
    ("hs_code", T.StringType()),
    ("rate_value", RATE),
    ("quantity", T.IntegerType()),
    ("unit_cost", MONEY),
)

# Stored domain tables, in dependency order.
DOMAIN_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "countries": COUNTRIES,
    "product_categories": PRODUCT_CATEGORIES,
    "products": PRODUCTS,
    "tariff_rates": TARIFF_RATES,
    "import_declarations": IMPORT_DECLARATIONS,
    "payments": PAYMENTS,
}

# Feeds of requests and provider messages.
FEEDS: dict[str, T.StructType] = {
    "payment_callbacks": PAYMENT_CALLBACKS,
    "declaration_requests": DECLARATION_REQUESTS,
    "payment_requests": PAYMENT_REQUESTS,
    "signup_requests": SIGNUP_REQUESTS,
    "tariff_measures": TARIFF_MEASURES,
}

ALL_TABLES: dict[str, T.StructType] = {**DOMAIN_TABLES, **FEEDS}

# Required (NOT NULL) columns of the domain tables: all but these two.
OPTIONAL_COLUMNS = {("products", "hs_code"), ("payments", "paid_at")}

# Enumerations of the stored tables, as declared by the schema.
USER_ROLES = ("importer", "admin")
DECLARATION_STATUSES = ("draft", "submitted", "paid")
PAYMENT_STATUSES = ("pending", "completed", "failed")


def schema_of(name: str) -> T.StructType:
    """Declared schema of a stored table or feed."""
    try:
        return ALL_TABLES[name]
    except KeyError as exc:
        raise KeyError(f"unknown table {name!r}") from exc
