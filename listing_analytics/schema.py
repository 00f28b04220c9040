"""Declared schemas of the listing, offer and invoice tables.

Every table is read with a fixed schema; nothing is inferred. Timestamps are
``TIMESTAMP_NTZ`` holding UTC instants, money is ``DOUBLE``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DoubleType()
INT = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampNTZType()
DT = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROPERTY_TYPE = _struct(("id", L), ("name", S), ("create_date", TS))

PARTNER = _struct(("id", L), ("name", S), ("create_date", TS))

PROPERTY = _struct(
    ("id", L),
    ("name", S),
    ("expected_price", D),
    ("selling_price", D),
    ("state", S),
    ("property_type_id", L),
    ("bedrooms", INT),
    ("garden", B),
    ("invoice_id", L),
    ("create_date", TS),
    ("write_date", TS),
)

OFFER = _struct(
    ("id", L),
    ("property_id", L),
    ("partner_id", L),
    ("price", D),
    ("status", S),
    ("validity", INT),
    ("deadline", DT),
    ("create_date", TS),
    ("write_date", TS),
)

INVOICE = _struct(
    ("id", L),
    ("partner_id", L),
    ("state", S),
    ("move_type", S),
    ("invoice_date", DT),
    ("date", DT),
    ("amount_total", D),
    ("amount_total_signed", D),
)

INVOICE_LINE = _struct(
    ("id", L),
    ("invoice_id", L),
    ("name", S),
    ("quantity", D),
    ("price_unit", D),
)

USER_ACTION = _struct(
    ("seq", L),
    ("ts", TS),
    ("role", S),
    ("actor_partner_id", L),
    ("action", S),
    ("property_id", L),
    ("offer_id", L),
    ("new_property_id", L),
    ("new_offer_id", L),
    ("partner_id", L),
    ("price", D),
    ("validity", INT),
    ("deadline", DT),
    ("name", S),
    ("expected_price", D),
    ("selling_price", D),
    ("property_type_id", L),
    ("bedrooms", INT),
    ("garden", B),
    ("set_fields", T.ArrayType(S, True)),
)

REPORT = _struct(
    ("id", L),
    ("property_id", L),
    ("name", S),
    ("create_date", TS),
    ("state", S),
    ("property_type_id", L),
    ("expected_price", D),
    ("selling_price", D),
    ("best_offer", D),
    ("offer_count", L),
    ("days_to_sell", D),
)

TABLES: dict[str, T.StructType] = {
    "property_type": PROPERTY_TYPE,
    "partner": PARTNER,
    "property": PROPERTY,
    "offer": OFFER,
    "invoice": INVOICE,
    "invoice_line": INVOICE_LINE,
    "user_action": USER_ACTION,
}

# Workflow states a listing may hold, and decisions an offer may carry
# (NULL status means the offer is still pending).
PROPERTY_STATES = ("new", "sold", "canceled")
OFFER_STATUSES = ("accepted", "refused", "expired")

# Every command the log may carry.
ACTIONS = (
    "create_offer",
    "update_offer",
    "accept_offer",
    "refuse_offer",
    "delete_offer",
    "sell",
    "cancel",
    "create_property",
    "update_property",
    "delete_property",
)
