"""A hand-sized snapshot whose expected results are worked out by hand.

All rows are made up for the tests: three types (two named House), five
listings in every state, six offers and one invoice.
"""

from __future__ import annotations

import datetime as dt

from listing_analytics import schema as S

AS_OF = dt.datetime(2024, 3, 15, 12, 0)
CMD_TS = dt.datetime(2024, 3, 15, 9, 0)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str | None):
    return dt.date.fromisoformat(s) if s else None


def tables(spark, invoice_state: str = "posted") -> dict:
    created = ts("2020-01-01 00:00")
    types = [(1, "House", created), (2, "House", created), (3, "Flat", created)]
    partners = [(1, "Buyer One", created)]
    props = [
        (1, "P1", 100.0, None, "new", 1, 2, False, None, ts("2024-01-01 00:00"), ts("2024-01-01 00:00")),
        (2, "P2", 200.0, 190.0, "sold", 2, 2, False, 1, ts("2024-02-01 00:00"), ts("2024-02-11 12:00")),
        (3, "P3", 100.0, 95.0, "sold", None, 2, False, None, ts("2024-02-29 18:00"), ts("2024-03-01 00:00")),
        (4, "P4", 100.0, None, "canceled", 1, 2, False, None, ts("2024-03-02 00:00"), ts("2024-03-03 00:00")),
        (5, "P5", 300.0, 0.0, "sold", 3, 2, False, None, ts("2024-03-04 00:00"), ts("2024-03-06 00:00")),
    ]
    offer_rows = [
        (1, 1, 1, 89.0, None, 7, d("2024-03-14")),
        (2, 1, 1, 90.0, None, 7, d("2024-03-15")),
        (3, 1, 1, 120.0, "expired", 7, d("2024-01-08")),
        (4, 2, 1, 190.0, "accepted", 7, d("2024-02-12")),
        (5, 3, 1, 80.0, None, None, None),
        (6, 4, 1, 100.0, None, 7, d("2024-03-20")),
    ]
    offers = [(*r, created, created) for r in offer_rows]
    invoices = [(1, 1, invoice_state, "out_invoice", None, d("2024-02-11"), 190.0, 190.0)]
    lines = [(1, 1, "Sale of P2", 1.0, 190.0)]
    return {
        "property_type": spark.createDataFrame(types, S.PROPERTY_TYPE),
        "partner": spark.createDataFrame(partners, S.PARTNER),
        "property": spark.createDataFrame(props, S.PROPERTY),
        "offer": spark.createDataFrame(offers, S.OFFER),
        "invoice": spark.createDataFrame(invoices, S.INVOICE),
        "invoice_line": spark.createDataFrame(lines, S.INVOICE_LINE),
    }


def commands(spark, rows: list[dict]):
    """A command log from partial rows; missing fields are NULL, seq follows the list."""
    out = []
    for i, r in enumerate(rows, start=1):
        full = {f.name: None for f in S.USER_ACTION}
        full.update(seq=i, ts=CMD_TS, role="manager", actor_partner_id=1)
        full.update(r)
        out.append(tuple(full[f.name] for f in S.USER_ACTION))
    return spark.createDataFrame(out, S.USER_ACTION)
