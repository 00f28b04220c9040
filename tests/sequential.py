"""A plain model of the command log: one command after the other over all listings, in one process.

It shares the rules of single commands with the replay, and none of how that deals, orders,
undoes or expires anything.
"""

from __future__ import annotations

import copy
import datetime as dt

from listing_analytics import schema as S
from listing_analytics.operators.replay import _Group
from listing_analytics.operators.validation import ROLE_ACTIONS

EPOCH = dt.date(1970, 1, 1)


def days(value):
    return (value - EPOCH).days if isinstance(value, dt.date) and not isinstance(value, dt.datetime) else value


class Model:
    def __init__(self, tables: dict):
        self.group = _Group()
        self.partners = {r["id"] for r in tables["partner"].collect()}
        self.types = {r["id"] for r in tables["property_type"].collect()}
        for kind in ("property", "offer"):
            for r in tables[kind].collect():
                self.group.load({"_kind": kind, "expired_on": None, **{k: days(v) for k, v in r.asDict().items()}})

    def apply(self, command) -> str:
        c = {k: days(v) for k, v in command.asDict().items()}
        if c["action"] not in S.ACTIONS:
            return "invalid_field"
        if c["action"] not in ROLE_ACTIONS.get(c["role"], ()):
            return "not_authorized"
        buyer = c["partner_id"]
        if c["action"] == "create_offer" and buyer is None:
            buyer = c["actor_partner_id"]
        c.update(outcome=None, partner_ok=buyer in self.partners, type_ok=c["property_type_id"] in self.types)
        return self.group.apply(c)

    def saved(self):
        return copy.deepcopy((dict(self.group.props), dict(self.group.offers), dict(self.group.invoices)))

    def restore(self, state) -> None:
        for table, rows in zip((self.group.props, self.group.offers, self.group.invoices), state):
            table.clear()
            table.update(rows)


def random_log(rnd, size: int) -> list[dict]:
    """A log made up for the tests: all actions, few listings and offers, several users, ids that exist nowhere, jumping dates."""
    out = []
    for _ in range(size):
        action = rnd.choice(["accept_offer", "refuse_offer", "update_offer", "update_offer", "delete_offer", "create_offer", "create_offer",
                             "create_offer", "sell", "cancel", "create_property", "update_property", "delete_property", "approve"])
        day = rnd.choice([0, 0, 0, 1, 2, 5, 9])
        out.append({
            "action": action, "role": rnd.choice(["manager"] * 5 + ["buyer", None]), "actor_partner_id": rnd.choice([1, 1, 2]),
            "ts": dt.datetime(2024, 3, 10 + day, rnd.randint(0, 23)) + dt.timedelta(days=len(out) // 12), "property_id": rnd.randint(1, 9), "offer_id": rnd.randint(1, 14),
            "new_property_id": rnd.randint(5, 9), "new_offer_id": rnd.randint(6, 14), "partner_id": rnd.choice([None, 1, 1, 9]),
            "price": rnd.choice([0.0, 89.0, 90.0, 150.0, 400.0, None]), "validity": rnd.choice([None, -3, 0, 1, 4]),
            "deadline": rnd.choice([None, dt.date(2024, 3, 12), dt.date(2024, 3, 20)]), "name": rnd.choice(["New", "New", " ", None]),
            "expected_price": rnd.choice([50.0, 100.0, 400.0, None]), "property_type_id": rnd.choice([None, 1, 3, 77]),
            "set_fields": rnd.choice([["price"], ["validity"], ["deadline"], ["price", "partner_id"]] if "offer" in action else [["expected_price"], ["name"], ["bedrooms"], []])})
    return out
