"""Replay of the mixed user command log against the snapshot tables.

Commands of different actions interact (an accept sells a listing, which
blocks later offers; a created listing can be patched, sold and deleted later
in the log), so the log is applied one command at a time in ``seq`` order.
No rule spans two listings, so the sequential part runs per listing:

1. Authorisation, value checks against fixed tables (buyers, types) and the
   routing of every command to the listing it affects are joins.
2. Offer commands are routed to the listing that owns the offer, whether it
   is in the snapshot or created earlier in the log. Listings that could own
   the same offer id are merged into one component by label propagation, so
   every dependency stays inside one group.
3. Rows are hash-partitioned by group and sorted (snapshot rows first, then
   commands by seq); ``mapInArrow`` streams each partition through a small
   state machine holding one group's listings and the offers its commands
   name. Commands pass through one at a time and are never held together;
   offers that no command names never enter the group.
4. Their fate follows from the group's bulk events: a delete of the listing
   removes them, and an accepted sale refuses those still pending. Both are
   joins on ``property_id``.

Commands may belong to calls (see ``operators.calls``): then the commands of a
call apply together, in the place of its last one, and a call that is marked as
undone, or that has a rejected command in the group, leaves no trace in it. With
a ``Clock`` the fold also expires offers as time passes.

The result is a ``Batch`` with one outcome per distinct seq and the new
property, offer, invoice and invoice-line snapshots.
"""

from __future__ import annotations

import bisect
import datetime as dt
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_analytics import schema as S
from listing_analytics.functions.components import connected_components
from listing_analytics.functions.joins import join_known, join_spread
from listing_analytics.functions.predicates import PRICE_FLOOR_SHARE
from listing_analytics.operators.validation import authorize_commands
from listing_analytics.operators.workflow import (DEFAULT_BEDROOMS, DEFAULT_VALIDITY, OFFER_PATCH_FIELDS,
                                                  PROPERTY_PATCH_FIELDS, SALE_LINE_PREFIX, Batch)
from listing_analytics.sources.commands import distinct_commands

OFFER_ACTIONS = ("update_offer", "accept_offer", "refuse_offer", "delete_offer")
LISTING_ACTIONS = ("sell", "cancel", "update_property", "delete_property", "create_offer")
# Listing values that sites outside are told about.
FEED_FIELDS = ("name", "expected_price", "selling_price", "state", "property_type_id", "bedrooms", "garden")

_FOLD_FIELDS = [
    ("_g", T.LongType()), ("_kind", T.StringType()), ("seq", T.LongType()), ("ts", T.TimestampNTZType()),
    ("role", T.StringType()), ("actor_partner_id", T.LongType()), ("action", T.StringType()),
    ("id", T.LongType()), ("property_id", T.LongType()), ("offer_id", T.LongType()),
    ("new_property_id", T.LongType()), ("new_offer_id", T.LongType()), ("partner_id", T.LongType()),
    ("price", T.DoubleType()), ("validity", T.IntegerType()), ("deadline", T.DateType()),
    ("name", T.StringType()), ("expected_price", T.DoubleType()), ("selling_price", T.DoubleType()),
    ("property_type_id", T.LongType()), ("bedrooms", T.IntegerType()), ("garden", T.BooleanType()),
    ("set_fields", T.ArrayType(T.StringType())), ("state", T.StringType()), ("status", T.StringType()),
    ("invoice_id", T.LongType()), ("create_date", T.TimestampNTZType()), ("write_date", T.TimestampNTZType()),
    ("partner_ok", T.BooleanType()), ("type_ok", T.BooleanType()),
    ("outcome", T.StringType()), ("deleted", T.BooleanType()), ("accept_ts", T.TimestampNTZType()),
    ("accept_seq", T.LongType()), ("call", T.LongType()), ("undone", T.BooleanType()), ("expired_on", T.DateType()),
    ("since", T.LongType()),
]
FOLD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _FOLD_FIELDS])
_ARROW_SCHEMA = pa.schema([
    (n, {T.LongType(): pa.int64(), T.StringType(): pa.string(), T.TimestampNTZType(): pa.timestamp("us"),
         T.DoubleType(): pa.float64(), T.IntegerType(): pa.int32(), T.DateType(): pa.date32(),
         T.BooleanType(): pa.bool_()}.get(t, pa.list_(pa.string())))
    for n, t in _FOLD_FIELDS])

PROPERTY_COLS = [f.name for f in S.PROPERTY]
OFFER_COLS = [f.name for f in S.OFFER]

# The fold runs in Python workers; ship its code with the task so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _blank(name) -> bool:
    return name is None or re.fullmatch(r"\s*", name, re.ASCII) is not None


def _below_floor(price, expected) -> bool:
    return price is not None and price != 0 and price < PRICE_FLOOR_SHARE * (expected or 0.0)


# Dates are numbers of days since 1970 here: Python's own end with the year 9999, Spark's don't.
_EPOCH = dt.date(1970, 1, 1).toordinal()


def _day(ts: dt.datetime) -> int:
    return ts.toordinal() - _EPOCH


def _int32(n: int) -> int:
    """``n`` as Spark's 32-bit day arithmetic leaves it."""
    return (n + 2 ** 31) % 2 ** 32 - 2 ** 31


@dataclass
class Clock:
    """The latest day seen so far in a log: its steps (first seq of the day, the seq before it, day), and the last seq."""

    steps: list[tuple[int, int, int]]
    last_seq: int

    def expiry(self, deadline: int | None, since: int, seq: int) -> int | None:
        """The day on which an offer left pending at ``since`` expired, if a later command up to ``seq`` came after its deadline."""
        if deadline is None or since >= min(seq, self.last_seq):
            return None
        at = bisect.bisect_right(self.steps, deadline, key=lambda step: step[2])
        if at == len(self.steps):
            return None
        first, _, day = self.steps[at]
        if first > since:
            return day if first <= seq else None
        # The clock was past the deadline already: the very next command expires the offer.
        now = bisect.bisect_right(self.steps, since, key=lambda step: step[0])
        return self.steps[now][2] if now < len(self.steps) and self.steps[now][1] == since else self.steps[now - 1][2]


class _Offer:
    """An offer's values, read by name as from a dict but in less space: a busy listing has millions of them."""

    __slots__ = (*OFFER_COLS, "expired_on", "since")

    def __init__(self, values: dict):
        for name in self.__slots__:
            setattr(self, name, values.get(name))

    def __getitem__(self, name: str):
        return getattr(self, name)

    def keys(self) -> tuple[str, ...]:
        return self.__slots__


class _Table(dict):
    """Rows by key. Rows are replaced, never changed, so that a journal of replaced rows can bring them back."""

    journal: list | None = None

    def put(self, key: int, row: dict) -> None:
        if self.journal is not None:
            self.journal.append((self, key, self.get(key)))
        self[key] = row

    def drop(self, key: int) -> dict | None:
        row = self.pop(key, None)
        if row is not None and self.journal is not None:
            self.journal.append((self, key, row))
        return row


class _Group:
    """Sequential state of one group of listings while its commands apply.

    An accepted sale refuses the listing's other pending offers. With ``late``, each is refused when
    it is next looked at, so that a sale, or taking it back, doesn't go through all of them.
    """

    def __init__(self, clock: Clock | None = None, late: bool = False):
        self.props, self.offers, self.bulk, self.invoices, self.sales = (_Table() for _ in range(5))
        self.late = late
        self.loaded_props: set[int] = set()
        self.loaded_offers: set[int] = set()
        self.clock = clock

    def load(self, r: dict) -> None:
        """Take a snapshot listing or offer row of the group (they precede its commands)."""
        if r["_kind"] == "property":
            self.props[r["id"]] = {c: r[c] for c in PROPERTY_COLS}
            self.loaded_props.add(r["id"])
        else:
            self.offers[r["id"]] = _Offer({**r, "since": -1})
            self.loaded_offers.add(r["id"])

    def apply(self, c: dict) -> str:
        """Apply one command (commands arrive in seq order) and return its outcome."""
        if c["outcome"] is not None:
            return c["outcome"]
        return getattr(self, c["action"])(c)

    def begin(self) -> None:
        """Remember from now on what changes."""
        self.journal: list = []
        self._write_to(self.journal)

    def keep(self) -> None:
        """Remember changes no longer."""
        self._write_to(None)

    def _write_to(self, journal: list | None) -> None:
        for table in (self.props, self.offers, self.bulk, self.invoices, self.sales):
            table.journal = journal

    def undo(self) -> None:
        """Take back every change since ``begin``."""
        for table, key, row in reversed(self.journal):
            if row is None:
                del table[key]
            else:
                table[key] = row

    def ended(self, seq: int | None) -> list[dict]:
        """Offers that were pending, as they stood before they changed since the last call; ``seq`` changed them."""
        rows = [{**o, "_kind": "ended", "seq": seq} for table, _, o in self.journal if table is self.offers and o and o["status"] is None]
        self.journal.clear()
        return rows

    def listing_of(self, c: dict) -> int | None:
        """The listing that a command names or creates, or that its offer belongs to now."""
        if c["action"] in OFFER_ACTIONS:
            o = self.offers.get(c["offer_id"])
            return None if o is None else o["property_id"]
        return c["new_property_id" if c["action"] == "create_property" else "property_id"]

    # -- helpers ------------------------------------------------------------
    def _bulk(self, pid: int) -> dict:
        return self.bulk.get(pid, {"accept_ts": None, "accept_seq": None, "deleted": False})

    @staticmethod
    def _fields(c) -> list[str]:
        return list(dict.fromkeys(c["set_fields"] or []))

    def _offer(self, oid: int | None, seq: int) -> dict | None:
        """An offer as it stands before the command ``seq``: expired if the clock has passed its deadline, refused if another was accepted."""
        o = self.offers.get(oid)
        if o is not None and o["status"] is None:
            sale = self.sales.get(o["property_id"])
            day = self.clock.expiry(o["deadline"], o["since"], sale["seq"] if sale else seq) if self.clock else None
            if day is not None:
                o = self.put_offer({**o, "status": "expired", "expired_on": day})
            elif sale:
                o = self.put_offer({**o, "status": "refused", "write_date": sale["ts"]})
        return o

    def put_offer(self, values: dict) -> _Offer:
        o = _Offer(values)
        self.offers.put(o["id"], o)
        return o

    # -- actions ------------------------------------------------------------
    def create_offer(self, c) -> str:
        prop = self.props.get(c["property_id"])
        if prop is None:
            return "missing_reference"
        if prop["state"] == "sold":
            return "offer_on_sold"
        if c["new_offer_id"] is None or c["new_offer_id"] in self.offers or c["price"] is None:
            return "invalid_field"
        if not c["partner_ok"]:
            return "missing_reference"
        validity = c["validity"] if c["validity"] is not None else DEFAULT_VALIDITY
        self.put_offer({
            "id": c["new_offer_id"], "property_id": prop["id"],
            "partner_id": c["partner_id"] if c["partner_id"] is not None else c["actor_partner_id"],
            "price": c["price"], "status": None, "validity": validity,
            "deadline": _int32(_day(c["ts"]) + validity),
            "create_date": c["ts"], "write_date": c["ts"], "since": c["seq"] if self.clock else None})
        return "applied"

    def update_offer(self, c) -> str:
        o = self._offer(c["offer_id"], c["seq"])
        if o is None:
            return "missing_reference"
        if c["role"] == "buyer" and o["status"] is not None:
            return "offer_decided"
        fields = self._fields(c)
        if (not fields or any(f not in OFFER_PATCH_FIELDS for f in fields)
                or ("price" in fields and c["price"] is None)
                or ("partner_id" in fields and c["partner_id"] is None)):
            return "invalid_field"
        if "partner_id" in fields and not c["partner_ok"]:
            return "missing_reference"
        day = _day(c["ts"])
        new = {f: c[f] for f in ("price", "partner_id") if f in fields}
        if "validity" in fields:
            new.update(validity=c["validity"], deadline=_int32(day + (c["validity"] or 0)))
        if "deadline" in fields:
            new["deadline"] = c["deadline"]
            if c["deadline"] is not None:
                new["validity"] = _int32(c["deadline"] - day)
        self.put_offer({**o, **new, "write_date": c["ts"], "since": c["seq"] if self.clock else None})
        return "applied"

    def accept_offer(self, c) -> str:
        o = self._offer(c["offer_id"], c["seq"])
        prop = self.props.get(o["property_id"]) if o is not None else None
        if prop is None:
            return "missing_reference"
        if prop["state"] == "sold":
            return "already_sold"
        if _below_floor(o["price"], prop["expected_price"]):
            return "price_below_floor"
        ts, pid = c["ts"], prop["id"]
        self.put_offer({**o, "status": "accepted", "write_date": ts})
        self.props.put(pid, {**prop, "state": "sold", "selling_price": o["price"], "write_date": ts, "invoice_id": -o["id"]})
        self.sales.put(pid, {"seq": c["seq"], "ts": ts})
        if not self.late:
            for oid in [k for k, other in self.offers.items() if other["property_id"] == pid]:
                self._offer(oid, c["seq"])
            self.sales.drop(pid)
        b = self._bulk(pid)
        if b["accept_ts"] is None and not b["deleted"]:
            self.bulk.put(pid, {**b, "accept_ts": ts, "accept_seq": c["seq"]})
        self.invoices.put(c["seq"], {"id": o["id"], "partner_id": o["partner_id"], "price": o["price"],
                                     "write_date": ts, "name": prop["name"], "property_id": pid})
        return "applied"

    def refuse_offer(self, c) -> str:
        o = self._offer(c["offer_id"], c["seq"])
        if o is None:
            return "missing_reference"
        self.put_offer({**o, "status": "refused", "write_date": c["ts"]})
        return "applied"

    def delete_offer(self, c) -> str:
        return "missing_reference" if self.offers.drop(c["offer_id"]) is None else "applied"

    def _state_change(self, c, blocked_by: str, reason: str, new_state: str) -> str:
        prop = self.props.get(c["property_id"])
        if prop is None:
            return "missing_reference"
        if prop["state"] == blocked_by:
            return reason
        self.props.put(prop["id"], {**prop, "state": new_state, "write_date": c["ts"]})
        return "applied"

    def sell(self, c) -> str:
        return self._state_change(c, "canceled", "canceled_cannot_sell", "sold")

    def cancel(self, c) -> str:
        return self._state_change(c, "sold", "sold_cannot_cancel", "canceled")

    def create_property(self, c) -> str:
        if (c["new_property_id"] is None or c["new_property_id"] in self.props or _blank(c["name"])
                or c["expected_price"] is None):
            return "invalid_field"
        if c["property_type_id"] is not None and not c["type_ok"]:
            return "missing_reference"
        self.props.put(c["new_property_id"], {
            "id": c["new_property_id"], "name": c["name"], "expected_price": c["expected_price"],
            "selling_price": None, "state": "new", "property_type_id": c["property_type_id"],
            "bedrooms": c["bedrooms"] if c["bedrooms"] is not None else DEFAULT_BEDROOMS,
            "garden": c["garden"] if c["garden"] is not None else False, "invoice_id": None,
            "create_date": c["ts"], "write_date": c["ts"]})
        return "applied"

    def update_property(self, c) -> str:
        prop = self.props.get(c["property_id"])
        if prop is None:
            return "missing_reference"
        fields = self._fields(c)
        if (not fields or any(f not in PROPERTY_PATCH_FIELDS for f in fields)
                or ("name" in fields and _blank(c["name"]))
                or ("expected_price" in fields and c["expected_price"] is None)):
            return "invalid_field"
        if "property_type_id" in fields and c["property_type_id"] is not None and not c["type_ok"]:
            return "missing_reference"
        expected = c["expected_price"] if "expected_price" in fields else prop["expected_price"]
        if _below_floor(prop["selling_price"], expected):
            return "price_below_floor"
        self.props.put(prop["id"], {**prop, **{f: c[f] for f in fields}, "write_date": c["ts"]})
        return "applied"

    def delete_property(self, c) -> str:
        pid = c["property_id"]
        if self.props.drop(pid) is None:
            return "missing_reference"
        for oid in [k for k, o in self.offers.items() if o["property_id"] == pid]:
            self.offers.drop(oid)
        self.sales.drop(pid)
        self.bulk.put(pid, {"seq": c["seq"], **self._bulk(pid), "deleted": True})  # the first deletion counts
        return "applied"

    def final_rows(self) -> Iterator[dict]:
        """Final state of every listing and offer the group loaded or created, plus bulk events."""
        for pid in self.loaded_props | set(self.props):
            yield {**(self.props.get(pid) or {"id": pid}), "_kind": "property", "deleted": pid not in self.props}
        for oid in chain(self.offers, self.loaded_offers.difference(self.offers)):
            yield {**(self._offer(oid, self.clock.last_seq if self.clock else 0) or {"id": oid}), "_kind": "offer", "deleted": oid not in self.offers}
        for pid, b in self.bulk.items():
            yield {"_kind": "bulk", "property_id": pid, **b}
        for seq, inv in self.invoices.items():
            yield {"_kind": "invoice", "seq": seq, **inv}


def _column_values(col: pa.Array) -> list:
    """Python values of an Arrow column; numbers go through numpy, which is exact and fast."""
    n = len(col)
    if col.null_count == n:
        return [None] * n
    if pa.types.is_date32(col.type):
        col = col.cast(pa.int32())
    t = col.type
    if pa.types.is_integer(t) or pa.types.is_floating(t) or pa.types.is_boolean(t):
        values = col.fill_null(False if pa.types.is_boolean(t) else 0).to_numpy(zero_copy_only=False).tolist()
        if col.null_count:
            nulls = col.is_null().to_numpy(zero_copy_only=False).tolist()
            return [None if m else v for v, m in zip(values, nulls)]
        return values
    return col.to_pylist()


def _rows(batch: pa.RecordBatch) -> list[dict]:
    names = batch.schema.names
    columns = [_column_values(batch.column(i)) for i in range(batch.num_columns)]
    return [dict(zip(names, values)) for values in zip(*columns)]


def _batch(rows: list[dict]) -> pa.RecordBatch:
    columns = [[r.get(f.name) for r in rows] for f in _ARROW_SCHEMA]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int32()).cast(f.type) if pa.types.is_date32(f.type) else pa.array(c, f.type)
                                       for f, c in zip(_ARROW_SCHEMA, columns)], schema=_ARROW_SCHEMA)


def _fold_partition(calls: bool = False, clock: Clock | None = None, rejections_only: bool = False, versions: bool = False):
    """A function that folds every group of a partition as its rows stream past.

    Rows arrive sorted by group, then snapshot rows before commands, then call and
    seq, so a group's state is complete before its first command and commands are
    applied one by one without holding the group's commands in memory. With ``calls``,
    what the commands of a call change in the group is taken back if one of them is
    rejected there or the call is marked as undone. ``rejections_only`` leaves out the final rows.
    ``versions`` (not with ``calls``) adds each pending state of an offer that a command or the clock ended, as a row ``ended``.
    """

    def run(batches):
        out: list[dict] = []
        group, state, call, failed = None, None, None, False

        def end_group():
            """Add the group's final rows; of a large group they leave in many batches."""
            if failed:
                state.undo()
            if not versions:
                state.keep()
            if not rejections_only:
                for row in state.final_rows():
                    out.append({**row, "_g": group})
                    if len(out) >= 10_000:
                        yield _batch(out)
                        out.clear()
            if versions:
                out.extend(_tagged(group, state.ended(None)))

        for batch in batches:
            for row in _rows(batch):
                if state is None or row["_g"] != group:
                    if state is not None:
                        yield from end_group()
                    group, state, call, failed = row["_g"], _Group(clock, late=not versions), None, False
                    if versions:
                        state.begin()
                if row["_kind"] != "cmd":
                    state.load(row)
                    continue
                if calls and row["call"] != call:
                    if failed:
                        state.undo()
                    call, failed = row["call"], bool(row["undone"])
                    state.begin()
                pid = state.listing_of(row)
                outcome = state.apply(row)
                if versions:
                    out.extend(_tagged(group, state.ended(row["seq"])))
                failed = failed or (calls and outcome != "applied")
                if not rejections_only or outcome != "applied":
                    prices = state.props.get(pid, {})
                    out.append({"_g": group, "_kind": "outcome", "seq": row["seq"], "call": row["call"], "outcome": outcome, "property_id": pid,
                                "expected_price": prices.get("expected_price"), "selling_price": prices.get("selling_price")})
            if len(out) >= 10_000:
                yield _batch(out)
                out.clear()
        if state is not None:
            yield from end_group()
        if out:
            yield _batch(out)

    return run


def _tagged(group, rows: list[dict]) -> list[dict]:
    for r in rows:
        r["_g"] = group
    return rows


@dataclass
class RoutedLog:
    """A log whose commands are dealt to groups of listings.

    ``commands`` has every command with its group ``_g``, or with the ``outcome`` of those decided
    without one. ``rows`` has what the fold needs: commands, and the snapshot rows they can touch.
    ``merged`` lists the listings (``node``) that form a group (``label``) with others, if there are any.
    """

    commands: DataFrame
    rows: DataFrame
    merged: DataFrame | None = None


def with_group(df: DataFrame, labels: DataFrame | None, by: str) -> DataFrame:
    """Add ``_g``, the group of the listing ``_key``: its label among merged listings, or else the listing itself.

    Rows of a busy listing are dealt out by the column ``by``.
    """
    if labels is None:
        return df.withColumn("_g", F.col("_key"))
    labels = labels.select(F.col("node").alias("_key"), "label")
    return join_spread(df, labels, ["_key"], by, "left", ways=32).withColumn("_g", F.coalesce("label", "_key")).drop("label")


def route_commands(property_df: DataFrame, offer: DataFrame, property_type: DataFrame, partner: DataFrame,
                   user_action: DataFrame) -> RoutedLog:
    """Check each command's role and fixed values and find the group of listings it belongs to.

    A column ``call`` of ``user_action`` says which call a command belongs to.
    """
    cmds = authorize_commands(distinct_commands(user_action))
    # Static facts about buyers and types (fixed tables that no command changes).
    buyer = F.when(F.col("action") == "create_offer", F.coalesce("partner_id", "actor_partner_id")).otherwise(
        F.col("partner_id"))
    partners = partner.select(F.col("id").alias("_buyer"), F.lit(True).alias("partner_ok"))
    types = F.broadcast(property_type.select(F.col("id").alias("property_type_id"), F.lit(True).alias("type_ok")))
    cmds = (join_known(cmds.withColumn("_buyer", buyer), partners, "_buyer").drop("_buyer")
            .join(types, "property_type_id", "left")
            .withColumn("partner_ok", F.coalesce("partner_ok", F.lit(False)))
            .withColumn("type_ok", F.coalesce("type_ok", F.lit(False))))
    # Read several times below: cut the lineage once (survives executor loss, pins no memory).
    cmds = cmds.checkpoint()
    ok = F.col("allowed")

    # Which listing owns each offer id: snapshot rows and offers created by the log.
    created_owner = cmds.where(ok & (F.col("action") == "create_offer") & F.col("new_offer_id").isNotNull()
                               & F.col("property_id").isNotNull()).select(
        F.col("new_offer_id").alias("oid"), F.col("property_id").alias("pid"))
    named = (cmds.where(ok & F.col("action").isin(list(OFFER_ACTIONS))).select(F.col("offer_id").alias("oid"))
             .unionByName(created_owner.select("oid")).where(F.col("oid").isNotNull()).distinct())
    # Only offers that some command names can matter; the rest stay out of this shuffle.
    snapshot_owner = (offer.select(F.col("id").alias("oid"), F.col("property_id").alias("pid"))
                      .join(named, "oid", "left_semi"))
    owners = snapshot_owner.unionByName(created_owner).distinct()
    first_owner = owners.groupBy("oid").agg(F.min("pid").alias("owner"), F.count(F.lit(1)).alias("_n"))
    shared = owners.join(first_owner.where(F.col("_n") > 1), "oid").select(
        F.col("pid").alias("a"), F.col("owner").alias("b"))
    # No offer id has two possible owners as a rule; then each listing is a group of its own.
    labels = None if shared.isEmpty() else connected_components(shared)

    route = (F.when(F.col("action").isin(list(OFFER_ACTIONS)), F.col("owner"))
             .when(F.col("action") == "create_property", F.col("new_property_id"))
             .when(F.col("action").isin(list(LISTING_ACTIONS)), F.col("property_id")))
    cmds = join_known(cmds, first_owner.select(F.col("oid").alias("offer_id"), "owner"), "offer_id")
    cmds = with_group(cmds.withColumn("_key", F.when(ok, route)), labels, "seq")
    static = (F.when(~ok, F.col("reason"))
              .when(F.col("_g").isNull() & (F.col("action") == "create_property"), F.lit("invalid_field"))
              .when(F.col("_g").isNull(), F.lit("missing_reference")))
    # The joins leave all commands of a busy buyer, or of one kind, in a few partitions; every later read would find them there.
    cmds = cmds.withColumn("outcome", static).repartition("seq").checkpoint()

    grouped_cmds = cmds.where(F.col("_g").isNotNull())
    keys = grouped_cmds.select("_key", "_g").distinct()
    if labels is not None:  # a group also needs the listings that no command names but that hold its offers
        others = labels.select(F.col("node").alias("_key"), F.col("label").alias("_g")).join(keys.select("_g").distinct(), "_g", "left_semi")
        keys = keys.unionByName(others).distinct()
    offer_keys = (grouped_cmds.where(F.col("action").isin(list(OFFER_ACTIONS))).select(F.col("offer_id").alias("id"))
                  .unionByName(grouped_cmds.where(F.col("action") == "create_offer")
                               .select(F.col("new_offer_id").alias("id"))).where(F.col("id").isNotNull()).distinct())
    props_in = property_df.join(keys.withColumnRenamed("_key", "id"), "id", "inner")
    # All possible owners of an offer are in one group, so the first tells which.
    owner_group = with_group(first_owner.select(F.col("oid").alias("id"), F.col("owner").alias("_key")), labels, "id")
    offers_in = offer.join(offer_keys, "id", "left_semi").join(owner_group.select("id", "_g"), "id", "inner")

    def wide(df: DataFrame, kind: str) -> DataFrame:
        have = set(df.columns)
        return df.select(*[F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in FOLD_SCHEMA if f.name != "_kind"], F.lit(kind).alias("_kind")).select(
            *[f.name for f in FOLD_SCHEMA])

    rows = (wide(grouped_cmds.drop("state", "status", "invoice_id", "create_date", "write_date", "id"), "cmd")
            .unionByName(wide(props_in.withColumn("property_id", F.col("id")), "property"))
            .unionByName(wide(offers_in, "offer")))
    return RoutedLog(cmds, rows, labels)


def fold(rows: DataFrame, **how) -> DataFrame:
    """Apply routed commands group by group; ``how`` as in ``_fold_partition``."""
    # Rows of a group must meet in one task, contiguously; the fold is then one
    # Python pass per partition rather than one call per group.
    order = F.when(F.col("_kind") == "property", 0).when(F.col("_kind") == "offer", 1).otherwise(2)
    grouped = rows.repartition("_g").sortWithinPartitions("_g", order, "call", "seq")
    return grouped.mapInArrow(_fold_partition(**how), FOLD_SCHEMA).checkpoint()


def clock_of(commands: DataFrame, day: int | None = None) -> Clock:
    """The clock of a log (distinct ``seq``, ``ts``) that starts at ``day``. Collects a few rows per day of the log."""
    days = commands.groupBy(F.unix_date(F.to_date("ts")).alias("day")).agg(F.min("seq").alias("seq"))
    starts: list[tuple[int, int]] = []
    for first, found in sorted((r["seq"], r["day"]) for r in days.collect()):
        found = found if day is None else max(day, found)
        if not starts or found > day:
            starts.append((first, found))
        day = found
    reached = F.size(F.filter(F.array(*[F.lit(first) for first, _ in starts]), lambda first: first <= F.col("seq"))) if starts else F.lit(0)
    last = {r["reached"]: r["last"] for r in commands.groupBy(reached.alias("reached")).agg(F.max("seq").alias("last")).collect()}
    return Clock([(first, last.get(i, -1), found) for i, (first, found) in enumerate(starts)], max(last.values(), default=-1))


def expiry_step(clock: Clock) -> Column:
    """The first step of the clock past an offer's deadline, as (seq, day), or NULL."""
    steps = F.array(*[F.struct(F.lit(seq).cast("long").alias("seq"), F.lit(day).alias("day")) for seq, _, day in clock.steps])
    return F.array_min(F.filter(steps, lambda step: step["day"] > F.unix_date("deadline")))


def offers_after(folded: DataFrame, offer: DataFrame, clock: Clock | None = None) -> DataFrame:
    """All offers after a fold, with ``deleted`` and ``changed``: those that commands named, and the others
    after what happened to their listing and, with a clock, to their deadline."""
    columns = OFFER_COLS + (["expired_on"] if clock else [])
    touched = folded.where(F.col("_kind") == "offer")
    bulk = folded.where(F.col("_kind") == "bulk").select("property_id", F.col("deleted").alias("_gone"),
                                                        F.col("accept_ts").alias("_acc"), F.col("accept_seq").alias("_acc_seq"))
    untouched = join_spread(offer.join(touched.select("id"), "id", "left_anti"), bulk, ["property_id"], "id", "left")
    pending, expired = F.col("status").isNull(), F.lit(False)
    if clock:
        untouched = untouched.withColumn("_step", F.when(pending, expiry_step(clock)))
        expired = F.col("_step").isNotNull() & F.coalesce(F.col("_step.seq") <= F.col("_acc_seq"), F.lit(True))
    refused = pending & ~expired & F.col("_acc").isNotNull()
    new = {"status": F.when(refused, F.lit("refused")), "write_date": F.when(refused, F.col("_acc"))}
    if clock:
        new["status"] = new["status"].when(expired, F.lit("expired"))
        new["expired_on"] = F.when(expired, F.date_from_unix_date("_step.day"))
    gone = F.coalesce("_gone", F.lit(False))
    untouched = untouched.select(*[new[c].otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in columns],
                                 gone.alias("deleted"), (gone | refused | expired).alias("changed"))
    return untouched.unionByName(touched.select(*columns, "deleted", F.lit(True).alias("changed")))


def properties_after(folded: DataFrame, property_df: DataFrame) -> DataFrame:
    """All listings after a fold, with ``deleted`` and ``changed``."""
    touched = folded.where(F.col("_kind") == "property").select(*PROPERTY_COLS, "deleted", F.lit(True).alias("changed"))
    others = property_df.join(touched.select("id"), "id", "left_anti")
    return others.select(*PROPERTY_COLS, F.lit(False).alias("deleted"), F.lit(False).alias("changed")).unionByName(touched)


def new_tables(folded: DataFrame, property_df: DataFrame, offer: DataFrame, invoice: DataFrame,
               invoice_line: DataFrame) -> dict[str, DataFrame]:
    """The snapshot tables after a fold."""
    inv = folded.where(F.col("_kind") == "invoice")
    day = F.to_date("write_date")
    new_invoices = inv.select((-F.col("id")).alias("id"), "partner_id", F.lit("posted").alias("state"),
                              F.lit("out_invoice").alias("move_type"), day.alias("invoice_date"), day.alias("date"),
                              F.col("price").alias("amount_total"), F.col("price").alias("amount_total_signed"))
    new_lines = inv.select((-F.col("id")).alias("id"), (-F.col("id")).alias("invoice_id"),
                           F.concat(F.lit(SALE_LINE_PREFIX), F.coalesce("name", F.lit(""))).alias("name"),
                           F.lit(1.0).alias("quantity"), F.col("price").alias("price_unit"))
    return {"property": properties_after(folded, property_df).where(~F.col("deleted")).select(*PROPERTY_COLS),
            "offer": offers_after(folded, offer).where(~F.col("deleted")).select(*OFFER_COLS),
            "invoice": invoice.unionByName(new_invoices), "invoice_line": invoice_line.unionByName(new_lines)}


@dataclass
class ReplayedLog(Batch):
    """A batch with the prices that each applied command left its listing with."""

    price_history: DataFrame | None = None


def apply_command_log(property_df: DataFrame, offer: DataFrame, property_type: DataFrame, partner: DataFrame,
                      invoice: DataFrame, invoice_line: DataFrame, user_action: DataFrame,
                      split_above: int | None = None) -> ReplayedLog:
    """Apply the whole log in seq order; one outcome per distinct seq plus new snapshots.

    ``price_history`` has a row per applied command: the listing it concerned and that listing's
    asking and selling price directly after it, NULL when unset or when the listing is gone.
    The log of a listing with more than ``split_above`` commands is spread over many tasks.
    """
    from listing_analytics.operators import split_replay  # it builds on this module

    log = route_commands(property_df, offer, property_type, partner, user_action)
    cmds, folded = log.commands, split_replay.fold_log(log, split_replay.SPLIT_ABOVE if split_above is None else split_above)
    outcomes = (cmds.where(F.col("_g").isNull()).select("seq", "outcome")
                .unionByName(folded.where(F.col("_kind") == "outcome").select("seq", "outcome")))
    outcomes = outcomes.join(cmds.select("seq", "action"), "seq").select("seq", "action", "outcome")
    applied = folded.where((F.col("_kind") == "outcome") & (F.col("outcome") == "applied"))
    history = applied.select("seq", "property_id", "expected_price", "selling_price").join(
        cmds.select("seq", "ts", "action"), "seq")
    return ReplayedLog(outcomes, new_tables(folded, property_df, offer, invoice, invoice_line),
                       history.select("seq", "ts", "action", "property_id", "expected_price", "selling_price"))


def busiest_user(user_action: DataFrame) -> int | None:
    """The user with the most commands, the smallest id among equals."""
    counts = user_action.where("actor_partner_id is not null").groupBy("actor_partner_id").agg(F.count_distinct("seq").alias("n"))
    top = counts.orderBy(F.desc("n"), "actor_partner_id").first()
    return top["actor_partner_id"] if top else None


def withdraw_user_commands(tables: dict[str, DataFrame], user_action: DataFrame, actor: int | None) -> Batch:
    """The tables as if the user ``actor`` had never issued a command, and the other users' commands that now end differently.

    The log without the user is replayed whole. Of the log with the user, only groups that hold one of
    the user's commands are: everywhere else, all commands end as they do without the user.
    """
    from listing_analytics.operators import split_replay  # it builds on this module

    withdrawn = F.col("actor_partner_id").eqNullSafe(F.lit(actor).cast("long"))
    others = user_action.where(~withdrawn)
    after = apply_command_log(*[tables[t] for t in ("property", "offer", "property_type", "partner", "invoice", "invoice_line")], others)

    log = route_commands(*[tables[t] for t in ("property", "offer", "property_type", "partner")], user_action)
    touched = log.commands.where(withdrawn & F.col("_g").isNotNull()).select("_g").distinct().checkpoint()
    commands, rows = (df.join(touched, "_g", "left_semi") for df in (log.commands, log.rows))
    before = split_replay.fold_log(RoutedLog(commands, rows, log.merged)).where(F.col("_kind") == "outcome")
    changed = (after.outcomes.withColumnRenamed("outcome", "outcome_after")
               .join(before.select("seq", F.col("outcome").alias("outcome_before")), "seq").where("outcome_before != outcome_after")
               .join(commands.select("seq", "actor_partner_id"), "seq"))
    return Batch(changed.select("seq", "action", "actor_partner_id", "outcome_before", "outcome_after"), after.tables)


def listing_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Listings that differ between two listing tables, with their new values.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_fields`` names the fields that differ
    and is empty unless 'changed'. NULL equals NULL, and text compares exactly. The older table
    with these rows applied gives the newer one.
    """
    old, new = (df.select("id", F.struct(*FEED_FIELDS).alias(side)) for df, side in ((before, "_old"), (after, "_new")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{f}").eqNullSafe(F.col(f"_new.{f}")), F.lit(f)) for f in FEED_FIELDS]))
    rows = old.join(new, "id", "full_outer").select("id", change.alias("change"), differing.alias("_fields"), "_new")
    rows = rows.where((F.col("change") != "changed") | (F.size("_fields") > 0))
    named = F.when(F.col("change") == "changed", F.col("_fields")).otherwise(F.array().cast("array<string>"))
    return rows.select("id", "change", named.alias("changed_fields"), "_new.*")


def rejection_summary(outcomes: DataFrame) -> DataFrame:
    """Commands per (action as written, outcome) and their share of the action's commands."""
    counts = outcomes.groupBy("action", "outcome").agg(F.count(F.lit(1)).cast("bigint").alias("commands"))
    totals = outcomes.groupBy("action").agg(F.count(F.lit(1)).alias("_total"))
    return (counts.join(totals, counts["action"].eqNullSafe(totals["action"]))
            .select(counts["action"], "outcome", "commands", (F.col("commands") / F.col("_total")).alias("share")))
