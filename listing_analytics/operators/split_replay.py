"""The command log of a busy listing, replayed in many tasks.

The ordinary fold applies all commands of a listing one after the other in one task. That is needed
less than it seems, because a listing and its offers touch in few places:

- A listing exists from its creation to its deletion. A deletion takes all its offers with it, so
  the stretches between deletions (*spans*) have nothing in common.
- Within a span a listing is sold at most once, by a ``sell`` command or by the first acceptance
  that meets the price floor, and stays sold.
- Until then offers don't influence each other. So each offer's commands are applied on their own,
  as if the listing stayed open. This tells what every acceptance would have paid.
- The first acceptance that the asking price of its time allows is the sale. Once it is known, each
  offer's commands are applied again, with the sale in its place.

What a command sees of its listing (whether it exists, its asking price) comes from range-sorted scans
over the log, and what is left of the listing from aggregates. Only the commands of one *offer* meet
in a task. The result has the rows of ``replay.fold``.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_analytics import schema as S
from listing_analytics.functions.joins import join_spread
from listing_analytics.functions.predicates import below_price_floor, is_blank, is_exact
from listing_analytics.functions.ranking import latest_writes
from listing_analytics.operators import replay
from listing_analytics.operators.workflow import DEFAULT_BEDROOMS, PROPERTY_PATCH_FIELDS
from listing_analytics.sources.commands import set_fields, sets

#: A listing with more commands than this is replayed in many tasks.
SPLIT_ABOVE = 50_000

_SPAN = ["_g", "span"]
_OFFER_SCHEMA = T.StructType([*replay.FOLD_SCHEMA, T.StructField("span", T.LongType())])
_NEVER = 2 ** 63 - 1

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # as in replay: executors need no installed copy


def fold_log(log: replay.RoutedLog, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """Apply a routed log: busy listings in many tasks, all others one listing at a time.

    Listings that may own the same offer id depend on each other and always stay in one task.
    """
    busy = log.commands.where(F.col("_g").isNotNull()).groupBy("_g").count().where(F.col("count") > split_above).select("_g")
    if log.merged is not None:
        busy = busy.join(log.merged.select(F.col("label").alias("_g")), "_g", "left_anti")
    busy = F.broadcast(busy.checkpoint())  # few by their definition, so the log needn't move to find their rows
    if busy.isEmpty():
        return replay.fold(log.rows)
    return replay.fold(log.rows.join(busy, "_g", "left_anti")).unionByName(fold_split(log.rows.join(busy, "_g", "left_semi").checkpoint()))


def _is(*actions: str) -> Column:
    return F.col("action").isin(list(actions))


def _first(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("seq")))


def _spans(rows: DataFrame) -> DataFrame:
    """All commands with the span they fall in and ``life``: the listing as it is at its start in that span, and ``born``, its seq."""
    listings = rows.where("_kind = 'property'").dropDuplicates(["_g"])
    cmds = set_fields(rows.where("_kind = 'cmd'").drop("_kind", "id", "state", "status", "invoice_id", "create_date", "write_date",
                                                       "outcome", "deleted", "accept_ts", "accept_seq", "call", "undone", "expired_on"))
    creates = _is("create_property") & ~is_blank(F.col("name")) & F.col("expected_price").isNotNull() & (F.col("property_type_id").isNull() | F.col("type_ok"))
    deletes = _is("delete_property")
    cmds = latest_writes(cmds, ["_g"], "seq", {"there": (creates | deletes, ~deletes)}, inclusive=False)
    cmds = cmds.join(listings.select("_g", F.lit(True).alias("_given")), "_g", "left")
    cmds = cmds.withColumn("existed", F.coalesce("_last_there.v", "_given", F.lit(False))).drop("_last_there", "_given")
    cmds = latest_writes(cmds, ["_g"], "seq", {"end": (deletes & F.col("existed"), F.col("seq"))}, inclusive=False)
    cmds = cmds.withColumn("span", F.coalesce("_last_end.v", F.lit(-1).cast("long"))).drop("_last_end")

    new = {"id": F.col("new_property_id"), "selling_price": F.lit(None), "state": F.lit("new"), "bedrooms": F.coalesce("bedrooms", F.lit(DEFAULT_BEDROOMS)),
           "garden": F.coalesce("garden", F.lit(False)), "invoice_id": F.lit(None), "create_date": F.col("ts"), "write_date": F.col("ts")}

    def life(born: Column, values: dict[str, Column]) -> Column:
        return F.struct(born.cast("long").alias("born"), *[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in S.PROPERTY]).alias("life")

    lives = listings.select("_g", F.lit(-1).cast("long").alias("span"), life(F.lit(-1), {})).unionByName(
        cmds.where(creates & ~F.col("existed")).select("_g", "span", life(F.col("seq"), new)))
    return join_spread(cmds, lives, _SPAN, "seq", "left", ways=32).withColumn("alive", F.coalesce(F.col("seq") > F.col("life.born"), F.lit(False)))


def _patch_check() -> Column:
    """Why a patch of a listing can't apply whatever its prices are, or NULL."""
    unknown = F.exists("_fields", lambda f: F.coalesce(~f.isin(list(PROPERTY_PATCH_FIELDS)), F.lit(True)))
    bad = (F.size("_fields") == 0) | unknown | (sets("name") & is_blank(F.col("name"))) | (sets("expected_price") & F.col("expected_price").isNull())
    bad_type = sets("property_type_id") & F.col("property_type_id").isNotNull() & ~F.col("type_ok")
    return F.when(~F.col("alive"), "missing_reference").when(bad, "invalid_field").when(bad_type, "missing_reference")


def _fold_offers(batches):
    """Apply the commands of each offer; rows arrive sorted by listing, span and offer, a snapshot row first.

    A command's ``outcome``, where given, holds if its offer exists. ``accept_seq`` and ``accept_ts``
    tell when an acceptance sold the listing; offers still pending then are refused.
    """
    key, group, last, out = None, None, None, []

    def settle(row: dict, seq: float) -> dict | None:
        """The offer as it stands before the command ``seq``."""
        o = group.offers.get(row["oid"])
        if o is not None and o["status"] is None and row["accept_seq"] is not None and row["accept_seq"] < seq:
            o = group.put_offer({**o, "status": "refused", "write_date": row["accept_ts"]})
        return o

    def finish() -> None:
        settle(last, float("inf"))
        out.extend({**r, "_g": key[0], "span": key[1]} for r in group.final_rows() if r["_kind"] == "offer")

    def packed() -> pa.RecordBatch:
        batch = replay._batch(out)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array([r["span"] for r in out], pa.int64())], names=[*batch.schema.names, "span"])

    for batch in batches:
        for row in replay._rows(batch):
            if key != (row["_g"], row["span"], row["oid"]):
                if key is not None:
                    finish()
                key, group = (row["_g"], row["span"], row["oid"]), replay._Group()
                group.props[row["_g"]] = {"id": row["_g"], "state": "new"}
            last = row
            if row["_kind"] == "offer":
                group.load(row)
                continue
            o, outcome = settle(row, row["seq"]), row["outcome"]
            if row["action"] == "accept_offer":
                outcome = outcome if o else "missing_reference"
                if outcome == "applied" and row["seq"] == row["accept_seq"]:
                    group.put_offer({**o, "status": "accepted", "write_date": row["ts"]})
            elif outcome is None:
                outcome = group.apply(row)
            out.append({"_g": key[0], "span": key[1], "_kind": "outcome", "seq": row["seq"], "outcome": outcome, "id": row["oid"],
                        "price": o and o["price"], "partner_id": o and o["partner_id"]})
        if len(out) >= 10_000:
            yield packed()
            out.clear()
    if key is not None:
        finish()
    if out:
        yield packed()


def _offers(rows: DataFrame, cmds: DataFrame, accept_outcome: Column) -> DataFrame:
    """Apply offer commands (with ``sold_seq`` and ``sale`` of their span) to the offers they name."""
    creates = _is("create_offer")
    outcome = (F.when(creates & ~F.col("alive"), "missing_reference").when(creates & (F.col("seq") > F.col("sold_seq")), "offer_on_sold")
               .when(_is("accept_offer"), F.when(F.col("alive"), accept_outcome).otherwise("missing_reference")))
    named = cmds.where(_is("create_offer", *replay.OFFER_ACTIONS)).withColumns({
        "_kind": F.lit("cmd"), "oid": F.when(creates, F.col("new_offer_id")).otherwise(F.col("offer_id")), "outcome": outcome,
        "accept_seq": F.col("sale.seq"), "accept_ts": F.col("sale.ts")}).where("oid is not null")
    sales = cmds.where("span = -1").groupBy("_g").agg(F.first("sale").alias("sale"))
    given = rows.where("_kind = 'offer'").drop("accept_seq", "accept_ts").join(sales, "_g", "left").withColumns({
        "span": F.lit(-1).cast("long"), "oid": F.col("id"), "accept_seq": F.col("sale.seq"), "accept_ts": F.col("sale.ts")})
    both = named.select(*[c for c in named.columns if c in {*_OFFER_SCHEMA.names, "oid"}]).unionByName(
        given.select(*_OFFER_SCHEMA.names, "oid"), allowMissingColumns=True)
    keys = [*_SPAN, "oid"]
    ordered = both.repartition(*keys).sortWithinPartitions(*keys, F.col("_kind") == "cmd", "seq")
    return ordered.mapInArrow(_fold_offers, _OFFER_SCHEMA).checkpoint()


def _with_sales(rows: DataFrame, cmds: DataFrame) -> DataFrame:
    """Add what happens to the listing in each command's span: ``sold_seq``, ``sale`` (the acceptance that sold it), ``canceled_seq`` and ``ended``."""
    no_sale = F.lit(None).cast("struct<seq:bigint,ts:timestamp_ntz,price:double,id:bigint,partner_id:bigint>")
    quotes = _offers(rows, cmds.withColumns({"sold_seq": F.lit(None).cast("long"), "sale": no_sale}), F.lit("applied"))
    quotes = quotes.where("_kind = 'outcome' and outcome = 'applied'").select(
        "seq", F.struct("price", "id", "partner_id").alias("quote"))
    accepts = cmds.where(_is("accept_offer")).join(quotes, "seq").where(~below_price_floor(F.col("quote.price"), F.col("asked")))
    accepts = accepts.groupBy(_SPAN).agg(F.min_by(F.struct("seq", "ts", "quote.price", "quote.id", "quote.partner_id"), "seq").alias("sale"))
    alive, state = F.col("alive"), F.col("life.state")
    events = cmds.groupBy(_SPAN).agg(
        F.first("life").alias("life"), _first(alive & _is("sell")).alias("sell"), _first(alive & _is("cancel")).alias("canceled_seq"),
        F.max(_is("delete_property") & F.col("existed")).alias("ended")).join(accepts, _SPAN, "left")
    sold = F.when(is_exact(state, "sold"), F.col("life.born")).when(
        ~is_exact(state, "canceled") & (F.col("sell") < F.coalesce("canceled_seq", F.lit(_NEVER))), F.col("sell"))
    events = events.withColumn("sold_seq", sold).withColumn("sale", F.when(F.col("sale.seq") < F.coalesce("sold_seq", F.lit(_NEVER)), F.col("sale")))
    events = events.withColumn("sold_seq", F.coalesce("sale.seq", "sold_seq"))
    return join_spread(cmds, events.select(*_SPAN, "sold_seq", "sale", "canceled_seq", "ended"), _SPAN, "seq", ways=32)


def _listing_outcome() -> Column:
    """The outcome of a command on the listing itself."""
    seq, alive, existed = F.col("seq"), F.col("alive"), F.col("existed")
    before_sale = seq < F.coalesce("sold_seq", F.lit(_NEVER))
    accepted = F.coalesce(seq > F.col("sale.seq"), F.lit(False))
    canceled = is_exact(F.col("life.state"), "canceled") | F.coalesce(seq > F.col("canceled_seq"), F.lit(False))
    selling = F.when(accepted, F.col("sale.price")).otherwise(F.col("life.selling_price"))
    # After an acceptance the asking price fits the selling price, and only a patch of its own could change that.
    too_low = F.when(sets("expected_price"), below_price_floor(selling, F.col("expected_price"))).otherwise(
        ~accepted & below_price_floor(selling, F.col("asked")))
    bad_listing = existed | is_blank(F.col("name")) | F.col("expected_price").isNull()
    bad_type = F.col("property_type_id").isNotNull() & ~F.col("type_ok")
    return (F.when(_is("create_property"), F.when(bad_listing, "invalid_field").when(bad_type, "missing_reference").otherwise("applied"))
            .when(_is("delete_property"), F.when(existed, "applied").otherwise("missing_reference"))
            .when(_is("update_property"), F.coalesce(_patch_check(), F.when(too_low, "price_below_floor").otherwise("applied")))
            .when(~alive, "missing_reference")
            .when(_is("sell"), F.when(before_sale & canceled, "canceled_cannot_sell").otherwise("applied"))
            .when(_is("cancel"), F.when(before_sale, "applied").otherwise("sold_cannot_cancel"))
            .when(_is("create_offer"), F.when(before_sale, "invalid_field").otherwise("offer_on_sold")))  # those without an id


def fold_split(rows: DataFrame) -> DataFrame:
    """Apply the commands of listings that share no offers, each in many tasks; ``rows`` as for ``replay.fold``."""
    cmds = _spans(rows)
    reprices = _is("update_property") & _patch_check().isNull() & sets("expected_price")
    fits = ~below_price_floor(F.col("life.selling_price"), F.col("expected_price"))
    cmds = latest_writes(cmds, _SPAN, "seq", {"asked": (reprices & fits, F.col("expected_price"))}, inclusive=False)
    asked = F.coalesce("_last_asked", F.struct(F.col("life.expected_price").alias("v")))["v"]
    cmds = _with_sales(rows, cmds.withColumn("asked", asked).drop("_last_asked").checkpoint()).checkpoint()

    seq = F.col("seq")
    offers = _offers(rows, cmds, F.when(seq == F.col("sale.seq"), "applied").when(seq > F.col("sold_seq"), "already_sold").otherwise("price_below_floor"))
    judged = offers.where("_kind = 'outcome'").select("seq", F.col("outcome").alias("_offer_outcome"))
    cmds = cmds.join(judged, "seq", "left").withColumn("outcome", F.coalesce("_offer_outcome", _listing_outcome())).drop("_offer_outcome")
    applied = F.col("outcome") == "applied"
    patched = applied & _is("update_property")
    cmds = latest_writes(cmds, _SPAN, "seq", {"asked": (patched & sets("expected_price"), F.col("expected_price"))}).checkpoint()

    there = (F.col("alive") | (applied & _is("create_property"))) & ~(applied & _is("delete_property"))
    outcomes = cmds.select("_g", F.lit("outcome").alias("_kind"), "seq", "outcome", F.col("_g").alias("property_id"),
                           F.when(there, F.coalesce("_last_asked", F.struct(F.col("life.expected_price").alias("v")))["v"]).alias("expected_price"),
                           F.when(there, F.when(seq >= F.col("sale.seq"), F.col("sale.price")).otherwise(F.col("life.selling_price"))).alias("selling_price"))

    def latest(field: str, condition: Column) -> Column:
        return F.max_by(F.struct(F.col(field).alias("v")), F.when(condition, seq))

    touches = applied & _is("update_property", "accept_offer", "sell", "cancel")
    ends = cmds.groupBy(_SPAN).agg(
        *[F.first(c).alias(c) for c in ("life", "sale", "sold_seq", "canceled_seq", "ended")], latest("ts", touches).alias("_write_date"),
        latest("name", patched & sets("name") & (seq < F.col("sale.seq"))).alias("_sold_as"),
        *[latest(f, patched & sets(f)).alias(f"_{f}") for f in PROPERTY_PATCH_FIELDS]).checkpoint()

    def final(field: str) -> Column:
        return F.coalesce(f"_{field}", F.struct(F.col(f"life.{field}").alias("v")))["v"]

    sale = F.col("sale")
    state = F.when(F.col("sold_seq").isNotNull(), "sold").when(F.col("canceled_seq").isNotNull(), "canceled").otherwise(F.col("life.state"))
    values = {"state": state, "selling_price": F.when(sale.isNotNull(), sale["price"]).otherwise(F.col("life.selling_price")),
              "invoice_id": F.when(sale.isNotNull(), -sale["id"]).otherwise(F.col("life.invoice_id")),
              **{f: final(f) for f in (*PROPERTY_PATCH_FIELDS, "write_date")}}
    standing = ends.where("life is not null and not ended").select("_g", F.lit("property").alias("_kind"), F.lit(False).alias("deleted"), *[
        values.get(c, F.col(f"life.{c}")).alias(c) for c in replay.PROPERTY_COLS])
    gone = rows.where("_kind = 'property'").select("_g", "_kind", "id", F.lit(True).alias("deleted")).distinct().join(standing.select("_g"), "_g", "left_anti")
    invoices = ends.where("sale is not null").select(
        "_g", F.lit("invoice").alias("_kind"), "sale.seq", "sale.id", "sale.partner_id", "sale.price", F.col("sale.ts").alias("write_date"),
        F.coalesce("_sold_as", F.struct(F.col("life.name").alias("v")))["v"].alias("name"), F.col("_g").alias("property_id"))
    given = F.col("span") == -1  # offers that no command names are all from the snapshot
    bulk = ends.groupBy("_g").agg(F.max("ended").alias("deleted"), F.max(F.when(given, sale["ts"])).alias("accept_ts"),
                                  F.max(F.when(given, sale["seq"])).alias("accept_seq")).withColumns({"_kind": F.lit("bulk"), "property_id": F.col("_g")})

    named = offers.where("_kind = 'offer'").join(ends.select(*_SPAN, "ended"), _SPAN, "left").withColumn("deleted", F.col("deleted") | F.coalesce("ended", F.lit(False)))
    kept = named.where(~F.col("deleted")).select(*replay.FOLD_SCHEMA.names)
    dropped = named.where("deleted and span = -1").select("_g", "_kind", "id", "deleted").join(kept.select("id"), "id", "left_anti")

    out = kept
    for part in (outcomes, standing, gone, invoices, bulk, dropped):
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*replay.FOLD_SCHEMA.names).checkpoint()
