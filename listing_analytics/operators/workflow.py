"""Bulk workflow transforms: sell, cancel, accept, refuse, create, patch, delete, expire.

Each operator applies the commands of one action in ``seq`` order, each seeing
the earlier ones, but without a per-row loop: within one action the ordered
effect reduces to "the first eligible command per key wins" (a ``min(seq)``
aggregate joined back) or "the last applied write per field" (a distributed
ordered scan, ``latest_writes``, that spreads a hot key over many tasks).
Static checks (role, existence, values) are plain column expressions over a
join of the commands with the snapshot.

Every operator returns a ``Batch``: one outcome row per distinct ``seq`` plus
the new snapshots of the tables it changes and the rejected commands, ready
to be published together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.dates import DEFAULT_AS_OF, DEFAULT_TZ, as_date, as_timestamp, today
from listing_analytics.functions.predicates import below_price_floor, is_blank, is_exact
from listing_analytics.functions.ranking import latest_writes
from listing_analytics.operators.validation import ROLE_ACTIONS
from listing_analytics.sources.commands import commands_of, set_fields, sets

DEFAULT_VALIDITY = 7
DEFAULT_BEDROOMS = 2
OFFER_PATCH_FIELDS = ("price", "validity", "deadline", "partner_id")
PROPERTY_PATCH_FIELDS = ("name", "expected_price", "property_type_id", "bedrooms", "garden")
CLONE_ID_SHIFT = 5_000_000_000_000_000
SALE_LINE_PREFIX = "Sale of "


@dataclass
class Batch:
    """Outcome rows of a command batch plus the tables it produced."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def rejected(self) -> DataFrame:
        return self.outcomes.where(F.col("outcome") != "applied").select(
            "seq", F.col("outcome").alias("reason"))


def permitted(action: str) -> Column:
    """True when the command's role may issue ``action`` (exact role spelling)."""
    roles = [r for r, actions in ROLE_ACTIONS.items() if action in actions]
    return F.coalesce(F.col("role").isin(roles), F.lit(False))


def _reason(*checks: tuple[Column, str]) -> Column:
    """First failing check's reason, else 'applied'. Each check is (failed, reason)."""
    expr = None
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit("applied"))


def _first_eligible(cmds: DataFrame, key: str, eligible: Column, name: str = "_winner") -> DataFrame:
    """Join back, per ``key``, the lowest seq among eligible commands (NULL when none).

    The aggregate is partial per key, so a hot key costs one row in the shuffle.
    """
    winners = cmds.where(eligible).groupBy(key).agg(F.min("seq").alias(name))
    return cmds.join(winners, key, "left")


def _apply_last(snapshot: DataFrame, changes: DataFrame, cols: list[str], key: str = "id") -> DataFrame:
    """Overwrite ``cols`` of snapshot rows that have a row in ``changes`` (keyed by ``key``)."""
    ch = changes.select(F.col(key).alias("_ck"), *[F.col(c).alias(f"_new_{c}") for c in cols],
                        F.lit(True).alias("_changed"))
    out = snapshot.join(ch, snapshot[key] == F.col("_ck"), "left")
    sel = [F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
           for c in snapshot.columns]
    return out.select(*sel)


def _listing_state(cmds: DataFrame, property_df: DataFrame) -> DataFrame:
    p = property_df.select(F.col("id").alias("property_id"), F.col("state").alias("_state0"),
                           F.lit(True).alias("_exists"))
    return cmds.join(p, "property_id", "left").withColumn("_exists", F.coalesce("_exists", F.lit(False)))


def _state_change(property_df: DataFrame, user_action: DataFrame, action: str, blocked_by: str,
                  reason: str, new_state: str) -> Batch:
    cmds = _listing_state(commands_of(user_action, action), property_df)
    outcome = _reason((~permitted(action), "not_authorized"), (~F.col("_exists"), "missing_reference"),
                      (is_exact(F.col("_state0"), blocked_by), reason))
    done = cmds.withColumn("outcome", outcome)
    applied = F.col("outcome") == "applied"
    outcomes = done.select("seq", "property_id", "outcome",
                           F.when(applied, F.lit(new_state)).otherwise(F.col("_state0")).alias("state_after"))
    changes = (done.where(applied).groupBy(F.col("property_id").alias("id"))
               .agg(F.max_by("ts", "seq").alias("write_date"))
               .withColumn("state", F.lit(new_state)))
    return Batch(outcomes, {"property": _apply_last(property_df, changes, ["state", "write_date"])})


def mark_sold(property_df: DataFrame, user_action: DataFrame) -> Batch:
    """Sell commands: the listing becomes sold unless canceled; nothing else changes."""
    return _state_change(property_df, user_action, "sell", "canceled", "canceled_cannot_sell", "sold")


def cancel_properties(property_df: DataFrame, user_action: DataFrame) -> Batch:
    """Cancel commands: the listing becomes canceled unless sold."""
    return _state_change(property_df, user_action, "cancel", "sold", "sold_cannot_cancel", "canceled")


def _offer_state(cmds: DataFrame, offer: DataFrame) -> DataFrame:
    o = offer.select(F.col("id").alias("offer_id"), F.col("property_id").alias("_offer_pid"),
                     F.col("partner_id").alias("_partner0"), F.col("price").alias("_price0"),
                     F.col("status").alias("_status0"), F.col("validity").alias("_validity0"),
                     F.col("deadline").alias("_deadline0"), F.lit(True).alias("_offer_exists"))
    return cmds.join(o, "offer_id", "left").withColumn("_offer_exists", F.coalesce("_offer_exists", F.lit(False)))


def refuse_offers(offer: DataFrame, user_action: DataFrame) -> Batch:
    """Refuse commands: the offer becomes refused whatever its status; listings untouched."""
    cmds = _offer_state(commands_of(user_action, "refuse_offer"), offer)
    done = cmds.withColumn("outcome", _reason((~permitted("refuse_offer"), "not_authorized"),
                                              (~F.col("_offer_exists"), "missing_reference")))
    applied = F.col("outcome") == "applied"
    outcomes = done.select("seq", "offer_id", "outcome",
                           F.when(applied, F.lit("refused")).otherwise(F.col("_status0")).alias("status_after"))
    changes = (done.where(applied).groupBy(F.col("offer_id").alias("id"))
               .agg(F.max_by("ts", "seq").alias("write_date")).withColumn("status", F.lit("refused")))
    return Batch(outcomes, {"offer": _apply_last(offer, changes, ["status", "write_date"])})


def delete_offers(offer: DataFrame, user_action: DataFrame) -> Batch:
    """Manager deletes: the first per offer removes it; later ones find it missing."""
    cmds = _offer_state(commands_of(user_action, "delete_offer"), offer)
    ok = permitted("delete_offer") & F.col("_offer_exists")
    cmds = _first_eligible(cmds, "offer_id", ok)
    outcome = _reason((~permitted("delete_offer"), "not_authorized"),
                      (~F.col("_offer_exists") | (F.col("seq") != F.col("_winner")), "missing_reference"))
    done = cmds.withColumn("outcome", outcome)
    outcomes = done.select("seq", "offer_id", "outcome")
    gone = done.where(F.col("outcome") == "applied").select(F.col("offer_id").alias("id"))
    return Batch(outcomes, {"offer": offer.join(gone, "id", "left_anti")})


def delete_properties(property_df: DataFrame, offer: DataFrame, user_action: DataFrame) -> Batch:
    """Manager deletes of listings, cascading to all their offers; invoices stay."""
    cmds = _listing_state(commands_of(user_action, "delete_property"), property_df)
    ok = permitted("delete_property") & F.col("_exists")
    cmds = _first_eligible(cmds, "property_id", ok)
    outcome = _reason((~permitted("delete_property"), "not_authorized"),
                      (~F.col("_exists") | (F.col("seq") != F.col("_winner")), "missing_reference"))
    done = cmds.withColumn("outcome", outcome)
    gone = done.where(F.col("outcome") == "applied").select("property_id")
    counts = offer.groupBy("property_id").agg(F.count(F.lit(1)).alias("_n")).join(gone, "property_id", "left_semi")
    outcomes = done.join(counts, "property_id", "left").select(
        "seq", "property_id", "outcome",
        F.when(F.col("outcome") == "applied", F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("offers_deleted"))
    tables = {"property": property_df.join(gone.select(F.col("property_id").alias("id")), "id", "left_anti"),
              "offer": offer.join(gone, "property_id", "left_anti")}
    return Batch(outcomes, tables)


def create_properties(property_df: DataFrame, property_type: DataFrame, user_action: DataFrame) -> Batch:
    """Create commands: append listings with defaults, rejecting bad or duplicate ids."""
    cmds = commands_of(user_action, "create_property")
    existing = property_df.select(F.col("id").alias("new_property_id"), F.lit(True).alias("_taken"))
    types = F.broadcast(property_type.select(F.col("id").alias("property_type_id"), F.lit(True).alias("_type_ok")))
    cmds = cmds.join(existing, "new_property_id", "left").join(types, "property_type_id", "left")
    bad_values = (F.col("new_property_id").isNull() | F.coalesce(F.col("_taken"), F.lit(False))
                  | is_blank(F.col("name")) | F.col("expected_price").isNull())
    bad_type = F.col("property_type_id").isNotNull() & F.col("_type_ok").isNull()
    ok = permitted("create_property") & ~bad_values & ~bad_type
    cmds = _first_eligible(cmds, "new_property_id", ok)
    outcome = _reason((~permitted("create_property"), "not_authorized"),
                      (bad_values | (F.col("seq") > F.col("_winner")), "invalid_field"),
                      (bad_type, "missing_reference"))
    done = cmds.withColumn("outcome", outcome)
    applied = F.col("outcome") == "applied"

    def val(c: Column) -> Column:
        return F.when(applied, c)

    outcomes = done.select(
        "seq", F.col("new_property_id").alias("property_id"), "outcome",
        val(F.col("name")).alias("name"), val(F.col("expected_price")).alias("expected_price"),
        val(F.col("property_type_id")).alias("property_type_id"),
        val(F.coalesce(F.col("bedrooms"), F.lit(DEFAULT_BEDROOMS))).cast("int").alias("bedrooms"),
        val(F.coalesce(F.col("garden"), F.lit(False))).alias("garden"),
        val(F.lit("new")).alias("state"))
    created = done.where(applied).select(
        F.col("new_property_id").alias("id"), "name", "expected_price",
        F.lit(None).cast("double").alias("selling_price"), F.lit("new").alias("state"), "property_type_id",
        F.coalesce(F.col("bedrooms"), F.lit(DEFAULT_BEDROOMS)).cast("int").alias("bedrooms"),
        F.coalesce(F.col("garden"), F.lit(False)).alias("garden"),
        F.lit(None).cast("bigint").alias("invoice_id"), F.col("ts").alias("create_date"),
        F.col("ts").alias("write_date"))
    return Batch(outcomes, {"property": property_df.unionByName(created)})


def create_offers(offer: DataFrame, property_df: DataFrame, partner: DataFrame, user_action: DataFrame) -> Batch:
    """Create commands: append offers with default buyer and validity; none on sold listings."""
    cmds = _listing_state(commands_of(user_action, "create_offer"), property_df)
    taken = offer.select(F.col("id").alias("new_offer_id"), F.lit(True).alias("_taken"))
    buyer = F.coalesce(F.col("partner_id"), F.col("actor_partner_id"))
    partners = partner.select(F.col("id").alias("_buyer"), F.lit(True).alias("_buyer_ok"))
    cmds = (cmds.withColumn("_buyer", buyer).join(taken, "new_offer_id", "left")
            .join(partners, "_buyer", "left"))
    sold = is_exact(F.col("_state0"), "sold")
    bad_values = (F.col("new_offer_id").isNull() | F.coalesce(F.col("_taken"), F.lit(False))
                  | F.col("price").isNull())
    no_buyer = F.col("_buyer_ok").isNull()
    ok = permitted("create_offer") & F.col("_exists") & ~sold & ~bad_values & ~no_buyer
    cmds = _first_eligible(cmds, "new_offer_id", ok)
    outcome = _reason((~permitted("create_offer"), "not_authorized"), (~F.col("_exists"), "missing_reference"),
                      (sold, "offer_on_sold"), (bad_values | (F.col("seq") > F.col("_winner")), "invalid_field"),
                      (no_buyer, "missing_reference"))
    done = cmds.withColumn("outcome", outcome).withColumn(
        "_validity", F.coalesce(F.col("validity"), F.lit(DEFAULT_VALIDITY)).cast("int"))
    done = done.withColumn("_deadline", F.date_add(F.to_date("ts"), F.col("_validity")))
    applied = F.col("outcome") == "applied"
    outcomes = done.select(
        "seq", F.col("new_offer_id").alias("offer_id"), "outcome",
        F.when(applied, F.col("property_id")).alias("property_id"),
        F.when(applied, F.col("_buyer")).alias("partner_id"), F.when(applied, F.col("price")).alias("price"),
        F.when(applied, F.col("_validity")).alias("validity"),
        F.when(applied, F.col("_deadline")).alias("deadline"))
    created = done.where(applied).select(
        F.col("new_offer_id").alias("id"), "property_id", F.col("_buyer").alias("partner_id"), "price",
        F.lit(None).cast("string").alias("status"), F.col("_validity").alias("validity"),
        F.col("_deadline").alias("deadline"), F.col("ts").alias("create_date"), F.col("ts").alias("write_date"))
    return Batch(outcomes, {"offer": offer.unionByName(created)})


def _final_value(writes: Column, value: Column) -> Column:
    """Value of the applied write with the highest seq (a per-key aggregate)."""
    return F.max_by(F.when(writes, F.struct(value.alias("v"))), F.when(writes, F.col("seq")))


def _offer_patch_writes(applied: Column) -> dict[str, tuple[Column, Column]]:
    """For each offer field, (written by this command, value written)."""
    day = F.to_date("ts")
    has_deadline = sets("deadline") & F.col("deadline").isNotNull()
    validity_from_deadline = F.datediff(F.col("deadline"), day).cast("int")
    deadline_from_validity = F.date_add(day, F.coalesce(F.col("validity"), F.lit(0)))
    return {
        "price": (applied & sets("price"), F.col("price")),
        "partner_id": (applied & sets("partner_id"), F.col("partner_id")),
        # A set deadline wins over a set validity in the same patch.
        "validity": (applied & (sets("validity") | has_deadline),
                     F.when(has_deadline, validity_from_deadline).otherwise(F.col("validity"))),
        "deadline": (applied & (sets("validity") | sets("deadline")),
                     F.when(sets("deadline"), F.col("deadline")).otherwise(deadline_from_validity)),
    }


def update_offers(offer: DataFrame, partner: DataFrame, user_action: DataFrame) -> Batch:
    """Keyed offer patches: listed fields change, decided offers are locked for buyers."""
    cmds = set_fields(_offer_state(commands_of(user_action, "update_offer"), offer))
    partners = partner.select(F.col("id").alias("partner_id"), F.lit(True).alias("_partner_ok"))
    cmds = cmds.join(partners, "partner_id", "left")
    unknown = F.exists(F.col("_fields"), lambda f: F.coalesce(~f.isin(list(OFFER_PATCH_FIELDS)), F.lit(True)))
    bad_fields = (F.size("_fields") == 0) | unknown | (sets("price") & F.col("price").isNull()) | (
        sets("partner_id") & F.col("partner_id").isNull())
    locked = is_exact(F.col("role"), "buyer") & F.col("_status0").isNotNull()
    outcome = _reason((~permitted("update_offer"), "not_authorized"),
                      (~F.col("_offer_exists"), "missing_reference"), (locked, "offer_decided"),
                      (bad_fields, "invalid_field"),
                      (sets("partner_id") & F.col("_partner_ok").isNull(), "missing_reference"))
    done = cmds.withColumn("outcome", outcome)
    applied = F.col("outcome") == "applied"
    writes = _offer_patch_writes(applied)
    initial = {"price": "_price0", "partner_id": "_partner0", "validity": "_validity0", "deadline": "_deadline0"}
    scanned = latest_writes(done, ["offer_id"], "seq", writes)
    after = {f: F.when(F.col("_offer_exists"), F.coalesce(F.col(f"_last_{f}"),
                                                          F.struct(F.col(initial[f]).alias("v")))["v"])
             for f in writes}
    outcomes = scanned.select("seq", "offer_id", "outcome", after["price"].alias("price"),
                           after["partner_id"].alias("partner_id"), after["validity"].alias("validity"),
                           after["deadline"].alias("deadline"), F.col("_status0").alias("status"))
    finals = done.where(applied).groupBy(F.col("offer_id").alias("_oid")).agg(
        *[_final_value(w, v).alias(f"_f_{f}") for f, (w, v) in writes.items()],
        F.max_by("ts", "seq").alias("_f_write_date"))
    o = offer.join(finals, F.col("id") == F.col("_oid"), "left")
    cols = []
    for c in offer.columns:
        if c in writes:
            cols.append(F.when(F.col(f"_f_{c}").isNotNull(), F.col(f"_f_{c}")["v"]).otherwise(F.col(c)).alias(c))
        elif c == "write_date":
            cols.append(F.coalesce(F.col("_f_write_date"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return Batch(outcomes, {"offer": o.select(*cols)})


def update_properties(property_df: DataFrame, property_type: DataFrame, user_action: DataFrame) -> Batch:
    """Keyed listing patches of editable fields, rechecking the price floor."""
    cmds = set_fields(_listing_state(commands_of(user_action, "update_property"), property_df))
    snap = property_df.select(F.col("id").alias("property_id"), F.col("name").alias("_name0"),
                              F.col("expected_price").alias("_ep0"), F.col("selling_price").alias("_sp0"),
                              F.col("property_type_id").alias("_type0"), F.col("bedrooms").alias("_bed0"),
                              F.col("garden").alias("_garden0"))
    types = F.broadcast(property_type.select(F.col("id").alias("property_type_id"), F.lit(True).alias("_type_ok")))
    cmds = cmds.join(snap, "property_id", "left").join(types, "property_type_id", "left")
    unknown = F.exists(F.col("_fields"), lambda f: F.coalesce(~f.isin(list(PROPERTY_PATCH_FIELDS)), F.lit(True)))
    bad_fields = ((F.size("_fields") == 0) | unknown
                  | (sets("name") & is_blank(F.col("name")))
                  | (sets("expected_price") & F.col("expected_price").isNull()))
    bad_type = sets("property_type_id") & F.col("property_type_id").isNotNull() & F.col("_type_ok").isNull()
    static = _reason((~permitted("update_property"), "not_authorized"), (~F.col("_exists"), "missing_reference"),
                     (bad_fields, "invalid_field"), (bad_type, "missing_reference"))
    cmds = cmds.withColumn("_static", static)
    # A patch that sets the asking price is checked against its own value, so
    # its outcome is static; other patches see the latest applied asking price.
    own_floor = below_price_floor(F.col("_sp0"), F.col("expected_price"))
    sets_ep_applied = sets("expected_price") & (F.col("_static") == "applied") & ~own_floor
    cmds = latest_writes(cmds, ["property_id"], "seq", {"ep": (sets_ep_applied, F.col("expected_price"))},
                         inclusive=False)
    ep_now = F.coalesce(F.col("_last_ep"), F.struct(F.col("_ep0").alias("v")))["v"]
    ep_after = F.when(sets("expected_price"), F.col("expected_price")).otherwise(ep_now)
    outcome = F.when(F.col("_static") != "applied", F.col("_static")).when(
        below_price_floor(F.col("_sp0"), ep_after), F.lit("price_below_floor")).otherwise(F.lit("applied"))
    done = cmds.withColumn("outcome", outcome).drop("_last_ep")
    applied = F.col("outcome") == "applied"
    initial = {"name": "_name0", "expected_price": "_ep0", "property_type_id": "_type0", "bedrooms": "_bed0",
               "garden": "_garden0"}
    writes = {f: (applied & sets(f), F.col(f)) for f in PROPERTY_PATCH_FIELDS}
    scanned = latest_writes(done, ["property_id"], "seq", writes)
    after = {f: F.when(F.col("_exists"), F.coalesce(F.col(f"_last_{f}"),
                                                    F.struct(F.col(initial[f]).alias("v")))["v"])
             for f in writes}
    outcomes = scanned.select("seq", "property_id", "outcome", *[after[f].alias(f) for f in PROPERTY_PATCH_FIELDS])
    finals = done.where(applied).groupBy(F.col("property_id").alias("_pid")).agg(
        *[_final_value(w, v).alias(f"_f_{f}") for f, (w, v) in writes.items()],
        F.max_by("ts", "seq").alias("_f_write_date"))
    p = property_df.join(finals, F.col("id") == F.col("_pid"), "left")
    cols = []
    for c in property_df.columns:
        if c in writes:
            cols.append(F.when(F.col(f"_f_{c}").isNotNull(), F.col(f"_f_{c}")["v"]).otherwise(F.col(c)).alias(c))
        elif c == "write_date":
            cols.append(F.coalesce(F.col("_f_write_date"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return Batch(outcomes, {"property": p.select(*cols)})


def refuse_competing(offer: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Other still-pending offers of each winner's listing, as (id, property_id, 'refused')."""
    if winners is None:
        winners = offer.where(is_exact(F.col("status"), "accepted")).select("id")
    win = winners.select(F.col(winners.columns[0]).alias("id")).distinct()
    listings = offer.join(win, "id", "left_semi").select("property_id").distinct()
    pending = offer.where(F.col("status").isNull()).join(listings, "property_id", "left_semi")
    return pending.join(win, "id", "left_anti").select("id", "property_id", F.lit("refused").alias("status_after"))


def _invoice_rows(winners: DataFrame, day: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Invoices, their lines, and invoices with line names, for winners (offer_id, partner_id, price, listing name)."""
    line_name = F.concat(F.lit(SALE_LINE_PREFIX), F.coalesce(F.col("listing_name"), F.lit("")))
    issued = winners.select(
        (-F.col("offer_id")).alias("id"), "partner_id", F.lit("posted").alias("state"),
        F.lit("out_invoice").alias("move_type"), day.alias("invoice_date"), day.alias("date"),
        F.col("price").alias("amount_total"), F.col("price").alias("amount_total_signed"), line_name.alias("line_name"))
    lines = issued.select("id", F.col("id").alias("invoice_id"), F.col("line_name").alias("name"),
                          F.lit(1.0).alias("quantity"), F.col("amount_total").alias("price_unit"))
    return issued.drop("line_name"), lines, issued


def issue_invoices(offer: DataFrame, property_df: DataFrame, winners: DataFrame | None = None,
                   as_of=DEFAULT_AS_OF, invoice: DataFrame | None = None,
                   invoice_line: DataFrame | None = None) -> Batch:
    """One posted customer invoice with one sale line per winning offer, linked from its listing."""
    props = property_df.select(F.col("id").alias("property_id"), F.col("name").alias("listing_name"),
                               F.col("invoice_id").alias("_inv0"))
    if winners is None:
        cand = offer.where(is_exact(F.col("status"), "accepted")).join(props, "property_id", "inner")
        cand = cand.where(F.col("_inv0").isNull())
    else:
        ids = winners.select(F.col(winners.columns[0]).alias("id")).distinct()
        cand = offer.join(ids, "id", "left_semi").join(props, "property_id", "inner")
    win = cand.select(F.col("id").alias("offer_id"), "property_id", "partner_id", "price", "listing_name")
    day = F.to_date(as_timestamp(as_of))
    invoices, lines, out = _invoice_rows(win, day)
    link = win.groupBy(F.col("property_id").alias("id")).agg((-F.max("offer_id")).alias("invoice_id"))
    tables = {"property": _apply_last(property_df, link, ["invoice_id"]), "new_invoice": invoices,
              "new_invoice_line": lines}
    if invoice is not None:
        tables["invoice"] = invoice.unionByName(invoices)
    if invoice_line is not None:
        tables["invoice_line"] = invoice_line.unionByName(lines)
    return Batch(out, tables)


def accept_offers(property_df: DataFrame, offer: DataFrame, user_action: DataFrame,
                  invoice: DataFrame | None = None, invoice_line: DataFrame | None = None) -> Batch:
    """Accept commands: per listing the first eligible acceptance sells it at the offer price.

    Later acceptances on that listing fail with already_sold (that check
    precedes the price floor). The winner's competitors that are still
    pending are refused, and one posted invoice with one line is issued.
    """
    cmds = _offer_state(commands_of(user_action, "accept_offer"), offer)
    cmds = cmds.drop("property_id").withColumnRenamed("_offer_pid", "property_id")
    p = property_df.select(F.col("id").alias("property_id"), F.col("state").alias("_state0"),
                           F.col("expected_price").alias("_ep0"), F.col("name").alias("listing_name"),
                           F.lit(True).alias("_exists"))
    cmds = cmds.join(p, "property_id", "left").withColumn("_exists", F.coalesce("_exists", F.lit(False)))
    missing = ~F.col("_offer_exists") | ~F.col("_exists")
    sold0 = is_exact(F.col("_state0"), "sold")
    floor = below_price_floor(F.col("_price0"), F.col("_ep0"))
    ok = permitted("accept_offer") & ~missing & ~sold0 & ~floor
    cmds = _first_eligible(cmds, "property_id", ok)
    outcome = _reason((~permitted("accept_offer"), "not_authorized"), (missing, "missing_reference"),
                      (sold0 | (F.col("seq") > F.col("_winner")), "already_sold"), (floor, "price_below_floor"))
    # Every table below is made from these few rows: judge the commands once.
    done = cmds.select("seq", "ts", "offer_id", "property_id", "_offer_exists", "_partner0", "_price0", "listing_name",
                       outcome.alias("outcome")).checkpoint()
    outcomes = done.select("seq", "offer_id", F.when(F.col("_offer_exists"), F.col("property_id"))
                           .alias("property_id"), "outcome")
    win = done.where(F.col("outcome") == "applied").select(
        "offer_id", "property_id", F.col("_partner0").alias("partner_id"), F.col("_price0").alias("price"),
        "listing_name", "ts")
    sold = win.select(F.col("property_id").alias("id"), F.lit("sold").alias("state"),
                      F.col("price").alias("selling_price"), F.col("ts").alias("write_date"),
                      (-F.col("offer_id")).alias("invoice_id"))
    new_property = _apply_last(property_df, sold, ["state", "selling_price", "write_date", "invoice_id"])
    # Offer changes: the winner is accepted; pending competitors are refused.
    acc = win.select(F.col("offer_id").alias("id"), F.lit("accepted").alias("status"), F.col("ts").alias("write_date"))
    competing = (offer.where(F.col("status").isNull())
                 .join(win.select("property_id", F.col("offer_id").alias("_win"), F.col("ts").alias("_ts")),
                       "property_id", "inner")
                 .where(F.col("id") != F.col("_win"))
                 .select("id", F.lit("refused").alias("status"), F.col("_ts").alias("write_date")))
    new_offer = _apply_last(offer, acc.unionByName(competing), ["status", "write_date"])
    invoices, lines, _ = _invoice_rows(win, F.to_date("ts"))
    tables = {"property": new_property, "offer": new_offer, "new_invoice": invoices, "new_invoice_line": lines}
    if invoice is not None:
        tables["invoice"] = invoice.unionByName(invoices)
    if invoice_line is not None:
        tables["invoice_line"] = invoice_line.unionByName(lines)
    return Batch(outcomes, tables)


def compute_deadline(offer: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """deadline = today + validity days (NULL validity counts as 0)."""
    return offer.select("id", "validity",
                        F.date_add(today(as_of, tz), F.coalesce(F.col("validity"), F.lit(0))).alias("deadline"))


def inverse_deadline(offer: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """validity = deadline - today in days; unchanged where there is no deadline."""
    v = F.when(F.col("deadline").isNotNull(), F.datediff(F.col("deadline"), today(as_of, tz))).otherwise(
        F.col("validity")).cast("int")
    return offer.select("id", "deadline", v.alias("validity"))


def is_due(run_date) -> Column:
    """True for a pending offer with a deadline strictly before ``run_date``, else false."""
    return F.col("status").isNull() & F.col("deadline").isNotNull() & (F.col("deadline") < as_date(run_date))


def expire_offers(offer: DataFrame, run_date, run_time=None) -> DataFrame:
    """Pending offers with a deadline strictly before ``run_date`` become expired.

    A narrow projection with no shuffle; rows keep their partitioning.
    """
    run_day = as_date(run_date)
    stamp = as_timestamp(run_time) if run_time is not None else F.to_timestamp_ntz(run_day)
    due = is_due(run_date)
    return offer.select(*[
        F.when(due, F.lit("expired")).otherwise(F.col("status")).alias("status") if c == "status"
        else F.when(due, stamp).otherwise(F.col("write_date")).alias("write_date") if c == "write_date"
        else F.col(c) for c in offer.columns])


class IdCollision(ValueError):
    """A clone id is already taken, or given to two clones."""


def _check_distinct(ids: DataFrame) -> None:
    if not ids.groupBy("new_id").count().where("count > 1").isEmpty():
        raise IdCollision("the id map gives one new id twice")


def _check_free(ids: DataFrame, existing: DataFrame) -> None:
    clash = ids.join(existing.select(F.col("id").alias("new_id")), "new_id", "left_semi").limit(1).count()
    if clash:
        raise IdCollision("a new id in the id map already exists")


def duplicate_properties(property_df: DataFrame, id_map: DataFrame | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clone listings under new ids; selling price, state and invoice are reset."""
    if id_map is None:
        id_map = property_df.where(is_exact(F.col("state"), "canceled")).select(
            F.col("id").alias("old_id"), (F.col("id") + F.lit(CLONE_ID_SHIFT)).alias("new_id"))
    else:
        _check_distinct(id_map)
    _check_free(id_map, property_df)
    stamp = as_timestamp(as_of)
    src = property_df.join(id_map, property_df["id"] == id_map["old_id"], "inner")
    return src.select(F.col("new_id").alias("id"), "name", "expected_price",
                      F.lit(None).cast("double").alias("selling_price"), F.lit("new").alias("state"),
                      "property_type_id", "bedrooms", "garden", F.lit(None).cast("bigint").alias("invoice_id"),
                      stamp.alias("create_date"), stamp.alias("write_date"))


def duplicate_offers(offer: DataFrame, property_df: DataFrame, id_map: DataFrame | None = None,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clone offers under new ids as fresh pending offers with a recomputed deadline."""
    if id_map is None:
        new_listings = property_df.where(is_exact(F.col("state"), "new")).select(F.col("id").alias("property_id"))
        id_map = (offer.where(is_exact(F.col("status"), "expired")).join(new_listings, "property_id", "left_semi")
                  .select(F.col("id").alias("old_id"), (F.col("id") + F.lit(CLONE_ID_SHIFT)).alias("new_id")))
    else:
        _check_distinct(id_map)
    _check_free(id_map, offer)
    stamp = as_timestamp(as_of)
    src = offer.join(id_map, offer["id"] == id_map["old_id"], "inner")
    return src.select(F.col("new_id").alias("id"), "property_id", "partner_id", "price",
                      F.lit(None).cast("string").alias("status"), "validity",
                      F.date_add(F.to_date(stamp), F.coalesce(F.col("validity"), F.lit(0))).alias("deadline"),
                      stamp.alias("create_date"), stamp.alias("write_date"))
