"""Table-wide data-quality checks and command authorisation.

Checks return the offending rows, one per broken rule, so they can be
unioned into one report or used to quarantine rows. Rule lists are data
(``FIELD_RULES``), evaluated in one pass per table with an ``explode`` over an
array of rule results. Reference checks are anti-joins against the parent key
columns; the command check is a lookup against the fixed role table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics import schema as S
from listing_analytics.functions.predicates import below_price_floor, is_blank, is_exact

# (table, column, kind): kind 'missing' means NULL (or blank for names),
# 'unknown_value' means a set value outside the table's choice list.
FIELD_RULES = {
    "property": [("name", "missing_blank"), ("expected_price", "missing"), ("state", "missing"),
                 ("state", "choice")],
    "offer": [("price", "missing"), ("partner_id", "missing"), ("property_id", "missing"),
              ("status", "choice")],
    "property_type": [("name", "missing_blank")],
}
CHOICES = {("property", "state"): S.PROPERTY_STATES, ("offer", "status"): S.OFFER_STATUSES}

# Which roles may issue which actions. Managers may run everything; buyers may
# create and edit offers; any other role (NULL included) may run nothing.
ROLE_ACTIONS = {
    "manager": S.ACTIONS,
    "buyer": ("create_offer", "update_offer"),
}


def price_floor_violations(property_df: DataFrame) -> DataFrame:
    """Listings whose selling price is set, non-zero and below 90% of the asking price."""
    return property_df.where(below_price_floor(F.col("selling_price"), F.col("expected_price"))).select(
        "id", "selling_price", "expected_price")


def _rule_hit(table: str, column: str, rule: str):
    c = F.col(column)
    if rule in ("missing", "missing_blank"):
        bad = is_blank(c) if rule == "missing_blank" else c.isNull()
        return F.when(bad, F.struct(F.lit(column).alias("column_name"), F.lit("missing").alias("kind"),
                                    F.lit(None).cast("string").alias("value")))
    allowed = CHOICES[(table, column)]
    return F.when(c.isNotNull() & ~c.isin(list(allowed)),
                  F.struct(F.lit(column).alias("column_name"), F.lit("unknown_value").alias("kind"),
                           c.cast("string").alias("value")))


def table_field_violations(df: DataFrame, table: str) -> DataFrame:
    """Field-rule violations of one table: (table_name, id, column_name, kind, value)."""
    hits = F.filter(F.array(*[_rule_hit(table, c, r) for c, r in FIELD_RULES[table]]), lambda x: x.isNotNull())
    return (df.select("id", F.explode(hits).alias("v"))
            .select(F.lit(table).alias("table_name"), "id", "v.column_name", "v.kind", "v.value"))


def field_violations(property_df: DataFrame, offer: DataFrame, property_type: DataFrame) -> DataFrame:
    """Missing required values and unknown choice values in listings, offers and types."""
    return (table_field_violations(property_df, "property")
            .unionByName(table_field_violations(offer, "offer"))
            .unionByName(table_field_violations(property_type, "property_type")))


def _dangling(child: DataFrame, table: str, key: str, parent: DataFrame) -> DataFrame:
    parents = parent.select(F.col("id").alias(key))
    return (child.where(F.col(key).isNotNull()).select("id", key)
            .join(parents, key, "left_anti")
            .select(F.lit(table).alias("table_name"), "id", F.lit(key).alias("column_name"),
                    F.col(key).alias("missing_id")))


def reference_violations(property_df: DataFrame, offer: DataFrame, property_type: DataFrame,
                         invoice: DataFrame, partner: DataFrame) -> DataFrame:
    """Non-null keys that match no parent row."""
    return (_dangling(property_df, "property", "property_type_id", property_type)
            .unionByName(_dangling(property_df, "property", "invoice_id", invoice))
            .unionByName(_dangling(offer, "offer", "property_id", property_df))
            .unionByName(_dangling(offer, "offer", "partner_id", partner)))


def validation_report(property_df: DataFrame, offer: DataFrame, property_type: DataFrame,
                      invoice: DataFrame, partner: DataFrame) -> DataFrame:
    """All data-quality problems of a snapshot in one table."""
    floor = price_floor_violations(property_df).select(
        F.lit("property").alias("table_name"), "id", F.lit("selling_price").alias("column_name"),
        F.lit("price_below_floor").alias("reason"), F.lit(None).cast("string").alias("detail"))
    fields = field_violations(property_df, offer, property_type).select(
        "table_name", "id", "column_name", F.lit("invalid_field").alias("reason"), F.col("kind").alias("detail"))
    refs = reference_violations(property_df, offer, property_type, invoice, partner).select(
        "table_name", "id", "column_name", F.lit("missing_reference").alias("reason"),
        F.col("missing_id").cast("string").alias("detail"))
    return floor.unionByName(fields).unionByName(refs)


def sale_reconciliation(property_df: DataFrame, invoice: DataFrame) -> DataFrame:
    """Each sold listing with its invoice and the first issue found, else 'ok'.

    Listings without an invoice id, which may be many, need no join and stay out of its shuffle.
    """
    sold = property_df.where(is_exact(F.col("state"), "sold")).select("id", "selling_price", "invoice_id")
    billed = sold.where(F.col("invoice_id").isNotNull())
    sharing = billed.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_sharers"))
    inv = invoice.select(F.col("id").alias("_iid"), F.col("state").alias("invoice_state"), "move_type",
                         "amount_total")
    out = (billed.join(sharing, "invoice_id", "left")
           .join(inv, F.col("invoice_id") == F.col("_iid"), "left"))
    issue = (F.when(F.col("_iid").isNull(), "missing_invoice")
             .when(~is_exact(F.col("invoice_state"), "posted"), "not_posted")
             .when(~is_exact(F.col("move_type"), "out_invoice"), "wrong_type")
             .when(F.col("_sharers") > 1, "shared_invoice")
             .when(F.col("amount_total").isNull() | F.col("selling_price").isNull()
                   | (F.abs(F.col("amount_total") - F.col("selling_price")) > 0.005), "amount_mismatch")
             .otherwise("ok"))
    unbilled = sold.where(F.col("invoice_id").isNull()).withColumn("issue", F.lit("no_invoice"))
    return out.select("id", "selling_price", "invoice_id", "invoice_state", "move_type", "amount_total",
                      issue.alias("issue")).unionByName(unbilled, allowMissingColumns=True)


def role_access(spark) -> DataFrame:
    """The fixed (role, action) table of permitted commands."""
    rows = [(role, action) for role, actions in ROLE_ACTIONS.items() for action in actions]
    return spark.createDataFrame(rows, "role string, action string")


def authorize_commands(cmds: DataFrame) -> DataFrame:
    """Add ``allowed`` and ``reason`` ('invalid_field', 'not_authorized' or NULL) to each command.

    The action must be spelled exactly; the permitted (role, action) pairs are
    a fixed table of a dozen rows, broadcast into a left join.
    """
    access = F.broadcast(role_access(cmds.sparkSession).withColumn("_ok", F.lit(True)))
    joined = cmds.join(access, ["role", "action"], "left")
    known = F.coalesce(F.col("action").isin(list(S.ACTIONS)), F.lit(False))
    reason = (F.when(~known, F.lit("invalid_field"))
              .when(F.col("_ok").isNull(), F.lit("not_authorized")))
    return joined.withColumn("reason", reason).withColumn("allowed", F.col("reason").isNull()).drop("_ok")
