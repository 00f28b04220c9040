"""List views, searches and work queues over listings, offers and report rows.

These are projections, filters and key lookups. Filters compare raw columns
with literals so Catalyst pushes them into the Parquet scan, and name lookups
are left joins that keep every row of the listed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.dates import DEFAULT_AS_OF, DEFAULT_TZ, month_start, today
from listing_analytics.functions.predicates import PRICE_FLOOR_SHARE, is_exact
from listing_analytics.functions.ranking import global_rank, rank_within
from listing_analytics.functions.search import where
from listing_analytics.operators.report import with_type_name


def property_list(property_df: DataFrame, property_type: DataFrame) -> DataFrame:
    """Every listing with its fixed columns and its type shown by name."""
    out = with_type_name(property_df, property_type, out="property_type_name")
    return out.select("id", "name", "expected_price", "selling_price", "state", "property_type_name",
                      "bedrooms", "garden", "invoice_id")


def offer_list(offer: DataFrame, property_df: DataFrame, partner: DataFrame) -> DataFrame:
    """Every offer with its listing and buyer names (NULL when the row is missing)."""
    props = property_df.select(F.col("id").alias("_pid"), F.col("name").alias("property_name"))
    partners = partner.select(F.col("id").alias("_bid"), F.col("name").alias("partner_name"))
    out = (offer.join(props, F.col("property_id") == F.col("_pid"), "left")
           .join(partners, F.col("partner_id") == F.col("_bid"), "left"))
    return out.select("id", "property_id", "property_name", "partner_id", "partner_name", "price",
                      "status", "deadline")


def type_list(property_type: DataFrame, property_df: DataFrame) -> DataFrame:
    """Every type with its stored name and how many listings use it."""
    counts = property_df.groupBy("property_type_id").agg(F.count(F.lit(1)).alias("listing_count"))
    out = property_type.join(counts, property_type["id"] == counts["property_type_id"], "left")
    return out.select("id", "name", F.coalesce(F.col("listing_count"), F.lit(0)).cast("bigint")
                      .alias("listing_count"))


def report_list(report: DataFrame, property_type: DataFrame) -> DataFrame:
    """Report rows' fixed columns with the type shown by name."""
    out = with_type_name(report, property_type, out="property_type_name")
    return out.select("id", "name", "property_type_name", "state", "expected_price", "best_offer",
                      "selling_price", "offer_count", "days_to_sell")


def default_order(property_df: DataFrame, offer: DataFrame, report: DataFrame) -> DataFrame:
    """Rank of every listing, offer and report row in its table's default order.

    Listings: highest id first. Offers: highest price first, then lower id.
    Report rows: latest creation first, then lower id.
    """
    p = global_rank(property_df.select("id"), [F.col("id").desc()])
    o = global_rank(offer.select("id", "price"), [F.col("price").desc_nulls_last(), F.col("id").asc()])
    r = global_rank(report.select("id", "create_date"),
                    [F.col("create_date").desc_nulls_last(), F.col("id").asc()])
    return (p.select(F.lit("property").alias("table_name"), "id", "rank")
            .unionByName(o.select(F.lit("offer").alias("table_name"), "id", "rank"))
            .unionByName(r.select(F.lit("report").alias("table_name"), "id", "rank")))


def filter_by_state(property_df: DataFrame, states=("new", "canceled")) -> DataFrame:
    """Listings whose state equals one of ``states`` exactly."""
    return property_df.where(F.col("state").isin(list(states))).select("id", "name", "state")


def search_listings(property_df: DataFrame, property_type: DataFrame, name_text: str | None = "villa",
                    type_text: str | None = None, state: str | None = None) -> DataFrame:
    """Listings whose name (and type name) contain the given texts, ignoring case."""
    out = property_df
    if name_text is not None:
        out = out.where(F.coalesce(F.lower(F.col("name")).contains(name_text.lower()), F.lit(False)))
    if state is not None:
        out = out.where(is_exact(F.col("state"), state))
    if type_text is not None:
        types = property_type.where(F.lower(F.col("name")).contains(type_text.lower())).select(
            F.col("id").alias("property_type_id"))
        out = out.join(F.broadcast(types), "property_type_id", "left_semi")
    return out.select("id", "name", "state", "property_type_id")


def read_by_ids(property_df: DataFrame, ids: DataFrame, fields=("name", "state", "selling_price")) -> DataFrame:
    """Chosen columns of the listings whose id is in ``ids`` (column ``id``), each once."""
    keys = ids.select(F.col(ids.columns[0]).alias("id"))
    return property_df.join(keys, "id", "left_semi").select("id", *fields)


def accepted_listing_ids(offer: DataFrame) -> DataFrame:
    return offer.where(is_exact(F.col("status"), "accepted")).select(F.col("property_id").alias("id"))


def search_read(df: DataFrame, conditions, fields) -> DataFrame:
    """Rows matching the AND-ed ``conditions``, projected to ``fields``; no limit."""
    return df.where(where(conditions)).select(*fields)


def overdue_conditions(as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ):
    return [("status", "=", None), ("deadline", "<", today(as_of, tz))]


def created_this_month(report: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Report rows created at or after the first of ``as_of``'s month (no upper bound)."""
    return report.where(F.col("create_date") >= month_start(as_of, tz)).select(
        "id", "name", "create_date", "state", "best_offer", "offer_count")


def _unsold_listings(property_df: DataFrame) -> DataFrame:
    return property_df.where(~is_exact(F.col("state"), "sold")).select(
        F.col("id").alias("property_id"), "expected_price")


def actionable_offers(offer: DataFrame, property_df: DataFrame) -> DataFrame:
    """Pending offers on listings that exist and are not sold."""
    pending = offer.where(F.col("status").isNull())
    return pending.join(_unsold_listings(property_df), "property_id", "left_semi").select(
        "id", "property_id", "partner_id", "price", "deadline")


def acceptable_offers(offer: DataFrame, property_df: DataFrame) -> DataFrame:
    """Pending offers on unsold listings that would pass the price floor, best first per listing."""
    pending = offer.where(F.col("status").isNull()).select("id", "property_id", "partner_id", "price")
    joined = pending.join(_unsold_listings(property_df), "property_id", "inner")
    floor = F.lit(PRICE_FLOOR_SHARE) * F.coalesce(F.col("expected_price"), F.lit(0.0))
    ok = joined.where((F.col("price") == 0) | (F.col("price") >= floor))
    ranked = rank_within(ok, ["property_id"], [F.col("price").desc_nulls_last(), F.col("id").asc()])
    return ranked.select("id", "property_id", "partner_id", "price", "expected_price", "rank")


def property_action_flags(property_df: DataFrame) -> DataFrame:
    """Whether the sell and cancel actions are offered for each listing."""
    sold = is_exact(F.col("state"), "sold")
    canceled = is_exact(F.col("state"), "canceled")
    return property_df.select("id", "state", (~sold).alias("show_sell"), (~sold & ~canceled).alias("show_cancel"))


def expiry_forecast(offer: DataFrame, property_df: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                    horizon: int = 7) -> DataFrame:
    """Pending offers whose deadline falls from today through today + ``horizon``."""
    day = today(as_of, tz)
    due = offer.where(F.col("status").isNull() & (F.col("deadline") >= day)
                      & (F.col("deadline") <= F.date_add(day, horizon)))
    names = property_df.select(F.col("id").alias("_pid"), F.col("name").alias("property_name"))
    out = due.join(names, F.col("property_id") == F.col("_pid"), "left")
    return out.select("id", "property_id", "property_name", "price", "deadline",
                      F.datediff(F.col("deadline"), day).cast("int").alias("days_left"))
