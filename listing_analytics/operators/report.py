"""The per-listing fact table and the joins that feed listing pages.

Offers are the largest table and one listing can hold a large share of them,
so every operator here aggregates offers by ``property_id`` *before* joining
to listings: the partial aggregate runs map-side and the hot listing reaches
the join as a single row. Joins are declared plainly; the type table is the
only side with a fixed size and is the only one hinted for broadcast. Other
sides are left to adaptive execution, which broadcasts them only after it
has measured them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.dates import elapsed_days
from listing_analytics.functions.predicates import is_exact


def offer_stats(offer: DataFrame) -> DataFrame:
    """Best price and count of offers per listing key (all statuses)."""
    return offer.groupBy("property_id").agg(
        F.max("price").alias("best_offer"),
        F.count(F.lit(1)).alias("offer_count"),
    )


def days_to_sell(prop_state, selling_price, create_date, write_date):
    """Fractional days from creation to last change, for sold rows with a price."""
    return F.when(
        is_exact(prop_state, "sold") & selling_price.isNotNull(),
        elapsed_days(create_date, write_date),
    )


def property_report(property_df: DataFrame, offer: DataFrame) -> DataFrame:
    """One row per listing with its best offer, offer count and days to sell.

    Offers on listings that do not exist are dropped by the left join; listings
    without offers get ``best_offer = 0`` and ``offer_count = 0``.
    """
    return report_from_stats(property_df, offer_stats(offer))


def report_from_stats(property_df: DataFrame, stats: DataFrame) -> DataFrame:
    """The report from listings and pre-aggregated ``(property_id, best_offer, offer_count)``."""
    stats = stats.withColumnRenamed("property_id", "_pid")
    p = property_df.alias("p")
    joined = p.join(stats, F.col("p.id") == F.col("_pid"), "left")
    return joined.select(
        F.col("p.id").alias("id"),
        F.col("p.id").alias("property_id"),
        F.col("p.name").alias("name"),
        F.col("p.create_date").alias("create_date"),
        F.col("p.state").alias("state"),
        F.col("p.property_type_id").alias("property_type_id"),
        F.col("p.expected_price").alias("expected_price"),
        F.col("p.selling_price").alias("selling_price"),
        F.coalesce(F.col("best_offer"), F.lit(0.0)).alias("best_offer"),
        F.coalesce(F.col("offer_count"), F.lit(0)).cast("bigint").alias("offer_count"),
        days_to_sell(F.col("p.state"), F.col("p.selling_price"),
                     F.col("p.create_date"), F.col("p.write_date")).alias("days_to_sell"),
    )


def property_offer_join(property_df: DataFrame, offer: DataFrame) -> DataFrame:
    """Every listing paired with each of its offers, plus listings with none.

    Written as an inner join (which adaptive skew handling may split on the
    offer side, where the hot listing lives) unioned with the listings that
    have no offer key at all, found against the de-duplicated offer keys.
    """
    p = property_df.select(F.col("id").alias("property_id"), "state", "expected_price")
    o = offer.select(F.col("id").alias("offer_id"), "property_id", "partner_id", "price", "status")
    paired = o.join(p, "property_id", "inner")
    offer_keys = offer.select("property_id").distinct()
    lonely = p.join(offer_keys, "property_id", "left_anti").select(
        "property_id", "state", "expected_price",
        F.lit(None).cast("bigint").alias("offer_id"),
        F.lit(None).cast("bigint").alias("partner_id"),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("string").alias("status"),
    )
    cols = ["property_id", "state", "expected_price", "offer_id", "partner_id", "price", "status"]
    return paired.select(*cols).unionByName(lonely.select(*cols))


def _type_names(property_type: DataFrame) -> DataFrame:
    # The type table is a fixed catalogue (it does not grow with listings),
    # so it is the one side broadcast by hint.
    return F.broadcast(property_type.select(F.col("id").alias("_tid"), F.col("name").alias("type_name")))


def with_type_name(df: DataFrame, property_type: DataFrame, key: str = "property_type_id",
                   out: str = "type_name") -> DataFrame:
    """Add the stored name of the type ``key`` points at (NULL when none or missing)."""
    names = _type_names(property_type).withColumnRenamed("type_name", out)
    return df.join(names, F.col(key) == F.col("_tid"), "left").drop("_tid")


def with_labels(offer: DataFrame, property_df: DataFrame, partner: DataFrame,
                property_type: DataFrame) -> DataFrame:
    """Each offer with its listing, buyer and listing-type names (NULL when missing)."""
    props = property_df.select(F.col("id").alias("_pid"), F.col("name").alias("property_name"),
                               F.col("property_type_id").alias("_ptype"))
    partners = partner.select(F.col("id").alias("_bid"), F.col("name").alias("partner_name"))
    o = offer.select("id", "property_id", "partner_id")
    out = (o.join(props, F.col("property_id") == F.col("_pid"), "left")
           .join(partners, F.col("partner_id") == F.col("_bid"), "left"))
    out = with_type_name(out, property_type, key="_ptype")
    return out.select("id", "property_name", "partner_name", "type_name")


def _sorted_offer_list(entries, fields):
    """Sort collected ``(neg_price, id, ...)`` structs and keep only ``fields``."""
    ordered = F.array_sort(entries)
    return F.transform(ordered, lambda e: F.struct(*[e[f].alias(f) for f in fields]))


def nest_offers(property_df: DataFrame, offer: DataFrame) -> DataFrame:
    """Each listing with all its offers in one list, highest price first, ties by lower id.

    The list is built by a partial ``collect_list`` per listing key and sorted
    by ``array_sort`` on a ``(-price, id)`` prefix; there is no cap.
    """
    fields = ["id", "partner_id", "price", "status", "deadline"]
    lists = offer.groupBy("property_id").agg(
        F.collect_list(F.struct(
            (-F.col("price")).alias("_neg_price"), F.col("id"), F.col("partner_id"),
            F.col("price"), F.col("status"), F.col("deadline"))).alias("_offers"))
    lists = lists.select(F.col("property_id").alias("_pid"),
                         _sorted_offer_list(F.col("_offers"), fields).alias("offers"))
    p = property_df.select(F.col("id").alias("property_id"))
    empty = F.array().cast("array<struct<id:bigint,partner_id:bigint,price:double,status:string,deadline:date>>")
    return (p.join(lists, F.col("property_id") == F.col("_pid"), "left")
            .select("property_id", F.coalesce(F.col("offers"), empty).alias("offers")))


def nest_properties(property_type: DataFrame, property_df: DataFrame) -> DataFrame:
    """Each type with the ids of all its listings, highest id first (empty list when none)."""
    lists = (property_df.where(F.col("property_type_id").isNotNull())
             .groupBy("property_type_id")
             .agg(F.sort_array(F.collect_list("id"), asc=False).alias("property_ids")))
    t = property_type.select("id", "name")
    out = t.join(lists, t["id"] == lists["property_type_id"], "left")
    return out.select("id", "name", F.coalesce(F.col("property_ids"),
                                               F.array().cast("array<bigint>")).alias("property_ids"))


def listing_detail(property_df: DataFrame, offer: DataFrame, property_type: DataFrame,
                   partner: DataFrame) -> DataFrame:
    """The listing page: type name, report figures and all offers with buyer names."""
    partners = partner.select(F.col("id").alias("_bid"), F.col("name").alias("partner_name"))
    named = offer.join(partners, F.col("partner_id") == F.col("_bid"), "left")
    fields = ["id", "partner_name", "price", "status", "deadline"]
    lists = named.groupBy("property_id").agg(
        F.max("price").alias("best_offer"),
        F.count(F.lit(1)).alias("offer_count"),
        F.collect_list(F.struct(
            (-F.col("price")).alias("_neg_price"), F.col("id"), F.col("partner_name"),
            F.col("price"), F.col("status"), F.col("deadline"))).alias("_offers"))
    lists = lists.select(F.col("property_id").alias("_pid"), "best_offer", "offer_count",
                         _sorted_offer_list(F.col("_offers"), fields).alias("offers"))
    p = with_type_name(property_df.select("id", "name", "state", "property_type_id"), property_type)
    empty = F.array().cast(
        "array<struct<id:bigint,partner_name:string,price:double,status:string,deadline:date>>")
    out = p.join(lists, F.col("id") == F.col("_pid"), "left")
    return out.select(
        "id", "name", "type_name", "state",
        F.coalesce(F.col("best_offer"), F.lit(0.0)).alias("best_offer"),
        F.coalesce(F.col("offer_count"), F.lit(0)).cast("bigint").alias("offer_count"),
        F.coalesce(F.col("offers"), empty).alias("offers"),
    )
