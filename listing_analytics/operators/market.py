"""How the market moves: answer times of offers, stock of listings per month, comparable sales, time to sell, prices, leads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions.dates import DEFAULT_TZ, MICROS_PER_DAY, elapsed_days, month_key
from listing_analytics.functions.predicates import PRICE_FLOOR_SHARE, is_exact
from listing_analytics.functions.ranking import exact_medians, rank_within, running_totals

DECIDED = ("accepted", "refused", "expired")
# A sale compares with a listing when its asking price is within these shares of the listing's.
COMPARABLE_SHARES = (0.8, 1.2)
SNAPSHOT_TIME = dt.datetime(2026, 7, 1)
TREND_MONTHS = 3  # months whose sales count towards a month's median price
LEADS = 3  # listings offered to each refused buyer


def offer_response_time(offer: DataFrame, property_df: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Days from creation to decision of offers, by listing type, month of the decision and status.

    An offer's last change stands for its decision. Offers are summed per listing
    before the join with its type, so a listing with very many offers reaches it
    as a few rows.
    """
    days = elapsed_days(F.col("create_date"), F.col("write_date"))
    per_listing = offer.where(F.col("status").isin(*DECIDED)).groupBy(
        "property_id", month_key(F.col("write_date"), tz).alias("month"), "status").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(days).alias("_days"), F.max(days).alias("_max"))
    types = property_df.select(F.col("id").alias("property_id"), "property_type_id")
    return per_listing.join(types, "property_id", "left").groupBy("property_type_id", "month", "status").agg(
        F.sum("_n").cast("bigint").alias("offers"), (F.sum("_days") / F.sum("_n")).alias("avg_days"),
        F.max("_max").alias("max_days"))


def monthly_inventory(property_df: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Listings created, sold, canceled and still open at the end of each month, by listing type.

    Every type has a row for every month between the first and the last one in which
    any listing was created or changed. The last change of a sold or canceled listing
    stands for the day it closed.
    """
    counts = ("created", "sold", "canceled")

    def move(at: str, created, sold, canceled):
        return F.struct(month_key(F.col(at), tz).alias("month"), *[
            c.cast("bigint").alias(n) for n, c in zip(counts, (created, sold, canceled))])

    none = F.lit(0)
    moves = F.array(move("create_date", F.lit(1), none, none),
                    move("write_date", none, is_exact(F.col("state"), "sold"), is_exact(F.col("state"), "canceled")))
    monthly = property_df.select("property_type_id", F.explode(moves).alias("m")).groupBy(
        "property_type_id", "m.month").agg(*[F.sum(f"m.{n}").alias(n) for n in counts])
    first, last = (F.to_date(F.concat(monthly.agg(f("month")).scalar(), F.lit("-01"))) for f in (F.min, F.max))
    months = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    quiet = monthly.select("property_type_id").distinct().select("property_type_id", months.alias("day")).select(
        "property_type_id", F.date_format("day", "yyyy-MM").alias("month"), *[none.cast("bigint").alias(n) for n in counts])
    full = monthly.unionByName(quiet).groupBy("property_type_id", "month").agg(*[F.sum(n).alias(n) for n in counts])
    # One row per month and type, so a type's window holds no more rows than there are months.
    so_far = Window.partitionBy("property_type_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    still_open = F.sum(F.col("created") - F.col("sold") - F.col("canceled")).over(so_far)
    return full.select("property_type_id", "month", *counts, still_open.alias("open_at_end"))


def comparable_sales(property_df: DataFrame) -> DataFrame:
    """For each listing for sale: count, mean price ratio and mean days to sell of comparable sales.

    Sales compare when they have the listing's type and an asking price near its own. No
    pairs are formed: sales and the ends of every price range are sorted together, running totals
    are taken, and a range's figures are the totals at its upper end minus those at its lower.
    Totals are whole numbers and decimals, so the differences are exact.
    """
    keys = ["property_type_id", "expected_price"]
    priced = property_df.where(F.col("expected_price") > 0)
    open_listings = priced.where(is_exact(F.col("state"), "new"))
    ratio = (F.col("selling_price") / F.col("expected_price")).cast("decimal(38,15)")
    sales = priced.where(is_exact(F.col("state"), "sold") & (F.col("selling_price") > 0) & F.col("property_type_id").isNotNull())
    sales = sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(ratio).alias("ratio"),
        F.sum(F.timestamp_diff("MICROSECOND", F.col("create_date"), F.col("write_date")).cast("decimal(38,0)")).alias("micros"))
    low, high = COMPARABLE_SHARES
    # At equal prices a lower end sorts before the sales and an upper end after them: both ends count.
    ends = F.array(F.struct((F.lit(low) * F.col("expected_price")).alias("at"), F.lit(0).alias("side")),
                   F.struct((F.lit(high) * F.col("expected_price")).alias("at"), F.lit(2).alias("side")))
    asked = open_listings.where(F.col("property_type_id").isNotNull()).select(*keys).distinct()
    points = asked.select(*keys, F.explode(ends).alias("e")).select(*keys, "e.at", "e.side").unionByName(
        sales.withColumns({"at": F.col("expected_price"), "side": F.lit(1)}), allowMissingColumns=True)
    totals = running_totals(points, [F.col("property_type_id"), F.col("at"), F.col("side")], ["n", "ratio", "micros"])

    def within(name: str):
        return F.sum(F.when(F.col("side") == 2, F.col(name)).otherwise(-F.col(name)))

    found = totals.where(F.col("side") != 1).groupBy(*keys).agg(
        within("n").alias("n"), within("ratio").alias("ratio"), within("micros").alias("micros"))
    some = F.col("n") > 0
    return open_listings.join(found, keys, "left").select(
        "id", F.coalesce("n", F.lit(0)).cast("bigint").alias("sales"),
        F.when(some, F.col("ratio").cast("double") / F.col("n")).alias("avg_price_ratio"),
        F.when(some, F.col("micros").cast("double") / F.col("n") / F.lit(MICROS_PER_DAY)).alias("avg_days_to_sell"))


def time_to_sell_curve(property_df: DataFrame, as_of: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """The share of each type's listings still unsold after so many days (the Kaplan-Meier estimate).

    Listings that are canceled or still for sale count until their last day, so that
    slow ones aren't left out. Each age in days at which something sold has a row.
    """
    closed = is_exact(F.col("state"), "sold") | is_exact(F.col("state"), "canceled")
    watched = F.timestamp_diff("MICROSECOND", F.col("create_date"), F.when(closed, F.col("write_date")).otherwise(F.lit(as_of).cast("timestamp_ntz")))
    ages = property_df.withColumn("watched", watched).where("watched >= 0").groupBy(
        "property_type_id", F.floor(F.col("watched") / MICROS_PER_DAY).alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_exact(F.col("state"), "sold")).alias("sold"))
    # One row per type and day of age, so a type's window holds no more rows than days have passed.
    by_age = Window.partitionBy("property_type_id").orderBy("days")
    at_risk = F.sum("n").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    share = F.product(1 - F.col("sold") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ages.withColumn("at_risk", at_risk).where("sold > 0").select("property_type_id", "days", "at_risk", "sold", share.alias("unsold_share"))


def price_trend(property_df: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each type's median selling price over the last three months, for every month with a sale, and its ratio to a year before."""
    sales = property_df.where(is_exact(F.col("state"), "sold") & (F.col("selling_price") > 0))
    month = F.to_date(F.concat(month_key(F.col("write_date"), tz), F.lit("-01")))
    priced = sales.groupBy("property_type_id", month.alias("sold_in"), "selling_price").agg(F.count(F.lit(1)).alias("n"))
    counted = priced.select("property_type_id", "sold_in", "selling_price", "n", F.explode(F.sequence(F.lit(0), F.lit(TREND_MONTHS - 1))).alias("later"))
    counted = counted.groupBy("property_type_id", F.add_months("sold_in", F.col("later")).alias("day"), "selling_price").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("own"))
    keys = ["property_type_id", "day"]
    own = counted.groupBy(*keys).agg(F.sum("own").alias("sales")).where("sales > 0")
    medians = exact_medians(counted, keys, "selling_price", "n").withColumnsRenamed({k: f"_{k}" for k in keys})
    rows = own.join(medians, F.col("property_type_id").eqNullSafe(F.col("_property_type_id")) & (F.col("day") == F.col("_day")))
    # A type has one row per month.
    year_before = Window.partitionBy("property_type_id").orderBy(12 * F.year("day") + F.month("day")).rangeBetween(-12, -12)
    return rows.select("property_type_id", F.date_format("day", "yyyy-MM").alias("month"), "sales", F.col("median").alias("median_price"),
                       (F.col("median") / F.first("median").over(year_before)).alias("yearly_ratio"))


def leads_for_refused_buyers(offer: DataFrame, property_df: DataFrame) -> DataFrame:
    """For each buyer and type with refused but no accepted offers: the three dearest listings for sale that its highest refused price would buy.

    No buyer is paired with all listings. Listings are numbered by type and falling asking price, and
    the buyers' budgets are sorted in among them, which gives each the number it can start from. Numbers
    that a buyer has bid on already are stepped over: the j-th free number from ``start`` lies behind
    all of its bids that have fewer than j free numbers before them.
    """
    status = F.col("status")
    bids = offer.groupBy("partner_id", "property_id").agg(
        F.max(F.when(is_exact(status, "refused"), F.col("price"))).alias("budget"), F.max(is_exact(status, "accepted")).alias("accepted"))
    typed = property_df.where("property_type_id is not null")
    buyers = bids.join(typed.select(F.col("id").alias("property_id"), "property_type_id"), "property_id").groupBy("partner_id", "property_type_id").agg(
        F.max("budget").alias("budget"), F.max("accepted").alias("accepted")).where("budget is not null and not accepted").drop("accepted")
    for_sale = typed.where(is_exact(F.col("state"), "new") & (F.col("expected_price") > 0)).select(
        "property_type_id", "id", "expected_price", (F.lit(PRICE_FLOOR_SHARE) * F.col("expected_price")).alias("least"), F.lit(1).alias("number"))
    points = for_sale.unionByName(buyers.withColumns({"least": F.col("budget"), "number": F.lit(0)}), allowMissingColumns=True)
    order = [F.col("property_type_id"), F.col("least").desc(), F.col("id").isNotNull(), F.col("expected_price").desc(), F.col("id"), F.col("partner_id")]
    numbered = running_totals(points, order, ["number"]).checkpoint()
    listings = numbered.where("id is not null").select("property_type_id", "number", F.col("id").alias("property_id"), "expected_price")
    lead = ["partner_id", "property_type_id"]
    leads = numbered.where("id is null").select(*lead, "budget", (F.col("number") + 1).alias("start"))

    taken = bids.select("partner_id", "property_id").join(listings, "property_id").join(leads, lead).where("number >= start")
    taken = rank_within(taken.select(*lead, "start", "number"), lead, [F.col("number")], "nth")
    free_before = F.col("number") - F.col("start") - (F.col("nth") - 1)
    ranks = range(1, LEADS + 1)
    passed = taken.groupBy(*lead).agg(*[F.count_if(free_before < j).alias(f"passed_{j}") for j in ranks])
    wanted = F.array(*[F.struct(F.lit(j).alias("rank"), (F.col("start") + j - 1 + F.coalesce(f"passed_{j}", F.lit(0))).alias("number")) for j in ranks])
    return (leads.join(passed, lead, "left").select(*lead, "budget", F.inline(wanted)).join(listings, ["property_type_id", "number"])
            .select(*lead, "rank", "budget", "property_id", "expected_price"))
